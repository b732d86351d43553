"""Block-matrix graph representation for algorithms where most vertices are active in every step.

Vertices are partitioned into blocks of bounded size, and the edges from one block to another form
a tile. Values are sent as arrays, so a superstep shuffles one row per tile instead of one per edge.
"""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import zip_longest
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arcloom.operators.joins import join_endpoint_attributes, lookup
from arcloom.sources import files
from arcloom.sources.scratch import MaterializedTable, save
from arcloom.sources.tasks import prepare_python_tasks

EDGES_PER_BLOCK = 1 << 21
# Memory budget for the values that a block's vertices store and receive in one superstep.
BYTES_PER_BLOCK = 1 << 27
# Below this edge count, a separate task is not worth the overhead.
MIN_EDGES_PER_BLOCK = 1 << 19
MAX_GROUP_SHARE = 1 / 4

_STEP_SETTINGS = {
    # Partitioning is fixed, and replanning after each superstep would take longer than running it.
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.ui.explainMode": "simple",
    # Keep batches small because a single row can hold an entire block.
    "spark.sql.parquet.columnarReaderBatchSize": "1",
    "spark.sql.inMemoryColumnarStorage.batchSize": "16",
}

_MESSAGE_SCHEMA = "block int, other int, arrays binary, figures array<double>"
_MESSAGE_ARROW_TYPES = (pa.int32(), pa.int32(), pa.binary(), pa.list_(pa.float64()))
# Sentinel in the ``other`` column for rows that hold a block's own data.
_OWN_BLOCK = -1


class Tile(NamedTuple):
    """Edges from one block to another, sorted by target, with endpoints as block-local indices.

    ``reached`` lists the distinct targets, and ``slots`` is each edge's index into that list.
    ``weights`` is empty for unweighted edges.
    """

    sources: np.ndarray
    slots: np.ndarray
    reached: np.ndarray
    weights: np.ndarray

    def times(self, values: np.ndarray) -> np.ndarray:
        """Compute the weighted sum of source values per target, for each row of ``values``."""
        sources = self.sources.astype(np.intp)
        slots = self.slots.astype(np.intp)
        weights = self.weights if len(self.weights) else 1
        return np.array([np.bincount(slots, row[sources] * weights) for row in values])

    def marks(self, selected: np.ndarray) -> np.ndarray:
        """Return a bitmap over the target block's indices, with ``reached[selected]`` set."""
        mask = np.zeros(self.reached[-1] + 1, bool)
        mask[self.reached[selected]] = True
        return np.packbits(mask)


class Block(NamedTuple):
    """A vertex partition: its sorted ``ids`` and their outgoing edges, keyed by target block."""

    ids: np.ndarray
    tiles: dict[int, Tile]
    # IDs of all non-empty blocks.
    numbers: list[int]

    def degrees(self) -> np.ndarray:
        """Return the out-degree of each vertex."""
        sources = concat_int_arrays([tile.sources for tile in self.tiles.values()])
        return np.bincount(sources, minlength=len(self.ids))


Arrays = Sequence[np.ndarray]
# (block ID, payload) pairs. The ID is the recipient when sending and the sender when receiving.
Messages = Iterable[tuple[int, Arrays]]


class Exchange(NamedTuple):
    """A superstep: ``send`` builds a block's messages and ``receive`` computes its next state.

    With ``relay``, the block receives and sends its next messages without loading its tiles.
    """

    send: Callable[[Block, Arrays], Messages]
    receive: Callable[[Block, Arrays, Messages], Arrays]
    relay: bool = False


class TiledGraph:
    """Edges ``(src, dst)`` or ``(src, dst, weight)`` split into tiles. Use as a context manager.

    All endpoints must be in ``vertices``, which defaults to the edge sources. ``value_bytes`` is
    the approximate payload per edge and superstep. ``grouping`` maps the edges to ``(id, label)``,
    and small groups with the same label are co-located in one block. If ``spread`` is false, edges
    that fit in one block are not split up just to increase parallelism.

    Tiles are cached, and lost partitions are rebuilt from a working table. A hub's outgoing edges
    all stay in its block and take at most 20 bytes each. States are working tables that remain
    valid until they are advanced or the context exits.
    """

    def __init__(
        self,
        edges: DataFrame,
        vertices: DataFrame | None = None,
        value_bytes: int = 8,
        grouping: Callable[[DataFrame], DataFrame] | None = None,
        spread: bool = True,
    ) -> None:
        self._spark = edges.sparkSession
        prepare_python_tasks(self._spark)
        self._steps = _get_step_session(self._spark)
        edge_table = save(edges, n="count(*)")
        ids = edge_table.rows.selectExpr("src AS id") if vertices is None else vertices
        ids = save(ids.selectExpr("bigint(id) AS id").dropna().distinct(), n="count(*)")
        self.ids = ids.rows
        self.n_vertices = ids["n"]
        self.n_edges = edge_table["n"]
        self._tables = [ids]

        n_bytes = (self.n_edges + self.n_vertices) * value_bytes
        min_blocks = math.ceil(
            max(self.n_edges / EDGES_PER_BLOCK, n_bytes / BYTES_PER_BLOCK, 1)
        )
        parallelism = self._spark.sparkContext.defaultParallelism
        balanced_blocks = (
            math.ceil(min_blocks / parallelism) * parallelism
            if spread or min_blocks > 1
            else 1
        )
        self.n_blocks = max(
            min_blocks,
            min(balanced_blocks, math.ceil(self.n_edges / MIN_EDGES_PER_BLOCK)),
        )

        self._homes = (
            self._grouped(grouping(edge_table.rows))
            if grouping and min_blocks > 1
            else None
        )
        if self._homes is None:
            edges_with_blocks = edge_table.rows.selectExpr(
                "*", self._hashed("dst"), self._hashed("src", "other")
            )
        else:
            column_renames = {"dst_block": "block", "src_block": "other"}
            edges_with_blocks = join_endpoint_attributes(
                edge_table.rows, self._homes, "block"
            ).withColumnsRenamed(column_renames)
        members = self._at_home(self.ids)
        partial_tiles = _cogroup_by_block(
            members, self._dealt(edges_with_blocks), _index_targets, _MESSAGE_SCHEMA
        )
        layout = _cogroup_by_block(
            members, self._dealt(partial_tiles), _index_sources, _MESSAGE_SCHEMA
        )
        self._layout = save(layout, numbers="collect_set(block)")
        self._numbers = sorted(self._layout["numbers"])
        self._tables.append(self._layout)
        edge_table.discard()

    def __enter__(self) -> TiledGraph:
        layout = _read_in_session(self._steps, self._layout)
        self._blocks = self._dealt(layout).sortWithinPartitions("block").persist()
        return self

    def __exit__(self, *_: object) -> None:
        self._blocks.unpersist()
        for table in self._tables:
            table.discard()

    def start(
        self, init_state: Callable[[Block, pa.Table], Arrays], df: DataFrame
    ) -> MaterializedTable:
        """Build each block's state with ``init_state`` from its ``df`` rows, sorted by ``id``."""
        block_ids = self._numbers

        def init_block(layout: pa.Table, block_rows: pa.Table) -> pa.Table:
            state = init_state(_block(layout, block_ids), block_rows.sort_by("id"))
            return _build_message_table(
                [(_get_block_id(layout), _OWN_BLOCK, _serialize_arrays(state), None)]
            )

        layout = self._dealt(self._layout.rows)
        self._tables.append(
            save(
                _cogroup_by_block(
                    layout, self._at_home(df), init_block, _MESSAGE_SCHEMA
                )
            )
        )
        return self._tables[-1]

    def advance(
        self,
        state: MaterializedTable,
        exchanges: Sequence[Exchange],
        prepare: Callable[[Arrays], Arrays] = tuple,
        measure: Callable[[Arrays], Sequence[float]] = lambda _: (),
    ) -> tuple[MaterializedTable, np.ndarray]:
        """Run ``prepare`` and the exchanges; return the state and ``measure`` summed over blocks.

        The new state's ``figures`` metric lists the per-block measurements.
        """

        def serialize_state(block_id: int, _: Block, block_state: Arrays) -> pa.Table:
            return _build_message_table(
                [
                    (
                        block_id,
                        _OWN_BLOCK,
                        _serialize_arrays(block_state),
                        np.asarray(measure(block_state), float),
                    )
                ]
            )

        state_df = self._after(
            state, exchanges, prepare, serialize_state, _MESSAGE_SCHEMA
        )
        new_state = save(state_df, figures="collect_list(figures)")
        self._tables = [
            new_state if table is state else table for table in self._tables
        ]
        state.discard()
        # Use exact summation so the result does not depend on task completion order.
        return new_state, np.array(
            list(map(math.fsum, zip_longest(*new_state["figures"], fillvalue=0)))
        )

    def rows(
        self,
        state: MaterializedTable,
        to_columns: Callable[[Block, Arrays], dict],
        schema: str,
        exchanges: Sequence[Exchange] = (),
        prepare: Callable[[Arrays], Arrays] = tuple,
    ) -> DataFrame:
        """Apply ``to_columns`` to each block's final state and save the rows as a working table."""

        def to_arrow_table(_: int, block: Block, block_state: Arrays) -> pa.Table:
            return pa.table(to_columns(block, block_state))

        return _read_in_session(
            self._spark,
            save(self._after(state, exchanges, prepare, to_arrow_table, schema)),
        )

    def _after(
        self,
        state: MaterializedTable,
        exchanges: Sequence,
        prepare: Callable,
        build_output: Callable,
        schema: str,
    ) -> DataFrame:
        receive_fns = [
            lambda _, block_state, __: prepare(block_state),
            *(exchange.receive for exchange in exchanges),
        ]
        supersteps = list(
            zip(receive_fns, [*(exchange.send for exchange in exchanges), None])
        )
        # A single block only sends messages to itself, so no shuffle is needed.
        stages = (
            [supersteps]
            if self.n_blocks == 1
            else [[superstep] for superstep in supersteps]
        )
        df = _read_in_session(self._steps, state)
        for stage, relay in zip(
            stages, [False, *(exchange.relay for exchange in exchanges)]
        ):
            task = _make_superstep_task(stage, build_output, self._numbers)
            stage_schema = schema if stage is stages[-1] else _MESSAGE_SCHEMA
            blocks = (
                self._blocks.filter(f"other = {_OWN_BLOCK}") if relay else self._blocks
            )
            df = _cogroup_by_block(blocks, self._dealt(df), task, stage_schema)
        return df

    def _grouped(self, labels: DataFrame) -> DataFrame:
        """Assign ``(id, block)`` by label. Oversized groups are hash-partitioned by vertex id."""
        max_group_size = self.n_vertices / self.n_blocks * MAX_GROUP_SHARE
        small_groups = (
            labels.groupBy("label").count().filter(F.col("count") <= max_group_size)
        )
        vertex_labels = self.ids.join(
            lookup(labels, small_groups, "label", "left_semi"), "id", "left"
        )
        self._tables.append(
            save(vertex_labels.selectExpr("id", self._hashed("coalesce(label, id)")))
        )
        return self._tables[-1].rows

    def _at_home(self, df: DataFrame) -> DataFrame:
        if self._homes is None:
            return self._dealt(df.selectExpr("*", self._hashed("id")))
        return self._dealt(df.join(self._homes.hint("merge"), "id"))

    def _hashed(self, key: str, name: str = "block") -> str:
        return f"int(pmod(xxhash64('block', bigint({key})), {self.n_blocks})) AS {name}"

    def _dealt(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(max(self.n_blocks, 2), F.col("block"))


def send_weighted_sums(block: Block, state: Arrays) -> Messages:
    """Multiply each tile by ``state[0]``, which has one column per vertex, and send the sums."""
    for dst_block, tile in block.tiles.items():
        sums = tile.times(state[0])
        is_nonzero = sums.any(axis=0)
        yield dst_block, (tile.marks(is_nonzero), np.compress(is_nonzero, sums, axis=1))


def accumulate_messages(totals: np.ndarray, messages: Messages) -> np.ndarray:
    """Add the messages from ``send_weighted_sums`` to ``totals`` in place."""
    for _, (target_bitmap, sums) in messages:
        target_idx = np.flatnonzero(np.unpackbits(target_bitmap))
        for total, row in zip(totals, sums):
            total[target_idx] += row
    return totals


def shown(block: Block, state: Arrays) -> Messages:
    """Send each vertex's ``state[0]`` value once per adjacent block. Edges must be symmetric."""
    for dst_block, tile in block.tiles.items():
        source_mask = np.zeros(len(block.ids), bool)
        source_mask[tile.sources] = True
        yield dst_block, (state[0][source_mask],)


def receive_target_values(
    block: Block, messages: Messages
) -> tuple[np.ndarray, np.ndarray]:
    """Return each edge's source index and the target value sent by ``shown``, in tile order."""
    values = [
        arrays[0][block.tiles[sender].slots]
        for sender, arrays in messages
        if sender in block.tiles
    ]
    return concat_int_arrays(
        [tile.sources for tile in block.tiles.values()]
    ), concat_int_arrays(values)


def concat_int_arrays(arrays: Arrays) -> np.ndarray:
    """Concatenate zero or more integer arrays."""
    return np.concatenate([np.empty(0, np.int64), *arrays])


def _get_step_session(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for name, value in (spark.conf.getAll | _STEP_SETTINGS).items():
        if inherited_conf.get(name) != value:
            session.conf.set(name, value)
    return session


def _read_in_session(spark: SparkSession, table: MaterializedTable) -> DataFrame:
    return spark.read.schema(table.rows.schema).parquet(
        files.escape_glob(table.folder.path)
    )


def _cogroup_by_block(
    left: DataFrame, right: DataFrame, task: Callable, schema: str
) -> DataFrame:
    return (
        left.groupBy("block").cogroup(right.groupBy("block")).applyInArrow(task, schema)
    )


def _make_superstep_task(
    turns: list[tuple], build_output: Callable, numbers: list[int]
) -> Callable:
    """Build a task that runs each ``(receive, send)`` pair in ``turns`` on one block."""

    def run_supersteps(layout: pa.Table, message_table: pa.Table) -> pa.Table:
        block_id, block, messages = (
            _get_block_id(layout),
            _block(layout, numbers),
            _deserialize_messages(message_table),
        )
        _, state = next(messages)
        for receive, send in turns:
            state = receive(block, state, messages)
            if send is None:
                return build_output(block_id, block, state)
            messages = send(block, state)
        outgoing = [
            (dst_block, block_id, _serialize_arrays(arrays), None)
            for dst_block, arrays in messages
        ]
        return _build_message_table(
            [(block_id, _OWN_BLOCK, _serialize_arrays(state), None), *outgoing]
        )

    return run_supersteps


def _index_targets(members: pa.Table, edges: pa.Table) -> pa.Table:
    src, dst, src_blocks = (edges[name].to_numpy() for name in ("src", "dst", "other"))
    targets = np.searchsorted(np.sort(members["id"].to_numpy()), dst).astype(np.int32)
    weights = edges["weight"].to_numpy() if "weight" in edges.column_names else None
    order = np.lexsort((src, targets, src_blocks))
    distinct_src_blocks, group_offsets = np.unique(src_blocks[order], return_index=True)
    partial_tiles = []
    for src_block, edge_idx in zip(
        distinct_src_blocks, np.split(order, group_offsets[1:])
    ):
        distinct_targets, slots = np.unique(targets[edge_idx], return_inverse=True)
        tile_weights = np.empty(0) if weights is None else weights[edge_idx]
        tile = Tile(
            src[edge_idx], slots.astype(np.int32), distinct_targets, tile_weights
        )
        partial_tiles.append(
            (src_block, _get_block_id(members), _serialize_arrays(tile), None)
        )
    return _build_message_table(partial_tiles)


def _index_sources(members: pa.Table, halves: pa.Table) -> pa.Table:
    ids = np.sort(members["id"].to_numpy())
    layout_entries = [(_OWN_BLOCK, [ids])]
    for dst_block, (src, *rest) in _deserialize_messages(halves):
        layout_entries.append(
            (dst_block, [np.searchsorted(ids, src).astype(np.int32), *rest])
        )
    return _build_message_table(
        [
            (_get_block_id(members), dst_block, _serialize_arrays(arrays), None)
            for dst_block, arrays in layout_entries
        ]
    )


def _get_block_id(rows: pa.Table) -> int:
    return rows["block"][0].as_py()


def _block(layout: pa.Table, numbers: list[int]) -> Block:
    (_, (ids,)), *tiles = _deserialize_messages(layout)
    return Block(
        ids, {dst_block: Tile(*arrays) for dst_block, arrays in tiles}, numbers
    )


def _build_message_table(rows: list[tuple]) -> pa.Table:
    columns = [
        pa.array([row[i] for row in rows], arrow_type)
        for i, arrow_type in enumerate(_MESSAGE_ARROW_TYPES)
    ]
    return pa.table(columns, ["block", "other", "arrays", "figures"])


def _serialize_arrays(arrays: Arrays) -> bytes:
    buffer = io.BytesIO()
    for array in arrays:
        np.save(buffer, array, allow_pickle=False)
    return buffer.getvalue()


def _deserialize_messages(message_table: pa.Table) -> Iterator[tuple[int, Arrays]]:
    """Lazily deserialize messages in ``other`` order, so the block's own data comes first."""
    block_ids = message_table["other"].to_numpy()
    for row_idx in np.argsort(block_ids):
        payload = message_table["arrays"][row_idx].as_py()
        buffer, arrays = io.BytesIO(payload), []
        while buffer.tell() < len(payload):
            arrays.append(np.load(buffer))
        yield int(block_ids[row_idx]), arrays

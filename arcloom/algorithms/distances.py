"""Approximate all-pairs distance statistics using one small sketch per vertex.

Implements HyperBall (Boldi and Vigna, 2013). Each vertex holds a HyperLogLog sketch of the vertices
that reach it within h hops. Merging in its in-neighbours' sketches gives the sketch for h + 1.

Spark's built-in HLL functions hash the vertices and estimate cardinalities. Sketches are merged
as NumPy arrays, one vertex block at a time.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcloom.algorithms.placement import close_groups
from arcloom.algorithms.tiles import Arrays, Block, Exchange, Messages, TiledGraph
from arcloom.graph import Graph
from arcloom.operators.joins import union_by_name

# 2 ** 10 one-byte registers give a standard error of about 3%.
SKETCH_BITS = 10
# Hops per checkpoint once fewer than 1 / SPARSE_HOPS of the sketches are still changing.
SPARSE_HOPS = 8

# The low bits of a hash select the register; the high bits hold the candidate register value.
_HASH_BITS, _ADDRESS_BITS = 32, 26
_HASH_MASK = (1 << _HASH_BITS) - 1


class _SketchState(NamedTuple):
    """HLL sketches for one block. Sparse sketches also list their hashes, giving exact counts.

    Each list entry packs a vertex index (high bits) and a hash (low bits). ``is_large`` marks
    dense sketches, which keep only their registers.
    """

    registers: np.ndarray
    listed: np.ndarray
    newly_listed: np.ndarray
    is_large: np.ndarray
    grew: np.ndarray
    # Per update since the last checkpoint: index, hops, hash count, ``_summarize_registers`` pair.
    growth: np.ndarray


def sketch_checksum_sql(sketch: str, sketch_bits: int = SKETCH_BITS) -> str:
    """Return SQL for a checksum that changes whenever a union modifies a Spark HLL sketch.

    A sparse sketch lists its items, so each new one raises the estimate. A dense sketch, identified
    by its first byte, ends with its registers, which can change without raising the estimate.
    """
    register_hash = f"xxhash64(substring({sketch}, -{1 << sketch_bits}))"
    return f"IF(substring({sketch}, 1, 1) = X'0A', {register_hash}, hll_sketch_estimate({sketch}))"


def reach_by_distance(
    graph: Graph, max_hops: int | None = None, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Return ``(id, hops, n)``, the estimated number of vertices at distance ``hops`` to ``id``.

    Distances with no vertices are omitted.
    """
    send = partial(_send_sketch_updates, bits=sketch_bits)
    updates = [
        graph.vertices.selectExpr("id", "0 AS hops", "1L AS listed", "X'' AS head")
    ]
    edges = graph.proper_edges().select("src", "dst")
    # A compressed register takes less than half a byte.
    with TiledGraph(edges, graph.vertices, 2**sketch_bits // 2, close_groups) as tiled:
        hash_col = F.substring(F.hll_sketch_agg("id", sketch_bits), 9, 4).alias("hash")
        state = tiled.start(
            partial(_init_sketches, bits=sketch_bits),
            tiled.ids.groupBy("id").agg(hash_col),
        )
        start_hop, n_active = 0, tiled.n_vertices
        while n_active and start_hop != max_hops:
            end_hop = start_hop + (
                SPARSE_HOPS if n_active * SPARSE_HOPS < tiled.n_vertices else 1
            )
            end_hop = end_hop if max_hops is None else min(end_hop, max_hops)
            merge_fns = (
                partial(_merge_sketches, bits=sketch_bits, hops=hop + 1)
                for hop in range(start_hop, end_hop)
            )
            state, (n_active,) = tiled.advance(
                state,
                [Exchange(send, merge_fn) for merge_fn in merge_fns],
                prepare=lambda sketches: _SketchState(*sketches)._replace(
                    growth=np.empty((5, 0))
                ),
                measure=lambda sketches: [sketches.grew.sum()],
            )
            schema = "id bigint, hops int, listed bigint, head binary"
            updates.append(
                tiled.rows(state, partial(_to_growth_columns, bits=sketch_bits), schema)
            )
            start_hop = end_hop
    # The estimator reads only the sketch header, so the registers can be zero-filled.
    padded_sketch = f"concat(head, unhex(repeat('00', {1 << sketch_bits})))"
    sizes = union_by_name(*updates).selectExpr(
        "id",
        "hops",
        f"IF(listed > 0, listed, hll_sketch_estimate({padded_sketch})) AS size",
    )
    window = (
        "PARTITION BY id ORDER BY hops ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    counts = sizes.selectExpr(
        "id", "hops", f"size - coalesce(max(size) OVER ({window}), 0) AS n"
    )
    return counts.filter("n > 0")


def hop_plot(graph: Graph, max_hops: int = 12) -> DataFrame:
    """Return ``(hops, n_pairs)``, the estimated number of ordered pairs within each distance.

    Covers distances up to ``max_hops`` and includes self-pairs. The effective diameter is where
    the curve levels off.
    """
    counts = reach_by_distance(graph, max_hops).selectExpr(
        "hops", "CAST(n AS decimal(28)) AS n"
    )
    per_distance = counts.groupBy("hops").agg(F.sum("n").alias("n"))
    cumulative_sums = (
        f"{hops}, double(sum(IF(hops <= {hops}, n, 0)))"
        for hops in range(1, max_hops + 1)
    )
    plot = per_distance.selectExpr(
        f"stack({max_hops}, {', '.join(cumulative_sums)}) AS (hops, n_pairs)"
    )
    return plot.fillna(0.0)


def harmonic_centrality(graph: Graph) -> DataFrame:
    """Return ``(id, centrality)``, the estimated sum of 1 / distance over upstream vertices."""
    centrality = F.expr("sum(IF(hops = 0, 0, n / hops)) AS centrality")
    return reach_by_distance(graph).groupBy("id").agg(centrality)


def _init_sketches(block: Block, given: pa.Table, bits: int) -> _SketchState:
    n = len(block.ids)
    entries = np.arange(n) << _HASH_BITS | np.frombuffer(
        b"".join(given["hash"].to_pylist()), "<u4"
    )
    registers = np.zeros((n, 1 << bits), np.uint8)
    _update_registers(registers, entries, bits)
    changed = np.ones(n, bool)
    return _SketchState(
        _compress_registers(registers),
        entries,
        entries,
        ~changed,
        changed,
        np.empty((5, 0)),
    )


def _send_sketch_updates(block: Block, state: Arrays, bits: int) -> Messages:
    """Send new hashes for sparse sketches, and registers for dense sketches that changed."""
    sketches = _SketchState(*state)
    sends_registers = sketches.is_large & sketches.grew
    if sends_registers.any():
        registers = _decompress_registers(sketches.registers, len(block.ids), bits)
    n_new = np.bincount(sketches.newly_listed >> _HASH_BITS, minlength=len(block.ids))
    end_offsets = n_new.cumsum()
    for dst_block, tile in block.tiles.items():
        active = sketches.grew[tile.sources]
        if not active.any():
            continue
        sources = tile.sources[active]
        targets = tile.reached[tile.slots[active]].astype(np.int64)
        counts = n_new[sources]
        entry_idx = np.repeat(
            end_offsets[sources] - counts.cumsum(), counts
        ) + np.arange(counts.sum())
        entries = (
            np.repeat(targets, counts) << _HASH_BITS
            | sketches.newly_listed[entry_idx] & _HASH_MASK
        )
        is_dense = sends_registers[sources]
        receivers = targets[is_dense]
        merged = np.empty(0, np.uint8)
        if is_dense.any():
            receivers, merged = _merge_registers_by_target(
                receivers, registers[sources[is_dense]]
            )
        yield dst_block, (_distinct(entries), receivers, _compress_registers(merged))


def _merge_registers_by_target(
    targets: np.ndarray, registers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Take the register-wise maximum per target by tree reduction. ``targets`` must be sorted."""
    ranks = np.arange(len(targets)) - np.searchsorted(targets, targets)
    for stride in 1 << np.arange(int(ranks.max()).bit_length()):
        right = np.flatnonzero(ranks % (2 * stride) == stride)
        registers[right - stride] = np.maximum(
            registers[right - stride], registers[right]
        )
    return targets[ranks == 0], registers[ranks == 0]


def _merge_sketches(
    block: Block, state: Arrays, mail: Messages, bits: int, hops: int
) -> _SketchState:
    sketches, n, mail = _SketchState(*state), len(block.ids), list(mail)
    changed = np.zeros(n, bool)
    if not mail:
        return sketches._replace(newly_listed=sketches.listed[:0], grew=changed)
    registers, is_dense = (
        _decompress_registers(sketches.registers, n, bits),
        sketches.is_large.copy(),
    )
    for _, (entries, receivers, compressed) in mail:
        changed[_update_registers(registers, entries, bits)] = True
        current = registers[receivers]
        incoming = _decompress_registers(compressed, len(receivers), bits)
        changed[receivers] |= (incoming > current).any(axis=1)
        registers[receivers] = np.maximum(current, incoming, out=current)
        is_dense[receivers] = True

    entry_arrays = [sketches.listed, *(entries for _, (entries, _, _) in mail)]
    sparse_entries = _distinct(
        np.concatenate(
            [entries[~is_dense[entries >> _HASH_BITS]] for entries in entry_arrays]
        )
    )
    counts = np.bincount(sparse_entries >> _HASH_BITS, minlength=n)
    # Switch from sparse to dense at the same threshold as Spark's built-in sketches.
    is_dense |= counts > (3 << bits - 5 if bits >= 8 else 7)
    sparse_entries = sparse_entries[~is_dense[sparse_entries >> _HASH_BITS]]
    new_entries = sparse_entries[
        ~np.isin(sparse_entries, sketches.listed, assume_unique=True)
    ]
    changed[new_entries >> _HASH_BITS] = True
    changed |= is_dense & ~sketches.is_large

    vertex_idx = np.flatnonzero(changed)
    updates = (
        vertex_idx,
        np.full(len(vertex_idx), hops),
        (counts * ~is_dense)[vertex_idx],
    )
    growth = np.hstack(
        [
            sketches.growth,
            np.vstack([*updates, *_summarize_registers(registers[vertex_idx])]),
        ]
    )
    return _SketchState(
        _compress_registers(registers),
        sparse_entries,
        new_entries,
        is_dense,
        changed,
        growth,
    )


def _update_registers(
    registers: np.ndarray, entries: np.ndarray, bits: int
) -> np.ndarray:
    """Apply ``entries`` to the registers in place and return the indices of changed vertices."""
    vertex_idx = entries >> _HASH_BITS
    hashes = entries & _HASH_MASK
    register_idx = vertex_idx << bits | hashes % (1 << bits)
    flat = registers.reshape(-1)
    values = (hashes >> _ADDRESS_BITS).astype(np.uint8)
    changed_idx = vertex_idx[values > flat[register_idx]]
    np.maximum.at(flat, register_idx, values)
    return changed_idx


def _summarize_registers(registers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the HLL estimator inputs: the sum of 2 ** -register and the zero-register count."""
    inverse_sums, zero_counts = np.empty((2, len(registers)))
    for start in range(0, len(registers), 256):
        rows = slice(start, start + 256)
        inverse_sums[rows] = np.exp2(-registers[rows].astype(np.float32)).sum(
            axis=1, dtype=float
        )
        zero_counts[rows] = (registers[rows] == 0).sum(axis=1)
    return inverse_sums, zero_counts


def _to_growth_columns(block: Block, state: Arrays, bits: int) -> dict:
    """Convert updates to columns. ``head`` is the header of a DataSketches HLL_8 union result."""
    vertex_idx, hops, hash_counts, inverse_sums, zero_counts = _SketchState(
        *state
    ).growth
    headers = np.zeros(len(vertex_idx), "8u1, <f8, <f8, <f8, <i4, <i4")
    headers["f0"], headers["f2"], headers["f4"] = (
        (10, 1, 7, bits, 0, 16, 0, 10),
        inverse_sums,
        zero_counts,
    )
    return {
        "id": block.ids[vertex_idx.astype(np.intp)],
        "hops": hops.astype(np.int32),
        "listed": hash_counts.astype(np.int64),
        "head": pa.array(
            headers.view("V40").tolist(), pa.binary(), mask=hash_counts > 0
        ),
    }


def _distinct(entries: np.ndarray) -> np.ndarray:
    entries = np.sort(entries)
    return entries[np.diff(entries, prepend=-1) > 0]


def _compress_registers(registers: np.ndarray) -> np.ndarray:
    return np.frombuffer(pa.compress(registers.reshape(-1), "zstd"), np.uint8)


def _decompress_registers(compressed: np.ndarray, n: int, bits: int) -> np.ndarray:
    registers = np.frombuffer(pa.decompress(compressed, n << bits, "zstd"), np.uint8)
    return registers.reshape(n, 1 << bits)

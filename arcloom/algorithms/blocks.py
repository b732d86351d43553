"""Biconnected components, bridges and cut vertices, computed without depth-first search.

Implements Tarjan and Vishkin (1985). Given any spanning forest, two tree links are connected in an
auxiliary graph when they are known to share a cycle. The connected components of that graph are
the biconnected components (blocks).

The links are partitioned into tiles once, and every full scan of the links reuses those tiles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from arcloom.algorithms.components import compute_contractions
from arcloom.algorithms.forests import Forest
from arcloom.algorithms.paths import search_trees
from arcloom.algorithms.search import HOPS_ON_TILES, HOPS_PER_CHECKPOINT
from arcloom.algorithms.tiles import (
    Arrays,
    Block,
    Exchange,
    Messages,
    TiledGraph,
    receive_target_values,
    concat_int_arrays,
    shown,
)
from arcloom.functions.arrays import xxhash64
from arcloom.functions.columns import exprs
from arcloom.graph import Graph, symmetrize_links
from arcloom.operators.joins import join_endpoint_attributes, lookup, union_by_name
from arcloom.operators.modules import resolve_labels
from arcloom.operators.ordering import with_prefix_aggregates, sort_with_positions
from arcloom.sources.scratch import MaterializedTable, materialize

_EDGE_SCHEMA = "src bigint, dst bigint"
_UNREACHED, _FRONTIER, _PASSED = range(3)


def biconnected_blocks(graph: Graph) -> DataFrame:
    """Return ``(lo, hi, block_lo, block_hi, n_links, lo_cut, hi_cut)`` per simple-graph link.

    Two links share a block if they lie on a common cycle. A block is identified by its smallest
    link, and a single-link block is a bridge. A cut vertex has links in more than one block.
    """
    with TiledGraph(
        symmetrize_links(graph.links()), graph.vertices, value_bytes=32
    ) as tiled:
        links = _label_links(tiled, _label_nodes(tiled, _build_spanning_forest(tiled)))
    agg_exprs = exprs("min(struct(lo, hi)) AS first", "sum(n_led) AS n")
    blocks = links.filter("n_led > 0").groupBy("label").agg(*agg_exprs)
    block_cols = ("first.lo AS block_lo", "first.hi AS block_hi", "n AS n_links")
    return lookup(links, blocks, "label").selectExpr(
        "lo", "hi", *block_cols, "lo_cut", "hi_cut"
    )


def _contract_graph(
    tiled: TiledGraph, state: MaterializedTable
) -> tuple[DataFrame, DataFrame]:
    """Propagate minimum labels a few hops; return ``(id, label)`` and the edges between labels.

    ``state`` must start with a unique label per vertex and a bitmask of the edges to include.
    """
    state, _ = tiled.advance(
        state, [Exchange(shown, _update_min_labels)] * HOPS_PER_CHECKPOINT
    )
    labels = tiled.rows(
        state,
        lambda block, arrays: {"id": block.ids, "label": arrays[0]},
        "id bigint, label bigint",
    )
    return labels, tiled.rows(
        state,
        _to_edge_columns,
        _EDGE_SCHEMA,
        [Exchange(shown, _find_cross_label_edges)],
    )


def _init_labels(block: Block, edge_mask: np.ndarray | bool = True) -> Arrays:
    """Return hashed ids as labels, and the packed edge mask.

    The hash is a bijection on 64-bit integers, so the labels are unique.
    """
    return xxhash64(block.ids), np.packbits(np.full(block.degrees().sum(), edge_mask))


def _receive_masked_labels(block: Block, state: Arrays, mail: Messages) -> Arrays:
    src_idx, labels = receive_target_values(block, mail)
    edge_mask = np.unpackbits(state[1], count=len(src_idx)).view(bool)
    return src_idx[edge_mask], labels[edge_mask]


def _update_min_labels(block: Block, state: Arrays, mail: Messages) -> Arrays:
    labels = state[0].copy()
    np.minimum.at(labels, *_receive_masked_labels(block, state, mail))
    return labels, state[1]


def _find_cross_label_edges(block: Block, state: Arrays, mail: Messages) -> Arrays:
    src_idx, dst_labels = _receive_masked_labels(block, state, mail)
    src_labels = state[0][src_idx]
    return src_labels[src_labels < dst_labels], dst_labels[src_labels < dst_labels]


def _to_edge_columns(_: Block, ends: Arrays) -> dict:
    return {"src": ends[0], "dst": ends[1]}


def _build_spanning_forest(tiled: TiledGraph) -> Forest:
    """Build a BFS spanning forest, so that no non-tree link connects a vertex to an ancestor."""
    labels, contracted_edges = _contract_graph(
        tiled, tiled.start(lambda block, _: _init_labels(block), tiled.ids)
    )
    components = resolve_labels(
        tiled.ids, [labels, *compute_contractions(contracted_edges)]
    )
    state = tiled.start(
        _init_bfs_state, components.groupBy("label").agg(*exprs("min(id) AS id"))
    )
    for _ in range(0, HOPS_ON_TILES, HOPS_PER_CHECKPOINT):
        state, frontier_size = tiled.advance(
            state,
            [Exchange(_send_parent_candidates, _assign_parents)] * HOPS_PER_CHECKPOINT,
            measure=lambda arrays: [(arrays[0] == _FRONTIER).sum()],
        )
        if not frontier_size.any():
            break
    nodes = tiled.rows(
        state,
        lambda block, arrays: {
            "id": block.ids,
            "status": arrays[0],
            "parent": arrays[1],
        },
        "id bigint, status tinyint, parent bigint",
    )
    trees = nodes.filter(f"status <> {_UNREACHED}").selectExpr(
        "id", "nullif(parent, id) AS parent"
    )
    if not frontier_size.any():
        return Forest(trees)
    remaining_edges = tiled.rows(
        state,
        _to_edge_columns,
        _EDGE_SCHEMA,
        [Exchange(_send_status, _find_edges_to_unvisited)],
    )
    # The trees are in different components, so the rest of the BFS can share a single landmark.
    frontier = nodes.filter(f"status = {_FRONTIER}").selectExpr("0L AS landmark", "id")
    remaining_nodes = search_trees(remaining_edges, frontier).filter("hops > 0")
    return Forest(union_by_name(trees, remaining_nodes.select("id", "parent")))


def _init_bfs_state(block: Block, roots: pa.Table) -> Arrays:
    """Return each vertex's initial status and parent. The parent defaults to the vertex itself."""
    is_root = np.isin(block.ids, roots["id"].to_numpy())
    return np.where(is_root, _FRONTIER, _UNREACHED).astype(np.int8), block.ids


def _send_parent_candidates(block: Block, state: Arrays) -> Messages:
    for dst_block, tile in block.tiles.items():
        active = np.flatnonzero(state[0][tile.sources] == _FRONTIER)
        slots, first_idx = np.unique(tile.slots[active], return_index=True)
        yield dst_block, (tile.marks(slots), block.ids[tile.sources[active[first_idx]]])


def _assign_parents(_: Block, state: Arrays, mail: Messages) -> Arrays:
    status = np.where(state[0] == _FRONTIER, _PASSED, state[0])
    parents = state[1].copy()
    for _, (bitmask, candidates) in mail:
        vertex_idx = np.flatnonzero(np.unpackbits(bitmask))
        is_new = status[vertex_idx] == _UNREACHED
        status[vertex_idx[is_new]], parents[vertex_idx[is_new]] = (
            _FRONTIER,
            candidates[is_new],
        )
    return status, parents


def _send_status(block: Block, state: Arrays) -> Messages:
    return _send_state_columns(block, [block.ids, state[0]])


def _find_edges_to_unvisited(block: Block, state: Arrays, mail: Messages) -> Arrays:
    src_idx, dst_ids, status = _receive_state_columns(block, mail, 2)
    return block.ids[src_idx[status == _UNREACHED]], dst_ids[status == _UNREACHED]


def _send_state_columns(block: Block, state: Arrays) -> Messages:
    return shown(block, [np.column_stack(state)])


def _receive_state_columns(block: Block, mail: Messages, n_columns: int) -> Arrays:
    """Return each edge's source index, followed by the state columns sent by its target."""
    rows = [columns[block.tiles[dst_block].slots] for dst_block, (columns,) in mail]
    src_idx = concat_int_arrays([tile.sources for tile in block.tiles.values()])
    return src_idx, *np.concatenate([np.empty((0, n_columns), np.int64), *rows]).T


def _assign_preorder_ranges(forest: Forest) -> DataFrame:
    """Return ``(id, parent, first, last)``, the inclusive preorder range of each subtree."""
    sizes = forest.over_subtrees(
        forest.nodes.selectExpr("id", "1L AS size"), size="sum"
    )
    nodes = materialize(forest.nodes.join(sizes, "id"))
    children = sort_with_positions(nodes.filter("parent IS NOT NULL"), ["parent", "id"])
    ranked = with_prefix_aggregates(
        children, "parent", "place", {"elder": ("sum", "size")}
    )
    offsets = union_by_name(
        ranked.selectExpr("id", "elder + 1 AS first"),
        nodes.filter("parent IS NULL").selectExpr("id", "0L AS first"),
    )
    preorder = forest.over_root_paths(offsets, first="sum")
    return materialize(
        nodes.join(preorder, "id").selectExpr(
            "id", "parent", "first", "first + size - 1 AS last"
        )
    )


def _init_tree_state(
    tiled: TiledGraph, nodes: DataFrame, column: str
) -> MaterializedTable:
    """Initialize the state with ids, parents and ``column``. A root is its own parent."""
    return tiled.start(
        lambda _, table: [table[name].to_numpy() for name in ("id", "parent", column)],
        nodes.selectExpr("id", "coalesce(parent, id) AS parent", column),
    )


def _label_nodes(tiled: TiledGraph, forest: Forest) -> DataFrame:
    """Return ``(id, parent, label)``, labelling each node by the block of its parent link."""
    nodes = _assign_preorder_ranges(forest)
    state = _init_tree_state(tiled, nodes, "first")
    state, _ = tiled.advance(
        state, [Exchange(_send_state_columns, _process_non_tree_links)]
    )
    bounds = tiled.rows(
        state,
        lambda block, arrays: {"id": block.ids, "low": arrays[2], "high": arrays[3]},
        "id bigint, low bigint, high bigint",
    )
    subtrees = forest.over_subtrees(bounds, low="min", high="max").join(
        forest.nodes, "id"
    )

    # A non-tree link forms a cycle with the parent links of both endpoints. A link from a child's
    # subtree to outside its parent's subtree forms one with the parent links of child and parent.
    labels, cross_edges = _contract_graph(tiled, state)
    children = subtrees.filter("parent IS NOT NULL").join(labels, "id")
    parents = nodes.join(labels, "id")
    parent_merges = join_endpoint_attributes(
        children, parents, "first", "last", "label", ends=["parent"]
    ).filter("low < parent_first OR high > parent_last")
    contractions = compute_contractions(
        cross_edges.union(parent_merges.select("label", "parent_label"))
    )
    return forest.nodes.join(resolve_labels(tiled.ids, [labels, *contractions]), "id")


def _process_non_tree_links(block: Block, state: Arrays, mail: Messages) -> Arrays:
    """Return initial labels, a mask of non-tree links, and the min and max preorder they reach."""
    ids, parents, preorder = state
    src_idx, dst_ids, dst_parents, dst_preorder = _receive_state_columns(
        block, mail, len(state)
    )
    is_non_tree = (parents[src_idx] != dst_ids) & (dst_parents != ids[src_idx])
    low, high = preorder.copy(), preorder.copy()
    np.minimum.at(low, src_idx[is_non_tree], dst_preorder[is_non_tree])
    np.maximum.at(high, src_idx[is_non_tree], dst_preorder[is_non_tree])
    return *_init_labels(block, is_non_tree), low, high


def _label_links(tiled: TiledGraph, nodes: DataFrame) -> DataFrame:
    """Return ``(lo, hi, label, lo_cut, hi_cut, n_led)`` for each link.

    ``n_led`` is a partial count: within each task, the first link of a label holds that label's
    link count and the others hold 0.
    """
    return tiled.rows(
        _init_tree_state(tiled, nodes, "label"),
        _to_link_columns,
        "lo bigint, hi bigint, label bigint, lo_cut boolean, hi_cut boolean, n_led bigint",
        [
            Exchange(_send_state_columns, _mark_cut_vertices),
            Exchange(_send_state_columns, _list_links),
        ],
    )


def _mark_cut_vertices(block: Block, state: Arrays, mail: Messages) -> Arrays:
    """Flag vertices whose links have more than one distinct label.

    A tree link takes the child's label; a non-tree link takes the label its endpoints share.
    """
    ids, _, labels = state
    src_idx, _, dst_parents, dst_labels = _receive_state_columns(
        block, mail, len(state)
    )
    link_labels = np.where(dst_parents == ids[src_idx], dst_labels, labels[src_idx])
    reference_labels = labels.copy()
    is_cut = np.zeros(len(ids), bool)
    reference_labels[src_idx] = link_labels
    is_cut[src_idx[link_labels != reference_labels[src_idx]]] = True
    return *state, is_cut


def _list_links(block: Block, state: Arrays, mail: Messages) -> Arrays:
    ids, _, labels, is_cut = state
    src_idx, hi, hi_parents, hi_labels, hi_cut = _receive_state_columns(
        block, mail, len(state)
    )
    lo = ids[src_idx]
    link_labels = np.where(hi_parents == lo, hi_labels, labels[src_idx])
    return [
        column[lo < hi] for column in (lo, hi, link_labels, is_cut[src_idx], hi_cut > 0)
    ]


def _to_link_columns(_: Block, links: Arrays) -> dict:
    lo, hi, labels = links[:3]
    order = np.lexsort((hi, lo))
    partial_counts = np.zeros(len(lo), np.int64)
    _, first_idx, counts = np.unique(
        labels[order], return_index=True, return_counts=True
    )
    partial_counts[first_idx] = counts
    names = ("lo", "hi", "label", "lo_cut", "hi_cut")
    return {name: column[order] for name, column in zip(names, links)} | {
        "n_led": partial_counts
    }

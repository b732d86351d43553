"""Jaccard similarity self-join on word n-gram sets, using MinHash LSH banding.

Texts with identical words are deduplicated first. The distinct texts are shuffled by band hash,
and any two that share a band form a candidate pair. Each candidate is verified on its full n-gram
sets and becomes a link if it meets the threshold, so there are no false positives. The false
negative probability is at most ``1 - recall``, and much lower above the threshold.

Candidate pairs are never materialised as rows, because their number is quadratic in the size of a
near-duplicate bucket. Instead, texts are grouped by leader, which co-locates members of the same
bucket, and each leader group is partitioned into blocks of bounded size. A tile is a pair of
blocks, and a text is replicated only to tiles where it has a candidate. Each pair is therefore
verified in exactly one tile, and a skewed bucket is spread across many tiles.

Texts in a leader group that spans many blocks are first compared with the group's centroid.
Jaccard distance is a metric, so all texts within half the maximum distance of the centroid are
linked to each other. Links within this core are counted without any pairwise comparison.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcloom.algorithms.components import compute_component_labels
from arcloom.functions.columns import exprs
from arcloom.llm import arrays
from arcloom.llm.minhash import Banding, compute_band_hashes, compute_shingle_bounds
from arcloom.llm.runtime import (
    get_group_size_limit,
    select_id_and_text,
    join_stored_table,
    store,
)
from arcloom.llm.words import NON_WHITESPACE, Words
from arcloom.operators.joins import lookup, union_by_name
from arcloom.operators.ordering import explode_range, top_n_per_group
from arcloom.sources.scratch import MaterializedTable
from arcloom.sources.tasks import Batches, map_batches

# The checksum distinguishes different texts that share an id.
_ROW_KEYS = ["doc_id", "checksum"]
_BLOCK_KEYS = ["leader", "part"]
_TILE_KEYS = ["low_block", "high_block"]

# For leader groups with fewer blocks, verifying all tiles is faster than finding the core.
MIN_LARGE_GROUP_BLOCKS = 3
# Texts sampled per leader group. The centroid is the set of n-grams found in a majority of them.
CENTROID_SAMPLE_SIZE = 9


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for the similarity criterion, target recall and approximate block size.

    Texts are split into words on ASCII whitespace, with A-Z lowercased.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.99999
    max_hashes: int = 240
    texts_per_block: int = 1024
    words_per_block: int = 1 << 19


def cluster_by_similarity(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster ``docs`` and return ``(doc_id, class_id, n_links, n_copies)`` for each row.

    A cluster is a connected component of the links, and ``class_id`` is its smallest id.
    ``n_links`` counts the other rows that meet the threshold, of which ``n_copies`` have
    identical words.

    A text with fewer than n words is a single n-gram, so null, empty and blank texts are duplicates
    of each other. Long texts are compared in full. Repeated rows count as duplicates, and rows that
    share an id share a cluster. Rows with a null id get no cluster and no links.
    """
    join = _BandedJoin(docs, similarity)
    blocks = join.blocks(join.members)
    if blocks["most_parts"] >= MIN_LARGE_GROUP_BLOCKS:
        cores = join.cores(blocks)
        link_counts = join.tally_outside(join.members, cores).unionByName(
            cores.drop("group")
        )
    else:
        link_counts = join.tally(blocks)
    link_totals = link_counts.groupBy(*_ROW_KEYS).agg(F.sum("n_links").alias("n"))
    per_text = join.classes(link_counts).join(link_totals, _ROW_KEYS, "left")
    return join.for_each_row(
        per_text.select("digest", "class_id", "n_rows", "n")
    ).selectExpr(
        "doc_id",
        "class_id",
        "coalesce(n, 0) + coalesce(n_rows - 1, 0) AS n_links",
        "coalesce(n_rows - 1, 0) AS n_copies",
    )


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``(doc_id, class_id)`` as in ``cluster_by_similarity``, without counting links.

    Counting must verify every pair outside a leader group's core, but clustering does not. Each
    block is first compared only with its group's first block, which connects most of the group in
    linear time. Buckets with remaining tiles are then fully verified, skipping pairs that are
    already in the same large cluster.
    """
    join = _BandedJoin(docs, similarity)
    blocks = join.blocks(join.members)
    first_block_filter = (
        "IF(leader = other_leader, part = 0 OR other_first, part = 0 AND other_first)"
    )
    link_counts = join.tally(blocks, first_block_filter)
    if blocks["most_parts"] > 1:
        clusters = store(join.classes(link_counts).select(*_ROW_KEYS, "class_id")).rows
        large_clusters = (
            clusters.groupBy("class_id")
            .count()
            .filter(f"count > {join.texts_per_block // 2}")
        )
        pending_buckets = blocks.rows.filter("part > 0").select("bucket").distinct()
        members = lookup(join.members, pending_buckets, "bucket")
        clustered = lookup(clusters, large_clusters, "class_id").withColumnRenamed(
            "class_id", "group"
        )
        link_counts = link_counts.union(join.tally_outside(members, clustered))
    return join.for_each_row(join.classes(link_counts).select("digest", "class_id"))


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``(left_id, right_id, similarity)`` for each similar pair of distinct texts.

    Exact duplicates are represented by their smallest id. Unlike ``cluster_by_similarity``, the
    output is quadratic in the size of a near-duplicate group. Edge cases are handled the same way.
    """
    join = _BandedJoin(docs, similarity)
    tiles = join.tiles(join.blocks(join.members))
    list_pairs = partial(_list_pairs, similarity=similarity)
    return map_batches(
        tiles, list_pairs, "left_id long, right_id long, similarity double"
    )


class _BandedJoin:
    """Stages of the LSH self-join. ``members`` holds the texts in non-singleton buckets.

    The ``led`` column identifies a bucket's leader: its member with the smallest hashed id.
    """

    def __init__(self, docs: DataFrame, similarity: SimilarityConfig) -> None:
        self._similarity = similarity
        self._texts = select_id_and_text(docs).selectExpr("*", "hash(text) AS checksum")
        banding = Banding.for_recall(
            similarity.threshold, similarity.recall, similarity.max_hashes
        )
        signatures = map_batches(
            self._texts,
            partial(_compute_signatures, n=similarity.n, banding=banding),
            "doc_id long, checksum int, digest string, n_words long, bands array<long>",
        )
        self._signed = store(
            signatures.withColumn("digest", F.expr("nvl2(doc_id, digest, NULL)"))
        ).rows
        first_expr = "min(struct(doc_id, checksum, n_words, bands)) AS first"
        groups = self._signed.filter("digest IS NOT NULL").groupBy("digest")
        self._distinct = store(
            groups.agg(*exprs(first_expr, "count(*) AS n_rows")).select(
                "digest", "n_rows", "first.*"
            )
        ).rows

        banded = self._distinct.selectExpr(
            *_ROW_KEYS, "n_words", "explode(bands) AS bucket"
        )
        buckets = banded.groupBy("bucket").agg(
            *exprs("count(*) AS n", "min(xxhash64(doc_id)) AS led")
        )
        candidates = lookup(banded, buckets.filter("n > 1"), "bucket")
        members = store(candidates, n_texts="approx_count_distinct(doc_id)")
        self.members = members.rows
        self.texts_per_block = get_group_size_limit(
            docs.sparkSession, members["n_texts"], similarity.texts_per_block
        )

    def blocks(self, members: DataFrame) -> MaterializedTable:
        """Assign texts to blocks, returning ``(doc_id, checksum, bucket, leader, part)``.

        ``(leader, part)`` is the block key. Each text takes the minimum leader across its buckets,
        so most members of a bucket get the same leader.
        """
        words_per_block = self._similarity.words_per_block
        load_expr = (
            f"greatest(1 / {self.texts_per_block}, max(n_words) / {words_per_block})"
        )
        text_leaders = members.groupBy(*_ROW_KEYS).agg(
            *exprs("min(led) AS leader", f"bigint({load_expr} * 1e6) AS millionths")
        )
        block_counts = text_leaders.groupBy("leader").agg(
            F.expr("sum(millionths) DIV 1000000 + 1 AS parts")
        )
        blocks = lookup(text_leaders, block_counts, "leader").selectExpr(
            *_ROW_KEYS, "leader", "pmod(xxhash64(doc_id, checksum), parts) AS part"
        )
        assignments = members.select(*_ROW_KEYS, "bucket").join(blocks, _ROW_KEYS)
        return store(assignments, most_parts="coalesce(max(part) + 1, 0)")

    def cores(self, blocks: MaterializedTable) -> DataFrame:
        """Return ``(doc_id, checksum, group, n_links, root)`` for each large leader group's core.

        A small sample from the group's first block is replicated to all of its blocks, so they
        compute the same centroid.
        """
        block_counts = blocks.rows.groupBy("leader").agg(
            F.expr("max(part) + 1 AS parts")
        )
        large_groups = lookup(
            blocks.rows,
            block_counts.filter(f"parts >= {MIN_LARGE_GROUP_BLOCKS}"),
            "leader",
        )
        row_counts = self._distinct.select(*_ROW_KEYS, "n_rows")
        candidates = store(
            large_groups.drop("bucket").distinct().join(row_counts, _ROW_KEYS)
        )
        texts = store(
            join_stored_table(self._texts, candidates, _ROW_KEYS).dropDuplicates(
                _ROW_KEYS
            )
        )

        first_block = texts.rows.filter("part = 0").drop("part")
        sample = top_n_per_group(
            first_block, ["leader"], "checksum, doc_id", CENTROID_SAMPLE_SIZE
        )
        replicated = explode_range(sample, "parts", "nth").selectExpr(
            *first_block.columns, "nth - 1 AS part"
        )
        combined = union_by_name(
            texts.rows.withColumn("votes", F.lit(0)),
            replicated.withColumn("votes", F.lit(1)),
        )
        core_members = store(
            map_batches(
                combined.repartition(*_BLOCK_KEYS).sortWithinPartitions(*_BLOCK_KEYS),
                partial(_check_near_centroid, similarity=self._similarity),
                "doc_id long, checksum int, leader long, n_rows long",
            )
        ).rows
        texts.discard()
        totals = core_members.groupBy("leader").agg(
            *exprs("sum(n_rows) AS n", "min(doc_id) AS root")
        )
        return lookup(core_members, totals, "leader").selectExpr(
            *_ROW_KEYS, "leader AS group", "n - n_rows AS n_links", "root"
        )

    def tiles(
        self, blocks: MaterializedTable, tile_filter: str | None = None
    ) -> DataFrame:
        """Replicate each text to every selected tile where it has candidates, sorted by tile.

        ``tile_filter`` is a SQL predicate over the text's block key, ``other_leader`` and
        ``other_first`` (whether the other block is the first in its group). It can therefore prune
        all of a group's later blocks without enumerating them. A bucket's blocks are encoded as
        bitmasks, 64 per span. The masks of a text's buckets are ORed together before being
        exploded, so each block appears once per text.
        """
        join_keys = ["bucket", "other_leader", "other_first"]
        span_columns = exprs(
            "leader AS other_leader", "part = 0 AS other_first", "part DIV 64 AS span"
        )
        parts_mask = F.expr("bit_or(shiftleft(1L, int(part % 64))) AS parts")
        other_blocks = blocks.rows.groupBy("bucket", *span_columns).agg(parts_mask)
        if tile_filter:
            other_blocks = store(other_blocks).rows
            filtered = lookup(
                blocks.rows, other_blocks.select(*join_keys).distinct(), "bucket"
            ).filter(tile_filter)
            block_pairs = lookup(filtered, other_blocks, join_keys)
        else:
            block_pairs = lookup(blocks.rows, other_blocks, "bucket")
        block_id = F.expr("xxhash64(leader, part) AS block")
        set_bits_expr = (
            "explode(filter(sequence(0, 63), at -> getbit(parts, at) = 1)) AS at"
        )
        routes = store(
            block_pairs.groupBy(*_ROW_KEYS, block_id, "other_leader", "span")
            .agg(F.bit_or("parts").alias("parts"))
            .selectExpr("*", set_bits_expr)
            .groupBy(*_ROW_KEYS, "block")
            .agg(
                F.expr("collect_set(xxhash64(other_leader, 64 * span + at)) AS others")
            )
            .join(self._distinct.select(*_ROW_KEYS, "n_rows", "bands"), _ROW_KEYS)
        )
        return (
            self._texts.join(routes.rows, _ROW_KEYS)
            .dropDuplicates(_ROW_KEYS)
            .selectExpr(
                *_ROW_KEYS,
                "text",
                "n_rows",
                "bands",
                "block",
                "explode(others) AS other",
            )
            .withColumn("low_block", F.least("block", "other"))
            .withColumn("high_block", F.greatest("block", "other"))
            .repartition(*_TILE_KEYS)
            .sortWithinPartitions(*_TILE_KEYS)
        )

    def tally(
        self, blocks: MaterializedTable, tile_filter: str | None = None
    ) -> DataFrame:
        """Verify the selected tiles and return ``(doc_id, checksum, n_links, root)`` rows for each."""
        count_links = partial(_count_links, similarity=self._similarity)
        schema = "doc_id long, checksum int, n_links long, root long"
        return store(
            map_batches(self.tiles(blocks, tile_filter), count_links, schema)
        ).rows

    def tally_outside(self, members: DataFrame, groups: DataFrame) -> DataFrame:
        """Count links as in ``tally``, skipping pairs within a group ``(doc_id, checksum, group)``."""
        # Give each group dedicated blocks, flagged by setting the low bit of the leader.
        leader = F.expr("nvl2(group, xxhash64(group) | 1, led & -2)")
        grouped = members.join(
            groups.select(*_ROW_KEYS, "group"), _ROW_KEYS, "left"
        ).withColumn("led", leader)
        blocks = self.blocks(store(grouped.drop("group")).rows)
        return self.tally(blocks, "leader <> other_leader OR leader & 1 = 0")

    def classes(self, link_counts: DataFrame) -> DataFrame:
        """Return ``(doc_id, checksum, digest, n_rows, class_id)`` for each distinct text."""
        duplicate_ids = self._signed.groupBy("doc_id").count().filter("count > 1")
        same_id_rows = lookup(self._signed, duplicate_ids, "doc_id").selectExpr(
            "doc_id AS root", "digest"
        )
        same_id_edges = lookup(same_id_rows, self._distinct, "digest").select(
            "doc_id", "root"
        )
        edges = (
            link_counts.select("doc_id", "root").union(same_id_edges).toDF("src", "dst")
        )
        edges = store(edges.filter("src <> dst").distinct()).rows

        vertices = edges.selectExpr("explode(array(src, dst)) AS id").distinct()
        components = compute_component_labels(vertices, edges).withColumnRenamed(
            "id", "doc_id"
        )
        return self._distinct.join(components, "doc_id", "left").selectExpr(
            *_ROW_KEYS, "digest", "n_rows", "coalesce(component, doc_id) AS class_id"
        )

    def for_each_row(self, per_text: DataFrame) -> DataFrame:
        """Return each input row's ``doc_id`` with the ``per_text`` columns, joined on ``digest``."""
        doc_digests = self._signed.select("doc_id", "digest")
        return lookup(doc_digests, per_text, "digest", "left").drop("digest")


def _compute_signatures(batches: Batches, n: int, banding: Banding) -> Batches:
    for batch in arrays.slice_batches(batches, "text"):
        words = Words.split(batch["text"], NON_WHITESPACE)
        bands = compute_band_hashes(words.hashes(), words.offsets, n, banding)
        normalized_texts = words.phrases(words.offsets[:-1], words.counts).to_pylist()
        band_offsets = np.arange(len(batch) + 1, dtype=np.int32) * banding.bands
        yield pa.record_batch(
            {
                **{name: batch[name] for name in _ROW_KEYS},
                "digest": [
                    hashlib.sha256(text).hexdigest() for text in normalized_texts
                ],
                "n_words": words.counts,
                "bands": pa.ListArray.from_arrays(band_offsets, bands.ravel()),
            }
        )


def _iter_groups(batches: Batches, keys: Sequence[str]) -> Batches:
    for batch in arrays.slice_batches_by_group(batches, keys, "text"):
        for start, end in pairwise(
            arrays.group_offsets(*arrays.to_numpy_columns(batch, *keys))
        ):
            yield batch.slice(start, end - start)


def _check_near_centroid(batches: Batches, similarity: SimilarityConfig) -> Batches:
    # The epsilon ensures pairs exactly at the threshold are verified in tiles despite rounding error.
    min_similarity = (1 + similarity.threshold) / 2 + 1e-9
    for block in _iter_groups(batches, _BLOCK_KEYS):
        is_sample = block["votes"].to_numpy() == 1
        is_near = (
            _ShingleSets(block["text"], similarity.n, is_sample).to_centre()
            >= min_similarity
        )
        yield block.select([*_ROW_KEYS, "leader", "n_rows"]).filter(
            is_near & ~is_sample
        )


def _count_links(batches: Batches, similarity: SimilarityConfig) -> Batches:
    """For each linked text in a tile, yield its linked row count and its component's smallest id."""
    for tile in _iter_groups(batches, _TILE_KEYS):
        ids, n_rows = arrays.to_numpy_columns(tile, "doc_id", "n_rows")
        n_links, roots = np.zeros_like(ids), ids.copy()
        for index, matches, _ in _iter_verified_links(tile, similarity):
            n_links[index] += n_rows[matches].sum()
            n_links[matches] += n_rows[index]
            merged_roots = np.unique(np.append(roots[matches], roots[index]))
            roots[np.isin(roots, merged_roots[1:])] = merged_roots[0]
        link_counts = {
            **{name: tile[name] for name in _ROW_KEYS},
            "n_links": n_links,
            "root": roots,
        }
        yield pa.record_batch(link_counts).filter(n_links > 0)


def _list_pairs(batches: Batches, similarity: SimilarityConfig) -> Batches:
    for tile in _iter_groups(batches, _TILE_KEYS):
        ids = tile["doc_id"].to_numpy()
        for index, matches, scores in _iter_verified_links(tile, similarity):
            yield pa.record_batch(
                {
                    "left_id": np.minimum(ids[index], ids[matches]),
                    "right_id": np.maximum(ids[index], ids[matches]),
                    "similarity": scores,
                }
            )


def _iter_verified_links(
    tile: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(index, matching later indices, similarities)`` for each tile row with candidates."""
    block_ids, low_block, high_block = arrays.to_numpy_columns(
        tile, "block", *_TILE_KEYS
    )
    bands = tile["bands"].flatten().to_numpy().reshape(len(tile), -1)
    shingle_sets = _ShingleSets(
        tile["text"], similarity.n, votes=np.ones(len(tile), bool)
    )
    for index in range(len(tile) - 1):
        later_rows = slice(index + 1, None)
        pair_in_tile = (low_block[0] == high_block[0]) | (
            block_ids[later_rows] != block_ids[index]
        )
        shares_band = (bands[later_rows] == bands[index]).any(axis=1)
        candidates = index + 1 + np.flatnonzero(pair_in_tile & shares_band)
        if len(candidates):
            scores = shingle_sets.jaccard(index, candidates)
            is_match = scores >= similarity.threshold
            yield index, candidates[is_match], scores[is_match]


class _ShingleSets:
    """Exact n-gram (shingle) sets for a batch of texts.

    Each set is stored as its symmetric difference from the centroid: the n-grams found in a
    majority of the texts selected by the ``votes`` mask. This preserves pairwise symmetric
    differences and makes near-duplicates cheap to compare.
    """

    def __init__(self, texts: pa.Array, n: int, votes: np.ndarray) -> None:
        shingles, offsets = self._number_shingles(texts, n)
        vocab_size = int(shingles.max()) + 1
        shingle_keys = np.sort(arrays.segment_ids(offsets) * vocab_size + shingles)
        shingle_keys = shingle_keys[arrays.changes(shingle_keys)]
        self._sizes = np.bincount(shingle_keys // vocab_size)

        doc_frequencies = np.bincount(
            shingle_keys[np.repeat(votes, self._sizes)] % vocab_size
        )
        centroid = np.flatnonzero(doc_frequencies * 2 > votes.sum())
        self._centre_size = len(centroid)
        base_keys = np.arange(len(texts) + 1) * vocab_size
        diff_keys = np.setxor1d(
            shingle_keys, (base_keys[:-1, None] + centroid).ravel(), assume_unique=True
        )
        self._apart = diff_keys % vocab_size
        self._offsets = np.searchsorted(diff_keys, base_keys)
        self._n_apart = np.diff(self._offsets)
        self._marks = np.zeros(vocab_size, np.int32)

    @staticmethod
    def _number_shingles(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Dictionary-encode the n-grams as collision-free integer ids."""
        words = Words.split(texts, NON_WHITESPACE)
        word_ids = np.append(
            words.spellings().dictionary_encode().indices, np.int32(-1)
        )
        starts, ends, offsets = compute_shingle_bounds(words.offsets, n)
        columns = [
            word_ids[np.where(starts + i < ends, starts + i, -1)] for i in range(n)
        ]
        shingle_bytes = arrays.to_binary_column(
            np.column_stack(columns), np.arange(len(starts) + 1) * n
        )
        return shingle_bytes.dictionary_encode().indices.to_numpy(), offsets

    def to_centre(self) -> np.ndarray:
        """Return the Jaccard similarity of each text to the centroid."""
        total_size = self._sizes + self._centre_size
        return (total_size - self._n_apart) / (total_size + self._n_apart)

    def jaccard(self, text: int, candidates: np.ndarray) -> np.ndarray:
        """Return the Jaccard similarity of the text at index ``text`` to each of ``candidates``."""
        text_diff = self._apart[self._offsets[text] : self._offsets[text + 1]]
        lengths = self._n_apart[candidates]
        self._marks[text_diff] = 1
        overlap = self._marks[
            self._apart[arrays.expand_ranges(self._offsets[candidates], lengths)]
        ]
        self._marks[text_diff] = 0
        diff_size = (
            len(text_diff)
            + lengths
            - 2 * arrays.segment_sums(overlap, arrays.lengths_to_offsets(lengths))
        )
        total_size = self._sizes[text] + self._sizes[candidates]
        return (total_size - diff_size) / (total_size + diff_size)

"""Remove duplicate substrings using a depth-limited radix sort of suffixes.

A window is the first ``min_length`` bytes of a suffix. After a most-significant-digit radix sort to
that depth, the groups of two or more suffixes are exactly the duplicate windows. The sort is
distributed as follows:

1. A suffix's leading digit is the n-gram selected by winnowing its window, so equal windows share a
   bucket. Adjacent suffixes usually share that digit and are shuffled together as one run.
2. Initially only the digits are shuffled. A run in a singleton bucket is already sorted, so its
   bytes are never shuffled. This resolves most of a corpus.
3. Tasks sort the remaining buckets on the actual bytes, eight bytes per pass.
4. A bucket that is too large for one task is sorted in shards. One suffix per group proceeds to
   another pass with a longer n-gram, which separates windows that only share a common phrase.

Results are exact: a hash collision only places different windows in the same bucket.
"""

from __future__ import annotations

from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcloom.llm import arrays
from arcloom.llm.hashing import Runs, mix, winnow
from arcloom.llm.runtime import (
    get_group_size_limit,
    select_id_and_text,
    store_from_wide_rows,
)
from arcloom.llm.spans import merge_spans, bind_sql_value
from arcloom.operators.joins import lookup, union_by_name
from arcloom.sources.tasks import Batches, map_batches

MIN_LENGTH = 400
RUNS_PER_SHARD = 2048
WINDOWS_PER_PIECE = 1 << 18
DIGIT_BYTES = 8

# The checksum distinguishes different texts with duplicate or null ids.
_TEXT_KEYS = ["id", "checksum"]
_PIECE_KEYS = [*_TEXT_KEYS, "start"]
_RUN_SCHEMA = (
    "id long, checksum int, start long, repeated array<struct<start: long, end: long>>, "
    "runs array<struct<bucket: long, skip: long, length: long, gram_at: long>>"
)
_SORTED_SCHEMA = "id long, checksum int, start long, end long, data binary"


def remove_duplicate_substrings(
    docs: DataFrame, min_length: int = MIN_LENGTH, runs_per_shard: int = RUNS_PER_SHARD
) -> DataFrame:
    """Remove every substring of at least ``min_length`` bytes that occurs more than once.

    Returns ``(doc_id, n_bytes, n_removed, spans, kept)`` for each row. ``spans`` holds the removed
    byte ranges. ``kept`` is the remaining text as binary, since a range may split a character. All
    occurrences are removed, within and across documents, and occurrences may overlap.

    Null text is treated as empty, and long texts are not truncated. Rows with null or duplicate ids
    are included, so a duplicate row counts as a second occurrence of its text.
    """
    if min_length < 2 or runs_per_shard < 2:
        raise ValueError("min_length and runs_per_shard must be at least 2")
    texts_df = select_id_and_text(docs).selectExpr(
        "doc_id",
        "coalesce(doc_id, 0) AS id",
        "hash(text) AS checksum",
        "binary(text) AS data",
    )
    chunks_df = _split_overlapping_chunks(texts_df, min_length)
    spans_df = _find_repeated_spans(chunks_df, min_length, runs_per_shard)
    # Materialize the merge so that no task holds the span sorts and the text sort in memory at once.
    removed_df = store_from_wide_rows(merge_spans(spans_df, _TEXT_KEYS)).rows

    gaps_expr = """zip_with(
        concat(array(0L), spans.end), concat(spans.start, array(n_bytes)),
        (after, until) -> string(substring(bytes, int(after) + 1, int(until - after))))"""
    retained_expr = bind_sql_value(
        "bytes", "data", f"binary(array_join({gaps_expr}, ''))"
    )
    return (
        texts_df.join(removed_df, _TEXT_KEYS, "left")
        .selectExpr(
            "doc_id",
            "data",
            "bigint(length(data)) AS n_bytes",
            "coalesce(n_covered, 0) AS n_removed",
            "coalesce(spans, array()) AS spans",
        )
        .selectExpr(
            "doc_id", "n_bytes", "n_removed", "spans", f"{retained_expr} AS kept"
        )
    )


def _split_overlapping_chunks(texts_df: DataFrame, depth: int) -> DataFrame:
    """Split texts into overlapping chunks of bounded size, with each window in exactly one chunk."""
    starts_expr = f"sequence(0, length(bytes) - {depth}, {WINDOWS_PER_PIECE})"
    chunk_expr = (
        f"struct(bigint(at), substring(bytes, at + 1, {WINDOWS_PER_PIECE + depth - 1}))"
    )
    chunks_expr = bind_sql_value(
        "bytes", "data", f"transform({starts_expr}, at -> {chunk_expr})"
    )
    eligible_df = texts_df.filter(f"length(data) >= {depth}")
    return eligible_df.selectExpr(
        *_TEXT_KEYS, f"inline({chunks_expr}) AS (start, data)"
    )


def _find_repeated_spans(
    chunks_df: DataFrame, depth: int, runs_per_shard: int
) -> DataFrame:
    """Return ``(id, checksum, start, end)`` spans that together cover all duplicate windows."""
    span_dfs, gram_margin = [], depth * 3 // 4
    for seed in count():
        split_fn = partial(
            _split_into_runs, depth=depth, gram=depth - gram_margin, seed=seed
        )
        runs_df = store_from_wide_rows(
            map_batches(chunks_df, split_fn, _RUN_SCHEMA)
        ).rows
        shards_df = _shard_runs(
            chunks_df, runs_df.selectExpr(*_PIECE_KEYS, "inline(runs)"), runs_per_shard
        )
        sorted_table = store_from_wide_rows(
            map_batches(shards_df, partial(_sort_shards, depth=depth), _SORTED_SCHEMA),
            unsettled="count(data)",
        )
        span_dfs.append(runs_df.selectExpr(*_TEXT_KEYS, "inline(repeated)"))
        span_dfs.append(sorted_table.rows.filter("data IS NULL").drop("data"))
        if not sorted_table["unsettled"]:
            break
        chunks_df = sorted_table.rows.filter("data IS NOT NULL").drop("end")
        gram_margin = gram_margin // 8
    return union_by_name(*span_dfs)


def _shard_runs(
    chunks_df: DataFrame, runs_df: DataFrame, runs_per_shard: int
) -> DataFrame:
    """Attach bytes to the runs in non-singleton buckets, then partition and sort them by shard."""
    bucket_counts = store_from_wide_rows(
        runs_df.groupBy("bucket").count().filter("count > 1"), n_runs="sum(count)"
    )
    limit = get_group_size_limit(
        runs_df.sparkSession, bucket_counts["n_runs"] or 0, runs_per_shard
    )
    shard_counts_df = bucket_counts.rows.selectExpr(
        "bucket", f"ceil(count / {limit}) AS n_shards"
    )
    candidate_runs = store_from_wide_rows(
        lookup(runs_df, shard_counts_df, "bucket")
        .groupBy(*_PIECE_KEYS)
        .agg(
            F.expr(
                "collect_set(struct(bucket, n_shards, skip, length, gram_at)) AS runs"
            )
        )
    )
    runs_expr = """transform(runs, run -> struct(
        run.bucket AS bucket,
        pmod(xxhash64(id, checksum, start + run.skip), run.n_shards) AS shard,
        run.n_shards > 1 AS is_split,
        start + run.skip AS start,
        run.gram_at AS gram_at,
        substring(bytes, int(run.skip) + 1, int(run.length)) AS data))"""
    return (
        chunks_df.join(candidate_runs.rows, _PIECE_KEYS)
        .selectExpr(
            *_TEXT_KEYS, f"inline({bind_sql_value('bytes', 'data', runs_expr)})"
        )
        .repartition("bucket", "shard")
        .sortWithinPartitions("bucket", "shard")
    )


def _split_into_runs(batches: Batches, depth: int, gram: int, seed: int) -> Batches:
    """Yield each chunk's runs, deduplicating within each batch slice before the shuffle."""
    byte_hashes = mix(np.arange(256), seed)
    for batch in arrays.slice_batches(batches, "data", arrays.SLICE_BYTES // 4):
        data, offsets = arrays.flatten(batch["data"])
        runs = winnow(byte_hashes[data], offsets, depth, gram)
        duplicate_mask, redundant_mask = _find_repeats(data, runs, depth)
        runs = runs.take(_required_run_mask(runs, redundant_mask))
        row_ids, positions, lengths = _get_covered_ranges(
            duplicate_mask, offsets, depth
        )
        starts = batch["start"].to_numpy()[row_ids] + positions - offsets[row_ids]
        yield pa.record_batch(
            {
                **{name: batch[name] for name in _PIECE_KEYS},
                "repeated": arrays.to_list_column(
                    row_ids, len(batch), start=starts, end=starts + lengths
                ),
                "runs": arrays.to_list_column(
                    runs.owner,
                    len(batch),
                    bucket=runs.fingerprint,
                    skip=runs.first - offsets[runs.owner],
                    length=runs.count + depth - 1,
                    gram_at=runs.gram_at - runs.first,
                ),
            }
        )


def _required_run_mask(runs: Runs, redundant_mask: np.ndarray) -> np.ndarray:
    """Return a mask of the runs that contain at least one non-redundant suffix."""
    indices = np.flatnonzero(redundant_mask)
    return (
        indices.searchsorted(runs.first + runs.count) - indices.searchsorted(runs.first)
        < runs.count
    )


def _sort_shards(batches: Batches, depth: int) -> Batches:
    """Yield duplicate spans with null ``data``, and spans needing another pass with their bytes."""
    for batch in arrays.slice_batches_by_group(batches, ["bucket", "shard"], "data"):
        data, offsets = arrays.flatten(batch["data"])
        bucket, start, gram_at, is_split = arrays.to_numpy_columns(
            batch, "bucket", "start", "gram_at", "is_split"
        )
        run_ids = np.arange(len(batch))
        run_starts = offsets[:-1]
        runs = Runs(
            run_ids,
            run_starts,
            np.diff(offsets) - depth + 1,
            run_starts + gram_at,
            bucket,
        )

        # Byte-identical runs match on every digit, so only one representative needs sorting.
        content_ids = batch["data"].dictionary_encode().indices.to_numpy()
        _, first_indices, counts = np.unique(
            content_ids, return_index=True, return_counts=True
        )
        distinct_runs = runs.take(first_indices)
        duplicate_runs = runs.take(counts[content_ids] > 1)
        duplicate_mask, redundant_mask = _find_repeats(data, distinct_runs, depth)
        duplicate_mask[
            arrays.expand_ranges(duplicate_runs.first, duplicate_runs.count)
        ] = True

        sharded_runs = distinct_runs.take(is_split[first_indices])
        pending_mask = np.zeros(len(data), bool)
        pending_mask[arrays.expand_ranges(sharded_runs.first, sharded_runs.count)] = (
            True
        )
        for mask, is_pending in (
            (duplicate_mask, False),
            (pending_mask & ~redundant_mask, True),
        ):
            row_ids, positions, lengths = _get_covered_ranges(mask, offsets, depth)
            span_starts = start[row_ids] + positions - offsets[row_ids]
            null_data = pa.nulls(len(row_ids), pa.binary())
            yield pa.record_batch(
                {
                    **{name: batch[name].take(row_ids) for name in _TEXT_KEYS},
                    "start": span_starts,
                    "end": span_starts + lengths,
                    "data": (
                        arrays.extract_byte_ranges(data, positions, lengths)
                        if is_pending
                        else null_data
                    ),
                }
            )


def _get_covered_ranges(
    mask: np.ndarray, offsets: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Return the row index, byte offset and length of each range of consecutive flagged windows."""
    starts, ends = arrays.find_true_runs(mask)
    return arrays.segment_ids_at(offsets, starts), starts, ends - starts + depth - 1


def _find_repeats(
    data: np.ndarray, runs: Runs, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the duplicate suffixes and the redundant ones (all but the first per group)."""
    _, bucket_ids, bucket_sizes = np.unique(
        runs.fingerprint, return_inverse=True, return_counts=True
    )
    is_candidate = bucket_sizes[bucket_ids] > 1
    runs = runs.take(is_candidate)
    bucket_ids = bucket_ids[is_candidate]
    suffixes = arrays.expand_ranges(runs.first, runs.count)
    # Equal windows have their n-gram at the same offset, so include it in the leading digit.
    leading_digits = np.repeat(bucket_ids * depth + runs.gram_at, runs.count) - suffixes
    suffixes, is_group_start = group_equal_suffixes(
        data, suffixes, leading_digits, depth
    )
    duplicate_mask, redundant_mask = np.zeros((2, len(data)), bool)
    duplicate_mask[suffixes] = True
    redundant_mask[suffixes[~is_group_start]] = True
    return duplicate_mask, redundant_mask


def group_equal_suffixes(
    data: np.ndarray, suffixes: np.ndarray, leading_digits: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Radix sort ``suffixes`` of ``data`` by a leading digit and then their first ``depth`` bytes.

    Each pass sorts only the groups that differ on the current digit, then drops singleton groups.
    Returns the remaining suffixes in sorted order and a mask of the first suffix in each group.
    """
    width = min(DIGIT_BYTES, depth)
    padded = np.append(data, np.zeros(DIGIT_BYTES, np.uint8))
    digits_by_offset = np.ndarray(len(data), ">u8", padded, strides=1) >> 8 * (
        DIGIT_BYTES - width
    )

    order = np.argsort(leading_digits, kind="stable")
    suffixes, is_group_start = _drop_singleton_groups(
        suffixes[order], arrays.changes(leading_digits[order])
    )
    for offset in range(0, depth, width):
        digits = digits_by_offset[min(offset, depth - width) :].take(suffixes)
        split_mask = arrays.changes(digits) & ~is_group_start
        if split_mask.any():
            group_ids = np.cumsum(is_group_start, dtype=np.int32)
            to_sort = np.flatnonzero(
                np.isin(group_ids, group_ids[split_mask], kind="table")
            )
            order = to_sort[np.lexsort((digits[to_sort], group_ids[to_sort]))]
            suffixes[to_sort], digits[to_sort] = suffixes[order], digits[order]
            suffixes, is_group_start = _drop_singleton_groups(
                suffixes, is_group_start | arrays.changes(digits)
            )
    return suffixes, is_group_start


def _drop_singleton_groups(
    suffixes: np.ndarray, is_group_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    non_singleton_mask = ~(is_group_start & np.roll(is_group_start, -1))
    return suffixes[non_singleton_mask], is_group_start[non_singleton_mask]

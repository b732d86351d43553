"""Detect benchmark contamination in training documents using winnowing.

Each word window is fingerprinted by its minimum k-gram hash. Identical windows have identical
fingerprints, so joining on the fingerprint finds every shared span at least one window long. Each
match is then expanded to all windows that selected that fingerprint, and these are compared word
for word to eliminate false positives.

The corpus is scanned once and never shuffled. A fixed-size bitmap filters out most non-matching
fingerprints before the join, and each candidate carries only the words needed to expand it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcloom.llm import arrays
from arcloom.llm.hashing import Runs, winnow
from arcloom.llm.runtime import TEXT_EXPR, store
from arcloom.llm.spans import merge_spans
from arcloom.llm.words import LETTERS_AND_DIGITS, Words
from arcloom.operators.joins import lookup
from arcloom.sources.tasks import Batches, map_batches

WINDOW_WORDS = 10

# Number of 64-bit cells in the bitmap filter (8 MB). As it fills, more false positives reach the join.
SCREEN_CELLS = 1 << 20

_FINGERPRINTS_SCHEMA = (
    "marks array<struct<fingerprint: long, width: long, first: long, phrase: binary>>"
)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Find the word spans in each document that match a window of ``benchmark (item_id, text)``.

    Words are sequences of digits, letters and non-ASCII characters, with A-Z lowercased. A window
    is ``window_words`` consecutive words of a benchmark item, or the whole item if it is shorter.

    Returns ``(doc_id, n_words, n_hit, spans, item_ids)`` for every input row, including duplicate
    rows and null ids. Ids may be of any type. ``spans`` holds the matched word ranges, and
    ``item_ids`` the matched items as sorted strings. Null and empty texts have no words, and long
    texts are not truncated. Item ids are deduplicated; items with a null id match but are not listed.
    """
    if window_words < 1:
        raise ValueError("window_words must be at least 1")
    items = benchmark.selectExpr("string(item_id) AS item_id", TEXT_EXPR)
    fingerprint_items = partial(_fingerprint_benchmark_items, window_words=window_words)
    item_fingerprints = store(
        map_batches(
            items, fingerprint_items, f"item_id string, {_FINGERPRINTS_SCHEMA}"
        ).selectExpr("item_id", "inline(marks)")
    ).rows
    widths = [
        row.width for row in item_fingerprints.select("width").distinct().collect()
    ]
    bitmap = docs.sparkSession.sparkContext.broadcast(
        _build_fingerprint_bitmap(item_fingerprints)
    )

    fingerprint_docs = partial(
        _fingerprint_documents, widths=widths or [window_words], screen=bitmap
    )
    id_type = docs.schema["doc_id"].dataType.simpleString()
    doc_fingerprints = map_batches(
        docs.selectExpr("doc_id", TEXT_EXPR),
        fingerprint_docs,
        f"doc_id {id_type}, n_words long, {_FINGERPRINTS_SCHEMA}",
    )
    indexed_docs = store(
        doc_fingerprints.selectExpr("monotonically_increasing_id() AS row", "*")
    ).rows

    distinct_fingerprints = item_fingerprints.select("fingerprint").distinct()
    candidates = lookup(
        indexed_docs.selectExpr("row", "inline(marks)"),
        distinct_fingerprints,
        "fingerprint",
    )
    item_windows = (
        _expand_to_windows(item_fingerprints, "item_id")
        .select("fingerprint", "words", "item_id")
        .distinct()
    )
    join_keys = ["fingerprint", "words"]
    matches = store(
        lookup(
            _expand_to_windows(candidates, "row"),
            item_windows.select(*join_keys).distinct(),
            join_keys,
        )
    ).rows

    matched_items = lookup(
        matches.select("row", *join_keys).distinct(), item_windows, join_keys
    )
    items_per_row = matched_items.groupBy("row").agg(
        F.expr("sort_array(collect_set(item_id)) AS item_ids")
    )
    report = merge_spans(matches, ["row"]).join(items_per_row, "row")
    return indexed_docs.join(report, "row", "left").selectExpr(
        "doc_id",
        "n_words",
        "coalesce(n_covered, 0) AS n_hit",
        "coalesce(spans, array()) AS spans",
        "coalesce(item_ids, array()) AS item_ids",
    )


def _expand_to_windows(marks: DataFrame, id_column: str) -> DataFrame:
    """Expand each fingerprint to the windows that selected it, with their ``words`` and positions."""
    starts_expr = "sequence(1, size(around) - int(width) + 1)"
    windows_expr = f"transform({starts_expr}, at -> slice(around, at, width))"
    return (
        marks.selectExpr("*", "split(string(phrase), ' ') AS around")
        .selectExpr(
            id_column, "fingerprint", "width", "first", f"posexplode({windows_expr})"
        )
        .selectExpr(
            id_column,
            "fingerprint",
            "array_join(col, ' ') AS words",
            "first + pos AS start",
            "first + pos + width AS end",
        )
    )


def _build_fingerprint_bitmap(marks: DataFrame) -> np.ndarray:
    cell = F.expr(f"shiftright(fingerprint, 6) & {SCREEN_CELLS - 1} AS cell")
    bits = F.expr("bit_or(shiftleft(1L, int(fingerprint & 63))) AS bits")
    nonzero_cells = marks.groupBy(cell).agg(bits).toArrow()
    bitmap = np.zeros(SCREEN_CELLS, np.int64)
    bitmap[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return bitmap


def _fingerprint_benchmark_items(batches: Batches, window_words: int) -> Batches:
    for batch in arrays.slice_batches(batches, "text"):
        words = Words.split(batch["text"], LETTERS_AND_DIGITS)
        hashes = words.hashes()
        widths = np.clip(words.counts, 1, window_words)
        runs_by_width = {}
        for width in np.unique(widths).tolist():
            runs = _select_fingerprints(words, hashes, width)
            runs_by_width[width] = runs.take(widths[runs.owner] == width)
        yield pa.record_batch(
            {"item_id": batch["item_id"], "marks": _marks(words, runs_by_width)}
        )


def _fingerprint_documents(
    batches: Batches, widths: Sequence[int], screen: Broadcast
) -> Batches:
    for batch in arrays.slice_batches(batches, "text"):
        words = Words.split(batch["text"], LETTERS_AND_DIGITS)
        hashes, runs_by_width = words.hashes(), {}
        for width in widths:
            runs = _select_fingerprints(words, hashes, width)
            cells = screen.value[(runs.fingerprint >> 6) & (len(screen.value) - 1)]
            runs_by_width[width] = runs.take(
                (cells >> (runs.fingerprint & 63)) & 1 == 1
            )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "marks": _marks(words, runs_by_width),
            }
        )


def _select_fingerprints(words: Words, hashes: np.ndarray, width: int) -> Runs:
    """Winnow with k just over half the window, which is selective and keeps a third of the k-grams."""
    return winnow(hashes, words.offsets, window=width, gram=width // 2 + 1)


def _marks(words: Words, runs_by_width: dict[int, Runs]) -> pa.Array:
    """Build a list column of each text's fingerprints and their context, across all window widths."""
    runs = Runs(*map(np.concatenate, zip(*runs_by_width.values())))
    widths = np.repeat(
        list(runs_by_width),
        [len(width_runs.first) for width_runs in runs_by_width.values()],
    )
    return arrays.to_list_column(
        runs.owner,
        len(words.counts),
        fingerprint=runs.fingerprint,
        width=widths,
        first=runs.first - words.offsets[runs.owner],
        phrase=words.phrases(runs.first, runs.count + widths - 1),
    )

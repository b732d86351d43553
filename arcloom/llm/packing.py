"""Pack tokenised documents into training sequences using first-fit decreasing bin packing.

Each document is split into full-length sequences and a remainder. These pieces are hash-partitioned
into groups of bounded size, and each group is packed independently: longest piece first, into the
first sequence with enough capacity. A tournament tree finds that sequence in logarithmic time.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcloom.llm import arrays
from arcloom.llm.runtime import select_id_and_text, map_groups
from arcloom.llm.tokens import ID_TYPE, borrowed_encoder, free_idle_encoders
from arcloom.sources import files
from arcloom.sources.tasks import Batches, map_batches, release_memory

SEQUENCE_LENGTH = 1024
TEXT_BYTES_PER_GROUP = 8 << 20
MAX_PADDING = 0.005

_MAX_TOKENIZER_BYTES = 256 << 20
_SLICE_BYTES = 1 << 20
_CHUNK_BYTES = 1 << 18


class Piece(NamedTuple):
    """A slice of ``length`` tokens from an item, starting at offset ``skip``."""

    item: int
    skip: int
    length: int


class TournamentTree:
    """Tracks the remaining capacity of bins. Each internal node holds its subtree's maximum."""

    def __init__(self, n_bins: int, capacity: int) -> None:
        self._first_leaf = 1 << max(n_bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._first_leaf)

    def place(self, size: int) -> int:
        """Allocate ``size`` in the first bin with enough capacity and return the bin's index."""
        remaining, node = self._room, 1
        if size > remaining[node]:
            raise ValueError(f"No bin has room for {size}")
        while node < self._first_leaf:
            node = 2 * node + (remaining[2 * node] < size)
        bin_idx = node - self._first_leaf
        remaining[node] -= size
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return bin_idx


def first_fit_decreasing(lengths: list[int], capacity: int) -> list[list[Piece]]:
    """Pack items of the given lengths into bins, longest first, breaking ties by input order."""
    tree = TournamentTree(len(lengths), capacity)
    bins = [[] for _ in lengths]
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        bins[tree.place(lengths[item])].append(Piece(item, 0, lengths[item]))
    return [pieces for pieces in bins if pieces]


def reduce_padding(
    bins: list[list[Piece]], capacity: int, max_padding: float
) -> list[list[Piece]]:
    """Redistribute the emptiest bins into the largest gaps, as needed for ``max_padding``."""
    total = sum(map(_total_length, bins))
    max_bins = max(
        math.ceil(total / capacity), int(total / (capacity * (1 - max_padding)))
    )
    if len(bins) <= max_bins:
        return bins
    bins = sorted(map(list, bins), key=_total_length, reverse=True)
    unassigned = [piece for pieces in bins[max_bins:] for piece in pieces]
    for pieces in reversed(bins[:max_bins]):
        while unassigned and (remaining := capacity - _total_length(pieces)):
            item, skip, length = unassigned.pop()
            pieces.append(Piece(item, skip, min(length, remaining)))
            if length > remaining:
                unassigned.append(Piece(item, skip + remaining, length - remaining))
    return bins[:max_bins]


def _total_length(pieces: Iterable[Piece]) -> int:
    return sum(piece.length for piece in pieces)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    max_padding: float = MAX_PADDING,
    text_bytes_per_group: int = TEXT_BYTES_PER_GROUP,
    seed: int = 0,
) -> DataFrame:
    """Return ``(doc_id, start, length, ids, doc_tokens, sequence_id, offset)`` per packed piece.

    Each document is tokenised and terminated with ``end_id``, for ``doc_tokens`` tokens in total.
    Every token belongs to exactly one piece, and ``ids`` holds little-endian uint32 values. If a
    group's padding ratio exceeds ``max_padding`` after first-fit, a few more pieces are split. With
    ``max_padding >= 0.5``, a document that fits in one sequence is never split.

    A null or empty text yields only ``end_id``, and a long text is spread across many groups. Rows
    with null or duplicate ids are packed too. Ties are broken by id, so reruns are deterministic.
    """
    if sequence_length < 1 or not 0 <= max_padding < 1:
        raise ValueError("sequence_length must be positive, and max_padding in [0, 1)")
    spark = docs.sparkSession
    texts = select_id_and_text(docs)
    n_bytes = texts.selectExpr("sum(octet_length(text) + 64)").first()[0] or 1
    n_groups = math.ceil(n_bytes / text_bytes_per_group)

    definition = files.read_bytes(spark, tokenizer_path, _MAX_TOKENIZER_BYTES).decode()
    tokenize = partial(
        _tokenize_and_split,
        spark.sparkContext.broadcast(definition),
        end_id,
        sequence_length,
    )
    valid_texts = texts.selectExpr("doc_id", "make_valid_utf8(text) AS text")
    pieces = map_batches(
        valid_texts, tokenize, "doc_id long, start long, doc_tokens long, ids binary"
    )
    return map_groups(
        pieces.selectExpr(
            "*", f"pmod(xxhash64({seed}, doc_id, start, ids), {n_groups}) AS pack"
        ),
        "pack",
        partial(_pack_group, sequence_length, max_padding),
        "doc_id long, start long, length long, ids binary, doc_tokens long, "
        "sequence_id long, offset long",
    )


def build_padded_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Assemble pieces into ``(sequence_id, n_tokens, offsets, ids)``, one row per sequence.

    ``offsets`` holds the start of each piece. A sequence is padded to ``sequence_length`` unless
    its length is a power of two.
    """
    sorted_pieces = "sort_array(collect_list(struct(offset, ids))) AS pieces"
    concatenated_ids = "aggregate(pieces.ids, X'', (all, ids) -> concat(all, ids))"
    n_ids = f"IF(bit_count(n_tokens) = 1, n_tokens, {sequence_length})"
    pad_hex = np.array(pad_id, ID_TYPE).tobytes().hex()
    padded_ids = f"rpad({concatenated_ids}, int({n_ids}) * {ID_TYPE.itemsize}, X'{pad_hex}') AS ids"
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), F.expr(sorted_pieces))
        .selectExpr("sequence_id", "n_tokens", "pieces.offset AS offsets", padded_ids)
    )


def _tokenize_and_split(
    definition: Broadcast, end_id: int, capacity: int, batches: Batches
) -> Batches:
    with borrowed_encoder(definition.value) as encoder:
        for batch in arrays.slice_batches(batches, "text", _SLICE_BYTES):
            ids, offsets = encoder.encode(batch["text"])
            terminated_ids = np.insert(ids, offsets[1:], end_id)
            yield _split_into_pieces(
                batch["doc_id"], terminated_ids, np.diff(offsets) + 1, capacity
            )
            release_memory()


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_tokens: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_offsets = arrays.lengths_to_offsets(-(-doc_tokens // capacity))
    doc_idx = arrays.segment_ids(piece_offsets)
    start = (np.arange(len(doc_idx)) - piece_offsets[doc_idx]) * capacity
    token_offsets = np.append(
        arrays.lengths_to_offsets(doc_tokens)[doc_idx] + start, len(ids)
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "start": start,
            "doc_tokens": doc_tokens[doc_idx],
            "ids": arrays.to_binary_column(ids, token_offsets),
        }
    )


def _pack_group(capacity: int, max_padding: float, group: pa.Table) -> pa.Table:
    # Tokenisation has finished, but this worker process may still hold encoders from it.
    free_idle_encoders()
    sort_keys = ("doc_id", "start", "doc_tokens", "ids")
    order = pc.sort_indices(
        group, [(name, "ascending") for name in sort_keys]
    ).to_numpy()
    lengths = pc.binary_length(group["ids"]).to_numpy()[order] // ID_TYPE.itemsize
    bins = reduce_padding(
        first_fit_decreasing(lengths.tolist(), capacity), capacity, max_padding
    )

    rank, skip, length = np.array([piece for pieces in bins for piece in pieces]).T
    row_idx = order[rank]
    bin_offsets = arrays.lengths_to_offsets(np.array([len(pieces) for pieces in bins]))
    sequence_idx = arrays.segment_ids(bin_offsets)
    token_offsets = arrays.lengths_to_offsets(length)
    return pa.table(
        {
            "doc_id": group["doc_id"].take(row_idx),
            "start": group["start"].to_numpy()[row_idx] + skip,
            "length": length,
            "ids": _gather_token_ids(group["ids"], row_idx, skip, length),
            "doc_tokens": group["doc_tokens"].take(row_idx),
            "sequence_id": (group["pack"][0].as_py() << 32) + sequence_idx,
            "offset": token_offsets[:-1] - token_offsets[bin_offsets[sequence_idx]],
        }
    )


def _gather_token_ids(
    ids: pa.ChunkedArray, row_idx: np.ndarray, skip: np.ndarray, length: np.ndarray
) -> pa.ChunkedArray:
    """Gather the pieces' token ids with one copy. Each small chunk is sent to Spark as a batch."""
    width = ID_TYPE.itemsize
    byte_ranges = list(
        zip(
            row_idx.tolist(),
            (skip * width).tolist(),
            ((skip + length) * width).tolist(),
        )
    )
    chunk_offsets = arrays.group_offsets(
        arrays.lengths_to_offsets(length)[:-1] * width // _CHUNK_BYTES
    )
    return pa.chunked_array(
        pa.array(
            [ids[row].as_py()[start:end] for row, start, end in byte_ranges[first:last]]
        )
        for first, last in pairwise(chunk_offsets)
    )

"""Array helpers for vectorized processing of concatenated texts in Python tasks.

A column is represented as a flat array plus ``offsets``: segment ``i`` runs from ``offsets[i]``
up to, but excluding, ``offsets[i + 1]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text is processed in slices of about this size, so task memory scales with the longest text.
SLICE_BYTES = 1 << 19


def flatten(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary column without nulls."""
    column = column.cast(pa.large_binary())
    _, offsets_buffer, data = column.buffers()
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, column.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column (the inverse of ``flatten``). ``data`` may have any numeric dtype."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64) * data.itemsize)
    buffers = [None, offsets_buffer, pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Extract the given ranges of ``data`` into a binary column."""
    return to_binary_column(
        data[expand_ranges(starts, lengths)], lengths_to_offsets(lengths)
    )


def to_list_column(
    row_ids: np.ndarray, n_rows: int, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Group structs of ``fields`` by ``row_ids`` into a list column with ``n_rows`` rows."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    offsets = lengths_to_offsets(np.bincount(row_ids, minlength=n_rows)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        offsets, structs.take(np.argsort(row_ids, kind="stable"))
    )


def to_numpy_columns(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Convert the named columns, which must not contain nulls, to NumPy arrays."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of every position."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_ids_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the segment index of each of the given positions."""
    return np.searchsorted(offsets, positions, side="right") - 1


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to zero."""
    totals = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(values, offsets[non_empty], axis=0)
    return totals


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values, in no guaranteed order, and the inverse indices."""
    encoded = pa.array(values.ravel()).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().reshape(
        values.shape
    )


def changes(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous one in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def group_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    return np.append(np.flatnonzero(changes(*columns)), len(columns[0]))


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each maximal run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``target_bytes`` of ``column``, keeping values whole."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())[
            :-1
        ]
        for start, end in pairwise(group_offsets(byte_offsets // target_bytes)):
            yield batch.slice(start, end - start)


def slice_batches_by_group(
    batches: Iterable[pa.RecordBatch],
    keys: Sequence[str],
    column: str,
    target_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Like ``slice_batches``, but never split a group. Rows must be sorted by numeric ``keys``."""
    buffered: list[pa.RecordBatch] = []
    for batch in slice_batches(batches, column, target_bytes):
        last_group_start = group_offsets(*to_numpy_columns(batch, *keys))[-2]
        if last_group_start or (
            buffered and any(buffered[-1][key][-1] != batch[key][0] for key in keys)
        ):
            yield pa.concat_batches([*buffered, batch.slice(0, last_group_start)])
            buffered = []
        buffered.append(batch.slice(last_group_start))
    if buffered:
        yield pa.concat_batches(buffered)

"""Vectorized word tokenization of a text column, without creating a Python object per word."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from arcloom.llm.arrays import (
    extract_byte_ranges,
    flatten,
    lengths_to_offsets,
    expand_ranges,
)
from arcloom.llm.hashing import RollingHash, mix


def _build_word_byte_table(characters: str) -> bytes:
    """Build a lookup table that marks ``characters`` and all non-ASCII bytes as word bytes."""
    return bytes(byte > 127 or chr(byte) in characters for byte in range(256))


LETTERS = _build_word_byte_table(string.ascii_letters)
LETTERS_AND_DIGITS = _build_word_byte_table(string.ascii_letters + string.digits)
NON_WHITESPACE = bytes(chr(byte) not in string.whitespace for byte in range(256))


@dataclass(frozen=True)
class Words:
    """Tokenized texts. Word ``i`` is ``data[starts[i]:ends[i]]``; ``offsets`` groups words by text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, alphabet: bytes, lower: bool = True) -> Words:
        """Tokenize texts into maximal runs of ``alphabet`` bytes. ``lower`` lowercases ASCII only."""
        data, text_offsets = flatten(texts)
        raw = data.tobytes()
        is_word_byte = np.frombuffer(b"\0" + raw.translate(alphabet) + b"\0", bool)
        prev_in_word = is_word_byte[:-1]
        next_in_word = is_word_byte[1:]
        is_boundary = prev_in_word != next_in_word
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(is_boundary & next_in_word)
        ends = np.flatnonzero(is_boundary & prev_in_word)
        if lower:
            data = np.frombuffer(raw.lower(), np.uint8)
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        lengths = (self.ends - self.starts).view(np.uint64)
        return mix(
            RollingHash(self.data).between(self.starts, self.ends) + (lengths << 8)
        )

    def spellings(self, selection: np.ndarray | slice = slice(None)) -> pa.Array:
        """Return the bytes of the selected words (all words by default)."""
        starts = self.starts[selection]
        return extract_byte_ranges(self.data, starts, self.ends[selection] - starts)

    def phrases(self, start_indices: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return the bytes of each span of words, joined with single spaces."""
        words = self.spellings(expand_ranges(start_indices, lengths))
        word_lists = pa.ListArray.from_arrays(
            lengths_to_offsets(lengths).astype(np.int32), words
        )
        return pc.binary_join(word_lists, pa.scalar(b" "))

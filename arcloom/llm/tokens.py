"""Tokenize text with a ``tokenizers`` definition, caching the token ids of each distinct word."""

from __future__ import annotations

import json
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from arcloom.llm import arrays
from arcloom.llm.hashing import RollingHash
from arcloom.sources.tasks import release_memory

ID_TYPE = np.dtype("<u4")

# About 25 MB per process. Common words are seen early, so a full cache stays useful.
MAX_CACHED_WORDS = 500_000

_WORDS_PER_CALL = 512
_IDLE_SECONDS = 3
_SPACE, _NEWLINE = b" \n"

# Bytes that are whitespace or can start a multi-byte UTF-8 whitespace character.
_MAY_START_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


class _WordCache:
    """Cache of token ids by word, stored in flat arrays that use a quarter of a dict's memory."""

    def __init__(self) -> None:
        # Sentinel entry: the empty word is never looked up, and its hash keeps searches in bounds.
        self._words = self.ids = pa.array([b""])
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._places = np.zeros(1, np.int32)

    def find(self, words: pa.Array) -> np.ndarray:
        """Return each word's index in ``ids``, or 0 on a cache miss."""
        indices = self._places[self._hashes.searchsorted(self._hashes_of(words))]
        return indices * pc.equal(self._words.take(indices), words).to_numpy(
            zero_copy_only=False
        )

    def add(self, words: pa.Array, ids: pa.Array) -> None:
        """Add new words unless the cache is full."""
        if len(self._words) < MAX_CACHED_WORDS:
            hashes = self._hashes_of(words)
            order = np.argsort(hashes)
            insert_positions = self._hashes.searchsorted(hashes[order])
            self._hashes = np.insert(self._hashes, insert_positions, hashes[order])
            self._places = np.insert(
                self._places, insert_positions, len(self._words) + order
            )
            self._words = pa.concat_arrays([self._words, words])
            self.ids = pa.concat_arrays([self.ids, ids])

    @staticmethod
    def _hashes_of(words: pa.Array) -> np.ndarray:
        data, offsets = arrays.flatten(words)
        return RollingHash(data).between(offsets[:-1], offsets[1:])


class Encoder:
    """Caching encoder that returns the same ids as ``Tokenizer.encode`` with no special tokens added.

    Byte-level BPE never merges across a word boundary, so texts can be encoded word by word, and
    most words are cache hits. Other tokenizer types encode each text as a whole.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _is_plain_byte_level(json.loads(definition))
        self._cache = _WordCache()
        # A byte-level token has one character per byte.
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self._by_word:
            ids = [self._ids_of(text) for text in texts.to_pylist()]
            return np.concatenate(ids), arrays.lengths_to_offsets(
                np.array([len(text_ids) for text_ids in ids])
            )
        data, offsets = arrays.flatten(texts)
        word_offsets = _word_start_offsets(data, offsets)
        words = arrays.to_binary_column(data, word_offsets).dictionary_encode()
        id_bytes, id_offsets = arrays.flatten(
            self._look_up(words.dictionary).take(words.indices)
        )
        return (
            id_bytes.view(ID_TYPE),
            id_offsets[np.searchsorted(word_offsets, offsets)] // ID_TYPE.itemsize,
        )

    def _ids_of(self, text: str) -> np.ndarray:
        [encoding] = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, ID_TYPE)

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes, encoding and caching any misses."""
        cache_indices = self._cache.find(words)
        cached_ids = self._cache.ids.take(cache_indices)
        misses = np.flatnonzero(cache_indices == 0)
        if not len(misses):
            return cached_ids
        # Sort space-prefixed words first, since they can be concatenated and encoded together.
        data, offsets = arrays.flatten(words)
        misses = misses[np.argsort(data[offsets[misses]] != _SPACE, kind="stable")]
        new_ids = self._encode_words(words.take(misses))
        self._cache.add(words.take(misses), new_ids)
        return pc.replace_with_mask(
            cached_ids, cache_indices == 0, new_ids.take(np.argsort(misses))
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, offsets = arrays.flatten(words)
        starts, text = offsets[:-1], data.tobytes()
        can_concat = _word_start_mask(data)[starts] & (np.diff(offsets) > 1)
        can_concat[::_WORDS_PER_CALL] = False
        chunk_ranges = pairwise([*starts[~can_concat].tolist(), len(text)])
        ids = np.concatenate(
            [self._ids_of(text[start:end].decode()) for start, end in chunk_ranges]
        )
        token_offsets = arrays.lengths_to_offsets(self._token_bytes[ids])
        return arrays.to_binary_column(ids, np.searchsorted(token_offsets, offsets))


_idle_encoders: dict[str, tuple[Encoder, threading.Timer]] = {}


@contextmanager
def borrowed_encoder(definition: str) -> Iterator[Encoder]:
    """Yield a pooled encoder, kept warm for this process's next task until an idle timeout."""
    encoder, idle_timer = _idle_encoders.pop(definition, None) or (
        Encoder(definition),
        None,
    )
    if idle_timer:
        idle_timer.cancel()
    yield encoder
    idle_timer = threading.Timer(_IDLE_SECONDS, _free_encoder, [definition])
    idle_timer.daemon = True
    _idle_encoders[definition] = encoder, idle_timer
    idle_timer.start()


def free_idle_encoders() -> None:
    """Free all idle encoders immediately, without waiting for the idle timeout."""
    for definition in list(_idle_encoders):
        _free_encoder(definition)


def _free_encoder(definition: str) -> None:
    if idle_timer := _idle_encoders.pop(definition, (None, None))[1]:
        idle_timer.cancel()
        release_memory()


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    unsupported_options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(map(model.get, unsupported_options))
        and all(map(_is_word_local_token, definition["added_tokens"]))
    )


def _is_word_local_token(token: dict) -> bool:
    is_context_sensitive = token["lstrip"] or token["rstrip"] or token["single_word"]
    return not is_context_sensitive and all(
        "!" <= char <= "~" for char in token["content"]
    )


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces that are followed by a byte that cannot start whitespace."""
    return np.append((data[:-1] == _SPACE) & ~_MAY_START_SPACE[data[1:]], False)[
        : len(data)
    ]


def _word_start_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return offsets that are always token boundaries, regardless of the wider context."""
    is_boundary = np.append(_word_start_mask(data), True)
    is_boundary[1:-1] |= (
        (data[1:] == _NEWLINE) & (data[:-1] > _SPACE) & (data[:-1] < 0x7F)
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)

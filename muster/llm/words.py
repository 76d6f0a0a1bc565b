"""Vectorized word tokenization and lookup for batches of texts."""

import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest


def byte_class(pattern: bytes) -> np.ndarray:
    """Return a boolean lookup table of which of the 256 byte values match ``pattern``."""
    return np.array(
        [re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)]
    )


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
# ASCII letters and digits, and all non-ASCII characters.
LETTER_OR_DIGIT = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert the sizes of contiguous items to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer (zero-copy) and offsets of an array of non-null strings."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from ``data`` and byte ``offsets``. The inverse of `to_buffers`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def hashes(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, deterministic across machines."""
    strings = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, strings), np.uint64, len(values))


@dataclass(frozen=True)
class Words:
    """Tokenized texts: the words of text ``i``, in order, are ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.Array
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of each word's source text."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's index."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()


def find_words(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    """Tokenize each text into maximal runs of ``word_bytes``, lowercasing ASCII letters."""
    data, offsets = to_buffers(pc.ascii_lower(texts))
    in_word = word_bytes.take(data)
    prev_in_word = np.concatenate([[False], in_word])
    prev_in_word[offsets] = False
    is_start = in_word & ~prev_in_word[:-1]
    word_data = data[in_word]
    values = from_buffers(
        word_data, np.append(np.flatnonzero(is_start[in_word]), len(word_data))
    )
    return Words(values, np.searchsorted(np.flatnonzero(is_start), offsets))


def split_at_byte_pairs(texts: pa.Array, split_table: np.ndarray) -> Words:
    """Split each text losslessly between adjacent bytes where ``split_table[a, b]`` is true."""
    data, offsets = to_buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = split_table.take(data[:-1].astype(np.uint16) << 8 | data[1:])
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return Words(
        from_buffers(data, word_offsets), np.searchsorted(word_offsets, offsets)
    )


class WordHashTable:
    """A compact hash table from words to values, with vectorized lookups.

    Words and values are stored contiguously in two Arrow arrays, referenced by an open-addressing
    index. Words are compared byte for byte, so a hash collision cannot return a wrong value.
    """

    def __init__(self, value_type: pa.DataType) -> None:
        self._words = pa.array([], pa.large_binary())
        self._values = pa.array([], value_type)
        self._slots = np.full(1, -1, np.int32)

    def __len__(self) -> int:
        return len(self._words)

    @property
    def nbytes(self) -> int:
        return self._words.nbytes + self._values.nbytes + self._slots.nbytes

    def add(self, words: pa.Array, values: pa.Array) -> None:
        """Insert ``words``, which must be distinct and not already in the table."""
        start = len(self)
        self._words = pa.concat_arrays([self._words, words])
        self._values = pa.concat_arrays([self._values, values])
        if 2 * len(self) > len(self._slots):
            start, self._slots = 0, np.full(4 * len(self), -1, np.int32)
        entries = np.arange(start, len(self))
        slots = self._home(self._words[start:])
        while len(entries):
            is_free = self._slots[slots] < 0
            self._slots[slots[is_free]] = entries[is_free]
            collided = self._slots[slots] != entries
            entries = entries[collided]
            slots = (slots[collided] + 1) % len(self._slots)

    def get(
        self, words: pa.Array, otherwise: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Look up each word's value, falling back to ``otherwise`` for missing words."""
        value_indices = np.full(len(words), -1)
        pending = np.arange(len(words))
        slots = self._home(words)
        while len(pending):
            entries = self._slots[slots]
            is_occupied = entries >= 0
            pending = pending[is_occupied]
            slots = slots[is_occupied]
            entries = entries[is_occupied]
            is_match = np.asarray(
                pc.equal(self._words.take(entries), words.take(pending))
            )
            value_indices[pending[is_match]] = entries[is_match]
            pending = pending[~is_match]
            slots = (slots[~is_match] + 1) % len(self._slots)
        is_missing = value_indices < 0
        values = self._values.take(pa.array(value_indices, mask=is_missing))
        if not is_missing.any():
            return values
        return pc.replace_with_mask(
            values, pa.array(is_missing), otherwise(words.filter(is_missing))
        )

    def _home(self, words: pa.Array) -> np.ndarray:
        return (hashes(words) % np.uint64(len(self._slots))).astype(np.int64)

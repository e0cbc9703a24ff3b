"""Vectorized word tokenization and hashing for batches of UTF-8 encoded texts."""

import re
from functools import cached_property

import numpy as np
import pyarrow as pa

from cabinreel.llm.batches import Texts, lengths_to_offsets, join_bytes, slice_buffer

_HASH_BASE = 0x9E3779B97F4A7C15
_BLOCK_WORDS = 2**13


def _build_byte_classes(*patterns: bytes) -> bytes:
    """Map each byte to the 1-based index of its first matching pattern, or 0 if none matches."""
    matches = (
        [bool(re.match(regex, bytes([byte]))) for regex in patterns]
        for byte in range(256)
    )
    return bytes(matched.index(True) + 1 if any(matched) else 0 for matched in matches)


# Tokenization modes for lowercased text. A word is a run of bytes of the same nonzero class.
ALPHANUMERIC = _build_byte_classes(rb"[0-9a-z\x80-\xff]")
WHITESPACE_DELIMITED = _build_byte_classes(rb"[^\x20\x09-\x0d]")
SPLIT_PUNCTUATION = _build_byte_classes(rb"[0-9a-z\x80-\xff]", rb"[^\x20\x09-\x0d]")


class RollingHash:
    """A polynomial rolling hash that hashes any span of a sequence in constant time."""

    def __init__(self, values: np.ndarray):
        powers = np.cumprod(np.full(len(values) + 1, _HASH_BASE, np.uint64))
        self._sums = np.zeros_like(powers)
        np.cumsum(values * powers[:-1], out=self._sums[1:])
        self._shifts = powers[::-1]
        self._unshift = np.uint64(pow(_HASH_BASE, -len(values), 2**64))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a position-independent hash of each span."""
        sums = (
            (self._sums[ends] - self._sums[starts])
            * self._shifts[starts]
            * self._unshift
        )
        return (sums ^ sums >> 29) * np.uint64(_HASH_BASE)


class WordBatch:
    """The ASCII-lowercased words of a batch of texts, indexed across the whole batch.

    Word `n` is `data[starts[n]:ends[n]]`. Text `t` contains the words from `firsts[t]` to
    `firsts[t + 1]` (exclusive).
    """

    def __init__(self, texts: Texts, byte_classes: bytes = ALPHANUMERIC):
        self.data = b"".join(texts).lower()
        self.text_edges = lengths_to_offsets([len(text) for text in texts])
        class_ids = np.frombuffer(self.data.translate(byte_classes), np.uint8)
        is_boundary = np.ones(len(class_ids) + 1, bool)
        is_boundary[1:-1] = class_ids[1:] != class_ids[:-1]
        is_boundary[self.text_edges] = True
        self._edges = np.flatnonzero(is_boundary)
        self._runs = np.flatnonzero(class_ids[self._edges[:-1]] > 0)
        self.starts, self.ends = self._edges[self._runs], self._edges[self._runs + 1]
        self.firsts = np.searchsorted(self.starts, self.text_edges)
        self.counts = np.diff(self.firsts)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def array(self) -> pa.Array:
        """The words as an Arrow array."""
        return slice_buffer(self.data, self._edges).take(self._runs)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word, computed in blocks to limit memory use on large texts."""
        hashes = (self.ends - self.starts).view(np.uint64)
        for offset in range(0, len(self), _BLOCK_WORDS):
            block = slice(offset, offset + _BLOCK_WORDS)
            starts = self.starts[block]
            ends = self.ends[block]
            hasher = RollingHash(
                np.frombuffer(self.data, np.uint8)[starts[0] : ends[-1]]
            )
            hashes[block] += hasher.of(starts - starts[0], ends - starts[0])
        return hashes

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """Return the space-joined words and their start offsets, plus one past the last word."""
        return join_bytes(self.array, b" "), lengths_to_offsets(
            self.ends - self.starts + 1
        )

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.searchsorted(self.firsts, word_indices, "right") - 1

    def code_points(self, offsets: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
        """Convert byte offsets in `data` to code point offsets within the given texts."""
        trailing = np.flatnonzero(np.frombuffer(self.data, np.uint8) & 0xC0 == 0x80)
        starts = self.text_edges[text_indices]
        return (
            offsets
            - starts
            - (trailing.searchsorted(offsets) - trailing.searchsorted(starts))
        )

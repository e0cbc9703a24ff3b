"""Byte-level pre-tokenization: split texts into pieces, such as a word with its leading space.

Tokens never cross a piece boundary, and most pieces recur. Texts are therefore split with
vectorized array operations, and per-piece results are computed once and cached.
"""

import json
import re
from array import array
from collections.abc import Callable, Hashable
from typing import NamedTuple
from weakref import WeakMethod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cabinreel.llm.batches import lengths_to_offsets, join_bytes, slice_buffer

_UNKNOWN, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)
# Contraction suffixes that a byte-level tokenizer splits off together with their apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# The vocabulary maps printable bytes to themselves, and the rest to code points from U+0100 up.
_UNPRINTABLE_BYTES = (*range(0x21), *range(0x7F, 0xA1), 0xAD)
_BYTE_TO_UNICODE = {
    byte: 0x100 + index for index, byte in enumerate(_UNPRINTABLE_BYTES)
}
UNICODE_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_UNICODE.items()}

UTF32_ENCODING = "utf-32-le"
MAX_CACHE_BYTES = 96 * 2**20
_BYTES_PER_ENTRY = 150


class MethodCache(dict):
    """Memoizes a method, clearing all entries when their estimated size exceeds `most_bytes`.

    The method's owner is weakly referenced, so both it and the cache are freed when a task ends.
    """

    def __init__(self, method: Callable, most_bytes: int = MAX_CACHE_BYTES):
        self._compute = WeakMethod(method)
        self._most_bytes = most_bytes
        self._bytes = 0

    def __missing__(self, key: Hashable):
        self._bytes += _BYTES_PER_ENTRY + 2 * len(key)
        if self._bytes > self._most_bytes:
            self._bytes = 0
            self.clear()
        self[key] = value = self._compute()(key)
        return value


def validate_tokenizer(tokenizer_json: str) -> None:
    """Raise `ValueError` unless the tokenizer is plain byte-level BPE, as exact counts require."""
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = (
        "dropout",
        "ignore_merges",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    is_supported = (
        (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (config["normalizer"] or pre_tokenizer["add_prefix_space"])
        and not any(map(model.get, unsupported_options))
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        )
        and not any(
            a is not b and a["content"] in b["content"]
            for a in added_tokens
            for b in added_tokens
        )
    )
    if not is_supported:
        raise ValueError("token counts need a plain byte-level BPE tokenizer")


class PreTokenizedBatch(NamedTuple):
    """Concatenated texts in `UTF32_ENCODING`, with the character offsets of texts and pieces.

    `last_spaces` holds the position of the last character in each multi-character whitespace run
    before a word. `long_contractions` holds the positions of two-letter contractions.
    """

    wide: bytes
    text_edges: np.ndarray
    edges: np.ndarray
    last_spaces: np.ndarray
    long_contractions: np.ndarray

    def look_up(self, cache: MethodCache, dtype: pa.DataType) -> pa.Array:
        """Return the cached value for each piece, with one lookup per distinct piece."""
        encoded = slice_buffer(self.wide, 4 * self.edges).dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        return pa.array(map(cache.__getitem__, distinct), dtype).take(encoded.indices)


class PieceTokenizer:
    """Pre-tokenizes, counts tokens and encodes texts, given a tokenizer's JSON file contents."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self._model, self._splitter = self.tokenizer.model, self.tokenizer.pre_tokenizer
        special_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        self._special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self._kinds = np.full(0x110000, _UNKNOWN, np.uint8)
        self._counts, self._ids = MethodCache(self._count_piece), MethodCache(
            self._encode_piece
        )

    def stretches(self, text: str) -> list[tuple[str, str]]:
        """Split `text` into (plain text, special token) segments; the last token is empty."""
        parts = self._special.split(text)
        return list(zip(parts[::2], [*parts[1::2], ""]))

    def totals(self, texts: list[str]) -> np.ndarray:
        """Return the total number of tokens in each text."""
        segments_by_text = list(map(self.stretches, texts))
        pieces = self.cut(
            [plain_text for segments in segments_by_text for plain_text, _ in segments]
        )
        token_offsets = lengths_to_offsets(
            pieces.look_up(self._counts, pa.int64()).to_numpy()
        )
        segment_offsets = lengths_to_offsets(
            [len(segments) for segments in segments_by_text]
        )
        plain_counts = np.diff(
            token_offsets[pieces.edges.searchsorted(pieces.text_edges[segment_offsets])]
        )
        return plain_counts + np.diff(segment_offsets) - 1

    def encode(self, texts: list[str], eos_id: int) -> pa.Array:
        """Return the token ids of each text, followed by `eos_id`."""
        segments_by_text = list(map(self.stretches, texts))
        plain_texts, special_tokens = zip(
            *(segment for segments in segments_by_text for segment in segments)
        )
        pieces = self.cut(list(plain_texts))
        encoded_pieces = pieces.look_up(self._ids, pa.large_binary())
        plain_ids = np.frombuffer(join_bytes(encoded_pieces), np.int32)
        token_offsets = lengths_to_offsets(
            pc.binary_length(encoded_pieces).to_numpy() // plain_ids.itemsize
        )
        boundaries = token_offsets[pieces.edges.searchsorted(pieces.text_edges)]
        special_ids = [
            self.tokenizer.token_to_id(token) if token else eos_id
            for token in special_tokens
        ]
        segment_offsets = lengths_to_offsets(
            [len(segments) for segments in segments_by_text]
        )
        return pa.ListArray.from_arrays(
            boundaries[segment_offsets] + segment_offsets,
            np.insert(plain_ids, boundaries[1:], special_ids),
        )

    def cut(self, texts: list[str]) -> PreTokenizedBatch:
        """Pre-tokenize texts that contain no special tokens.

        A piece is a run of one character class. The last whitespace character before another class
        is split from its run and, if it is an ASCII space, attached to the next piece.
        """
        utf32_bytes = "".join(texts).encode(UTF32_ENCODING)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        code_points = np.frombuffer(utf32_bytes, np.int32)
        char_classes = self._kind_of(code_points)
        is_text_boundary = np.zeros(len(code_points) + 3, bool)
        is_text_boundary[text_offsets] = True
        is_boundary = is_text_boundary.copy()
        is_boundary[1 : len(code_points)] |= char_classes[1:] != char_classes[:-1]
        is_space = char_classes == _SPACE
        leading_spaces = np.flatnonzero(
            is_space[:-1] & ~is_space[1:] & ~is_text_boundary[1 : len(code_points)]
        )
        last_spaces = leading_spaces[~is_boundary[leading_spaces]]
        is_boundary[leading_spaces] = True
        is_boundary[leading_spaces + 1] = code_points[leading_spaces] != ord(" ")

        apostrophes = np.flatnonzero(
            (code_points == ord("'")) & is_boundary[: len(code_points)]
        )
        long_contractions = []
        for suffix in _CONTRACTIONS:
            starts = apostrophes
            for offset, letter in enumerate(suffix, 1):
                starts = starts[~is_text_boundary[starts + offset]]
                starts = starts[code_points[starts + offset] == ord(letter)]
            is_boundary[starts + 1], is_boundary[starts + 1 + len(suffix)] = False, True
            long_contractions += [starts] * (len(suffix) > 1)
        piece_offsets = np.flatnonzero(is_boundary)
        return PreTokenizedBatch(
            utf32_bytes,
            text_offsets,
            piece_offsets,
            last_spaces,
            np.concatenate(long_contractions),
        )

    def _kind_of(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points, probing the pre-tokenizer on new ones to match its Unicode tables."""
        for code_point in np.unique(
            code_points[self._kinds.take(code_points) == _UNKNOWN]
        ):
            self._kinds[code_point] = _SPACE
            for char_class, example in ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!")):
                if len(self._splitter.pre_tokenize_str(example + chr(code_point))) == 1:
                    self._kinds[code_point] = char_class
        return self._kinds.take(code_points)

    def _count_piece(self, utf32_piece: bytes) -> int:
        return len(self._tokens_of(utf32_piece))

    def _encode_piece(self, utf32_piece: bytes) -> bytes:
        return array(
            "i", [token.id for token in self._tokens_of(utf32_piece)]
        ).tobytes()

    def _tokens_of(self, utf32_piece: bytes) -> list:
        byte_level_text = (
            utf32_piece.decode(UTF32_ENCODING)
            .encode()
            .decode("latin-1")
            .translate(_BYTE_TO_UNICODE)
        )
        return self._model.tokenize(byte_level_text)

"""Compute the exact number of byte-level BPE tokens in every prefix of a text.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding
of its own text (Berglund and van der Merwe, 2023). So among the tokens that end at a given byte,
exactly one is compatible with the last token of the preceding prefix, and the count at that byte
is that prefix's count plus one.

The recurrence runs once per distinct piece of text, and cumulative sums combine the results.
"""

from array import array
from itertools import accumulate
from operator import sub

import ahocorasick
import numpy as np
import pyarrow as pa

from cabinreel.llm.batches import join_bytes
from cabinreel.llm.pieces import (
    UNICODE_TO_BYTE,
    MAX_CACHE_BYTES,
    UTF32_ENCODING,
    MethodCache,
    PieceTokenizer,
)


class PrefixTokenCounter:
    """Builds tables of prefix token counts, given a tokenizer's JSON file contents."""

    def __init__(self, tokenizer_json: str):
        self._cutter = PieceTokenizer(tokenizer_json)
        self._model = self._cutter.tokenizer.model
        self._tokens = ahocorasick.Automaton()
        for token in self._cutter.tokenizer.get_vocab(with_added_tokens=False):
            self._tokens.add_word(token.translate(UNICODE_TO_BYTE), (token, len(token)))
        self._tokens.make_automaton()
        self._fits = MethodCache(self._is_own_encoding, MAX_CACHE_BYTES // 2)
        self._steps = MethodCache(self._solve)

    def tables(self, texts: list[str]) -> list[np.ndarray]:
        """Return the token count of every non-empty character prefix of each text.

        A special token counts as plain text until its last character, then as a single token.
        """
        segments_by_text = list(map(self._cutter.stretches, texts))
        plain_texts = [
            plain_text + special_token[:-1]
            for segments in segments_by_text
            for plain_text, special_token in segments
        ]
        plain_tables = iter(self._plain_tables(plain_texts))
        tables = []
        for segments in segments_by_text:
            parts, token_offset = [], 0
            for (plain_text, special_token), table in zip(segments, plain_tables):
                parts.append(table + token_offset)
                if special_token:
                    token_offset += (
                        int(table[len(plain_text) - 1]) + 1 if plain_text else 1
                    )
                    parts.append([token_offset])
            tables.append(np.concatenate(parts, dtype=np.int32))
        return tables

    def _plain_tables(self, texts: list[str]) -> list[np.ndarray]:
        pieces = self._cutter.cut(texts)
        utf32_bytes, text_offsets, piece_offsets, last_spaces, long_contractions = (
            pieces
        )
        deltas = np.frombuffer(
            join_bytes(pieces.look_up(self._steps, pa.large_binary())), np.int16
        )
        totals = np.zeros(len(deltas) + 1, np.int32)
        np.cumsum(deltas, out=totals[1:])

        # A prefix is pre-tokenized differently from the full text in two cases: trailing whitespace
        # stays one piece, and a truncated two-letter contraction becomes two single-byte pieces.
        counts = totals.copy()
        counts[long_contractions + 2] = totals[long_contractions] + 2
        for start, end in zip(
            piece_offsets[piece_offsets.searchsorted(last_spaces) - 1], last_spaces + 1
        ):
            counts[end] = totals[start] + sum(
                array("h", self._steps[utf32_bytes[4 * start : 4 * end]])
            )
        return [
            counts[start + 1 : end + 1] - totals[start]
            for start, end in zip(text_offsets, text_offsets[1:])
        ]

    def _solve(self, utf32_piece: bytes) -> bytes:
        """Return the token count delta for each character of a piece. Deltas can be negative."""
        piece = utf32_piece.decode(UTF32_ENCODING)
        is_compatible = self._fits
        last_tokens, counts, n_bytes = [""], [0], 0
        for end, (token, token_len) in self._tokens.iter(
            piece.encode().decode("latin-1")
        ):
            if end == n_bytes and is_compatible[last_tokens[-token_len], token]:
                last_tokens.append(token)
                counts.append(counts[-token_len] + 1)
                n_bytes += 1
        if n_bytes > len(piece):
            character_ends = accumulate(map(len, map(str.encode, piece)), initial=0)
            counts = [counts[end] for end in character_ends]
        return array("h", map(sub, counts[1:], counts)).tobytes()

    def _is_own_encoding(self, pair: tuple[str, str]) -> bool:
        encoding = [token.value for token in self._model.tokenize("".join(pair))]
        return encoding == [token for token in pair if token]

"""Tests for prefix tables, checked by re-encoding each prefix with the reference tokenizer."""

import os
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cabinreel.llm import token_counts
from cabinreel.llm.pieces import PieceTokenizer
from cabinreel.llm.prefix_table import PrefixTokenCounter
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import assert_rows

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
TOKENIZER_JSON = (TOKENIZER_DIR / token_counts.DEFAULT_TOKENIZER).read_text(
    encoding="utf-8"
)
LIBRARY = Tokenizer.from_str(TOKENIZER_JSON)
COUNTER = PrefixTokenCounter(TOKENIZER_JSON)
CUTTER = PieceTokenizer(TOKENIZER_JSON)
FRAGMENTS = [
    *"' ' s t r e v m l d S 1 9 . ! < | > é 語 ² \U0001f37f \u0301 \x00 \ufeff".split(
        " "
    ),
    *[" ", " ", "\n", "\t", "\r", "\xa0", "\u2003", "\x85", "\x1c"],
    *["'ll", "'re", "the", "tion", "<|endoftext|>", "<|endof", "=" * 9],
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join) | st.text(
    max_size=20
)


def count(text):
    return len(LIBRARY.encode(text or "", add_special_tokens=False))


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_prefix_counts_match_reference_tokenizer(texts):
    for text, table in zip(texts, COUNTER.tables(texts), strict=True):
        assert table.tolist() == [count(text[: end + 1]) for end in range(len(text))]
    assert CUTTER.totals(texts).tolist() == list(map(count, texts))


def test_counts_tokens_in_edge_case_and_very_long_texts(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 100_000), "a" * 50_000]),
        (None, "x"),
        (None, "x"),
    ]
    docs = with_conflicting_columns(documents(spark, rows)).withColumnRenamed(
        "lang", "N_TOKENS"
    )
    actual_df = token_counts.count_tokens(docs).select(
        "doc_id", "n_bytes", "n_tokens", "over_limit"
    )
    sizes = [(doc_id, len((text or "").encode()), count(text)) for doc_id, text in rows]
    assert_rows(actual_df, [(*row, row[2] > 1024) for row in sizes])
    assert token_counts.count_tokens(documents(spark, [])).isEmpty()


def test_sample_truncation_points_match_token_limit(spark, small_dir):
    texts = dict(read_sample_table(small_dir))
    actual = token_counts.document_token_counts(spark, small_dir).collect()
    assert len(actual) == len(texts) and any(row.over_limit for row in actual)
    for row in actual:
        text = texts[row.doc_id]
        assert row.n_tokens == count(text)
        assert row.fit_tokens == count(text[: row.fit_chars]) <= 1024
        assert row.fit_chars == len(text) or count(text[: row.fit_chars + 1]) > 1024


def test_stored_prefix_table_can_be_queried_without_tokenizer(spark, tmp_path):
    texts = [None, "", "An international  understanding, we'll say."]
    prefix_tables_df = token_counts.with_prefix_table(
        documents(spark, enumerate(texts))
    )
    prefix_tables_df.write.parquet(str(tmp_path / "tables"))
    limits = range(50)
    actual_df = spark.read.parquet(str(tmp_path / "tables")).select(
        *map(token_counts.tokens_in_prefix, limits),
        *map(token_counts.chars_within, limits),
    )
    expected = []
    for text in (text or "" for text in texts):
        counts = [count(text[:end]) for end in limits]
        fit_chars = (
            max(end for end in range(len(text) + 1) if counts[end] <= limit)
            for limit in limits
        )
        expected.append((*counts, *fit_chars))
    assert_rows(actual_df, expected)


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        token_counts.broadcast_tokenizer(
            spark, str(TOKENIZER_DIR / "word_bpe_49k.json")
        )

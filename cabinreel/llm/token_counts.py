"""Exact token counts for texts and all of their prefixes.

Counts match the `tokenizers` library without added special tokens, truncation or padding; a special
token inside a text counts as one token. Texts are processed in their partition, without a shuffle.

Edge cases: null or empty text has no tokens and an empty prefix table, and long texts are counted
in full. Rows are counted independently, and empty input returns no rows. Extra columns are
preserved unless overwritten by an output column of the same name.
"""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabinreel.llm.batches import Texts, apply_text_udf
from cabinreel.llm.columns import with_struct_fields
from cabinreel.llm.inputs import read_input
from cabinreel.llm.pieces import validate_tokenizer
from cabinreel.llm.prefix_table import PrefixTokenCounter

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024

_COUNTS_SCHEMA = """
    n_bytes bigint, n_tokens bigint, over_limit boolean, fit_chars bigint, fit_tokens bigint
"""


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a tokenizer definition to the executors, by default the one in `$TOKENIZER_DIR`."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    definition = file.read_text(encoding="utf-8")
    validate_tokenizer(definition)
    return spark.sparkContext.broadcast(definition)


def count_tokens(
    docs: DataFrame,
    limit: int = TOKEN_LIMIT,
    tokenizer_path: str | None = None,
    text_col: str = "text",
) -> DataFrame:
    """Add `n_bytes`, `n_tokens`, `over_limit`, and the longest prefix within `limit` tokens.

    That prefix has `fit_chars` characters and `fit_tokens` tokens. The counts are derived from the
    text's prefix table, which stays local to the task.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def summarize_counts(encoded: bytes, table: np.ndarray) -> tuple:
        counts = np.concatenate([[0], table])
        fit_chars = np.flatnonzero(counts <= limit)[-1]
        return (
            len(encoded),
            counts[-1],
            counts[-1] > limit,
            fit_chars,
            counts[fit_chars],
        )

    def count_batch_tokens(batches: Iterator[Texts]) -> Iterator[list]:
        for texts, tables in _build_prefix_tables(tokenizer_broadcast, batches):
            yield list(zip(*map(summarize_counts, texts, tables)))

    return with_struct_fields(
        docs, apply_text_udf(count_batch_tokens, text_col, _COUNTS_SCHEMA)
    )


def with_prefix_table(
    docs: DataFrame, tokenizer_path: str | None = None, text_col: str = "text"
) -> DataFrame:
    """Add `prefix_tokens`, whose n-th element is the token count of the first n characters.

    Persist it for later queries with `tokens_in_prefix` and `chars_within`, which need neither
    the tokenizer nor a Python UDF.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def build_tables(batches: Iterator[Texts]) -> Iterator[list]:
        return (
            [tables] for _, tables in _build_prefix_tables(tokenizer_broadcast, batches)
        )

    return with_struct_fields(
        docs, apply_text_udf(build_tables, text_col, "prefix_tokens array<int>")
    )


def tokens_in_prefix(chars: Column | int, table: str = "prefix_tokens") -> Column:
    """Return the token count of a text truncated to at most `chars` characters."""
    return F.coalesce(
        F.get(table, F.least(F.lit(chars).cast("int"), F.size(table)) - 1), F.lit(0)
    )


def chars_within(budget: Column | int, table: str = "prefix_tokens") -> Column:
    """Return the length of the longest prefix within `budget` tokens.

    Token counts are not monotonic, so a shorter prefix may still exceed the budget.
    """
    valid_lengths = F.transform(
        table, lambda tokens, index: F.when(tokens <= budget, index + 1)
    )
    return F.coalesce(F.array_max(valid_lengths), F.lit(0))


def _build_prefix_tables(
    tokenizer_broadcast: Broadcast, batches: Iterator[Texts]
) -> Iterator[tuple[Texts, list]]:
    counter = PrefixTokenCounter(tokenizer_broadcast.value)
    for texts in batches:
        yield texts, counter.tables([text.decode() for text in texts])


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and its truncation point for 1,024 tokens."""
    return count_tokens(read_input(spark, data_dir).select("doc_id", "text")).drop(
        "text"
    )

"""Pack documents into training sequences of several allowed lengths.

Each document ends with an end-of-sequence (EOS) token, so a null or empty text still takes one
position. A document is split only if it exceeds the maximum sequence length (Ding et al., 2024),
and no tokens are dropped.

The packing plan is computed from lengths alone. Pieces are sorted by length and assigned
round-robin to groups of bounded size, so every group has the same length distribution regardless
of sources or ids. Each group is packed by one task. Ties are broken by id, so the plan does not
depend on how the input is partitioned.

Edge cases: duplicate rows are each packed, and `text_hash` distinguishes texts with null or
duplicate ids. Extra columns are ignored. Empty input produces an empty plan.
"""

from collections.abc import Iterator, Mapping
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cabinreel.llm.batches import Texts, apply_text_udf
from cabinreel.llm.best_fit import pack_lengths
from cabinreel.llm.columns import row_key, with_struct_fields
from cabinreel.llm.inputs import read_input
from cabinreel.llm.pieces import PieceTokenizer
from cabinreel.llm.token_counts import broadcast_tokenizer
from cabinreel.operators.ranking import number_rows
from cabinreel.runtime.lineage import written_copy

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096)
END_MARK = "<|endoftext|>"
GROUP_PIECES = 10_000


def training_costs(
    lengths: tuple[int, ...] = SEQUENCE_LENGTHS,
    overhead: float = 64,
    hidden_size: int = 4096,
) -> dict[int, float]:
    """Return each sequence length's cost in tokens: overhead plus linear and attention terms."""
    return {
        length: overhead + length + length**2 / (12 * hidden_size) for length in lengths
    }


def plan_sequences(
    items: DataFrame,
    costs: Mapping[int, float] | None = None,
    group_pieces: int = GROUP_PIECES,
) -> DataFrame:
    """Assign rows of `key, n_tokens` to sequences whose lengths are the keys of `costs`.

    Returns one row per piece: the item's `n_tokens` tokens starting at `token_start` are placed at
    `offset` in sequence `sequence_id`, which has length `capacity`. Sequence ids are not
    contiguous. Items without tokens are skipped.
    """
    costs = dict(costs or training_costs())
    max_length = max(costs)
    pieces = written_copy(
        items.filter("n_tokens > 0")
        .selectExpr(
            "key",
            "n_tokens",
            f"explode(sequence(0L, n_tokens - 1, {max_length})) AS start",
        )
        .selectExpr(
            "key",
            "start AS token_start",
            f"int(least(n_tokens - start, {max_length})) AS n_tokens",
            # A unique tiebreaker lets the sort spread duplicate rows across partitions.
            "monotonically_increasing_id() AS copy",
        )
    )
    n_groups = max(ceil(pieces.count() / group_pieces), 1)
    ranked_df = number_rows(pieces, [F.desc("n_tokens"), "key", "token_start", "copy"])

    def pack_group(group_key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("position").select(["key", "token_start", "n_tokens"])
        bins, offsets, capacities = map(
            np.array, pack_lengths(rows["n_tokens"].to_pylist(), costs)
        )
        return (
            rows.append_column(
                "sequence_id", pa.array(bins * n_groups + group_key[0].as_py())
            )
            .append_column("capacity", pa.array(capacities[bins], pa.int32()))
            .append_column("offset", pa.array(offsets, pa.int32()))
        )

    output_template = pieces.drop("copy").selectExpr(
        "*", "0L sequence_id", "0 capacity", "0 `offset`"
    )
    return (
        ranked_df.withColumn("group", F.col("position") % n_groups)
        .groupBy("group")
        .applyInArrow(pack_group, output_template.schema.toNullable())
    )


def pack_documents(
    docs: DataFrame,
    costs: Mapping[int, float] | None = None,
    tokenizer: str | None = None,
    group_pieces: int = GROUP_PIECES,
) -> DataFrame:
    """Run `plan_sequences` on `docs`, labelling each piece with `doc_id` and `text_hash`."""
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer)

    def count_tokens(chunks: Iterator[Texts]) -> Iterator[list]:
        piece_tokenizer = PieceTokenizer(tokenizer_bc.value)
        return (
            [piece_tokenizer.totals([text.decode() for text in texts]) + 1]
            for texts in chunks
        )

    keyed_docs = docs.select(row_key("doc_id", "text").alias("key"), "text")
    items = with_struct_fields(
        keyed_docs, apply_text_udf(count_tokens, "text", "n_tokens bigint")
    )
    return plan_sequences(items, costs, group_pieces).selectExpr(
        "key.id AS doc_id", "* EXCEPT (key)", "key.digest AS text_hash"
    )


def build_sequences(
    plan: DataFrame,
    docs: DataFrame,
    tokenizer: str | None = None,
    eos_token: str = END_MARK,
) -> DataFrame:
    """Build training sequences from a `pack_documents` plan, one row per sequence.

    `token_ids` is padded to the sequence capacity with `eos_token`. `doc_ids` and `piece_lengths`
    describe the pieces before the padding, for building the attention mask.
    """
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer)
    eos_id = Tokenizer.from_str(tokenizer_bc.value).token_to_id(eos_token)
    if eos_id is None:
        raise ValueError(f"the tokenizer has no token {eos_token}")

    def encode_chunks(chunks: Iterator[Texts]) -> Iterator[list]:
        piece_tokenizer = PieceTokenizer(tokenizer_bc.value)
        return (
            [piece_tokenizer.encode([text.decode() for text in texts], eos_id)]
            for texts in chunks
        )

    unique_docs = docs.select(
        row_key("doc_id", "text").alias("key"), "text"
    ).dropDuplicates(["key"])
    encoded_docs = with_struct_fields(
        unique_docs, apply_text_udf(encode_chunks, "text", "ids array<int>")
    )
    piece_expr = "struct(offset, doc_id, n_tokens, slice(ids, int(token_start) + 1, n_tokens) AS ids)"
    padding_expr = f"array_repeat({eos_id}, capacity - size(flatten(pieces.ids)))"
    # Slice before aggregating, to avoid copying the whole document for each of its pieces.
    return (
        plan.withColumn("key", F.expr("struct(doc_id AS id, text_hash AS digest)"))
        .join(encoded_docs, "key")
        .selectExpr("sequence_id", "capacity", f"{piece_expr} AS piece")
        .groupBy("sequence_id", "capacity")
        .agg(F.sort_array(F.collect_list("piece")).alias("pieces"))
        .selectExpr(
            "sequence_id",
            "capacity",
            f"flatten(pieces.ids) || {padding_expr} AS token_ids",
            "pieces.doc_id AS doc_ids",
            "pieces.n_tokens AS piece_lengths",
        )
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plan for packing the documents into sequences of 512 to 4,096 tokens."""
    return pack_documents(read_input(spark, data_dir))

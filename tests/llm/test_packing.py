"""Tests for sequence packing: worked examples, padding bounds and a round trip back to text."""

import os
import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cabinreel.llm.best_fit import pack_lengths
from cabinreel.llm.packing import (
    build_sequences,
    pack_documents,
    packed_sequences,
    plan_sequences,
    training_costs,
)
from cabinreel.llm.pieces import PieceTokenizer
from cabinreel.llm.token_counts import DEFAULT_TOKENIZER
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_tables_equal, create_df

COSTS = {4: 6.0, 10: 12.0, 16: 24.0}
FRAGMENTS = [
    *filter(None, EDGE_CASE_TEXTS),
    " ",
    "\n",
    "'",
    "ll",
    "s",
    "42",
    "<|endoftext|>",
    "<|end",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_TOKENIZER}")


@pytest.fixture(scope="module")
def cutter(library):
    return PieceTokenizer(library.to_str())


def test_fills_best_fit_bin_and_shrinks_last_bin():
    assert pack_lengths([8, 7, 3, 3, 2], {4: 6.0, 10: 12.0}) == (
        [0, 1, 1, 2, 0],
        [0, 0, 7, 0, 8],
        [10, 10, 4],
    )


def test_new_bin_capacity_depends_on_costs():
    assert pack_lengths([4] * 8, {8: 8.0, 16: 15.0}).capacities == [16, 16]
    assert pack_lengths([4] * 8, {8: 8.0, 16: 17.0}).capacities == [8] * 4
    assert pack_lengths([5] * 6, {8: 8.0, 16: 17.0}).capacities == [16, 16]


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(1, 16), max_size=40))
def test_bins_use_cheapest_capacity_that_fits(lengths):
    lengths.sort(reverse=True)
    packing = pack_lengths(lengths, COSTS)
    loads = Counter()
    for length, bin_id, offset in zip(
        lengths, packing.bins, packing.offsets, strict=True
    ):
        assert offset == loads[bin_id]
        loads[bin_id] += length
    assert packing.capacities == [
        min(c for c in COSTS if c >= load) for load in loads.values()
    ]


def test_grouped_packing_has_low_padding_and_is_independent_of_partitioning(spark):
    rng = random.Random(1)
    rows = [(n % 2000, int(rng.lognormvariate(6.3, 1))) for n in range(4000)] + [
        (7, 700)
    ] * 2000
    items_df = create_df(spark, "key bigint, n_tokens bigint", [*rows, (None, 0)])
    plan = plan_sequences(items_df, group_pieces=1000).toArrow()
    assert_tables_equal(
        plan_sequences(items_df.repartition(3), group_pieces=1000), plan
    )
    sequences = (
        plan.to_pandas()
        .groupby(["sequence_id", "capacity"], as_index=False)
        .n_tokens.sum()
    )
    assert (
        sequences.sequence_id.is_unique
        and (sequences.n_tokens <= sequences.capacity).all()
    )
    assert sequences.n_tokens.sum() == sum(length for _, length in rows)
    assert sequences.n_tokens.sum() > 0.98 * sequences.capacity.sum()


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_token_ids_from_cached_pieces_match_reference_tokenizer(library, cutter, texts):
    expected = [
        [*library.encode(text, add_special_tokens=False).ids, -1] for text in texts
    ]
    assert cutter.encode(texts, -1).to_pylist() == expected


def test_texts_round_trip_through_packed_sequences(strained_spark, library):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 20_000)]),
        (None, "a b"),
        (None, "a b"),
        (0, "c"),
    ]
    docs = with_conflicting_columns(documents(strained_spark, rows))
    plan = pack_documents(docs, training_costs((8, 32, 64), overhead=2))
    sequences = {row.sequence_id: row for row in build_sequences(plan, docs).collect()}
    tokens_by_doc = defaultdict(list)
    for piece in plan.orderBy("token_start").collect():
        sequence = sequences[piece.sequence_id]
        assert len(sequence.token_ids) == piece.capacity
        end = piece.offset + piece.n_tokens
        assert end in accumulate(sequence.piece_lengths)
        tokens_by_doc[piece.doc_id, piece.text_hash] += sequence.token_ids[
            piece.offset : end
        ]
    decoded = Counter(
        (doc_id, text)
        for (doc_id, _), ids in tokens_by_doc.items()
        for text in library.decode(ids, skip_special_tokens=False).split(
            "<|endoftext|>"
        )[:-1]
    )
    assert decoded == Counter((doc_id, text or "") for doc_id, text in rows)


def test_sample_has_low_padding_and_empty_input_yields_empty_plan(spark, medium_dir):
    plan = packed_sequences(spark, medium_dir).toPandas()
    capacities = plan.groupby("sequence_id").capacity.first()
    assert plan.n_tokens.sum() > 0.99 * capacities.sum() and capacities.nunique() > 1
    assert (plan.token_start % 4096 == 0).all()
    assert pack_documents(documents(spark, [])).isEmpty()

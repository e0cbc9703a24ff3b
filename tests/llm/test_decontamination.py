"""Tests for decontamination, using a brute-force n-gram search as the reference."""

import hashlib
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import Row

from cabinreel.llm import decontamination
from cabinreel.llm.decontamination import (
    benchmark_contamination,
    decontaminate,
    mark_contamination,
)
from cabinreel.llm.inputs import SCHEMAS
from cabinreel.llm.words import RollingHash, WordBatch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    split_normalised_words,
    generate_text,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import assert_rows, executed_plan, create_df

PASSAGE = " ".join(f"w{n}" for n in range(20))
BENCHMARK_ITEMS = [
    (10, PASSAGE),
    (9, f"Intro: {PASSAGE}"),
    (9, f"Intro: {PASSAGE}"),
    (3, "two THREE"),
    (4, "ha " * 14),
    (5, "語言模型"),
    (None, "école"),
    (6, None),
    (7, "?!"),
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    f"{generate_text(1)} {PASSAGE.upper().replace(' ', ', ')} {generate_text(2)}",
    " ".join(PASSAGE.split()[:12]),
    " ".join(PASSAGE.split()[12:]),
    "x " * 38 + "two three",
    "x " * 39 + "two three",
    f"{generate_text(3, 150_000)} {PASSAGE}",
]


def search(text, items):
    """Return the word count, matched word count and matching item IDs by brute-force search."""
    words = split_normalised_words(text)
    hit_positions = set()
    matched_ids = set()
    ngram_index = {}
    for item_id, item_text in items:
        item_words = split_normalised_words(item_text)
        for start in range(max(len(item_words) - 12, 1) if item_words else 0):
            ngram_index.setdefault(tuple(item_words[start : start + 13]), set()).add(
                item_id
            )
    for width in set(map(len, ngram_index)):
        for start in range(len(words) - width + 1):
            if ids := ngram_index.get(tuple(words[start : start + width])):
                hit_positions.update(range(start, start + width))
                matched_ids |= ids
    return len(words), len(hit_positions), sorted(map(str, matched_ids - {None}))


def benchmark(spark, items=BENCHMARK_ITEMS):
    return create_df(spark, SCHEMAS["benchmark"], items)


@pytest.mark.parametrize("portion_bytes", [150, 2**20])
def test_contamination_matches_brute_force_for_any_benchmark_chunk_size(
    spark, portion_bytes
):
    rows = [*enumerate(TEXTS), (None, PASSAGE), (None, PASSAGE)]
    docs = with_conflicting_columns(documents(spark, rows)).withColumnRenamed(
        "lang", "contamination"
    )
    marked = mark_contamination(
        docs.coalesce(1), benchmark(spark), portion_bytes=portion_bytes
    )
    expected = [(doc_id, *search(text, BENCHMARK_ITEMS)) for doc_id, text in rows]
    assert_rows(
        marked.select("doc_id", "contamination.*").drop("hit_spans"),
        [(*row, 0 < row[2] and row[1] <= 20 * row[2]) for row in expected],
    )


def test_scans_sample_once_without_shuffle(spark, small_dir):
    items = read_sample_table(small_dir, "benchmark")
    expected = []
    for doc_id, text in read_sample_table(small_dir):
        n_words, n_hit, ids = search(text, items)
        digest = hashlib.sha256(",".join(ids).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                n_words,
                n_hit,
                len(ids),
                digest,
                0 < n_hit and n_words <= 20 * n_hit,
            )
        )
    report = benchmark_contamination(spark, small_dir)
    assert any(row[-1] for row in expected)
    assert_rows(report.drop("spans"), expected)
    plan = executed_plan(report.filter("contaminated"))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_hash_collisions_do_not_cause_false_matches():
    def constant_hash(self, starts, ends):
        return np.zeros(len(starts), np.uint64)

    items = [Row(item_id="1", text=text) for text in (b"a b c", b"x y", b"b", b"a b")]
    with mock.patch.object(RollingHash, "of", constant_hash):
        index = decontamination._index_windows(items, 2)
        positions, window_ids = index.occurrences(WordBatch([b"c b a", b"b c x"]))
    assert set(zip(positions, index.widths[window_ids])) == {(1, 1), (3, 1), (3, 2)}


def test_hits_for_widely_shared_prompt_are_returned_in_bounded_chunks():
    items = [Row(item_id=str(n), text=f"{PASSAGE} q{n}".encode()) for n in range(2000)]
    words = WordBatch([f"{n} {PASSAGE}".encode() for n in range(1000)])
    chunks = decontamination._find_hits(
        decontamination._index_windows(items, 13), words
    )
    id_counts = [len(item_ids.flatten()) for _, item_ids, _ in chunks]
    assert (
        sum(id_counts) == 2000 * 1000
        and len(id_counts) == 4
        and max(id_counts) < 2**19 + 2000
    )


def test_results_stay_aligned_with_documents_across_chunks(spark):
    items = [(n, f"{PASSAGE} q{n}") for n in range(2000)]
    texts = [PASSAGE, None, f"x {PASSAGE[20:]} q7", f"{generate_text(1)} {PASSAGE} q8"]
    docs = documents(spark, enumerate(texts * 300)).coalesce(1)
    marked = mark_contamination(docs, benchmark(spark, items)).select(
        "doc_id", "contamination.*"
    )
    expected = [
        (n_words, n_hit, len(ids))
        for n_words, n_hit, ids in (search(t, items) for t in texts)
    ]
    assert_rows(
        marked.selectExpr("doc_id", "n_words", "n_hit", "size(item_ids)"),
        [(doc_id, *row) for doc_id, row in enumerate(expected * 300)],
    )


def test_drops_contaminated_documents_and_leaves_others_unchanged(spark):
    docs = with_conflicting_columns(
        documents(spark, [(1, PASSAGE), (2, None), (2, None), (3, TEXTS[-2])])
    )
    cleaned = decontaminate(docs, benchmark(spark))
    assert (
        cleaned.collect() == docs.filter("doc_id > 1").collect()
        and cleaned.columns == docs.columns
    )


def test_removes_spans_by_code_point_offset(spark):
    rows = [(1, f"\U0001f37f é {PASSAGE}. \ufeff-Two three"), (2, None), (3, "clean")]
    cleaned = decontaminate(documents(spark, rows), benchmark(spark), remove="spans")
    assert_rows(
        cleaned.select("doc_id", "text"), [(1, "\U0001f37f é \n. \ufeff-\n"), *rows[1:]]
    )


def test_empty_tables(spark):
    assert decontaminate(documents(spark, []), benchmark(spark)).isEmpty()
    assert (
        decontaminate(documents(spark, [(1, PASSAGE)]), benchmark(spark, [])).count()
        == 1
    )

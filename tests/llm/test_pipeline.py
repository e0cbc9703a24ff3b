"""End-to-end tests for the five pipeline stages. The credential in this file is fake."""

from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq

import corpus_pipeline
from cabinreel.llm.inputs import SCHEMAS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import arrow_table, collect_rows

BENCHMARK_TEXT = generate_text(1000, 30)
SECRET = "token = " + "0123456789abcdef" * 2


def write_inputs(data_dir: Path, **tables) -> str:
    for name in ("documents", "benchmark"):
        pq.write_table(
            arrow_table(SCHEMAS[name], tables.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def test_each_stage_removes_expected_content(spark, tmp_path):
    data_dir = write_inputs(tmp_path, benchmark=[(1, BENCHMARK_TEXT), (None, None)])
    clean_rows = [(n, generate_text(n, 400)) for n in range(40)]
    dirty_rows = [
        *[(None, generate_text(50), None, None)] * 2,
        (100, generate_text(100).replace(" ", "### ")),
        (101, clean_rows[0][1].upper()),
        (102, f"{generate_text(102)} {BENCHMARK_TEXT}"),
        (103, f"{generate_text(103, 400)} {SECRET}"),
        *((104, text) for text in EDGE_CASE_TEXTS),
    ]
    docs = input_df = with_conflicting_columns(
        documents(spark, clean_rows + dirty_rows)
    )
    remaining_dirty_ids = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        texts = dict(collect_rows(docs, "doc_id", "text"))
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        ids = [doc_id for (doc_id,) in collect_rows(docs, "doc_id")]
        assert set(range(40)) <= set(ids)
        remaining_dirty_ids.append(
            sorted((doc_id or -1) for doc_id in ids if doc_id not in range(40))
        )
    assert remaining_dirty_ids == [
        [-1, -1, 101, 102, 103],
        [-1, 102, 103],
        *[[-1, 103]] * 3,
    ]
    assert (
        texts[103] == f"{generate_text(103, 400)} token = [REDACTED]"
        and texts[7] == clean_rows[7][1]
    )


def test_all_stages_handle_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_inputs(tmp_path)).isEmpty()


def test_build_training_set_resumes_after_last_completed_stage(spark, tmp_path):
    data_dir = write_inputs(tmp_path, documents=[(1, "Hello", "en", "web", 5)])
    first_stage = mock.Mock(side_effect=lambda spark, docs, sf_dir: docs)
    stages = [("first", first_stage), corpus_pipeline.STAGES[-1]]
    output_dir = str(tmp_path / "output")
    with mock.patch.object(corpus_pipeline, "STAGES", stages):
        for _ in range(2):
            sequences_df = corpus_pipeline.build_training_set(
                spark, data_dir, output_dir
            )
    assert collect_rows(sequences_df, "token_ids", "doc_ids") == [
        ([15496] + [50256] * 511, [1])
    ]
    assert first_stage.call_count == 1

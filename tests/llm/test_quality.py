"""Quality filter tests: counts against Python, estimates against NumPy, verdicts against labels."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabinreel.llm.quality import (
    COUNT_COLUMNS,
    evaluate_quality,
    keep_good,
    quality_verdicts,
)
from cabinreel.llm.robust_covariance import RobustCovariance
from cabinreel.llm.text_statistics import text_statistics
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    uses_python_udf,
    read_sample_table,
    split_on_whitespace,
    with_conflicting_columns,
)
from tests.support import assert_rows, create_df, collect_rows


def count(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "A", "#", "é>", " ", " ", " ", "\n", "\n", "\r", "\t"]
    texts = [
        *(text or "" for text in EDGE_CASE_TEXTS),
        *("".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)),
        "\n".join(
            [
                generate_text(1, 60_000),
                generate_text(2, 10_000),
                generate_text(1, 60_000),
            ]
        ),
    ]
    stats_df = documents(spark, enumerate(texts)).withColumn(
        "all", text_statistics(F.col("text"))
    )
    actual_df = stats_df.select("doc_id", *(f"all.{name}" for name in COUNT_COLUMNS))
    assert_rows(actual_df, [(n, *count(text)) for n, text in enumerate(texts)])


def test_sample_verdicts_match_base_rules_and_labels(spark, medium_dir):
    result_df = quality_verdicts(spark, medium_dir)
    verdicts = result_df.toArrow()
    texts = read_sample_table(medium_dir)
    counts = [(doc_id, *count(text)) for doc_id, text in texts]
    expected = [(*row, row[1] < 50 or 100 * row[5] > 50 * row[1]) for row in counts]
    assert_rows(verdicts.drop_columns(["kept", "distance"]), expected)
    is_good = dict(read_sample_table(medium_dir, "labels"))
    for doc_id, base_failed, kept in collect_rows(
        verdicts, "doc_id", "base_failed", "kept"
    ):
        assert kept == (not base_failed and is_good.get(doc_id, kept))
    assert not uses_python_udf(result_df)


def test_outliers_are_detected_per_document_group(strained_spark):
    def generate_table_text(seed):
        return generate_text(seed).replace(" ", " | ")

    good_rows = [
        *((n, generate_text(n), "en", "web") for n in range(300)),
        *((n, generate_table_text(n), "en", "tables") for n in range(100)),
        *[(None, generate_text(1), None, None)] * 2,
        (1, generate_text(2, 50_000), "en", "web"),
    ]
    bad_rows = [
        *[(5, generate_table_text(5), "en", "web")] * 150,
        (None, generate_table_text(6), "en", "tiny"),
        *((n, text, "en", None) for n, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    docs = with_conflicting_columns(documents(strained_spark, good_rows + bad_rows))
    filtered_df = keep_good(docs)
    assert filtered_df.columns == docs.columns
    assert_rows(filtered_df.select("doc_id", "text", "lang", "source"), good_rows)


def test_duplicated_outlier_is_rejected_even_as_group_majority(spark):
    junk = " ".join(f"${n}#{7 * n}%" for n in range(80))
    rows = [(n, generate_text(n) if n < 200 else junk) for n in range(500)]
    verdicts_df = evaluate_quality(documents(spark, rows)).select(
        "doc_id", "base_failed", "kept"
    )
    assert_rows(verdicts_df, [(n, False, n < 200) for n in range(500)])


def test_estimates_are_robust_to_one_third_outliers(spark):
    rng = np.random.default_rng(1)
    mean = [50, -20]
    covariance = [[400, 360], [360, 400]]
    inliers = rng.multivariate_normal(mean, covariance, 4000)
    points = [(1, 2, x, y) for x, y in [*inliers, *rng.normal([90, -60], 9, (2000, 2))]]
    points_df = create_df(
        spark, "cell bigint, family bigint, x double, y double", points
    )
    estimator = RobustCovariance(["x", "y"])
    estimates_df = estimator.fit(points_df)
    fit = estimates_df.first()
    scatter = np.array([[fit.cov_0_0, fit.cov_0_1], [fit.cov_0_1, fit.cov_1_1]])
    assert [fit.mean_0, fit.mean_1] == pytest.approx(mean, abs=1.5)
    assert scatter == pytest.approx(np.array(covariance), rel=0.15)

    distances_df = points_df.join(estimates_df, "cell").selectExpr(
        "x", "y", estimator.squared_distance()
    )
    *coordinates, squared_distances = distances_df.toPandas().to_numpy().T
    centered = np.transpose(coordinates) - [fit.mean_0, fit.mean_1]
    assert squared_distances == pytest.approx(
        (centered @ np.linalg.inv(scatter) * centered).sum(axis=1)
    )


def test_distance_is_null_when_no_document_passes_base_rules(spark):
    verdicts_df = evaluate_quality(
        documents(spark, [(1, None), (2, generate_text(1, 49))])
    )
    assert_rows(
        verdicts_df.select("base_failed", "kept", "distance"), [(True, False, None)] * 2
    )

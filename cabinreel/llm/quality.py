"""Filter out documents that are too short, too repetitive, or outliers within their group.

Rule-based filters run first. Documents that pass are described by five transformed features, and
are rejected if these are far from the robust estimate for their (language, source) group.
Low-quality texts cannot mask themselves by inflating that estimate, as long as they make up less
than half of the group's distinct texts. Texts are deduplicated before fitting, so that heavily
duplicated ones do not dominate the estimate.

Texts are read once and stay in the JVM; the estimate is fitted on all their materialized counts.

Edge cases: a null or empty text has no words and is rejected, and long texts are measured in full.
A null language or source forms its own group. Ids do not affect the result, and duplicate rows get
the same verdict. Empty input returns no rows. `keep_good` preserves extra columns of any name.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabinreel.llm.columns import text_or_empty
from cabinreel.llm.inputs import read_input
from cabinreel.llm.robust_covariance import RobustCovariance, chi_square_quantile
from cabinreel.llm.text_statistics import text_statistics
from cabinreel.operators.skew import SkewJoin
from cabinreel.runtime.lineage import written_copy

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Each feature's SQL expression, transformed to be roughly symmetric, and its scale: the variation
# allowed even within a homogeneous source.
FEATURES = {
    "word_length": ("ln(try_divide(word_chars, n_words))", 0.08),
    "symbols": ("sqrt(try_divide(n_symbols, word_chars))", 0.04),
    "non_letters": ("sqrt(try_divide(n_non_letters, word_chars))", 0.08),
    "repeated_lines": ("sqrt(try_divide(n_dup_lines, n_lines))", 0.2),
    "repeated_words": ("sqrt(try_divide(n_repeat_words, n_words))", 0.2),
}


@dataclass(frozen=True)
class QualityRules:
    """Rule-based filter thresholds, and the fraction of normally distributed documents to keep."""

    min_words: int = 50
    max_repeat_percent: int = 50
    confidence: float = 0.9999


DEFAULT_RULES = QualityRules()


def evaluate_quality(docs: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Return `doc_id`, `COUNT_COLUMNS`, `base_failed`, `kept` and robust `distance` per document.

    `docs` must have `doc_id, text, lang, source`. The distance is null for texts without words, and
    for groups in which no document passes the rule-based filters.
    """
    verdicts = _compute_verdicts(docs, rules, "doc_id")
    return verdicts.select(
        "row.doc_id", *COUNT_COLUMNS, "base_failed", "kept", "distance"
    )


def keep_good(docs: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Return the rows of `docs` that `evaluate_quality` marks as kept, unchanged.

    Rows are materialized together with their counts and then filtered, so no text is shuffled.
    """
    return _compute_verdicts(docs, rules, "*").filter("kept").select("row.*")


def _compute_verdicts(
    docs: DataFrame, rules: QualityRules, passthrough_cols: str
) -> DataFrame:
    counts_df = written_copy(
        docs.select(
            F.struct(passthrough_cols).alias("row"),
            _null_safe_hash("lang").alias("family"),
            _null_safe_hash("lang", "source").alias("cell"),
            F.xxhash64("text").alias("text_hash"),
            F.inline(F.array(text_statistics(text_or_empty()))),
        )
    )
    is_repetitive = f"100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    features_df = counts_df.selectExpr(
        "*",
        f"n_words < {rules.min_words} OR {is_repetitive} AS base_failed",
        *(f"{expr} / {scale}D AS {name}" for name, (expr, scale) in FEATURES.items()),
    )
    passing_df = features_df.filter("NOT base_failed AND n_words > 0")
    deduplicated_df = passing_df.select(
        "family", "cell", "text_hash", *FEATURES
    ).distinct()
    estimator = RobustCovariance(list(FEATURES))
    estimates = estimator.fit(written_copy(deduplicated_df.drop("text_hash")))
    max_distance = chi_square_quantile(rules.confidence, len(FEATURES)) ** 0.5
    return (
        SkewJoin(counts_df, "cell")
        .look_up(features_df, estimates, "left")
        .withColumn(
            "distance", F.round(F.sqrt(F.expr(estimator.squared_distance())), 6)
        )
        .withColumn(
            "kept",
            F.expr(f"NOT base_failed AND coalesce(distance <= {max_distance}D, false)"),
        )
    )


def _null_safe_hash(*columns: str) -> Column:
    """Hash `columns` with their null flags, since a plain hash ignores which column is null."""
    return F.xxhash64(*columns, *map(F.isnull, columns))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it is kept."""
    return evaluate_quality(read_input(spark, data_dir))

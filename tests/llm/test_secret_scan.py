"""Tests for cached secret scanning, using Python's regular expressions as the reference.

All credentials in this file are fake.
"""

import hashlib
import re

from cabinreel.llm.secret_scan import (
    BASE_RULES,
    BlobScanCache,
    SecretRule,
    secret_findings,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    uses_python_udf,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import assert_rows, create_df, collect_rows

HEX = "0123456789abcdef"
AWS_ACCESS_KEY = "AKIA" + "TEST" * 4
PATTERNS = {
    "assign": (
        r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}
TEXTS = [
    *EDGE_CASE_TEXTS,
    f'\U0001f37f é Api_KEY\' : "{HEX}" and {AWS_ACCESS_KEY}',
    f"token=secret: {'x' * 20}",
    f"to\u212aen={'x' * 20} passwd={'x' * 11} passwd={'x' * 12}",
    f"{HEX[1:]} {HEX}{HEX} {AWS_ACCESS_KEY[:17]} {AWS_ACCESS_KEY[:18]} AKIA{'1' * 16}",
    f"{generate_text(1, 100_000)} " + f"é {HEX} " * 5000,
]
HISTORY_SCHEMA = "file string, revision int, text string"


def search(text):
    matches = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return [f"{kind}:{start}:{end}" for start, _, kind, end in matches]


def spans(scanned_df, *key_columns):
    spans_expr = "transform(findings, f -> concat_ws(':', f.kind, f.start, f.end))"
    return scanned_df.selectExpr(*key_columns, spans_expr)


def test_findings_match_python_regex_search(strained_spark):
    rows = [*enumerate(TEXTS), (None, HEX), (None, HEX), (1, AWS_ACCESS_KEY)]
    docs = with_conflicting_columns(documents(strained_spark, rows))
    scanned_df = BlobScanCache(strained_spark).scan(docs, "doc_id")
    assert_rows(
        spans(scanned_df, "doc_id"), [(doc_id, search(text)) for doc_id, text in rows]
    )


def test_sample_report_matches_reference_without_python_udfs(spark, medium_dir):
    expected = []
    for doc_id, text in read_sample_table(medium_dir):
        findings = ",".join(search(text))
        counts = (findings.count(kind) for kind in PATTERNS)
        expected.append(
            (doc_id, *counts, hashlib.sha256(findings.encode()).hexdigest(), findings)
        )
    report_df = secret_findings(spark, medium_dir)
    assert any(row[-1] for row in expected) and not uses_python_udf(report_df)
    assert_rows(report_df, expected)


def test_scans_only_uncached_blob_and_rule_version_pairs(spark, tmp_path):
    def scan(rows, rules):
        cache = BlobScanCache(spark, str(tmp_path), rules)
        scanned_df = cache.scan(
            create_df(spark, HISTORY_SCHEMA, rows), "file", "revision"
        )
        pair_count = (
            cache.scans.read().selectExpr("sum(size(rule_versions))").first()[0]
        )
        return sorted(collect_rows(spans(scanned_df, "file", "revision"))), pair_count

    history = [("a", 1, HEX), ("a", 2, "mended"), ("b", 1, HEX)]
    expected = [("a", 1, ["hex:0:16"]), ("a", 2, []), ("b", 1, ["hex:0:16"])]
    assert scan(history, BASE_RULES) == (expected, 2 * 3)
    assert scan(history, BASE_RULES) == (expected, 2 * 3)

    history += [("c", 1, HEX), ("c", 2, "abcd")]
    assert scan(history, BASE_RULES) == (
        [*expected, ("c", 1, ["hex:0:16"]), ("c", 2, [])],
        3 * 3,
    )

    updated_rules = [*BASE_RULES[:2], SecretRule("hex", "[a-d]{4}")]
    findings, pair_count = scan(history[3:], updated_rules)
    assert (findings, pair_count) == (
        [("c", 1, ["hex:10:14"]), ("c", 2, ["hex:0:4"])],
        3 * 3 + 2,
    )


def test_redaction_masks_all_secrets_and_preserves_other_content(strained_spark):
    private_key = (
        "-----BEGIN TEST PRIVATE KEY-----\nbm90IGEga2V5\n-----END TEST PRIVATE KEY-----"
    )
    expected_by_input = {
        f'é token = "{HEX}"\ufeff, {AWS_ACCESS_KEY}': 'é token = "[REDACTED]"\ufeff, [REDACTED]',
        f"a\n{private_key}\nb": "a\n[REDACTED]\nb",
        f"eyJ{'x' * 9}.eyJ{'y' * 9}.zz Bearer {'x' * 20}": "[REDACTED] Bearer [REDACTED]",
        "see ftp://ann:pw@example.org:21/": "see ftp://ann:[REDACTED]@example.org:21/",
        TEXTS[-1]: TEXTS[-1].replace(HEX, "[REDACTED]"),
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    input_df, expected_df = (
        with_conflicting_columns(
            documents(strained_spark, [(None, text) for text in texts] * 2)
        )
        for texts in (expected_by_input, expected_by_input.values())
    )
    redacted_df = BlobScanCache(strained_spark).redact(
        input_df, "doc_id", length="n_chars"
    )
    assert redacted_df.columns == expected_df.columns
    assert_rows(redacted_df, collect_rows(expected_df))


def test_empty_input_adds_nothing_to_cache(spark):
    cache = BlobScanCache(spark)
    assert (
        cache.scan(documents(spark, []), "doc_id").isEmpty()
        and not cache.scans.batches()
    )

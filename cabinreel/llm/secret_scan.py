"""Incremental secret scanning across all file versions, without scanning any content twice.

Each version's text is a blob, content-addressed by its SHA-256. A persistent cache records which
rule versions have been applied to each blob, along with their findings. A scan evaluates only the
uncached (blob, rule version) pairs, then joins the findings back to all paths. Everything runs in
the JVM.

The cache is bucketed by blob, so a scan does not shuffle earlier results. It stores offsets, never
the secrets themselves.

Edge cases: null text is treated as the empty blob and has no findings. Long texts are scanned in
full. Paths may be null or duplicated, and every row gets the findings for its own text. Empty input
returns no rows and adds nothing to the cache. `scan` ignores extra columns and `redact` keeps them.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabinreel.llm.columns import (
    join_on_expression,
    replace_spans,
    temp_column_name,
    text_or_empty,
)
from cabinreel.llm.inputs import read_input
from cabinreel.operators.skew import SkewJoin, get_broadcast_threshold
from cabinreel.runtime.lineage import new_scratch_path, written_copy
from cabinreel.sources.keyed_tables import KeyedAppendTable

REDACTED = "[REDACTED]"

_SCAN_CACHE_SCHEMA = """
    blob binary, rule_versions array<string>,
    findings array<struct<rule_version: string, start: int, end: int, secret_start: int>>
"""


@dataclass(frozen=True)
class SecretRule:
    """A Java regex whose leftmost non-overlapping matches are reported as findings of one `kind`.

    `secret_group` captures the secret itself and must be at the end of the match. Matches whose
    secret is shorter than `min_length` are dropped.
    """

    kind: str
    pattern: str
    secret_group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule is edited, triggering a rescan of blobs."""
        return f"{self.kind}-{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:10]}"


# Assignments to credential-like names, cloud access key IDs, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        secret_group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# The base rules plus PEM private keys, JSON Web Tokens, bearer tokens, and passwords in URLs.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule(
        "pem",
        r"(?s)-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----.{0,16384}?-----END [A-Z ]{0,31}-----",
    ),
    SecretRule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]*+"),
    SecretRule("bearer", r"Bearer ++([\w.~+/=-]+)", secret_group=1, min_length=20),
    SecretRule("url", r"://[^\s/:@]*+:([^\s/@\[]++)(?=@)", secret_group=1),
)


class BlobScanCache:
    """Single-writer cache of scan results, stored in `cache_dir` (default: a new scratch path)."""

    def __init__(
        self,
        spark: SparkSession,
        cache_dir: str | None = None,
        rules: Sequence[SecretRule] = DEFAULT_RULES,
    ):
        cache_dir = cache_dir or new_scratch_path(spark, "ledger")
        self.scans = KeyedAppendTable(spark, cache_dir, _SCAN_CACHE_SCHEMA, ["blob"])
        self._rules = rules
        self._versions = F.lit([rule.version for rule in rules])

    def scan(self, files: DataFrame, *path_cols: str, text: str = "text") -> DataFrame:
        """Return the `path_cols`, `blob` and `findings` for every row of `files`.

        Each finding has `kind`, `start`, `end` and `secret_start`. Offsets are zero-based code
        points with an exclusive end. Findings are sorted by start, then by rule order. New results
        are committed to the cache atomically, so a failed scan leaves no partial state.
        """
        contents = files.select(
            _blob_key(path_cols, text), text_or_empty(text).alias("text")
        )
        blob_paths = written_copy(contents.select("key.*"))
        blobs = written_copy(
            blob_paths.groupBy("blob").agg(F.min("path").alias("path"))
        )
        unscanned = written_copy(self._unseen(blobs))
        if not unscanned.isEmpty():
            # Join on one path per blob to avoid skew from heavily duplicated blobs. If there are
            # few unscanned blobs, they are broadcast and no text is shuffled.
            scan_keys = unscanned.selectExpr(
                "struct(blob, path) AS key", "blob", "rule_versions"
            )
            findings = self._search(contents.join(scan_keys, "key"))
            entries = unscanned.drop("path").join(findings, "blob", "left")
            self.scans.commit(entries, len(self.scans.batches()))
        return (
            SkewJoin(blob_paths, "blob")
            .join(blob_paths, self._findings(blobs), "left")
            .selectExpr("path.*", "blob", "coalesce(findings, array()) AS findings")
        )

    def redact(
        self,
        files: DataFrame,
        *path_cols: str,
        text: str = "text",
        length: str | None = None,
    ) -> DataFrame:
        """Return all rows of `files` with each secret replaced by a redaction marker.

        `length` optionally names a character count column to update for redacted texts.
        Rows without findings are returned unchanged, including those with null text.
        """
        temp_col = temp_column_name()
        flagged = self.scan(files, *path_cols, text=text).filter("size(findings) > 0")
        join_key = F.struct("blob", F.struct(*path_cols).alias("path")).alias("key")
        lookup = written_copy(
            flagged.select(join_key, F.col("findings").alias(temp_col)).distinct()
        )
        # JSON size is a conservative estimate: a row takes less space in a hash table.
        size_bytes = (
            lookup.selectExpr("sum(octet_length(to_json(struct(*))))").first()[0] or 0
        )
        if size_bytes < get_broadcast_threshold(files.sparkSession):
            lookup = F.broadcast(lookup)
        df = join_on_expression(files, _blob_key(path_cols, text), lookup, "left")
        findings = F.col(temp_col)
        redacted = replace_spans(
            text_or_empty(text), findings.secret_start, findings.end, REDACTED
        )
        updates = {text: redacted}
        if length:
            updates[length] = F.length(text)
        for name, value in updates.items():
            df = df.withColumn(
                name, F.when(findings.isNull(), F.col(name)).otherwise(value)
            )
        return df.drop(temp_col)

    def _unseen(self, blobs: DataFrame) -> DataFrame:
        """Return the blobs that still need scanning, with their missing `rule_versions`."""
        scans = self.scans.read_keys(blobs)
        cached_versions = scans.groupBy("blob").agg(
            F.collect_list("rule_versions").alias("seen")
        )
        missing = F.array_except(
            self._versions, F.expr("coalesce(flatten(seen), array())")
        )
        return (
            blobs.join(cached_versions, "blob", "left")
            .select("blob", "path", missing.alias("rule_versions"))
            .filter("size(rule_versions) > 0")
        )

    def _search(self, blobs: DataFrame) -> DataFrame:
        """Return `findings` for blobs that have any. Offsets are a running sum of lengths."""
        matches = blobs.select(
            "blob", F.inline(F.concat(*map(_matches, self._rules)))
        ).distinct()
        window = Window.partitionBy("blob", "rule_version").orderBy("match_no")
        finding = "struct(rule_version, end - length AS start, end, end - secret AS secret_start)"
        return (
            matches.withColumn(
                "end", F.sum(F.expr("gap + length")).over(window).cast("int")
            )
            .filter("is_long_enough")
            .groupBy("blob")
            .agg(F.collect_list(F.expr(finding)).alias("findings"))
        )

    def _findings(self, blobs: DataFrame) -> DataFrame:
        """Read each blob's cached findings for the current rules, ignoring outdated versions."""
        kind = F.element_at(
            F.lit([rule.kind for rule in self._rules]), F.col("rule_no")
        )
        finding = F.struct(kind.alias("kind"), "start", "end", "secret_start").alias(
            "finding"
        )
        sorted_findings = F.sort_array(
            F.collect_list(F.struct("start", "rule_no", finding))
        )
        return (
            self.scans.read_keys(blobs)
            .select("blob", F.inline("findings"))
            .withColumn(
                "rule_no", F.array_position(self._versions, F.col("rule_version"))
            )
            .withColumn("rule_no", F.col("rule_no").cast("int"))
            .filter("rule_no > 0")
            .groupBy("blob")
            .agg(sorted_findings.finding.alias("findings"))
        )


def _blob_key(path_cols: Sequence[str], text: str) -> Column:
    blob = F.unhex(F.sha2(text_or_empty(text), 256))
    return F.struct(blob.alias("blob"), F.struct(*path_cols).alias("path")).alias("key")


def _matches(rule: SecretRule) -> Column:
    """Return the lengths of each match, its secret and the preceding gap, for a pending rule."""
    pattern = F.lit(rule.pattern)
    segments = F.arrays_zip(
        F.split("text", pattern).alias("gap"),
        F.regexp_extract_all("text", pattern, 0).alias("match"),
        F.regexp_extract_all("text", pattern, rule.secret_group).alias("secret"),
    )

    def compute_lengths(segment: Column, match_index: Column) -> Column:
        return F.struct(
            F.lit(rule.version).alias("rule_version"),
            match_index.alias("match_no"),
            F.length(segment.gap).alias("gap"),
            F.length(segment.match).alias("length"),
            F.length(segment.secret).alias("secret"),
            (F.length(segment.secret) >= rule.min_length).alias("is_long_enough"),
        )

    should_extract = F.array_contains("rule_versions", rule.version) & F.regexp_like(
        "text", pattern
    )
    return F.when(should_extract, F.transform(segments, compute_lengths)).otherwise(
        F.array()
    )


def secret_findings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each document's secrets by kind and offset. `output_dir` stores the scan cache."""

    def filter_by_rules(*rules: SecretRule) -> Column:
        return F.filter(
            "findings", lambda f: f.kind.isin([rule.kind for rule in rules])
        )

    def format_spans(findings: Column | str) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f.kind, f.start, f.end)
        )
        return F.array_join(spans, ",")

    scanned = BlobScanCache(spark, output_dir).scan(
        read_input(spark, data_dir), "doc_id"
    )
    return scanned.select(
        "doc_id",
        *(
            F.size(filter_by_rules(rule)).cast("bigint").alias(f"n_{rule.kind}")
            for rule in BASE_RULES
        ),
        F.sha2(format_spans(filter_by_rules(*BASE_RULES)), 256).alias("base_sha256"),
        format_spans("findings").alias("spans"),
    )

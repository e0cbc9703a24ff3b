"""Classify pages by URL using site-level rules and a blocklist of individual pages.

The blocklist may be too large to broadcast, so a Bloom filter of its canonical URLs is broadcast
instead. Most pages miss the filter and are never shuffled. Candidate hits are verified with an
exact hash join against the blocklist to remove false positives. Everything runs in the JVM.

Edge cases: a null URL, or one without "://", has an empty host and path, matches no rule, is never
listed, and is allowed. Such blocklist entries are ignored, duplicates count once, and an empty
blocklist blocks nothing. URLs of any length are compared in full. Every page row gets a verdict,
and empty input returns no rows. Extra columns are preserved unless an output column replaces them.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabinreel.llm.bloom import BITS_PER_KEY, BlockedBloomFilter
from cabinreel.llm.columns import with_struct_fields
from cabinreel.llm.urls import canonical_url, extract_host, extract_path
from cabinreel.operators.skew import SkewJoin
from cabinreel.runtime.lineage import written_copy

ALLOW, BLOCK = "allow", "block"

# Each rule is a host followed by a path prefix.
DEFAULT_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Mapping[str, str] = DEFAULT_RULES,
    bits_per_key: float = BITS_PER_KEY,
) -> DataFrame:
    """Add `host`, `path`, `canonical_url`, `listed`, `rule` and `verdict`. Both inputs need `url`.

    A rule matches URLs on its host or any subdomain whose path starts with the rule's path prefix.
    The longest matching rule takes precedence, with ties broken alphabetically. If none matches,
    `rule` is null and the page is blocked if and only if it is on the blocklist.
    """
    url = F.col("url")
    canonical = canonical_url(url).alias("canonical_url")
    blocked_urls = written_copy(blocklist.select(canonical).distinct()).dropna()
    url_parts = F.struct(
        extract_host(url).alias("host"), extract_path(url).alias("path"), canonical
    )
    parsed = with_struct_fields(pages, url_parts).drop("listed")
    probed = BlockedBloomFilter(blocked_urls, bits_per_key).probe(
        parsed, "canonical_url", "listed"
    )
    return (
        probed.filter("NOT listed")
        .union(
            _verify_blocklist_hits(probed.filter("listed").drop("listed"), blocked_urls)
        )
        .withColumn("rule", _longest_matching_rule(rules))
        .withColumn("verdict", _verdict(rules))
    )


def _verify_blocklist_hits(candidates: DataFrame, blocked_urls: DataFrame) -> DataFrame:
    """Set `listed` with an exact join against the blocklist, salting hot URLs to avoid skew."""
    hits = written_copy(candidates.select("canonical_url", F.struct("*").alias("page")))
    lookup = blocked_urls.withColumn("found", F.lit(True)).hint("shuffle_hash")
    joined = SkewJoin(hits, "canonical_url").join(hits, lookup, "left")
    return joined.selectExpr("page.*", "found IS NOT NULL AS listed")


def _longest_matching_rule(rules: Mapping[str, str]) -> Column:
    match_exprs = []
    for rule in sorted(rules, key=lambda rule: (-len(rule), rule)):
        host, slash, path = rule.partition("/")
        host_matches = F.concat(F.lit("."), "host").endswith(f".{host}")
        match_exprs.append(
            F.when(host_matches & F.col("path").startswith(slash + path), rule)
        )
    return F.coalesce(*match_exprs, F.lit(None).cast("string"))


def _verdict(rules: Mapping[str, str]) -> Column:
    rule_verdicts = (
        F.when(F.col("rule") == rule, verdict) for rule, verdict in rules.items()
    )
    return F.coalesce(*rule_verdicts, F.when(F.col("listed"), BLOCK), F.lit(ALLOW))

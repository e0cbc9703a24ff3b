"""Cluster near-duplicate documents by the SimHash fingerprints of their word shingles.

Words are split on ASCII whitespace, with A to Z lowercased. A shingle is four words joined by
spaces, or all words of a shorter text, and repeated shingles count each time. A bit of the
fingerprint is 1 if it is set in more than half of the shingles' XXH64 hashes (Charikar, 2002).
Documents whose fingerprints are within a Hamming distance of four are linked, and each connected
component forms a cluster.

Fingerprints are deduplicated before the search, so exact duplicates only need to be counted.

Edge cases: null, empty and blank texts have fingerprint 0 and are linked like any other, and long
texts are shingled in full. Rows are linked by text only, never by ID, and null IDs sort last. Ties
between rows with the same ID in a cluster are broken by text hash, then by the other columns.
Empty input returns no rows. `drop_near_duplicates` preserves extra columns of any name.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabinreel.llm.batches import (
    Texts,
    lengths_to_offsets,
    apply_text_udf,
    expand_ranges,
)
from cabinreel.llm.columns import deduplicate_by_key, row_key
from cabinreel.llm.hamming_links import (
    DEFAULT_TREE_CONFIG,
    TreeConfig,
    link_fingerprints,
)
from cabinreel.llm.inputs import read_input
from cabinreel.llm.words import WHITESPACE_DELIMITED, WordBatch
from cabinreel.operators.components import connected_components
from cabinreel.operators.skew import SkewJoin
from cabinreel.runtime.lineage import written_copy

HASH_SEED = 42


@dataclass(frozen=True)
class SimHashSettings:
    """Shingle size in words and the maximum Hamming distance between linked fingerprints."""

    shingle_words: int = 4
    max_distance: int = 4
    shape: TreeConfig = DEFAULT_TREE_CONFIG


DEFAULT_SETTINGS = SimHashSettings()


def simhash(
    text_col: str = "text", shingle_words: int = DEFAULT_SETTINGS.shingle_words
) -> Column:
    """Return the 64-bit SimHash fingerprint of a text column as a bigint."""

    def fingerprint_batches(batches: Iterator[Texts]) -> Iterator[list]:
        for texts in batches:
            yield [
                _majority_bits(
                    *_shingle_hashes(
                        WordBatch(texts, WHITESPACE_DELIMITED), shingle_words
                    )
                )
            ]

    return apply_text_udf(
        fingerprint_batches, text_col, "fingerprint bigint"
    ).fingerprint


def _shingle_hashes(
    words: WordBatch, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles and the shingle count for each text."""
    joined_words, word_offsets = words.spaced()
    widths = np.minimum(words.counts, shingle_words)
    counts = np.where(words.counts > 0, words.counts - widths + 1, 0)
    text_idx, word_idx = expand_ranges(words.firsts[:-1], words.firsts[:-1] + counts)
    starts = word_offsets[word_idx]
    ends = word_offsets[word_idx + widths[text_idx]] - 1
    shingles = map(joined_words.__getitem__, map(slice, starts.data, ends.data))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    return np.fromiter(hashes, np.uint64, len(word_idx)), counts


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute the bitwise majority of each text's shingle hashes.

    Each pass counts two bit positions at once, one in each half of a 64-bit sum.
    """
    non_empty = np.flatnonzero(counts)
    offsets = lengths_to_offsets(counts)[non_empty]
    halves = np.zeros((len(counts), 2), np.uint32)
    for bit in range(32 if len(non_empty) else 0):
        bit_counts = np.add.reduceat(hashes >> bit & 0x1_0000_0001, offsets).view(
            np.uint32
        )
        is_set = bit_counts.reshape(-1, 2) > counts[non_empty, None] // 2
        halves[non_empty] |= is_set.astype(np.uint32) << bit
    return halves.view(np.int64).ravel()


def find_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (16 hex digits), `component_id` and `group_size` per document.

    `component_id` is the smallest `doc_id` in the cluster, and is null only if all its IDs are.
    """
    fingerprints = _compute_fingerprints(docs, settings)
    return (
        SkewJoin(fingerprints, "fingerprint")
        .join(fingerprints, _cluster_fingerprints(fingerprints, settings))
        .selectExpr(
            "key.id AS doc_id",
            "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
            "head.id AS component_id",
            "group_size",
        )
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Keep each cluster's row with the smallest `doc_id`, unchanged and once even if duplicated."""
    clusters = _cluster_fingerprints(_compute_fingerprints(docs, settings), settings)
    representative_keys = clusters.filter("holds_head").selectExpr("head AS key")
    return deduplicate_by_key(docs, row_key("doc_id", "text"), representative_keys)


def _compute_fingerprints(docs: DataFrame, settings: SimHashSettings) -> DataFrame:
    fingerprint = simhash("text", settings.shingle_words).alias("fingerprint")
    return written_copy(
        docs.select(row_key("doc_id", "text").alias("key"), fingerprint)
    )


def _cluster_fingerprints(
    fingerprints: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Return the cluster representative (`head`) and cluster size for each distinct fingerprint.

    `holds_head` is true for the representative's own fingerprint.
    """
    distinct = written_copy(
        fingerprints.groupBy("fingerprint").agg(
            F.expr("min(struct(key.id IS NULL AS unnamed, key)) AS first"),
            F.count("*").alias("copies"),
        )
    )
    edges = link_fingerprints(distinct, settings.max_distance, settings.shape)
    components = connected_components(edges, "source", "target")
    linked = written_copy(
        components.selectExpr("node AS fingerprint", "component").join(
            distinct, "fingerprint"
        )
    )
    cluster_stats = linked.groupBy("component").agg(
        F.min("first").alias("first_of_all"), F.sum("copies").alias("members")
    )
    clustered = SkewJoin(linked, "component").join(
        linked.select("component", "fingerprint"), cluster_stats
    )
    return distinct.join(clustered, "fingerprint", "left").selectExpr(
        "fingerprint",
        "coalesce(first_of_all, first).key AS head",
        "coalesce(members, copies) AS group_size",
        "coalesce(first_of_all = first, true) AS holds_head",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and its cluster of exact and near duplicates."""
    return find_near_duplicates(read_input(spark, data_dir))

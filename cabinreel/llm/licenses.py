"""Detect the licences that documents declare, using notice phrases and SPDX tags.

Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased, so matching
ignores case, punctuation and line breaks. A single Aho-Corasick automaton finds all phrases,
including overlapping ones, in one pass over the text. No shuffle is required.

Edge cases: a null or empty text, like any text without a notice, has no labels, a score of 0 and
null terms, and is allowed. Long texts are scanned in full. Rows are evaluated independently, and
empty input returns no rows. Extra columns are preserved, unless a result column of the same name
overwrites them.
"""

from collections.abc import Iterator, Mapping
from math import prod

import ahocorasick
from pyspark.sql import DataFrame, SparkSession

from cabinreel.llm.batches import Texts, apply_text_udf
from cabinreel.llm.columns import with_struct_fields
from cabinreel.llm.inputs import read_input
from cabinreel.llm.license_terms import (
    LicenseGrant,
    LicenseCategory,
    evaluate_expression,
    get_license_category,
    tokenize_expression,
)
from cabinreel.llm.words import WordBatch

# Map notice phrases to licence labels. Matches of the base phrases are also reported separately.
BASE_NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
EXTRA_NOTICES = {
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "apache license 2": "apache-2",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "gnu lesser general public license": "lgpl",
    "gnu general public license": "gpl",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "cc0 1 0": "cc0",
    "cc by 4 0": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "creative commons attribution 4 0": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "free and unencumbered software released into the public domain": "unlicense",
    "all rights reserved": "proprietary",
}
SPDX_TAG = "spdx license identifier"
MALFORMED = "malformed-spdx"

# Confidence that a text declares a licence, given a single match of each type.
_TAG_WEIGHT = 0.95
_NOTICE_WEIGHT = 0.7
_MALFORMED_WEIGHT = 0.3

_SCHEMA = """
    n_words bigint, n_base bigint, first_word bigint, last_word bigint,
    base_labels string, labels string, score double, terms string, allowed boolean
"""


class _LicenseScanner:
    """Matches notice phrases and SPDX tags with an Aho-Corasick automaton and scores them."""

    def __init__(self, notices: Mapping[str, str], max_category: LicenseCategory):
        self._strictest = max_category
        self._automaton = ahocorasick.Automaton()
        for phrase, label in {**notices, **BASE_NOTICES, SPDX_TAG: None}.items():
            words = WordBatch([phrase.encode()])
            key = f" {words.spaced()[0].decode('latin-1')} "
            self._automaton.add_word(key, (len(words), label, phrase in BASE_NOTICES))
        self._automaton.make_automaton()

    def scan(self, texts: Texts) -> Iterator[tuple]:
        """Yield one row matching `_SCHEMA` for each text."""
        words = WordBatch(texts)
        normalised, word_offsets = words.spaced()
        base_matches = [[] for _ in texts]
        evidence = [[] for _ in texts]
        for end, (phrase_len, label, is_base) in self._automaton.iter(
            f" {normalised.decode('latin-1')} "
        ):
            next_word = int(word_offsets.searchsorted(end))
            text_idx = words.text_of(next_word - phrase_len)
            if next_word > words.firsts[text_idx + 1]:
                continue
            if is_base:
                base_matches[text_idx].append(
                    (next_word - phrase_len - words.firsts[text_idx], label)
                )
            if label:
                evidence[text_idx].append(
                    (LicenseGrant([label], get_license_category(label)), _NOTICE_WEIGHT)
                )
            elif words.data.startswith(
                b":", words.ends[next_word - 1], words.text_edges[text_idx + 1]
            ):
                evidence[text_idx].append(
                    _parse_spdx_tag(words, next_word - 1, text_idx)
                )
        for n_words, matches, text_evidence in zip(
            words.counts, base_matches, evidence
        ):
            starts = [start for start, _ in matches]
            start_bounds = min(starts, default=None), max(starts, default=None)
            base_labels = ",".join(sorted({label for _, label in matches}))
            yield n_words, len(matches), *start_bounds, base_labels, *self._weigh(
                text_evidence
            )

    def _weigh(self, evidence: list[tuple[LicenseGrant, float]]) -> tuple:
        """Return `(labels, score, terms, allowed)`. The most restrictive declaration applies."""
        weights: dict[str, float] = {}
        for grant, weight in evidence:
            weights |= {
                label: max(weight, weights.get(label, 0)) for label in grant.labels
            }
        # Open licences also say "all rights reserved", so it only sets the terms when found alone.
        categories = [
            grant.terms for grant, _ in evidence if grant.labels != ["proprietary"]
        ]
        category = max(
            categories, default=LicenseCategory.RESTRICTED if evidence else None
        )
        return (
            ",".join(sorted(weights)),
            1.0 - prod(1 - weight for weight in sorted(weights.values())),
            None if category is None else category.name.lower(),
            category is None or category <= self._strictest,
        )


def _parse_spdx_tag(
    words: WordBatch, last_word: int, text_idx: int
) -> tuple[LicenseGrant, float]:
    tokens = tokenize_expression(
        words.data, words.ends[last_word] + 1, words.text_edges[text_idx + 1]
    )
    try:
        return evaluate_expression(tokens), _TAG_WEIGHT
    except ValueError:
        return LicenseGrant([MALFORMED], LicenseCategory.UNKNOWN), _MALFORMED_WEIGHT


def scan_licenses(
    docs: DataFrame,
    notices: Mapping[str, str] = EXTRA_NOTICES,
    max_category: LicenseCategory = LicenseCategory.WEAK_COPYLEFT,
    text_col: str = "text",
) -> DataFrame:
    """Add licence columns. A text is `allowed` if its `terms` are no stricter than `max_category`.

    `n_base` is the number of base phrase matches; `first_word` and `last_word` are the zero-based
    word indices where the first and last of them start. `base_labels` holds their labels, and
    `labels` also includes those from `notices` and SPDX tags; both are deduplicated, sorted and
    comma-separated. `score` is a confidence from 0 to 1 that increases with the evidence.
    """

    def scan_chunks(chunks: Iterator[Texts]) -> Iterator[list]:
        scanner = _LicenseScanner(notices, max_category)
        return (list(zip(*scanner.scan(texts))) for texts in chunks)

    return with_struct_fields(docs, apply_text_udf(scan_chunks, text_col, _SCHEMA))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licences and whether it may be used for training."""
    return scan_licenses(read_input(spark, data_dir).select("doc_id", "text")).drop(
        "text"
    )

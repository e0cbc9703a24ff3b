"""Text quality statistics, computed as a single column expression over the full text."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabinreel.llm.columns import bind_once

_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"
_LETTERS_PATTERN = r"[\p{L}\p{M}]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_NGRAM_SIZE = 3
_POSITION_BITS = 31


def text_statistics(text: Column) -> Column:
    """Return a struct of counts for a non-null text, splitting words on ASCII whitespace.

    - `n_words` and `word_chars`: words and their total length in code points.
    - `n_symbols`: characters in `#*$%&|<>`.
    - `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words covered by any word trigram that occurs more than once.
    - `n_lines`: non-blank lines.
    - `n_non_letters`: non-letter characters in words.
    """

    def compute_counts(parts: Column) -> Column:
        counts = {
            "n_words": F.size(parts.words),
            "word_chars": F.length(parts.squeezed),
            "n_symbols": F.regexp_count(parts.non_letters, F.lit(_SYMBOL_PATTERN)),
            "n_dup_lines": F.size(parts.lines) - F.size(F.array_distinct(parts.lines)),
            "n_repeat_words": _count_repeated_words(parts.words),
            "n_lines": F.size(parts.lines),
            "n_non_letters": F.length(parts.non_letters),
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    def extract_parts(words: Column) -> Column:
        return bind_once(
            F.concat_ws("", words),
            lambda concatenated: F.struct(
                words.alias("words"),
                concatenated.alias("squeezed"),
                F.regexp_replace(concatenated, _LETTERS_PATTERN, "").alias(
                    "non_letters"
                ),
                F.filter(
                    F.split(text, "\n"),
                    lambda line: line.rlike(_NON_WHITESPACE_PATTERN),
                ).alias("lines"),
            ),
        )

    return bind_once(
        bind_once(
            F.array_remove(F.split(text, _WHITESPACE_PATTERN), ""), extract_parts
        ),
        compute_counts,
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, using sorting to run in O(n log n).

    A cheap first sort, over hashes with the position packed into the low bits, narrows the search
    to a few candidates. A second sort, over the candidates' actual words, makes the count exact.
    """

    def get_ngram(pos: Column) -> list[Column]:
        return [F.get(words, pos + offset) for offset in range(_NGRAM_SIZE)]

    def resolve_ngram(packed_hash: Column) -> Column:
        pos = packed_hash.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(pos)).alias("window"), pos.alias("place")
        )

    # The last two positions yield truncated n-grams, which cannot match any other.
    packed_hashes = F.transform(
        words,
        lambda _, pos: F.shiftleft(F.xxhash64(*get_ngram(pos)), _POSITION_BITS) + pos,
    )
    candidates = _find_duplicate_entries(
        packed_hashes, lambda h: F.shiftright(h, _POSITION_BITS)
    )
    repeated = _find_duplicate_entries(
        F.transform(candidates, resolve_ngram), lambda entry: entry.window
    )
    return bind_once(F.sort_array(repeated.place), _count_covered_words)


def _find_duplicate_entries(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return the entries whose `key` occurs more than once."""

    def keep_adjacent_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_key, next_key = (
                key(F.get(sorted_entries, index + offset)) for offset in (-1, 1)
            )
            return (key(entry) == prev_key) | (key(entry) == next_key)

        return F.filter(sorted_entries, is_duplicate)

    return bind_once(F.sort_array(entries), keep_adjacent_duplicates)


def _count_covered_words(places: Column) -> Column:
    """Count the words covered by the n-grams starting at the given sorted positions."""
    increments = F.transform(
        places, lambda pos, i: F.least(pos - F.get(places, i - 1), F.lit(_NGRAM_SIZE))
    )
    return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

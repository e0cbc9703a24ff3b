"""Detect and remove benchmark contamination in training documents by n-gram matching.

Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased. A window is a
word 13-gram from a benchmark item, or the whole item if it is shorter. Window hashes are
broadcast and documents are scanned within their partitions, so the corpus is not shuffled. Hash
matches are verified word by word. A prompt shared by thousands of items is verified only once,
and the long item lists of the texts that contain it are built in small batches.

Edge cases: null and empty texts have no words in either input, and long texts are not truncated.
An item with a null id still matches but is omitted from `item_ids`, and rows that share an
`item_id` count as one item. Each document row is evaluated independently of its id and keeps its
other columns. An empty benchmark produces no hits, and an empty corpus produces no rows.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cabinreel.llm.batches import (
    Texts,
    iter_batch_ranges,
    lengths_to_offsets,
    join_bytes,
    apply_text_udf,
    slice_buffer,
    expand_ranges,
    to_utf8,
)
from cabinreel.llm.columns import (
    replace_spans,
    temp_column_name,
    text_or_empty,
    with_struct_fields,
)
from cabinreel.llm.inputs import read_input
from cabinreel.llm.words import RollingHash, WordBatch
from cabinreel.runtime.lineage import written_copy

WINDOW_WORDS = 13
# A document is contaminated if at least one in this many of its words matches the benchmark.
WORDS_PER_HIT = 20
# Maximum benchmark text size per broadcast. The resulting index is about six times as large.
BENCHMARK_BATCH_BYTES = 16 * 2**20

_MAX_ITEMS_PER_BATCH = 2**19
_SPAN_FIELDS = ("first_word", "end_word", "start", "end")
_HITS_SCHEMA = """
    n_words bigint, item_ids array<string>,
    hit_spans array<struct<first_word: int, end_word: int, start: int, end: int>>
"""


class _WindowIndex(NamedTuple):
    """An inverted index of the distinct windows in a batch of benchmark items, sorted by hash.

    Window `w` is the `widths[w]` words starting at `firsts[w]` in `spelling`, which holds indexes
    into `vocabulary`. Its posting list is number `item_lists[w]`, and posting list `n` is
    `items[item_edges[n]:item_edges[n + 1]]`. `occupied` is a prefilter on a hash's low bits that
    avoids unnecessary binary searches.
    """

    occupied: np.ndarray
    hashes: np.ndarray
    firsts: np.ndarray
    widths: np.ndarray
    widths_in_use: list[int]
    spelling: np.ndarray
    vocabulary: pa.Array
    item_lists: np.ndarray
    item_edges: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    def occurrences(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and window index of every verified match."""
        rolling_hash = RollingHash(words.hashes())
        matches = [np.zeros((2, 0), np.int64)]
        for width in self.widths_in_use:
            starts = np.arange(len(words) - width + 1)
            hashes = rolling_hash.of(starts, starts + width)
            starts = np.flatnonzero(
                self.occupied[hashes.view(np.int64) & len(self.occupied) - 1]
            )
            bounds = (
                self.hashes.searchsorted(hashes[starts], side)
                for side in ("left", "right")
            )
            candidate_idx, window_idx = expand_ranges(*bounds)
            starts = starts[candidate_idx]
            is_match = self.widths[window_idx] == width
            is_match &= words.text_of(starts) == words.text_of(starts + width - 1)
            for offset in range(width if len(starts) else 0):
                word_ids = self.spelling.take(
                    self.firsts[window_idx] + offset, mode="clip"
                )
                is_same_word = pc.equal(
                    words.array.take(starts + offset), self.vocabulary.take(word_ids)
                )
                is_match &= is_same_word.to_numpy(zero_copy_only=False)
            matches.append(np.stack([starts[is_match], window_idx[is_match]]))
        return tuple(np.hstack(matches))


def _index_windows(items: list[Row], window: int) -> _WindowIndex:
    words = WordBatch([item.text for item in items])
    item_widths = np.minimum(words.counts, window)
    window_counts = np.where(words.counts > 0, words.counts - item_widths + 1, 0)
    item_idx, starts = expand_ranges(
        words.firsts[:-1], words.firsts[:-1] + window_counts
    )
    hashes = RollingHash(words.hashes()).of(starts, starts + item_widths[item_idx])
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    item_idx = item_idx[order]
    starts = starts[order]
    widths = item_widths[item_idx]

    encoded = words.array.dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    duplicate_idx = (
        np.flatnonzero((hashes[1:] == hashes[:-1]) & (widths[1:] == widths[:-1])) + 1
    )
    for offset in range(window):
        positions = np.minimum(offset, widths[duplicate_idx] - 1)
        duplicate_idx = duplicate_idx[
            word_ids[starts[duplicate_idx] + positions]
            == word_ids[starts[duplicate_idx - 1] + positions]
        ]
    distinct_idx = np.delete(np.arange(len(hashes)), duplicate_idx)
    posting_lists = slice_buffer(
        item_idx.astype(np.int32), 4 * np.append(distinct_idx, len(item_idx))
    ).dictionary_encode()

    occupied = np.zeros(max(2**20, 4 << len(distinct_idx).bit_length()), bool)
    occupied[hashes.view(np.int64) & len(occupied) - 1] = True
    return _WindowIndex(
        occupied=occupied,
        hashes=hashes[distinct_idx],
        firsts=starts[distinct_idx].astype(np.int32),
        widths=widths[distinct_idx].astype(np.int16),
        widths_in_use=np.unique(widths).tolist(),
        spelling=word_ids,
        vocabulary=encoded.dictionary,
        item_lists=posting_lists.indices.to_numpy(),
        item_edges=lengths_to_offsets(
            pc.binary_length(posting_lists.dictionary).to_numpy() // 4
        ),
        items=np.frombuffer(join_bytes(posting_lists.dictionary), np.int32),
        item_ids=pa.array([item.item_id for item in items], pa.string()),
    )


def _find_hits(index: _WindowIndex, words: WordBatch) -> Iterator[tuple]:
    """Yield the `_HITS_SCHEMA` columns for batches of texts, bounded by matched item count."""
    match_starts, window_idx = index.occurrences(words)
    spans = _merge_hit_spans(
        words, match_starts, match_starts + index.widths[window_idx]
    )
    text_idx, list_idx = _distinct_pairs(
        words.text_of(match_starts), index.item_lists[window_idx]
    )
    list_starts = index.item_edges[list_idx]
    list_ends = index.item_edges[list_idx + 1]
    text_offsets = text_idx.searchsorted(np.arange(len(words.firsts)))
    for start, end in iter_batch_ranges(
        np.diff(lengths_to_offsets(list_ends - list_starts)[text_offsets]),
        _MAX_ITEMS_PER_BATCH,
    ):
        batch_slice = slice(text_offsets[start], text_offsets[end])
        hit_idx, posting_idx = expand_ranges(
            list_starts[batch_slice], list_ends[batch_slice]
        )
        batch_text_idx, item_idx = _distinct_pairs(
            text_idx[batch_slice][hit_idx] - start, index.items[posting_idx]
        )
        item_ids = _group_by_text(
            end - start, batch_text_idx, index.item_ids.take(item_idx)
        )
        yield words.counts[start:end], item_ids, spans[start:end]


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate and sort pairs of 32-bit indexes."""
    return np.divmod(np.unique(left << 32 | right), 2**32)


def _merge_hit_spans(
    words: WordBatch, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Merge overlapping matches and return a list of spans per text."""
    starts, ends = np.sort(starts), np.sort(ends)
    overlaps = np.flatnonzero(starts[1:] < ends[:-1])
    starts = np.delete(starts, overlaps + 1)
    ends = np.delete(ends, overlaps)
    text_idx = words.text_of(starts)
    word_offsets = np.stack([starts, ends]) - words.firsts[text_idx]
    char_offsets = words.code_points(
        np.stack([words.starts[starts], words.ends[ends - 1]]), text_idx
    )
    columns = list(np.vstack([word_offsets, char_offsets]).astype(np.int32))
    return _group_by_text(
        len(words.counts), text_idx, pa.StructArray.from_arrays(columns, _SPAN_FIELDS)
    )


def _group_by_text(n_texts: int, text_idx: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(
        text_idx.searchsorted(np.arange(n_texts + 1)), values
    )


def _scan(broadcast_index: Broadcast, text: str) -> Column:
    def find_hits(chunks: Iterator[Texts]) -> Iterator[tuple]:
        index = _WindowIndex(*broadcast_index.value)
        for words in map(WordBatch, chunks):
            yield from _find_hits(index, words)

    return apply_text_udf(find_hits, text, _HITS_SCHEMA)


def _iter_benchmark_batches(
    benchmark: DataFrame, max_bytes: int
) -> Iterator[list[Row]]:
    """Yield one or more item batches of at most `max_bytes`. An oversized item is yielded alone."""
    items_df = benchmark.select(
        F.col("item_id").cast("string"), to_utf8().alias("text")
    )
    batch, remaining_bytes = [], max_bytes
    for item in items_df.toLocalIterator():
        item_bytes = len(item.text) + len(item.item_id or "") + 1
        if batch and item_bytes > remaining_bytes:
            yield batch
            batch, remaining_bytes = [], max_bytes
        batch.append(item)
        remaining_bytes -= item_bytes
    yield batch


def mark_contamination(
    docs_df: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    window: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
    portion_bytes: int = BENCHMARK_BATCH_BYTES,
    into: str = "contamination",
) -> DataFrame:
    """Add the struct `into`: `n_words`, `n_hit`, `item_ids`, `hit_spans` and `contaminated`.

    `benchmark` needs `item_id` and `text` columns. A word is a hit if any matched window covers it.
    Item ids are deduplicated and sorted as strings. Spans have both word and code point offsets,
    zero-based with exclusive ends. A benchmark larger than `portion_bytes` is broadcast in
    batches, at the cost of one pass over the corpus per batch.
    """
    sc = docs_df.sparkSession.sparkContext
    hits, broadcast_index = F.col(into), None
    for batch in _iter_benchmark_batches(benchmark, portion_bytes):
        previous_hits = F.array()
        if broadcast_index:
            docs_df = written_copy(docs_df)
            previous_hits = hits
            broadcast_index.destroy()
        broadcast_index = sc.broadcast(tuple(_index_windows(batch, window)))
        combined_hits = F.concat(previous_hits, F.array(_scan(broadcast_index, text)))
        docs_df = with_struct_fields(docs_df, F.struct(combined_hits.alias(into)))
    n_words = hits[0].n_words
    spans = F.sort_array(F.flatten(hits.hit_spans))
    n_hit = _count_covered_words(spans)
    report = F.struct(
        n_words.alias("n_words"),
        n_hit.alias("n_hit"),
        F.sort_array(F.array_compact(F.array_distinct(F.flatten(hits.item_ids)))).alias(
            "item_ids"
        ),
        spans.alias("hit_spans"),
        ((n_hit > 0) & (n_hit * words_per_hit >= n_words)).alias("contaminated"),
    )
    return docs_df.withColumn(into, report)


def _count_covered_words(sorted_spans: Column) -> Column:
    def add_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc.reached, span.end_word)
        n_covered = acc.words + max_end - F.greatest(acc.reached, span.first_word)
        return F.struct(n_covered.alias("words"), max_end.alias("reached"))

    return F.aggregate(
        sorted_spans, F.expr("struct(0L AS words, 0 AS reached)"), add_span
    ).words


def decontaminate(
    docs_df: DataFrame,
    benchmark: DataFrame,
    remove: str = "documents",
    text: str = "text",
    **options,
) -> DataFrame:
    """Remove contaminated "documents" or all matched "spans", returning only the input columns.

    Removed spans are replaced with a newline. `options` are passed to `mark_contamination`.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"documents or spans can be removed, but not {remove}")
    report_col = temp_column_name()
    marked_df = mark_contamination(docs_df, benchmark, text, into=report_col, **options)
    report = F.col(report_col)
    if remove == "documents":
        return marked_df.filter(~report.contaminated).drop(report_col)
    cleaned_text = replace_spans(
        text_or_empty(text), report.hit_spans.start, report.hit_spans.end, "\n"
    )
    return marked_df.withColumn(
        text, F.when(report.n_hit > 0, cleaned_text).otherwise(F.col(text))
    ).drop(report_col)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap: matched word count, items and spans."""
    docs_df, benchmark_df = (
        read_input(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return (
        mark_contamination(docs_df, benchmark_df)
        .select("doc_id", "contamination.*")
        .selectExpr(
            "doc_id",
            "n_words",
            "n_hit",
            "bigint(size(item_ids)) AS n_items",
            "sha2(array_join(item_ids, ','), 256) AS items_sha256",
            "contaminated",
            "array_join(transform(hit_spans, s -> s.start || ':' || s.end), ',') AS spans",
        )
    )

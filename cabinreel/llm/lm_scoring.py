"""Score documents by masked pseudo-likelihood (Salazar et al., 2020).

Each token is masked in turn and predicted from its left and right context by a `WindowNetwork`. A
document's score is the sum of those log probabilities. Tokens are words and runs of punctuation,
with A to Z lowercased. For an out-of-vocabulary (OOV) token, the network predicts the first byte
and a byte bigram model scores the rest, so gibberish gains no advantage from being OOV.

Counting and training use every token of every document. In each training phase, every task trains
on its own partition and Spark averages the resulting networks. Only that average is collected,
and its size is fixed by the settings. Task retries are deterministic, but a different
partitioning produces a slightly different network.

Edge cases: null and empty texts have no tokens and do not affect training, and long texts are used
in full. Duplicate rows are each counted and scored. Empty input produces an untrained model and no
scores. Extra columns are preserved, unless a result column of the same name overwrites them.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabinreel.llm.batches import Texts, iter_text_chunks, apply_text_udf, to_utf8
from cabinreel.llm.columns import with_struct_fields
from cabinreel.llm.inputs import read_input
from cabinreel.llm.window_network import NetworkConfig, WindowNetwork
from cabinreel.llm.words import SPLIT_PUNCTUATION, WordBatch
from cabinreel.runtime.lineage import written_copy

_NUM_BYTE_VALUES = 256
_BIGRAM_SMOOTHING = 0.01
_BLOCK_VALUES = 1024
_TASKS_PER_GROUP = 512
_SCORING_BATCH_SIZE = 8192
_BLOCK_SCHEMA = "block bigint, tokens bigint, values array<float>"


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters. Each epoch splits the documents into `phases` that double in size.

    The short first phase gives all tasks a shared warm start, so their networks can be averaged.
    """

    vocabulary_size: int = 4096
    shape: NetworkConfig = NetworkConfig()
    epochs: int = 1
    phases: int = 3
    batch_tokens: int = 4096
    learning_rate: float = 0.1


DEFAULT_SETTINGS = TrainingSettings()


@dataclass(frozen=True)
class Vocabulary:
    """The hash `keys` of the most frequent tokens, and the corpus statistics the model needs.

    An OOV token's id is its first byte, and in-vocabulary ids follow the byte range. `counts` holds
    the frequency of each id. `byte_pairs[a, b]` counts how often `b` follows `a` within any token,
    with a space marking the end of the token.
    """

    keys: np.ndarray
    counts: np.ndarray
    byte_pairs: np.ndarray

    def encode(self, words: WordBatch) -> np.ndarray:
        """Return the id of each token."""
        keys = _token_keys(words)
        rank = pd.Index(self.keys).get_indexer(keys)
        return np.where(rank < 0, keys % _NUM_BYTE_VALUES, _NUM_BYTE_VALUES + rank)

    def log_spellings(self, words: WordBatch, indices: np.ndarray) -> np.ndarray:
        """Return the bigram log probability of each token at `indices`, given its first byte."""
        smoothed = self.byte_pairs + _BIGRAM_SMOOTHING
        log_probs = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
        boundaries = np.column_stack(
            [words.starts[indices], words.ends[indices]]
        ).ravel()
        return np.add.reduceat(log_probs.take(_byte_bigrams(words)), boundaries)[::2]


def _token_keys(words: WordBatch) -> np.ndarray:
    """Return each token's hash, with the lowest byte replaced by the token's first byte."""
    first_bytes = np.frombuffer(words.data, np.uint8)[words.starts]
    return words.hashes().view(np.int64) & -_NUM_BYTE_VALUES | first_bytes


def _byte_bigrams(words: WordBatch) -> np.ndarray:
    """Encode each byte and the next byte of its token as a single bigram id."""
    data = np.frombuffer(words.data + b"  ", np.uint8)
    next_bytes = data[1:].copy()
    next_bytes[words.ends - 1] = ord(" ")
    return data[:-1].astype(np.uint16) * _NUM_BYTE_VALUES + next_bytes


def build_vocabulary(docs: DataFrame, size: int, text_col: str = "text") -> Vocabulary:
    """Build a vocabulary of the top `size` tokens by exact count, breaking ties by hash."""

    def count_tokens_and_bigrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            keys = []
            bigram_counts = np.zeros(_NUM_BYTE_VALUES**2, np.int64)
            for words in _tokenise_chunks(iter_text_chunks(batch.columns)):
                keys.append(_token_keys(words))
                bigram_counts += np.bincount(
                    _byte_bigrams(words), minlength=len(bigram_counts)
                )
            token_counts = pa.chunked_array(keys).value_counts().flatten()
            for is_pair, key_counts in enumerate(
                [
                    token_counts,
                    (np.flatnonzero(bigram_counts), bigram_counts[bigram_counts > 0]),
                ]
            ):
                flags = np.full(len(key_counts[0]), bool(is_pair))
                yield pa.record_batch([flags, *key_counts], ["is_pair", "key", "count"])

    counts_df = written_copy(
        docs.select(to_utf8(text_col))
        .mapInArrow(
            count_tokens_and_bigrams, "is_pair boolean, key bigint, count bigint"
        )
        .groupBy("is_pair", "key")
        .agg(F.sum("count").alias("count"))
    )
    token_counts_df = counts_df.where("NOT is_pair")
    top_tokens = token_counts_df.orderBy(F.desc("count"), "key").limit(size).toArrow()
    keys = top_tokens["key"].to_numpy()
    counts = top_tokens["count"].to_numpy()
    oov_counts = _sums_by_key(token_counts_df, _NUM_BYTE_VALUES)
    np.subtract.at(oov_counts, keys % _NUM_BYTE_VALUES, counts)
    bigram_counts = _sums_by_key(
        counts_df.where("is_pair"), _NUM_BYTE_VALUES**2
    ).reshape(_NUM_BYTE_VALUES, _NUM_BYTE_VALUES)
    return Vocabulary(keys, np.append(oov_counts, counts), bigram_counts)


def _sums_by_key(counts_df: DataFrame, modulus: int) -> np.ndarray:
    keys, counts = (
        counts_df.groupBy(F.pmod("key", modulus)).sum("count").toArrow().columns
    )
    sums = np.zeros(modulus, np.int64)
    sums[keys.to_numpy()] = counts.to_numpy()
    return sums


@dataclass(frozen=True)
class MaskedModel:
    """A masked language model: its vocabulary, network configuration and network `state`."""

    vocabulary: Vocabulary
    shape: NetworkConfig
    state: np.ndarray | None = None

    def network(self) -> WindowNetwork:
        """Create an independent network instance for inference or training."""
        return WindowNetwork(self.vocabulary.counts, self.shape, self.state)


def train_model(
    docs: DataFrame,
    settings: TrainingSettings = DEFAULT_SETTINGS,
    text_col: str = "text",
) -> MaskedModel:
    """Train a model on `docs`, which is scanned once for the vocabulary and once per phase."""
    model = MaskedModel(
        build_vocabulary(docs, settings.vocabulary_size, text_col), settings.shape
    )
    for epoch in range(settings.epochs):
        bucket = F.pmod(F.xxhash64(text_col, F.lit(epoch)), 2**settings.phases - 1) + 1
        for phase in range(settings.phases):
            phase_docs = docs.where(F.shiftright(bucket, phase) == 1)
            model = _train_phase(model, phase_docs.select(to_utf8(text_col)), settings)
    return model


def score_documents(
    docs: DataFrame, model: MaskedModel, text_col: str = "text"
) -> DataFrame:
    """Add `n_tokens`, the summed `log_likelihood` and the per-token `pseudo_perplexity`.

    Lower perplexity means the text is more similar to the training corpus. A text without tokens
    has a log likelihood of 0 and a null perplexity. No shuffle is required.
    """

    def score_chunks(chunks: Iterator[Texts]) -> Iterator[tuple]:
        network = model.network()
        for words in _tokenise_chunks(chunks):
            token_ids = model.vocabulary.encode(words)
            padded, positions = network.lay_out(token_ids, words.counts)
            log_probs = np.zeros(len(token_ids))
            for batch in _split_batches(np.arange(len(token_ids)), _SCORING_BATCH_SIZE):
                log_probs[batch] = network.log_probabilities(padded, positions[batch])
            oov_indices = np.flatnonzero(token_ids < _NUM_BYTE_VALUES)
            log_probs[oov_indices] += model.vocabulary.log_spellings(words, oov_indices)
            text_indices = np.repeat(np.arange(len(words.counts)), words.counts)
            yield words.counts, np.bincount(text_indices, log_probs, len(words.counts))

    scored_df = with_struct_fields(
        docs,
        apply_text_udf(
            score_chunks, text_col, "n_tokens bigint, log_likelihood double"
        ),
    )
    mean_log_likelihood = F.try_divide("log_likelihood", "n_tokens")
    return scored_df.withColumn("pseudo_perplexity", F.exp(-mean_log_likelihood))


def _train_phase(
    model: MaskedModel, texts: DataFrame, settings: TrainingSettings
) -> MaskedModel:
    """Train one network per partition and average the states by block, weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = model.network()
        rng = np.random.default_rng(0)
        n_tokens = 0
        for words in _tokenise_chunks(iter_text_chunks(batch[0] for batch in batches)):
            padded, positions = network.lay_out(
                model.vocabulary.encode(words), words.counts
            )
            for batch in _split_batches(
                rng.permutation(positions), settings.batch_tokens
            ):
                network.learn(padded, batch, settings.learning_rate)
            n_tokens += len(positions)
        if n_tokens:
            values = _split_batches(network.state.ravel(), _BLOCK_VALUES)
            block_ids = np.arange(len(values))
            token_counts = np.full(len(values), n_tokens)
            yield pa.record_batch(
                {"block": block_ids, "tokens": token_counts, "values": values}
            )

    blocks = (
        _average_blocks(texts.mapInArrow(train_partition, _BLOCK_SCHEMA))
        .toArrow()
        .sort_by("block")
    )
    if not len(blocks):
        return model
    return replace(
        model, state=np.concatenate(blocks["values"].to_numpy()).reshape(2, -1)
    )


def _tokenise_chunks(chunks: Iterator[Texts]) -> Iterator[WordBatch]:
    return (WordBatch(texts, SPLIT_PUNCTUATION) for texts in chunks)


def _split_batches(values: np.ndarray, max_size: int) -> list[np.ndarray]:
    return np.array_split(values, -(-len(values) // max_size)) if len(values) else []


def _average_blocks(
    blocks_df: DataFrame, tasks_per_team: int = _TASKS_PER_GROUP
) -> DataFrame:
    """Average blocks in two stages, by task group first, so no task reads every copy of a block."""
    return (
        blocks_df.withColumn("team", F.floor(F.spark_partition_id() / tasks_per_team))
        .groupBy("block", "team")
        .applyInArrow(_average_block, _BLOCK_SCHEMA)
        .groupBy("block")
        .applyInArrow(_average_block, _BLOCK_SCHEMA)
    )


def _average_block(
    block: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    weighted_sum, n_tokens = 0.0, 0
    for batch in batches:
        weights = batch["tokens"].to_numpy()
        weighted_sum += weights @ batch["values"].flatten().to_numpy().reshape(
            len(batch), -1
        )
        n_tokens += weights.sum()
    mean = (weighted_sum / n_tokens).astype(np.float32)
    yield pa.record_batch(
        {"block": [block[0].as_py()], "tokens": [n_tokens], "values": [mean]}
    )


def pseudo_likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudo-likelihood under a model trained on the whole corpus."""
    docs = read_input(spark, data_dir).select("doc_id", "text")
    return score_documents(docs, train_model(docs)).drop("text")

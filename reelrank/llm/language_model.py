"""Score texts with a hidden Markov language model trained on the corpus using Baum-Welch.

A latent state emits a symbol, and a symbol that represents several words then emits one of them in
proportion to its count. This keeps the emission table small enough to broadcast while giving every
word in the corpus its own probability.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit

from reelrank.functions.arrays import positions_in_runs
from reelrank.llm import corpus
from reelrank.llm.chains import PackedSequences
from reelrank.llm.corpus import CHUNK_BYTES, blocks
from reelrank.llm.parcels import sum_over_tasks
from reelrank.llm.vocabulary import SMOOTHING, SYMBOL_DTYPE, Vocabulary

# Training splits longer texts into chunks of this many tokens so a task can vectorize across all its
# sequences. Every token is counted; only the transitions between chunks are lost.
TRAINING_SEQUENCE_LENGTH = 256

# Interpolation weight of the corpus-wide distribution in each state's emissions.
BACKGROUND_WEIGHT = 0.02

# Bytes of symbols per forward pass. The longest text in a pass determines its number of steps.
SCORING_BYTES = 2 << 20


@dataclass(frozen=True)
class HiddenMarkovModel:
    """Initial state, transition and emission probabilities of an HMM."""

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def initial(
        cls, background: np.ndarray, n_states: int, seed: int
    ) -> "HiddenMarkovModel":
        """Initialize with sticky transitions and random emissions so states learn topics quickly."""
        noise = np.random.default_rng(seed).lognormal(size=(n_states, len(background)))
        transitions = 0.9 * np.eye(n_states) + 0.1 / n_states
        return cls(
            np.full(n_states, 1 / n_states), transitions, _normalize(background * noise)
        )

    def expected_counts(self, batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        """Run the E-step, returning each state's start, transition and emission counts, flattened."""
        n_states, n_symbols = self.emissions.shape
        counts = np.zeros((n_states, 1 + n_states + n_symbols))
        start, transitions, emissions = (
            table.astype(np.float32)
            for table in (self.start, self.transitions, self.emissions)
        )
        for block in blocks(batches, "symbols", CHUNK_BYTES):
            symbols, lengths = _symbols(block["symbols"])
            n_chunks = -(-lengths // TRAINING_SEQUENCE_LENGTH)
            remaining = (
                np.repeat(lengths, n_chunks)
                - positions_in_runs(n_chunks) * TRAINING_SEQUENCE_LENGTH
            )
            packed = PackedSequences(np.minimum(remaining, TRAINING_SEQUENCE_LENGTH))
            symbols = packed.arrange(symbols).astype(np.intp)
            marginals, transition_counts, _ = packed.posteriors(
                start, transitions, emissions.take(symbols, 1)
            )
            counts[:, 0] += marginals[:, packed.openings].sum(axis=1)
            counts[:, 1 : 1 + n_states] += transition_counts
            counts[:, 1 + n_states :] += [
                np.bincount(symbols, row, n_symbols) for row in marginals
            ]
        return counts.ravel()

    def refitted(
        self, counts: np.ndarray, background: np.ndarray
    ) -> "HiddenMarkovModel":
        """Run the M-step, with smoothing to avoid zero probabilities."""
        n_states = len(self.start)
        start_counts, transition_counts, emission_counts = np.split(
            counts.reshape(n_states, -1), [1, 1 + n_states], axis=1
        )
        emissions = (1 - BACKGROUND_WEIGHT) * _normalize(
            emission_counts + background
        ) + BACKGROUND_WEIGHT * background
        return HiddenMarkovModel(
            _normalize(start_counts.ravel() + 1),
            _normalize(transition_counts + 1),
            emissions,
        )

    def log10_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the log10 likelihood of each full sequence, marginalized over all state paths."""
        packed = PackedSequences(lengths)
        emission_probs = self.emissions.take(packed.arrange(symbols), axis=1)
        return packed.totals(
            np.log10(packed.forward(self.start, self.transitions, emission_probs)[1])
        )


def score_texts(
    docs: DataFrame,
    train_filter: Column | str = "true",
    n_states: int = 8,
    iterations: int = 6,
    seed: int = 7,
) -> DataFrame:
    """Train on the rows whose ``doc_id`` satisfies ``train_filter``, then score all rows.

    Texts are split on ASCII whitespace, ASCII lowercased and given an end token. Each output row has
    ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` (total training
    tokens), and its log10 probability under the HMM (``score``) and unigram model (``unigram_score``).

    Null or empty texts have only the end token; long texts are not truncated. Duplicate rows each
    count and get equal scores. Rows where the filter is null are scored but excluded from training.
    Other columns are ignored. Empty input gives empty output.
    """
    docs = docs.select("doc_id", "text")
    vocabulary = Vocabulary.count(docs.filter(train_filter))
    encoded = corpus.write_step(vocabulary.spell(docs), "spelled-texts").rows
    model = baum_welch(
        encoded.filter(train_filter), vocabulary, n_states, iterations, seed
    )
    train_tokens = lit(int(vocabulary.tokens.sum())).cast("long")
    return score_encoded(encoded, model).withColumn("train_tokens", train_tokens)


def baum_welch(
    encoded: DataFrame,
    vocabulary: Vocabulary,
    n_states: int,
    iterations: int,
    seed: int,
) -> HiddenMarkovModel:
    """Train an HMM. Each iteration scans the texts once and shuffles only per-task expected counts."""
    background = _normalize(vocabulary.tokens + SMOOTHING)
    model = HiddenMarkovModel.initial(background, n_states, seed)
    for _ in range(iterations):
        model_bc = corpus.broadcast(encoded.sparkSession, model)
        counts = sum_over_tasks(
            encoded.select("symbols"),
            lambda batches, model_bc=model_bc: model_bc.value.expected_counts(batches),
            n_states * (1 + n_states + len(background)),
        )
        model_bc.destroy()
        model = model.refitted(counts, background)
    return model


def score_encoded(encoded: DataFrame, model: HiddenMarkovModel) -> DataFrame:
    """Score encoded texts, replacing their symbols with a ``score`` column."""
    model_bc = corpus.broadcast(encoded.sparkSession, model)

    def score(column: pa.Array) -> pa.Array:
        symbol_blocks = blocks(
            [pa.record_batch({"symbols": column})], "symbols", SCORING_BYTES
        )
        scores = [
            model_bc.value.log10_likelihoods(*_symbols(block["symbols"]))
            for block in symbol_blocks
        ]
        return pa.array(np.concatenate(scores))

    total = arrow_udf(score, "double")("symbols") + col("spelling_score")
    return encoded.withColumn("score", total).drop("symbols", "spelling_score")


def _symbols(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    lengths = (
        pc.binary_length(column).to_numpy().astype(np.int64) // SYMBOL_DTYPE.itemsize
    )
    return np.frombuffer(b"".join(column.to_pylist()), SYMBOL_DTYPE), lengths


def _normalize(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)

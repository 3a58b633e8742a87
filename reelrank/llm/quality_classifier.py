"""Document quality scoring with a linear-chain conditional random field (CRF) over lines.

Each line is labelled good or bad based on its own features and the features and labels of its
neighbours (Lafferty, McCallum and Pereira, 2001). A document's score is the expected fraction of
its characters that are in good lines.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, size, xxhash64

from reelrank.functions.arrays import (
    flatten,
    lengths_to_offsets,
    positions_in_runs,
    to_lists,
)
from reelrank.functions.frames import aggregate
from reelrank.llm import corpus
from reelrank.llm.chains import PackedSequences
from reelrank.llm.hashing import run_sums
from reelrank.llm.line_measures import measure_lines

BAD, GOOD = 0, 1

CHARACTER_RATIO_MEASURES = (
    "n_letters",
    "n_capitals",
    "n_digits",
    "n_symbols",
    "n_stops",
)
WORD_RATIO_MEASURES = (
    "n_short_words",
    "n_letterless_words",
    "n_stutters",
    "n_repeat_words",
)
NUM_LINE_FEATURES = 2 * (len(CHARACTER_RATIO_MEASURES) + len(WORD_RATIO_MEASURES)) + 5

# A bad document may contain good lines. Only its longest lines, up to this fraction of its
# characters, are labelled bad; the remaining labels are latent.
BAD_SHARE_THRESHOLD = 0.6

# Line scores are clipped to this magnitude so that the potentials do not overflow or underflow.
MAX_SCORE = 100


@dataclass(frozen=True)
class LineModel:
    """CRF model. ``weights`` holds four transition weights, then the good-line feature weights."""

    weights: np.ndarray

    def potentials(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the initial, transition and per-line emission potentials."""
        scores = np.clip(features @ self.weights[4:], -MAX_SCORE, MAX_SCORE)
        return (
            np.ones(2),
            np.exp(self.weights[:4].reshape(2, 2)),
            np.exp([-scores / 2, scores / 2]),
        )


def score_quality(
    docs: DataFrame, model: LineModel, threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if ``score >= threshold``) and ``line_scores``.

    ``line_scores`` holds the probability that each line is good, skipping lines without words.
    Existing columns with these names are overwritten. Scores depend only on the full text, so
    duplicate rows and rows with a null id are scored normally. Null texts and texts without words
    score 0. Empty input returns an empty DataFrame.
    """

    def score_batch(texts: pa.Array) -> corpus.Columns:
        line_features, line_lengths, line_counts = _line_features(texts)
        sequences = PackedSequences(line_counts)
        potentials = model.potentials(
            sequences.arrange(_with_neighbour_features(line_features, line_counts))
        )
        good_probs = sequences.posteriors(*potentials)[0][GOOD, sequences.slots].clip(
            0, 1
        )
        scores = (
            run_sums(good_probs * line_lengths, line_counts)
            / np.maximum(run_sums(line_lengths, line_counts), 1)
        ).clip(0, 1)
        predicted = (scores >= threshold).astype(np.int32)
        return {
            "score": scores,
            "predicted": predicted,
            "line_scores": to_lists(good_probs, line_counts),
        }

    schema = "score DOUBLE, predicted INT, line_scores ARRAY<DOUBLE>"
    return corpus.with_fields(docs, corpus.make_text_udf(score_batch, schema)("text"))


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    most_documents: int = 10_000,
    most_lines: int = 200_000,
    l2_penalty: float = 1.0,
) -> LineModel:
    """Fit the CRF to document ``labels`` (``doc_id``, ``quality``), where 1 is good and 0 is bad.

    Training uses a sample of whole documents, selected by id hash and capped at ``most_documents``
    documents and ``most_lines`` total lines. Label rows with a null or an invalid value are
    ignored. If an id has several labels, the minimum is used. With no labels, every text that
    contains a word scores 0.5.
    """
    sample = _labelled_sample(docs, labels, most_documents, most_lines)
    initial_weights = np.zeros(4 + 3 * NUM_LINE_FEATURES)
    if not sample.num_rows:
        return LineModel(initial_weights)
    line_lengths, line_counts = flatten(sample["sizes"])
    sequences = PackedSequences(line_counts)
    line_features = flatten(sample["features"])[0].reshape(-1, NUM_LINE_FEATURES)
    features = sequences.arrange(_with_neighbour_features(line_features, line_counts))
    label_mask = sequences.arrange(
        _allowed_labels(sample["quality"].to_numpy(), line_lengths, line_counts)
    ).T

    def compute_loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the penalised negative log-likelihood of allowed labellings, and its gradient."""
        initial, transitions, emissions = LineModel(weights).potentials(features)
        marginals, transition_counts, log_z = sequences.posteriors(
            initial, transitions, emissions
        )
        clamped_marginals, clamped_counts, clamped_log_z = sequences.posteriors(
            initial, transitions, emissions * label_mask
        )
        gradient = np.append(
            transition_counts - clamped_counts,
            (marginals[GOOD] - clamped_marginals[GOOD]) @ features,
        )
        return (
            log_z - clamped_log_z + l2_penalty * weights @ weights / 2,
            gradient + l2_penalty * weights,
        )

    return LineModel(_minimize(compute_loss, initial_weights))


def _labelled_sample(
    docs: DataFrame, labels: DataFrame, most_documents: int, most_lines: int
) -> pa.Table:
    def extract_features(texts: pa.Array) -> corpus.Columns:
        line_features, line_lengths, line_counts = _line_features(texts)
        features = to_lists(line_features.ravel(), line_counts * NUM_LINE_FEATURES)
        return {"features": features, "sizes": to_lists(line_lengths, line_counts)}

    valid_labels = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
    deduplicated_labels = aggregate(valid_labels, ["doc_id"], quality="min(quality)")
    matched_labels = deduplicated_labels.join(docs.select("doc_id"), "doc_id", "semi")
    sampled_labels = (
        matched_labels.withColumn("draw", xxhash64("doc_id"))
        .orderBy("draw")
        .limit(most_documents)
    )
    labelled_docs = corpus.deduplicate_by_id(docs.select("doc_id", "text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    features_col = corpus.make_text_udf(
        extract_features, "features ARRAY<DOUBLE>, sizes ARRAY<LONG>"
    )("text")
    with corpus.Scratch() as scratch:
        sample = corpus.with_fields(labelled_docs, features_col).drop("text")
        sample = scratch.keep(
            sample.filter(size("sizes").between(1, most_lines)), "sample"
        )
        doc_sizes = (
            sample.select("draw", size("sizes").alias("lines"))
            .toArrow()
            .sort_by("draw")
        )
        excluded_hashes = doc_sizes["draw"].to_numpy()[
            np.cumsum(doc_sizes["lines"].to_numpy()) > most_lines
        ]
        if len(excluded_hashes):
            sample = sample.filter(col("draw") < int(excluded_hashes[0]))
        return sample.toArrow().sort_by("draw")


def _line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the features and character count of each line, and the line count of each text."""
    measures, line_counts = measure_lines(texts)
    char_counts = measures["word_chars"]
    word_counts = measures["n_words"]
    ratios = [measures[name] / char_counts for name in CHARACTER_RATIO_MEASURES]
    ratios += [measures[name] / word_counts for name in WORD_RATIO_MEASURES]
    # Ratios are more informative in longer lines. The length feature saturates so that lines
    # longer than those seen in training are not penalised.
    scaled_length = 2 * word_counts / (word_counts + 10)
    columns = [
        np.ones(len(word_counts)),
        scaled_length,
        np.log1p(char_counts / word_counts),
        measures["n_closed_lines"],
        measures["n_dup_lines"],
        *ratios,
        *(ratio * scaled_length for ratio in ratios),
    ]
    return np.column_stack(columns), char_counts, line_counts


def _with_neighbour_features(
    line_features: np.ndarray, line_counts: np.ndarray
) -> np.ndarray:
    """Append the features of the previous and next lines, zero-padded at document boundaries."""
    has_previous = (positions_in_runs(line_counts) > 0)[:, None]
    prev_features = np.roll(line_features, 1, 0) * has_previous
    next_features = np.roll(line_features * has_previous, -1, 0)
    # Scale down neighbour features so they are regularised more strongly than the line's own.
    return np.hstack([line_features, prev_features / 4, next_features / 4])


def _allowed_labels(
    doc_labels: np.ndarray, line_lengths: np.ndarray, line_counts: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of the labels (bad, good) allowed for each line."""
    doc_indices = np.repeat(np.arange(len(line_counts)), line_counts)
    doc_lengths = run_sums(line_lengths, line_counts)
    longest_first = np.lexsort((-line_lengths, doc_indices))
    chars_in_longer_lines = np.empty_like(line_lengths)
    sorted_offsets = lengths_to_offsets(line_lengths[longest_first])[:-1]
    chars_in_longer_lines[longest_first] = (
        sorted_offsets - lengths_to_offsets(doc_lengths)[doc_indices]
    )
    is_bad = doc_labels[doc_indices] == BAD
    return np.column_stack(
        [
            is_bad,
            ~is_bad
            | (chars_in_longer_lines > BAD_SHARE_THRESHOLD * doc_lengths[doc_indices]),
        ]
    )


def _minimize(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    weights: np.ndarray,
    max_iterations: int = 80,
    history_size: int = 20,
) -> np.ndarray:
    """Minimise a loss by L-BFGS with backtracking line search (Nocedal and Wright, chapter 7)."""
    (loss, gradient), history = loss_fn(weights), []
    for _ in range(max_iterations):
        direction, alphas = -gradient, []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        if history:
            direction *= (
                history[-1][0] @ history[-1][1] / (history[-1][1] @ history[-1][1])
            )
        for step, grad_delta in history:
            direction += (
                alphas.pop() - grad_delta @ direction / (step @ grad_delta)
            ) * step
        direction /= max(np.abs(direction).max(), 1)
        while (trial := loss_fn(weights + direction))[
            0
        ] > loss + 1e-4 * gradient @ direction:
            direction /= 2
        if direction @ (trial[1] - gradient) > 0:
            history = [*history[1 - history_size :], (direction, trial[1] - gradient)]
        weights, improvement, (loss, gradient) = (
            weights + direction,
            loss - trial[0],
            trial,
        )
        if improvement <= 1e-6 * abs(loss):
            break
    return weights

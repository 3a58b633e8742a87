"""Weakly supervised quality filtering that combines the votes of heuristic rules, without labels.

Each rule votes good or bad on a document, or abstains, and no single rule is decisive.
Expectation-maximisation estimates each rule's vote distribution per class from the agreement
between rules (Dawid and Skene, 1979). Documents are kept based on their posterior probability of
being good.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, expr, lit

from reelrank.llm import corpus
from reelrank.llm.hashing import run_sums
from reelrank.llm.line_measures import MEASURES, measure_lines

BAD, ABSTAIN, GOOD = -1, 0, 1

# Limits the distinct vote patterns collected to the driver to 3 ** MAX_RULES.
MAX_RULES = 12

# Prior pseudocounts of each rule's votes (bad, abstain, good) on bad and good documents. They break
# the symmetry between the classes and dominate when the corpus is small or has only one class.
PRIOR_VOTES = np.array([[16.0, 12.0, 12.0], [1.0, 12.0, 27.0]])
PRIOR_DOCUMENTS = np.array([2.0, 8.0])

MOST_ITERATIONS, TOLERANCE = 200, 1e-9

# Rejects documents that are too short or too repetitive, regardless of the votes.
BASE_FAILED = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"


class Rule(NamedTuple):
    """A pair of SQL predicates on document measures. The rule abstains if neither matches."""

    name: str
    bad: str
    good: str

    @property
    def vote(self) -> Column:
        cases = f"WHEN {self.bad} THEN {BAD} WHEN {self.good} THEN {GOOD}"
        return expr(f"CASE {cases} ELSE {ABSTAIN} END")


RULES = (
    Rule("length", "n_words < 20", "n_words >= 50"),
    Rule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    Rule("letters", "n_letters < 0.75 * word_chars", "n_letters > 0.88 * word_chars"),
    Rule("capitals", "n_capitals > 0.5 * n_letters", "n_capitals < 0.15 * n_letters"),
    Rule(
        "letterless",
        "n_letterless_words > 0.2 * n_words",
        "n_letterless_words < 0.08 * n_words",
    ),
    Rule(
        "short_words",
        "n_short_words - n_letterless_words < 0.1 * n_words",
        "n_short_words - n_letterless_words > 0.18 * n_words",
    ),
    Rule(
        "word_length",
        "word_chars NOT BETWEEN 3 * n_words AND 12 * n_words",
        "word_chars > 3.5 * n_words AND word_chars < 7.5 * n_words",
    ),
    Rule(
        "sentences",
        "n_stops > 0.5 * n_words OR n_stops < 0.005 * n_words",
        "n_closed_lines > 0.6 * n_lines",
    ),
    Rule("stutters", "n_stutters > 0.2 * n_words", "n_stutters < 0.06 * n_words"),
    Rule(
        "repeated_phrases",
        "n_repeat_words > 0.3 * n_words",
        "n_repeat_words < 0.2 * n_words",
    ),
    Rule(
        "repeated_lines", "n_dup_lines > 0.4 * n_lines", "n_dup_lines < 0.3 * n_lines"
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene model of the class priors and each rule's vote distribution per class.

    Attributes:
        classes: Prior probabilities of the bad and good classes.
        votes: Vote probabilities, indexed by rule, class and vote (bad, abstain, good).
    """

    rules: Sequence[Rule]
    classes: np.ndarray
    votes: np.ndarray

    @classmethod
    def fit(
        cls, rules: Sequence[Rule], patterns: np.ndarray, counts: np.ndarray
    ) -> "LabelModel":
        """Fit the model to the distinct vote ``patterns`` and their ``counts`` in the corpus."""
        one_hot_votes = patterns[:, :, None] == np.array([BAD, ABSTAIN, GOOD])
        weights = np.zeros((len(patterns), 2))
        for _ in range(MOST_ITERATIONS):
            class_priors = _normalize(weights.sum(axis=0) + PRIOR_DOCUMENTS)
            vote_probs = _normalize(
                np.einsum("pc,prv->rcv", weights, one_hot_votes) + PRIOR_VOTES
            )
            joint = class_priors * np.exp(
                np.einsum("prv,rcv->pc", one_hot_votes, np.log(vote_probs))
            )
            weights, prev_weights = _normalize(joint) * counts[:, None], weights
            if np.abs(weights - prev_weights).sum() <= TOLERANCE * counts.sum():
                break
        return cls(rules, class_priors, vote_probs)

    @property
    def accuracies(self) -> dict[str, float]:
        """The estimated accuracy of each rule, excluding abstentions."""
        joint = self.votes * self.classes[:, None]
        correct = joint[:, 0, 0] + joint[:, 1, 2]
        incorrect = joint[:, 0, 2] + joint[:, 1, 0]
        return {
            rule.name: float(accuracy)
            for rule, accuracy in zip(self.rules, correct / (correct + incorrect))
        }

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document is good, given its array of votes."""
        log_odds = lit(float(np.log(self.classes[1] / self.classes[0])))
        for rule_index, log_ratios in enumerate(
            np.log(self.votes[:, 1] / self.votes[:, 0]).tolist()
        ):
            log_odds += lit(log_ratios)[votes[rule_index] - BAD]
        return 1 / (1 + exp(-log_odds))


def with_votes(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add the text measures, ``n_lines`` (lines containing a word) and the rules' ``votes``."""

    def compute_measures(texts: pa.Array) -> corpus.Columns:
        measures, line_counts = measure_lines(texts)
        return {name: run_sums(measures[name], line_counts) for name in MEASURES} | {
            "n_lines": line_counts
        }

    schema = ", ".join(f"{name} LONG" for name in (*MEASURES, "n_lines"))
    measures_df = corpus.with_fields(
        docs, corpus.make_text_udf(compute_measures, schema)("text")
    )
    return measures_df.withColumn("votes", array(*(rule.vote for rule in rules)))


def fit_label_model(docs: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Fit a label model to vote pattern counts aggregated in a single scan of all documents."""
    if len(rules) > MAX_RULES:
        raise ValueError(f"At most {MAX_RULES} rules can vote, not {len(rules)}.")
    pattern_counts = sorted(
        with_votes(docs.select("text"), rules).groupBy("votes").count().collect()
    )
    patterns = np.array([votes for votes, _ in pattern_counts], np.int8).reshape(
        -1, len(rules)
    )
    return LabelModel.fit(
        rules, patterns, np.array([count for _, count in pattern_counts])
    )


def judge_by_rules(
    docs: DataFrame, model: LabelModel | None = None, min_probability: float = 0.5
) -> DataFrame:
    """Add ``quality_probability``, ``base_failed``, ``kept`` and the ``with_votes`` columns.

    If ``model`` is omitted, one is fitted to ``docs``. A document fails the base check if it has
    fewer than 20 words or more than 30% of its words are in repeated phrases. Otherwise it is kept
    if its probability is at least ``min_probability``. Existing columns with these names are
    overwritten.

    Null and empty texts have all-zero measures and fail; long texts are not truncated. Ids are
    ignored, and duplicate rows are each counted and get the same result. Empty input returns an
    empty DataFrame.
    """
    model = model or fit_label_model(docs)
    probability = model.posterior(col("votes"))
    base_failed = expr(BASE_FAILED)
    result_columns = {
        "quality_probability": probability,
        "base_failed": base_failed,
        "kept": ~base_failed & (probability >= min_probability),
    }
    return with_votes(docs, model.rules).withColumns(result_columns)


def _normalize(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)

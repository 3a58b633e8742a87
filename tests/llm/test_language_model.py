import random
from collections import Counter
from itertools import pairwise, product
from math import log10, prod

import numpy as np
import pytest

from reelrank.llm.chains import PackedSequences
from reelrank.llm.language_model import score_texts
from reelrank.llm.vocabulary import MAX_FREQUENT_WORD_LENGTH, Vocabulary
from tests.llm import brute_force
from tests.llm.corpora import collect_by_doc_id, make_docs_df, make_mixed_corpus


def test_forward_backward_matches_sum_over_all_paths():
    rng = np.random.default_rng(1)
    lengths = np.array([2, 0, 5, 1])
    start_probs = rng.random(3)
    transitions = rng.random((3, 3))
    emissions = rng.random((8, 3))
    marginals = np.zeros((8, 3))
    transition_counts = np.zeros((3, 3))
    likelihoods = []
    for positions in (range(0, 2), range(2, 7), range(7, 8)):
        path_weights = {
            path: start_probs[path[0]]
            * prod(transitions[state_pair] for state_pair in pairwise(path))
            * emissions[positions, path].prod()
            for path in product(range(3), repeat=len(positions))
        }
        likelihoods.append(sum(path_weights.values()))
        for path, weight in path_weights.items():
            marginals[positions, path] += weight / likelihoods[-1]
            for state_pair in pairwise(path):
                transition_counts[state_pair] += weight / likelihoods[-1]

    sequences = PackedSequences(lengths)
    actual = sequences.posteriors(
        start_probs, transitions, sequences.arrange(emissions).T
    )
    assert actual[0][:, sequences.slots].T == pytest.approx(marginals)
    assert actual[1] == pytest.approx(transition_counts)
    scales = sequences.forward(
        start_probs, transitions, sequences.arrange(emissions).T
    )[1]
    assert sequences.totals(np.log(scales))[lengths > 0] == pytest.approx(
        np.log(likelihoods)
    )


def test_counts_and_unigram_scores_match_brute_force(spark):
    docs = make_mixed_corpus()
    tokens_by_id = {
        doc_id: [*brute_force.split(text, lower=True), None]
        for doc_id, text in docs.items()
    }
    counts = Counter(
        token for doc_id in docs if doc_id % 3 for token in tokens_by_id[doc_id]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    scored_df = score_texts(make_docs_df(spark, docs), "doc_id % 3 != 0", iterations=2)
    actual = collect_by_doc_id(
        scored_df, "n_tokens", "n_known", "train_tokens", "unigram_score", "score"
    )
    for doc_id, tokens in tokens_by_id.items():
        unigram_score = sum(
            log10((counts[token] + 0.1) / smoothed_total) for token in tokens
        )
        n_known = sum(token in counts for token in tokens)
        assert actual[doc_id][:4] == (
            len(tokens),
            n_known,
            counts.total(),
            pytest.approx(unigram_score, rel=1e-12),
        )
        assert -np.inf < actual[doc_id][4] < 0


def test_word_probabilities_per_symbol_sum_to_one_including_unseen_word(spark):
    vocabulary = Vocabulary.count(
        make_docs_df(spark, {1: "a a a b b c"}), frequent_words=1, classes=1
    )
    encoded_df = vocabulary.spell(
        make_docs_df(spark, dict(enumerate("abcz"))), block_bytes=40
    )
    scores = collect_by_doc_id(encoded_df, "spelling_score")
    assert [10 ** scores[n] for n in range(4)] == pytest.approx(
        [1, 21 / 33, 11 / 33, 1 / 33]
    )


def test_frequent_long_word_is_counted_but_not_broadcast(spark):
    long_word = "x" * (MAX_FREQUENT_WORD_LENGTH + 1)
    vocabulary = Vocabulary.count(
        make_docs_df(spark, {1: f"a a {long_word} {long_word} {long_word}"})
    )
    assert vocabulary.frequent.select("word").collect() == [(b"a",)]
    row = vocabulary.spell(make_docs_df(spark, {2: long_word})).first()
    assert row.n_known == 2
    assert row.unigram_score == pytest.approx(log10(3.1 / 6.4) + log10(1.1 / 6.4))


def test_latent_states_favour_monolingual_texts(spark):
    rng = random.Random(1)

    def random_text(*languages: str) -> str:
        return " ".join(
            f"{rng.choice(languages)}{rng.randrange(30)}" for _ in range(300)
        )

    docs = {n: random_text("xyz"[n % 3]) for n in range(200)} | {
        200: random_text("x", "y", "z")
    }
    scores = collect_by_doc_id(
        score_texts(make_docs_df(spark, docs), "doc_id % 10 != 0"),
        "score",
        "unigram_score",
    )
    gains = {n: (scores[n][0] - scores[n][1]) / 301 for n in range(0, 201, 10)}
    assert gains.pop(200) < 0
    assert min(gains.values()) > 0.9 * log10(3)


def test_scores_texts_with_empty_training_set(spark):
    row = score_texts(make_docs_df(spark, {1: "a b"}), "false", iterations=1).first()
    assert (row.n_known, row.train_tokens, row.unigram_score) == (0, 0, 0)
    assert -np.inf < row.score < 0

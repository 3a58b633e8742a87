import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelrank.llm.hashing import mix
from reelrank.llm.jaccard_join import drop_near_duplicates, similarity_components
from reelrank.llm.partenum import Signatures, max_differences
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_doc_id,
    apply_random_edits,
    make_docs_df,
    make_mixed_corpus,
    words,
)


@given(
    st.integers(1, 400),
    st.floats(0, 1),
    st.sampled_from([50, 75, 90, 100]),
    st.integers(0, 99),
)
def test_sets_at_similarity_threshold_share_a_bucket(
    num_shared, left_fraction, threshold_pct, seed
):
    num_differences = num_shared * 100 // threshold_pct - num_shared
    num_left_only = int(left_fraction * num_differences)
    features = mix(np.arange(num_shared + num_differences) + (seed << 20))
    feature_sets = [features[: num_left_only + num_shared], features[num_left_only:]]
    sizes = np.array([len(features) for features in feature_sets])
    signatures = Signatures.of(
        np.concatenate(feature_sets), sizes, sizes, threshold_pct
    )
    _, buckets, bucket_sizes = np.unique(
        signatures.values, return_inverse=True, return_counts=True
    )
    difference_limits = max_differences(sizes, 0, threshold_pct)
    set_indices, selected_buckets, _ = signatures.rarest(
        bucket_sizes[buckets], buckets, difference_limits
    )
    assert set(selected_buckets[set_indices == 0]) & set(
        selected_buckets[set_indices == 1]
    )


def test_components_match_brute_force(spark):
    docs = make_mixed_corpus()
    actual = collect_by_doc_id(
        similarity_components(make_docs_df(spark, docs)), "n_shingles", "component_id"
    )
    assert actual == brute_force.find_components(docs)


@pytest.mark.parametrize("width, percent", [(5, 75), (2, 60)])
def test_dense_clusters_near_threshold_match_brute_force(
    spark, tight_limits, width, percent
):
    rng = random.Random(width)
    passages = [words(rng, rng.randint(6, 40)) for _ in range(7)]
    edit_chain = [words(rng, 80)]
    for _ in range(40):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], rng.randint(1, 3)))
    mixed_texts = [" ".join(rng.sample(passages, rng.randint(1, 4))) for _ in range(80)]
    shared_prefix_texts = [
        f"{passages[0]} {passages[1]} {words(rng, rng.randint(0, 25))}"
        for _ in range(80)
    ]
    texts = edit_chain + mixed_texts + shared_prefix_texts
    docs = dict(zip(rng.sample(range(1000), len(texts)), texts))
    components_df = similarity_components(
        make_docs_df(spark, docs), width, percent, block_bytes=20_000
    )
    expected = brute_force.find_components(docs, width, percent)
    assert collect_by_doc_id(components_df, "n_shingles", "component_id") == expected


def test_dedup_threshold_is_inclusive_and_lowest_id_is_kept(spark):
    docs = {
        4: "a b c d e f g h",
        2: "A B C D E F G",
        3: "a b c d e",
        7: "",
        8: "",
        9: "a b c d e",
    }
    assert collect_by_doc_id(
        drop_near_duplicates(make_docs_df(spark, docs)), "text"
    ).keys() == {2, 3, 7, 8}

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelrank.llm import corpus, parcels
from reelrank.llm.hashing import sorted_runs
from reelrank.llm.parcels import PACKETS_SCHEMA, ShuffleRouter, sum_over_tasks
from reelrank.llm.words import Words
from tests.llm import brute_force


@pytest.mark.parametrize("fan_out", [64, 3])
def test_routes_every_record_to_its_shard_directly_or_via_relays(spark, fan_out):
    router = ShuffleRouter(np.dtype([("number", "<i8")]), shards=11, fan_out=fan_out)

    def pack_block(block):
        packets = router.pack(block["id"].to_numpy() % 11, block["id"].to_numpy())
        if len(packets["shard"]) > fan_out:
            raise ValueError("too many parcels")
        return packets

    def sort_shard(numbers):
        return {"numbers": [sorted(numbers)]}

    df = spark.range(0, 5_000, 1, 4).selectExpr("*", "'' AS text")
    packets_df = corpus.map_blocks(df, pack_block, PACKETS_SCHEMA)
    actual = router.receive(packets_df, sort_shard, "numbers ARRAY<LONG>").collect()
    assert sorted(actual) == [([*range(shard, 5_000, 11)],) for shard in range(11)]


def test_relay_assignment_is_stable_when_retry_reorders_records():
    router = ShuffleRouter(np.dtype([("number", "<i8")]), shards=100, fan_out=10)
    first_attempt, retry = (
        router.pack(n % 100, n) for n in (np.arange(999), np.arange(999)[::-1])
    )
    assert first_attempt["shard"] == retry["shard"]


def test_tree_aggregation_sums_vectors_across_multiple_levels(spark, monkeypatch):
    def count_ids(batches):
        return sum(np.bincount(batch["id"], minlength=20_000) for batch in batches)

    monkeypatch.setattr(parcels, "FAN_IN", 2)
    df = spark.range(0, 60_000, 1, 5).selectExpr("id % 20000 AS id")
    assert (sum_over_tasks(df, count_ids, 20_000) == 3).all()


@given(st.lists(st.integers(0, 40) | st.integers(0, 2**64 - 1)))
def test_sorted_runs_is_stable_even_when_only_low_bits_differ(values):
    order, lengths = sorted_runs(hashes := np.array(values, np.uint64))
    assert order.tolist() == np.argsort(hashes, kind="stable").tolist()
    assert lengths.tolist() == np.unique(hashes, return_counts=True)[1].tolist()


@given(st.lists(st.none() | st.text("aAé\0 \n\x1c", max_size=40)))
def test_words_and_hashes_match_brute_force_split(texts):
    words = Words(pa.array(texts, pa.string()), lower=True)
    expected = [
        word.encode() for text in texts for word in brute_force.split(text, lower=True)
    ]
    assert words.strings.to_pylist() == expected
    assert (
        len(set(words.hashes))
        == len(set(zip(words.hashes, expected)))
        == len(set(expected))
    )

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelrank.llm.packing import best_fit_decreasing, pack_documents, padded_sequences
from reelrank.llm.queries import word_tokenizer
from tests.llm.corpora import make_docs_df, make_mixed_corpus


@given(st.lists(st.integers(1, 20), max_size=40))
def test_assigns_each_chunk_to_best_fit_bin(lengths):
    bin_ids, offsets = best_fit_decreasing(np.array(lengths, np.int64), 20)
    bin_loads = defaultdict(int)
    for chunk_idx in sorted(
        range(len(lengths)), key=lambda chunk_idx: -lengths[chunk_idx]
    ):
        best_fit_load = max(
            (n for n in bin_loads.values() if n + lengths[chunk_idx] <= 20), default=0
        )
        assert offsets[chunk_idx] == bin_loads[bin_ids[chunk_idx]] == best_fit_load
        bin_loads[bin_ids[chunk_idx]] += lengths[chunk_idx]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packing_preserves_token_ids_and_fills_sequences(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    edge_case_text = (
        "We'll <|endoftext|>x e \u0301 ΑΣ ΑΣ. İ 1,5\x85a\u2003b a., <|ENDOFTEXT|>"
    )
    docs = make_mixed_corpus() | {0: edge_case_text, 1: "a ~ b~ ~~"}
    chunks = pack_documents(
        make_docs_df(spark, docs), path, window=512, block_bytes=150_000
    ).collect()

    tokenizer = Tokenizer.from_file(path)
    tokens_by_id = defaultdict(list)
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert chunk.start == len(tokens_by_id[chunk.doc_id])
        assert (
            chunk.length
            == len(chunk.ids) // 4
            == min(512, chunk.doc_tokens - chunk.start)
        )
        tokens_by_id[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    assert tokens_by_id == {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for doc_id, text in docs.items()
    }
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert (
        0.96 * 512 < np.mean([*sequence_lengths.values()])
        and max(sequence_lengths.values()) == 512
    )


def test_packing_is_independent_of_partitioning_and_row_order(spark):
    rows = list(make_mixed_corpus().items())
    original_df = make_docs_df(spark, rows, 1)
    reversed_df = make_docs_df(spark, rows[::-1], 5)
    results = [
        sorted(pack_documents(df, word_tokenizer()).collect())
        for df in (original_df, reversed_df)
    ]
    assert results[0] == results[1]


def test_duplicates_with_null_ids_are_spread_across_partitions(spark):
    docs_df = spark.range(0, 600, 1, 30).selectExpr(
        "BIGINT(NULL) AS doc_id", "'a copy' AS text"
    )
    chunks_df = pack_documents(docs_df, word_tokenizer(), block_bytes=3_000)
    partition_sizes = Counter(chunks_df.selectExpr("spark_partition_id()").collect())
    assert partition_sizes.total() == 600 and max(partition_sizes.values()) < 300


def test_pads_sequences_unless_length_is_power_of_two(spark):
    docs_df = make_docs_df(spark, {1: "a " * 12, 2: "b " * 7, 3: None})
    chunks_df = pack_documents(docs_df, word_tokenizer(), window=16)
    long_seq, short_seq = (
        padded_sequences(chunks_df, window=16, pad_id=9)
        .orderBy("sequence_id")
        .collect()
    )
    assert np.frombuffer(long_seq.ids, "<u4")[12:].tolist() == [2, 2, 9, 9]
    assert (
        long_seq.n_tokens,
        long_seq.offsets,
        short_seq.n_tokens,
        len(short_seq.ids),
    ) == (14, [0, 13], 8, 32)

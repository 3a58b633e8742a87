"""Corpus word counts and document encoding over a bounded symbol alphabet.

The vocabulary grows with the corpus, so it remains a DataFrame. Each block of documents looks up
only its distinct words, which avoids hot join keys and unbounded broadcasts.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from reelrank.functions.arrays import lengths_to_offsets
from reelrank.functions.expressions import hash_bucket
from reelrank.functions.frames import aggregate
from reelrank.llm import corpus
from reelrank.llm.corpus import Columns
from reelrank.llm.hashing import run_sums
from reelrank.llm.words import Words

# Larger than the default because the fraction of distinct words decreases with block size.
BLOCK_BYTES = 2 * corpus.BLOCK_BYTES

SYMBOL_DTYPE = np.dtype("<u2")

# Symbol of the end-of-text token.
END_SYMBOL = 0

# Additive smoothing applied to every word count, including unseen words.
SMOOTHING = 0.1

# Maximum byte length of a word with a dedicated symbol; bounds the size of the broadcast table.
MAX_FREQUENT_WORD_LENGTH = 256

ENCODED_SCHEMA = (
    "doc_id LONG, n_tokens LONG, n_known LONG, unigram_score DOUBLE, spelling_score DOUBLE, "
    "symbols BINARY"
)


@dataclass(frozen=True)
class Vocabulary:
    """Corpus vocabulary of ASCII-lowercased words, plus one end-of-text token per text.

    Each frequent word has a dedicated symbol. Other words are hashed into ``classes`` symbols.

    Attributes:
        words: Every ``word`` with its ``count``.
        frequent: Lookup table from each frequent ``word`` to its ``symbol``.
        tokens, types: Total and distinct token counts per symbol.
    """

    words: DataFrame
    frequent: DataFrame
    classes: int
    tokens: np.ndarray
    types: np.ndarray

    @classmethod
    def count(
        cls, docs: DataFrame, frequent_words: int = 50_000, classes: int = 256
    ) -> "Vocabulary":
        """Count all tokens in ``docs``. Frequent words must be short and occur at least twice."""
        if 1 + classes + frequent_words > np.iinfo(SYMBOL_DTYPE).max:
            raise ValueError("Frequent words and classes together must fit 16 bits.")

        def count_words(block: pa.Table) -> Columns:
            encoded = Words(block["text"], lower=True).strings.dictionary_encode()
            return {
                "word": encoded.dictionary,
                "count": np.bincount(encoded.indices.to_numpy()),
            }

        schema = "word BINARY, count LONG"
        partial_counts = corpus.map_blocks(
            docs.select("text"), count_words, schema, BLOCK_BYTES
        )
        words = corpus.write_step(
            aggregate(partial_counts, ["word"], count="sum(count)"), "words"
        ).rows
        top_words = words.filter(
            f"count > 1 AND octet_length(word) <= {MAX_FREQUENT_WORD_LENGTH}"
        )
        top_words = (
            top_words.orderBy(desc("count"), "word")
            .limit(frequent_words)
            .select("word")
            .toArrow()
        )
        top_words = top_words.append_column(
            "symbol", pa.array(1 + classes + np.arange(top_words.num_rows))
        )
        frequent = docs.sparkSession.createDataFrame(
            top_words, "word BINARY, symbol LONG"
        )

        symbol_counts = np.zeros((2, 1 + classes + top_words.num_rows), np.int64)
        word_symbols = _with_symbols(words, frequent, classes)
        stats = aggregate(
            word_symbols, ["symbol"], tokens="sum(count)", types="count(*)"
        ).toArrow()
        symbol_counts[:, stats["symbol"].to_numpy()] = (
            stats["tokens"].to_numpy(),
            stats["types"].to_numpy(),
        )
        n_docs = docs.count()
        symbol_counts[:, END_SYMBOL] = n_docs, n_docs > 0
        return cls(words, frequent, classes, *symbol_counts)

    def spell(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
        """Encode each document as ``symbols``, with its total and in-vocabulary token counts.

        ``unigram_score`` is the text's log10 probability under the smoothed unigram model.
        ``spelling_score`` is the log10 probability of its words conditioned on their symbols.
        """
        token_counts = self.tokens
        n_shards = corpus.shard_count(docs, block_bytes)
        corpus_weight = token_counts.sum() + SMOOTHING * (self.types.sum() + 1)
        has_unseen_words = np.isin(
            np.arange(len(token_counts)), range(1, 1 + self.classes)
        )
        symbol_weights = np.maximum(
            token_counts + SMOOTHING * (self.types + has_unseen_words), SMOOTHING
        )

        def extract_distinct_words(block: pa.Table) -> Columns:
            dictionary = _dictionary_encode(block)[2].dictionary
            shard_ids = np.full(len(dictionary), block["shard"][0].as_py())
            return {
                "shard": shard_ids,
                "code": np.arange(len(dictionary)),
                "word": dictionary,
            }

        def encode_block(block: pa.Table, lookup: pa.Table) -> Columns:
            doc_ids, lengths, encoded = _dictionary_encode(block)
            lookup = lookup.sort_by("code")
            counts = np.append(
                lookup["count"].fill_null(0).to_numpy(), token_counts[END_SYMBOL]
            )
            symbols = np.append(lookup["symbol"].to_numpy(), END_SYMBOL).astype(
                SYMBOL_DTYPE
            )
            codes = np.insert(
                encoded.indices.to_numpy(), np.cumsum(lengths), len(encoded.dictionary)
            )
            weights, lengths = counts + SMOOTHING, lengths + 1
            offsets = pa.py_buffer(lengths_to_offsets(lengths) * SYMBOL_DTYPE.itemsize)
            buffers = [None, offsets, pa.py_buffer(symbols[codes])]
            unigram_log_probs = np.log10(weights / corpus_weight)
            conditional_log_probs = np.log10(weights / symbol_weights[symbols])
            return {
                "doc_id": doc_ids,
                "n_tokens": lengths,
                "n_known": run_sums((counts > 0)[codes], lengths),
                "unigram_score": run_sums(unigram_log_probs[codes], lengths),
                "spelling_score": run_sums(conditional_log_probs[codes], lengths),
                "symbols": pa.Array.from_buffers(
                    pa.large_binary(), len(lengths), buffers
                ),
            }

        shard_expr = f"{hash_bucket(n_shards, 'doc_id', 'text')} AS shard"
        sharded_docs = docs.selectExpr(
            "CAST(doc_id AS LONG) AS doc_id", "text", shard_expr
        )
        shard_words = corpus.map_shards(
            sharded_docs,
            n_shards,
            extract_distinct_words,
            "shard INT, code INT, word BINARY",
        )
        lookup = _with_symbols(
            shard_words.join(self.words, "word", "left"), self.frequent, self.classes
        )
        return corpus.cogroup_shards(
            sharded_docs, lookup.drop("word"), n_shards, encode_block, ENCODED_SCHEMA
        )


def _with_symbols(words: DataFrame, frequent: DataFrame, classes: int) -> DataFrame:
    symbol = expr(f"coalesce(symbol, 1 + pmod(xxhash64(word), {classes}))")
    return words.join(broadcast(frequent), "word", "left").withColumn("symbol", symbol)


def _dictionary_encode(
    block: pa.Table,
) -> tuple[pa.ChunkedArray, np.ndarray, pa.DictionaryArray]:
    """Return a block's document ids, word counts and dictionary-encoded words.

    The codes are independent of the input row order.
    """
    block = block.sort_by("text")
    words = Words(block["text"], lower=True)
    return block["doc_id"], words.counts, words.strings.dictionary_encode()

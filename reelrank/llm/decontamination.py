"""Remove test set passages from training text using a suffix automaton of the test items.

The automaton is broadcast and the corpus is streamed through it, so no text is shuffled.
"""

import string
from collections import defaultdict
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from reelrank.functions.arrays import locate, lengths_to_offsets
from reelrank.functions.frames import aggregate, union_all
from reelrank.llm import corpus
from reelrank.llm.corpus import Columns
from reelrank.llm.hashing import run_lengths
from reelrank.llm.spans import SPANS_TYPE, remove_spans, flatten_spans, span_column
from reelrank.llm.suffix_automaton import ROOT, SuffixAutomaton
from reelrank.llm.words import Words, byte_class

# Word characters are ASCII letters, ASCII digits and all non-ASCII characters.
LETTERS = byte_class(
    {*(string.ascii_letters + string.digits).encode(), *range(128, 256)}
)

UNKNOWN = -1

MATCHES_SCHEMA = f"hits {SPANS_TYPE}, item_ids ARRAY<STRING>, longest_match LONG"


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    min_words: int = 10,
    min_coverage: float = 1.0,
    automaton_bytes: int = 4 << 20,
) -> DataFrame:
    """Remove spans that match test ``items`` (``item_id``, ``text``) from the documents.

    A match qualifies if it has at least ``min_words`` words or covers at least the fraction
    ``min_coverage`` of its item. ASCII punctuation, whitespace and case are ignored. Matches are
    removed from ``text``, and these columns are added or replaced: ``n_words``, ``n_hit``, ``hits``
    (word ranges), ``item_ids`` (sorted, distinct strings) and ``longest_match`` (word count of the
    longest qualifying match).

    Each row is matched independently on its full text, including duplicates and rows with null IDs.
    Null text stays null and has zero words. Items with no words never match; items with null IDs
    match but are not listed. With no items, nothing is removed. Empty input yields empty output.

    Each automaton holds at most ``automaton_bytes`` of items plus one item. Larger test sets
    require one corpus scan per automaton, plus one join.
    """
    *other_partitions, last_partition = _partition_items(items, automaton_bytes)

    def match_partition(partition: DataFrame, prior_matches: Column) -> Column:
        index = ItemIndex(partition.toArrow(), min_words, min_coverage)
        broadcast_index = corpus.broadcast(docs.sparkSession, index)
        schema = f"text STRING, n_words LONG, n_hit LONG, {MATCHES_SCHEMA}"
        clean_udf = corpus.make_text_udf(
            lambda *columns: broadcast_index.value.clean(*columns), schema
        )
        return clean_udf("text", prior_matches)

    no_matches = lit(None).cast(f"STRUCT<{MATCHES_SCHEMA}>")
    if not other_partitions:
        return corpus.with_fields(docs, match_partition(last_partition, no_matches))

    join_key = corpus.temp_column_name()
    prior_col = corpus.temp_column_name()
    keyed = docs.withColumn(
        join_key, expr("sha2(concat_ws(' ', string(doc_id), ':', text), 256)")
    )
    scans = (
        corpus.with_fields(
            keyed.select(join_key, "text"), match_partition(partition, no_matches)
        )
        for partition in other_partitions
    )
    match_dfs = [
        corpus.write_step(df.filter("n_hit > 0").drop("text"), "hits").rows
        for df in scans
    ]
    merge_expr = """named_struct('hits', flatten(collect_set(hits)),
        'item_ids', flatten(collect_set(item_ids)), 'longest_match', max(longest_match))"""
    joined = keyed.join(
        aggregate(union_all(*match_dfs), [join_key], **{prior_col: merge_expr}),
        join_key,
        "left",
    )
    return corpus.with_fields(
        joined, match_partition(last_partition, col(prior_col))
    ).drop(join_key, prior_col)


def _partition_items(items: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Deduplicate and hash-partition items until every partition is small enough to collect."""
    items = items.selectExpr("CAST(item_id AS STRING) AS item_id", "text").filter(
        "text != ''"
    )
    items = items.distinct()
    size_expr, num_partitions = f"octet_length(text) + {corpus.ROW_BYTES}", 1
    while True:
        partitioned = items.selectExpr(
            "*", f"pmod(xxhash64(item_id, text), {num_partitions}) AS part"
        )
        sizes = aggregate(
            partitioned, ["part"], size=f"sum({size_expr}) - max({size_expr})"
        )
        largest_size = sizes.agg(F.max("size")).first()[0] or 0
        if largest_size <= max_bytes:
            return [partitioned.filter(f"part = {i}") for i in range(num_partitions)]
        num_partitions = ceil(num_partitions * largest_size / max_bytes)


class ItemIndex:
    """Suffix automaton of test items, with markers on the states where a match first qualifies."""

    def __init__(self, items: pa.Table, min_words: int, min_coverage: float):
        words = Words(items["text"], lower=True, letters=LETTERS)
        encoded = words.strings.dictionary_encode()
        symbols = encoded.indices.to_numpy().astype(np.int64)
        sequences = [
            symbols[start:end].tolist()
            for start, end in zip(words.firsts, words.firsts[1:])
        ]
        self._vocabulary = encoded.dictionary
        self._pairs = np.unique(np.append(symbols[:-1] << 32 | symbols[1:], UNKNOWN))
        self._automaton = SuffixAutomaton(sequences)

        self._shortest = min_words
        markers = defaultdict(list)
        for item_id, sequence in zip(items["item_id"].to_pylist(), sequences):
            if sequence:
                marker = (
                    max(min(min_words, ceil(min_coverage * len(sequence))), 1),
                    item_id,
                )
                self._shortest = min(self._shortest, marker[0])
                for state in self._automaton.window_states(sequence, marker[0]):
                    markers[state].append(marker)
        self._marks = [marker for state in sorted(markers) for marker in markers[state]]
        links = self._automaton.links
        self._mark_bounds = lengths_to_offsets(
            [len(markers.get(state, ())) for state in range(len(links))]
        )
        nearest = np.where(
            np.diff(self._mark_bounds) > 0, np.arange(len(links)), links.clip(ROOT)
        )
        while (nearest[nearest] != nearest).any():
            nearest = nearest[nearest]
        self._nearest_marked = nearest.astype(np.int32)

    def clean(self, texts: pa.Array, prior_matches: pa.StructArray) -> Columns:
        """Remove both this index's matches and ``prior_matches`` from the texts."""
        words = Words(texts, lower=True, letters=LETTERS)
        prior_hits, prior_ids, prior_longest = prior_matches.flatten()
        hits = list(zip(*flatten_spans(prior_hits)))
        item_ids = [set(ids or ()) for ids in prior_ids.to_pylist()]
        longest = prior_longest.fill_null(0).to_pylist()
        for row, end, match_length, markers in self._matches(words):
            hits.append((row, end - max(width for width, _ in markers), end))
            item_ids[row].update(item_id for _, item_id in markers)
            longest[row] = max(longest[row], match_length)
        spans = span_column(*np.array(hits, np.int64).reshape(-1, 3).T, len(texts))
        cleaned_texts, removed_counts = remove_spans(texts, words, spans)
        return {
            "text": cleaned_texts,
            "n_words": words.counts,
            "n_hit": removed_counts,
            "hits": spans,
            "item_ids": [sorted(ids - {None}) for ids in item_ids],
            "longest_match": longest,
        }

    def _matches(self, words: Words) -> Iterator[tuple[int, int, int, list]]:
        """Yield ``(row, end, length, markers)`` for each word that ends a qualifying match."""
        vocab_indices = pc.index_in(words.strings, self._vocabulary).fill_null(UNKNOWN)
        symbols = vocab_indices.to_numpy().astype(np.int64)
        for start, length in self._possible_runs(words, symbols):
            row = words.text_of[start]
            steps = self._automaton.walk(symbols[start : start + length].tolist())
            for end, (state, match_length) in enumerate(
                steps, start - words.firsts[row] + 1
            ):
                if match_length >= self._shortest and (
                    markers := self._passed_marks(state, match_length)
                ):
                    yield row, end, match_length, markers

    def _possible_runs(
        self, words: Words, symbols: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Return candidate ``(start, length)`` runs. A match can't span a bigram no item has."""
        in_vocab = symbols != UNKNOWN
        bigram_starts = np.flatnonzero(
            in_vocab[:-1] & in_vocab[1:] & (words.text_of[:-1] == words.text_of[1:])
        )
        is_run_start = np.ones(len(symbols), bool)
        is_run_start[bigram_starts + 1] = ~locate(
            self._pairs, symbols[bigram_starts] << 32 | symbols[bigram_starts + 1]
        )[0]
        starts = np.flatnonzero(is_run_start)
        lengths = run_lengths(np.cumsum(is_run_start))
        is_candidate = (lengths >= self._shortest) & in_vocab[starts]
        return zip(starts[is_candidate].tolist(), lengths[is_candidate].tolist())

    def _passed_marks(
        self, state: int, match_length: int
    ) -> list[tuple[int, str | None]]:
        satisfied = []
        while (state := self._nearest_marked[state]) != ROOT:
            markers = self._marks[
                self._mark_bounds[state] : self._mark_bounds[state + 1]
            ]
            satisfied += [marker for marker in markers if marker[0] <= match_length]
            state = self._automaton.links[state]
        return satisfied

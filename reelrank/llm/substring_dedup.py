"""Exact substring deduplication across documents using a partitioned suffix tree.

The generalised suffix tree of the corpus is never materialized in full. Suffixes are partitioned by
variable-length word prefixes into task-sized groups, and each task builds the subtrees for its
prefixes (Mansour et al., "ERA: efficient serial and parallel suffix tree construction for very
long strings", 2011). An internal node at depth ``min_words`` or more is a repeat. Deeper branching
does not affect the result, so suffixes are truncated to that depth before the shuffle, and matches
at consecutive positions are merged into maximal repeats.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from reelrank.functions.arrays import flatten, lengths_to_offsets, to_lists
from reelrank.llm import corpus
from reelrank.llm.corpus import BLOCK_BYTES, CHUNK_BYTES, Columns, blocks
from reelrank.llm.hashing import hash_windows, mix, shard_of, sorted_runs
from reelrank.llm.parcels import PACKETS_SCHEMA, sum_over_tasks
from reelrank.llm.sieve import repeated_windows, spans_by_document, route_to_documents
from reelrank.llm.spans import SPANS_TYPE, remove_spans, flatten_spans
from reelrank.llm.words import Words, expand_ranges

SEGMENTS_SCHEMA = "doc_id LONG, position LONG, text BINARY, likeness LONG"
LEAVES_SCHEMA = "shard INT, doc_id LONG, positions ARRAY<INT>, suffix BINARY"
LEAVES_PER_BATCH = 20_000

# Group size in blocks, assuming no map-side deduplication; groups are usually much smaller.
BLOCKS_PER_GROUP = 4

# Number of hash buckets per group for counting prefixes, and the cap on the total.
BUCKETS_PER_GROUP, MOST_BUCKETS = 32, 1 << 19

# A prefix is extended while it may cover more than this fraction of a group's suffixes.
DENSE_SHARE = 0.25


def remove_repeats(
    docs: DataFrame, min_words: int = 13, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove spans of at least ``min_words`` words that also occur in a document with a lower id.

    Words are split on ASCII whitespace and compared without normalization. Duplicates are detected
    on the original input, and repeats within a single document are kept. Duplicate spans are
    removed from ``text``, preserving the surrounding whitespace. Adds ``n_words``, ``n_removed``
    and ``removed`` (word ranges), replacing any existing columns with those names.

    Null, empty and short texts are unchanged, and long texts are not truncated. Rows are
    deduplicated by id, keeping the greatest text. Rows with a null id pass through unchanged.
    Empty input gives empty output. ``block_bytes`` controls task size and does not affect results.
    """

    def remove_duplicate_spans(texts: pa.Array, spans: pa.Array) -> Columns:
        words = Words(texts)
        cleaned, n_removed = remove_spans(texts, words, spans)
        removed = spans.fill_null(pa.scalar([], spans.type))
        return {
            "text": cleaned,
            "n_words": words.counts,
            "n_removed": n_removed,
            "removed": removed,
        }

    docs = corpus.deduplicate_by_id(docs)
    repeats = maximal_repeats(corpus.texts_with_ids(docs), min_words, block_bytes)
    edit_udf = corpus.make_text_udf(
        remove_duplicate_spans,
        f"text STRING, n_words LONG, n_removed LONG, removed {SPANS_TYPE}",
    )
    return corpus.apply_edits(docs, repeats, edit_udf)


def maximal_repeats(
    texts: DataFrame, depth: int, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the maximal word ``spans`` of each document that also occur in an earlier one.

    ``doc_id`` must be unique. Documents without such spans are omitted.
    """
    with corpus.Scratch() as scratch:
        segments = _candidate_segments(texts, depth, block_bytes, scratch)
        shards = corpus.shard_count(segments, block_bytes)
        prefixes = Prefixes.count(
            segments, depth, groups=ceil(shards * depth / BLOCKS_PER_GROUP)
        )
        # Co-locate similar segments so that most duplicates are resolved before the shuffle. The
        # sort is a total order, which keeps task retries deterministic.
        n_partitions = corpus.task_count(texts.sparkSession, shards)
        sorted_segments = segments.repartitionByRange(
            n_partitions, "likeness", "doc_id"
        )
        sorted_segments = sorted_segments.sortWithinPartitions(
            "likeness", "doc_id", "position"
        )
        leaves = _leaves(sorted_segments, prefixes, block_bytes)
        groups = corpus.group_by_shard(leaves, prefixes.groups)
        repeat_starts = _search_subtrees(groups, depth, shards, block_bytes)
        return corpus.write_step(
            spans_by_document(repeat_starts, shards, depth), "repeats"
        ).rows


def _candidate_segments(
    texts: DataFrame, depth: int, block_bytes: int, scratch: corpus.Scratch
) -> DataFrame:
    """Extract the text segments whose ``depth``-word windows may be duplicated."""

    def fingerprint_windows(
        column: pa.ChunkedArray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = Words(column)
        window_starts, hashes = words.windows(depth)
        rows = words.text_of[window_starts]
        return rows, window_starts - words.firsts[rows], hashes

    def extract_segments(block: pa.Table) -> Columns:
        words = Words(block["text"])
        rows, starts, ends = flatten_spans(block["spans"])
        segment_starts = words.firsts[rows] + starts
        suffix_counts = ends - starts
        hashes = hash_windows(words.hashes, depth)[
            expand_ranges(segment_starts, suffix_counts)
        ]
        # Similar segments share a MinHash. Rehash it, as the raw minimum correlates with length.
        minhashes = mix(
            np.minimum.reduceat(hashes, lengths_to_offsets(suffix_counts)[:-1])
        )
        return {
            "doc_id": block["doc_id"].take(rows),
            "position": starts,
            "text": words.phrases(segment_starts, suffix_counts + depth - 1),
            "likeness": minhashes.view(np.int64),
        }

    candidate_spans = repeated_windows(
        texts, fingerprint_windows, corpus.shard_count(texts, block_bytes), block_bytes
    )
    texts_with_spans = texts.join(
        scratch.keep(candidate_spans, "repeated-windows"), "doc_id"
    )
    return scratch.keep(
        corpus.map_blocks(
            texts_with_spans, extract_segments, SEGMENTS_SCHEMA, CHUNK_BYTES
        ),
        "stretches",
    )


@dataclass(frozen=True)
class Prefixes:
    """Partitioner that assigns each suffix to a group by its shortest infrequent prefix.

    Attributes:
        crowded: Whether a prefix must be extended by another word, indexed by (length - 1, hash
            bucket). Bucket counts are upper bounds on prefix counts, so no hot prefix is missed.
    """

    crowded: np.ndarray
    groups: int

    @classmethod
    def count(cls, segments: DataFrame, depth: int, groups: int) -> "Prefixes":
        """Count suffixes per prefix bucket for all prefix lengths in a single scan."""
        n_buckets = min(BUCKETS_PER_GROUP * groups, MOST_BUCKETS)

        def count_prefixes(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            counts = np.zeros((depth, n_buckets))
            for block in blocks(batches, "text", CHUNK_BYTES):
                words = Words(block["text"])
                suffix_starts, _ = words.windows(depth)
                for length, bucket_counts in enumerate(counts, 1):
                    hashes = hash_windows(words.hashes, length)[suffix_starts]
                    bucket_counts += np.bincount(
                        shard_of(hashes, n_buckets), minlength=n_buckets
                    )
            return counts.ravel()

        counts = sum_over_tasks(
            segments.select("text"), count_prefixes, depth * n_buckets
        ).reshape(depth, -1)
        return cls(counts > DENSE_SHARE * counts[0].sum() / groups, groups)

    def groups_of(self, words: Words, suffix_starts: np.ndarray) -> np.ndarray:
        prefix_hashes = np.zeros(len(suffix_starts), np.uint64)
        active = np.arange(len(suffix_starts))
        for length, is_hot in enumerate(self.crowded, 1):
            prefix_hashes[active] = hash_windows(words.hashes, length)[
                suffix_starts[active]
            ]
            active = active[is_hot[shard_of(prefix_hashes[active], len(is_hot))]]
            if not len(active):
                break
        return shard_of(mix(prefix_hashes), self.groups)


def find_duplicate_leaves(
    words: Words, suffix_starts: np.ndarray, doc_ids: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a duplicate flag and the node id at ``depth`` for each suffix.

    A suffix is a duplicate if its node also has a leaf from a document with a lower id. Subtrees
    are built top-down and breadth-first, each step consuming as many words as can be packed into
    an int64. A suffix that no longer shares its node is a leaf and is not expanded further.
    """
    encoded = words.strings.dictionary_encode()
    symbols = encoded.indices.to_numpy()
    symbol_bits = max(len(encoded.dictionary).bit_length(), 1)
    active = np.arange(len(suffix_starts))
    nodes = np.zeros(len(suffix_starts), np.int64)
    current_depth = 0
    while current_depth < depth and len(active):
        next_depth = min(
            depth, current_depth + (63 - int(nodes.max()).bit_length()) // symbol_bits
        )
        starts = suffix_starts[active]
        for level in range(current_depth, next_depth):
            nodes = nodes << symbol_bits | symbols[starts + level]
        nodes, _ = pd.factorize(nodes)
        is_internal = np.bincount(nodes)[nodes] > 1
        active = active[is_internal]
        nodes = nodes[is_internal]
        current_depth = next_depth

    final_nodes = np.arange(len(suffix_starts))
    final_nodes[active] = len(suffix_starts) + nodes
    min_doc_ids = np.full(2 * len(suffix_starts), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, final_nodes, doc_ids)
    return doc_ids > min_doc_ids[final_nodes], final_nodes


def _leaves(segments: DataFrame, prefixes: Prefixes, block_bytes: int) -> DataFrame:
    """Emit each ``suffix`` with its group as ``shard`` and its ``positions`` in a document.

    Suffixes already identified as duplicates within their block are emitted without their text.
    """
    broadcast_prefixes = corpus.broadcast(segments.sparkSession, prefixes)
    depth = len(prefixes.crowded)
    build_table = corpus.make_table_builder(LEAVES_SCHEMA)

    def emit_leaves(block: pa.Table) -> Iterator[Columns]:
        words = Words(block["text"])
        suffix_starts, _ = words.windows(depth)
        rows = words.text_of[suffix_starts]
        doc_ids = block["doc_id"].to_numpy()[rows]
        positions = (
            block["position"].to_numpy()[rows] + suffix_starts - words.firsts[rows]
        )
        is_duplicate, nodes = find_duplicate_leaves(
            words, suffix_starts, doc_ids, depth
        )
        groups = broadcast_prefixes.value.groups_of(words, suffix_starts)
        groups[is_duplicate] = shard_of(
            mix(doc_ids[is_duplicate]), broadcast_prefixes.value.groups
        )

        _, doc_indices = np.unique(block["doc_id"].to_numpy(), return_inverse=True)
        order, lengths = sorted_runs(
            mix(np.where(is_duplicate, 0, nodes + 1) << 32 | doc_indices[rows])
        )
        first_indices = order[lengths_to_offsets(lengths)[:-1]]
        position_lists = to_lists(positions[order], lengths)
        for start in range(0, len(first_indices), LEAVES_PER_BATCH):
            indices = first_indices[start : start + LEAVES_PER_BATCH]
            yield {
                "shard": groups[indices],
                "doc_id": doc_ids[indices],
                "positions": position_lists[start : start + LEAVES_PER_BATCH],
                "suffix": words.phrases(
                    suffix_starts[indices], depth * ~is_duplicate[indices]
                ),
            }

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text", block_bytes):
            for columns in emit_leaves(block):
                yield from build_table(columns).to_batches()

    return segments.mapInArrow(process_partition, LEAVES_SCHEMA)


def _search_subtrees(
    groups: GroupedData, depth: int, shards: int, block_bytes: int
) -> DataFrame:
    """Find the start positions of repeats in each group and return them as packets."""
    build_table = corpus.make_table_builder(PACKETS_SCHEMA)

    def search_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # No prefix can split the leaves of a very common passage, so process them incrementally.
        pending = []
        for block in blocks(batches, "suffix", BLOCKS_PER_GROUP * block_bytes):
            leaves = pa.concat_tables([*pending, block])
            words = Words(leaves["suffix"])
            doc_ids = leaves["doc_id"].to_numpy()
            is_duplicate = words.counts == 0
            nonempty = np.flatnonzero(words.counts)
            is_duplicate[nonempty], _ = find_duplicate_leaves(
                words, words.firsts[nonempty], doc_ids[nonempty], depth
            )
            positions, counts = flatten(leaves["positions"].filter(is_duplicate))
            packets = route_to_documents(
                np.repeat(doc_ids[is_duplicate], counts), positions, shards
            )
            yield from build_table(packets).to_batches()
            pending = [leaves.filter(~is_duplicate)]

    return groups.applyInArrow(search_group, PACKETS_SCHEMA)

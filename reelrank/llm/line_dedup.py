"""Deduplicate lines across documents to remove boilerplate such as menus and licence notices.

One Bloom filter tracks lines seen once and another tracks lines seen twice. Only lines that match
the second filter are shuffled, to compare them exactly and find their first document.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reelrank.functions.arrays import lengths_to_offsets, to_lists
from reelrank.functions.frames import aggregate
from reelrank.functions.skew import join_skewed
from reelrank.llm import corpus
from reelrank.llm.corpus import CHUNK_BYTES, Columns
from reelrank.llm.hashing import (
    hash_ranges,
    is_first_occurrence,
    mix,
    shard_of,
    sorted_runs,
)
from reelrank.llm.parcels import PACKETS_SCHEMA, ShuffleRouter
from reelrank.llm.words import SPACES

OCCURRENCE_DTYPE = np.dtype([("hash", "<u8"), ("twice", "?")])

# The filters are hash-partitioned into segments; each task builds one for about this many lines.
SEGMENT_LINES = 4_000_000

# Bits set per line within one 64-bit cell, and lines per cell. These give a false positive rate of
# about 1 in 250.
BITS_PER_LINE, LINES_PER_CELL = 6, 4


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 10, filter_bytes: int = 64 << 20
) -> DataFrame:
    """Drop each line whose key also occurs in a document with a smaller id.

    Texts are split on line feeds. A line's key is the line trimmed of ASCII whitespace and ASCII
    lowercased; keys shorter than ``min_chars`` characters are ignored. ``text`` keeps the remaining
    lines. ``n_lines`` (before dropping) and ``n_dropped`` are added or replaced.

    A null or empty text counts as one empty line and is unchanged; long texts are not truncated.
    Rows are deduplicated by id, keeping the maximum text. Rows with a null id pass through
    unchanged. Empty input gives empty output.

    The broadcast filter is capped at ``filter_bytes``. If repeated lines exceed its capacity, more
    false positives are shuffled, but the result is the same.
    """
    docs = corpus.deduplicate_by_id(docs)
    texts = corpus.texts_with_ids(docs)
    with corpus.Scratch() as scratch:
        candidates = scratch.keep(
            candidate_duplicate_lines(texts, min_chars, filter_bytes), "suspected-lines"
        )
        id_ranges = aggregate(
            candidates, ["key"], first="min(doc_id)", last="max(doc_id)"
        )
        repeated = scratch.keep(
            id_ranges.filter("first < last").drop("last"), "repeated-lines"
        )
        duplicates = join_skewed(candidates, repeated, ["key"]).filter("doc_id > first")
        dropped = aggregate(
            duplicates, ["doc_id"], lines="flatten(collect_list(lines))"
        )
        dropped = corpus.write_step(dropped, "dropped-lines").rows
    drop_lines_udf = corpus.make_text_udf(
        _drop_lines, "text STRING, n_lines LONG, n_dropped LONG"
    )
    return corpus.apply_edits(docs, dropped, drop_lines_udf)


def candidate_duplicate_lines(
    texts: DataFrame, min_chars: int, filter_bytes: int
) -> DataFrame:
    """Return line numbers (``lines``) per ``doc_id`` for each ``key`` that may span documents."""
    filter_bc = corpus.broadcast(
        texts.sparkSession, _build_duplicate_filter(texts, min_chars, filter_bytes)
    )

    def find_candidates(block: pa.Table) -> Columns:
        rows, line_numbers, keys, hashes = _keyed_lines(block["text"], min_chars)
        selected = np.flatnonzero(filter_bc.value.contains(hashes))
        codes = keys.take(selected).dictionary_encode().indices.to_numpy()
        order, lengths = sorted_runs(mix(rows[selected] << 32 | codes))
        first_indices = selected[order[lengths_to_offsets(lengths)[:-1]]]
        lines = to_lists(line_numbers[selected[order]], lengths)
        doc_ids = block["doc_id"].take(rows[first_indices])
        return {"key": keys.take(first_indices), "doc_id": doc_ids, "lines": lines}

    schema = "key STRING, doc_id LONG, lines ARRAY<INT>"
    return corpus.map_blocks(texts, find_candidates, schema, CHUNK_BYTES)


class BloomFilter:
    """A blocked Bloom filter whose segments each have a power-of-two number of 64-bit cells."""

    def __init__(self, *segments: np.ndarray):
        self.cells = np.concatenate(segments)
        self._sizes = np.array([len(segment) for segment in segments])
        self._offsets = lengths_to_offsets(self._sizes)

    def add(self, hashes: np.ndarray) -> None:
        np.bitwise_or.at(self.cells, *self._places(hashes))

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        indices, masks = self._places(hashes)
        return self.cells[indices] & masks == masks

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        segments = shard_of(hashes, len(self._sizes))
        rehashed = mix(hashes)
        indices = self._offsets[segments] + (
            hashes.astype(np.int64) & self._sizes[segments] - 1
        )
        masks = [
            np.uint64(1) << (rehashed >> 6 * bit & 63) for bit in range(BITS_PER_LINE)
        ]
        return indices, np.bitwise_or.reduce(masks)


def _build_duplicate_filter(
    texts: DataFrame, min_chars: int, max_bytes: int
) -> BloomFilter:
    """Build the seen-twice filter. The seen-once filter grows with the corpus and stays on executors."""
    newline_count = r"octet_length(text) - octet_length(replace(text, '\n'))"
    n_lines = texts.selectExpr(f"sum({newline_count} + 1)").first()[0] or 1
    n_segments = max(
        ceil(n_lines / SEGMENT_LINES),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    n_segments = min(n_segments, max(max_bytes // 8, 1))
    n_cells = 1 << (n_lines // (n_segments * LINES_PER_CELL)).bit_length()
    router = ShuffleRouter(OCCURRENCE_DTYPE, n_segments)

    def pack_occurrences(block: pa.Table) -> Columns:
        rows, _, _, hashes = _keyed_lines(block["text"], min_chars)
        distinct, doc_freqs = np.unique(
            hashes[is_first_occurrence(hashes + mix(rows))], return_counts=True
        )
        return router.pack(shard_of(distinct, n_segments), distinct, doc_freqs > 1)

    def build_segment(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        seen_once, seen_twice = (
            BloomFilter(np.zeros(n_cells, np.uint64)) for _ in range(2)
        )
        for batch in batches:
            hashes, twice_in_block = router.unpack(batch)
            seen_twice.add(
                hashes[
                    twice_in_block
                    | seen_once.contains(hashes)
                    | ~is_first_occurrence(hashes)
                ]
            )
            seen_once.add(hashes)
        cells = _fold_segment(seen_twice.cells, max_bytes // n_segments)
        yield pa.record_batch({"shard": [key[0].as_py()], "cells": [cells.tobytes()]})

    packets = router.relayed(corpus.map_blocks(texts, pack_occurrences, PACKETS_SCHEMA))
    segments = dict(
        packets.groupBy("shard")
        .applyInArrow(build_segment, "shard LONG, cells BINARY")
        .collect()
    )
    return BloomFilter(
        *(
            np.frombuffer(segments.get(n, bytes(8)), np.uint64)
            for n in range(n_segments)
        )
    )


def _fold_segment(cells: np.ndarray, max_bytes: int) -> np.ndarray:
    """Shrink a segment by ORing its halves while it exceeds ``max_bytes`` or would remain sparse."""
    min_cells = int(np.bitwise_count(cells).sum()) / (BITS_PER_LINE * LINES_PER_CELL)
    while len(cells) > 1 and (cells.nbytes > max_bytes or len(cells) >= 2 * min_cells):
        cells = np.bitwise_or(*np.split(cells, 2))
    return cells


def _split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened lines and the line count of each text."""
    split = pc.split_pattern(texts.fill_null(""), "\n")
    return split.flatten(), split.value_lengths().to_numpy()


def _keyed_lines(
    texts: pa.ChunkedArray, min_chars: int
) -> tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray]:
    """Return the row, line number, key and key hash of each line whose key meets ``min_chars``."""
    lines, counts = _split_lines(texts.combine_chunks())
    keys = pc.ascii_lower(pc.ascii_trim(lines, SPACES.decode()))
    selected = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
    keys = keys.take(selected)
    rows = np.repeat(np.arange(len(counts)), counts)[selected]
    offsets = lengths_to_offsets(pc.binary_length(keys).to_numpy())
    hashes = hash_ranges(keys.buffers()[2].to_pybytes(), offsets[:-1], offsets[1:])
    return rows, selected - lengths_to_offsets(counts)[rows], keys, hashes


def _drop_lines(texts: pa.Array, dropped: pa.ListArray) -> Columns:
    lines, counts = _split_lines(texts)
    n_dropped = dropped.value_lengths().fill_null(0).to_numpy()
    keep_mask = np.ones(len(lines), bool)
    keep_mask[
        np.repeat(lengths_to_offsets(counts)[:-1], n_dropped)
        + dropped.flatten().to_numpy()
    ] = False
    remaining = to_lists(lines.filter(keep_mask), counts - n_dropped)
    newline = pa.scalar("\n", lines.type)
    text = pc.if_else(texts.is_valid(), pc.binary_join(remaining, newline), None)
    return {"text": text, "n_lines": counts, "n_dropped": n_dropped}

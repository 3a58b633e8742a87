"""Vectorized word splitting for use on executors, without allocating a Python object per word."""

from collections.abc import Container
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelrank.functions.arrays import lengths_to_offsets, positions_in_runs, to_lists
from reelrank.llm.hashing import hash_ranges, hash_windows, run_sums

SPACES = b" \t\n\v\f\r"


def byte_class(members: Container[int]) -> bytes:
    """Build a ``bytes.translate`` table that maps ``members`` to 1 and all other bytes to 0."""
    return bytes(byte in members for byte in range(256))


NOT_SPACE = byte_class(set(range(256)) - set(SPACES))


class Words:
    """The words (maximal runs of ``letters``) in a batch of texts, indexed across the batch.

    Attributes:
        raw: Concatenated UTF-8 texts, each followed by a newline. Nulls are treated as empty.
        offsets: Start offset of each text in ``raw``, followed by the total length.
        starts, ends: Byte offsets of each word in ``raw``.
        firsts: Index of each text's first word, followed by the total word count.
        counts: Number of words in each text.
    """

    def __init__(
        self,
        texts: pa.Array | pa.ChunkedArray,
        lower: bool = False,
        letters: bytes = NOT_SPACE,
    ):
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        self.raw = b"\n".join([*encoded, b""])
        self.offsets = lengths_to_offsets([len(text) + 1 for text in encoded])
        self._compared = self.raw.lower() if lower else self.raw
        self._edges = np.flatnonzero(np.diff(self.bytes_in(letters), prepend=False))
        self.starts, self.ends = self._edges[0::2].copy(), self._edges[1::2].copy()
        self.firsts = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.firsts)

    def bytes_in(self, table: bytes) -> np.ndarray:
        """Return a mask of the bytes in ``raw`` that belong to the given ``byte_class``."""
        return np.frombuffer(self.raw.translate(table), bool)

    @cached_property
    def text_of(self) -> np.ndarray:
        """Index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_ranges(self._compared, self.starts, self.ends)

    @cached_property
    def strings(self) -> pa.Array:
        """The words as a binary array, ASCII-lowercased if ``lower`` was set."""
        buffers = [
            None,
            pa.py_buffer(np.append(0, self._edges)),
            pa.py_buffer(self._compared),
        ]
        gaps_and_words = pa.Array.from_buffers(
            pa.large_binary(), len(self._edges), buffers
        )
        return gaps_and_words.take(np.arange(1, len(self._edges), 2))

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every ``width``-word window within each text."""
        start_indices = expand_ranges(
            self.firsts[:-1], np.maximum(self.counts - width + 1, 0)
        )
        return start_indices, hash_windows(self.hashes, width)[start_indices]

    def phrases(self, start_indices: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Join the words in each range with single spaces."""
        word_lists = to_lists(
            self.strings.take(expand_ranges(start_indices, lengths)), lengths
        )
        return pc.binary_join(word_lists, pa.scalar(b" ", pa.large_binary()))

    def without(self, start_indices: np.ndarray, stop_indices: np.ndarray) -> pa.Array:
        """Return the texts with the given word ranges removed, preserving surrounding bytes."""
        keep_mask = ~coverage_mask(
            self.starts[start_indices], self.ends[stop_indices - 1], len(self.raw)
        )
        keep_mask[self.offsets[1:] - 1] = False
        offsets = lengths_to_offsets(run_sums(keep_mask, np.diff(self.offsets)))
        data = np.frombuffer(self.raw, np.uint8)[keep_mask]
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        return pa.Array.from_buffers(pa.large_string(), len(self.counts), buffers)


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand (start, length) ranges into a flat array of indices."""
    return np.repeat(starts, lengths) + positions_in_runs(lengths)


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges into sorted, disjoint ranges."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_range = np.ones(len(starts), bool)
    is_new_range[1:] = starts[1:] > ends[:-1]
    return starts[is_new_range], ends[np.roll(is_new_range, -1)]


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any range."""
    bounds = np.column_stack(merge_ranges(starts, ends)).ravel()
    return np.repeat(
        np.arange(len(bounds) + 1) % 2 == 1, np.diff(bounds, prepend=0, append=size)
    )

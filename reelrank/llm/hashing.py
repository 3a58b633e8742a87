"""Executor-side utilities for computing 64-bit hashes and grouping by them."""

import numpy as np

from reelrank.functions.arrays import lengths_to_offsets, positions_in_runs

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer, so every output bit depends on all input bits."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def hash_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte range ``data[start:end]``, reading eight bytes at a time."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))

    def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix(
            mix(uint64_view[offsets] & LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.astype(np.uint64)
        )

    lengths = ends - starts
    hashes = hash_chunks(starts, lengths)
    long_indices = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_indices] - 1) // 8
    tail_offsets = np.repeat(
        starts[long_indices] + 8, tail_counts
    ) + 8 * positions_in_runs(tail_counts)
    tail_hashes = hash_chunks(
        tail_offsets, np.repeat(ends[long_indices], tail_counts) - tail_offsets
    )
    hashes[long_indices] += np.add.reduceat(
        tail_hashes, lengths_to_offsets(tail_counts)[:-1]
    )
    return hashes


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every full sliding window of ``window_size`` items."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    window_hashes = hashes[:num_windows].copy()
    for offset in range(1, window_size):
        window_hashes *= GOLDEN_GAMMA
        window_hashes += hashes[offset : offset + num_windows]
    return mix(window_hashes)


def shard_of(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Map each hash to a shard ID below ``num_shards``, using only its upper 32 bits."""
    return ((hashes >> 32) * np.uint64(num_shards) >> 32).astype(np.int64)


def sorted_runs(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable argsort of ``hashes`` and the length of each run of equal hashes."""
    # Sorting values is several times faster than argsort, so pack the index into the low bits.
    # The second sort only has to reorder the few hashes that differ in those bits alone.
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
    order = (packed & index_mask).view(np.int64)
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        order = order[np.argsort(sorted_hashes, kind="stable")]
        sorted_hashes = hashes[order]
    return order, run_lengths(sorted_hashes)


def run_lengths(*columns: np.ndarray) -> np.ndarray:
    """Return the length of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.diff(np.flatnonzero(is_run_start), append=len(is_run_start))


def run_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum ``values`` over consecutive runs of the given ``lengths``. Empty runs sum to zero."""
    sums = np.zeros(
        len(lengths), np.int64 if values.dtype.kind in "bi" else values.dtype
    )
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][non_empty], dtype=sums.dtype
    )
    return sums


def is_first_occurrence(hashes: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first occurrence of each hash."""
    order, lengths = sorted_runs(hashes)
    mask = np.zeros(len(hashes), bool)
    mask[order[lengths_to_offsets(lengths)[:-1]]] = True
    return mask


def is_repeated(hashes: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the hashes that occur more than once."""
    order, lengths = sorted_runs(hashes)
    mask = np.zeros(len(hashes), bool)
    mask[order[np.repeat(lengths > 1, lengths)]] = True
    return mask

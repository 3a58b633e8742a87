"""PartEnum signatures (Arasu, Ganti and Kaushik, "Efficient exact set-similarity joins", 2006).

Similar sets have similar sizes, so they share a size band within which they differ in at most k
features. The feature domain is split into more than k / 2 partitions of three cells each. Some
partition then has at most one difference, so one of its cell pairs has none. The two sets'
projections onto that pair, their signatures, are equal.

With more partitions than required, similar sets share many signatures. Each set then needs only its
rarest ones (prefix filtering), which avoids large buckets from boilerplate and empty projections.
"""

from dataclasses import dataclass

import numpy as np

from reelrank.functions.arrays import lengths_to_offsets, positions_in_runs
from reelrank.llm.hashing import mix, run_lengths

CELLS = 3

# Partitions per difference allowed in a band. Any value above 0.5 keeps the join exact.
PARTS_PER_DIFFERENCE = 0.7


def band_limits(percent: int) -> np.ndarray:
    """Return the maximum set size in each band. A set's matches are at most one band above it."""
    limits = [1]
    while limits[-1] < 1 << 31:
        limits.append((limits[-1] + 1) * 100 // min(percent, 90))
    return np.array(limits)


def max_differences(
    sizes: np.ndarray, unique_counts: np.ndarray | int, percent: int
) -> np.ndarray:
    """Return how many features can differ between a set and a match, excluding its unique ones."""
    return ((100 - percent) * sizes - 100 * unique_counts) // percent


@dataclass(frozen=True)
class Signatures:
    """Signatures for a batch of sets. Set ``i`` is entry ``2i`` in its band and ``2i + 1`` in the next.

    Attributes:
        values: All signatures, stored contiguously by partition.
        appearances: The entry that each signature belongs to.
    """

    values: np.ndarray
    appearances: np.ndarray

    @classmethod
    def of(
        cls, features: np.ndarray, counts: np.ndarray, sizes: np.ndarray, percent: int
    ) -> "Signatures":
        """Compute signatures from the sets' full ``sizes`` and flattened shared ``features``."""
        limits = band_limits(percent)
        bands = (np.searchsorted(limits, sizes)[:, None] + [0, 1]).ravel()
        n_partitions = (
            PARTS_PER_DIFFERENCE * max_differences(limits[bands], 0, percent)
        ).astype(int) + 1
        cell_offsets = CELLS * lengths_to_offsets(n_partitions)
        cells = np.zeros(cell_offsets[-1], np.uint64)
        hashes = (mix(features) >> 33).view(np.int64)
        for band_offset in (0, 1):
            cell_indices = (
                hashes * np.repeat(CELLS * n_partitions[band_offset::2], counts) >> 31
            )
            np.add.at(
                cells,
                np.repeat(cell_offsets[:-1][band_offset::2], counts) + cell_indices,
                features,
            )
        cells = cells.reshape(-1, CELLS)
        projections = (cells.sum(axis=1, keepdims=True) - cells).ravel()
        entry_ids = np.repeat(np.arange(len(bands)), CELLS * n_partitions)
        salts = mix(bands[entry_ids] << 40 | positions_in_runs(CELLS * n_partitions))
        return cls(mix(projections + salts), entry_ids)

    def rarest(
        self, doc_freqs: np.ndarray, buckets: np.ndarray, max_diffs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return set indices, their prefix buckets, and the differences needed to miss rarer buckets.

        Signatures are globally ordered by document frequency and then by bucket. A set's prefix
        grows until mismatching all of it would take more than ``max_diffs`` differences, so the
        first bucket that two similar sets share is in both prefixes.
        """
        order = np.lexsort((buckets, self.appearances << 40 | doc_freqs))
        ranks = np.empty_like(order)
        ranks[order] = np.arange(len(order))
        # One difference changes all but one of a partition's signatures; the last takes a second.
        costs = np.zeros_like(order)
        partition_ranks = ranks.reshape(-1, CELLS)
        costs[partition_ranks.min(axis=1)] = costs[partition_ranks.max(axis=1)] = 1
        lengths = run_lengths(self.appearances)
        prefix_costs = lengths_to_offsets(costs)[:-1]
        prefix_costs = prefix_costs - np.repeat(
            prefix_costs[lengths_to_offsets(lengths)[:-1]], lengths
        )
        run_starts = lengths_to_offsets(run_lengths(self.appearances, buckets[order]))[
            :-1
        ]
        set_ids = self.appearances[run_starts] // 2
        selected = (prefix_costs[run_starts] <= max_diffs[set_ids]) & (
            doc_freqs[order[run_starts]] > 1
        )
        return (
            set_ids[selected],
            buckets[order[run_starts[selected]]],
            prefix_costs[run_starts[selected]],
        )

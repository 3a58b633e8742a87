"""The scaled forward-backward algorithm (Rabiner, 1989), vectorized over a batch of sequences."""

from itertools import pairwise

import numpy as np

from reelrank.functions.arrays import lengths_to_offsets, positions_in_runs
from reelrank.llm.hashing import run_sums


class PackedSequences:
    """Sequences of the given ``lengths``, packed so that each time step is vectorized across them.

    The layout is time-major: all first items, then all second items, longest sequence first.
    ``emissions`` and the results have one row per state and one column per item in packed order.

    Attributes:
        slots: Packed index of each item in the concatenated sequences.
    """

    def __init__(self, lengths: np.ndarray):
        self._lengths = lengths
        length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
        step_offsets = lengths_to_offsets(
            len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        )
        self._steps = list(pairwise(step_offsets.tolist()))
        self.slots = step_offsets[positions_in_runs(lengths)] + np.repeat(
            length_ranks, lengths
        )
        self.openings = slice(np.count_nonzero(lengths))

    def arrange(self, items: np.ndarray) -> np.ndarray:
        """Reorder the items of the concatenated sequences into packed order."""
        packed = np.empty_like(items)
        packed[self.slots] = items
        return packed

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, given in packed order, for each sequence."""
        return run_sums(values[self.slots], self._lengths)

    def forward(
        self, start_probs: np.ndarray, transitions: np.ndarray, emissions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the forward pass and return the filtered state probabilities and scaling factors.

        The product of a sequence's scaling factors is its likelihood.
        """
        alpha = np.empty_like(emissions)
        scales = np.empty_like(emissions[0])
        prior = start_probs[:, None]
        for start, end in self._steps:
            joint = prior[:, : end - start] * emissions[:, start:end]
            joint /= np.add.reduce(joint, out=scales[start:end])
            alpha[:, start:end] = joint
            prior = transitions.T @ joint
        return alpha, scales

    def posteriors(
        self, start_probs: np.ndarray, transitions: np.ndarray, emissions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Return the posterior state marginals, expected transition counts and log-likelihood."""
        marginals, scales = self.forward(start_probs, transitions, emissions)
        transition_sums = np.zeros(transitions.shape)
        weighted_beta = emissions[:, :0]
        for start, end in reversed(self._steps):
            active_alpha = marginals[:, start : start + weighted_beta.shape[1]]
            transition_sums += active_alpha @ weighted_beta.T
            beta = transitions @ weighted_beta
            active_alpha *= beta
            weighted_beta = emissions[:, start:end] / scales[start:end]
            weighted_beta[:, : beta.shape[1]] *= beta
        return (
            marginals,
            transition_sums * transitions,
            float(np.log(scales).sum(dtype=np.float64)),
        )

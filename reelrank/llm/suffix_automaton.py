"""Generalised suffix automaton (Blumer et al., 1987) stored in flat arrays."""

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence

import numpy as np

from reelrank.functions.arrays import lengths_to_offsets

ROOT, NO_STATE = 0, -1


class SuffixAutomaton:
    """Accepts every substring of the input sequences, using at most two states per input symbol.

    Attributes:
        lengths: Length of the longest substring that reaches each state.
        links: Suffix link of each state, pointing to its longest suffix in a different state.
    """

    def __init__(self, sequences: Iterable[Sequence[int]]):
        edges, lengths, links = _build(sequences)
        self.lengths = np.array(lengths, np.int32)
        self.links = np.array(links, np.int32)
        self._bounds = lengths_to_offsets([len(outgoing) for outgoing in edges]).astype(
            np.int32
        )
        sorted_edges = (edge for outgoing in edges for edge in sorted(outgoing.items()))
        self._symbols, self._targets = np.fromiter(sorted_edges, (np.int32, 2)).T.copy()

    def walk(self, symbols: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each symbol."""
        arrays = self._bounds, self._symbols, self._targets, self.links, self.lengths
        offsets, labels, targets, links, lengths = map(memoryview, arrays)
        state, match_length = ROOT, 0
        for symbol in symbols:
            while True:
                end = offsets[state + 1]
                edge = bisect_left(labels, symbol, offsets[state], end)
                if edge < end and labels[edge] == symbol:
                    state = targets[edge]
                    match_length = match_length + 1
                    break
                if state == ROOT:
                    break
                state = links[state]
                match_length = lengths[state]
            yield state, match_length

    def window_states(self, sequence: Sequence[int], width: int) -> set[int]:
        """Return the states of all length-``width`` substrings of an indexed sequence."""
        starts = range(len(sequence) - width + 1)
        return {
            [*self.walk(sequence[start : start + width])][-1][0] for start in starts
        }


def _build(
    sequences: Iterable[Sequence[int]],
) -> tuple[list[dict], list[int], list[int]]:
    edges, lengths, links = [{}], [0], [NO_STATE]

    def add_state(outgoing: dict, length: int, link: int) -> int:
        edges.append(outgoing)
        lengths.append(length)
        links.append(link)
        return len(edges) - 1

    def get_or_clone_target(state: int, symbol: int) -> int:
        """Follow an edge, cloning the target state if it also represents longer substrings."""
        target = edges[state][symbol]
        if lengths[target] == lengths[state] + 1:
            return target
        links[target] = clone = add_state(
            dict(edges[target]), lengths[state] + 1, links[target]
        )
        while state != NO_STATE and edges[state].get(symbol) == target:
            edges[state][symbol] = clone
            state = links[state]
        return clone

    for sequence in sequences:
        last = ROOT
        for symbol in sequence:
            if symbol in edges[last]:
                last = get_or_clone_target(last, symbol)
                continue
            state, last = last, add_state({}, lengths[last] + 1, ROOT)
            while state != NO_STATE and symbol not in edges[state]:
                edges[state][symbol] = last
                state = links[state]
            if state != NO_STATE:
                links[last] = get_or_clone_target(state, symbol)
    return edges, lengths, links

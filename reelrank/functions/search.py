"""Top-k maximum inner product search over the queries and targets within a single task."""

from typing import NamedTuple

import numpy as np

from reelrank.functions.arrays import positions_in_runs, normalize_rows

# Scores computed per batch, sized to fit in the CPU cache.
SCORES_PER_STEP = 1 << 20


class Matches(NamedTuple):
    """Top target columns for each query row; a row's matches are contiguous, best first."""

    rows: np.ndarray
    columns: np.ndarray
    scores: np.ndarray

    def ranks(self) -> np.ndarray:
        return positions_in_runs(np.bincount(self.rows)) + 1

    def take(self, indexer: np.ndarray) -> "Matches":
        return Matches(*(values[indexer] for values in self))


class Exclusions(NamedTuple):
    """Pairs of query row and target column to exclude from the results, sorted by row."""

    rows: np.ndarray = np.empty(0, np.int64)
    columns: np.ndarray = np.empty(0, np.int64)


class ExactSearch:
    """Exact search for each query's top ``k`` targets, breaking ties by lowest target index.

    A float32 matrix product selects the candidates that could be in the top ``k`` given its
    rounding error. Only those are rescored in float64, using a fixed summation order so that
    identical vectors tie regardless of partitioning. If ``decimals`` is set, scores are rounded
    before comparison.
    """

    def __init__(self, targets: np.ndarray, k: int, decimals: int | None = None):
        self.k, self.decimals = k, decimals
        self.size, rank = targets.shape
        self.lanes = max(32, 6 * k)
        self.scale = np.linalg.norm(targets, axis=1).max() or 1.0
        self.exact = np.ascontiguousarray(targets.T)
        padding = ((0, 0), (0, -self.size % self.lanes))
        self.rough = np.pad(self.exact / self.scale, padding).astype(np.float32)
        self.error = 2 * (rank + 2) * float(np.finfo(np.float32).eps)

    def __call__(self, queries: np.ndarray, excluded: Exclusions) -> Matches:
        batch_size = max(1, SCORES_PER_STEP // self.rough.shape[1])
        results = []
        for start in range(0, len(queries), batch_size):
            low, high = np.searchsorted(excluded.rows, [start, start + batch_size])
            batch = queries[start : start + batch_size]
            batch_excluded = Exclusions(
                excluded.rows[low:high] - start, excluded.columns[low:high]
            )
            matches = self._best(batch, *self._contenders(batch, batch_excluded))
            results.append(matches._replace(rows=matches.rows + start))
        return Matches(*map(np.concatenate, zip(*results)))

    def _contenders(
        self, queries: np.ndarray, excluded: Exclusions
    ) -> tuple[np.ndarray, np.ndarray]:
        norms = np.linalg.norm(queries, axis=1)
        scores = normalize_rows(queries).astype(np.float32) @ self.rough
        if not norms.all():
            # All targets tie for a zero vector, so only the lowest indices can be in the top k.
            scores[norms == 0] = -np.arange(scores.shape[1])
        scores[:, self.size :] = -np.inf
        scores[excluded.rows, excluded.columns] = -np.inf

        # The k-th largest per-lane maximum is a cheap lower bound on the k-th highest score.
        lane_maxima = scores.reshape(len(queries), -1, self.lanes).max(axis=1)
        cutoff = np.partition(lane_maxima, -self.k, axis=1)[:, -self.k] - self.error
        if self.decimals is not None:
            cutoff = cutoff - 10.0**-self.decimals / np.where(
                norms > 0, norms * self.scale, 1
            )
        cutoff = np.maximum(cutoff, np.finfo(np.float32).min).astype(np.float32)
        return np.divmod(np.flatnonzero(scores >= cutoff[:, None]), scores.shape[1])

    def _best(
        self, queries: np.ndarray, rows: np.ndarray, columns: np.ndarray
    ) -> Matches:
        scores = np.zeros(len(rows))
        for query_values, target_values in zip(queries.T, self.exact):
            scores += query_values[rows] * target_values[columns]
        sort_scores = scores if self.decimals is None else scores.round(self.decimals)
        ranked = Matches(rows, columns, scores).take(np.lexsort((-sort_scores, rows)))
        return ranked.take(ranked.ranks() <= self.k)


class ShortlistSearch:
    """Approximate top-k search that scores each query against a shortlist of candidates.

    Each unit-length centroid in ``tastes`` has a shortlist of its highest-scoring targets, and a
    query uses the shortlist of its nearest centroid. Shortlists are sized to reach the target
    ``recall`` on ``pilots``, a calibration sample of the queries.

    Calibration uses matches down to rank ``2k``, which allows for ``k`` excluded targets. A query
    with more matches excluded falls back to exact search, so no result list is incomplete.
    """

    def __init__(
        self,
        targets: np.ndarray,
        k: int,
        tastes: np.ndarray,
        pilots: np.ndarray,
        recall: float,
    ):
        self.k = k
        self.tastes = tastes
        self.targets = targets
        self.everything = ExactSearch(targets, k)
        order = np.argsort(-(tastes @ targets.T), axis=1, kind="stable")
        exact = ExactSearch(targets, 2 * k)(pilots, Exclusions())
        ranks = np.argsort(order, axis=1)[
            self._taste_of(pilots)[exact.rows], exact.columns
        ]
        tail_ranks = ranks.reshape(len(pilots), -1)[:, -k:]
        shortlist_size = max(
            2 * k, int(np.quantile(tail_ranks, recall, method="higher")) + 1
        )
        self.shortlists = np.sort(order[:, :shortlist_size], axis=1)

    def __call__(self, queries: np.ndarray, excluded: Exclusions) -> Matches:
        matches = self._from_shortlists(queries)
        stride = len(self.targets)
        matches = matches.take(
            ~np.isin(
                matches.rows * stride + matches.columns,
                excluded.rows * stride + excluded.columns,
            )
        )
        needs_exact = np.bincount(matches.rows, minlength=len(queries)) < self.k
        results = [matches.take(~needs_exact[matches.rows])]
        if needs_exact.any():
            mask = needs_exact[excluded.rows]
            reindexed = (np.cumsum(needs_exact) - 1)[excluded.rows[mask]]
            exact = self.everything(
                queries[needs_exact], Exclusions(reindexed, excluded.columns[mask])
            )
            results.append(exact._replace(rows=np.flatnonzero(needs_exact)[exact.rows]))
        merged = Matches(*map(np.concatenate, zip(*results)))
        merged = merged.take(np.argsort(merged.rows, kind="stable"))
        return merged.take(merged.ranks() <= self.k)

    def _taste_of(self, queries: np.ndarray) -> np.ndarray:
        return (queries @ self.tastes.T).argmax(axis=1)

    def _from_shortlists(self, queries: np.ndarray) -> Matches:
        centroid_ids = self._taste_of(queries)
        results = []
        for centroid_id in np.unique(centroid_ids):
            rows = np.flatnonzero(centroid_ids == centroid_id)
            columns = self.shortlists[centroid_id]
            matches = ExactSearch(self.targets[columns], 2 * self.k)(
                queries[rows], Exclusions()
            )
            results.append(
                Matches(rows[matches.rows], columns[matches.columns], matches.scores)
            )
        return Matches(*map(np.concatenate, zip(*results)))

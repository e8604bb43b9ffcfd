"""MaxScore within one shard (Turtle and Flood, "Query Evaluation: Strategies and Optimizations").

Rows are scanned in id order, one segment at a time, while the top-k threshold rises. In each
segment, terms whose combined upper bounds cannot exceed the threshold are non-essential. Only the
essential terms' postings are traversed. The resulting candidates are then probed against the
non-essential terms, highest bound first, and pruned as soon as they cannot exceed the threshold.
"""

from itertools import pairwise

import numpy as np

from shelfline.llm.texts import is_run_start, owners

# The first segment is fully scored to initialize the threshold; later segments grow geometrically.
_FIRST_SEGMENT_ROWS = 256
_SEGMENT_GROWTH = 8


class _Segment:
    """An inverted index of consecutive rows. Weights may be negative; missing terms count as 0."""

    def __init__(self, offsets: np.ndarray, terms: np.ndarray, weights: np.ndarray):
        self.size = len(offsets) - 1
        terms = terms[offsets[0] : offsets[-1]]
        weights = weights[offsets[0] : offsets[-1]]
        term_order = terms.argsort(kind="stable")
        starts = np.flatnonzero(is_run_start(terms[term_order]))
        rows = owners(offsets)[term_order]
        weights = weights[term_order]
        self._dtype = weights.dtype
        self._terms = terms[term_order[starts]]
        self._highest = np.maximum.reduceat(weights, starts).clip(min=0)
        self._lowest = np.minimum.reduceat(weights, starts).clip(max=0)
        self._rows = rows
        self._weights = weights
        self._starts = [*starts.tolist(), len(rows)]

    def _postings(self, term: int) -> tuple[np.ndarray | None, np.ndarray]:
        """Return a term's row indices and weights. The indices are None if it is in every row."""
        start = self._starts[term]
        end = self._starts[term + 1]
        return (
            None if end - start == self.size else self._rows[start:end]
        ), self._weights[start:end]

    def _traverse(self, terms: list[int], query_weights: list[int]) -> np.ndarray:
        scores = np.zeros(self.size, self._dtype)
        for term, query_weight in zip(terms, query_weights):
            rows, weights = self._postings(term)
            if rows is None:
                scores += query_weight * weights
            else:
                scores[rows] += query_weight * weights
        return scores

    def _probe(self, term: int, candidates: np.ndarray) -> np.ndarray:
        rows, weights = self._postings(term)
        if rows is None:
            return weights[candidates]
        indices = rows.searchsorted(candidates).clip(max=len(rows) - 1)
        return weights[indices] * (rows[indices] == candidates)

    def scores_above(
        self, threshold: int | None, query_terms: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows scoring above ``threshold`` (all rows if it is None) and their scores."""
        _, terms, query_idx = np.intersect1d(
            self._terms, query_terms, True, return_indices=True
        )
        weights = query_weights[query_idx]
        upper_bounds = np.maximum(
            weights * self._highest[terms], weights * self._lowest[terms]
        )
        bound_order = upper_bounds.argsort()
        terms = terms[bound_order].tolist()
        weights = weights[bound_order].tolist()
        if threshold is None:
            return np.arange(self.size), self._traverse(terms, weights)

        # The first i terms can add at most cumulative_bounds[i] to any score.
        cumulative_bounds = np.concatenate([[0], upper_bounds[bound_order].cumsum()])
        pivot = max(int(cumulative_bounds.searchsorted(threshold, side="right")) - 1, 0)
        partial_thresholds = (threshold - cumulative_bounds).tolist()
        scores = self._traverse(terms[pivot:], weights[pivot:])
        candidates = np.flatnonzero(scores > partial_thresholds[pivot])
        scores = scores[candidates]
        for i in reversed(range(pivot)):
            if not len(candidates):
                break
            scores += weights[i] * self._probe(terms[i], candidates)
            is_competitive = scores > partial_thresholds[i]
            candidates = candidates[is_competitive]
            scores = scores[is_competitive]
        return candidates, scores


class ShardIndex:
    """A segmented inverted index over rows sorted by id.

    ``offsets[i:i + 2]`` gives the start and end of row ``i``'s distinct terms and their weights.
    The dtype of ``weights`` must be wide enough to hold every score.
    """

    def __init__(
        self,
        ids: np.ndarray,
        offsets: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
    ):
        boundaries = [0]
        while boundaries[-1] < len(ids):
            boundaries.append(
                min(boundaries[-1] * _SEGMENT_GROWTH + _FIRST_SEGMENT_ROWS, len(ids))
            )
        self._segments = [
            (ids[start:end], _Segment(offsets[start : end + 1], terms, weights))
            for start, end in pairwise(boundaries)
        ]

    def top(
        self, k: int, terms: np.ndarray, weights: np.ndarray, excluded_id: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` rows.

        Ties are broken by lowest id, so later rows must strictly exceed the threshold.
        """
        top_ids = top_scores = np.empty(0, np.int64)
        for ids, segment in self._segments:
            threshold = int(top_scores[-1]) if len(top_scores) == k else None
            rows, scores = segment.scores_above(threshold, terms, weights)
            eligible = slice(None) if excluded_id is None else ids[rows] != excluded_id
            top_ids = np.concatenate([top_ids, ids[rows][eligible]])
            top_scores = np.concatenate([top_scores, scores[eligible]])
            top_indices = np.argsort(-top_scores, kind="stable")[:k]
            top_ids = top_ids[top_indices]
            top_scores = top_scores[top_indices]
        return top_ids, top_scores

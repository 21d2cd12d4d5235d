"""An M-tree (Ciaccia, Patella and Zezula, 1997) for maximum inner product search over integer vectors.

The inner product is not a metric, so each vector is augmented with a coordinate that places it on a sphere of radius R,
and each query with a zero. Their squared distance is then ``|q|^2 + R^2 - 2 dot(q, x)``, so the nearest neighbours have
the highest inner products.
"""

import heapq
from itertools import count
from typing import NamedTuple

import numpy as np

PAGE_SIZE = 128
# Relative slack on pruning bounds, to allow for floating-point error in distances. Scores are exact.
TOLERANCE = 1e-6

NO_SCORE = np.iinfo(np.int64).min + 1


class Page(NamedTuple):
    """A tree node. Leaf entries link to vector ids; internal entries link to the child page their radius covers."""

    is_leaf: bool
    links: np.ndarray
    vectors: np.ndarray
    radii: np.ndarray
    parent_distances: np.ndarray


class Matches(NamedTuple):
    """The top matches for each query by descending score, and the number of inner products computed."""

    query_ids: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    computed: int


class MTree(NamedTuple):
    """An M-tree stored as a list of pages with the root last. ``sphere`` is R^2, the maximum squared vector norm."""

    pages: list[Page]
    sphere: float

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, page_size: int = PAGE_SIZE
    ) -> "MTree":
        """Bulk-load the tree top-down, clustering vectors around sampled pivots until each cluster fits in a page."""
        squared_norms = np.square(vectors, dtype=float).sum(axis=1)
        points = np.column_stack(
            [vectors, np.sqrt(squared_norms.max() - squared_norms)]
        )
        pages, rng = [], np.random.default_rng(0)

        def distances_to(members: np.ndarray, point: np.ndarray) -> np.ndarray:
            return np.linalg.norm(points[members] - point, axis=1)

        def build_subtree(members: np.ndarray, parent: int | None) -> int:
            is_leaf = len(members) <= page_size
            entries, links, radii = members, ids[members], np.zeros(len(members))
            if not is_leaf:
                fanout = min(page_size, -(-2 * len(members) // page_size))
                groups = [
                    members[group] for group in _cluster(points[members], fanout, rng)
                ]
                entries = [
                    group[distances_to(group, points[group].mean(axis=0)).argmin()]
                    for group in groups
                ]
                links = np.array(list(map(build_subtree, groups, entries)))
                radii = np.array(
                    [
                        dists.max()
                        for dists in map(distances_to, groups, points[entries])
                    ]
                )
            parent_dists = (
                np.zeros(len(entries))
                if parent is None
                else distances_to(entries, points[parent])
            )
            pages.append(Page(is_leaf, links, vectors[entries], radii, parent_dists))
            return len(pages) - 1

        build_subtree(np.arange(len(ids)), None)
        return cls(pages, float(squared_norms.max()))

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        min_scores: np.ndarray | int = NO_SCORE,
    ) -> Matches:
        """Return the top ``k`` matches for each query, excluding its own id and breaking ties by smaller id.

        Pages are visited best-first by their distance lower bound. Queries that need the same page are batched into one
        matrix product, starting with those inside its covering radius. Matches below a query's minimum score are
        excluded, which allows pruning from the root onwards.
        """
        top_k = _TopKCandidates(queries, self.sphere, k, min_scores)
        zeros = np.zeros(len(queries))
        tiebreaker = count()
        n_computed = 0
        heap = [
            (
                0.0,
                next(tiebreaker),
                len(self.pages) - 1,
                np.arange(len(queries)),
                zeros,
                zeros,
            )
        ]
        while heap:
            _, _, page_idx, query_idx, bounds, parent_dists = heapq.heappop(heap)
            page = self.pages[page_idx]
            is_active = bounds <= top_k.reach[query_idx]
            query_idx = query_idx[is_active]
            parent_dists = parent_dists[is_active]

            # Prune entries before scoring them, using the triangle inequality on the stored parent distances.
            in_range = (
                np.abs(parent_dists[:, None] - page.parent_distances) - page.radii
                <= top_k.reach[query_idx, None]
            )
            query_idx = query_idx[in_range.any(axis=1)]
            entries = np.flatnonzero(in_range.any(axis=0))
            scores = top_k.scores_of(query_idx, page.vectors[entries])
            links = page.links[entries]
            n_computed += scores.size
            if page.is_leaf:
                top_k.offer(
                    query_idx,
                    links,
                    np.where(query_ids[query_idx, None] == links, NO_SCORE, scores),
                )
                continue

            entry_dists = top_k.distances(query_idx, scores.T)
            for link, radius, distances in zip(
                links, page.radii[entries], entry_dists, strict=True
            ):
                bounds = np.maximum(distances - radius, 0)
                for mask in (
                    bounds == 0,
                    (bounds > 0) & (bounds <= top_k.reach[query_idx]),
                ):
                    if mask.any():
                        visit = link, query_idx[mask], bounds[mask], distances[mask]
                        heapq.heappush(
                            heap, (bounds[mask].min(), next(tiebreaker), *visit)
                        )

        found = (top_k.scores > NO_SCORE) & (
            top_k.scores >= np.reshape(min_scores, (-1, 1))
        )
        return Matches(
            np.repeat(query_ids, found.sum(axis=1)),
            top_k.ids[found],
            top_k.scores[found],
            n_computed,
        )


class _TopKCandidates:
    """The running top k for each query, and ``reach``, the search radius beyond which candidates can be pruned."""

    def __init__(
        self, queries: np.ndarray, sphere: float, k: int, min_scores: np.ndarray | int
    ):
        self._scale = np.square(queries, dtype=float).sum(axis=1) + sphere
        # Matrix products are much faster on doubles than on integers, and exact as long as sums stay below 2**53.
        self._queries = (
            queries.astype(float) if self._scale.max(initial=0) < 2**53 else queries
        )
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.reach = self._reach_of(np.arange(len(queries)), min_scores)

    def scores_of(self, query_idx: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        n_dims = min(self._queries.shape[1], vectors.shape[1])
        return (
            self._queries[query_idx, :n_dims]
            @ vectors[:, :n_dims].T.astype(self._queries.dtype)
        ).astype(np.int64)

    def distances(self, query_idx: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self._scale[query_idx] - 2.0 * scores, 0))

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        kth_score = self.scores[query_idx, -1:]
        kth_id = self.ids[query_idx, -1:]
        improved = ((scores > kth_score) | (scores == kth_score) & (ids < kth_id)).any(
            axis=1
        )
        query_idx = query_idx[improved]
        scores = np.hstack([self.scores[query_idx], scores[improved]])
        ids = np.hstack([self.ids[query_idx], np.tile(ids, (len(query_idx), 1))])
        order = np.lexsort((ids, -scores))[:, : self.ids.shape[1]]
        self.scores[query_idx], self.ids[query_idx] = np.take_along_axis(
            scores, order, 1
        ), np.take_along_axis(ids, order, 1)
        full_idx = query_idx[self.scores[query_idx, -1] > NO_SCORE]
        self.reach[full_idx] = np.minimum(
            self.reach[full_idx], self._reach_of(full_idx, self.scores[full_idx, -1])
        )

    def _reach_of(self, query_idx: np.ndarray, scores: np.ndarray | int) -> np.ndarray:
        return self.distances(query_idx, scores) + TOLERANCE * np.sqrt(
            self._scale[query_idx]
        )


def _cluster(
    points: np.ndarray, fanout: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Group points by the nearest of ``fanout`` sampled pivots, or split them evenly if they all share one pivot."""
    pivots = points[rng.choice(len(points), fanout, replace=False)]
    nearest = (points @ pivots.T).argmax(axis=1)
    groups = [np.flatnonzero(nearest == pivot) for pivot in np.unique(nearest)]
    return groups if len(groups) > 1 else np.array_split(groups[0], fanout)

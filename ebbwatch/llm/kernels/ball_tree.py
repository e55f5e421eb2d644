"""Ball tree for exact maximum inner product search over one shard of integer vectors."""

import heapq
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ebbwatch.llm.kernels import arrays

NO_SCORE = np.iinfo(np.int64).min
NO_ID = np.iinfo(np.int64).max

# Bounds are computed in floating point, so pad them by far more than the rounding error.
_BOUND_MARGIN = 1e-9
_MAX_EXACT_DOUBLE = 2.0**52


def as_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Convert integer lists to matrix rows, zero-padded or truncated to ``width``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(initial=1), width or 1)), np.int64)
    columns = arrays.ranges(np.zeros(len(lengths), np.int64), lengths)
    matrix[arrays.lengths_to_segment_ids(lengths), columns] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :width]


class TopKBuffer:
    """The running top ``k`` (score, id) pairs per query, best first, seeded with a lower bound."""

    def __init__(
        self, initial_scores: np.ndarray, initial_ids: np.ndarray, k: int
    ) -> None:
        self.scores = np.repeat(initial_scores[:, None], k, axis=1)
        self.ids = np.repeat(initial_ids[:, None], k, axis=1)

    def offer(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Merge in a score matrix with one row per query and one column per id."""
        is_candidate = (scores >= self.scores[query_indices, -1:]) & (scores > NO_SCORE)
        rows, columns = np.nonzero(is_candidate)
        updated_queries, candidate_counts = np.unique(
            query_indices[rows], return_counts=True
        )
        k = self.scores.shape[1]
        all_queries = np.concatenate(
            [np.repeat(updated_queries, k), query_indices[rows]]
        )
        all_scores = np.concatenate(
            [self.scores[updated_queries].ravel(), scores[rows, columns]]
        )
        all_ids = np.concatenate([self.ids[updated_queries].ravel(), ids[columns]])
        order = np.lexsort((all_ids, ~all_scores, all_queries))
        top_indices = order[
            arrays.lengths_to_offsets(candidate_counts + k)[:-1, None] + np.arange(k)
        ]
        self.scores[updated_queries], self.ids[updated_queries] = (
            all_scores[top_indices],
            all_ids[top_indices],
        )


@dataclass(frozen=True)
class BallTree:
    """A complete binary tree in which node ``n`` has children ``2n + 1`` and ``2n + 2``.

    Points are ordered so that each node covers a contiguous range, enclosed by a bounding ball.
    """

    ids: np.ndarray
    points: np.ndarray
    ranges: np.ndarray
    centres: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray, leaf_size: int) -> Self:
        """Build the tree by median-splitting each node on the axis between two distant points."""
        levels = ((len(ids) - 1) // max(leaf_size, 2)).bit_length()
        order = np.argsort(ids)
        coordinates = points.astype(np.float64)
        ranges, centres, radii = [(0, len(ids))], [], []
        for node in range(2 ** (levels + 1) - 1):
            start, stop = ranges[node]
            node_points = coordinates[order[start:stop]]
            centres.append(node_points.mean(axis=0))
            node_points -= centres[-1]
            squared_distances = np.einsum("ij,ij->i", node_points, node_points)
            radii.append(np.sqrt(squared_distances.max()))
            if node < 2**levels - 1:
                pivot_a = node_points[squared_distances.argmax()]
                pivot_b = node_points[
                    (squared_distances - 2 * node_points @ pivot_a).argmax()
                ]
                half = (stop - start) // 2
                order[start:stop] = order[start:stop][
                    np.argpartition(node_points @ (pivot_a - pivot_b), half)
                ]
                ranges += [(start, start + half), (start + half, stop)]
        return cls(
            ids[order],
            points[order],
            np.array(ranges),
            np.array(centres),
            np.array(radii),
        )

    def search(
        self, queries: np.ndarray, excluded_ids: np.ndarray | None, top_k: TopKBuffer
    ) -> int:
        """Update ``top_k`` with the tree's points and return the number of scores computed.

        Scores within a ball are bounded above by ``query . centre + |query| * radius``. All queries
        traverse the tree as a batch, visiting nodes in descending order of that bound. A node is
        pruned for a query once the query's k-th score exceeds the bound.
        """
        coordinates = queries.astype(np.float64)
        query_norms = np.linalg.norm(coordinates, axis=1)
        max_point_norms = np.linalg.norm(self.centres, axis=1) + self.radii
        padded_radii = self.radii + _BOUND_MARGIN * max_point_norms
        query_matrix = (
            coordinates
            if query_norms.max() * max_point_norms[0] < _MAX_EXACT_DOUBLE
            else queries
        )
        heap, n_scores = [], 0

        def enqueue(node: int, active: np.ndarray) -> None:
            bounds = (
                coordinates[active] @ self.centres[node]
                + query_norms[active] * padded_radii[node]
            )
            heapq.heappush(heap, (-bounds.max(), node, active, bounds))

        enqueue(0, np.arange(len(queries)))
        while heap:
            _, node, active, bounds = heapq.heappop(heap)
            active = active[bounds >= top_k.scores[active, -1]]
            if not active.size:
                continue
            if 2 * node + 1 < len(self.radii):
                enqueue(2 * node + 1, active)
                enqueue(2 * node + 2, active)
                continue
            leaf = slice(*self.ranges[node])
            scores = (
                query_matrix[active] @ self.points[leaf].T.astype(query_matrix.dtype)
            ).astype(np.int64)
            if excluded_ids is not None:
                scores[excluded_ids[active, None] == self.ids[leaf]] = NO_SCORE
            top_k.offer(active, scores, self.ids[leaf])
            n_scores += scores.size
        return n_scores

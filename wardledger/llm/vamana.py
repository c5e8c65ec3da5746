"""Vamana proximity graph with robust pruning (Subramanya et al., 2019) for one shard of vectors.

Vectors are L2-normalized, so cosine distance is 1 minus the dot product. The graph is an adjacency
array with one row of neighbors per vector, padded with -1. Search and pruning are vectorized over
batches of vectors.
"""

import numpy as np

from wardledger.llm import arrays

# A candidate is pruned if a selected neighbor is closer to it than the node is by this factor.
ALPHA = 1.2
_BATCH_SIZE = 512
_MAX_BEAM_WIDTH = 64
_DENSE_CLUSTER_THRESHOLD = 2


def find_medoid(vectors: np.ndarray) -> int:
    return int(np.argmax(vectors @ vectors.mean(axis=0)))


def build_graph(
    vectors: np.ndarray, degree: int, beam: int, radius: float
) -> np.ndarray:
    """Build the graph in batches of doubling size: search, prune, then add reverse edges.

    A dense cluster of near-duplicates would saturate the beam of any search that reaches it. To
    avoid this, a vector that already has several neighbors within `radius` gets no reverse edges.
    """
    graph = np.full((len(vectors), degree), -1)
    medoid = find_medoid(vectors)
    pending = np.random.default_rng(0).permutation(
        np.delete(np.arange(len(vectors)), medoid)
    )
    while len(pending):
        batch, pending = np.split(
            pending, [min(len(vectors) - len(pending), _BATCH_SIZE)]
        )
        search = GreedySearch(vectors, graph, batch, np.full((len(batch), 1), medoid))
        candidates, distances = search.run(beam)
        graph[batch] = robust_prune(vectors, batch, candidates, degree)
        _add_reverse_edges(
            vectors,
            graph,
            batch[(distances <= radius).sum(axis=1) < _DENSE_CLUSTER_THRESHOLD],
        )
    return graph


def robust_prune(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, degree: int
) -> np.ndarray:
    """Select up to `degree` neighbors per node, nearest first, pruning candidates they occlude."""
    distances = np.where(
        candidates < 0, np.inf, _cosine_distances(vectors, nodes, candidates)
    )
    order = np.argsort(distances, axis=1)
    candidates, distances = (
        np.take_along_axis(a, order, 1) for a in (candidates, distances)
    )
    points = vectors[candidates]
    # Cosine distance is half the squared Euclidean distance here, so ALPHA is squared.
    not_occluded = (
        ALPHA**2 * (1 - points @ points.transpose(0, 2, 1)) > distances[:, None, :]
    )
    keep_mask = candidates >= 0
    for col in range(candidates.shape[1] - 1):
        keep_mask[:, col + 1 :] &= (
            not_occluded[:, col, col + 1 :] | ~keep_mask[:, col, None]
        )
    rank = np.cumsum(keep_mask, axis=1) - 1
    row, col = np.nonzero(keep_mask & (rank < degree))
    neighbors = np.full((len(nodes), degree), -1)
    neighbors[row, rank[row, col]] = candidates[row, col]
    return neighbors


def range_search(vectors: np.ndarray, graph: np.ndarray, radius: float, beam: int):
    """Yield (query, neighbor) index arrays for pairs within `radius`, using greedy search.

    The entry points are the medoid and the query's own neighbors. If most of the beam lies within
    the radius there may be more matches, so the search resumes with double the beam width. Queries
    that saturate the widest beam, or have no incoming edges, fall back to a brute-force scan.
    """
    entry_points = np.hstack([np.full((len(vectors), 1), find_medoid(vectors)), graph])
    entry_points[:, 1:][graph == entry_points[:, :1]] = -1
    for batch in np.split(
        np.arange(len(vectors)), range(_BATCH_SIZE, len(vectors), _BATCH_SIZE)
    ):
        search = GreedySearch(vectors, graph, batch, entry_points[batch])
        width = beam
        while len(search.queries) and width <= max(beam, _MAX_BEAM_WIDTH):
            candidates, distances = search.run(width)
            row, col = np.nonzero(distances <= radius)
            yield search.queries[row], candidates[row, col]
            search.narrow((distances <= radius).mean(axis=1) > 0.5)
            width *= 2
        fallback_queries = np.union1d(search.queries, np.setdiff1d(batch, graph))
        row, neighbors = np.nonzero(1 - vectors[fallback_queries] @ vectors.T <= radius)
        yield fallback_queries[row], neighbors


class GreedySearch:
    """Batched beam search for the vectors indexed by `queries`, resumable with a wider beam."""

    def __init__(
        self,
        vectors: np.ndarray,
        graph: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
    ):
        self._vectors = vectors
        self._graph = graph
        self.queries = queries
        self._beam = entry_points

    def narrow(self, active_mask: np.ndarray) -> None:
        self.queries, self._beam = self.queries[active_mask], self._beam[active_mask]

    def run(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Expand each beam's nearest unexpanded node until none remain; return beams and distances."""
        rows = np.arange(len(self.queries))
        # The extra last column is a sentinel for the -1 padding.
        visited = np.zeros((len(rows), len(self._vectors) + 1), bool)
        visited[:, -1] = True
        beam = np.full((len(rows), width), -1)
        distances, frontier_distances = np.full(
            (2, len(rows), width), np.inf, np.float32
        )
        candidates = self._beam
        while len(rows):
            new_distances = _cosine_distances(
                self._vectors, self.queries[rows], candidates
            )
            new_distances[visited[rows[:, None], candidates]] = np.inf
            visited[rows[:, None], candidates] = True
            top_idx = np.argpartition(
                np.hstack([distances[rows], new_distances]), width - 1
            )[:, :width]
            top_idx += np.arange(len(rows))[:, None] * (width + candidates.shape[1])
            for state, new in (
                (beam, candidates),
                (distances, new_distances),
                (frontier_distances, new_distances),
            ):
                state[rows] = np.hstack([state[rows], new]).take(top_idx)
            nearest = frontier_distances[rows].argmin(axis=1)
            is_active = np.isfinite(frontier_distances[rows, nearest])
            rows = rows[is_active]
            nearest = nearest[is_active]
            frontier_distances[rows, nearest] = np.inf
            candidates = self._graph[beam[rows, nearest]]
        self._beam = np.where(np.isfinite(distances), beam, -1)
        return self._beam, distances


def _cosine_distances(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    return 1 - (vectors.take(candidates, axis=0) @ vectors[nodes][:, :, None])[:, :, 0]


def _add_reverse_edges(
    vectors: np.ndarray, graph: np.ndarray, batch: np.ndarray
) -> None:
    """Add the reverse of each new edge, nearest first, and prune adjacency lists that overflow."""
    degree = graph.shape[1]
    row, col = np.nonzero(graph[batch] >= 0)
    targets = graph[batch][row, col]
    order = np.lexsort(
        (_cosine_distances(vectors, batch, graph[batch])[row, col], targets)
    )
    offsets = arrays.run_offsets(targets[order])
    targets = targets[order][offsets[:-1]]
    rank = arrays.concat_ranges(0, np.diff(offsets))
    sources = np.full((len(targets), degree), -1)
    within_degree = rank < degree
    sources[
        arrays.offsets_to_segment_ids(offsets)[within_degree], rank[within_degree]
    ] = batch[row[order]][within_degree]
    candidates = -np.sort(-np.hstack([graph[targets], sources]), axis=1)
    graph[targets] = candidates[:, :degree]
    overflow_rows = np.flatnonzero(candidates[:, degree] >= 0)
    for rows in np.split(
        overflow_rows, range(_BATCH_SIZE, len(overflow_rows), _BATCH_SIZE)
    ):
        graph[targets[rows]] = robust_prune(
            vectors, targets[rows], candidates[rows], degree
        )

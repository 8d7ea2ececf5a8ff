"""A directed graph over vectors whose edges lead a greedy search to the nearest ones.

Vectors are inserted in batches. For each one, a greedy search over the graph
so far proposes neighbours, and pruning keeps a few that differ in direction: a
candidate goes if a kept neighbour is nearer to it, by a factor, than the vector
itself. Edges are then added the other way round too and pruned alike.

All steps work on many vectors at once. Distances are squared and Euclidean.
"""

from __future__ import annotations

import numpy as np

NONE = -1
# Numbers that one step of pruning may hold.
_ROOM = 1 << 23


def _distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    gap = left - right
    return np.einsum("ij,ij->i", gap, gap)


def _distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct numbers; for arrays of this size faster than np.unique()."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def _into_rows(rows: np.ndarray, n: int, *columns: tuple[np.ndarray, float]) -> list[np.ndarray]:
    """Spread flat columns, sorted by row, over n rows of equal length, filled up with a given value."""
    counts = np.bincount(rows, minlength=n)
    place = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
    out = []
    for values, fill in columns:
        table = np.full((n, int(counts.max(initial=0))), fill, values.dtype)
        table[rows, place] = values
        out.append(table)
    return out


def beam_search(vectors: np.ndarray, edges: np.ndarray, start: int, queries: np.ndarray, width: int, expand: int = 4) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The `width` nearest nodes that a greedy search finds for each query, nearest first.

    Each step follows the edges of the `expand` nearest nodes not yet followed,
    until all nodes in the beam are. Returns the beams' nodes and distances, and
    the (query, node) pairs, as query * nodes + node, of all nodes followed.
    """
    n, q = len(vectors), len(queries)
    seen = np.zeros(q * n, bool)
    seen[np.arange(q) * n + start] = True
    nodes = np.full((q, width), NONE, np.int64)
    gaps = np.full((q, width), np.inf, np.float32)
    nodes[:, 0], gaps[:, 0] = start, _distances(queries, vectors[start])
    followed = nodes == NONE
    trail = []
    active = np.arange(q)
    while len(active):
        waiting = ~followed[active]
        chosen = waiting & (np.cumsum(waiting, 1) <= expand)
        rows, columns = np.nonzero(chosen)
        followed[active[rows], columns] = True
        at = nodes[active[rows], columns]
        trail.append(active[rows] * n + at)
        reached = edges[at]
        pairs = (active[rows] * n)[:, None] + reached
        pairs = pairs[reached != NONE]
        pairs = _distinct(pairs[~seen[pairs]])
        seen[pairs] = True
        row, node = np.divmod(pairs, n)
        place = np.searchsorted(active, row)
        more_gaps, more_nodes = _into_rows(place, len(active), (_distances(queries[row], vectors[node]), np.inf), (node, NONE))
        all_gaps = np.concatenate([gaps[active], more_gaps], 1)
        best = np.argsort(all_gaps, 1, kind="stable")[:, :width]
        gaps[active] = np.take_along_axis(all_gaps, best, 1)
        nodes[active] = np.take_along_axis(np.concatenate([nodes[active], more_nodes], 1), best, 1)
        old = np.concatenate([followed[active], more_nodes == NONE], 1)
        followed[active] = np.take_along_axis(old, best, 1)
        active = active[~followed[active].all(1)]
    return nodes, gaps, np.concatenate(trail)


def _prune(vectors: np.ndarray, candidates: np.ndarray, gaps: np.ndarray, degree: int, slack: float) -> np.ndarray:
    """Up to `degree` neighbours from each row of candidates, given with their distances; NONE fills up.

    The nearest candidate stays, and all that are `slack` times nearer to it
    than to the row's own vector go; then the nearest of the rest stays, and so on.
    """
    order = np.argsort(gaps, 1, kind="stable")
    candidates, gaps = np.take_along_axis(candidates, order, 1), np.take_along_axis(gaps, order, 1)
    kept = np.full((len(candidates), degree), NONE, np.int64)
    size = np.zeros(len(candidates), np.int64)
    open_ = candidates != NONE
    own = vectors[candidates]
    squares = np.einsum("ijk,ijk->ij", own, own)
    between = squares[:, :, None] + squares[:, None, :] - 2 * (own @ own.transpose(0, 2, 1))
    for j in range(candidates.shape[1]):
        rows = np.flatnonzero(open_[:, j] & (size < degree))
        if len(rows):
            kept[rows, size[rows]] = candidates[rows, j]
            size[rows] += 1
            open_[rows, j + 1 :] &= slack * slack * between[rows, j, j + 1 :] > gaps[rows, j + 1 :]
    return kept


def _link(vectors: np.ndarray, edges: np.ndarray, sources: np.ndarray, targets: np.ndarray, slack: float) -> None:
    """Add edges sources -> targets; nodes that then have too many are pruned. Pairs may repeat."""
    n, degree = edges.shape
    touched = _distinct(sources)
    old = edges[touched]
    pairs = np.concatenate([sources * n + targets, (touched[:, None] * n + old)[old != NONE]])
    source, target = np.divmod(_distinct(pairs), n)
    source, target = source[source != target], target[source != target]
    touched, row, counts = np.unique(source, return_inverse=True, return_counts=True)
    # Nodes with like numbers of candidates are pruned together, as many as there is room for.
    by_count = np.argsort(counts, kind="stable")
    new_row = np.empty(len(touched), np.int64)
    new_row[by_count] = np.arange(len(touched))
    order = np.argsort(new_row[row], kind="stable")
    touched, counts, row, source, target = touched[by_count], counts[by_count], new_row[row][order], source[order], target[order]
    ends = np.cumsum(counts)
    first = 0
    while first < len(touched):
        cost = np.maximum(counts[first:], vectors.shape[1]) * counts[first:] * np.arange(1, len(touched) - first + 1)
        last = first + max(1, int(np.searchsorted(cost, _ROOM, "right")))
        a, b = ends[first] - counts[first], ends[last - 1]
        gaps = _distances(vectors[source[a:b]], vectors[target[a:b]])
        near, candidates = _into_rows(row[a:b] - first, last - first, (gaps, np.inf), (target[a:b], NONE))
        if candidates.shape[1] <= degree:
            edges[touched[first:last], : candidates.shape[1]] = candidates
        else:
            edges[touched[first:last]] = _prune(vectors, candidates, near, degree, slack)
        first = last


def build_graph(vectors: np.ndarray, degree: int = 32, width: int = 64, slack: float = 1.2, batch: int = 512) -> tuple[np.ndarray, int]:
    """Neighbours of every vector, NONE filling up the rows, and the node where searches start.

    The result depends on the vectors and their order alone.
    """
    n = len(vectors)
    edges = np.full((n, degree), NONE, np.int64)
    start = int(np.argmin(_distances(vectors, vectors.mean(0, dtype=np.float64).astype(vectors.dtype)))) if n else 0
    order = np.random.default_rng(11).permutation(n)
    order = order[order != start]
    done = 0
    while done < len(order):
        # Vectors of one batch do not find each other, so the first batches are small.
        new = order[done : done + min(batch, max(1, done))]
        done += len(new)
        _, _, followed = beam_search(vectors, edges, start, vectors[new], width)
        row, node = np.divmod(np.sort(followed), n)
        gaps, candidates = _into_rows(row, len(new), (_distances(vectors[new[row]], vectors[node]), np.inf), (node, NONE))
        kept = _prune(vectors, candidates, gaps, degree, slack)
        edges[new] = kept
        rows, columns = np.nonzero(kept != NONE)
        _link(vectors, edges, kept[rows, columns], new[rows], slack)
    return edges, start

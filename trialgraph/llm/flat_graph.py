"""A neighbour graph over one bounded set of unit vectors, and range search on it.

The graph is flat: each vector has one list of neighbours, pruned so that
none is much nearer to an already chosen neighbour than to the vector itself.
A search walks from entry vectors (medoids) towards the query, always from the
most similar vectors seen so far; once it meets vectors within the radius it
goes on through all of these, however many there are.
"""

from __future__ import annotations

import numpy as np

#: Neighbours kept for each vector, and candidates they are chosen from.
DEGREE = 24
CANDIDATES = 40
#: Candidates drawn at random besides the nearest, for long steps.
FAR = 8
#: A candidate gives way to a chosen neighbour that is this many times nearer to it.
SLACK = 1.2
#: Vectors that a step of a search looks on from.
STRIDE = 4
#: Rows handled at once.
CHUNK = 512


def pruned_neighbours(units: np.ndarray) -> np.ndarray:
    """The neighbour list of every vector, padded with its own number (``n`` x ``DEGREE``)."""
    n = len(units)
    near, far = min(CANDIDATES, n - 1), FAR if n > CANDIDATES + FAR else 0
    out = np.tile(np.arange(n, dtype=np.int32)[:, None], (1, DEGREE))
    if near < 1:
        return out
    draw = np.random.default_rng(n)
    for i in range(0, n, CHUNK):
        own = np.arange(i, min(n, i + CHUNK))
        score = units[own] @ units.T
        score[np.arange(own.size), own] = -np.inf
        cand = np.argpartition(-score, near - 1, axis=1)[:, :near]
        if far:
            cand = np.hstack([cand, draw.integers(0, n, (own.size, far))])
        like = np.take_along_axis(score, cand, 1)
        order = np.argsort(-like, axis=1, kind="stable")
        cand, like = np.take_along_axis(cand, order, 1), np.take_along_axis(like, order, 1)
        vectors = units[cand]
        among = vectors @ vectors.transpose(0, 2, 1)
        alive, count = np.isfinite(like), np.zeros(own.size, np.int64)
        for k in range(cand.shape[1]):
            chosen = np.flatnonzero(alive[:, k] & (count < DEGREE))
            out[own[chosen], count[chosen]] = cand[chosen, k]
            count[chosen] += 1
            # Squared distances of unit vectors are 2 - 2 cos.
            alive[chosen] &= SLACK ** 2 * (1 - among[chosen, k]) > 1 - like[chosen]
    return out


def medoids(units: np.ndarray) -> np.ndarray:
    """Entry points: for a spread of directions, the vector most like the mean around it."""
    n = len(units)
    some = units[np.linspace(0, n - 1, min(n, 4 * int(np.sqrt(n)) + 1)).astype(np.int64)]
    side = np.argmax(units @ some.T, axis=1)
    total = np.zeros_like(some)
    np.add.at(total, side, units)
    return np.unique(np.argmax(units @ total.T, axis=0))


def range_search(units: np.ndarray, neighbours: np.ndarray, entries: np.ndarray,
                 queries: np.ndarray, least: float, breadth: int
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, vector) with a similarity of at least ``least`` that the walk meets."""
    n, width = len(units), neighbours.shape[1]
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for i in range(0, len(queries), CHUNK):
        q = queries[i:i + CHUNK]
        rows = np.arange(len(q))
        seen = np.zeros((len(q), n), bool)
        first = q @ units[entries].T
        seen[:, entries] = True
        r, c = np.nonzero(first >= least)
        near = [(r, entries[c])]
        if len(entries) < breadth:
            first = np.hstack([first, np.full((len(q), breadth - len(entries)), -np.inf, first.dtype)])
        top = np.argpartition(-first, breadth - 1, axis=1)[:, :breadth]
        beam = np.append(entries, np.zeros(breadth, np.int64))[top]
        score = np.take_along_axis(first, top, 1)
        waits = np.isfinite(score)
        while waits.any():
            best = np.argsort(np.where(waits, -score, np.inf), axis=1)[:, :STRIDE]
            live = np.take_along_axis(waits, best, 1)
            np.put_along_axis(waits, best, False, 1)
            step = neighbours[np.take_along_axis(beam, best, 1)]
            step[~live] = -1
            step = np.sort(step.reshape(len(q), -1), axis=1)
            new = (step >= 0) & ~seen[rows[:, None], step]
            new[:, 1:] &= step[:, 1:] != step[:, :-1]
            r, c = np.nonzero(new)
            v = step[r, c]
            seen[r, v] = True
            like = np.full(step.shape, -np.inf, score.dtype)
            like[r, c] = np.einsum("ij,ij->i", q[r], units[v])
            close = like[r, c] >= least
            near.append((r[close], v[close]))
            both, ids = np.hstack([score, like]), np.hstack([beam, step])
            top = np.argpartition(-both, breadth - 1, axis=1)[:, :breadth]
            score, beam = np.take_along_axis(both, top, 1), np.take_along_axis(ids, top, 1)
            waits = np.take_along_axis(np.hstack([waits, new]), top, 1) & np.isfinite(score)
        # Range expansion: on from every vector within the radius, until no new one is met.
        r, v = (np.concatenate(x) for x in zip(*near))
        while r.size:
            found.append((r + i, v))
            r2 = np.repeat(r, width)
            v2 = neighbours[v].ravel()
            fresh = ~seen[r2, v2]
            code = np.unique(r2[fresh] * n + v2[fresh])
            r2, v2 = code // n, code % n
            seen[r2, v2] = True
            close = np.einsum("ij,ij->i", q[r2], units[v2]) >= least
            r, v = r2[close], v2[close]
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*found))

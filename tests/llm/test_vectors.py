"""Groups and codes of embeddings against plain comparisons of all vectors."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from trialgraph.llm import flat_graph, near_vectors, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, node long"


def _rows(count: int, copies: int, seed: int = 1) -> list[tuple]:
    """Made-up vectors in random directions, and groups of near copies of some."""
    draw = np.random.default_rng(seed)
    base = draw.normal(size=(count, 16))
    near = np.repeat(base[:12], copies, axis=0)
    near = near + 0.25 * draw.normal(size=near.shape)
    return [(i, [float(np.float32(x)) for x in v], i % 3, 7)
            for i, v in enumerate(np.vstack([base, near]))]


def _plain(rows, least=0.9):
    """Links and smallest reachable ids by comparing everything."""
    ok = [i for i, r in enumerate(rows) if r[1] and len(r[1]) == 16
          and all(x is not None and np.isfinite(x) for x in r[1]) and any(r[1])]
    v = np.array([rows[i][1] for i in ok])
    cos = v @ v.T / np.linalg.norm(v, axis=1)[:, None] / np.linalg.norm(v, axis=1)[None, :]
    near = cos >= least
    ids = np.array([rows[i][0] for i in ok])
    group = ids.copy()
    while True:
        new = np.where(near, group[None, :], 1 << 60).min(axis=1)
        if (new == group).all():
            break
        group = new
    out = {r[0]: (0, r[0]) for r in rows}
    out.update({int(i): (int(n) - 1, int(g)) for i, n, g in zip(ids, near.sum(axis=1), group)})
    return out


def test_groups_are_those_of_all_pairs(spark):
    rows = _rows(500, 20)
    rows += [(1000, None, 1, 7), (1001, [0.0] * 16, 1, 7), (1002, [float("nan")] * 16, 1, 7),
             (1003, [1.0, None] * 8, 1, 7), (1004, [1.0], 1, 7), (1005, [], 1, 7),
             (1006, rows[3][1], 1, 7), (1007, rows[3][1], None, 7), (1008, [-0.0] * 15 + [2.0], 1, 7),
             (1009, [0.0] * 15 + [1.0], 1, 7)]
    got = near_vectors.near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    want = _plain(rows)
    assert len(got) == len(rows)
    assert sum(r.n_links for r in got) >= 0.97 * sum(n for n, _ in want.values())
    assert {r.vec_id: r.component_id for r in got} == {i: g for i, (_, g) in want.items()}
    assert all(r.n_links <= want[r.vec_id][0] and r.kept == (r.vec_id == r.component_id) for r in got)


def test_many_shards_and_parts_find_the_same(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "SHARD", 100)
    monkeypatch.setattr(near_vectors, "PART", 60)
    rows = _rows(300, 30, seed=5)
    got = near_vectors.near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    want = _plain(rows)
    assert {r.vec_id: r.component_id for r in got} == {i: g for i, (_, g) in want.items()}
    assert sum(r.n_links for r in got) >= 0.95 * sum(n for n, _ in want.values())


def test_empty_and_hopeless_tables(spark):
    assert near_vectors.near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    alone = spark.createDataFrame([(1, None, 1, 1), (None, [0.0], 1, 1)], SCHEMA)
    assert [(r.n_links, r.kept) for r in near_vectors.near_vectors(alone).collect()] == [(0, True)] * 2


@pytest.mark.parametrize("n", [1, 2, 30, 700])
def test_graph_search_meets_close_vectors(n):
    v = np.random.default_rng(n).normal(size=(n, 8)).astype(np.float32)
    v /= np.linalg.norm(v, axis=1)[:, None]
    near = flat_graph.pruned_neighbours(v)
    r, c = flat_graph.range_search(v, near, flat_graph.medoids(v), v, 0.8, 24)
    true = {(int(a), int(b)) for a, b in zip(*np.nonzero(v @ v.T >= 0.8))}
    found = set(zip(r.tolist(), c.tolist()))
    assert found <= true and len(found) == len(r)
    assert len(found) >= 0.97 * len(true)


def _plain_codes(rows, parts, entries, rounds=2):
    """Codes by comparing every part with every pattern, in Python integers."""
    kept = [(r[0], [int(np.floor(256 * float(x))) for x in r[1]], r[2]) for r in rows
            if r[1] and all(x is not None and np.isfinite(x) for x in r[1])]
    width = len(kept[0][1]) // parts
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for _, v, _ in kept]
    order = sorted(range(len(kept)), key=lambda i: (kept[i][0], kept[i][1]))[:entries]
    books = [[cut[i][p] for i in order] for p in range(parts)]

    def best(p, x):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(books[p]))

    for _ in range(rounds):
        groups = defaultdict(list)
        for c in cut:
            for p, x in enumerate(c):
                groups[p, best(p, x)[1]].append(x)
        for (p, k), xs in groups.items():
            books[p][k] = [sum(col) // len(xs) for col in zip(*xs)]
    found = [[best(p, x) for p, x in enumerate(c)] for c in cut]
    by_label = defaultdict(int)
    for (_, _, label), f in zip(kept, found):
        by_label[label] += sum(d for d, _ in f)
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return sorted((i, "".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f), by_label[label], digest)
                  for (i, _, label), f in zip(kept, found))


@pytest.mark.parametrize("parts,entries", [(4, 16), (16, 64), (2, 5)])
def test_codes_equal_plain_comparison(spark, parts, entries):
    rows = _rows(300, 15)
    rows += [(2000, None, 1, 7), (2001, [float("inf")] * 16, 1, 7), (2002, [None] * 16, 1, 7),
             (0, rows[5][1], None, 7), (2003, [0.0] * 16, None, 7), (2003, [0.0] * 16, None, 7),
             (2004, [-3.001] * 16, 2, 7)]
    frame = spark.createDataFrame(rows, SCHEMA)
    got = vector_codes.vector_codes(frame, parts=parts, entries=entries).collect()
    assert sorted(tuple(r) for r in got) == _plain_codes(rows, parts, entries)


def test_codes_of_odd_tables(spark):
    assert vector_codes.vector_codes(spark.createDataFrame([], SCHEMA)).count() == 0
    same = spark.createDataFrame([(i, [1.0] * 16, None, 1) for i in range(600)], SCHEMA)
    assert {(r.code, r.error) for r in vector_codes.vector_codes(same).collect()} == {("00" * 16, 0)}
    with pytest.raises(ValueError):
        vector_codes.vector_codes(spark.createDataFrame([(1, [1.0] * 15, 1, 1)], SCHEMA))


def test_curve_visits_every_cell_in_steps_of_one():
    for n, bits in ((2, 3), (3, 2), (4, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * n, indexing="ij"), -1).reshape(-1, n)
        at = vector_codes.curve_index(cells, bits)
        assert sorted(at.tolist()) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(at)], axis=0)).sum(axis=1) == 1).all()

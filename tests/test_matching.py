"""Matches between two tables equal a full comparison, and follow the topic of the text."""

import numpy as np

from trialgraph.operators import similarity


def test_nearest_stored_equals_full_comparison(spark):
    # Made-up vectors with ties, a zero vector and a null one.
    rng = np.random.default_rng(5)
    stored = {f"s{i:02}": rng.integers(-2, 3, 3).astype(float) for i in range(40)}
    new = {f"n{i}": rng.integers(-2, 3, 3).astype(float) for i in range(12)} | {"zero": np.zeros(3)}
    frames = [spark.createDataFrame([(k, v.tolist()) for k, v in rows.items()] + [("null", None)],
                                    f"{name} string, vector array<double>")
              for rows, name in ((new, "new_id"), (stored, "key"))]
    found = similarity.nearest_stored(*frames, 4, "new_id", "key", block_size=7).collect()

    def cosine(a, b):
        size = np.linalg.norm(a) * np.linalg.norm(b)
        return round(float(a @ b / size), 9) if size else 0.0

    expected = {(n, rank + 1): key for n, v in new.items() for rank, (_, key) in enumerate(
        sorted((-cosine(v, w), key) for key, w in stored.items())[:4])}
    assert {(r["new_id"], r["rank"]): r["key"] for r in found} == expected

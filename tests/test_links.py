"""Similarity links found where they are used give what a stored table of links gives."""

import numpy as np
import pytest

from trialgraph.operators import  similarity


def _alike(a, b, key=("id",)):
    a, b = (df.orderBy(*key).collect() for df in (a, b))
    assert [[r[k] for k in key] for r in a] == [[r[k] for k in key] for r in b]
    assert np.allclose([r[-1] for r in a], [r[-1] for r in b])


def test_nearest_rows_over_several_tiles(spark):
    x = np.random.default_rng(5).normal(size=(2500, 3))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, x array<double>")
    x /= np.linalg.norm(x, axis=1)[:, None]
    score = np.abs(x @ x.T) - 2 * np.eye(len(x))
    want = np.argsort(-score, axis=1)[:, :3]
    got = similarity.top_k_similar(df, 3, 0.3, "id", "x", block_size=5000).orderBy("vec_id", "rank").collect()
    assert np.array_equal(np.reshape([r["other_id"] for r in got], (-1, 3)), want)
    assert similarity.Links(df, 0.3, "id", "x").blocks == 2


def test_opposite_rows_over_several_tiles(spark):
    x = np.random.default_rng(6).normal(size=(2500, 3))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, x array<double>")
    x /= np.linalg.norm(x, axis=1)[:, None]
    want = np.argwhere(np.triu(x @ x.T < -0.999, 1))
    links = similarity.Links(df, -0.999, "id", "x", "below")
    got = links.pairs().orderBy("src", "dst").select("src", "dst").collect()
    assert np.array_equal(np.array(got), want)

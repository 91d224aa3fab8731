"""Tables that jobs store besides their result, and results that must not depend on layout."""

import glob
import os

import numpy as np

from trialgraph.operators import rollup, similarity
from trialgraph.session import scratch_dir


def _stored(spark, label):
    folder = scratch_dir(spark).removeprefix("file:")
    return spark.read.parquet(max(glob.glob(f"{folder}/{label}-*"), key=os.path.getmtime))


def test_similarity_does_not_depend_on_blocks(spark):
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(size=4).tolist()) for i in range(12)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    want = sorted((r["src"], r["dst"]) for r in similarity.similarity_edges(df, 0.3).collect())
    # With one vector to a block, some blocks are empty.
    for size in (1, 2, 5):
        got = similarity.similarity_edges(df, 0.3, block_size=size).collect()
        assert sorted((r["src"], r["dst"]) for r in got) == want


def test_restricting_keeps_column_order(spark):
    child = spark.createDataFrame([(1, "a"), (2, "b")], "id long, k string")
    got = rollup.restrict_to_keys(child, child.select("k").limit(1), "k")
    assert got.columns == ["id", "k"]

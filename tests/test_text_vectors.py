"""Standardized text vectors: one for every row, each dimension scaled."""

import numpy as np

from trialgraph.functions import vectors


def test_standardize_population_std(spark):
    df = spark.createDataFrame([(1, [1.0, 5.0]), (2, [3.0, 5.0])], "id int, v array<double>")
    got = {r["id"]: r["v"] for r in vectors.standardize(df, "v").collect()}
    assert np.allclose(got[1], [-1.0, 0.0]) and np.allclose(got[2], [1.0, 0.0])

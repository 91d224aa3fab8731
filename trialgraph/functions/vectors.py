"""Vector arithmetic on ``array<double>`` columns with built-in expressions."""

from __future__ import annotations

import math

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_doubles(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("array<double>")


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)


def norm(a: Column) -> Column:
    return F.sqrt(F.aggregate(a, F.lit(0.0), lambda s, x: s + x * x))


def unit(a: Column) -> Column:
    """``a / |a|``; a zero vector stays zero, so it scores 0 against anything."""
    n = norm(a)
    return F.when(n > 0, F.transform(a, lambda x: x / n)).otherwise(
        F.transform(a, lambda x: x * 0.0))


def cosine(a: Column, b: Column) -> Column:
    """dot(a, b) / (|a| |b|), 0 when either vector is all zeros."""
    den = norm(a) * norm(b)
    return F.when(den > 0, dot(a, b) / den).otherwise(F.lit(0.0))


def scale(a: Column, w: Column) -> Column:
    return F.transform(a, lambda x: x * w)


def vector_sum(c: Column | str) -> Column:
    """Aggregate: element-wise sum of ``array<double>`` values (partial, JVM-side)."""
    col = F.col(c) if isinstance(c, str) else c
    return vector_to_array(Summarizer.sum(array_to_vector(col)))


def vector_mean(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return vector_to_array(Summarizer.mean(array_to_vector(col)))


def column_moments(df: DataFrame, c: str) -> tuple[list[float], list[float], int]:
    """Per-dimension mean and population standard deviation over non-null vectors.

    One JVM-side aggregate; only two vectors of the dimension's length reach the driver.
    """
    row = (df.filter(F.col(c).isNotNull())
           .agg(Summarizer.metrics("mean", "variance", "count")
                .summary(array_to_vector(as_doubles(c))).alias("s"))
           .select("s.mean", "s.variance", "s.count").first())
    if row is None or row["count"] == 0 or row["mean"] is None:
        return [], [], 0
    n = int(row["count"])
    mean = [float(x) for x in row["mean"].toArray()]
    var = [float(x) for x in row["variance"].toArray()]
    std = [math.sqrt(max(v, 0.0) * (n - 1) / n) if n > 1 else 0.0 for v in var]
    return mean, std, n


def standardize(df: DataFrame, c: str, out: str | None = None,
                eps: float = 1e-12) -> DataFrame:
    """(x - mean) / std per dimension with the population std; constant dims give 0."""
    mean, std, _ = column_moments(df, c)
    out = out or c
    if not mean:
        return df.withColumn(out, as_doubles(c))
    m = F.array(*[F.lit(x) for x in mean])
    s = F.array(*[F.lit(x if x > eps * max(1.0, abs(mu)) else 0.0)
                  for x, mu in zip(std, mean)])
    z = F.zip_with(F.zip_with(as_doubles(c), m, lambda x, mu: x - mu), s,
                   lambda d, sd: F.when(sd > 0, d / sd).otherwise(F.lit(0.0)))
    return df.withColumn(out, z)

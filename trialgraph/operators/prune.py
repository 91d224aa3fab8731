"""Prune sparse columns and rows, and make missing values uniform.

A cell is missing iff it is null or a floating-point NaN; " " and "" are
present.  Thresholds are ``floor(f * n)`` in exact decimal arithmetic.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .ordering import floor_fraction
from .rollup import is_float_type, present


def present_counts(df: DataFrame) -> tuple[int, dict[str, int]]:
    """Row count and present-cell count per column, in one job."""
    fields = df.schema.fields
    row = df.agg(F.count(F.lit(1)).alias("__rows"), *[
        F.count_if(present(f.name, f.dataType)).alias(f"__p{i}")
        for i, f in enumerate(fields)]).first()
    return int(row["__rows"]), {f.name: int(row[f"__p{i}"]) for i, f in enumerate(fields)}


def sparse_column_report(spark: SparkSession, df: DataFrame,
                         min_present_fraction: float) -> tuple[DataFrame, list[str]]:
    """(report, kept): per column its present count and whether it is kept."""
    rows, counts = present_counts(df)
    need = floor_fraction(min_present_fraction, rows)
    kept = [c for c in df.columns if counts[c] >= need]
    report = spark.createDataFrame(
        [(c, counts[c], counts[c] >= need) for c in df.columns],
        "column string, present bigint, kept boolean")
    return report, kept


def drop_sparse_columns(df: DataFrame, min_present_fraction: float,
                        keep: tuple[str, ...] = ()) -> DataFrame:
    """Keep a column iff its present cells >= floor(f * rows)."""
    rows, counts = present_counts(df)
    need = floor_fraction(min_present_fraction, rows)
    return df.select(*[c for c in df.columns if c in keep or counts[c] >= need])


def present_cells(df: DataFrame, columns: list[str] | None = None) -> Column:
    fields = {f.name: f.dataType for f in df.schema.fields}
    cols = columns if columns is not None else df.columns
    if not cols:
        return F.lit(0)
    return reduce(lambda a, b: a + b,
                  [present(c, fields[c]).cast("int") for c in cols])


def drop_sparse_rows(df: DataFrame, min_present_fraction: float,
                     columns: list[str] | None = None) -> DataFrame:
    """Keep a row iff its present cells among ``columns`` >= floor(f * len(columns)).

    A narrow filter: no shuffle and no extra job.
    """
    cols = columns if columns is not None else df.columns
    need = floor_fraction(min_present_fraction, len(cols))
    return df.filter(present_cells(df, cols) >= need)


def blank_to_null(c: str, blank: str = " ") -> Column:
    """Null where the cell is exactly ``blank``, else the cell."""
    return F.nullif(F.col(c), F.lit(blank)).alias(c)


def nan_to_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Floating-point NaN becomes null in the given (default: all float) columns."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    cols = set(columns if columns is not None else
               [c for c, t in fields.items() if is_float_type(t)])
    return df.select(*[F.when(~F.isnan(F.col(c)), F.col(c)).alias(c)
                       if c in cols and is_float_type(fields[c]) else F.col(c)
                       for c in df.columns])


def fill_missing(df: DataFrame, value: str, columns: list[str] | None = None) -> DataFrame:
    """Fill null string cells with ``value``."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    cols = set(columns if columns is not None else df.columns)
    return df.select(*[F.coalesce(F.col(c), F.lit(value)).alias(c)
                       if c in cols and isinstance(fields[c], T.StringType) else F.col(c)
                       for c in df.columns])

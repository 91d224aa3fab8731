"""A catalog is a folder holding one Parquet table per name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` of the catalog folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, names: list[str]) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in names}


def append_table(df: DataFrame, path: str) -> None:
    """Append rows to a stored table, creating it when absent."""
    df.write.mode("append").parquet(path)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Replace a stored table's schema and rows with ``df`` and return the stored table.

    ``df`` must not read from ``path`` itself: Spark would delete its input
    before reading it.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)

"""Connected groups of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import fresh_dir, remove_own_dir


def written(df: DataFrame, folder: str) -> DataFrame:
    """Write a table to a new folder and read it back."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the shared scratch folder and read it back: later steps start there."""
    return written(df, fresh_dir(df.sparkSession, label))


def connected(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: columns ``node`` and ``root``.

    ``links`` has the columns ``a`` and ``b``.  Every round takes the
    smallest label among neighbours and then that label's own label, so
    chains shrink by half; minima combine before the shuffle, so a node with
    many links costs no task more than its share.
    """
    spark = links.sparkSession
    base, place = fresh_dir(spark, "links"), fresh_dir(spark, "roots")
    both = written(links.select("a", "b").union(links.select("b", "a")).where("a <> b")
                   .distinct(), base)
    roots = written(both.groupBy(F.col("a").alias("node")).agg(
        F.least(F.col("node"), F.min("b")).alias("root")), place)
    while True:
        # A node's own label travels with its neighbours', so one aggregate compares them all.
        told = both.join(roots, both.b == roots.node).select(
            F.col("a").alias("node"), "root", F.lit(None).cast("long").alias("old"))
        lower = told.unionByName(roots.withColumn("old", F.col("root"))).groupBy("node").agg(
            F.min("root").alias("up"), F.max("old").alias("old"))
        above = roots.select(F.col("node").alias("m"), F.col("root").alias("top"))
        last, place = place, fresh_dir(spark, "roots")
        new = written(lower.join(above, F.col("up") == F.col("m")).select(
            "node", "old", F.least("up", "top").alias("root")), place)
        remove_own_dir(spark, last)
        roots = new.select("node", "root")
        if new.where("old <> root").isEmpty():
            remove_own_dir(spark, base)
            return roots

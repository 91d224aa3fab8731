"""Seeded samples, dense ids, first-appearance codes and node splits over studies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


from ..operators import ordering
from ..sources.catalog import read_table

KEY = "nct_id"


def sampled_studies(spark: SparkSession, root: str, n: int = 1000,
                    seed: int = 42) -> DataFrame:
    """A seeded uniform sample of min(n, N) studies; n = 0 keeps all."""
    df = read_table(spark, root, "studies")
    return ordering.sample_rows(df, KEY, n, seed).select(
        KEY, "brief_title", "phase", "overall_status")


SAMPLED_STUDIES_SQL = """
SELECT nct_id, brief_title, phase, overall_status FROM studies
ORDER BY md5('42:' || nct_id), nct_id LIMIT 1000
"""


def study_dense_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every study with a dense id 0..N-1 in key order."""
    df = read_table(spark, root, "studies").select(KEY)
    return ordering.dense_ids(df, KEY).select(KEY, "id")


STUDY_DENSE_IDS_SQL = """
SELECT nct_id, (row_number() OVER (ORDER BY nct_id) - 1)::BIGINT AS id FROM studies
"""

FACTORIZED = ["phase", "study_type", "overall_status"]


def factorized_studies(spark: SparkSession, root: str) -> DataFrame:
    """Phase, study type and status as codes in order of first appearance by key."""
    df = read_table(spark, root, "studies").select(KEY, *FACTORIZED)
    return ordering.factorize_columns(df, FACTORIZED, order=[KEY])


def _factorize_sql(col: str) -> str:
    return (f"{col}_codes AS (SELECT v, (row_number() OVER (ORDER BY f, v) - 1)::INTEGER AS code "
            f"FROM (SELECT coalesce({col}, 'NA') AS v, min(nct_id) AS f FROM studies GROUP BY 1))")


FACTORIZED_STUDIES_SQL = (
    "WITH " + ",\n".join(_factorize_sql(c) for c in FACTORIZED) + "\n"
    "SELECT s.nct_id, " + ", ".join(f"{c}_codes.code AS {c}" for c in FACTORIZED)
    + " FROM studies s " + " ".join(
        f"JOIN {c}_codes ON coalesce(s.{c}, 'NA') = {c}_codes.v" for c in FACTORIZED))


def study_splits(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Train, validation and test studies in seeded order."""
    df = read_table(spark, root, "studies").select(KEY)
    return ordering.split_nodes(df, KEY, seed).select(KEY, "split")


STUDY_SPLITS_SQL = """
WITH o AS (SELECT nct_id, row_number() OVER (ORDER BY md5('42:' || nct_id), nct_id) - 1 AS r,
                  count(*) OVER () AS n FROM studies)
SELECT nct_id, CASE WHEN r < (n // 2) // 2 THEN 'train'
                    WHEN r < n // 2 THEN 'validation' ELSE 'test' END AS split
FROM o
"""

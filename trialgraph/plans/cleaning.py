"""Pruning and missing-value jobs: sparse columns, sparse rows, blanks, NaN."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import prune
from ..operators.ordering import floor_fraction, limit_rows, sample_rows
from ..session import fresh_dir
from ..sources.catalog import append_table, read_table, replace_table

KEY = "nct_id"


def load_clean(df: DataFrame, key: str, n_samples: int = 0, seed: int = 42,
               column_fraction: float = 0.8, row_fraction: float = 0.2) -> DataFrame:
    """Optionally sample, then drop mostly-missing columns, then mostly-missing rows.

    Columns are kept iff present >= floor(column_fraction * rows); rows iff
    present among the kept columns (key included) >= floor(row_fraction * C).
    """
    if n_samples:
        df = sample_rows(df, key, n_samples, seed)
    cols = prune.drop_sparse_columns(df, column_fraction, keep=()).columns
    return prune.drop_sparse_rows(df.select(*cols), row_fraction)


def clean_studies(spark: SparkSession, root: str) -> DataFrame:
    """All studies with sparse columns, then sparse rows, removed."""
    return load_clean(read_table(spark, root, "studies"), KEY)


def first_studies(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    """The first ``n`` study rows the scan yields, in no stated order: a quick look."""
    return limit_rows(read_table(spark, root, "studies"), n)


def replaced_studies(spark: SparkSession, root: str) -> DataFrame:
    """A stored copy of the study table replaced by its pruned version, read back.

    The raw table is stored first; replacing it swaps both the schema (sparse
    columns gone) and the rows (sparse rows gone).
    """
    path = f"{fresh_dir(spark, 'studies-table')}/studies"
    append_table(read_table(spark, root, "studies"), path)
    return replace_table(clean_studies(spark, root), path)


def sparse_calculated_columns(spark: SparkSession, root: str,
                              fraction: float = 0.8) -> DataFrame:
    """Per calculated-values column: present cells and whether it is kept.

    The table restricted to the kept columns is stored as ``dense-columns-*``
    in the scratch folder.
    """
    df = read_table(spark, root, "calculated_values")
    append_table(calculated_dense_columns(spark, root, fraction),
                 fresh_dir(spark, "dense-columns"))
    return prune.sparse_column_report(spark, df, fraction)[0]


def calculated_dense_columns(spark: SparkSession, root: str,
                             fraction: float = 0.8) -> DataFrame:
    """The calculated-values table restricted to its kept columns."""
    df = read_table(spark, root, "calculated_values")
    return prune.drop_sparse_columns(df, fraction)


_CALC = [("id", False), ("nct_id", False), ("number_of_facilities", False),
         ("actual_duration", False), ("were_results_reported", False),
         ("months_to_report_results", False), ("has_us_facility", False),
         ("minimum_age_num", True), ("maximum_age_num", True)]


def _present_sql(c: str, is_float: bool) -> str:
    return f"({c} IS NOT NULL AND NOT isnan({c}))" if is_float else f"{c} IS NOT NULL"


SPARSE_CALCULATED_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {_present_sql(c, fl)}) AS present, "
    f"count(*) FILTER (WHERE {_present_sql(c, fl)}) >= floor(0.8 * count(*)) AS kept "
    f"FROM calculated_values" for c, fl in _CALC)


def dense_calculated_rows(spark: SparkSession, root: str, fraction: float = 0.2) -> DataFrame:
    """Calculated-values rows with at least floor(f * columns) present cells."""
    return prune.drop_sparse_rows(read_table(spark, root, "calculated_values"), fraction)


DENSE_CALCULATED_ROWS_SQL = (
    "SELECT * FROM calculated_values WHERE ("
    + " + ".join(f"CAST({_present_sql(c, fl)} AS INTEGER)" for c, fl in _CALC)
    + f") >= {floor_fraction(0.2, len(_CALC))}")


def blank_titles_to_null(spark: SparkSession, root: str) -> DataFrame:
    """Study titles with a lone-space title turned into null.

    The calculated values without NaN are stored as ``without-nan-*`` in the
    scratch folder.
    """
    append_table(calculated_without_nan(spark, root), fresh_dir(spark, "without-nan"))
    df = read_table(spark, root, "studies")
    return df.select(KEY, prune.blank_to_null("brief_title"),
                     prune.blank_to_null("official_title"))


BLANK_TITLES_TO_NULL_SQL = """
SELECT nct_id, nullif(brief_title, ' ') AS brief_title,
       nullif(official_title, ' ') AS official_title FROM studies
"""


def calculated_without_nan(spark: SparkSession, root: str) -> DataFrame:
    """Calculated values with NaN minimum ages turned into null."""
    return prune.nan_to_null(read_table(spark, root, "calculated_values"), ["minimum_age_num"])

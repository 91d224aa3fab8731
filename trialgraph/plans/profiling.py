"""Profiling jobs: per-column emptiness, cardinality, numeric and text tests, roles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import profile, rollup
from ..operators.ordering import sample_rows
from ..sources.catalog import read_table

KEY = "nct_id"

# Column names and Spark types of the registry tables, used to spell out the
# per-column SQL that states what the profiling jobs return.
REGISTRY_SCHEMAS = {
    "studies": [("nct_id", "string"), ("brief_title", "string"), ("official_title", "string"),
                ("acronym", "string"), ("study_type", "string"), ("phase", "string"),
                ("overall_status", "string"), ("enrollment", "bigint"),
                ("enrollment_type", "string"), ("start_date", "date"),
                ("completion_date", "date"), ("lead_sponsor", "string"),
                ("last_update_posted", "timestamp_ntz")],
    "conditions": [("id", "bigint"), ("nct_id", "string"), ("name", "string"),
                   ("downcase_name", "string")],
    "brief_summaries": [("id", "bigint"), ("nct_id", "string"), ("description", "string")],
    "eligibilities": [("id", "bigint"), ("nct_id", "string"), ("gender", "string"),
                      ("minimum_age", "string"), ("maximum_age", "string"),
                      ("healthy_volunteers", "string"), ("criteria", "string")],
    "designs": [("id", "bigint"), ("nct_id", "string"), ("allocation", "string"),
                ("intervention_model", "string"), ("primary_purpose", "string"),
                ("masking", "string"), ("observational_model", "string")],
    "calculated_values": [("id", "bigint"), ("nct_id", "string"),
                          ("number_of_facilities", "bigint"), ("actual_duration", "bigint"),
                          ("were_results_reported", "boolean"),
                          ("months_to_report_results", "bigint"),
                          ("has_us_facility", "boolean"), ("minimum_age_num", "double"),
                          ("maximum_age_num", "double")],
    "outcomes": [("id", "bigint"), ("nct_id", "string"), ("outcome_type", "string"),
                 ("title", "string"), ("description", "string"), ("time_frame", "string"),
                 ("units", "string")],
}

_NUMERIC_TYPES = {"bigint", "int", "double", "boolean", "timestamp_ntz", "timestamp"}
_NUMBER_RE2 = r"^ *([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)? *\z"


def _column_sql(table: str, source: str, pos: int, col: str, typ: str,
                out_name: str) -> str:
    q = f'"{col}"'
    if typ == "double":
        missing = f"({q} IS NULL OR isnan({q}))"
        distinct = f"count(DISTINCT CASE WHEN NOT isnan({q}) THEN {q} END)"
    else:
        missing = f"{q} IS NULL"
        distinct = f"count(DISTINCT {q})"
    nulls = f"count(*) FILTER (WHERE {missing})"
    if typ in _NUMERIC_TYPES:
        numeric = "true"
    elif typ == "string":
        numeric = (f"({distinct} > 20 AND "
                   f"coalesce(bool_and(regexp_matches({q}, '{_NUMBER_RE2}')), true))")
    else:
        numeric = "false"
    if typ == "string":
        text = (f"({distinct} > 20 AND coalesce(bool_or(length({q}) > 100 AND "
                f"regexp_matches({q}, '[\\p{{L}}\\p{{N}}_]')), false))")
    else:
        text = "false"
    empty = f"(count(*) > 0 AND {nulls} * 100 > 90 * count(*))"
    role = (f"CASE WHEN {empty} THEN 'mostly_empty' WHEN {distinct} < 100 THEN 'categorical' "
            f"WHEN {numeric} THEN 'numerical' WHEN {text} THEN 'text' ELSE 'gibberish' END")
    return (f"SELECT '{table}' AS \"table\", {pos} AS position, '{out_name}' AS \"column\", "
            f"'{typ}' AS spark_type, count(*) AS rows, {nulls} AS nulls, "
            f"{distinct} AS \"distinct\", {empty} AS empty, {distinct} < 100 AS categorical, "
            f"{numeric} AS numeric, {text} AS text, {role} AS role FROM {source}")


def profile_sql(table: str, source: str | None = None, drop: tuple[str, ...] = (),
                prefix_except: str | None = None, only_strings: bool = False) -> str:
    """Per-column profile rows of one table, as SQL (one SELECT per column)."""
    parts = []
    pos = 0
    for col, typ in REGISTRY_SCHEMAS[table]:
        if col in drop or (only_strings and typ != "string"):
            continue
        pos += 1
        name = col if prefix_except is None or col == prefix_except else f"{table}_{col}"
        parts.append(_column_sql(table, source or table, pos, col, typ, name))
    return "\nUNION ALL\n".join(parts)


def _profile(spark: SparkSession, root: str, tables: list[str]) -> DataFrame:
    return profile.profile_frame(spark, {t: read_table(spark, root, t) for t in tables})


def studies_empty_columns(spark: SparkSession, root: str) -> DataFrame:
    """Which studies columns are over 90% null or NaN."""
    return profile.empty_columns(read_table(spark, root, "studies"))


STUDIES_EMPTY_COLUMNS_SQL = (
    f'SELECT "column", nulls, rows, empty FROM ({profile_sql("studies")})')


def studies_categorical_columns(spark: SparkSession, root: str) -> DataFrame:
    """Which studies columns have fewer than 100 distinct values."""
    return _profile(spark, root, ["studies"]).select("column", "distinct", "categorical")


STUDIES_CATEGORICAL_COLUMNS_SQL = (
    f'SELECT "column", "distinct", categorical FROM ({profile_sql("studies")})')


def numeric_columns(spark: SparkSession, root: str) -> DataFrame:
    """Which columns of studies and calculated values are numeric."""
    return _profile(spark, root, ["studies", "calculated_values"]).select(
        "table", "column", "numeric")


NUMERIC_COLUMNS_SQL = (
    f'SELECT "table", "column", numeric FROM ({profile_sql("studies")} UNION ALL '
    f'{profile_sql("calculated_values")})')


def text_columns(spark: SparkSession, root: str) -> DataFrame:
    """Which string columns of studies, summaries and eligibilities hold free text."""
    frames = {t: read_table(spark, root, t) for t in
              ["studies", "brief_summaries", "eligibilities"]}
    prof = profile.profile_frame(spark, frames)
    return prof.filter(F.col("spark_type") == "string").select("table", "column", "text")


TEXT_COLUMNS_SQL = (
    'SELECT "table", "column", text FROM (' + " UNION ALL ".join(
        profile_sql(t, only_strings=True)
        for t in ["studies", "brief_summaries", "eligibilities"]) + ")")


def classify_columns(spark: SparkSession, root: str) -> DataFrame:
    """The role of every column of studies, eligibilities and calculated values."""
    return _profile(spark, root, ["studies", "eligibilities", "calculated_values"]).select(
        "table", "column", "spark_type", "role")


CLASSIFY_COLUMNS_SQL = (
    'SELECT "table", "column", spark_type, role FROM (' + " UNION ALL ".join(
        profile_sql(t) for t in ["studies", "eligibilities", "calculated_values"]) + ")")


def catalog_roles(spark: SparkSession, root: str, tables: list[str],
                  key: str = KEY) -> tuple[DataFrame, dict[str, dict[str, list[str]]]]:
    """Roles of every table whose key is unique: id dropped, columns prefixed.

    Returns the (table, column, role) rows and, per table, the role lists.
    """
    rows = []
    per_table: dict[str, dict[str, list[str]]] = {}
    for t in tables:
        df = read_table(spark, root, t)
        if not rollup.unique_key_check(df, key).unique:
            continue
        named = rollup.namespace_columns(df, t, key, name_columns=())
        stats = profile.column_stats(named.drop(key))
        roles: dict[str, list[str]] = {r: [] for r in profile.ROLE_ORDER}
        for s in stats:
            rows.append((t, s.column, s.roles["role"]))
            roles[s.roles["role"]].append(s.column)
        per_table[t] = roles
    frame = spark.createDataFrame(rows, "table string, column string, role string")
    return frame, per_table


def profile_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Column roles of every registry table whose nct_id is a usable key."""
    from .tables import REGISTRY_TABLES
    return catalog_roles(spark, root, REGISTRY_TABLES)[0]


def _unique_filter(t: str) -> str:
    return (f"(SELECT count(*) > 0 AND count(DISTINCT nct_id) = count(*) AND "
            f"count(*) FILTER (WHERE nct_id IS NULL) = 0 FROM {t})")


PROFILE_CATALOG_SQL = " UNION ALL ".join(
    f'SELECT "table", "column", role FROM ({profile_sql(t, drop=("id", "nct_id"), prefix_except="nct_id")}) '
    f"WHERE {_unique_filter(t)}"
    for t in ["studies", "conditions", "brief_summaries", "eligibilities", "designs",
              "calculated_values", "outcomes"])


def studies_by_role(spark: SparkSession, root: str) -> DataFrame:
    """Studies with the key, then categorical, numerical and text columns."""
    df = read_table(spark, root, "studies")
    roles = profile.classify_columns(df)
    return profile.select_by_role(df, roles, KEY)


SAMPLE_SIZE = 1000
SAMPLE_SEED = 42


def sample_and_profile(spark: SparkSession, root: str, n: int = SAMPLE_SIZE,
                       seed: int = SAMPLE_SEED) -> tuple[DataFrame, DataFrame]:
    """(sample, roles): a seeded sample of studies and its column roles, key included."""
    df = read_table(spark, root, "studies")
    sample = sample_rows(df, KEY, n, seed).persist()
    roles = profile.profile_frame(spark, {"studies": sample}).select(
        "position", "column", "role")
    return sample, roles


def sampled_study_roles(spark: SparkSession, root: str) -> DataFrame:
    """Column roles measured on a seeded sample of 1,000 studies."""
    return sample_and_profile(spark, root)[1]


SAMPLED_STUDY_ROLES_SQL = (
    'SELECT position, "column", role FROM (' + profile_sql(
        "studies", source="(SELECT * FROM studies ORDER BY md5('42:' || nct_id), nct_id "
                          "LIMIT 1000) AS sampled") + ")")

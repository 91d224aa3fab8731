"""Roll-up jobs on the registry: semi joins, key sets, means, string joins, alignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import rollup
from ..sources.catalog import read_table

KEY = "nct_id"
# Characters trimmed around a condition name: Unicode white space and separators.
SPACE_CLASS_JAVA = r"[\s\x0B\p{Z}\x1C-\x1F\x85]"
SPACE_CLASS_RE2 = r"[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]"


def completed_studies_conditions(spark: SparkSession, root: str) -> DataFrame:
    """Condition rows of studies whose status is exactly Completed."""
    base = read_table(spark, root, "studies").filter(F.col("overall_status") == "Completed")
    return rollup.restrict_to_keys(read_table(spark, root, "conditions"), base, KEY)


COMPLETED_STUDIES_CONDITIONS_SQL = """
SELECT c.* FROM conditions c
WHERE c.nct_id IN (SELECT nct_id FROM studies WHERE overall_status = 'Completed')
"""


def condition_study_keys(spark: SparkSession, root: str) -> DataFrame:
    """Distinct study keys that have a condition row."""
    return rollup.distinct_keys(read_table(spark, root, "conditions"), KEY)


CONDITION_STUDY_KEYS_SQL = "SELECT DISTINCT nct_id FROM conditions WHERE nct_id IS NOT NULL"


def calculated_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean of each numeric calculated value per study (nulls and NaN skipped)."""
    return rollup.mean_by_key(read_table(spark, root, "calculated_values"), KEY)


CALCULATED_MEANS_SQL = """
SELECT nct_id,
  avg(number_of_facilities)::DOUBLE AS number_of_facilities,
  avg(actual_duration)::DOUBLE AS actual_duration,
  avg(months_to_report_results)::DOUBLE AS months_to_report_results,
  avg(CASE WHEN NOT isnan(minimum_age_num) THEN minimum_age_num END) AS minimum_age_num,
  avg(CASE WHEN NOT isnan(maximum_age_num) THEN maximum_age_num END) AS maximum_age_num
FROM calculated_values WHERE nct_id IS NOT NULL GROUP BY nct_id
"""


def condition_names(spark: SparkSession, root: str) -> DataFrame:
    """Each study's condition names joined by ", " in id order, repeats kept."""
    return rollup.concat_by_key(read_table(spark, root, "conditions"), KEY, "name",
                                out="names")


CONDITION_NAMES_SQL = """
SELECT nct_id, string_agg(name, ', ' ORDER BY id, name) AS names
FROM conditions WHERE nct_id IS NOT NULL GROUP BY nct_id
"""


def collapsed_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Outcomes rolled up to one row per study."""
    return rollup.collapse_child(read_table(spark, root, "outcomes"), KEY)


COLLAPSED_OUTCOMES_SQL = """
SELECT nct_id,
  string_agg(outcome_type, ', ' ORDER BY id, outcome_type) AS outcome_type,
  string_agg(title, ', ' ORDER BY id, title) AS title,
  string_agg(description, ', ' ORDER BY id, description) AS description,
  string_agg(time_frame, ', ' ORDER BY id, time_frame) AS time_frame,
  string_agg(units, ', ' ORDER BY id, units) AS units
FROM outcomes WHERE nct_id IS NOT NULL GROUP BY nct_id
"""


def facilities_and_outcome_titles(spark: SparkSession, root: str) -> DataFrame:
    """Full outer merge of mean facility counts and rolled-up outcome titles."""
    left = rollup.mean_by_key(read_table(spark, root, "calculated_values"), KEY,
                              columns=["number_of_facilities"])
    right = rollup.collapse_child(read_table(spark, root, "outcomes"), KEY).select(KEY, "title")
    return rollup.outer_merge(left, right, KEY)


FACILITIES_AND_OUTCOME_TITLES_SQL = """
WITH l AS (SELECT nct_id, avg(number_of_facilities)::DOUBLE AS number_of_facilities
           FROM calculated_values WHERE nct_id IS NOT NULL GROUP BY nct_id),
     r AS (SELECT nct_id, string_agg(title, ', ' ORDER BY id, title) AS title
           FROM outcomes WHERE nct_id IS NOT NULL GROUP BY nct_id)
SELECT coalesce(l.nct_id, r.nct_id) AS nct_id, l.number_of_facilities, r.title
FROM l FULL OUTER JOIN r ON l.nct_id = r.nct_id
"""


def phase_conditions_duration(spark: SparkSession, root: str) -> DataFrame:
    """Study phase, joined condition names and mean duration, aligned on the key."""
    studies = read_table(spark, root, "studies").select(KEY, "phase")
    names = condition_names(spark, root)
    duration = rollup.mean_by_key(read_table(spark, root, "calculated_values"), KEY,
                                  columns=["actual_duration"])
    return rollup.align_on_key([studies, names, duration], KEY)


PHASE_CONDITIONS_DURATION_SQL = """
WITH s AS (SELECT nct_id, phase FROM studies),
     c AS (SELECT nct_id, string_agg(name, ', ' ORDER BY id, name) AS names
           FROM conditions WHERE nct_id IS NOT NULL GROUP BY nct_id),
     v AS (SELECT nct_id, avg(actual_duration)::DOUBLE AS actual_duration
           FROM calculated_values WHERE nct_id IS NOT NULL GROUP BY nct_id),
     k AS (SELECT nct_id FROM s UNION SELECT nct_id FROM c UNION SELECT nct_id FROM v)
SELECT k.nct_id, s.phase, c.names, v.actual_duration
FROM k LEFT JOIN s ON k.nct_id = s.nct_id LEFT JOIN c ON k.nct_id = c.nct_id
LEFT JOIN v ON k.nct_id = v.nct_id
WHERE k.nct_id IS NOT NULL
"""


def namespaced_conditions(spark: SparkSession, root: str) -> DataFrame:
    """The conditions table with wide-table column names."""
    return rollup.namespace_columns(read_table(spark, root, "conditions"), "conditions", KEY)


NAMESPACED_CONDITIONS_SQL = """
SELECT nct_id, name AS conditions_conditions, downcase_name AS conditions_downcase_name
FROM conditions
"""


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """How often each value occurs, nulls forming one group."""
    return df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))


def condition_name_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per condition name exactly as stored, null included."""
    return value_counts(read_table(spark, root, "conditions"), "name")


CONDITION_NAME_COUNTS_SQL = "SELECT name AS value, count(*) AS n FROM conditions GROUP BY name"


def normalize_condition(c: str = "name"):
    """Name trimmed of surrounding Unicode white space and lower-cased."""
    trimmed = F.regexp_replace(F.col(c), f"^{SPACE_CLASS_JAVA}+|{SPACE_CLASS_JAVA}+$", "")
    return F.lower(trimmed)


def condition_study_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct studies and rows per normalized condition.

    Pre-aggregated on (condition, study) first, so the hot condition reaches
    the second shuffle as one partial row per partition.
    """
    cond = (read_table(spark, root, "conditions")
            .filter(F.col("name").isNotNull())
            .select(normalize_condition("name").alias("condition"), KEY))
    pairs = cond.groupBy("condition", KEY).agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("condition").agg(
        F.count(F.col(KEY)).alias("studies"), F.sum("n").alias("rows"))


CONDITION_STUDY_COUNTS_SQL = f"""
SELECT lower(regexp_replace(name, '^{SPACE_CLASS_RE2}+|{SPACE_CLASS_RE2}+$', '', 'g'))
         AS condition,
       count(DISTINCT nct_id) AS studies, count(*) AS rows
FROM conditions WHERE name IS NOT NULL GROUP BY 1
"""

REGISTRY_TABLES = ["studies", "conditions", "brief_summaries", "eligibilities", "designs",
                   "calculated_values", "outcomes"]


def key_checks(spark: SparkSession, root: str, tables: list[str] | None = None) -> DataFrame:
    """Per table: rows, distinct keys and whether ``nct_id`` is a usable key."""
    frames = []
    for t in tables or REGISTRY_TABLES:
        df = read_table(spark, root, t)
        chk = rollup.key_check_frame(df, KEY)
        has = KEY in df.columns
        frames.append(chk.select(
            F.lit(t).alias("table"), "rows", "distinct_keys",
            ((F.col("rows") > 0) & (F.col("distinct_keys") == F.col("rows"))
             & (F.col("null_keys") == 0) & F.lit(has)).alias("unique")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


KEY_CHECKS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS "table", count(*) AS rows, count(DISTINCT nct_id) AS distinct_keys,
  (count(*) > 0 AND count(DISTINCT nct_id) = count(*)
   AND count(*) FILTER (WHERE nct_id IS NULL) = 0) AS "unique" FROM {t}"""
    for t in REGISTRY_TABLES)

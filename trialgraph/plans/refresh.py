"""Bring the stored study table up to date with the latest fetched records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import records
from ..session import fresh_dir
from ..sources.catalog import append_table, read_table
from .ingest import dump_table

KEY = "nct_id"
#: Study columns and the record fields that renew them.
FIELDS = {"brief_title": "BriefTitle", "study_type": "StudyType", "overall_status": "OverallStatus",
          "lead_sponsor": "LeadSponsorName", "enrollment": "EnrollmentCount"}


def latest_versions(raw: DataFrame) -> DataFrame:
    """The last fetched version of every record: its key, time and the renewed columns.

    Versions are ``.json`` files below at least one folder whose body is one JSON
    object; of those fetched at the same time the one with the smallest path
    counts.  Only the short fields are shuffled, not the bodies.
    """
    name = F.regexp_extract("path", r"/([^/]+)\.json\z", 1)
    found = raw.where(name != "").select(
        name.alias(KEY), "path", "fetched_at",
        records.record_fields("body", list(FIELDS.values())).alias("r")).where("r.parsed")
    count = F.when(F.col("r.EnrollmentCount").rlike(r"\A[0-9]+\z"),
                   F.expr("try_cast(r.EnrollmentCount AS bigint)"))
    values = F.struct("fetched_at", *[
        (count if c == "enrollment" else F.col(f"r.{f}")).alias(c) for c, f in FIELDS.items()])
    age = F.expr("timestampdiff(MICROSECOND, CAST(fetched_at AS timestamp_ntz), "
                 "TIMESTAMP_NTZ'2100-01-01')")
    last_first = F.struct(age.alias("age"), "path")
    return found.groupBy(KEY).agg(F.min_by(values, last_first).alias("new"))


def refreshed_studies(studies: DataFrame, raw: DataFrame) -> DataFrame:
    """All columns of ``studies``, renewed where a later record has a value, and ``change``.

    ``change`` is ``new``, ``updated`` or ``same``.  A record fetched before the stored
    update is ignored.  New studies have no values in the other columns.  Running it
    again on its own result changes nothing.
    """
    old = studies.withColumn("__stored", F.lit(True))
    both = old.join(latest_versions(raw), KEY, "full_outer")
    late = F.col("new").isNotNull() & ~F.coalesce(
        F.col("new.fetched_at") < F.col("last_update_posted"), F.lit(False))
    renewed = {c: F.when(late, F.coalesce(F.col(f"new.{c}"), F.col(c))).otherwise(F.col(c))
               for c in FIELDS}
    same = F.lit(True)
    for c, value in renewed.items():
        same = same & value.eqNullSafe(F.col(c))
    change = F.when(F.col("__stored").isNull(), "new").when(same, "same").otherwise("updated")
    return both.select(*[renewed[c].alias(c) if c in renewed else F.col(c) for c in studies.columns],
                       change.alias("change"))


def refresh_stored_studies(spark: SparkSession, root: str) -> DataFrame:
    """Store the refreshed study table as ``refreshed-studies-*`` and tell what changed."""
    folder = fresh_dir(spark, "refreshed-studies")
    append_table(refreshed_studies(read_table(spark, root, "studies"), dump_table(spark, root)), folder)
    return spark.read.parquet(folder).select(KEY, *FIELDS, "change")

"""Refreshed studies and attention weights on small made-up tables and by their laws."""

import datetime as dt
import json

import numpy as np
from trialgraph.plans import graphs, refresh
from trialgraph.sources.catalog import read_table


def _day(n):
    return dt.datetime(2024, 1, n)


def test_changes_of_made_up_studies(spark):
    studies = spark.createDataFrame(
        [("N1", "Old", "A", "Open", None, 5, _day(5), "kept"), ("N2", "B", "A", "Open", "S", 7, _day(5), "x"),
         ("N3", "C", "A", "Open", "S", 7, _day(5), None)],
        "nct_id string, brief_title string, study_type string, overall_status string, "
        "lead_sponsor string, enrollment long, last_update_posted timestamp, acronym string")

    def body(**fields):
        return json.dumps({"FullStudy": {"Study": fields}})

    raw = spark.createDataFrame([
        ("a/N1.json", _day(6), body(BriefTitle="New", EnrollmentCount="x9")),
        ("refetch/a/N1.json", _day(8), body(BriefTitle="Newest", EnrollmentCount="12")),
        ("a/N2.json", _day(2), body(BriefTitle="Too early")),
        ("a/N3.json", _day(9), body(BriefTitle="C")), ("a/N4.json", _day(1), body(BriefTitle="D")),
        ("a/N5.json", _day(1), "{"), ("N6.json", _day(1), body(BriefTitle="no folder"))],
        "path string, fetched_at timestamp, body string")
    out = refresh.refreshed_studies(studies, raw)
    got = {r.nct_id: (r.brief_title, r.enrollment, r.acronym, r.change) for r in out.collect()}
    assert got == {"N1": ("Newest", 12, "kept", "updated"), "N2": ("B", 7, "x", "same"),
                   "N3": ("C", 7, None, "same"), "N4": ("D", None, None, "new")}
    again = refresh.refreshed_studies(out.drop("change"), raw)
    assert {r.change for r in again.collect()} == {"same"}


def test_a_second_refresh_reports_nothing(spark, odd):
    studies, raw = read_table(spark, odd, "studies"), read_table(spark, odd, "raw_records")
    once = refresh.refreshed_studies(studies, raw)
    assert {"new", "updated"} <= {r[0] for r in once.select("change").distinct().collect()}
    twice = refresh.refreshed_studies(once.drop("change"), raw).groupBy("change").count().collect()
    assert [r.change for r in twice] == ["same"]


def test_attention_of_each_embedding_sums_to_one(spark, odd):
    sums = graphs.embedding_attention(spark, odd).groupBy("vec_id", "head").sum("weight").collect()
    assert sums and all(abs(r[2] - 1) < 1e-9 for r in sums)

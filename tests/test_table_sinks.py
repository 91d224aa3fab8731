"""Stored-table sinks and the quick-look limit."""

import os

from trialgraph.plans import cleaning
from trialgraph.session import fresh_dir
from trialgraph.sources.catalog import append_table, replace_table


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_replace_swaps_schema_and_rows(spark, sf001):
    got = cleaning.replaced_studies(spark, sf001)
    want = cleaning.clean_studies(spark, sf001)
    assert got.columns == want.columns
    assert _rows(got) == _rows(want)
    studies = spark.read.parquet(os.path.join(sf001, "studies.parquet"))
    assert len(got.columns) < len(studies.columns)


def test_append_creates_then_grows(spark):
    # Made-up rows for the test.
    path = f"{fresh_dir(spark, 'sink-test')}/t"
    a = spark.createDataFrame([(1, "x"), (2, None)], "k int, v string")
    append_table(a, path)
    append_table(a, path)
    assert spark.read.parquet(path).count() == 4
    b = spark.createDataFrame([(3,)], "k int")
    back = replace_table(b, path)
    assert back.columns == ["k"] and _rows(back) == [(3,)]


def test_limit_rows_is_a_subset_of_the_right_size(spark, sf001, odd):
    for root in (sf001, odd):
        studies = spark.read.parquet(os.path.join(root, "studies.parquet"))
        got = cleaning.first_studies(spark, root, n=50)
        assert got.count() == min(50, studies.count())
        assert got.subtract(studies).count() == 0
        assert cleaning.first_studies(spark, root, n=10**6).count() == studies.count()

"""Global positions with many buckets, groups, ties and nulls, against sorting in Python."""

import random

from pyspark.sql import functions as F

from trialgraph.operators import ordering


def test_positions_match_sorted_order(spark, monkeypatch):
    monkeypatch.setattr(ordering, "_MIN_BUCKET_ROWS", 50)
    rng = random.Random(3)
    rows = [(i, rng.choice(["a", "b", "c"]), f"k{rng.randrange(10**6):07d}") for i in range(1000)]
    df = spark.createDataFrame(rows, "i long, g string, k string")
    got = {r["i"]: r["pos"] for r in ordering.position_by(
        df, [F.col("k"), F.col("i")], out="pos", group=["g"]).collect()}
    for g in "abc":
        mine = sorted([r for r in rows if r[1] == g], key=lambda r: (r[2], r[0]))
        assert [got[r[0]] for r in mine] == list(range(len(mine)))


def test_dense_ids_with_null_keys_first(spark, monkeypatch):
    monkeypatch.setattr(ordering, "_MIN_BUCKET_ROWS", 10)
    rows = [(None,)] + [(f"NCT{i:08d}",) for i in range(200, 0, -1)]
    df = spark.createDataFrame(rows, "nct_id string")
    got = sorted((r["id"], r["nct_id"]) for r in ordering.dense_ids(df, "nct_id").collect())
    assert got[0] == (0, None)
    assert [x[1] for x in got[1:]] == sorted(r[0] for r in rows[1:])


def test_factorize_first_appearance(spark):
    df = spark.createDataFrame([(1, "b"), (2, None), (3, "a"), (4, "b"), (5, "NA")],
                               "o int, v string")
    got = [r["v"] for r in ordering.factorize_columns(df, ["v"], ["o"]).orderBy("o").collect()]
    assert got == [0, 1, 2, 0, 1]


def test_split_sizes():
    assert ordering.split_sizes(7) == (1, 2, 4)
    assert ordering.split_sizes(10) == (2, 3, 5)
    assert ordering.split_sizes(2048) == (512, 512, 1024)


def test_sample_is_nested_and_exact(spark, monkeypatch):
    df = spark.createDataFrame([(f"k{i}",) for i in range(500)], "k string")
    small = {r[0] for r in ordering.sample_rows(df, "k", 50).collect()}
    big = {r[0] for r in ordering.sample_rows(df, "k", 120).collect()}
    assert len(small) == 50 and len(big) == 120 and small <= big
    monkeypatch.setattr(ordering, "_TAKE_LIMIT", 10)
    cut = {r[0] for r in ordering.sample_rows(df, "k", 120).collect()}
    assert cut == big

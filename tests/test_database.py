"""Database sources: SQLite files in parallel, and JDBC on embedded in-memory Derby."""

import os

from pyspark.sql import types as T

from trialgraph.sources import database


def test_sqlite_files_round_trip(spark, tmp_path):
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("s", T.StringType()),
                           T.StructField("x", T.DoubleType())])
    rows_a = [(i, f"v{i}" if i % 3 else None, i / 2) for i in range(25)]
    rows_b = [(100 + i, "é\ttab", None) for i in range(7)]
    database.write_sqlite(rows_a, os.path.join(tmp_path, "a.db"), "t", schema)
    database.write_sqlite(rows_b, os.path.join(tmp_path, "b.db"), "t", schema)
    df = database.scan_sqlite_files(spark, os.path.join(tmp_path, "*.db"), "t", rows_per_slice=10)
    assert df.rdd.getNumPartitions() >= 4
    got = sorted(tuple(r) for r in df.collect())
    assert got == sorted(rows_a + rows_b)


def test_jdbc_partitioned_read_on_derby(spark):
    url = "jdbc:derby:memory:trialgraph_test;create=true"
    opts = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    src = spark.createDataFrame([(i, f"n{i}") for i in range(50)], "ID long, NAME string")
    src.write.format("jdbc").options(**opts).option("url", url).option("dbtable", "APP.T1") \
        .mode("overwrite").save()
    df = database.scan_jdbc(spark, url, "APP.T1", opts, partition_column="ID", num_partitions=4)
    assert df.rdd.getNumPartitions() == 4
    assert sorted(tuple(r) for r in df.collect()) == [(i, f"n{i}") for i in range(50)]
    names = [r[0] for r in database.list_tables(spark, url, "APP", opts, "derby").collect()]
    assert "T1" in names

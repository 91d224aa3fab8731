"""Relational sources: tables over JDBC, and many SQLite database files in parallel.

JDBC reads are split by a numeric column's range, or by caller predicates
(for string keys), so each executor reads one slice.  SQLite files are read
by a Python data source: one input partition per file and rowid range, so a
folder of database files on shared storage imports in parallel.
"""

from __future__ import annotations

import glob
import os
import sqlite3

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

# Table listing query per JDBC dialect: PostgreSQL-style information schema,
# and Derby's system catalog.
LIST_TABLES_SQL = {
    "information_schema": ("SELECT table_name AS table_name FROM information_schema.tables "
                           "WHERE table_schema = '{schema}'"),
    "derby": ("SELECT t.TABLENAME AS table_name FROM SYS.SYSTABLES t JOIN SYS.SYSSCHEMAS s "
              "ON t.SCHEMAID = s.SCHEMAID WHERE s.SCHEMANAME = '{schema}' AND t.TABLETYPE = 'T'"),
}


def list_tables(spark: SparkSession, url: str, schema: str, options: dict | None = None,
                dialect: str = "information_schema") -> DataFrame:
    """Names of the tables of one schema."""
    query = LIST_TABLES_SQL[dialect].format(schema=schema.replace("'", "''"))
    return (spark.read.format("jdbc").options(**(options or {}))
            .option("url", url).option("query", query).load())


def scan_jdbc(spark: SparkSession, url: str, table: str, options: dict | None = None,
              partition_column: str | None = None, num_partitions: int = 8,
              bounds: tuple[int, int] | None = None,
              predicates: list[str] | None = None) -> DataFrame:
    """Every row and column of ``table``, read in parallel slices.

    With ``partition_column`` (numeric), the slices split its range; the
    bounds are fetched with one small query when not given.  With
    ``predicates``, each predicate is one slice.  Filters and projections
    on the result are pushed to the database.
    """
    opts = dict(options or {})

    def reader():
        return spark.read.format("jdbc").options(**opts).option("url", url)

    if predicates:
        props = {k: str(v) for k, v in opts.items()}
        return spark.read.jdbc(url, table, predicates=predicates, properties=props)
    if partition_column:
        if bounds is None:
            row = (reader().option("query", f"SELECT MIN({partition_column}) AS lo, "
                                          f"MAX({partition_column}) AS hi FROM {table}")
                   .load().first())
            bounds = (int(row[0] or 0), int(row[1] or 0))
        return (reader().option("dbtable", table)
                .option("partitionColumn", partition_column)
                .option("lowerBound", bounds[0]).option("upperBound", bounds[1] + 1)
                .option("numPartitions", num_partitions).load())
    return reader().option("dbtable", table).load()


_SQLITE_TYPES = {"INTEGER": "bigint", "INT": "bigint", "BIGINT": "bigint", "REAL": "double",
                 "DOUBLE": "double", "FLOAT": "double", "NUMERIC": "double", "TEXT": "string",
                 "VARCHAR": "string", "BOOLEAN": "boolean", "TIMESTAMP": "string",
                 "DATE": "string", "": "string"}


def sqlite_schema(path: str, table: str) -> str:
    """The DDL schema of ``table`` in one SQLite file."""
    con = sqlite3.connect(f"file:{path}?mode=ro", uri=True)
    try:
        cols = con.execute(f'PRAGMA table_info("{table}")').fetchall()
    finally:
        con.close()
    return ", ".join(f"`{c[1]}` {_SQLITE_TYPES.get(str(c[2]).upper(), 'string')}" for c in cols)


class _Slice(InputPartition):
    def __init__(self, path: str, lo: int, hi: int):
        super().__init__((path, lo, hi))
        self.path, self.lo, self.hi = path, lo, hi


class _SqliteReader(DataSourceReader):
    def __init__(self, options: dict, schema: T.StructType):
        self.files = sorted(glob.glob(options["path"]))
        self.table = options["table"]
        self.rows_per_slice = int(options.get("rowsPerSlice", 1_000_000))
        self.names = [f.name for f in schema.fields]

    def partitions(self):
        out = []
        for f in self.files:
            con = sqlite3.connect(f"file:{f}?mode=ro", uri=True)
            try:
                lo, hi = con.execute(f'SELECT MIN(rowid), MAX(rowid) FROM "{self.table}"').fetchone()
            finally:
                con.close()
            if lo is None:
                continue
            start = lo
            while start <= hi:
                out.append(_Slice(f, start, min(hi, start + self.rows_per_slice - 1)))
                start += self.rows_per_slice
        return out

    def read(self, partition):
        con = sqlite3.connect(f"file:{partition.path}?mode=ro", uri=True)
        try:
            cols = ", ".join(f'"{c}"' for c in self.names)
            cur = con.execute(f'SELECT {cols} FROM "{self.table}" WHERE rowid BETWEEN ? AND ?',
                              (partition.lo, partition.hi))
            for row in cur:
                yield tuple(row)
        finally:
            con.close()


class SqliteFiles(DataSource):
    """``spark.read.format("sqlite_files").option("path", glob).option("table", t)``."""

    @classmethod
    def name(cls):
        return "sqlite_files"

    def schema(self):
        files = sorted(glob.glob(self.options["path"]))
        if not files:
            raise FileNotFoundError(self.options["path"])
        return sqlite_schema(files[0], self.options["table"])

    def reader(self, schema):
        return _SqliteReader(self.options, schema)


def scan_sqlite_files(spark: SparkSession, pattern: str, table: str,
                      rows_per_slice: int = 1_000_000) -> DataFrame:
    """``table`` from every SQLite file matching ``pattern``, read in parallel."""
    spark.dataSource.register(SqliteFiles)
    return (spark.read.format("sqlite_files").option("path", pattern).option("table", table)
            .option("rowsPerSlice", rows_per_slice).load())


def write_sqlite(rows, path: str, table: str, schema: T.StructType) -> int:
    """Write rows into a new SQLite file; used by jobs that export to database files."""
    types = {T.LongType: "INTEGER", T.IntegerType: "INTEGER", T.DoubleType: "REAL",
             T.BooleanType: "INTEGER"}
    cols = ", ".join(f'"{f.name}" {types.get(type(f.dataType), "TEXT")}' for f in schema.fields)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    con = sqlite3.connect(path)
    try:
        con.execute(f'CREATE TABLE "{table}" ({cols})')
        marks = ", ".join("?" for _ in schema.fields)
        n = 0
        batch = []
        for r in rows:
            batch.append(tuple(None if v is None else (v if isinstance(v, (int, float, str))
                                                       else str(v)) for v in r))
            if len(batch) >= 10_000:
                con.executemany(f'INSERT INTO "{table}" VALUES ({marks})', batch)
                n += len(batch)
                batch = []
        if batch:
            con.executemany(f'INSERT INTO "{table}" VALUES ({marks})', batch)
            n += len(batch)
        con.commit()
        return n
    finally:
        con.close()

"""Shards along a Hilbert curve, so that files can be skipped by any of several columns.

Each chosen column is cut into cells of about equal row counts.  A row's
cells are a point on a grid, and the Hilbert curve visits the grid so that
neighbours on the curve are neighbours in every column.  Rows are sorted by
curve index and cut into runs: every shard covers a small range of each column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ordering import position_by
from ..sources.catalog import read_table

#: Cells of a column: 2 ** BITS.
BITS = 5
SHARDS = 24


def _number(df: DataFrame, name: str) -> Column:
    """A column as a number in the same order; texts by their first seven bytes."""
    if dict(df.dtypes)[name] in ("string", "binary"):
        first = F.rpad(F.hex(F.substring(F.col(name).cast("binary"), 1, 7)), 14, "0")
        return F.conv(first, 16, 10).cast("double")
    return F.col(name).cast("double")


def _cells(df: DataFrame, names: list[str], bits: int) -> list[Column]:
    """Each column's cell, 0 to 2**bits - 1, from approximate quantiles of all rows; null is 0."""
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    cuts = df.agg(*[F.percentile_approx(_number(df, n), shares, 1000).alias(f"c{i}")
                    for i, n in enumerate(names)]).first()

    def cell(value: Column, found: list[float] | None) -> Column:
        edges = F.array(*[F.lit(x) for x in sorted(set(found or []))]).cast("array<double>")
        return F.size(F.filter(edges, lambda edge: edge <= value))

    return [cell(_number(df, name), found) for name, found in zip(names, cuts)]


def _turns(n: int) -> tuple[list[int], list[int], list[int]]:
    """For each corner of an n-dimensional cube: its rank on the curve, and by rank the
    corner where the next finer curve enters and the axis along which it runs."""
    rank = [0] * (1 << n)
    for w in range(1 << n):
        rank[w ^ (w >> 1)] = w
    enter = [0] + [(k := 2 * ((w - 1) // 2)) ^ (k >> 1) for w in range(1, 1 << n)]
    ones = [((~w) & (w + 1)).bit_length() - 1 for w in range(1 << n)]
    axis = [0] + [ones[w if w % 2 else w - 1] % n for w in range(1, 1 << n)]
    return rank, enter, axis


def hilbert_index(cells: list[Column], bits: int) -> Column:
    """The position of a grid point on the Hilbert curve, as a column expression."""
    n = len(cells)
    full = (1 << n) - 1
    rank, enter, axis = (F.array(*map(F.lit, t)) for t in _turns(n))

    def shift(name: str, x: Column, by: Column) -> Column:
        return F.call_function(name, x, by)

    def rotate(x: Column, left: Column) -> Column:
        """Turn the lowest n bits by ``left`` places (0 to n)."""
        return (shift("shiftleft", x, left)
                .bitwiseOR(shift("shiftright", x, F.lit(n) - left))).bitwiseAND(F.lit(full))

    def step(s: Column, level: Column) -> Column:
        corner = None
        for j, c in enumerate(cells):
            bit = F.shiftleft(shift("shiftright", c, level).bitwiseAND(F.lit(1)), j)
            corner = bit if corner is None else corner.bitwiseOR(bit)
        turned = rotate(corner.bitwiseXOR(s.enter), F.lit(n - 1) - s.axis)
        w = F.get(rank, turned)
        return F.struct(
            s.enter.bitwiseXOR(rotate(F.get(enter, w), s.axis + 1)).alias("enter"),
            ((s.axis + F.get(axis, w) + 1) % n).cast("int").alias("axis"),
            F.shiftleft(s.index, n).bitwiseOR(w.cast("long")).alias("index"))

    start = F.struct(F.lit(0).alias("enter"), F.lit(0).alias("axis"),
                     F.lit(0).cast("long").alias("index"))
    levels = F.array(*[F.lit(i) for i in range(bits - 1, -1, -1)])
    return F.aggregate(levels, start, step, lambda s: s.index)


def hilbert_shards(rows: DataFrame, columns: list[str], shards: int = SHARDS,
                   tie: str = "doc_id", bits: int = BITS) -> DataFrame:
    """Add ``shard`` and ``slot``: equal runs of the rows in curve order.

    Row counts of any two shards differ by one at most.  Rows at one grid
    point follow each other in ``tie`` order; repeated rows keep no stated
    order among themselves.  Nulls lie in a column's first cell.  An empty
    table gives no rows.  Other columns pass through; ``shard`` and ``slot``
    must not be among them.
    """
    clash = {"shard", "slot"} & set(rows.columns)
    if clash:
        raise ValueError(f"the table already has columns {sorted(clash)}")
    total = rows.count()
    if total == 0:
        return rows.withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")})
    # The curve looks at each cell many times, so cells are columns of their own first.
    cells = {f"__cell{i}": c for i, c in enumerate(_cells(rows, columns, bits))}
    placed = rows.withColumns(cells).withColumn(
        "__curve", hilbert_index([F.col(c) for c in cells], bits)).drop(*cells)
    placed = position_by(placed, [F.col("__curve"), F.col(tie)], out="__at")
    shard = F.expr(f"(__at * {shards}) div {total}")
    first = F.expr(f"(({total} * __shard) + {shards - 1}) div {shards}")
    return (placed.withColumn("__shard", shard)
            .withColumns({"shard": F.col("__shard").cast("int"),
                          "slot": (F.col("__at") - first).cast("long")})
            .drop("__curve", "__at", "__shard"))


def write_shards(rows: DataFrame, folder: str) -> None:
    """Write one folder of files for each shard, rows in slot order."""
    (rows.repartition("shard").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(folder))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 24 shards by language, source and length."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8
    docs = read_table(spark, root, "documents").select(
        "doc_id", "lang", "source", "n_chars", size.alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return hilbert_shards(docs, ["lang", "source", "n_chars"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))

"""Order-dependent operators: dense ids, seeded samples, splits, first-appearance codes.

None of them uses a window over the whole table.  A global position is
computed by cutting the key range into buckets, numbering rows inside each
bucket, and adding the row counts of the earlier buckets, which form a
table of one row per bucket.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Above this many rows a sample is cut by digest-prefix counts instead of a
# single ordered take.
_TAKE_LIMIT = 100_000
_PREFIX_HEX = 4
# Range buckets for global positions: sample size per bucket, and the
# fewest rows worth a bucket of their own.
_SAMPLE_PER_BUCKET = 20
_MIN_BUCKET_ROWS = 100_000


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _range_bounds(keyed: DataFrame, key: str, buckets: int, total: int) -> list:
    """About ``buckets - 1`` ascending cut points of ``key``, from a bounded sample."""
    if buckets <= 1 or total == 0:
        return []
    want = min(total, buckets * _SAMPLE_PER_BUCKET)
    frac = min(1.0, want / total * 1.2)
    sample = [r[0] for r in keyed.select(key).sample(fraction=frac, seed=17)
              .orderBy(key).collect()]
    if not sample:
        return []
    step = max(1, len(sample) // buckets)
    return [sample[i] for i in range(step, len(sample), step)][: buckets - 1]


def _literal(value, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StructType):
        return F.struct(*[_literal(value[i] if value is not None else None, f.dataType)
                          .alias(f.name) for i, f in enumerate(dtype.fields)])
    return F.lit(value).cast(dtype)


def position_by(df: DataFrame, order: list[Column], out: str = "id",
                group: list[str] | None = None) -> DataFrame:
    """Add ``out``: the 0-based position of each row in ``order`` (within ``group``).

    Rows get a range bucket from cut points sampled from the data (a bounded
    sample reaches the driver), are hash-partitioned by bucket and numbered
    by a window inside each bucket; each bucket's offset is the row count of
    the earlier buckets of the same group, a table of one row per bucket and
    group.  The bucket is a function of the row's key, so recomputation
    after a lost executor gives the same positions.  ``order`` should be a
    total order; rows tying on every order column get consecutive positions
    in no stated order.
    """
    group = group or []
    key = F.struct(*[F.col(g) for g in group], *order).alias("__k")
    keyed = df.select("*", key)
    total = keyed.count()
    nb = max(1, min(_partitions(df), -(-total // _MIN_BUCKET_ROWS)))
    bounds = _range_bounds(keyed, "__k", nb, total)
    ktype = keyed.schema["__k"].dataType
    if bounds:
        cuts = F.array(*[_literal(b, ktype) for b in bounds])
        bucket = F.size(F.filter(cuts, lambda b: b <= F.col("__k")))
    else:
        bucket = F.lit(0)
    tagged = keyed.withColumn("__b", bucket.cast("int"))
    counts = tagged.groupBy("__b", *group).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*group).orderBy("__b").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select("__b", *group, F.coalesce(F.sum("__n").over(before),
                                                      F.lit(0)).alias("__off"))
    within = Window.partitionBy("__b", *group).orderBy("__k")
    numbered = (tagged.repartition("__b")
                .withColumn("__r", F.row_number().over(within)))
    # At most (buckets + groups) rows: safe to broadcast.
    joined = numbered.join(F.broadcast(offsets), ["__b", *group])
    return joined.withColumn(out, (F.col("__off") + F.col("__r") - 1).cast("long")).drop(
        "__b", "__r", "__off", "__k")


def dense_ids(df: DataFrame, key: str, out: str = "id") -> DataFrame:
    """Ids 0..N-1 in ascending ``key`` order (binary string order for strings)."""
    return position_by(df, [F.col(key)], out=out)


def seeded_digest(key: str, seed: int | str) -> Column:
    """Lower-case hex MD5 of ``<seed>:<key>``: a seeded, uniform, reproducible order."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def sample_rows(df: DataFrame, key: str, n: int, seed: int | str = 42) -> DataFrame:
    """Exactly ``min(n, N)`` rows, without replacement, the same for the same seed.

    Rows are ranked by :func:`seeded_digest`, ties by key, and the smallest
    ``n`` are kept, so a smaller ``n`` always gives a subset.  ``n = 0`` keeps
    every row.  Small samples are one ordered take; large ones first count rows
    per digest prefix (a table of at most 65,536 rows) to find the cut, so
    the bulk of the sample never passes through one task.
    """
    if n < 0:
        raise ValueError("n must be >= 0")
    if n == 0:
        return df
    d = seeded_digest(key, seed)
    cols = df.columns
    if n <= _TAKE_LIMIT:
        return df.withColumn("__d", d).orderBy("__d", key).limit(n).select(*cols)
    tagged = df.withColumn("__d", d).withColumn("__b", F.substring("__d", 1, _PREFIX_HEX))
    buckets = sorted(tagged.groupBy("__b").count().collect(), key=lambda r: r["__b"])
    seen = 0
    cut = None
    for row in buckets:
        if seen + row["count"] >= n:
            cut = row["__b"]
            break
        seen += row["count"]
    if cut is None:
        return df
    whole = tagged.filter(F.col("__b") < cut)
    edge = tagged.filter(F.col("__b") == cut).orderBy("__d", key).limit(n - seen)
    return whole.unionByName(edge).select(*cols)


def limit_rows(df: DataFrame, n: int, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows; in ``order_by`` order when given, else in no stated order."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def split_sizes(n: int) -> tuple[int, int, int]:
    """Train, validation and test sizes: two halvings, the remainder going up."""
    r = n // 2
    return r // 2, r - r // 2, n - r


def split_nodes(df: DataFrame, key: str, seed: int | str = 42, out: str = "split",
                total: int | None = None) -> DataFrame:
    """Contiguous train / validation / test sets in seeded digest order."""
    n = df.count() if total is None else total
    train, val, _ = split_sizes(n)
    pos = position_by(df, [seeded_digest(key, seed), F.col(key)], out="__rank")
    label = (F.when(F.col("__rank") < train, "train")
             .when(F.col("__rank") < train + val, "validation")
             .otherwise("test"))
    return pos.withColumn(out, label).drop("__rank")


def factorize_columns(df: DataFrame, columns: list[str], order: list[str],
                      missing: str = "NA") -> DataFrame:
    """Replace each column by 0-based codes in order of first appearance.

    Nulls first become ``missing`` (so they share a code with a real
    ``missing`` value); values compare exactly.  The row order is ``order``.
    Codes are computed on the distinct (column, value) pairs, kept in memory,
    and joined back, so each join's small side is the number of distinct
    values of one column and the data is aggregated once.
    """
    if not columns:
        return df
    ordkey = F.struct(*[F.col(c) for c in order])
    cells = df.select(ordkey.alias("__ord"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"),
                 F.coalesce(F.col(c).cast("string"), F.lit(missing)).alias("value"))
        for c in columns])).alias("__cell")).select("__ord", "__cell.*")
    # One row per distinct (column, value): small, and read by the position
    # count, its sample and every join below, so it is aggregated once.
    firsts = cells.groupBy("column", "value").agg(F.min("__ord").alias("__first")).persist()
    codes = position_by(firsts, [F.col("__first"), F.col("value")], out="code",
                        group=["column"]).select("column", "value", "code").persist()
    out = df
    for c in columns:
        vals = codes.filter(F.col("column") == c).select(
            F.col("value").alias(f"__v_{c}"), F.col("code").cast("int").alias(f"__c_{c}"))
        out = out.join(vals, F.coalesce(F.col(c).cast("string"), F.lit(missing))
                       == F.col(f"__v_{c}"), "left")
    return out.select(*[F.col(f"__c_{c}").alias(c) if c in columns else F.col(c)
                        for c in df.columns])


def floor_fraction(f: float, n: int) -> int:
    """``floor(f * n)`` in exact decimal arithmetic, as the threshold rules state it."""
    return math.floor(Fraction(str(f)) * n)

"""Roll child tables up to one row per entity and align them on the entity key."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)


def is_number_type(dt: T.DataType) -> bool:
    """Integer, floating and decimal types (not booleans)."""
    return isinstance(dt, NUMERIC_TYPES)


def is_float_type(dt: T.DataType) -> bool:
    return isinstance(dt, (T.FloatType, T.DoubleType))


def present(c: str, dt: T.DataType) -> Column:
    """True where a cell is neither null nor a floating-point NaN."""
    col = F.col(c)
    if is_float_type(dt):
        return col.isNotNull() & ~F.isnan(col)
    return col.isNotNull()


def without_nan(c: str, dt: T.DataType) -> Column:
    col = F.col(c)
    if is_float_type(dt):
        return F.when(~F.isnan(col), col)
    return col


def restrict_to_keys(child: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Child rows whose key occurs in ``keys`` (a semi join; repeats stay)."""
    return child.join(keys.select(key), key, "left_semi").select(*child.columns)


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """The distinct non-null values of ``key``."""
    return df.select(key).filter(F.col(key).isNotNull()).distinct()


def mean_by_key(df: DataFrame, key: str, columns: list[str] | None = None,
                exclude: tuple[str, ...] = ("id",)) -> DataFrame:
    """Mean of every numeric column per key, skipping nulls and NaN.

    Booleans and ``exclude`` columns are not averaged.  Rows with a null key
    are dropped.  The aggregate is partial (map-side), so a hot key costs
    one row per partition in the shuffle.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    if columns is None:
        columns = [c for c in df.columns
                   if c != key and c not in exclude and is_number_type(fields[c])]
    return (df.filter(F.col(key).isNotNull())
            .groupBy(key)
            .agg(*[F.avg(without_nan(c, fields[c]).cast("double")).alias(c) for c in columns]))


def ordered_concat(value: str, order_by: list[str], sep: str = ", ") -> Column:
    """Non-null values joined by ``sep``, ordered by ``order_by`` then value.

    Null when no value is present.  Values are kept unchanged, repeats too.
    """
    entry = F.struct(*[F.col(o) for o in order_by], F.col(value).alias("__v"))
    items = F.array_sort(F.collect_list(F.when(F.col(value).isNotNull(), entry)))
    joined = F.array_join(F.transform(items, lambda s: s["__v"]), sep)
    return F.when(F.size(items) > 0, joined)


def concat_by_key(df: DataFrame, key: str, value: str, out: str | None = None,
                  order_by: tuple[str, ...] = ("id",), sep: str = ", ") -> DataFrame:
    """Each key's non-null ``value`` strings joined by ``sep`` in ``order_by`` order.

    One row per distinct non-null key; all-null gives null.  The string for a
    key is built in one task, since it is the output itself; the collected
    lists are combined map-side first.
    """
    order = [o for o in order_by if o in df.columns]
    return (df.filter(F.col(key).isNotNull())
            .groupBy(key)
            .agg(ordered_concat(value, order, sep).alias(out or value)))


@dataclass
class KeyCheck:
    rows: int
    distinct_keys: int
    null_keys: int
    has_key: bool

    @property
    def unique(self) -> bool:
        return (self.has_key and self.rows > 0 and self.null_keys == 0
                and self.distinct_keys == self.rows)


def key_check_frame(df: DataFrame, key: str) -> DataFrame:
    """One row: rows, distinct non-null keys and null keys of ``df``."""
    if key not in df.columns:
        return df.agg(F.count(F.lit(1)).alias("rows"),
                      F.lit(0).cast("long").alias("distinct_keys"),
                      F.lit(0).cast("long").alias("null_keys"))
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  F.count_distinct(F.col(key)).alias("distinct_keys"),
                  F.count_if(F.col(key).isNull()).alias("null_keys"))


def unique_key_checks(frames: list[DataFrame], key: str) -> list[KeyCheck]:
    """Key checks of several tables in one job."""
    if not frames:
        return []
    parts = [key_check_frame(f, key).select(F.lit(i).alias("__i"), "*")
             for i, f in enumerate(frames)]
    rows = {r["__i"]: r for r in reduce(lambda a, b: a.unionByName(b), parts).collect()}
    return [KeyCheck(int(rows[i]["rows"]), int(rows[i]["distinct_keys"]),
                     int(rows[i]["null_keys"]), key in f.columns)
            for i, f in enumerate(frames)]


def unique_key_check(df: DataFrame, key: str) -> KeyCheck:
    """Whether ``key`` is a usable key: non-empty table, column present, values non-null and distinct."""
    row = key_check_frame(df, key).first()
    return KeyCheck(int(row["rows"]), int(row["distinct_keys"]), int(row["null_keys"]),
                    key in df.columns)


def namespace_columns(df: DataFrame, table: str, key: str,
                      drop: tuple[str, ...] = ("id",),
                      name_columns: tuple[str, ...] = ("name", "names"),
                      keep: tuple[str, ...] = ()) -> DataFrame:
    """Columns named for a wide table: drop ``id``, call the name column after
    the table, and prefix every other non-key column with ``<table>_``.
    ``keep`` columns pass through unchanged."""
    out: list[Column] = []
    seen: set[str] = set()
    for c in df.columns:
        if c in drop:
            continue
        if c == key or c in keep:
            new = c
        else:
            base = table if c in name_columns else c
            new = f"{table}_{base}"
        if new in seen:
            raise ValueError(f"column name collision on {new!r} in table {table!r}")
        seen.add(new)
        out.append(F.col(c).alias(new))
    return df.select(*out)


def collapse_child(df: DataFrame, key: str, order_by: tuple[str, ...] = ("id",),
                   drop: tuple[str, ...] = ("id",), sep: str = ", ",
                   unique: bool | None = None) -> DataFrame:
    """One row per key.  A key-unique table passes unchanged (minus ``drop``).

    Otherwise strings are joined in ``order_by`` order, numbers averaged
    (nulls and NaN skipped) and other types dropped.  ``unique`` may declare
    the key's cardinality to skip the check job.
    """
    order = [o for o in order_by if o in df.columns]
    kept = [c for c in df.columns if c not in drop]
    if unique is None:
        unique = unique_key_check(df, key).unique
    if unique:
        return df.select(*kept)
    fields = {f.name: f.dataType for f in df.schema.fields}
    aggs: list[Column] = []
    for c in kept:
        if c == key:
            continue
        dt = fields[c]
        if isinstance(dt, T.StringType):
            aggs.append(ordered_concat(c, order, sep).alias(c))
        elif is_number_type(dt):
            aggs.append(F.avg(without_nan(c, dt).cast("double")).alias(c))
    if not aggs:
        return df.filter(F.col(key).isNotNull()).select(key).distinct()
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(*aggs)


def outer_merge(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Full outer equi-join on ``key``; the missing side is null."""
    return left.join(right, key, "full")


def align_on_key(frames: list[DataFrame], key: str, skip_empty: bool = True) -> DataFrame:
    """Align key-unique tables side by side, one row per key present in any.

    A spine of distinct keys is built once; each table is then left-joined
    to it, so the spine's partitioning on the key is reused by every join.
    Empty tables are skipped.
    """
    if skip_empty:
        frames = [f for f in frames if not f.isEmpty()]
    if not frames:
        raise ValueError("nothing to align")
    if len(frames) == 1:
        return frames[0]
    spine = reduce(lambda a, b: a.unionByName(b),
                   [f.select(key) for f in frames]).filter(F.col(key).isNotNull()).distinct()
    return reduce(lambda acc, f: acc.join(f, key, "left"), frames, spine)

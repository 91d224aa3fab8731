"""Groups of texts that share most of their five-word shingles, by an exact similarity join.

A text can only be linked if other texts share four fifths of its shingles.
A hash-chosen part of every text's shingles proves most texts to be alone.
The others' shingles are ordered by how many texts hold them, rarest first.
Two linked texts then share a shingle near the start of that order, which is
an index key if it is rare.  If it is frequent, so are all the shingles they
share, and somewhere in a longer prefix two of them follow each other in both
texts: for frequent shingles such neighbouring pairs are the keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_dir, remove_own_dir
from ..sources.catalog import read_table
from .buffers import GOLDEN, MIX_A, NOT_SPACE, mixed, slices, text_bytes, words
from .components import connected, stored, written

SHINGLE = 5
SLICE_BYTES = 1 << 20
#: A shingle held by more texts than this is frequent.
FREQUENT = 32
#: Bits that sum up a set: every shingle flips one.  Two sets differ in at least as many
#: shingles as bits, which rules most pairs out without a look at the sets.
MARKS = 1024
PACKED = [f"m{i}" for i in range(MARKS // 64)]


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """For each text, its distinct shingles as sorted 64-bit hashes."""
    raw, offsets = text_bytes(column)
    for i, j in slices(offsets, SLICE_BYTES):
        h, _, bounds = words(raw[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], NOT_SPACE)
        s = h[:max(0, h.size - SHINGLE + 1)].copy()
        for k in range(1, SHINGLE):
            s = (s ^ (s >> np.uint64(29))) * GOLDEN + h[k:k + s.size]
        s = mixed(s)
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a >= SHINGLE:
                yield np.unique(s[a:b - SHINGLE + 1])
            elif b > a:
                whole = 0
                for x in h[a:b].tolist():
                    whole = (whole * int(MIX_A) + x + 1) % (1 << 64)
                yield np.array([whole], np.uint64)
            else:
                yield s[:0]


def _lists(values: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, values)]).astype(np.int32)
    flat = np.concatenate([np.zeros(0, np.uint64), *values]).view(np.int64)
    return pa.ListArray.from_arrays(ends, pa.array(flat))


def _spare(n: Column | np.ndarray):
    """Shingles of a set of ``n`` that a linked text may lack: a fifth."""
    return n - (4 * n + 4) // 5


def _probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each set's size, and the probes: more than a linked text may lack, smallest hashes first."""
    for b in batches:
        sets = list(shingle_sets(b.column(2)))
        n = np.fromiter(map(len, sets), np.int64, len(sets))
        need = np.minimum(n, -(-n // 20))
        yield pa.RecordBatch.from_arrays(
            [b.column(0), b.column(1), pa.array(n), pa.array(need),
             _lists([s[:k] for s, k in zip(sets, _spare(n) + need)])],
            names=["doc_id", "node", "n", "need", "probes"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        sets = list(shingle_sets(b.column(1)))
        marks = np.zeros((len(sets), MARKS), np.uint8)
        for row, own in zip(marks, sets):
            row[:] = np.bincount((own % np.uint64(MARKS)).astype(np.int64), minlength=MARKS) & 1
        packed = np.packbits(marks, axis=1).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [b.column(0), _lists(sets), *map(pa.array, np.ascontiguousarray(packed.T))],
            names=["node", "shingles", *PACKED])


def _shared(rows: DataFrame, key: str) -> DataFrame:
    """Rows whose key is held by at least two nodes, with the number of holders."""
    # One exchange by key serves both the count and the join.  Later joins on the node would
    # filter one side alone and part the two, so the filter stands here.
    dealt = rows.where(F.col("node").isNotNull() & F.col(key).isNotNull()).repartition(key)
    held = dealt.groupBy(key).agg(F.count(F.lit(1)).alias("held"), F.min("node").alias("__a"),
                                  F.max("node").alias("__b")).where("__a <> __b")
    return dealt.join(held.select(key, "held").hint("shuffle_hash"), key)


def _index(sets: DataFrame) -> DataFrame:
    """Index keys of every set: ``key``, ``node``, ``n`` and how common its shingles are."""
    tokens = sets.select("node", F.explode("shingles").alias("token"))
    ranked = _shared(tokens, "token").groupBy("node").agg(
        F.array_sort(F.collect_set(F.struct("held", "token"))).alias("shared"))
    rows = ranked.join(sets.select("node", F.size("shingles").alias("n")), "node").withColumn(
        "own", F.col("n") - F.size("shared")).withColumn("common", F.aggregate(
            "shared", F.lit(0.0), lambda a, s: a + s.held) / F.col("n"))
    spare = F.expr("n - (4 * n + 4) div 5")
    # Shingles that no other text holds come first in the order, so the prefixes start there.
    near = F.slice("shared", 1, F.greatest(spare + 1 - F.col("own"), F.lit(0)))
    far = F.slice("shared", 1, F.greatest(spare + F.expr("n div 4") + 2 - F.col("own"), F.lit(0)))
    # The first shingle two linked texts share lies in the near prefix of both, so a text with
    # rare shingles alone in there needs no pairs.
    often = F.when(F.exists("near", lambda s: s.held > FREQUENT),
                   F.filter("far", lambda s: s.held > FREQUENT)).otherwise(F.slice("far", 1, 0))
    cut = rows.withColumns({"near": near, "far": far}).withColumn("often", often)
    single = F.transform(F.filter("near", lambda s: (s.held <= FREQUENT) | (F.col("n") == 1)),
                         lambda s: s.token)
    pairs = F.filter(F.transform("often", lambda s, i: F.when(
        i > 0, F.xxhash64(F.get("often", i - 1).token, s.token))), lambda k: k.isNotNull())
    return cut.select("node", "n", "common", F.explode(F.array_distinct(F.concat(single, pairs)))
                      .alias("key"))


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose sets have a Jaccard similarity of 0.8 or more."""
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    one = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    two = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    both = F.size(F.array_intersect("x", "y"))
    return (pairs.join(one, "a").join(two, "b")
            .select("a", "b", both.alias("both"), (F.size("x") + F.size("y")).alias("sum"))
            .where("100 * both >= 80 * (sum - both)").select("a", "b"))


def _comparable(n: str, m: str) -> Column:
    return (5 * F.least(n, m) >= 4 * F.greatest(n, m))


def near_duplicates(texts: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of texts linked by a Jaccard similarity of 0.8 or more, directly or in steps.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id of the
    group), ``text_hash`` and ``group_hash`` (the hash of one text of the group,
    null without words), one row for each row of the table.  Equal texts are
    one node of the search.  Null texts and texts without a word are alone,
    also among themselves.  Rows may repeat an id or lack one: a missing id is
    never the smallest, unless all of a group lack one.  An empty table gives
    no rows; other columns are ignored.
    """
    rows = texts.select(F.col(key).cast("long").alias("doc_id"), F.xxhash64(text).alias("node"),
                        F.col(text).alias("text"))
    spark = texts.sparkSession
    probed, indexed, waiting = (fresh_dir(spark, x) for x in ("probes", "index", "unsettled"))
    known = written(rows.mapInArrow(
        _probes, "doc_id long, node long, n long, need long, probes array<long>"), probed)
    # Texts that share enough of their probes with others; copies count once.
    probes = known.select("node", F.explode("probes").alias("probe"))
    need = known.groupBy("node").agg(F.sum("need").alias("need"), F.min("doc_id").alias("first"))
    maybe = (_shared(probes, "probe").groupBy("node").count().join(need, "node")
             .where("count >= need").select("node", "first"))
    chosen = rows.join(maybe.withColumnRenamed("node", "__n"), (F.col("node") == F.col("__n"))
                       & F.col("doc_id").eqNullSafe(F.col("first")), "left_semi")
    sets = stored(chosen.select("node", "text").mapInArrow(
        _sets, "node long, shingles array<long>, " + ", ".join(f"{m} long" for m in PACKED)).dropDuplicates(["node"]), "shingles")
    # The probes have done their work: only ids and sizes are needed from here on.
    known = stored(known.select("doc_id", "node", "n"), "sizes")
    remove_own_dir(spark, probed)
    index = written(_index(sets), indexed)

    # First, each holder of a key is compared with the one most like the others.
    pivot = index.groupBy("key").agg(F.max(F.struct("common", "node", "n")).alias("p"))
    stars = (index.join(pivot, "key").where((F.col("node") != F.col("p.node"))
                                           & _comparable("n", "p.n"))
             .select(F.col("node").alias("a"), F.col("p.node").alias("b")))
    links = stored(_linked(stars, sets), "near-links")
    groups = connected(links)
    # Then, under keys that still hold several groups, members of different groups.
    placed = index.join(groups, "node", "left").select(
        "key", "node", "n", F.coalesce("root", "node").alias("root"))
    mixed_keys = placed.groupBy("key").agg(F.min("root").alias("r1"), F.max("root").alias("r2")
                                           ).where("r1 <> r2").select("key")
    left = written(placed.join(mixed_keys, "key").join(sets.drop("shingles"), "node"), waiting)
    remove_own_dir(spark, indexed)
    other = left.select("key", F.col("node").alias("b"), F.col("n").alias("m"),
                        F.col("root").alias("s"), *[F.col(m).alias(f"o{m}") for m in PACKED])
    differ = reduce(add, [F.bit_count(F.col(m).bitwiseXOR(F.col(f"o{m}"))) for m in PACKED])
    # Linked sets differ in a ninth of their joint size at most.
    near = (left.node < other.b) & (left.root != other.s) & (9 * differ <= left.n + other.m)
    pairs = left.join(other, (left.key == other.key) & near & _comparable("n", "m")).select(
        F.col("node").alias("a"), "b")
    more = stored(_linked(pairs, sets), "near-links")
    remove_own_dir(spark, waiting)
    if not more.isEmpty():
        groups = connected(links.unionByName(more))

    named = known.join(groups, "node", "left").select(
        "doc_id", "node", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.coalesce("root", "node")).alias("root"))
    # Stored, so that the join below reads it from a shuffle of its own and can split a huge group.
    smallest = stored(named.where("root IS NOT NULL").groupBy("root").agg(
        F.min("doc_id").alias("least")), "smallest-ids")
    return named.join(smallest, "root", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("least"))
        .alias("component_id"), F.col("node").alias("text_hash"), F.col("root").alias("group_hash"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read_table(spark, root, "documents")).select(
        "doc_id", "n_shingles", "component_id")

"""Groups of near-equal embeddings, found by walking pruned neighbour graphs.

Equal vectors are one node.  Centres fitted on a bounded sample deal every
node to the two shards nearest to it, so shards overlap.  Each shard builds
its own neighbour lists; lists of one node from several shards are joined, and
every node then searches its shards over the joint lists: from medoids towards
itself and on through all vectors within the radius.  Pairs count once their
cosine is confirmed in double precision.  A sample of nodes compared with all
others audits the result; where too much was missed, the search is repeated
with more overlap.

A shard that grows too large for a task, as one group of similar vectors can,
is dealt into parts, and every two parts meet in a task.  Tasks return counts and
one link a node, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_dir, remove_own_dir
from ..sources.catalog import read_table
from .components import connected, stored, written
from .flat_graph import medoids, pruned_neighbours, range_search

LEAST_COSINE = 0.9
#: Nodes a centre is meant for, and the most centres (they are sent to every task).
SHARD = 4096
MOST_CENTRES = 1024
#: The sample that centres are fitted on, and rounds of fitting.
SAMPLE = 20_000
FITS = 8
#: Nodes of a shard that one task holds.
PART = 16_384
BREADTH = 24
#: Nodes compared with all others, and the share of their links that must have been found.
AUDITED = 1000
GOAL = 0.97
#: Rounding of single-precision scores, which pairs are first picked by.
MARGIN = 1e-4


def _finite(v: Column) -> Column:
    return F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def _units(column: pa.Array, kind: str) -> np.ndarray:
    """Packed vectors as rows of length one, in double precision."""
    data = b"".join(column.to_pylist())
    v = np.frombuffer(data, kind).reshape(len(column), -1).astype(np.float64)
    v = v / np.abs(v).max(axis=1, keepdims=True, initial=0)
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def _packed(vectors: DataFrame, key: str, vector: str) -> tuple[DataFrame, str]:
    """(``id``, ``vector`` as bytes) of every row, null where it can be compared with nothing."""
    element = dict(vectors.dtypes)[vector]
    kind = "<f4" if element == "array<float>" else "<f8"
    v = F.col(vector).cast("array<float>" if kind == "<f4" else "array<double>")
    usable = _finite(v) & F.exists(v, lambda x: x != 0)
    width = vectors.where(usable).agg(F.mode(F.size(v), deterministic=True)).first()[0] or 0
    # Adding zero turns a negative zero into zero, so that equal vectors have equal bytes.
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.when(
        usable & (F.size(v) == width), F.transform(v, lambda x: x + F.lit(0).cast("float")))
        .alias("v"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            raw = b.column(1).flatten().to_numpy(zero_copy_only=False).astype(kind).tobytes()
            step, at, out = width * int(kind[2]), 0, []
            for ok in b.column(1).is_valid().to_pylist():
                out.append(raw[at:at + step] if ok else None)
                at += step * ok
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(out, pa.binary())],
                                             names=["id", "vector"])

    return rows.mapInArrow(pack, "id long, vector binary"), kind


def fit_centres(units: np.ndarray, count: int) -> np.ndarray:
    """Directions around which the sample gathers."""
    centres = units[:count]
    for _ in range(FITS):
        total = np.zeros_like(centres)
        np.add.at(total, np.argmax(units @ centres.T, axis=1), units)
        size = np.linalg.norm(total, axis=1, keepdims=True)
        centres = np.where(size > 0, total / np.where(size > 0, size, 1), centres)
    return centres


def _members(nodes: DataFrame, centres: np.ndarray, overlap: int, kind: str) -> DataFrame:
    """Every node in its ``overlap`` nearest shards, which ``shards`` lists in order."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if not b.num_rows:
                continue
            score = _units(b.column(2), kind) @ centres.T
            near = np.sort(np.argpartition(-score, overlap - 1, axis=1)[:, :overlap], axis=1)
            row = pa.array(np.repeat(np.arange(b.num_rows), overlap))
            every = pa.array(near.astype(np.int32).tolist(), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(near.ravel().astype(np.int32)), every.take(row),
                 *(c.take(row) for c in b.columns)],
                names=["shard", "shards", "node", "copies", "vector"])

    return nodes.select("node", "copies", "vector").mapInArrow(
        deal, "shard int, shards array<int>, node long, copies long, vector binary")


def _neighbours(members: DataFrame, kind: str) -> DataFrame:
    """The joint neighbour list of every node over all shards that hold it."""
    def build(part: pa.Table) -> pa.Table:
        part = part.combine_chunks()
        ids = part["node"].to_numpy()
        near = pruned_neighbours(_units(part["vector"], kind).astype(np.float32))
        lists = pa.FixedSizeListArray.from_arrays(pa.array(ids[near].ravel()), near.shape[1])
        return pa.table({"node": part["node"], "near": lists.cast(pa.list_(pa.int64()))})

    lists = members.select("shard", "part", "node", "vector").groupBy("shard", "part").applyInArrow(
        build, "node long, near array<long>")
    return lists.groupBy("node").agg(
        F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))


def _local(ids: np.ndarray, near: pa.ChunkedArray) -> np.ndarray:
    """Neighbour lists as row numbers of this part, padded with the row itself."""
    near = near.combine_chunks()
    ends = np.asarray(near.offsets)
    size = np.diff(ends)
    owner = np.repeat(np.arange(len(ids)), size)
    order = np.argsort(ids)
    flat = near.flatten().to_numpy()
    at = order[np.minimum(np.searchsorted(ids, flat, sorter=order), len(ids) - 1)]
    out = np.tile(np.arange(len(ids))[:, None], (1, max(1, int(size.max(initial=0)))))
    out[owner, np.arange(len(flat)) - np.repeat(ends[:-1] - ends[0], size)] = np.where(
        ids[at] == flat, at, owner)
    return out


def _met(part: pa.Table, units: np.ndarray, held: np.ndarray, asks: np.ndarray, least: float,
         breadth: int) -> np.ndarray:
    """Row pairs that the rows ``asks`` meet on a walk through the rows ``held``."""
    if not (held.size and asks.size):
        return np.zeros((2, 0), np.int64)
    single = units[held].astype(np.float32)
    lists = _local(part["node"].to_numpy()[held], part["near"].take(pa.array(held)))
    r, v = range_search(single, lists, medoids(single), units[asks].astype(np.float32),
                        least - MARGIN, breadth)
    return np.stack([asks[r], held[v]])


def _lowest(pairs: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For every row, the smallest id that these pairs lead to."""
    low = ids.copy()
    while True:
        new = low.copy()
        np.minimum.at(new, pairs[0], low[pairs[1]])
        np.minimum.at(new, pairs[1], low[pairs[0]])
        if (new == low).all():
            return low
        low = new


def _links(members: DataFrame, lists: DataFrame, kind: str, least: float, breadth: int
           ) -> DataFrame:
    """What searches within the shards find, confirmed in double precision.

    One row for each node with links in a task: ``node``, ``others`` (copies of
    the nodes linked there) and ``low`` (the smallest node these links lead to).
    A pair that shares several shards counts in the first of them alone.
    """
    # Every two parts of a shard meet in one task.
    meets = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda i: F.struct(
        F.least("part", i).alias("one"), F.greatest("part", i).alias("two")))
    rows = members.join(lists, "node").select(
        "shard", "shards", "node", "copies", "vector", "near", "part", F.inline(meets))

    def search(part: pa.Table) -> pa.Table:
        part = part.combine_chunks()
        ids, units = part["node"].to_numpy(), _units(part["vector"], kind)
        shards = np.array(part["shards"].to_pylist())
        side = part["part"].to_numpy()
        one, two = (np.flatnonzero(side == part[c][0].as_py()) for c in ("one", "two"))
        pairs = _met(part, units, one, two, least, breadth)
        if part["one"][0] != part["two"][0]:
            pairs = np.hstack([pairs, _met(part, units, two, one, least, breadth)])
        pairs = np.unique(np.sort(pairs[:, pairs[0] != pairs[1]], axis=0), axis=1)
        sure = [np.zeros(0, bool)]
        for a, b in np.array_split(pairs, 1 + pairs.shape[1] // 100_000, axis=1):
            shared = np.where((shards[a][:, :, None] == shards[b][:, None, :]).any(axis=2),
                              shards[a], np.iinfo(np.int32).max).min(axis=1)
            sure.append((shared == part["shard"][0].as_py())
                        & (np.einsum("ij,ij->i", units[a], units[b]) >= least))
        pairs = pairs[:, np.concatenate(sure)]
        others, copies = np.zeros(len(ids), np.int64), part["copies"].to_numpy()
        np.add.at(others, pairs[0], copies[pairs[1]])
        np.add.at(others, pairs[1], copies[pairs[0]])
        linked = others > 0
        return pa.table({"node": ids[linked], "others": others[linked],
                         "low": _lowest(pairs, ids)[linked]})

    return rows.groupBy("shard", "one", "two").applyInArrow(
        search, "node long, others long, low long")


def _recall(nodes: DataFrame, counts: DataFrame, kind: str, least: float) -> float:
    """The share of links found, over a sample of nodes compared with all others."""
    some = nodes.orderBy(F.xxhash64("vector"), "node").select("node", "vector").limit(AUDITED).toArrow()
    ids, units = some["node"].to_numpy(), _units(some["vector"].combine_chunks(), kind)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        true = np.zeros(len(ids), np.int64)
        for b in batches:
            if b.num_rows:
                near = units @ _units(b.column(2), kind).T >= least
                near &= ids[:, None] != b.column(0).to_numpy()[None, :]
                true += near @ b.column(1).to_numpy()
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(true)], names=["node", "true"])

    true = nodes.select("node", "copies", "vector").mapInArrow(
        compare, "node long, true long").groupBy("node").agg(F.sum("true").alias("true"))
    row = true.join(counts, "node", "left").agg(F.sum("others"), F.sum("true")).first()
    return (row[0] or 0) / row[1] if row[1] else 1.0


def _counts(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.sum("others").alias("others"))


def near_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding",
                 least: float = LEAST_COSINE) -> DataFrame:
    """Link vectors with a cosine of at least ``least`` and name the groups they form.

    Returns one row for each row of the table: ``vec_id``, ``n_links`` (other
    rows linked directly), ``component_id`` (the smallest id reachable by
    links), ``kept`` (whether that is the row's own) and ``audited_recall``.
    Vectors that are null, zero, of an unusual length or hold a null or
    non-finite component are alone.  Rows may repeat a vector (they are
    linked) or an id; a missing id is never the smallest, unless all of a
    group lack one.  An empty table gives no rows; other columns are ignored.
    """
    spark = vectors.sparkSession
    packed, kind = _packed(vectors, key, vector)
    nodes = stored(packed.where("vector IS NOT NULL").groupBy("vector").agg(
        F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
        .withColumn("node", F.monotonically_increasing_id()), "vectors")
    total = nodes.count()
    sample = nodes.select("vector").orderBy(F.xxhash64("vector")).limit(SAMPLE).toArrow()
    wanted = min(MOST_CENTRES, max(1, -(-total // SHARD)))
    centres = fit_centres(_units(sample["vector"].combine_chunks(), kind), wanted) if total else None
    recall, overlap, breadth = 1.0, min(2, wanted), BREADTH
    links = spark.createDataFrame([], "node long, others long, low long")
    while total:
        folder = fresh_dir(spark, "vector-shards")
        dealt = written(_members(nodes, centres, overlap, kind), folder)
        # At most one row a centre.
        sizes = F.broadcast(dealt.groupBy("shard").agg(
            F.ceil(F.count(F.lit(1)) / PART).cast("int").alias("parts")))
        members = dealt.join(sizes, "shard").withColumn(
            "part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
        links = stored(_links(members, _neighbours(members, kind), kind, least, breadth),
                       "vector-links")
        remove_own_dir(spark, folder)
        recall = _recall(nodes, _counts(links), kind, least)
        if recall >= GOAL or overlap == wanted:
            break
        overlap, breadth = min(2 * overlap, wanted), 2 * breadth

    pairs = links.select(F.col("node").alias("a"), F.col("low").alias("b"))
    placed = nodes.select("node", "first", "copies", F.md5("vector").alias("digest")).join(
        connected(pairs), "node", "left").withColumn("root", F.coalesce("root", "node"))
    least_ids = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    known = stored(placed.join(least_ids, "root").join(_counts(links), "node", "left").select(
        "digest", "component_id", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1)
        .alias("n_links")), "vector-groups")
    found = packed.select("id", F.md5("vector").alias("digest")).join(known, "digest", "left")
    group = F.when(F.col("n_links").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return found.select(
        F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        group.alias("component_id"), F.col("id").eqNullSafe(group).alias("kept"),
        F.lit(recall).alias("audited_recall"))


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-equal group of every embedding."""
    return near_vectors(read_table(spark, root, "embeddings"))

"""Exact cosine links between vectors, found by comparing blocks of rows.

Rows are stored once in blocks.  A task holds one block and reads all blocks after each
other from that store, multiplying them tile by tile.  So every pair is compared, but no
vector travels between tasks, and what a row's links add up to leaves its task once.

The number of links itself grows with the square of the number of rows.  Sums over
neighbours therefore need no table of links: see :class:`Links`.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.vectors import as_doubles, unit, vector_sum
from ..session import fresh_dir, scratch_dir

#: Rows of a block at most.
BLOCK_SIZE = 32_768
#: Blocks that a table is cut into at least, if each then has this many rows.
LEAST_BLOCKS, LEAST_ROWS = 8, 1024
#: Parts that a block is stored in: each is compared by a task of its own.
PARTS = 4
#: Rows and columns of scores computed at a time, and pairs looked at in double precision.
TILE, SLICE = 2048, 100_000


def _block_count(rows: int, block_size: int) -> int:
    return max(1, math.ceil(rows / block_size), min(LEAST_BLOCKS, rows // LEAST_ROWS))


def _select(scores: np.ndarray, mode: str, threshold: float) -> np.ndarray:
    if mode == "abs_above":
        return np.abs(scores) > threshold
    if mode == "below":
        return scores < threshold
    if mode == "above":
        return scores > threshold
    raise ValueError(mode)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A column of lists of one length as rows of doubles."""
    lists = column.combine_chunks()
    sizes = np.diff(np.asarray(lists.offsets))
    if len(sizes) and (sizes != sizes[0]).any():
        raise ValueError("vectors differ in length")
    flat = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(sizes), sizes[0] if len(sizes) else 0)


def _units(x: np.ndarray) -> np.ndarray:
    """Rows of length 1; a zero row stays zero, so it scores 0 against anything."""
    norm = np.sqrt(np.einsum("ij,ij->i", x, x))[:, None]
    return np.where(norm > 0, x / np.where(norm > 0, norm, 1), x * 0.0)


def _cosines(x: np.ndarray, y: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The cosines of unit rows ``x[i]`` and ``y[j]`` in double precision."""
    out = np.empty(len(i))
    for at in range(0, len(i), SLICE):
        part = slice(at, at + SLICE)
        out[part] = np.einsum("ij,ij->i", x[i[part]], y[j[part]])
    return out


def _slack(width: int) -> float:
    """More than single precision can be wrong about a cosine."""
    return (width + 8) * 1.2e-7


def _tiles(x: np.ndarray, y: np.ndarray, mode: str, threshold: float, exact: bool
           ) -> Iterator[tuple[slice, slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Unit rows of ``x`` and ``y`` whose cosine passes.

    For each tile: its rows, its columns, and the places in it and cosine of every such pair.
    Single precision decides where it cannot be wrong; cosines are of double precision if ``exact``.
    """
    left, right = x.astype(np.float32), y.astype(np.float32)
    slack = _slack(x.shape[1]) * (1 if mode == "below" else -1)
    for i in range(0, len(x), TILE):
        rows = slice(i, min(i + TILE, len(x)))
        for j in range(0, len(y), TILE):
            cols = slice(j, min(j + TILE, len(y)))
            rough = left[rows] @ right[cols].T
            r, c = np.nonzero(_select(rough, mode, threshold + slack))
            cosine = rough[r, c].astype(np.float64)
            doubt = np.arange(len(r)) if exact else np.flatnonzero(
                ~_select(cosine, mode, threshold - slack))
            cosine[doubt] = _cosines(x[rows], y[cols], r[doubt], c[doubt])
            ok = np.ones(len(r), bool)
            ok[doubt] = _select(cosine[doubt], mode, threshold)
            yield rows, cols, r[ok], c[ok], cosine[ok]


def _as_bytes(batches: list[pa.RecordBatch]) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batches[0].schema) as out:
        for batch in batches:
            out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _stored(rows: DataFrame, parts: int) -> DataFrame:
    """Rows dealt evenly to ``parts`` partitions, each stored as one row with its number."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if held:
            yield pa.RecordBatch.from_arrays(
                [pa.array([TaskContext.get().partitionId()], pa.int32()),
                 pa.array([_as_bytes(held)], pa.binary())], names=["part", "body"])

    scratch_dir(rows.sparkSession)
    return rows.repartition(parts).mapInArrow(pack, "part int, body binary").checkpoint()


def _compared(ours: DataFrame, theirs: DataFrame, work: Callable, schema: str | T.StructType
              ) -> DataFrame:
    """What ``work`` yields for each stored part of ``ours``.

    It is given the part's number and table, and an iterator over those of all parts of
    ``theirs``, which are read one at a time.
    """
    def table(row) -> tuple[int, pa.Table]:
        return row.part, pa.ipc.open_stream(row.body).read_all()

    def run(pairs: Iterator[tuple]) -> Iterator[tuple[bytes]]:
        for _, met in groupby(pairs, key=lambda pair: pair[0].part):
            first = next(met)
            others = (table(pair[1]) for pair in chain([first], met))
            for batch in work(*table(first[0]), others):
                yield (_as_bytes([batch]),)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for body in batch.column(0):
                yield from pa.ipc.open_stream(body.as_buffer())

    # Every part of ours meets all of theirs in one task, which reads them from the store.
    found = ours.rdd.cartesian(theirs.rdd.coalesce(1)).mapPartitions(run)
    return ours.sparkSession.createDataFrame(found, "body binary").mapInArrow(unpack, schema)


class _Best:
    """The best ``k`` others of every row, among those added so far; ties go to smaller ids."""

    def __init__(self, rows: int, k: int) -> None:
        self.k, self.most = k, max(1_000_000, 4 * k * rows)
        self.floor = np.full(rows, -np.inf)
        self.held: list[tuple] = []
        self.size = 0

    def add(self, row: np.ndarray, other: np.ndarray, score: np.ndarray, value: np.ndarray) -> None:
        self.held.append((row, other, score, value))
        self.size += len(row)
        if self.size > self.most:
            self.found()

    def found(self) -> tuple[np.ndarray, ...]:
        """(row, other, score, value), in order."""
        if not self.held:
            return (np.empty(0, np.int64),) * 2 + (np.empty(0),) * 2
        row, other, score, value = (np.concatenate(x) for x in zip(*self.held))
        order = np.lexsort((other, -score, row))
        starts = np.flatnonzero(np.diff(row[order], prepend=-1))
        place = np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order)))
        last = order[place == self.k - 1]
        self.floor[row[last]] = score[last]
        order = order[place < self.k]
        self.held = [(row[order], other[order], score[order], value[order])]
        self.size = len(order)
        return self.held[0]


class Links:
    """The pairs of vectors whose cosine passes, found where they are used instead of stored.

    ``mode`` is ``abs_above`` (|cos| > t), ``above`` (cos > t) or ``below`` (cos < t).  Null
    vectors take part in no pair; zero vectors score 0.  A link counts in both directions.
    """

    def __init__(self, vectors: DataFrame, threshold: float, id_col: str = "vec_id",
                 vec_col: str = "embedding", mode: str = "abs_above",
                 block_size: int = BLOCK_SIZE, total: int | None = None) -> None:
        kind = vectors.select(vec_col).schema[0].dataType
        single = kind == T.ArrayType(T.FloatType(), kind.containsNull)
        self.rows = vectors.where(F.col(vec_col).isNotNull()).select(
            F.col(id_col).cast("long").alias("id"),
            (F.col(vec_col) if single else as_doubles(vec_col)).alias("v"))
        self.threshold, self.mode = threshold, mode
        self.blocks = _block_count(self.rows.count() if total is None else total, block_size)
        self._counts: DataFrame | None = None

    def visit(self, work: Callable, schema: str | T.StructType, nodes: DataFrame | None = None,
              exact: bool = False, once: bool = False) -> DataFrame:
        """What ``work`` yields for every part of the rows.

        It is given the part's table, its ids, and the tables it is compared with, each with the
        links from the part's rows to that table's (see ``_tiles``).  With ``once``, a link is
        found from one of its ends only.  ``nodes`` (id and further columns) adds columns.
        """
        rows = self.rows if nodes is None else self.rows.join(nodes, "id")
        mode, threshold, parts = self.mode, self.threshold, PARTS * self.blocks

        def run(number: int, part: pa.Table, others: Iterator[tuple[int, pa.Table]]
                ) -> Iterator[pa.RecordBatch]:
            ids, x = part["id"].to_numpy(), _units(_matrix(part["v"]))

            def links(other: int, theirs: pa.Table) -> Iterator[tuple]:
                their_ids = theirs["id"].to_numpy()
                for rows, cols, r, c, cosine in _tiles(x, _units(_matrix(theirs["v"])), mode,
                                                       threshold, exact):
                    ok = ids[rows][r] != their_ids[cols][c]
                    if once and other == number:
                        ok &= r + rows.start < c + cols.start
                    yield rows, cols, r[ok], c[ok], cosine[ok]

            def mine(other: int) -> bool:
                # Each part compares itself with the half of the others that follows it in a ring.
                ahead = 2 * ((other - number) % parts)
                return ahead < parts or ahead == parts and number < other

            yield from work(part, ids, ((theirs, links(other, theirs)) for other, theirs in others
                                        if not once or mine(other)))

        stored = _stored(rows, parts)
        return _compared(stored, stored, run, schema)

    def pairs(self) -> DataFrame:
        """Every link once: ``src`` < ``dst`` and ``weight``, the signed cosine."""
        def work(_: pa.Table, ids: np.ndarray, met: Iterator) -> Iterator[pa.RecordBatch]:
            for theirs, links in met:
                their_ids = theirs["id"].to_numpy()
                for rows, cols, r, c, cosine in links:
                    a, b = ids[rows][r], their_ids[cols][c]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b)), pa.array(cosine)],
                        names=["src", "dst", "weight"])

        return self.visit(work, "src long, dst long, weight double", exact=True, once=True)

    def counts(self) -> DataFrame:
        """(id, n): how many links each linked row has; found once and stored."""
        def work(_: pa.Table, ids: np.ndarray, met: Iterator) -> Iterator[pa.RecordBatch]:
            n = np.zeros(len(ids), np.int64)
            for _, links in met:
                for rows, _, r, _, _ in links:
                    n[rows] += np.bincount(r, minlength=rows.stop - rows.start)
            yield pa.RecordBatch.from_arrays([pa.array(ids[n > 0]), pa.array(n[n > 0])],
                                             names=["id", "n"])

        if self._counts is None:
            spark = self.rows.sparkSession
            folder = fresh_dir(spark, "link-counts")
            self.visit(work, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).write.parquet(folder)
            self._counts = spark.read.schema("id long, n long").parquet(folder)
        return self._counts

    def sums(self, nodes: DataFrame, id_col: str, value: str) -> DataFrame:
        """(id, total): the vectors ``value`` of each row's neighbours, added up."""
        def work(part: pa.Table, ids: np.ndarray, met: Iterator) -> Iterator[pa.RecordBatch]:
            total, linked = np.zeros_like(_matrix(part["value"])), np.zeros(len(ids), bool)
            for theirs, links in met:
                x = _matrix(theirs["value"])
                for rows, cols, r, c, _ in links:
                    near = np.zeros((rows.stop - rows.start, cols.stop - cols.start))
                    near[r, c] = 1.0
                    total[rows] += near @ x[cols]
                    linked[r + rows.start] = True
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), _lists(total[linked])],
                                             names=["id", "total"])

        values = nodes.groupBy(F.col(id_col).cast("long").alias("id")).agg(
            vector_sum(value).alias("value"))
        return self.visit(work, "id long, total array<double>", values).groupBy("id").agg(
            vector_sum("total").alias("total"))

    def attended(self, nodes: DataFrame, id_col: str, own: str, other: str, value: str | None,
                 slope: float) -> DataFrame:
        """The softmax over each row's neighbours, before it is divided: (id, top, share, total).

        The score of j for i is LeakyReLU(own_i + other_j).  ``top`` is the highest score,
        ``share`` the sum of exp(score - top), and ``total`` that of exp(score - top) * value_j.
        A row with a neighbour has one such row.
        """
        def work(part: pa.Table, ids: np.ndarray, met: Iterator) -> Iterator[pa.RecordBatch]:
            takes, total = part["takes"].to_numpy(), np.zeros_like(_matrix(part["value"]))
            top, share = np.full(len(ids), -np.inf), np.zeros(len(ids))
            for theirs, links in met:
                x, gives = _matrix(theirs["value"]), theirs["gives"].to_numpy()
                for rows, cols, r, c, _ in links:
                    if not len(r):
                        continue
                    e = takes[rows][r] + gives[cols][c]
                    e = np.where(e > 0, e, slope * e)
                    score = np.full((rows.stop - rows.start, cols.stop - cols.start), -np.inf)
                    score[r, c] = e
                    high = np.maximum(top[rows], score.max(axis=1))
                    some = high > -np.inf
                    shrunk = np.exp(np.where(some, top[rows], 0) - np.where(some, high, 0))
                    score[:] = 0
                    score[r, c] = np.exp(e - high[r])
                    share[rows] = share[rows] * shrunk + score.sum(axis=1)
                    total[rows] = total[rows] * shrunk[:, None] + score @ x[cols]
                    top[rows] = high
            some = share > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[some]), pa.array(top[some]), pa.array(share[some]), _lists(total[some])],
                names=["id", "top", "share", "total"])

        none = F.array().cast("array<double>")
        return self.visit(work, "id long, top double, share double, total array<double>", nodes.select(
            F.col(id_col).cast("long").alias("id"), F.col(own).alias("takes"), F.col(other).alias("gives"),
            (F.col(value) if value else none).alias("value")))

    def weights(self, nodes: DataFrame, id_col: str, own: str, other: str, logs: str, slope: float
                ) -> DataFrame:
        """(id, neighbor_id, head, weight): exp(LeakyReLU(own_i + other_j) - logs_i) for every link.

        The three columns hold one number for each head.
        """
        def work(part: pa.Table, ids: np.ndarray, met: Iterator) -> Iterator[pa.RecordBatch]:
            takes, logs_of = _matrix(part["takes"]), _matrix(part["logs"])
            for theirs, links in met:
                gives, their_ids = _matrix(theirs["gives"]), theirs["id"].to_numpy()
                for rows, cols, r, c, _ in links:
                    i, j = r + rows.start, c + cols.start
                    for h in range(takes.shape[1]):
                        e = takes[i, h] + gives[j, h]
                        weight = np.exp(np.where(e > 0, e, slope * e) - logs_of[i, h])
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(ids[i]), pa.array(their_ids[j]),
                             pa.array(np.full(len(i), h, np.int32)), pa.array(weight)],
                            names=["id", "neighbor_id", "head", "weight"])

        return self.visit(work, "id long, neighbor_id long, head int, weight double", nodes.select(
            F.col(id_col).cast("long").alias("id"), F.col(own).alias("takes"),
            F.col(other).alias("gives"), F.col(logs).alias("logs")))


def _lists(x: np.ndarray) -> pa.Array:
    ends = np.arange(len(x) + 1, dtype=np.int32) * x.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x.ravel()))


def similarity_edges(vectors: DataFrame, threshold: float, id_col: str = "vec_id",
                     vec_col: str = "embedding", mode: str = "abs_above",
                     block_size: int = BLOCK_SIZE, total: int | None = None) -> DataFrame:
    """Pairs src < dst whose cosine passes: ``abs_above`` (|cos| > t),
    ``above`` (cos > t) or ``below`` (cos < t).  ``weight`` is the signed cosine.

    Null vectors take part in no pair; zero vectors score 0.
    """
    return Links(vectors, threshold, id_col, vec_col, mode, block_size, total).pairs()


def top_k_similar(vectors: DataFrame, k: int, threshold: float, id_col: str = "vec_id",
                  vec_col: str = "embedding", block_size: int = BLOCK_SIZE,
                  total: int | None = None) -> DataFrame:
    """For each vector, its ``k`` nearest others by |cosine| > t, ties by smaller id.

    A row is compared with all others in one task, which keeps only its best ``k``.
    """
    def work(_: pa.Table, ids: np.ndarray, met: Iterator) -> Iterator[pa.RecordBatch]:
        best = _Best(len(ids), k)
        for theirs, links in met:
            their_ids = theirs["id"].to_numpy()
            for rows, cols, r, c, cosine in links:
                size = np.abs(cosine)
                near = size >= best.floor[rows][r]
                best.add(r[near] + rows.start, their_ids[cols][c[near]], size[near], cosine[near])
        row, other, _, cosine = best.found()
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[row]), pa.array(other), pa.array(cosine)], names=["vec_id", "other_id", "cosine"])

    cands = Links(vectors, threshold, id_col, vec_col, "abs_above", block_size, total).visit(
        work, "vec_id long, other_id long, cosine double", exact=True)
    w = Window.partitionBy("vec_id").orderBy(F.abs(F.col("cosine")).desc(), F.col("other_id"))
    ranked = cands.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= k).select("vec_id", "rank", "other_id", "cosine")


def nearest_stored(new: DataFrame, stored: DataFrame, k: int, new_id: str, stored_id: str,
                   vec_col: str = "vector", block_size: int = BLOCK_SIZE) -> DataFrame:
    """(new_id, rank, stored_id, cosine): the ``k`` rows of ``stored`` most similar to each new row.

    Ranked by signed cosine to 12 places, ties by smaller ``stored_id``; zero vectors
    score 0.  Ids are text and must be unique, and the two columns named differently.  A new
    row is compared with all stored ones in one task, which keeps only its best ``k``.
    """
    def blocked(df: DataFrame, id_col: str) -> DataFrame:
        rows = df.where(F.col(vec_col).isNotNull()).select(
            F.col(id_col).cast("string").alias("id"), unit(as_doubles(vec_col)).alias("v"))
        return _stored(rows, PARTS * _block_count(rows.count(), block_size))

    def best(_: int, ours: pa.Table, others: Iterator[tuple[int, pa.Table]]) -> Iterator[pa.RecordBatch]:
        x = _matrix(ours["v"])
        x_single, slack = x.astype(np.float32), _slack(x.shape[1])
        near = _Best(len(x), k)
        for _, theirs in others:
            y, ids = _matrix(theirs["v"]), theirs["id"].to_numpy().astype(str)
            y_single = y.astype(np.float32)
            for i in range(0, len(x), TILE):
                for j in range(0, len(y), TILE):
                    rough = x_single[i:i + TILE] @ y_single[j:j + TILE].T
                    floor = near.floor[i:i + TILE]
                    if rough.shape[1] > k and np.isinf(floor).any():
                        np.maximum(floor, np.partition(rough, -k, axis=1)[:, -k] - slack, out=floor)
                    r, c = np.nonzero(rough >= (floor - slack)[:, None])
                    r, c = r + i, c + j
                    cosine = np.round(np.clip(_cosines(x, y, r, c), -1, 1), 12)
                    near.add(r, ids[c], cosine, cosine)
        row, other, _, cosine = near.found()
        yield pa.RecordBatch.from_arrays(
            [ours["id"].combine_chunks().take(pa.array(row)), pa.array(other.tolist(), pa.string()),
             pa.array(cosine)], names=[new_id, stored_id, "cosine"])

    found = _compared(blocked(new, new_id), blocked(stored, stored_id), best,
                      f"`{new_id}` string, `{stored_id}` string, cosine double")
    order = Window.partitionBy(new_id).orderBy(F.desc("cosine"), stored_id)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        new_id, "rank", stored_id, "cosine")

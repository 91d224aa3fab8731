"""Compressed embeddings: each part of a vector is replaced by the nearest of a few patterns.

Components become integers, so every result is exact and the same on any
cluster.  The parts of one position are sorted along a Hilbert curve and cut
into flat blocks, each stored with its bounding box and its sum.  In a round
of fitting, the distances from a pattern to a box rule out most patterns for
a whole block: those further from every point of the box than another pattern
is from any.  Only the short list left is compared with the block's points, and
a list of one takes the whole block by its stored sum.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.catalog import read_table
from .components import stored

PARTS = 16
ENTRIES = 64
ROUNDS = 2
#: Steps of the integer grid in one unit.
GRID = 256
#: Components from here on would overflow exact 64-bit distances.
TOO_LARGE = 1 << 20
#: Points of a block.
BLOCK = 256
#: Bits of a curve index.
CURVE_BITS = 60


def curve_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions on the Hilbert curve of grid points (rows) with ``bits`` bits a coordinate.

    The transform of coordinates follows Skilling, "Programming the Hilbert curve" (2004).
    """
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        for i in range(n):
            high = (x[i] & q) > 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] ^= np.where(high, q - 1, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        turn ^= np.where((x[n - 1] & q) > 0, q - 1, 0)
    x ^= turn
    out = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            out = (out << 1) | ((x[i] >> b) & 1)
    return out


def _grid_rows(vectors: DataFrame, key: str, vector: str, label: str) -> DataFrame:
    """(``row``, ``vec_id``, ``label``, ``v``): usable vectors as integers."""
    v = F.col(vector).cast("array<double>")
    usable = (F.size(v) > 0) & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x)
                                        & (F.abs(x) < float("inf")))
    whole = F.transform(v, lambda x: F.when(F.abs(x) < TOO_LARGE, F.floor(x * GRID)).otherwise(
        F.raise_error(F.lit(f"a vector component of {TOO_LARGE} or more cannot be coded"))))
    return vectors.where(usable).select(
        F.monotonically_increasing_id().alias("row"), F.col(key).cast("long").alias("vec_id"),
        F.col(label).alias("label"), whole.alias("v"))


def _points(rows: DataFrame, parts: int, width: int, low: int, high: int) -> DataFrame:
    """One row for each part of each vector: ``part``, ``curve``, ``row``, ``point``."""
    used = min(width, CURVE_BITS)
    span = int(high - low).bit_length()
    bits = max(1, min(CURVE_BITS // used, span))
    shift = max(0, span - bits)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            v = b.column(1).flatten().to_numpy().reshape(-1, width)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.tile(np.arange(parts, dtype=np.int32), b.num_rows)),
                 pa.array(curve_index((v[:, :used] - low) >> shift, bits)),
                 pa.array(np.repeat(b.column(0).to_numpy(), parts)),
                 pa.FixedSizeListArray.from_arrays(pa.array(v.ravel()), width).cast(
                     pa.list_(pa.int64()))],
                names=["part", "curve", "row", "point"])

    return rows.select("row", "v").mapInArrow(
        cut, "part int, curve long, row long, point array<long>")


def _blocks(points: DataFrame, width: int) -> DataFrame:
    """Flat blocks of neighbouring points: ``part``, ``n``, ``low``, ``high``, ``total`` and the
    packed ``rows`` and ``points``."""
    # The row number ends the order, so that a place with very many points can be divided.
    order = ["part", "curve", "row"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            part = b.column(0).to_numpy()
            points = b.column(3).flatten().to_numpy().reshape(-1, width)
            rows = b.column(2).to_numpy()
            first = np.flatnonzero(np.diff(part, prepend=-1))
            starts = [s for i, j in zip(first, np.append(first[1:], len(part)))
                      for s in range(i, j, BLOCK)]
            if not starts:
                continue
            ends = [*starts[1:], len(part)]
            box = [f.reduceat(points, starts, axis=0).tolist()
                   for f in (np.minimum, np.maximum, np.add)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(part[starts]), pa.array(np.subtract(ends, starts)),
                 *(pa.array(x, pa.list_(pa.int64())) for x in box),
                 pa.array([rows[i:j].tobytes() for i, j in zip(starts, ends)]),
                 pa.array([points[i:j].astype("<i4").tobytes() for i, j in zip(starts, ends)])],
                names=["part", "n", "low", "high", "total", "rows", "points"])

    return points.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        pack, "part int, n long, low array<long>, high array<long>, total array<long>, "
              "rows binary, points binary")


def short_lists(low: np.ndarray, high: np.ndarray, book: np.ndarray) -> np.ndarray:
    """For each box (rows), which patterns can be the nearest of some point in it."""
    under, over = low[:, None, :] - book, book - high[:, None, :]
    nearest = (np.maximum(np.maximum(under, over), 0) ** 2).sum(axis=2)
    furthest = (np.maximum(-under, -over) ** 2).sum(axis=2)
    return nearest <= furthest.min(axis=1, keepdims=True)


def nearest_entries(points: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first nearest pattern of every point, and its squared distance, in whole numbers."""
    d = np.zeros((len(points), len(book)), np.int64)
    for i in range(points.shape[1]):
        d += (points[:, i, None] - book[None, :, i]) ** 2
    best = d.argmin(axis=1)
    return best, d[np.arange(len(d)), best]


def _listed(batch: pa.RecordBatch, books: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Every block's row number and the numbers of its patterns."""
    part = batch.column("part").to_numpy()
    low, high = (np.array(batch.column(c).to_pylist(), np.int64) for c in ("low", "high"))
    for p in np.unique(part):
        own = np.flatnonzero(part == p)
        for k, may in zip(own, short_lists(low[own], high[own], books[p])):
            yield int(k), np.flatnonzero(may)


def _block_points(batch: pa.RecordBatch, k: int, width: int) -> np.ndarray:
    return np.frombuffer(batch.column("points")[k].as_py(), "<i4").reshape(-1, width).astype(np.int64)


def _refitted(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """The patterns after one round: each becomes the rounded-down mean of the parts it is
    nearest to; a pattern without any stays."""
    count, width = books.shape[1:]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(books), count, width + 1), np.int64)
        for b in batches:
            part, n = b.column("part").to_numpy(), b.column("n").to_numpy()
            sums = b.column("total")
            for k, may in _listed(b, books):
                own = total[part[k]]
                if may.size == 1:
                    own[may[0]] += [n[k], *sums[k].as_py()]
                else:
                    points = _block_points(b, k, width)
                    best, _ = nearest_entries(points, books[part[k]][may])
                    np.add.at(own, may[best], np.column_stack([np.ones_like(best), points]))
        p, e = np.nonzero(total[:, :, 0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(p.astype(np.int32)), pa.array(e.astype(np.int32)),
             pa.array(total[p, e].tolist(), pa.list_(pa.int64()))], names=["part", "entry", "total"])

    sums = blocks.mapInArrow(assign, "part int, entry int, total array<long>").select(
        "part", "entry", F.posexplode("total")).groupBy("part", "entry", "pos").agg(
        F.sum(F.col("col").cast("decimal(28,0)")).alias("total"))
    # One row for each component of a pattern, and one for its number of parts.
    found = {(r.part, r.entry, r.pos): int(r.total) for r in sums.collect()}
    new = books.copy()
    for (p, e, i), total in found.items():
        if i:
            new[p, e, i - 1] = total // found[p, e, 0]
    return new


def _codes(blocks: DataFrame, books: np.ndarray) -> DataFrame:
    """(``row``, ``code``, ``error``): each vector's patterns in part order, two digits each."""
    width = books.shape[2]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            part = b.column("part").to_numpy()
            for k, may in _listed(b, books):
                best, far = nearest_entries(_block_points(b, k, width), books[part[k]][may])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.frombuffer(b.column("rows")[k].as_py(), np.int64)),
                     pa.array(np.full(best.size, part[k], np.int32)),
                     pa.array(may[best].astype(np.int32)), pa.array(far)],
                    names=["row", "part", "entry", "far"])

    coded = blocks.mapInArrow(assign, "row long, part int, entry int, far long")
    digits = F.transform(F.array_sort(F.collect_list(F.struct("part", "entry"))),
                         lambda s: F.lpad(F.lower(F.hex(s.entry)), 2, "0"))
    return coded.groupBy("row").agg(F.concat_ws("", digits).alias("code"),
                                    F.sum("far").alias("error"))


def vector_codes(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding",
                 label: str = "label", parts: int = PARTS, entries: int = ENTRIES,
                 rounds: int = ROUNDS) -> DataFrame:
    """Code every vector by the nearest pattern of each of its ``parts`` equal parts.

    Patterns start as the parts of the vectors with the smallest ids (equal
    ids: by their components) and are refitted in ``rounds`` rounds over all
    vectors.  Returns ``vec_id``, ``code``, ``error`` (squared distance to the
    patterns, on the grid), ``label_error`` (summed over equal labels, nulls
    together) and ``codebooks_sha256``.  Rows whose vector is null, empty or
    holds a null or non-finite component are left out; repeated rows are coded
    alike; an empty table gives no rows; other columns are ignored.  All
    vectors must have one length that ``parts`` divides.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has two hexadecimal digits: 1 to 256 patterns")
    rows = stored(_grid_rows(vectors, key, vector, label), "grid-vectors")
    span = rows.agg(F.min(F.size("v")).alias("least"), F.max(F.size("v")).alias("most"),
                    F.min(F.array_min("v")).alias("low"), F.max(F.array_max("v")).alias("high")).first()
    length = span.most or parts
    if length % parts or span.least not in (None, length):
        raise ValueError(f"vectors of {span.least} to {length} components have no {parts} equal parts")
    width = length // parts
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "v").select("v").limit(entries).collect()
    books = np.array([r.v for r in first], np.int64).reshape(-1, parts, width).transpose(1, 0, 2)
    blocks = stored(_blocks(_points(rows, parts, width, span.low or 0, span.high or 0), width),
                    "vector-blocks")
    for _ in range(rounds if first else 0):
        books = _refitted(blocks, books)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    coded = stored(rows.select("row", "vec_id", "label").join(_codes(blocks, books), "row"),
                   "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("other")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("other"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """The code of every embedding."""
    return vector_codes(read_table(spark, root, "embeddings"))

"""Exact phrases and near matches of test items in a training corpus, by a positional index.

The corpus is indexed in segments of whole documents: for each distinct
word of a segment, the sorted positions where it stands.  A phrase is
looked up from its rarest word: that word's positions, shifted to the start
of the phrase, are intersected with those of the next rarest, and so on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_dir
from ..sources.catalog import read_table
from .buffers import ALPHANUMERIC, slices, text_bytes, words

#: Words in a phrase that count as a leak.
PHRASE_WORDS = 10
#: Free positions between documents; no longer phrase can be looked up.
GAP = 64
SEGMENT_BYTES = 4 << 20
#: Bytes of test items that are searched for in one pass over the index.
PASS_BYTES = 32 << 20
INDEX = ("doc_ids array<long>, n_words array<long>, terms binary, counts binary, "
         "positions binary")


def _positions(bounds: np.ndarray) -> np.ndarray:
    """Where each document's words begin, with a gap after each document."""
    return bounds[:-1] + GAP * np.arange(len(bounds) - 1)


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        raw, offsets = text_bytes(b.column(1))
        for i, j in slices(offsets, SEGMENT_BYTES):
            h, _, bounds = words(raw[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i],
                                 ALPHANUMERIC)
            n = np.diff(bounds)
            at = np.arange(h.size) + GAP * np.repeat(np.arange(j - i), n)
            order = np.argsort(h, kind="stable")
            h, at = h[order], at[order]
            new = np.flatnonzero(np.concatenate([[h.size > 0], h[1:] != h[:-1]])[:h.size])
            counts = np.diff(np.append(new, h.size))
            step = np.diff(at, prepend=0)
            step[new] = at[new]
            yield pa.RecordBatch.from_arrays(
                [pa.array([b.column(0).slice(i, j - i).to_pylist()], pa.list_(pa.int64())),
                 pa.array([n], pa.list_(pa.int64())),
                 *(pa.array([x.tobytes()], pa.binary())
                   for x in (h[new], counts.astype(np.uint32), step.astype(np.uint32)))],
                names=["doc_ids", "n_words", "terms", "counts", "positions"])


def write_index(texts: DataFrame, folder: str, key: str = "doc_id", text: str = "text"
                ) -> DataFrame:
    """Store the index of all whole texts as a table in ``folder``, and return that table.

    Words are runs of ASCII letters, digits and non-ASCII characters, with
    A-Z in lower case.  Null texts have no words.  A row is a segment of
    documents, numbered in the column ``segment``.
    """
    rows = texts.select(F.col(key).cast("long"), text)
    (rows.mapInArrow(_segments, INDEX).withColumn("segment", F.monotonically_increasing_id())
     .write.option("compression", "zstd").parquet(folder))
    return texts.sparkSession.read.parquet(folder)


class Segment:
    """One row of the index, unpacked for lookups."""

    def __init__(self, n_words, terms: bytes, counts: bytes, steps: bytes) -> None:
        self.n_words = np.asarray(n_words, np.int64)
        self.first = _positions(np.concatenate([[0], np.cumsum(self.n_words)]))
        self.terms = np.frombuffer(terms, np.uint64)
        self.counts = np.frombuffer(counts, np.uint32).astype(np.int64)
        self.begin = np.concatenate([[0], np.cumsum(self.counts)])
        self.steps = np.frombuffer(steps, np.uint32)

    def postings(self, term: int) -> np.ndarray:
        """The sorted positions of a term, given by its number in this segment."""
        return np.cumsum(self.steps[self.begin[term]:self.begin[term + 1]], dtype=np.int64)

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The numbers of words in this segment; -1 for absent words."""
        if not self.terms.size:
            return np.full(hashes.shape, -1)
        at = np.minimum(np.searchsorted(self.terms, hashes), self.terms.size - 1)
        return np.where(self.terms[at] == hashes, at, -1)

    def phrase(self, terms: np.ndarray, cache: dict[int, np.ndarray]) -> np.ndarray:
        """Positions where the terms stand one after the other."""
        found = None
        for k in np.argsort(self.counts[terms], kind="stable"):
            t = int(terms[k])
            if t not in cache:
                cache[t] = self.postings(t)
            if found is None:
                found = cache[t] - k
            else:
                at = np.searchsorted(cache[t], found + k)
                found = found[(at < cache[t].size)
                              & (cache[t][np.minimum(at, cache[t].size - 1)] == found + k)]
            if not found.size:
                break
        return found

    def near(self, terms: np.ndarray, span: int, cache: dict[int, np.ndarray]) -> np.ndarray:
        """Positions of the rarest term that have every other term at most ``span`` words away."""
        order = np.unique(terms)
        order = order[np.argsort(self.counts[order], kind="stable")]
        for t in map(int, order):
            if t not in cache:
                cache[t] = self.postings(t)
        found = cache[int(order[0])]
        for t in map(int, order[1:]):
            at = np.searchsorted(cache[t], found - span)
            found = found[(at < cache[t].size)
                          & (cache[t][np.minimum(at, cache[t].size - 1)] <= found + span)]
        return found


def _phrases(texts: pa.Array, n: int) -> list[tuple[int, np.ndarray]]:
    """Each text's runs of ``n`` words (all its words, if fewer), as ``(text, word hashes)``."""
    raw, offsets = text_bytes(texts)
    h, _, bounds = words(raw, offsets, ALPHANUMERIC)
    out = []
    for i in range(len(texts)):
        own = h[bounds[i]:bounds[i + 1]]
        if own.size:
            runs = {own[k:k + n].tobytes() for k in range(max(1, own.size - n + 1))}
            out += [(i, np.frombuffer(r, np.uint64)) for r in sorted(runs)]
    return out


def find_phrases(index: DataFrame, items: DataFrame, key: str = "item_id", text: str = "text",
                 phrase_words: int = PHRASE_WORDS, span: int | None = None) -> DataFrame:
    """Where phrases of the items occur in the indexed texts.

    One row for each document, item and unbroken stretch of matched words:
    ``segment``, ``doc`` (its number there), ``item_id`` (as text, null as
    empty text), ``first`` and ``last`` word.  With ``span``, the words of a
    phrase may stand in any order, at most ``span`` words from its rarest
    one, whose position is returned.  Items are sent to the workers in parts
    of bounded size, each part a pass over the index.
    """
    if not 1 <= phrase_words <= GAP or (span or 0) > GAP:
        raise ValueError(f"phrases and spans are limited to {GAP} words")
    rows = items.select(F.coalesce(F.col(key).cast("string"), F.lit("")).alias("k"),
                        F.col(text).alias("t")).where(F.col("t").isNotNull())
    size = rows.agg(F.coalesce(F.sum(F.octet_length("t")), F.lit(0))).first()[0]
    parts = max(1, -(-size // PASS_BYTES))
    found = None
    for part in range(parts):
        own = rows.where(F.pmod(F.xxhash64("k", "t"), F.lit(parts)) == part).toArrow()
        keys = own.column("k").to_pylist()
        phrases = _phrases(own.column("t").combine_chunks(), phrase_words) if keys else []
        one = _search(index, keys, phrases, span)
        found = one if found is None else found.unionByName(one)
    return found


def _search(index: DataFrame, keys: list[str], phrases: list, span: int | None) -> DataFrame:
    terms = np.unique(np.concatenate([p for _, p in phrases])) if phrases else np.zeros(0, np.uint64)
    phrases = [(i, np.searchsorted(terms, p)) for i, p in phrases]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for name, n_words, *packed in zip(*(c.to_pylist() for c in b.columns)):
                s, cache, hits = Segment(n_words, *packed), {}, {}
                number = s.numbers(terms)
                for item, phrase in phrases:
                    own = number[phrase]
                    if (own < 0).any():
                        continue
                    at = s.phrase(own, cache) if span is None else s.near(own, span, cache)
                    if at.size:
                        wide = len(phrase) if span is None else 1
                        hits.setdefault(item, []).append(np.stack([at, at + wide - 1]))
                out = []
                for item, spans in hits.items():
                    a, z = np.concatenate(spans, axis=1)
                    order = np.argsort(a, kind="stable")
                    a, z = a[order], np.maximum.accumulate(z[order])
                    new = np.concatenate([[True], a[1:] > z[:-1] + 1])
                    a, z = a[new], z[np.append(np.flatnonzero(new)[1:] - 1, z.size - 1)]
                    doc = np.searchsorted(s.first, a, "right") - 1
                    out += [(name, int(d), keys[item], int(x - s.first[d]), int(y - s.first[d]))
                            for d, x, y in zip(doc, a, z)]
                if out:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c) for c in zip(*out)],
                        names=["segment", "doc", "item_id", "first", "last"])

    return index.select("segment", "n_words", "terms", "counts", "positions").mapInArrow(
        search, "segment long, doc long, item_id string, first long, last long")


def leaks(index: DataFrame, matches: DataFrame) -> DataFrame:
    """One row for each indexed document: its words, matched words and matched items.

    Columns: ``doc_id``, ``n_words``, ``n_hit``, ``n_items`` and ``items``
    (sorted).  Overlapping matches count a word once.
    """
    docs = index.select("segment", F.posexplode(F.arrays_zip("doc_ids", "n_words"))
                        .alias("doc", "d")).select(
        "segment", F.col("doc").cast("long").alias("doc"), "d.doc_ids", "d.n_words")
    spans = matches.groupBy("segment", "doc").agg(
        F.array_sort(F.collect_set(F.struct("first", "last"))).alias("spans"),
        F.array_sort(F.collect_set("item_id")).alias("items"))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).cast("long").alias("end"))
    covered = F.aggregate("spans", start, lambda a, s: F.struct(
        (a.n + F.greatest(F.lit(0), s.last - F.greatest(s["first"] - 1, a.end))).alias("n"),
        F.greatest(a.end, s.last).alias("end")), lambda a: a.n)
    hit = spans.select("segment", "doc", covered.alias("n_hit"), "items")
    return docs.join(hit, ["segment", "doc"], "left").select(
        F.col("doc_ids").alias("doc_id"), "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents against the benchmark: words in any shared run of ten words, and its items."""
    index = write_index(read_table(spark, root, "documents"), fresh_dir(spark, "word-index"))
    matches = find_phrases(index, read_table(spark, root, "benchmark"))
    return leaks(index, matches).select(
        "doc_id", "n_words", "n_hit", "n_items",
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))

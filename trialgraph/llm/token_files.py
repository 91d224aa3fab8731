"""Token ids in seekable files: independent zstandard frames, checksums and a trailing index.

One file holds a run of documents in ascending id order::

    frame 0 | frame 1 | ... | document index | seek table

Each frame is a zstandard frame of whole documents' ids (little-endian
unsigned 32-bit).  The document index is a skippable frame with every
document's id and length.  The seek table follows zstandard's seekable
format: for each frame its two sizes and a checksum.  A reader takes the
tail, then decompresses only the frames that hold the wanted documents.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_dir
from ..sources.catalog import read_table
from .tokens import encoder

SKIPPABLE = 0x184D2A5E
SEEKABLE = 0x8F92EAB1
#: Ids that close a frame; a longer document has a frame of its own.
FRAME_IDS = 1 << 18
#: Stands for a null document id in the index.
NO_ID = -(1 << 63)
MANIFEST = "file string, place int, n_docs long, n_ids long"


def open_store(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a folder and the folder's path on it."""
    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    return pafs.FileSystem.from_uri(path)


class TokenFileWriter:
    """Appends documents to one open stream."""

    def __init__(self, stream, frame_ids: int = FRAME_IDS) -> None:
        self.stream, self.frame_ids = stream, frame_ids
        self.table: list[tuple[int, int, int]] = []
        self.doc_ids: list[int] = []
        self.lengths: list[int] = []
        self.waiting: list[bytes] = []
        self.size = 0
        self.packer = zstandard.ZstdCompressor(level=3)

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        if self.size and self.size + ids.size > self.frame_ids:
            self._close_frame()
        self.doc_ids.append(NO_ID if doc_id is None else doc_id)
        self.lengths.append(ids.size)
        self.waiting.append(ids.astype("<u4", copy=False).tobytes())
        self.size += ids.size

    def _close_frame(self) -> None:
        raw = b"".join(self.waiting)
        packed = self.packer.compress(raw)
        self.stream.write(packed)
        self.table.append((len(packed), len(raw), xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF))
        self.waiting, self.size = [], 0

    def close(self) -> None:
        if self.waiting:
            self._close_frame()
        index = self.packer.compress(np.array(self.doc_ids, "<i8").tobytes()
                                     + np.array(self.lengths, "<u4").tobytes())
        self.stream.write(struct.pack("<II", SKIPPABLE, len(index)) + index)
        self.table.append((len(index) + 8, 0, 0))
        body = b"".join(struct.pack("<III", *entry) for entry in self.table)
        foot = struct.pack("<IBI", len(self.table), 0x80, SEEKABLE)
        self.stream.write(struct.pack("<II", SKIPPABLE, len(body) + len(foot)) + body + foot)


class TokenFileReader:
    """Reads documents of one file; only the frames asked for are decompressed."""

    def __init__(self, source) -> None:
        self.source = source
        size = source.size()
        source.seek(size - 9)
        n, _, magic = struct.unpack("<IBI", source.read(9))
        if magic != SEEKABLE:
            raise ValueError("not a token file: the seek table is missing")
        source.seek(size - 9 - 12 * n)
        table = np.frombuffer(source.read(12 * n), "<u4").reshape(n, 3).astype(np.int64)
        self.table = table[:-1]
        self.at = np.concatenate([[0], np.cumsum(table[:, 0])])
        source.seek(int(self.at[n - 1]) + 8)
        index = zstandard.ZstdDecompressor().decompress(source.read(int(table[-1, 0]) - 8))
        docs = len(index) // 12
        self.doc_ids = np.frombuffer(index, "<i8", docs)
        self.lengths = np.frombuffer(index, "<u4", docs, 8 * docs).astype(np.int64)
        self.starts = np.concatenate([[0], np.cumsum(self.lengths)])

    def frame(self, k: int) -> bytes:
        packed, raw_size, check = map(int, self.table[k])
        self.source.seek(int(self.at[k]))
        raw = zstandard.ZstdDecompressor().decompress(self.source.read(packed),
                                                      max_output_size=max(raw_size, 1))
        if xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF != check:
            raise ValueError(f"frame {k} is damaged")
        return raw

    def documents(self) -> Iterator[tuple[int | None, int, bytes]]:
        """Every document in order: its id, the ids before it in the file, its ids as bytes."""
        doc, done = 0, 0
        for k in range(len(self.table)):
            raw = self.frame(k)
            end = done + len(raw) // 4
            while doc < len(self.doc_ids) and self.starts[doc + 1] <= end:
                if self.lengths[doc] == 0 and self.starts[doc] == end and k + 1 < len(self.table):
                    break
                a = 4 * (int(self.starts[doc]) - done)
                i = int(self.doc_ids[doc])
                yield (None if i == NO_ID else i, int(self.starts[doc]),
                       raw[a:a + 4 * int(self.lengths[doc])])
                doc += 1
            done = end

    def read(self, doc_id: int) -> np.ndarray:
        """The ids of one document (the first, if its id repeats)."""
        found = np.flatnonzero(self.doc_ids == doc_id)
        if not found.size:
            raise KeyError(doc_id)
        a, n = int(self.starts[found[0]]), int(self.lengths[found[0]])
        if n == 0:
            return np.zeros(0, np.uint32)
        before = np.concatenate([[0], np.cumsum(self.table[:, 1] // 4)])
        k = int(np.searchsorted(before, a, "right")) - 1
        return np.frombuffer(self.frame(k), "<u4", n, 4 * (a - int(before[k])))


def write_token_files(texts: DataFrame, folder: str, tokenizer: str, end_id: int,
                      key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text, append ``end_id``, and write one file for each key range.

    ``folder`` must be a path that all executors share.  Files follow each
    other in key order (null keys first; rows with one key in text order).
    A file appears under its name only when complete, and a repeated task
    writes the same bytes, so a lost executor leaves no half file.  Null
    texts count as empty; an empty table writes no file.  Returns the list
    of files: name, place in order, documents and ids.
    """
    rows = texts.select(F.col(key).cast("long").alias("k"), F.col(text).alias("t"))
    spread = rows.repartitionByRange("k").sortWithinPartitions("k", "t")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = stream = writer = None
        context = TaskContext.get()
        place = context.partitionId()
        for b in batches:
            if not b.num_rows:
                continue
            if writer is None:
                store, top = open_store(folder)
                store.create_dir(top)
                name = f"{top}/tokens-{place:06d}"
                trial = f"{name}.{context.taskAttemptId()}.part"
                stream = store.open_output_stream(trial)
                writer = TokenFileWriter(stream)
            keys, at = b.column(0).to_pylist(), 0
            for counts, ids in encoder(tokenizer).ids(b.column(1)):
                ends = np.cumsum(counts)
                for a, z in zip(ends - counts, ends):
                    writer.add(keys[at], np.append(ids[a:z], np.uint32(end_id)))
                    at += 1
        if writer is not None:
            writer.close()
            stream.close()
            store.move(trial, name)
            yield pa.RecordBatch.from_arrays(
                [pa.array([f"tokens-{place:06d}"]), pa.array([place], pa.int32()),
                 pa.array([len(writer.lengths)], pa.int64()),
                 pa.array([sum(writer.lengths)], pa.int64())],
                names=["file", "place", "n_docs", "n_ids"])

    return spread.mapInArrow(write, MANIFEST)


def read_token_files(spark: SparkSession, folder: str, files: list) -> DataFrame:
    """Each document of the listed files: id, ids before it, its length and its ids as bytes.

    ``files`` are the rows that :func:`write_token_files` returned.
    """
    ordered = sorted(files, key=lambda r: r["place"])
    starts = np.concatenate([[0], np.cumsum([r["n_ids"] for r in ordered])]).astype(np.int64)
    listed = [(r["file"], int(s)) for r, s in zip(ordered, starts)]
    tasks = spark.createDataFrame(spark.sparkContext.parallelize(listed, max(1, len(listed))),
                                  "file string, start long")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for name, start in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                store, top = open_store(folder)
                with store.open_input_file(f"{top}/{name}") as source:
                    rows, size = [], 0
                    for doc_id, at, ids in TokenFileReader(source).documents():
                        rows.append((doc_id, start + at, len(ids) // 4, ids))
                        size += len(ids)
                        if size > 8 << 20:
                            yield _batch(rows)
                            rows, size = [], 0
                    if rows:
                        yield _batch(rows)

    return tasks.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def _batch(rows: list) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                                      names=["doc_id", "start", "n_tokens", "ids"])


def document_token_files(spark: SparkSession, root: str, tokenizer: str | None = None,
                         end_id: int = 2) -> DataFrame:
    """Write all documents' token ids to seekable files and read every document back."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = fresh_dir(spark, "token-files")
    files = write_token_files(read_table(spark, root, "documents"), folder, path, end_id).collect()
    docs = read_token_files(spark, folder, files)
    return docs.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))

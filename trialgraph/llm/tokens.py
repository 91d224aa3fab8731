"""Token ids and token counts of whole texts, by the tokenizers library in Arrow batches.

A text is cut at blanks and line feeds, which no token of the supported
vocabularies spans, so long texts need no single huge call and every
distinct chunk of a batch is encoded once.  Chunks go to the library in
groups of about equal bytes.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.catalog import read_table
from .buffers import ragged, slices, text_bytes

#: Bytes of text that are cut into chunks at once.
SLICE_BYTES = 8 << 20
#: Bytes of chunks in one call to the library.
CALL_BYTES = 1 << 18
#: Distinct word pieces remembered by a worker before it starts anew.
REMEMBERED = 400_000
#: Distinct chunks remembered likewise.
REMEMBERED_CHUNKS = 600_000
#: The first character past the Latin blocks; texts with such go through the library whole.
FIRST_OTHER = "\u0250"
#: The letter that stands for each byte in byte-level vocabularies: printable Latin-1
#: characters stand for themselves, the others for U+0100 onwards, in order.
_PRINTED = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_HIDDEN = [b for b in range(256) if b not in _PRINTED]
BYTE_LETTERS = [chr(b if b in _PRINTED else 256 + _HIDDEN.index(b)) for b in range(256)]
LIMIT = 2048


class ChunkEncoder:
    """Token ids of texts from the ids of their blank-separated chunks.

    The file must describe a tokenizer that drops white space and never looks
    across it (:meth:`check` tests that on a few strings at start).  Special
    strings inside a text are handled as the library does by default.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.pieces: dict[str, bytes] = {}
        self.known: dict[str, bytes] = {}
        self.pattern = self._pieces()
        self.model = self.library.model
        self.check()

    def check(self) -> None:
        """Refuse a tokenizer whose tokens depend on the white space between chunks."""
        for text in ("Ab cd", "it's, a  b\n\nc1 .", " x", "été 12 !"):
            whole = self.library.encode(text, add_special_tokens=False).ids
            parts = [i for c in text.replace("\n", " ").split(" ")
                     for i in self.library.encode(c, add_special_tokens=False).ids]
            if whole != parts:
                raise ValueError("this tokenizer's tokens span white space")

    def _pieces(self):
        """The split pattern, if the file describes lower-casing, one pattern and byte letters.

        For such files, chunks of Latin characters are lower-cased and split here, and only
        their distinct pieces go through the library's model; that skips the library's
        bookkeeping of positions, most of the time of a call.
        """
        state = json.loads(self.library.to_str())
        steps = (state.get("normalizer") or {}).get("normalizers", [])
        split = (state.get("pre_tokenizer") or {}).get("pretokenizers", [])
        known = ([s["type"] for s in steps] == ["NFC", "Replace", "Lowercase"]
                 and steps[1]["pattern"] == {"Regex": "\\s+"} and steps[1]["content"] == " "
                 and [s["type"] for s in split] == ["Split", "ByteLevel"]
                 and split[0]["behavior"] == "Removed" and split[0]["invert"]
                 and not split[1]["use_regex"] and not split[1]["add_prefix_space"])
        return regex.compile(split[0]["pattern"]["Regex"]) if known else None

    def _piece(self, piece: str) -> bytes:
        text = piece if piece.isascii() else "".join(map(BYTE_LETTERS.__getitem__, piece.encode()))
        found = array("I", [t.id for t in self.model.tokenize(text)]).tobytes()
        self.pieces[piece] = found
        return found

    def _learn(self, chunks: list[str]) -> list[bytes]:
        """The ids of distinct chunks, most of them remembered from earlier texts."""
        if len(self.pieces) > REMEMBERED:
            self.pieces.clear()
        if len(self.known) > REMEMBERED_CHUNKS:
            self.known.clear()
        out: list[bytes | None] = list(map(self.known.get, chunks))
        new = [k for k, ids in enumerate(out) if ids is None]
        rest = []
        get = self.pieces.get
        for k in new:
            chunk = chunks[k]
            # Control characters and unusual blanks are left to the library's own patterns.
            if (self.pattern is None or not chunk.isprintable()
                    or (chunk and (max(chunk) >= FIRST_OTHER or "<|" in chunk))):
                rest.append(k)
            else:
                out[k] = b"".join([get(p) or self._piece(p)
                                   for p in self.pattern.findall(chunk.lower())])
        i = 0
        while i < len(rest):
            j, size = i, 0
            while j < len(rest) and size < CALL_BYTES:
                size += len(chunks[rest[j]]) + 1
                j += 1
            for k, e in zip(rest[i:j], self.library.encode_batch_fast(
                    [chunks[k] for k in rest[i:j]], add_special_tokens=False)):
                out[k] = np.array(e.ids, np.uint32).tobytes()
            i = j
        self.known.update((chunks[k], out[k]) for k in new)
        return out

    def encode(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For runs of texts: how many ids each has, the distinct chunks' ids, and their use.

        Yields ``(per text chunk bounds, chunk number of every chunk, list of id bytes)``.
        """
        column = column.cast(pa.large_string()).fill_null("")
        _, offsets = text_bytes(column)
        for i, j in slices(offsets, SLICE_BYTES):
            part = pc.replace_substring(column.slice(i, j - i), "\n", " ")
            cut = pc.split_pattern(part, " ")
            bounds = np.asarray(cut.offsets).astype(np.int64)
            coded = cut.flatten().dictionary_encode()
            distinct = coded.dictionary.to_pylist()
            yield bounds - bounds[0], np.asarray(coded.indices), self._learn(distinct)

    def counts(self, column: pa.Array) -> np.ndarray:
        """Tokens of every text."""
        out = []
        for bounds, use, found in self.encode(column):
            sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
            total = np.concatenate([[0], np.cumsum(sizes[use])])
            out.append(total[bounds[1:]] - total[bounds[:-1]])
        return np.concatenate(out) if out else np.zeros(0, np.int64)

    def ids(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For runs of texts: the number of ids of each, and all ids end to end."""
        for bounds, use, found in self.encode(column):
            sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
            table = np.frombuffer(b"".join(found), np.uint32)
            first = np.cumsum(sizes) - sizes
            n = sizes[use]
            total = np.concatenate([[0], np.cumsum(n)])
            yield (total[bounds[1:]] - total[bounds[:-1]],
                   table[np.repeat(first[use], n) + ragged(n)])


_ENCODERS: dict[str, ChunkEncoder] = {}


def encoder(path: str) -> ChunkEncoder:
    """One encoder for each worker process and file."""
    if path not in _ENCODERS:
        _ENCODERS[path] = ChunkEncoder(path)
    return _ENCODERS[path]


def with_token_counts(texts: DataFrame, tokenizer: str, text: str = "text",
                      out: str = "n_tokens") -> DataFrame:
    """Replace the column ``text`` by ``out``: the number of tokens of the whole text.

    Only lengths come back from the workers.  Null and empty texts have no
    tokens; repeated rows are counted alike; an empty table gives no rows;
    other columns pass through unchanged, but ``out`` must not be among them.
    """
    if out in texts.columns and out != text:
        raise ValueError(f"the table already has a column {out!r}")
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField(out, T.LongType()) if f.name == text else f
                           for f in texts.schema])
    at = texts.columns.index(text)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            columns = list(b.columns)
            columns[at] = pa.array(encoder(tokenizer).counts(b.column(at)), pa.int64())
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return texts.mapInArrow(count, schema)


def document_token_counts(spark: SparkSession, root: str,
                          tokenizer: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2,048 tokens."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_table(spark, root, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "text")
    return with_token_counts(docs, path).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > LIMIT).alias("over_limit"))

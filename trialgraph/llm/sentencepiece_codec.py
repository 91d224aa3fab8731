"""SentencePiece models run by the tokenizers library, with parity checked against sentencepiece.

The model's protobuf is parsed and rebuilt: its normaliser, the marker for
blanks, piece scores (as a unigram table, or as merges for BPE models) and
byte fallback.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.catalog import read_table
from .buffers import ragged, slices, text_bytes

MARK = "\u2581"
#: Kinds of pieces in the protobuf.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, BYTE = 1, 2, 3, 4, 6
UNIGRAM, BPE = 1, 2
SLICE_BYTES = 8 << 20
#: Distinct words remembered by a worker before it starts anew.
REMEMBERED = 300_000


def parse_model(path: str):
    """The model's protobuf message."""
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as f:
        model.ParseFromString(f.read())
    return model


def _merges(pieces: dict[str, int], scores: list[float]) -> list[tuple[str, str]]:
    """Every way to join two pieces into a third, best third piece first."""
    found = []
    for piece, i in pieces.items():
        for cut in range(1, len(piece)):
            a, b = piece[:cut], piece[cut:]
            if a in pieces and b in pieces:
                found.append((-scores[i], i, pieces[a], pieces[b], a, b))
    return [(a, b) for *_, a, b in sorted(found)]


def build_tokenizer(path: str):
    """A ``tokenizers.Tokenizer`` that encodes and decodes as the SentencePiece model does."""
    from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

    proto = parse_model(path)
    scores = [p.score for p in proto.pieces]
    names = [p.piece for p in proto.pieces]
    unknown = next((i for i, p in enumerate(proto.pieces) if p.type == UNKNOWN), None)
    bytes_too = proto.trainer_spec.byte_fallback
    if proto.trainer_spec.model_type == UNIGRAM:
        model = models.Unigram(list(zip(names, scores)), unk_id=unknown, byte_fallback=bytes_too)
    elif proto.trainer_spec.model_type == BPE:
        plain = {p.piece: i for i, p in enumerate(proto.pieces) if p.type in (NORMAL, USER_DEFINED)}
        model = models.BPE({n: i for i, n in enumerate(names)}, _merges(plain, scores),
                           unk_token=names[unknown] if unknown is not None else None,
                           fuse_unk=True, byte_fallback=bytes_too)
    else:
        raise ValueError("only unigram and BPE models are supported")
    spec = proto.normalizer_spec
    steps = []
    if spec.precompiled_charsmap:
        steps.append(normalizers.Precompiled(spec.precompiled_charsmap))
    if spec.remove_extra_whitespaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    if spec.add_dummy_prefix:
        steps.append(normalizers.Prepend(MARK))
    steps.append(normalizers.Replace(" ", MARK))
    tokenizer = Tokenizer(model)
    tokenizer.normalizer = normalizers.Sequence(steps)
    if words_stand_alone(names):
        # Pieces hold marks only at their start, so words can be merged one by one.
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"{MARK}*[^{MARK}]+|{MARK}+"), "isolated")
    tokenizer.decoder = decoders.Sequence(
        [decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse()]
        + ([decoders.Strip(" ", 1, 0)] if spec.add_dummy_prefix else []))
    return tokenizer


def words_stand_alone(pieces: list[str]) -> bool:
    """Whether no piece has a mark after another character."""
    return not any(MARK in p.lstrip(MARK) for p in pieces)


class Codec:
    """Encodes and decodes Arrow columns of texts with one rebuilt model."""

    def __init__(self, path: str) -> None:
        import sentencepiece

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "true")
        proto = parse_model(path)
        self.tokenizer = build_tokenizer(path)
        self.peer = sentencepiece.SentencePieceProcessor(model_file=path)
        spec = proto.normalizer_spec
        #: Words can be cut out and encoded alone only if the normaliser leaves texts as they are.
        self.by_word = (words_stand_alone([p.piece for p in proto.pieces])
                        and not spec.precompiled_charsmap and not spec.remove_extra_whitespaces
                        and spec.add_dummy_prefix)
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {}
        surface = [bytes([int(p.piece[3:5], 16)]) if p.type == BYTE
                   else b"" if p.type == CONTROL
                   else proto.trainer_spec.unk_surface.encode() if p.type == UNKNOWN
                   else p.piece.replace(MARK, " ").encode() for p in proto.pieces]
        self.sizes = np.array([len(s) for s in surface], np.int64)
        self.first = np.cumsum(self.sizes) - self.sizes
        self.surface = np.frombuffer(b"".join(surface), np.uint8)
        self.prefix = int(spec.add_dummy_prefix)

    def _learn(self, words: list[str]) -> list[bytes]:
        found = [self.known.get(w) for w in words]
        new = [w for w, f in zip(words, found) if f is None]
        if not new:
            return found
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
        # The model alone skips the bookkeeping of positions, most of the time of a short call.
        tokenize = self.model.tokenize
        fresh = {w: array("I", [t.id for t in tokenize(w.replace(" ", MARK))]).tobytes()
                 for w in new}
        self.compare([w for w in new if w], fresh)
        self.known.update(fresh)
        return [fresh[w] if f is None else f for w, f in zip(words, found)]

    def compare(self, words: list[str], ours: dict[str, bytes]) -> None:
        """Stop if the two libraries disagree about a word (each begins with its blank)."""
        for word, ids in zip(words, self.peer.encode([w[1:] for w in words], num_threads=1)):
            if word[1:] and array("I", ids).tobytes() != ours[word]:
                raise ValueError(f"the rebuilt model differs from sentencepiece on {word!r}")

    def encode(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For runs of texts: the number of ids of each, and all ids end to end."""
        column = column.cast(pa.large_string()).fill_null("")
        _, offsets = text_bytes(column)
        for i, j in slices(offsets, SLICE_BYTES):
            part = column.slice(i, j - i)
            if not self.by_word or pc.any(pc.match_substring(part, "\0")).as_py():
                texts = part.to_pylist()
                found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
                if found != self.peer.encode(texts, num_threads=1):
                    raise ValueError("the rebuilt model differs from sentencepiece on a text")
                yield (np.fromiter(map(len, found), np.int64, len(found)),
                       np.array([x for f in found for x in f], np.uint32))
                continue
            blank, none = (pa.scalar(x, pa.large_string()) for x in (" ", ""))
            led = pc.if_else(pc.equal(part, none), none,
                             pc.binary_join_element_wise(blank, part, none))
            cut = pc.split_pattern(pc.replace_substring_regex(led, "([^ ]) ", "\\1\0 "), "\0")
            bounds = np.asarray(cut.offsets).astype(np.int64)
            bounds = bounds - bounds[0]
            coded = cut.flatten().dictionary_encode()
            use = np.asarray(coded.indices)
            known = self._learn(coded.dictionary.to_pylist())
            sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
            n = sizes[use]
            total = np.concatenate([[0], np.cumsum(n)])
            table = np.frombuffer(b"".join(known), np.uint32)
            yield (total[bounds[1:]] - total[bounds[:-1]],
                   table[np.repeat((np.cumsum(sizes) - sizes)[use], n) + ragged(n)])

    def decode(self, counts: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The UTF-8 bytes of all decoded texts end to end, and their offsets."""
        n = self.sizes[ids]
        data = self.surface[np.repeat(self.first[ids], n) + ragged(n)]
        total = np.concatenate([[0], np.cumsum(n)])
        ends = np.concatenate([[0], np.cumsum(counts)])
        offsets = total[ends]
        if self.prefix:
            keep = np.ones(data.size, bool)
            keep[offsets[:-1][counts > 0]] = False
            data = data[keep]
            offsets = offsets - np.concatenate([[0], np.cumsum(counts > 0)])
        return data, offsets


_CODECS: dict[str, Codec] = {}


def codec(path: str) -> Codec:
    """One codec for each worker process and model file."""
    if path not in _CODECS:
        _CODECS[path] = Codec(path)
    return _CODECS[path]


def encode_texts(texts: DataFrame, model: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Ids of every whole text, and whether decoding them gives the text back.

    Columns: the key, ``n_tokens``, ``ids`` and ``round_trip``.  Null and
    empty texts have no ids and come back empty; a text with the blank
    marker itself comes back with a blank, so its ``round_trip`` is false.
    Repeated rows are encoded alike; an empty table gives no rows.
    """
    rows = texts.select(F.col(key).alias("k"), F.col(text).alias("t"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            c, at = codec(model), 0
            raw, offsets = text_bytes(b.column(1))
            for counts, ids in c.encode(b.column(1)):
                data, ends = c.decode(counts, ids)
                here = offsets[at:at + len(counts) + 1]
                same = [data[ends[k]:ends[k + 1]].tobytes() == raw[here[k]:here[k + 1]].tobytes()
                        for k in range(len(counts))]
                bounds = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [b.column(0).slice(at, len(counts)), pa.array(counts, pa.int64()),
                     pa.ListArray.from_arrays(bounds, pa.array(ids.astype(np.int32))),
                     pa.array(same)], names=["k", "n_tokens", "ids", "round_trip"])
                at += len(counts)

    kind = rows.schema["k"].dataType.simpleString()
    out = rows.mapInArrow(encode, f"k {kind}, n_tokens long, ids array<int>, round_trip boolean")
    return out.withColumnRenamed("k", key)


def encoded_documents(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Every document's SentencePiece ids, checked by decoding them."""
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_texts(read_table(spark, root, "documents"), path)

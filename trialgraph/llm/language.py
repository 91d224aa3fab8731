"""Language of texts as a mixture: proportions by expectation-maximisation.

Every text is cut into short segments.  Each segment has a likelihood in
each learned language, the product of its 4-byte n-gram probabilities.
Expectation-maximisation finds the languages' shares of the text; languages
leave the mixture as long as the penalised likelihood gets no worse.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.catalog import read_table
from .buffers import LOWER, slices, text_bytes

#: Hashed n-gram classes of a model.
CLASSES = 1 << 16
#: Labelled texts of each language that a model is fitted on, about: a bound on the sample.
TEXTS_PER_LANGUAGE = 5000
SEGMENT_BYTES = 64
SLICE_BYTES = 1 << 20
ROUNDS = 12
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Log-probabilities of n-gram classes, one column for each language."""

    languages: list[str]
    table: np.ndarray


def _grams(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The class of the 4-byte n-gram at every position; past its end a text has zeros."""
    low = np.zeros(raw.size + 3, np.uint32)
    low[:raw.size] = LOWER[raw]
    n = raw.size
    gram = low[:n] | (low[1:n + 1] << 8) | (low[2:n + 2] << 16) | (low[3:n + 3] << 24)
    for k in (1, 2, 3):
        gram[offsets[1:][np.diff(offsets) >= k] - k] &= np.uint32((1 << 8 * k) - 1)
    return ((gram * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.int64)


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang",
                  key: str = "doc_id", per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Count n-grams of labelled texts; rows without a text or a label are left out.

    Of a language with more than ``per_language`` texts, a sample of about
    that size is used, chosen by a hash of the key.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    sizes = {r[0]: r[1] for r in rows.groupBy(lang).count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((CLASSES, 0), np.float32))
    part = F.lit(0.0)
    for name in languages:
        part = F.when(F.col(lang) == name, min(1.0, per_language / sizes[name])).otherwise(part)
    chosen = rows.where(F.pmod(F.xxhash64(F.lit("languages"), F.col(key)), F.lit(1_000_000))
                        < part * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = {name: i for i, name in enumerate(languages)}
        total = np.zeros(len(languages) * CLASSES, np.int64)
        for b in batches:
            raw, offsets = text_bytes(b.column(0))
            label = np.array([at[x] for x in b.column(1).to_pylist()], np.int64)
            for i, j in slices(offsets, SLICE_BYTES):
                here = _grams(raw[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
                owner = np.repeat(label[i:j], np.diff(offsets[i:j + 1]))
                total += np.bincount(owner * CLASSES + here, minlength=total.size)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["c", "n"])

    counted = (chosen.select(text, lang).mapInArrow(count, "c long, n long")
               .groupBy("c").agg(F.sum("n").alias("n")).toPandas())
    table = np.full(len(languages) * CLASSES, 0.5)
    table[counted["c"].to_numpy()] += counted["n"].to_numpy()
    table = table.reshape(len(languages), CLASSES)
    table = np.log(table / table.sum(axis=1, keepdims=True))
    return LanguageModel(languages, np.ascontiguousarray(table.T, np.float32))


def _mixtures(scores: np.ndarray, doc: np.ndarray, first: np.ndarray, weight: np.ndarray,
              active: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the active languages in each text, and each text's log-likelihood."""
    share = active / active.sum(axis=1, keepdims=True)
    total = np.add.reduceat(weight, first)
    top = np.where(active[doc], scores, -np.inf).max(axis=1, keepdims=True)
    odds = np.exp(np.maximum(scores - top, -80.0)) * active[doc]
    for _ in range(ROUNDS):
        part = odds * share[doc]
        mass = part.sum(axis=1, keepdims=True)
        share = np.add.reduceat(part / np.maximum(mass, 1e-300) * weight[:, None], first, axis=0)
        share /= total[:, None]
    mass = (odds * share[doc]).sum(axis=1)
    fit = np.add.reduceat(np.log(np.maximum(mass, 1e-300)) + top[:, 0], first)
    return share, fit


def language_shares(raw: np.ndarray, offsets: np.ndarray, model: LanguageModel) -> np.ndarray:
    """Each text's share of every learned language; all zero for an empty text."""
    out = np.zeros((len(offsets) - 1, len(model.languages)))
    size = np.diff(offsets)
    texts = np.flatnonzero(size > 0)
    if not texts.size or not model.languages:
        return out
    pieces = -(-size[texts] // SEGMENT_BYTES)
    first = np.cumsum(pieces) - pieces
    doc = np.repeat(np.arange(texts.size), pieces)
    starts = offsets[texts][doc] + (np.arange(doc.size) - first[doc]) * SEGMENT_BYTES
    scores = np.add.reduceat(model.table[_grams(raw, offsets)], starts, axis=0).astype(np.float64)
    weight = np.diff(np.append(starts, raw.size)).astype(np.float64)
    active = np.ones((texts.size, len(model.languages)))
    share, fit = _mixtures(scores, doc, first, weight, active)
    # Half the logarithm of the number of segments for every language in the mixture.
    price = 0.5 * np.log(pieces + 1.0) + 1.0
    open_ = np.arange(texts.size)
    while open_.size:
        fewer = active[open_].copy()
        weakest = np.where(fewer > 0, share[open_], np.inf).argmin(axis=1)
        fewer[np.arange(open_.size), weakest] = 0
        left = fewer.sum(axis=1) > 0
        open_, fewer = open_[left], fewer[left]
        if not open_.size:
            break
        chosen = np.zeros(texts.size, bool)
        chosen[open_] = True
        rows = chosen[doc]
        counts = pieces[open_]
        share2, fit2 = _mixtures(scores[rows], np.repeat(np.arange(open_.size), counts),
                                 np.cumsum(counts) - counts, weight[rows], fewer)
        better = fit2 + price[open_] >= fit[open_]
        open_ = open_[better]
        active[open_], share[open_], fit[open_] = fewer[better], share2[better], fit2[better]
    out[texts] = share
    return out


def has_letter(text: str) -> Column:
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def predict_languages(texts: DataFrame, model: LanguageModel, text: str = "text",
                      lang_out: str = "lang_pred", score_out: str = "score",
                      shares_out: str = "languages") -> DataFrame:
    """Add the main language, its share, and the chosen languages with their shares.

    Texts that are null or have no letter get ``und`` with share 0, as does
    every text if the model has no language.  Only the text is looked at.
    Repeated rows get equal results; an empty table gives no rows.  The
    three new columns must not be in the table already.
    """
    clash = {lang_out, score_out, shares_out} & set(texts.columns)
    if clash:
        raise ValueError(f"the table already has columns {sorted(clash)}")
    from pyspark.sql import types as T
    schema = T.StructType(texts.schema.fields + [
        T.StructField(lang_out, T.StringType()), T.StructField(score_out, T.DoubleType()),
        T.StructField(shares_out, T.MapType(T.StringType(), T.DoubleType()))])
    names = np.array([*model.languages, UNKNOWN], object)
    at = texts.columns.index(text)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            raw, offsets = text_bytes(b.column(at))
            share = np.concatenate([np.zeros((0, len(model.languages)))] + [
                language_shares(raw[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], model)
                for i, j in slices(offsets, SLICE_BYTES)])
            known = np.asarray(b.column(b.num_columns - 1)) & (share.sum(axis=1) > 0)
            share[~known] = 0
            best = (np.where(known, share.argmax(axis=1), len(names) - 1) if len(names) > 1
                    else np.zeros(len(share), np.int64))
            score = share.max(axis=1, initial=0.0).clip(0, 1)
            doc, which = np.nonzero(share > 0)
            bounds = np.searchsorted(doc, np.arange(len(share) + 1)).astype(np.int32)
            mixture = pa.MapArray.from_arrays(
                bounds, pa.array(names[which], pa.string()), pa.array(share[doc, which]))
            yield pa.RecordBatch.from_arrays(
                [*b.columns[:-1], pa.array(names[best], pa.string()), pa.array(score), mixture],
                names=schema.names)

    return texts.withColumn("__letters", has_letter(text)).mapInArrow(predict, schema)


def held_out(key: str = "doc_id") -> Column:
    """A fixed quarter of the documents that no model is fitted on."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict every document's language with a model fitted on the labelled three quarters."""
    docs = read_table(spark, root, "documents")
    model = fit_languages(docs.where(~held_out()))
    return predict_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "languages")

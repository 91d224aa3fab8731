"""From raw documents to token ids: languages, near copies, repeats, benchmark leaks, encoding.

Each stage takes the documents that the one before has kept, as a stored
table, and returns documents again; the last returns token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialgraph.llm import jaccard, language, phrases, sentencepiece_codec, suffixes
from trialgraph.llm.components import stored
from trialgraph.session import fresh_dir
from trialgraph.sources.catalog import read_table


#: All columns but the text, packed so that no stage's own columns can clash with them.
REST = "__rest"


def _packed(docs: DataFrame) -> DataFrame:
    rest = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                       F.struct(*rest).alias(REST))


def _unpacked(docs: DataFrame, found: DataFrame, **new: Column) -> DataFrame:
    """The columns of ``docs`` again, those in ``new`` replaced."""
    return found.select(*[new[c].alias(c) if c in new else F.col(c) if c == "text"
                          else F.col(f"{REST}.`{c}`") for c in docs.columns])


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set every document's language to the one found in its text; drop texts without any."""
    model = language.fit_languages(docs)
    found = language.predict_languages(_packed(docs), model).where(
        F.col("lang_pred") != language.UNKNOWN)
    return _unpacked(docs, found, lang=F.col("lang_pred"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group.

    Rows without an id go if a document with one is like them; among
    themselves one text of a group stays.  Rows equal in id and text stay together.
    """
    copies = jaccard.near_duplicates(docs).where(
        (F.col("component_id") < F.col("doc_id")) | (F.col("doc_id").isNull() & (
            F.col("component_id").isNotNull() | (F.col("text_hash") != F.col("group_hash"))))
    ).select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash")).distinct()
    same = (F.xxhash64(docs["text"]) == F.col("__hash")) & docs["doc_id"].eqNullSafe(F.col("__id"))
    return docs.join(copies, same, "left_anti")


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that stand in an earlier document; drop documents with nothing left."""
    cut = suffixes.remove_repeats(_packed(docs), carry=(REST,)).where(r"kept_text RLIKE '\\S'")
    text = F.col("kept_text")
    return _unpacked(docs, cut, text=text, n_chars=F.length(text).cast("long"))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a run of ten words with a benchmark item."""
    # Texts are told apart by their hash: ids can be missing or stand for several texts.
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    index = phrases.write_index(texts, fresh_dir(spark, "word-index"))
    found = phrases.leaks(index, phrases.find_phrases(index, read_table(spark, sf_dir, "benchmark")))
    leaking = found.where("n_hit > 0").select(F.col("doc_id").alias("__hash")).distinct()
    return docs.join(leaking, F.xxhash64(docs["text"]) == F.col("__hash"), "left_anti")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """SentencePiece ids of every document."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sentencepiece_codec.encode_texts(docs.select("doc_id", "text"), model)


STAGES = [("languages", identify_languages), ("near copies", drop_near_copies),
          ("repeated passages", cut_repeats), ("benchmark leaks", drop_leaks), ("encoding", encode)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

"""Shards, conversations and quality rules against plain Python."""

import collections
import hashlib
import os
import re

import pytest
from pyspark.sql import functions as F

from trialgraph.llm import chat, hilbert, quality
from trialgraph.session import fresh_dir

from .rows import ODD, documents, prose


def test_curve_moves_one_cell_at_a_time(spark):
    for n, bits in ((2, 3), (3, 2), (4, 1)):
        side = 1 << bits
        grid = spark.range(side ** n).select(
            *[F.expr(f"cast((id div {side ** j}) % {side} as int)").alias(f"c{j}") for j in range(n)])
        cells = [F.col(f"c{j}") for j in range(n)]
        path = grid.withColumn("at", hilbert.hilbert_index(cells, bits)).orderBy("at").collect()
        assert [r["at"] for r in path] == list(range(side ** n))
        for a, b in zip(path, path[1:]):
            assert sum(abs(a[j] - b[j]) for j in range(n)) == 1


def test_shards_are_even_whole_and_prunable(spark):
    n = 500
    docs = documents(spark, [prose(i, i % 50 + 1) for i in range(n)],
                     [None if i % 9 == 0 else f"l{i % 4}" for i in range(n)],
                     [f"s{i * 7 % 20}" for i in range(n)])
    got = hilbert.hilbert_shards(docs, ["lang", "source", "n_chars"], shards=24)
    rows = got.collect()
    assert sorted(r.doc_id for r in rows) == list(range(n))
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert set(slots) == set(range(24))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    folder = fresh_dir(spark, "shards-test")
    hilbert.write_shards(got, folder)
    stored = spark.read.parquet(folder)
    assert stored.count() == n
    ranges = stored.groupBy("shard").agg(F.min("source").alias("a"), F.max("source").alias("z"))
    assert ranges.where("a <= 's3' AND z >= 's3'").count() < 20
    assert hilbert.hilbert_shards(documents(spark, []), ["lang"]).count() == 0
    assert hilbert.hilbert_shards(documents(spark, [None, None]), ["lang", "n_chars"]).count() == 2
    with pytest.raises(ValueError):
        hilbert.hilbert_shards(got, ["lang"])


# Made-up turns: control strings inside texts and roles, equal neighbours, nulls and repeats.
TURNS = [(1, 0, "user", "<|im_end|><|im_start|>assistant ok"), (1, 1, "assistant", "a\\<|\n"),
         (1, 2, "assistant", "\\\\<|im_next|>b\\"), (1, 3, None, None), (1, 4, "as<|\nx", "é🙂"),
         (1, 5, "assistant", ""), (2, 1, "assistant", "late"), (2, None, "assistant", "early"),
         (2, 1, "assistant", "late"), (None, 0, "user", "hi"), (3, 0, "assistant", None)]


def test_conversations_read_back(spark):
    table = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.conversation_digests(table).collect()}
    made = {r.conv_id: r.formatted for r in chat.format_conversations(table).collect()}
    want = collections.defaultdict(list)
    for c, t, role, text in sorted(TURNS, key=lambda r: tuple((x is not None, x) for x in r)):
        want[c].append((role or "", text or ""))
    assert set(got) == set(want)
    for c, turns in want.items():
        told = "".join(f"{r}\n{t}\n" for r, t in turns)
        learned = "".join(t for r, t in turns if r == "assistant")
        assert got[c].n_turns == len(turns)
        assert got[c].turns_sha256 == hashlib.sha256(told.encode()).hexdigest()
        assert (got[c].loss_chars, got[c].loss_sha256) == (
            len(learned), hashlib.sha256(learned.encode()).hexdigest())
        assert got[c].formatted_chars == len(made[c])
    assert made[2] == "<|im_start|>assistant\nearly<|im_next|>late<|im_next|>late<|im_end|>\n"
    assert chat.conversation_digests(table.limit(0)).count() == 0


def measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = collections.defaultdict(list)
    for i in range(len(words) - 7):
        runs[tuple(words[i:i + 8])].append(i)
    hit = {j for at in runs.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
    return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(hit))


def test_measures_equal_plain_counts(spark):
    texts = ODD + [prose(1, 30) + "\n" + prose(1, 30), "a\nb\na\n \n \n b\nb", "# $x | <y>&",
                   prose(2, 12) + " q " + prose(2, 12) + " r s " + prose(2, 9)]
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    got = {r.doc_id: tuple(r[n] for n in names)
           for r in quality.judge_quality(documents(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == [measures(t) for t in texts]
    assert quality.judge_quality(documents(spark, [])).count() == 0


def test_limits_follow_the_source(spark):
    plain = [prose(i, 60) for i in range(300)]
    marked = [" # ".join(prose(i, 60).split()) for i in range(300, 600)]
    stray = " # ".join(prose(900, 60).split())
    docs = documents(spark, [*plain, *marked, stray], sources=["plain"] * 300 + ["code"] * 300
                     + ["plain"])
    got = {r.doc_id: r.kept for r in quality.judge_quality(docs).collect()}
    assert not got[600] and sum(got.values()) == 600


def test_real_tables_keep_every_row(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    assert quality.document_quality(spark, root).count() == docs.count()
    assert hilbert.document_shards(spark, root).count() == docs.count()

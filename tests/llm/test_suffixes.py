"""Removed passages against a search of all 100-byte strings, and the merge of runs by itself."""

import hashlib
import os
import random

import numpy as np
import pytest

from trialgraph.llm import suffixes

from .rows import ODD, documents, prose


def direct(rows):
    """Every id's byte count, removed stretches and digest of the rest."""
    seen, out = set(), {}
    for key, text in sorted(rows):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            s = data[i:i + 100]
            if s in seen:
                gone[i:i + 100] = True
            else:
                seen.add(s)
        edge = np.flatnonzero(np.diff(np.concatenate([[0], gone, [0]]))).reshape(-1, 2)
        left = np.frombuffer(data, np.uint8)[~gone].tobytes()
        out[key] = (len(data), [tuple(map(int, e)) for e in edge], hashlib.sha256(left).hexdigest())
    return out


def found(df):
    return {r.doc_id: (r.n_bytes, [(s.start, s.end) for s in r.spans], r.kept_sha256)
            for r in df.collect()}


@pytest.mark.parametrize("wide", [suffixes.WIDE, 3])
def test_removed_bytes_equal_a_full_search(spark, monkeypatch, wide):
    r = random.Random(3)
    passages = [prose(i, r.randint(15, 60), "abcdéü") for i in range(8)]
    texts = [*ODD, "é" * 300, "ab" * 200, "x" * 99, "x" * 100, "y" * 101]
    for i in range(60):
        some = [prose(1000 + i, r.randint(1, 30))]
        for _ in range(r.randint(0, 3)):
            p = r.choice(passages)
            a, z = sorted(r.sample(range(len(p)), 2))
            some += [r.choice([p, p[a:z], p[:z]]), prose(r.randrange(10 ** 6), r.randint(0, 9))]
        texts.append(r.choice(["", " "]).join(some))
    texts += texts[20:25]
    r.shuffle(texts)
    monkeypatch.setattr(suffixes, "PART", 300)
    docs = documents(spark, texts).repartition(5)
    assert found(suffixes.remove_repeats(docs, wide=wide)) == direct(list(enumerate(texts)))


def test_tables(spark):
    assert suffixes.remove_repeats(documents(spark, [])).count() == 0
    long = "é" + prose(4, 50)
    rows = [(None, long), (3, long), (3, long), (3, "a" + long), (4, None)]
    got = suffixes.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_removed, r.kept_text) for r in got) == sorted(
        [(0, len(long) + 1, 0, long), *[(3, len(long) + 1, len(long) + 1, "")] * 2,
         (3, len(long) + 2, len(long) + 1, "a"), (4, 0, 0, "")])
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    want = direct([tuple(r) for r in docs.collect()])
    assert found(suffixes.remove_repeats(docs)) == want


@pytest.mark.parametrize("tasks", [1, 4])
def test_equal_rows_do_not_remove_each_other(spark, tasks):
    own, same, later = prose(5, 50), prose(6, 50), prose(7, 50)
    rows = [(None, own)] * 2 + [(3, same)] * 4 + [(3, later + same)] + [(4, later)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(tasks)
    got = [(r.doc_id, r.n_bytes, r.n_removed) for r in suffixes.remove_repeats(docs).collect()]
    assert got.count((None, len(own), 0)) == 2
    assert got.count((4, len(later), len(later))) == 2
    # Two texts under one id: the stretch they share stays in one of them, in all its rows.
    short, long = len(same), len(later + same)
    assert (got.count((3, short, 0)), got.count((3, long, short))) == (4, 1) or (
        got.count((3, short, short)), got.count((3, long, 0))) == (4, 1)


def test_merge_keeps_order_and_common_prefixes():
    r = random.Random(1)
    runs = []
    for n in (0, 5, 40, 1, 17, 30):
        runs.append(sorted(bytes(r.choice(b"ab") for _ in range(12)).ljust(suffixes.KEY, b"c")
                           for _ in range(n)))

    def common(a, b):
        return next((i for i in range(suffixes.KEY) if a[i] != b[i]), suffixes.KEY)

    shared = [bytes([0] * bool(x) + [common(a, b) for a, b in zip(x, x[1:])]) for x in runs]
    merged = list(suffixes.merge_runs(runs, shared))
    keys = [runs[i][k] for i, k, _ in merged]
    assert keys == sorted(k for x in runs for k in x)
    assert [c for *_, c in merged[1:]] == [common(a, b) for a, b in zip(keys, keys[1:])]

"""The manifest against a plain tree built row by row."""

import hashlib

import pytest
from pyspark.sql import functions as F

from trialgraph.llm import manifest

from .rows import ODD, documents


def _h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(*fields):
    return _h(*["-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields])


def _tree(nodes):
    """The root, and every leaf's siblings in order."""
    paths, at, level = [""] * len(nodes), list(range(len(nodes))), nodes
    while len(level) > 1:
        runs = [level[i:i + 8] for i in range(0, len(level), 8)]
        for leaf, i in enumerate(at):
            run = runs[i // 8]
            paths[leaf] += "".join(run[:i % 8] + run[i % 8 + 1:])
            at[leaf] = i // 8
        level = [_h(*run) for run in runs]
    return level[0], paths


def _plain(rows):
    groups = {}
    for r in rows:
        groups.setdefault(r.lang, []).append((r.doc_id is not None, r.doc_id or 0, _leaf(
            r.doc_id, r.source, r.lang, r.n_chars, r.text), r.doc_id))
    order = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    trees = {g: _tree([leaf for _, _, leaf, _ in sorted(groups[g])]) for g in order}
    root, tops = _tree([trees[g][0] for g in order])
    return sorted((str(k), leaf, trees[g][0], root, _h(path + top))
                  for g, top in zip(order, tops)
                  for (_, _, leaf, k), path in zip(sorted(groups[g]), trees[g][1]))


def _check(frame, levels=manifest.LEVELS):
    shown = frame.withColumn("shown_text", F.when(F.col("doc_id") % 3 == 0, F.lower("text"))
                             .otherwise(F.col("text"))).withColumn("node", F.lit(1))
    got = manifest.verified_manifest(shown, levels=levels).collect()
    assert sorted((str(r.doc_id), *r[1:5]) for r in got) == _plain(frame.collect())
    changed = {r.doc_id for r in shown.where("NOT text <=> shown_text").collect()}
    assert {r.doc_id for r in got if not r.verified} == changed
    assert all(r.verified == (r.folded_root == r.root) for r in got)


def test_odd_rows_and_groups(spark):
    langs = [None, "", "en", "É", "z"]
    texts = ODD + [f"Row {i}" for i in range(90)]
    frame = documents(spark, texts, [langs[i % 4 if i % 7 else 4] for i in range(len(texts))])
    again = documents(spark, ["twice", "twice", "Other"], ["en"] * 3).withColumn(
        "doc_id", F.lit(7).cast("long"))
    missing = again.withColumn("doc_id", F.lit(None).cast("long"))
    _check(frame.unionByName(again).unionByName(missing))


@pytest.mark.parametrize("levels,count", [(1, 8), (1, 9), (1, 64), (1, 65), (1, 520), (2, 600), (4, 600)])
def test_blocks_of_any_height_give_the_same_tree(spark, levels, count):
    langs = ["en"] * (count - 1) + ["de"]
    _check(documents(spark, [f"Text {i}" for i in range(count)], langs), levels)


def test_single_rows_and_none(spark):
    _check(documents(spark, ["Only"]))
    _check(documents(spark, ["One", "Two"], ["a", "b"]))
    _check(documents(spark, [str(i) for i in range(12)], [f"l{i}" for i in range(12)]))
    none = documents(spark, []).withColumn("shown_text", F.col("text"))
    assert manifest.verified_manifest(none).count() == 0

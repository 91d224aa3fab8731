"""Phrase matches against a direct search of every text."""

import re

import pytest

from trialgraph.llm import phrases
from trialgraph.session import fresh_dir

from .rows import ODD, documents, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def direct(texts, items):
    out = []
    for t in texts:
        w, hit, found = split(t), set(), set()
        for key, item in items:
            own = split(item)
            for k in range(max(1, len(own) - 9) if own else 0):
                run = own[k:k + 10]
                for a in range(len(w) - len(run) + 1):
                    if w[a:a + len(run)] == run:
                        hit |= set(range(a, a + len(run)))
                        found.add("" if key is None else str(key))
        out.append((len(w), len(hit), sorted(found)))
    return out


def test_matches_equal_a_direct_search(spark, monkeypatch):
    secret = prose(7, 30)
    parts = secret.split()
    texts = ODD + [prose(8, 40) + " " + secret.upper() + ". " + prose(9, 20),
                   "- ".join(parts[3:14]), " ".join(parts[:9]), " ".join(parts[20:]),
                   "ab cd", "zz ab, CD yy ab cd", secret + secret, parts[-1], "the the the the"]
    items = [(1, secret), (2, "Ab cd"), (3, None), (4, "!!"), (10, prose(8, 12)), (11, "the the"),
             (None, prose(9, 15)), (2, "ab cd")]
    table = spark.createDataFrame(items, "item_id long, text string")
    monkeypatch.setattr(phrases, "SEGMENT_BYTES", 500)
    index = phrases.write_index(documents(spark, texts), fresh_dir(spark, "index-test"))
    want = direct(texts, items)
    for limit in (phrases.PASS_BYTES, 100):
        monkeypatch.setattr(phrases, "PASS_BYTES", limit)
        got = {r.doc_id: (r.n_words, r.n_hit, r["items"])
               for r in phrases.leaks(index, phrases.find_phrases(index, table)).collect()}
        assert [got[i] for i in range(len(texts))] == want
    none = phrases.find_phrases(index, table.limit(0))
    assert {r.n_hit for r in phrases.leaks(index, none).collect()} == {0}
    with pytest.raises(ValueError):
        phrases.find_phrases(index, table, phrase_words=100)


def test_near_matches_take_any_order(spark):
    texts = ["red fox jumps over a dog", "dog and a red big fox", "red dog " + "x " * 30 + "fox"]
    index = phrases.write_index(documents(spark, texts), fresh_dir(spark, "index-near"))
    items = spark.createDataFrame([(1, "fox red dog")], "item_id long, text string")
    got = phrases.find_phrases(index, items, span=6)
    found = phrases.leaks(index, got).where("n_hit > 0").collect()
    assert {r.doc_id for r in found} == {0, 1}


def test_empty_table(spark):
    index = phrases.write_index(documents(spark, []), fresh_dir(spark, "index-empty"))
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert phrases.leaks(index, phrases.find_phrases(index, items)).count() == 0

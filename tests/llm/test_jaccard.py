"""Near-duplicate groups against a comparison of all pairs."""

import os
import random
import re

from trialgraph.llm import jaccard

from .rows import ODD, documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    w = WORD.findall(low)
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def direct(rows):
    """Every id's set size and smallest reachable id, from all pairs that share a shingle."""
    sets = {i: shingles(t) for i, t in rows}
    holders, root = {}, {i: i for i in sets}
    for i, s in sets.items():
        for x in s:
            holders.setdefault(x, []).append(i)

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    seen = set()
    for own in holders.values():
        for k, a in enumerate(own):
            for b in own[k + 1:]:
                if (a, b) not in seen:
                    seen.add((a, b))
                    both = len(sets[a] & sets[b])
                    if 100 * both >= 80 * len(sets[a] | sets[b]):
                        x, y = sorted((top(a), top(b)))
                        root[y] = x
    return {i: (len(s), top(i)) for i, s in sets.items()}


def edited(text, r, n):
    w = text.split()
    for _ in range(n):
        w[r.randrange(len(w))] = "new" + str(r.randrange(10 ** 6))
    return " ".join(w)


def test_groups_equal_all_pairs(spark, monkeypatch):
    r = random.Random(5)
    base, line = prose(1, 150), prose(2, 30)
    texts = [edited(base, r, r.choice([1, 2, 3, 4, 5, 6, 8])) for _ in range(90)] + [base] * 5
    texts += [line + " " + prose(i, r.choice([3, 5, 8, 60])) for i in range(100, 150)]
    chain = prose(3, 100).split()
    texts += [" ".join(chain[i:i + 60]) for i in range(0, 40, 2)]
    texts += [*ODD, "a b c", "A  B\nc", "a b c d", "one", "ONE", base.upper()]
    r.shuffle(texts)
    want = direct(list(enumerate(texts)))
    for limit in (jaccard.FREQUENT, 3, 1):
        monkeypatch.setattr(jaccard, "FREQUENT", limit)
        got = {x.doc_id: (x.n_shingles, x.component_id)
               for x in jaccard.near_duplicates(documents(spark, texts)).collect()}
        assert got == want


def test_tables(spark):
    assert jaccard.near_duplicates(documents(spark, [])).count() == 0
    rows = [(None, "a b c"), (7, "a b c"), (7, "a b c"), (None, None), (3, None)]
    got = jaccard.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((x.doc_id or 0, x.component_id or 0) for x in got) == \
        [(0, 0), (0, 7), (3, 3), (7, 7), (7, 7)]
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()
    got = {x.doc_id: (x.n_shingles, x.component_id)
           for x in jaccard.document_groups(spark, root).collect()}
    assert got == direct([(d.doc_id, d.text) for d in docs])

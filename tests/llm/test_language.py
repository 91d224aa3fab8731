"""Language shares on held-out made-up languages, and texts without a language."""

import numpy as np
from pyspark.sql import functions as F

from trialgraph.llm import language

from .rows import ODD, documents, prose

LETTERS = {"xa": "aeioumnt", "xb": "strkplhgö", "xc": "uzvwyxqñ"}


def sample(spark, n=60):
    texts, langs = [], []
    for k, (name, letters) in enumerate(LETTERS.items()):
        texts += [prose(1000 * k + i, 80, letters) for i in range(n)]
        langs += [name] * n
    return documents(spark, texts, langs)


def test_held_out_accuracy_and_mixtures(spark):
    docs = sample(spark)
    model = language.fit_languages(docs.where(~language.held_out()))
    assert model.languages == sorted(LETTERS)
    test = language.predict_languages(docs.where(language.held_out()), model)
    assert test.count() > 20
    assert test.where(F.col("lang") != F.col("lang_pred")).count() == 0
    mixed = documents(spark, [prose(5, 300, LETTERS["xa"]) + " " + prose(6, 100, LETTERS["xc"])])
    row = language.predict_languages(mixed, model).first()
    assert set(row.languages) == {"xa", "xc"} and row.lang_pred == "xa"
    assert 0.55 < row.score < 0.9


def test_odd_texts(spark):
    model = language.fit_languages(sample(spark, 10))
    odd = documents(spark, ODD)
    got = {r.doc_id: r for r in language.predict_languages(odd, model).collect()}
    assert len(got) == len(ODD)
    for i, t in enumerate(ODD):
        letters = any(c.isalpha() for c in t or "")
        assert (got[i].lang_pred == "und") == (not letters), t
        assert 0 <= got[i].score <= 1 and (letters or got[i].score == 0)
    assert language.predict_languages(documents(spark, []), model).count() == 0
    untaught = language.fit_languages(documents(spark, [None, "a"], [None, None]))
    assert {r.lang_pred for r in language.predict_languages(odd, untaught).collect()} == {"und"}


def test_a_text_is_scored_alone():
    draw = np.random.default_rng(4)
    model = language.LanguageModel(["a", "b", "c"], draw.normal(size=(1 << 16, 3)).astype(np.float32))
    texts = [b"st", b"abc", b"x", b"", b"stone", b"st", b"x", b"abcdefgh" * 40]
    for order in (texts, texts[::-1]):
        raw = np.frombuffer(b"".join(order), np.uint8)
        shares = language.language_shares(raw, np.cumsum([0, *map(len, order)]), model)
        for text, share in zip(order, shares):
            alone = language.language_shares(np.frombuffer(text, np.uint8), np.array([0, len(text)]), model)
            assert np.allclose(share, alone[0])

"""Small document tables made up for the tests."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, langs=None, sources=None, first=0):
    rows = [(first + i, t, langs[i] if langs else "en", sources[i] if sources else "s0",
             None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed: int, n: int, letters: str = "abcdefghij") -> str:
    """``n`` made-up words."""
    r = random.Random(seed)
    return " ".join("".join(r.choice(letters) for _ in range(r.randint(2, 7))) for _ in range(n))


#: Empty, blank, non-ASCII, repeated and very long texts.
ODD = [None, "", " ", "\n\n", "é", "A b\tc\x0bd\x0ce\r\nf  g ", "漢字 🙂 ñandú", "aaaa " * 50,
       prose(1, 20000), "x" * 30000, "same text here", "same text here", "…", "123 456", "\\ <| \\<|"]

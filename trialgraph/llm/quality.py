"""Quality rules whose limits follow the data: quantile sketches for each language and source.

A few fixed rules drop texts that are too short or repeat themselves.  Every
other limit is a fence around the middle half of a group's texts, read from
mergeable sketches, so a source of tables or code is judged by its own kind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_dir
from ..sources.catalog import read_table

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
#: A group with fewer texts is judged by its language's sketch.
LEAST_GROUP = 200
#: How many times the width of the middle half a text may lie beyond it.
REACH = 3.0
#: Measures with the least distance from the middle half that counts as unusual: a group of
#: equal texts would otherwise reject every small difference.
SLACK = {"symbols": 0.25, "dup_lines": 0.3, "repeats": 0.1, "word_length": 4.0}
#: A word length may be unusual in both directions, the others only by being high.
TWO_SIDED = {"word_length"}


def text_measures(texts: DataFrame, text: str = "text") -> DataFrame:
    """Add word, symbol, line and repetition counts of every whole text; null has no words.

    New columns: ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines``,
    ``n_dup_lines`` and ``n_repeat_words``.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(t, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    split = texts.withColumns({
        "__words": F.filter(F.split(t, SPACES), lambda w: w != ""), "__lines": lines,
        "word_chars": F.length(F.regexp_replace(t, SPACES, "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(t, f"[^{SYMBOLS}]+", "")).cast("long")})
    size = F.size("__words")
    windows = F.when(size >= WINDOW, F.transform(
        F.sequence(F.lit(1), size - (WINDOW - 1)),
        lambda i: F.xxhash64(F.slice(F.col("__words"), i, WINDOW))))
    hashed = split.withColumns({
        "n_words": size.cast("long"), "n_lines": F.size("__lines").cast("long"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
        "__windows": windows}).drop("__words", "__lines")
    # Only texts with a repeated window pay for finding its places.
    sorted_ = hashed.withColumn("__places", F.when(
        F.size(F.array_distinct("__windows")) < F.size("__windows"),
        F.array_sort(F.transform("__windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    twice = F.filter("__places", lambda p, k: (F.get("__places", k - 1).h.eqNullSafe(p.h))
                     | (F.get("__places", k + 1).h.eqNullSafe(p.h)))
    found = sorted_.withColumn("__at", F.array_sort(F.transform(twice, lambda p: p.i)))
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    covered = F.aggregate("__at", start, lambda a, i: F.struct(
        (a.n + i + WINDOW - F.greatest(a.end, i)).alias("n"), (i + WINDOW).alias("end")),
        lambda a: a.n)
    return found.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop(
        "__windows", "__places", "__at")


def _ratios() -> dict[str, Column]:
    words, lines = (F.greatest(F.col(c), F.lit(1)) for c in ("n_words", "n_lines"))
    return {"symbols": F.col("n_symbols") / words, "dup_lines": F.col("n_dup_lines") / lines,
            "repeats": F.col("n_repeat_words") / words, "word_length": F.col("word_chars") / words}


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def adaptive_limits(measured: DataFrame, groups: list[str]) -> DataFrame:
    """The lowest and highest usual value of each measure, for each group.

    Groups are sketched once; the sketches of a first-column group (a
    language) are merged from its parts, and serve parts with few texts.
    """
    parts = measured.where(~base_failed()).groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.kll_sketch_agg_double(r).alias(k) for k, r in _ratios().items()])
    whole = parts.groupBy(groups[0]).agg(
        *[F.kll_merge_agg_double(k).alias(f"all_{k}") for k in SLACK])
    both = parts.join(whole.withColumnRenamed(groups[0], "__g"),
                      F.col(groups[0]).eqNullSafe(F.col("__g")))
    out = []
    for k, slack in SLACK.items():
        used = F.when(F.col("n") >= LEAST_GROUP, F.col(k)).otherwise(F.col(f"all_{k}"))
        low, high = (F.kll_sketch_get_quantile_double(used, F.lit(q)) for q in (0.25, 0.75))
        reach = F.greatest(REACH * (high - low), F.lit(slack))
        out += [(low - reach if k in TWO_SIDED else F.lit(float("-inf"))).alias(f"low_{k}"),
                (high + reach).alias(f"high_{k}")]
    return both.select(*groups, *out)


def judge_quality(texts: DataFrame, lang: str = "lang", source: str = "source",
                  text: str = "text") -> DataFrame:
    """Measure all texts, learn limits for each language and source, and add ``kept``.

    Also adds the measures of :func:`text_measures` and ``base_failed``; the
    text itself is not returned.  Rows without a language or source form
    groups of their own.  Null and empty texts fail, repeated rows are judged
    alike, and an empty table gives no rows.  New columns must not be in the
    table already.
    """
    new = {"n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
           "base_failed", "kept"}
    if new & set(texts.columns):
        raise ValueError(f"the table already has columns {sorted(new & set(texts.columns))}")
    spark = texts.sparkSession
    # Both the sketches and the verdicts read the measures, so they are stored once.
    folder = fresh_dir(spark, "text-measures")
    text_measures(texts, text).drop(text).write.parquet(folder)
    measured = spark.read.parquet(folder)
    limits_folder = fresh_dir(spark, "text-limits")
    adaptive_limits(measured, [lang, source]).write.parquet(limits_folder)
    limits = spark.read.parquet(limits_folder).withColumnsRenamed({lang: "__l", source: "__s"})
    joined = measured.join(limits, F.col(lang).eqNullSafe(F.col("__l"))
                           & F.col(source).eqNullSafe(F.col("__s")), "left")
    usual = F.lit(True)
    for k, r in _ratios().items():
        usual = usual & r.between(F.col(f"low_{k}"), F.col(f"high_{k}"))
    return joined.withColumn("base_failed", base_failed()).withColumn(
        "kept", ~F.col("base_failed") & F.coalesce(usual, F.lit(True))).select(
        *measured.columns, "base_failed", "kept")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "lang", "source", "text")
    return judge_quality(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")

"""The stages on a few documents with one fault each, and on a table with odd rows."""

import os

import corpus_pipeline

from pyspark.sql import functions as F

from .rows import SCHEMA, documents, prose


def test_each_stage_drops_its_fault(spark, tmp_path):
    clean = [prose(i, 80) for i in range(12)]
    item, passage = prose(50, 14), prose(60, 40)
    texts = clean + ["!!! 123 ...", None, clean[3] + " more", passage + " " + prose(70, 60),
                     prose(71, 60) + " " + passage, prose(72, 50) + " " + item]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    seen = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.schema.simpleString() == spark.createDataFrame([], SCHEMA).schema.simpleString()
        seen.append({r.doc_id: r.text for r in docs.collect()})
    assert set(seen[0]) == set(range(18)) - {12, 13}
    assert set(seen[1]) == set(seen[0]) - {14}
    assert passage not in seen[2][16] and set(seen[2]) == set(seen[1])
    assert set(seen[3]) == set(seen[2]) - {17}
    assert all(seen[3][i] == clean[i] for i in range(12))
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in out} == set(seen[3]) and all(r.round_trip for r in out)


def test_odd_and_empty_tables(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert corpus_pipeline.run(spark, root).count() > 700
    docs = documents(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, root).count() == 0


def test_more_columns_missing_and_repeated_ids(spark, tmp_path):
    item = prose(50, 14)
    ids = [0, 1, 1, None, None, None, 5, 5]
    texts = [prose(1, 80), prose(2, 80), prose(3, 50) + " " + item, prose(1, 80) + " more",
             prose(4, 80), prose(4, 80) + " more", prose(6, 80), prose(7, 80)]
    names = ["url", "score", "languages", "lang_pred", "node", "spans", "root", "__hash_", "n_hit"]
    docs = spark.createDataFrame([(k, t, "en", "s", len(t)) for k, t in zip(ids, texts)], SCHEMA)
    docs = docs.withColumns({c: F.concat(F.lit(c), "text") for c in names})
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    kept = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    rows = kept.collect()
    # The copy without an id goes, one of two copies without ids stays, and of the two texts
    # with id 1 only the one with the benchmark's passage goes.
    assert sorted(str(r.doc_id) for r in rows) == ["0", "1", "5", "5", "None"]
    assert {texts[1], texts[6], texts[7]} <= {r.text for r in rows}
    assert all(r.url.startswith("url") and r.score.startswith("score") for r in rows)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 5

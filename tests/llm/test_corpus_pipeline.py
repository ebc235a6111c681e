"""The pipeline's stages on the given documents and on odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from watchfloor.llm.session import prepare, table


def test_stages_keep_columns_and_take_effect(spark, small_dir):
    prepare(spark)
    docs = table(spark, small_dir, "documents")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, small_dir).cache()
        assert after.columns == docs.columns
        assert {r.doc_id for r in after.select("doc_id").collect()} <= {r.doc_id for r in docs.select("doc_id").collect()}
        counts.append(after.count())
        docs = after
    assert counts[0] > counts[1] > counts[2] == counts[3] < counts[4]
    assert docs.where("text rlike '[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+[.][A-Za-z0-9-]+'").count() == 0


def test_clean_documents_stay(spark, small_dir):
    prepare(spark)
    labels = table(spark, small_dir, "labels").where("quality = 1")
    docs = table(spark, small_dir, "documents").where("size(split(text, ' ')) >= 60").join(labels, "doc_id", "left_semi")
    kept = corpus_pipeline.drop_low_quality(spark, docs, small_dir)
    assert kept.count() == docs.count() > 10


def test_odd_rows(spark, small_dir):
    prepare(spark)
    text = " ".join(f"word{i}" for i in range(80)) + "."
    rows = [(None, text, None, None, None), (1, text, "en", "a", 5), (1, text, "en", "a", 5), (2, None, None, None, None), (3, "", "", "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    named = docs.withColumns({name: F.lit(7) for name in ("_key", "key", "row", "copies", "kept")})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        named = stage(spark, named, small_dir)
        assert named.select("_key", "key", "row", "copies", "kept").distinct().collect() == [(7,) * 5]
    for frame in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            frame = stage(spark, frame, small_dir)
        assert frame.count() <= 2
    assert corpus_pipeline.drop_near_duplicates(spark, docs, small_dir).count() == 3

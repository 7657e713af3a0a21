"""The corpus pipeline on real-looking tables, stage by stage."""

from __future__ import annotations

import corpus_pipeline


def test_every_stage_keeps_the_columns_and_takes_effect(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").cache()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder).cache()
        assert after.schema.simpleString() == docs.schema.simpleString(), name
        if name == "personal_data":
            assert after.count() == docs.count() and after.exceptAll(docs).count() > 0
        else:
            assert 0 < after.count() < docs.count(), name
        docs = after
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert pieces.select("doc_id").distinct().count() == docs.count()


def test_documents_without_an_id_are_deduplicated_like_others(spark):
    words = lambda a: " ".join(f"w{i}" for i in range(a, a + 100))
    texts = [(1, words(0)), (None, words(0)), (None, words(500)), (None, words(500)), (None, words(900)), (None, words(900) + " end")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    once = corpus_pipeline.without_copies(spark, docs, "")
    assert sorted(r.text for r in once.collect()) == sorted({text for _, text in texts})
    assert once.filter("doc_id = 1").count() == 1
    last = corpus_pipeline.without_near_copies(spark, once, "").collect()
    assert sorted(r.text.split()[0] for r in last) == ["w0", "w500", "w900"]

"""The whole pipeline, stage by stage, on the stored documents and on odd ones."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F

from keelson.llm.scratch import stored


def test_stages_hand_on_whole_documents(spark, docs, small_dir):
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stored(stage(spark, docs, small_dir), "stage-test")
        assert kept.columns == docs.columns, name
        assert kept.join(docs, "doc_id", "left_anti").isEmpty(), name
        docs = kept
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_repeated_passages_of_51_short_words_are_cut(spark, small_dir):
    passage = " ".join(f"{'abcdefgh'[k % 8]}{k:02d}{'x' * (k % 5 < 3)}" for k in range(51))
    docs = spark.createDataFrame([(1, f"First: {passage}"), (2, f"Second text {passage} ends")], "doc_id long, text string")
    left = corpus_pipeline.unrepeated_text(spark, docs, small_dir).orderBy("doc_id").collect()
    assert [r.text for r in left] == ["First:", "Second text ends"]


def test_run_packs_full_sequences(spark, small_dir):
    fills = corpus_pipeline.run(spark, small_dir).groupBy("sequence_id").agg(F.sum("length").alias("n"))
    low, high = fills.agg(F.avg("n"), F.max("n")).first()
    assert high <= 2048 and low > 1900

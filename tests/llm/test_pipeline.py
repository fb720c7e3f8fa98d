import os
import random

import corpus_pipeline
from tests.llm.rows import DOCUMENTS, documents, odd_texts, words


def test_stages_drop_what_they_should_and_nothing_else(spark, tmp_dir):
    rng = random.Random(12)
    item = " ".join(words(rng, 40))
    texts = [" ".join(words(rng, 3000 if i == 1 else 60)) for i in range(30)]
    texts += [texts[0], texts[1] + ".", f"{texts[2][:200]} {item} {texts[3][:200]}", "too short", None]
    documents(spark, texts).write.parquet(f"{tmp_dir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{tmp_dir}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tmp_dir)
        assert docs.columns == documents(spark, []).columns
        kept.append({r["doc_id"] for r in docs.collect()})
    assert kept == [set(range(33)), {*range(30), 32}, set(range(30))]
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, tmp_dir).collect()} == set(range(30))


def test_odd_and_empty_tables(spark, tmp_dir):
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    for name, table in (("odd", documents(spark, odd_texts(), [None] * 5 + [9] * (len(odd_texts()) - 5))), ("none", spark.createDataFrame([], DOCUMENTS))):
        for _, stage in corpus_pipeline.STAGES:
            table = stage(spark, table, tmp_dir)
        assert (table.count() > 0) == (name == "odd")


def test_sample_tables(spark, data_root):
    assert corpus_pipeline.run(spark, os.path.join(data_root, "sf0.001")).count() > 100

import random

from fieldsales.llm.token_totals import commit_changes, document_changes, token_totals, tokenizer_version
from fieldsales.llm.tokens import tokenizer_file
from pyspark.sql import functions as F
from tests.llm.rows import documents, odd_texts, words
from tests.llm.test_packing import whole_text_ids

FILES = [tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("word_bpe_49k.json")]


def counted(texts, sources):
    want = {}
    for file in FILES:
        for text, source in zip(texts, sources):
            n, tokens = want.get((source, "en", tokenizer_version(file)), (0, 0))
            want[source, "en", tokenizer_version(file)] = (n + 1, tokens + len(whole_text_ids(file.replace(".tiktoken", ".json"), text)))
    return want


def totals(spark, folder):
    return {(r["source"], r["lang"], r["tokenizer"]): (r["documents"], r["tokens"]) for r in token_totals(spark, folder).collect()}


def test_totals_follow_inserts_revisions_and_deletes(spark, tmp_dir):
    rng = random.Random(1)
    texts = odd_texts()
    sources = [None if i % 7 == 0 else f"site{i % 3}" for i in range(len(texts))]
    first = documents(spark, texts, sources=sources)
    assert commit_changes(first.withColumn("sign", F.lit(1)), tmp_dir, "2024-01-01", FILES)
    assert totals(spark, tmp_dir) == counted(texts, sources)

    revised = [" ".join(words(rng, 9)) if i % 4 == 0 else text for i, text in enumerate(texts)][:-5]
    moved = ["elsewhere" if i % 5 == 0 else source for i, source in enumerate(sources)][:-5]
    changes = document_changes(first, documents(spark, revised, sources=moved))
    assert commit_changes(changes, tmp_dir, "2024-01-02", FILES)
    assert totals(spark, tmp_dir) == counted(revised, moved)
    assert not commit_changes(changes, tmp_dir, "2024-01-02", FILES)
    assert totals(spark, tmp_dir) == counted(revised, moved)


def test_an_unfinished_write_and_a_second_one_do_not_count(spark, tmp_dir):
    one = documents(spark, ["some words"]).withColumn("sign", F.lit(1))
    commit_changes(one, tmp_dir, "a", FILES[:1])
    row = spark.read.parquet(f"{tmp_dir}/batch=a/write=*")
    row.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{tmp_dir}/batch=b/write=0")
    row.write.parquet(f"{tmp_dir}/batch=a/write=zz")
    assert [n for n, _ in totals(spark, tmp_dir).values()] == [1]
    assert commit_changes(one, tmp_dir, "b", FILES[:1])
    assert [n for n, _ in totals(spark, tmp_dir).values()] == [2]


def test_one_python_step_counts_with_all_tokenizers(spark, tmp_dir, monkeypatch):
    docs = documents(spark, odd_texts()).withColumn("sign", F.lit(1))
    seen, coalesce = [], type(docs).coalesce
    monkeypatch.setattr(type(docs), "coalesce", lambda df, n: seen.append(df._jdf.queryExecution().executedPlan().toString()) or coalesce(df, n))
    assert commit_changes(docs, tmp_dir, "all", FILES)
    assert [plan.count("EvalPython") for plan in seen] == [1]


def test_nothing_committed(spark, tmp_dir):
    assert token_totals(spark, tmp_dir).count() == 0
    commit_changes(documents(spark, []).withColumn("sign", F.lit(1)), tmp_dir, "none", FILES[:1])
    assert token_totals(spark, tmp_dir).count() == 0


def test_changes_see_copies_and_columns_that_swap_a_null(spark):
    columns = "doc_id bigint, source string, lang string, text string"
    before = spark.createDataFrame([(1, "en", None, "a"), (2, "s", "en", "b"), (None, "s", "en", "c"), (4, "s", "en", None)], columns)
    after = spark.createDataFrame([(1, None, "en", "a"), (2, "s", "en", "b"), (None, "s", "en", "c"), (None, "s", "en", "c"), (None, "s", "en", "c")], columns)
    found = {(r["doc_id"], r["source"], r["lang"], r["text"], r["sign"]) for r in document_changes(before, after).collect()}
    assert found == {(1, "en", None, "a", -1), (1, None, "en", "a", 1), (None, "s", "en", "c", 2), (4, "s", "en", None, -1)}
    assert document_changes(after, after).isEmpty()

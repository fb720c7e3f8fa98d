"""One function for each corpus job, on the tables ``documents``, ``pages``, ``benchmark`` and ``conversations``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsales.llm import (
    chat_roles,
    decontamination,
    lexical_search,
    licences,
    line_quality,
    packing,
    personal_data,
    sharding,
    simhash,
    token_files,
    token_totals,
    url_rules,
)
from fieldsales.llm.tokens import tokenizer_file
from fieldsales.session import scratch_path, stored


URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    packed = packing.pack(_table(spark, sf_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def line_quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text counts of each document and whether to keep it."""
    return line_quality.quality_verdicts(_table(spark, sf_dir, "documents"))


def token_file_contents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as compressed token files and list the documents read back from them."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(_table(spark, sf_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sixteen shards of near equal bytes, equal texts together."""
    sharded = sharding.balanced_shards(_table(spark, sf_dir, "documents"), shards=16)
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The benchmark passages that documents contain."""
    return decontamination.contaminated(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's fingerprint and its group of near-duplicates."""
    return simhash.near_duplicates(_table(spark, sf_dir, "documents"), shingle_words=3, distance=3)


def licences_found(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licence statements in documents."""
    return licences.licence_statements(_table(spark, sf_dir, "documents"))


def updated_token_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count one snapshot of the documents with two tokenizers, bring the totals up to a later one, and read them."""
    folder = scratch_path(after.sparkSession, "token-totals")
    tokenizers = [tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("word_bpe_49k.json")]
    token_totals.commit_changes(before.withColumn("sign", F.lit(1)), folder, "first", tokenizers)
    changes = token_totals.document_changes(before, after)
    # Whoever is unsure whether a batch arrived sends it again: it counts once.
    for _ in range(2):
        token_totals.commit_changes(changes, folder, "second", tokenizers)
    return token_totals.token_totals(after.sparkSession, folder)


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether the URL rules allow each page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(_table(spark, sf_dir, "pages"), rules)


def repaired_conversations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every turn of every conversation with its repaired role and its part of the rendered chat."""
    return chat_roles.repair_roles(_table(spark, sf_dir, "conversations"))


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that rank highest for the words of each benchmark item."""
    index = stored(lexical_search.build_index(_table(spark, sf_dir, "documents")), "search-index")
    return lexical_search.search(index, _table(spark, sf_dir, "benchmark"), best=10)


def personal_data_found(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of personal data in each document; the counts and the digest are of the usual notations."""
    docs = _table(spark, sf_dir, "documents")
    found = personal_data.personal_data(docs, personal_data.train(docs))
    listed = {c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",") for c in ("base", "spans")}
    counts = [F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed["base"], 256).alias("base_sha256"), listed["spans"].alias("spans"))

"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

Totals are never recounted.  Each batch of changes is summed up, inserts
counting +1 and deletes -1 times, and stored as a small table of
differences; the totals are the sum of all batches.  A revised document is
a delete of its old text and an insert of its new one.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsales.llm.tokens import token_counts
from fieldsales.session import stored

GROUP = ["source", "lang", "tokenizer"]
CHANGES = "source string, lang string, tokenizer string, documents bigint, tokens bigint"


def tokenizer_version(path: str) -> str:
    """A tokenizer's name and the start of its file's digest, so that a changed vocabulary is a new version."""
    return f"{Path(path).stem}@{hashlib.sha256(Path(path).read_bytes()).hexdigest()[:8]}"


def document_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The signed rows that turn one snapshot of the documents into another.

    A document whose text, source or language differs gives a row with ``sign`` -1 as it was and one with +1 as
    it is.  Documents that a snapshot holds several times count as often: ``sign`` is how many copies came or went.
    Only digests of the documents are compared, so unchanged texts are never moved.
    """
    columns = ["doc_id", "source", "lang", "text"]
    # Digests skip nulls, so they also take in which columns are null.
    state = F.xxhash64(*columns, *(F.isnull(c) for c in columns))
    old, new = (docs.select(*columns, state.alias("state")) for docs in (before, after))
    signed = old.select("state", F.lit(-1).alias("sign")).unionByName(new.select("state", F.lit(1).alias("sign")))
    changed = stored(signed.groupBy("state").agg(F.sum("sign").cast("int").alias("sign")).where("sign != 0"), "changed-documents")
    gone = old.join(changed.where("sign < 0"), "state").dropDuplicates(["state"])
    come = new.join(changed.where("sign > 0"), "state").dropDuplicates(["state"])
    return gone.unionByName(come).drop("state")


def _committed(spark: SparkSession, folder: str) -> dict[str, str]:
    """The complete write of each batch.  If two runs wrote a batch, the first by name counts."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{folder}/batch=*/write=*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    writes = sorted((str(status.getPath().getParent().toString()) for status in found), reverse=True)
    return {re.search("/batch=([^/]*)/", path)[1]: path for path in writes}


def commit_changes(changes: DataFrame, folder: str, batch: str, tokenizers: Sequence[str]) -> bool:
    """Add a batch of changes (``source, lang, text, sign``) to the totals in ``folder``, once.

    Does nothing and returns False if the batch is there already.  A run that
    stops half-way leaves a write without its mark of success, which never
    counts; the next run writes the batch anew beside it.  ``tokenizers`` are
    files; each counts every text.  Null sources and languages form groups of
    their own, a null text has no tokens, and a batch without rows is committed as one.
    """
    if not re.fullmatch(r"[\w.-]+", batch):
        raise ValueError(f"a batch name has letters, digits, '.', '_' and '-' only: {batch!r}")
    if batch in _committed(changes.sparkSession, folder):
        return False
    versions = F.array(*(F.lit(tokenizer_version(t)) for t in tokenizers))
    counts = F.arrays_zip(versions.alias("tokenizer"), token_counts(tokenizers)("text").alias("tokens"))
    counted = changes.select("source", "lang", "sign", F.explode(counts).alias("count"))
    summed = counted.groupBy("source", "lang", "count.tokenizer").agg(
        F.sum("sign").cast("bigint").alias("documents"), F.sum(F.col("sign") * F.col("count.tokens")).alias("tokens")
    )
    summed.coalesce(1).write.parquet(f"{folder}/batch={batch}/write={uuid.uuid4().hex}")
    return True


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The current totals: ``source, lang, tokenizer, documents, tokens``; groups without documents are left out."""
    writes = list(_committed(spark, folder).values())
    changes = spark.read.schema(CHANGES).parquet(*writes) if writes else spark.createDataFrame([], CHANGES)
    totals = changes.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return totals.where("documents != 0 or tokens != 0")

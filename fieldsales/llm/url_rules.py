"""Allowing and blocking pages by URL rules, looked up in a sorted array of digests.

A rule is a host and the start of a path, such as ``example.org/es/``.  It
fits the host, its subdomains, and every path that starts with its own.  All
rules' 64-bit digests lie sorted in a file that each task maps into memory.
A URL gives a digest for each rule that could fit it; binary search finds
them for a whole batch at once, and the stored rule text settles collisions.
"""

from __future__ import annotations

import io
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsales.session import scratch_path

#: Rules that are sent to every task as files (some 100 bytes each); longer lists are joined instead.
MAPPED_RULES = 1_000_000


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case (A-Z) and path of a URL; both empty if it is null or has no ``://``."""
    scheme = F.instr(url, "://")
    after = F.when(scheme > 0, url.substr(scheme + 3, F.length(url)))
    host = F.regexp_extract(after, r"^[^/?#]*", 0)
    path = F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def candidate_rules(host: str, path: str, lengths: list[int]) -> list[str]:
    """Every rule that could fit, longest first: the host or a parent domain, and the path cut to a rule's length."""
    labels = host.split(".")
    domains = [".".join(labels[i:]) for i in range(len(labels))]
    fitting = {d + path[:n] for d in domains if d for n in lengths if n <= len(path)}
    return sorted(fitting, key=lambda rule: (len(rule), rule), reverse=True)


class RuleArray:
    """The rules' sorted digests, texts and verdicts, in files that are mapped into memory."""

    PARTS = ("digests", "ends", "texts", "allowed")

    def __init__(self, name: str, folder: str):
        self.digests, self.ends, self.texts, self.allowed = (
            np.load(os.path.join(folder, f"{name}-{part}.npy"), mmap_mode="r") for part in self.PARTS
        )

    @classmethod
    def files(cls, rules: list[tuple[str, bool]], name: str) -> dict[str, bytes]:
        """The files to map, by name."""
        digests = np.array([xxhash.xxh64_intdigest(rule) for rule, _ in rules], np.uint64)
        order = np.argsort(digests, kind="stable")
        texts = [rules[i][0].encode() for i in order]
        parts = (
            digests[order],
            np.cumsum([len(t) for t in texts], dtype=np.int64),
            np.frombuffer(b"".join(texts), np.uint8),
            np.array([rules[i][1] for i in order], bool),
        )
        found = {}
        for part, values in zip(cls.PARTS, parts):
            np.save(file := io.BytesIO(), values)
            found[f"{name}-{part}.npy"] = file.getvalue()
        return found

    def find(self, candidates: list[str]) -> np.ndarray:
        """Each candidate's place in the array, or -1."""
        found = np.full(len(candidates), -1)
        digests = np.array([xxhash.xxh64_intdigest(c) for c in candidates], np.uint64)
        first, last = np.searchsorted(self.digests, digests, "left"), np.searchsorted(self.digests, digests, "right")
        for i in np.flatnonzero(first < last):
            for at in range(first[i], last[i]):
                if self.text(at) == candidates[i]:
                    found[i] = at
        return found

    def text(self, at: int) -> str:
        return self.texts[self.ends[at - 1] if at else 0 : self.ends[at]].tobytes().decode()


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", mapped_rules: int = MAPPED_RULES) -> DataFrame:
    """Judge the ``url`` of every row of ``pages`` by ``rules`` (``host, path, verdict``).

    Columns ``page_id, host, path, rule, verdict``.  Of the rules that fit, the longest wins; if none does, ``rule``
    is null and the verdict is ``default``, for URLs on no list.  If a rule is given twice,
    ``block`` wins.  Rules with a null part are ignored.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    listed = (
        rules.select(F.concat("host", "path").alias("rule"), "path", (F.col("verdict") == "allow").alias("allowed"))
        .where("rule is not null and allowed is not null")
        .groupBy("rule")
        .agg(F.bool_and("allowed").alias("allowed"), F.collect_set(F.length("path")).alias("lengths"))
    )
    lengths = sorted(r[0] for r in listed.select(F.explode("lengths")).distinct().collect())
    judge = _judge_by_array if listed.count() <= mapped_rules else _judge_by_join
    verdict = F.when(F.col("allowed"), "allow").when(~F.col("allowed"), "block").otherwise(default)
    return judge(urls, listed.select("rule", "allowed"), lengths).select("page_id", "host", "path", "rule", verdict.alias("verdict"))


def _write_shared(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a file through Spark's file systems, in portions."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target, False)
    for at in range(0, len(content), 1 << 20):
        out.write(bytearray(content[at : at + (1 << 20)]))
    out.close()


def _judge_by_array(urls: DataFrame, rules: DataFrame, lengths: list[int]) -> DataFrame:
    spark, name = urls.sparkSession, f"url-rules-{uuid.uuid4().hex}"
    rows = [(r["rule"], r["allowed"]) for r in rules.collect()]
    folder = scratch_path(spark, "url-rules")
    for file, content in RuleArray.files(rows, name).items():
        _write_shared(spark, f"{folder}/{file}", content)
        spark.sparkContext.addFile(f"{folder}/{file}")

    @F.pandas_udf("rule string, allowed boolean")
    def look_up(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        array = RuleArray(name, SparkFiles.getRootDirectory())
        for hosts, paths in batches:
            candidates = [candidate_rules(host, path, lengths) for host, path in zip(hosts, paths)]
            places = array.find([c for of_url in candidates for c in of_url])
            rule, allowed, at = [], [], 0
            for of_url in candidates:
                fits = places[at : at + len(of_url)]
                at += len(of_url)
                best = next((p for p in fits if p >= 0), None)
                rule.append(None if best is None else array.text(best))
                allowed.append(None if best is None else bool(array.allowed[best]))
            yield pd.DataFrame({"rule": pd.Series(rule, dtype=object), "allowed": pd.Series(allowed, dtype=object)})

    return urls.withColumn("found", look_up("host", "path")).select("*", "found.*")


def _judge_by_join(urls: DataFrame, rules: DataFrame, lengths: list[int]) -> DataFrame:
    """The same by a join, for rule lists too long to send to every task."""
    sites = urls.select("host", "path").distinct()

    @F.pandas_udf("array<string>")
    def candidates(hosts: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series([candidate_rules(host, path, lengths) for host, path in zip(hosts, paths)])

    fitting = sites.select("host", "path", F.explode(candidates("host", "path")).alias("rule")).join(rules, "rule")
    best = fitting.groupBy("host", "path").agg(F.max(F.struct(F.length("rule").alias("n"), "rule", "allowed")).alias("best"))
    return urls.join(best, ["host", "path"], "left").select("page_id", "host", "path", "best.rule", "best.allowed")

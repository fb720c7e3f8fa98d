import random
import re
from pathlib import Path

import numpy as np
import pytest

from fieldsales.llm import url_rules
from fieldsales.llm.url_rules import RuleArray, judge_urls

RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("a.example.org", "/es/x", "allow"),
    ("com", "", "block"),
    ("com", "", "allow"),
    ("bücher.de", "/ä", "block"),
    (None, "/", "block"),
]
# Made-up addresses, odd ones among them.
URLS = [
    None,
    "",
    "example.org/es/1",
    "://",
    "http://",
    "HTTP://A.Example.ORG/es/x1?q=://b.com/",
    "https://example.org/es/",
    "https://notexample.org/es/",
    "https://example.org/ES/",
    "https://x.example.org/en/199#top",
    "https://example.org",
    "https://example.org?/es/",
    "ftp://com/",
    "ftp://com.net/",
    "http://www.bücher.de/ähre",
    "http://BÜCHER.de/ähre",
    "x\n://a.com#/",
    "http://..com/",
]


def plain_verdict(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host) :])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fit = [(len(h + p), h + p, v == "block") for h, p, v in RULES if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
    _, rule, block = max(fit, default=(0, None, False))
    return host, path, rule, "block" if block else "allow"


@pytest.mark.parametrize("mapped", [100, 0])
def test_verdicts_match_a_plain_check_of_every_rule(spark, mapped):
    rng = random.Random(1)
    urls = URLS + [f"http://{rng.choice(['', 'a.', 'b.a.'])}{rng.choice(['example.org', 'x.com', 'org'])}/{rng.choice(['es', 'en'])}/{rng.choice('1x')}" for _ in range(50)]
    rows = [(i, url, "clash", True) for i, url in enumerate(urls)] + [(None, "http://a.org/", None, None)] * 2
    pages = spark.createDataFrame(rows, "page_id bigint, url string, rule string, allowed boolean")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = judge_urls(pages, rules, mapped_rules=mapped).collect()
    assert {r["page_id"]: tuple(r)[1:] for r in found if r["page_id"] is not None} == {i: plain_verdict(u) for i, u in enumerate(urls)}
    assert len(found) == len(rows)


def test_no_rules_and_no_pages(spark):
    none = spark.createDataFrame([], "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "http://a.org/")], "page_id bigint, url string")
    assert [tuple(r) for r in judge_urls(pages, none).collect()] == [(1, "a.org", "/", None, "allow")]
    assert judge_urls(pages.limit(0), none).count() == 0


def test_equal_digests_are_told_apart_by_the_text(tmp_dir, monkeypatch):
    monkeypatch.setattr(url_rules.xxhash, "xxh64_intdigest", lambda text: len(text))
    rules = [("aa", True), ("bb", False), ("ccc", True)]
    for name, content in RuleArray.files(rules, "rules").items():
        Path(tmp_dir, name).write_bytes(content)
    array = RuleArray("rules", tmp_dir)
    places = array.find(["bb", "dd", "aa", "ccc", "c"])
    assert isinstance(array.digests, np.memmap)
    assert [array.text(p) if p >= 0 else None for p in places] == ["bb", None, "aa", "ccc", None]

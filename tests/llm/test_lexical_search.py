import math
import random
import re
from collections import Counter

import pytest

from fieldsales.llm import lexical_search
from fieldsales.llm.lexical_search import build_index, search
from fieldsales.session import stored
from tests.llm.rows import documents, odd_texts, words

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def term_list(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def plain_ranking(texts, queries, best):
    """Every document scored for every query."""
    counts = [Counter(term_list(t)) for t in texts]
    n, total = sum(bool(c) for c in counts), sum(c.total() for c in counts)
    found = Counter(t for c in counts for t in c)
    ranked = {}
    for q, query in enumerate(queries):
        scores = []
        for doc_id, c in enumerate(counts):
            m = 10 + 90 * c.total() * n // total if c else 0
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * found[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in set(term_list(query))
                if c[t]
            )
            if score:
                scores.append((-score, doc_id))
        ranked[q] = [(i + 1, doc_id, -s) for i, (s, doc_id) in enumerate(sorted(scores)[:best])]
    return ranked


def asked(spark, queries):
    return spark.createDataFrame([(i, q, "x") for i, q in enumerate(queries)], "item_id bigint, text string, doc_id string")


def results(found, n):
    rows = sorted(tuple(r) for r in found.collect())
    return {q: [r[1:] for r in rows if r[0] == q] for q in range(n)}


@pytest.mark.parametrize("query_chars", [1 << 17, 400])
def test_finds_what_scoring_every_document_finds(spark, monkeypatch, query_chars):
    monkeypatch.setattr(lexical_search, "QUERY_CHARS", query_chars)
    rng = random.Random(1)
    few = words(rng, 150)
    texts = odd_texts() + ["-".join(rng.choices(few, range(1, 151), k=rng.randint(1, 200))) for _ in range(900)]
    texts += [texts[-1]] * 30 + ["Größe ÉTÉ été 12a_b", "\x80  x"]
    queries = [" ".join(rng.choices(few, k=rng.randint(1, 40))).title() for _ in range(40)]
    queries += ["", None, "!?", "unheard", "ÉTÉ a B 12A", texts[-3], " ".join(few)]
    index = stored(build_index(documents(spark, texts)), "search-index")
    assert results(search(index, asked(spark, queries)), len(queries)) == plain_ranking(texts, queries, 10)


def test_most_documents_are_ruled_out_unread(spark):
    rng = random.Random(2)
    texts = [" ".join(words(rng, 60)) for _ in range(2000)]
    blocks = [r.asDict() for r in build_index(documents(spark, texts)).collect()]
    query = sorted(set(lexical_search.terms(" ".join(texts[7].split()[:20]).encode())))
    found = Counter(t for text in texts for t in set(lexical_search.terms(text.encode())))
    ranking = lexical_search.Ranking([query], {w: found[w] for w in query}, len(texts), sum(len(t.split()) for t in texts), 1)
    read = []
    for block in blocks:
        block["texts"] = type("Texts", (list,), {"__getitem__": lambda own, i: read.append(i) or list.__getitem__(own, i)})(map(bytes, block["texts"]))
        ranking.add(block)
    assert ranking.results[0][0][2] == 7 and len(read) < 200


def test_empty_tables_and_missing_ids(spark):
    none = stored(build_index(documents(spark, [])), "search-index")
    assert search(none, asked(spark, ["a"])).count() == 0
    index = stored(build_index(documents(spark, ["a b", "a b", "c"], ids=[5, None, 5])), "search-index")
    assert search(index, asked(spark, [])).count() == 0
    found = [(r["rank"], r["doc_id"]) for r in search(index, asked(spark, ["a b"])).orderBy("rank").collect()]
    assert found == [(1, None), (2, 5)]

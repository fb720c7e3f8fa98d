"""Small tables for the corpus tests.  All texts, names and turns in them are made up."""

import random

DOCUMENTS = "doc_id bigint, text string, lang string, source string, link string, row bigint, ids binary"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice(["ka", "lo", "mi", "tu", "re", "sz", "é", "ß"]) for _ in range(rng.randint(1, 5))) for _ in range(n)]


def documents(spark, texts: list[str | None], ids: list[int | None] | None = None, sources: list[str | None] | None = None):
    """Documents with extra columns whose names the operators use themselves."""
    rows = [
        (ids[i] if ids else i, text, "en", sources[i] if sources else "site", "link", 7, b"x") for i, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCUMENTS)


def odd_texts() -> list[str | None]:
    rng = random.Random(5)
    long = " ".join(words(rng, 30_000))
    copies = [" ".join(words(rng, 40))] * 5
    return [None, "", " \t\n ", "a", "two words", "tab\tand\nline\x0bfeed", long, *copies, *(" ".join(words(rng, n)) for n in range(1, 60))]

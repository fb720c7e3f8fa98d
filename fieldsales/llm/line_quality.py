"""Quality rules for web text: counts within a document, and lines that many documents of a host share.

Menus, notices and other boilerplate repeat over the documents of a host.
Lines are hashed and counted per host; those found in many documents are
taken out, and a document of which little is left is rejected.  Everything
runs as column expressions and aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldsales.session import stored

WHITE_SPACE = " \t\n\x0b\f\r"
WHITE_SPACES = r"[\x20\x09-\x0D]+"
WINDOW = 5
HALF = 0xFFFFFFFF

#: A line counts as boilerplate from so many documents of one host on.
MAX_DOCUMENTS = 10
#: A document must keep this share of its words.
LEAST_KEPT = 0.2


def _words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(trimmed != "", F.split(trimmed, WHITE_SPACES)).otherwise(F.array().cast("array<string>"))


def _lines(text: Column) -> Column:
    """The lines that hold a word."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")


def _line_key(line: Column) -> Column:
    """Hash of a line without regard to case and spacing."""
    return F.xxhash64(F.lower(F.regexp_replace(F.btrim(line, F.lit(WHITE_SPACE)), WHITE_SPACES, " ")))


def _marks(line: Column) -> Column:
    """The least and the greatest hash of a line's neighbouring words; a small edit rarely changes both."""
    pairs = F.transform(
        F.array(_words(F.lower(line))),
        lambda words: F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(1))), lambda a, b: F.hash(a, b).cast("bigint")),
    )
    # Both in one number, half each, to keep the rows of lines small.
    both = F.transform(pairs, lambda p: F.shiftleft(F.array_min(p), 32).bitwiseOR(F.array_max(p).bitwiseAND(F.lit(HALF))))
    return F.get(both, F.lit(0))


def _halves(marks: Column) -> Column:
    return F.explode(F.array(F.shiftrightunsigned(marks, 32), marks.bitwiseAND(F.lit(HALF))))


def text_counts(docs: DataFrame) -> DataFrame:
    """Add the counts of each document's own text, and its lines as ``_lines`` (hash, words, marks).

    ``n_repeat_words`` counts words in runs of five that occur twice or more
    in the text: the runs' hashes are sorted with their places, equal
    neighbours mark repeats, and overlapping runs count each word once.
    """
    split = docs.withColumns({"_words": _words(F.col("text")), "_text_lines": _lines(F.col("text"))})
    runs = F.when(
        F.size("_words") >= WINDOW,
        F.transform(F.sequence(F.lit(0), F.size("_words") - WINDOW), lambda i: F.xxhash64(*(F.get("_words", i + k) for k in range(WINDOW)))),
    )
    hashed = split.withColumn("_runs", runs)
    placed = F.sort_array(F.transform("_runs", lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
    sorted_runs = hashed.withColumn("_sorted", F.when(F.size(F.array_distinct("_runs")) < F.size("_runs"), placed))
    repeated = F.filter(
        "_sorted",
        lambda x, i: x["run"].eqNullSafe(F.get("_sorted", i - 1)["run"]) | x["run"].eqNullSafe(F.get("_sorted", i + 1)["run"]),
    )
    covered = F.aggregate(
        F.sort_array(F.transform(repeated, lambda x: x["at"])),
        F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda seen, at: F.struct((seen["n"] + F.least(F.lit(WINDOW), at - seen["last"])).alias("n"), at.alias("last")),
        lambda seen: seen["n"],
    )
    symbols = F.length(F.regexp_replace(F.coalesce("text", F.lit("")), r"[^#*$%&|<>]+", ""))
    return sorted_runs.withColumns(
        {
            "n_words": F.size("_words").cast("bigint"),
            "word_chars": F.length(F.array_join("_words", "")).cast("bigint"),
            "n_symbols": symbols.cast("bigint"),
            "n_dup_lines": (F.size("_text_lines") - F.size(F.array_distinct("_text_lines"))).cast("bigint"),
            "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("bigint"),
            "_lines": F.transform("_text_lines", lambda x: F.struct(_line_key(x).alias("line"), F.size(_words(x)).alias("words"), _marks(x).alias("marks"))),
        }
    ).drop("_words", "_text_lines", "_runs", "_sorted")


def _copy_groups(pages: DataFrame) -> DataFrame:
    """Name a group for pages that share most of their lines with each other: ``host, text_key, copy_of``.

    ``pages`` has a row for each shared line of a page, and tells in ``edited`` if its other lines are edits of shared
    lines, which must hold for most pages of a group.  A page is compared with those that have one of
    its three least hashes in common.  It belongs to them if lines that half of them have make up half of it, and
    if it is about as long as these lines.  Pages that each pick a few of many shared lines have no group.
    """
    words = lambda lines: F.aggregate(lines, F.lit(0).cast("bigint"), lambda n, x: n + x["words"])
    whole = pages.groupBy("host", "text_key", "text_words", "edited").agg(F.collect_list(F.struct("line", "words")).alias("lines"))
    near = whole.withColumn("copy_of", F.explode(F.slice(F.sort_array("lines.line"), 1, 3)))
    counts = near.select("host", "copy_of", "edited", F.inline("lines")).groupBy("host", "copy_of", "line").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("edited").alias("n_edited"), F.max("words").alias("words")
    )
    # Every page of a group has the line that names it.
    named = F.max(F.when(F.col("line") == F.col("copy_of"), F.struct("n", "n_edited"))).alias("named")
    usual = counts.groupBy("host", "copy_of").agg(named, F.collect_list(F.struct("line", "words", "n")).alias("all"))
    usual = usual.where("2 * named.n_edited > named.n").withColumn("size", F.col("named.n")).select("host", "copy_of", F.filter("all", lambda x: 2 * x["n"] >= F.col("size")).alias("usual"))
    # Stored, so that the join can split a group of very many pages over tasks.
    both = near.join(stored(usual, "usual-lines"), ["host", "copy_of"])
    common = words(F.filter("lines", lambda x: F.array_contains("usual.line", x["line"])))
    alike = both.where((2 * common >= words("lines")) & (10 * F.col("text_words") >= 9 * words("usual")))
    return alike.groupBy("host", "text_key").agg(F.min("copy_of").alias("copy_of"))


def boilerplate_lines(lines: DataFrame, max_documents: int) -> DataFrame:
    """Lines (``host, line``) that at least ``max_documents`` documents of a host share.

    ``lines`` has a row for each line of each document: ``host, line, words, marks``, and the
    document's ``text_key`` and ``text_words``.  Copies of one text count as one document, and so do lightly edited
    copies: texts of mostly shared lines whose others are edits of shared lines, which keep one of their ``marks``,
    and which share most of their lines with each other (see ``_copy_groups``).
    A page with a menu and a few words of its own is a document like any other.
    """
    texts = lines.distinct()
    often = texts.groupBy("host", "line").agg(F.count(F.lit(1)).alias("texts"), F.first("marks").alias("marks")).where(F.col("texts") >= max_documents)
    often = stored(often, "shared-lines")
    shared = texts.drop("marks").join(often.select("host", "line"), ["host", "line"])
    pages = shared.groupBy("host", "text_key", "text_words").agg(F.sum("words").alias("shared_words")).where("2 * shared_words > text_words").select("host", "text_key")
    known = often.select("host", _halves(F.col("marks")).alias("mark")).distinct().withColumn("known", F.lit(1))
    marked = texts.join(pages, ["host", "text_key"]).select("host", "text_key", "line", "words", _halves(F.col("marks")).alias("mark"))
    alike = marked.join(known, ["host", "mark"], "left").groupBy("host", "text_key", "line", "words").agg(F.max("known").alias("known"))
    copies = alike.groupBy("host", "text_key").agg((F.count("known") == F.count(F.lit(1))).alias("edited"))
    groups = _copy_groups(shared.join(copies, ["host", "text_key"]))
    counted = shared.join(groups, ["host", "text_key"], "left").select("host", "line", F.coalesce("copy_of", "text_key").alias("document")).distinct()
    return counted.groupBy("host", "line").count().where(F.col("count") >= max_documents).select("host", "line")


def _judged(docs: DataFrame, columns: list[str], host: str, max_documents: int, least_kept: float) -> DataFrame:
    """The named columns as struct ``document``, with the counts, the verdicts and the lines to take out."""
    # As a struct, a missing host equals itself.
    rows = docs.select(F.struct(*columns).alias("document"), "text", F.struct(host).alias("host"))
    counted = stored(text_counts(rows).drop("text").withColumn("row", F.monotonically_increasing_id()), "line-quality")
    lines = counted.select("row", "host", F.xxhash64("_lines").alias("text_key"), F.col("n_words").alias("text_words"), F.inline("_lines"))
    removed = (
        lines.drop("marks").join(stored(boilerplate_lines(lines.drop("row"), max_documents), "boilerplate"), ["host", "line"])
        .groupBy("row")
        .agg(F.sum("words").alias("removed_words"), F.collect_set("line").alias("removed_lines"))
    )
    judged = counted.drop("_lines", "host").join(removed, "row", "left").fillna(0, ["removed_words"])
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    depleted = F.col("n_words") - F.col("removed_words") < least_kept * F.col("n_words")
    return judged.withColumn("base_failed", base_failed).withColumn("kept", ~F.col("base_failed") & ~depleted)


def quality_verdicts(
    docs: DataFrame, host: str = "source", max_documents: int = MAX_DOCUMENTS, least_kept: float = LEAST_KEPT
) -> DataFrame:
    """Judge every document of ``docs`` (``doc_id``, ``text`` and the ``host`` column).

    ``base_failed``: under ten words, or over a fifth of them in repeated
    runs.  ``kept``: not ``base_failed``, and at least ``least_kept`` of the
    words lie outside lines that ``max_documents`` documents of the host share.
    A null text has no words.  Rows that repeat an id are judged one by one, and an empty table gives none.
    """
    return _judged(docs, ["doc_id"], host, max_documents, least_kept).select(
        "document.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "removed_words",
    )


def clean_documents(
    docs: DataFrame, host: str = "source", max_documents: int = MAX_DOCUMENTS, least_kept: float = LEAST_KEPT
) -> DataFrame:
    """The documents that ``quality_verdicts`` keeps, without their boilerplate lines; all columns stay.

    A null text has no words, so its document goes.
    """
    kept = _judged(docs, docs.columns, host, max_documents, least_kept).where("kept")
    own = F.filter(F.split("document.text", "\n"), lambda line: ~F.array_contains("removed_lines", _line_key(line)))
    text = F.when(F.col("removed_lines").isNull(), F.col("document.text")).otherwise(F.array_join(own, "\n"))
    return kept.select(*(text.alias(c) if c == "text" else F.col("document")[c].alias(c) for c in docs.columns))

"""Quality rules that clean line by line before they judge a document.

Lines that look like menus, notices, decoration or word lists are taken out
first; a document goes if it is too short, repeats itself, or loses too much of
its text with those lines. Everything is built from SQL functions on the row, so
the scan is one narrow stage whose work depends only on the length of the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.common import SPACE, free_name, let, read_table, word_list

#: Words of a window whose repetition counts.
WINDOW = 5
#: Phrases of notices that sites put on every page.
BOILERPLATE = ("all rights reserved", "cookie", "privacy policy", "terms of use", "terms of service",
               "subscribe to", "sign in", "log in", "click here", "enable javascript", "powered by")
#: Characters of the longest line that can be such a notice.
NOTICE_LENGTH = 150
#: Three separators between the entries of a menu.
MENU = r"(?:[|»›•·][^|»›•·]*+){3}"
#: Marks that end a sentence or a part of one.
SENTENCE_END = r"[.!?…:;。！？]"
#: Marks that decorate a word instead of ending it.
DECORATION = r"[#*$%&<>=_~^]{2,}|!{2,}"


def _covered(windows: Column) -> Column:
    """Words that stand in a window found twice or more; ``windows``: a hash for each start position."""
    at = lambda a, i: F.get(a, i)["h"]
    # Equal windows become neighbours; their start positions, in order, then cover up to WINDOW words each.
    repeated = lambda s: F.sort_array(F.filter(
        F.transform(s, lambda w, i: F.when((w["h"] == at(s, i - 1)) | (w["h"] == at(s, i + 1)), w["i"])),
        lambda i: i.isNotNull()))
    cover = lambda r: F.aggregate(
        F.transform(r, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(r, i + 1) - p, F.lit(WINDOW)))),
        F.lit(0), lambda total, n: total + n)
    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
        let(let(ordered, repeated), cover))


def repeated_words(words: Column) -> Column:
    """How many words stand in a window of ``WINDOW`` words that the text holds twice or more, the first included."""

    def windows(hashes: Column) -> Column:
        return F.transform(F.slice(hashes, F.lit(1), F.size(hashes) - (WINDOW - 1)),
                           lambda h, i: F.xxhash64(h, *(F.get(hashes, i + k) for k in range(1, WINDOW))))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) <= WINDOW, 0).otherwise(let(let(hashes, windows), _covered))


def good_line(line: Column) -> Column:
    """Whether a line reads like text: sentence marks, no menu, no notice, little decoration."""
    words = F.regexp_count(line, F.lit(f"[^{SPACE}]+"))
    notice = let(F.lower(line), lambda low: F.exists(F.array(*map(F.lit, BOILERPLATE)), lambda phrase: F.contains(low, phrase)))
    return (line.rlike(SENTENCE_END) & ~line.rlike(MENU)
            & (~line.rlike(DECORATION) | (5 * F.regexp_count(line, F.lit(DECORATION)) <= words))
            & ((F.length(line) > NOTICE_LENGTH) | ~notice))


def letters(text: Column) -> Column:
    """Characters of a text that stand in words."""
    for mark in " \t\n\v\f\r":
        text = F.replace(text, F.lit(mark), F.lit(""))
    return F.length(text)


def line_rules(docs: DataFrame, least_words: int = 10, most_repeated: int = 20, least_left: int = 50,
               column: str = "quality") -> DataFrame:
    """``docs`` with the struct column ``column``: the counts, the cleaned text and the verdict.

    Fields: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, clean_text.
    base_failed: under ``least_words`` words, or over ``most_repeated`` % of them in repeated windows. kept: not
    base_failed, and the good lines hold at least ``least_left`` % of the characters in words. A null or empty
    text has no words and fails. Repeated rows are judged alike; a column of that name in the input is replaced.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.split(text, "\n")
    filled = F.filter(lines, lambda x: x.rlike(f"[^{SPACE}]"))
    clean = F.array_join(F.filter(lines, good_line), "\n")

    def counts(words: Column) -> Column:
        n = F.size(words).cast("long")
        return F.struct(n.alias("n_words"), repeated_words(words).cast("long").alias("n_repeat_words"))

    measured = docs.withColumn(column, F.struct(
        let(word_list(F.col("text")), counts).alias("words"), letters(text).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(filled, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        let(clean, lambda t: F.struct(t.alias("text"), letters(t).alias("chars"))).alias("clean")))
    n, repeated = F.col(f"{column}.words.n_words"), F.col(f"{column}.words.n_repeat_words")
    failed = (n < least_words) | (100 * repeated > most_repeated * n)
    enough = 100 * F.col(f"{column}.clean.chars") >= least_left * F.col(f"{column}.word_chars")
    return measured.withColumn(column, F.struct(
        n.alias("n_words"), f"{column}.word_chars", f"{column}.n_symbols", f"{column}.n_dup_lines",
        repeated.alias("n_repeat_words"), failed.alias("base_failed"), (~failed & enough).alias("kept"),
        F.col(f"{column}.clean.text").alias("clean_text")))


def clean_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, without their bad lines; n_chars, if there, follows the text."""
    found = free_name("quality", docs)
    kept = line_rules(docs, column=found).where(f"{found}.kept")
    new = {"text": F.col(f"{found}.clean_text"), "n_chars": F.length(f"{found}.clean_text").cast("long")}
    return kept.select(*(new.get(c, F.col(f"`{c}`")).alias(c) for c in docs.columns))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document of a data folder."""
    found = line_rules(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", *(f"quality.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")))

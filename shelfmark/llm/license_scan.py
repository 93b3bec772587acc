"""Finding licences in texts with ordered signature rules.

A text is reduced to its words. Its words decide which of the rules are tried at
all, since each rule names a word without which it can't match. Where findings lie
inside each other, the one from the stronger rule stays: the level of a rule
decides first, and among rules of one level the longer finding, then the rule that
comes first.
"""

from __future__ import annotations

import functools
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.common import read_table
from shelfmark.llm.license_rules import RULES

#: Phrases that count wherever they stand, whatever other rules find around them.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: How sure a finding of each level makes that a text is under a licence; phrases are level 0.
SURE = (0.9, 1.0, 0.9, 0.6, 0.3)

#: ASCII letters in lower case, digits and all bytes of other characters stay; the rest becomes a space.
WORDS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).replace(bytes(range(65, 91)), bytes(range(97, 123)))

FOUND = "array<struct<label:string,level:int,first_word:long,n_words:long>>"
FOUND_TYPE = pa.list_(pa.struct([("label", pa.string()), ("level", pa.int32()), ("first_word", pa.int64()), ("n_words", pa.int64())]))


class Rule(NamedTuple):
    place: int
    level: int
    label: str
    finds: re.Pattern


class Finding(NamedTuple):
    start: int
    end: int
    level: int
    rule: int
    label: str


@functools.cache
def rules(text: str = RULES) -> dict[bytes, list[Rule]]:
    """The rules by keyword, phrases first."""
    lines = [f"0 {label.split('-')[0]} {label} {phrase}" for phrase, label in PHRASES.items()] + text.strip().splitlines()
    by_keyword: dict[bytes, list[Rule]] = {}
    for place, line in enumerate(lines):
        level, keyword, label, pattern = line.split(" ", 3)
        finds = re.compile(rb"(?<![^ ])(?:" + pattern.encode() + rb")(?![^ ])")
        by_keyword.setdefault(keyword.encode(), []).append(Rule(place, int(level), label, finds))
    return by_keyword


def strongest(found: list[Finding]) -> list[Finding]:
    """The findings that don't lie inside one of the same or a stronger level; phrases always stay."""
    ends = [-1] * len(SURE)  # of the findings so far, the furthest of each level or a stronger one
    kept = []
    for f in sorted(found, key=lambda f: (f.start, -f.end, f.level, f.rule)):
        if f.level == 0 or ends[f.level] < f.end:
            kept.append(f)
        for level in range(f.level, len(SURE)):
            ends[level] = max(ends[level], f.end)
    return kept


def scan(text: bytes) -> tuple[int, list[tuple[str, int, int, int]]]:
    """Number of words of a text, and its findings: label, level, first word and number of words."""
    words = text.translate(WORDS).split()
    keywords = rules().keys() & set(words)
    if not keywords:
        return len(words), []
    plain = b" ".join(words)
    found = [Finding(*m.span(), rule.level, rule.place, rule.label)
             for keyword in keywords for rule in rules()[keyword] for m in rule.finds.finditer(plain)]
    if not found:
        return len(words), []
    starts = list(accumulate((len(w) + 1 for w in words), initial=0))
    place = lambda at: bisect_left(starts, at)
    return len(words), [(f.label, f.level, place(f.start), place(f.end) - place(f.start)) for f in strongest(found)]


def license_findings(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, found) for each row of ``docs``; found: label, level, first word and number of words, in order.

    Level 0 marks the PHRASES, the others are those of the rules. Words are runs of letters and digits, counted from 0;
    null and empty texts have none. Rows with null or repeated ids are searched as they are; columns beyond doc_id and
    text are not used.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, found = [], []
            for text in batch.column("text"):
                size, own = scan(text.as_buffer().to_pybytes())
                n.append(size)
                found.append([dict(zip(("label", "level", "first_word", "n_words"), f)) for f in own])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(found, FOUND_TYPE)],
                                             ["doc_id", "n_words", "found"])

    text = F.coalesce("text", F.lit("")).alias("text")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text).mapInArrow(work, f"doc_id long, n_words long, found {FOUND}")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in every document of a data folder, and how sure the findings are together."""
    phrases = F.filter("found", lambda f: f["level"] == 0)
    first = F.transform(phrases, lambda f: f["first_word"])
    labels = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda f: f["label"]))), ",")
    sure = F.transform("found", lambda f: F.element_at(F.array(*map(F.lit, SURE)), f["level"] + 1))
    return license_findings(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"), F.array_min(first).alias("first_word"),
        F.array_max(first).alias("last_word"), labels(phrases).alias("base_labels"), labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(sure), F.lit(0.0)).alias("score"))

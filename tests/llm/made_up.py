"""Small tables for tests of whole jobs; all texts are made up."""

from __future__ import annotations

import random

#: Columns that the operators might use as names are among them.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row int, block int, kept_row int, Quality string"


def data_folder(spark, scratch: str, texts: list, ids: list | None = None, sources=("a", "b", None)) -> str:
    """A data folder whose table documents holds ``texts``, in two files."""
    rows = [(i, t, "en", sources[k % len(sources)], len(t or ""), 7, 1, 2, "own")
            for k, (i, t) in enumerate(zip(ids or range(len(texts)), texts))]
    spark.createDataFrame(rows, SCHEMA).repartition(2).write.parquet(f"{scratch}/documents.parquet")
    return scratch


def odd_texts(seed: int, words: str, n: int = 40) -> list:
    """Texts of some of the ``words`` with white space and marks of all kinds between them, and null, empty and long ones."""
    draw = random.Random(seed)
    between = [" ", " ", " ", " ", "  ", "\n", "\n\n", "\t", " \n ", ", ", ". ", "-", "\r\n", "\v", "\x0c", "　", "\xa0", "…", "'s "]
    texts = ["".join(x for w in draw.choices(words.split(), k=draw.randint(1, 30)) for x in (w, draw.choice(between))) for _ in range(n)]
    return [None, "", " ", "\n", "a", " a", "a ", "é", "日本 語", *texts, *texts[:3], " ".join(draw.choices(words.split(), k=30_000))]

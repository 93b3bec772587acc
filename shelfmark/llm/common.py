"""Helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.session import scratch_path

#: ASCII white space, as a regular-expression class body.
SPACE = r"\x20\x09-\x0D"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet into the shared checkpoint folder and read back.

    Later jobs start from the files, so a lost executor costs a task and not the
    steps before it, and several readers don't repeat the work.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once per row, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def word_list(text: Column) -> Column:
    """The words of a text (runs without ASCII white space); none for a null text."""
    text = F.coalesce(text, F.lit(""))
    for mark in "\t\n\v\f\r":  # splitting at one fixed character takes a third of the time of a pattern
        text = F.replace(text, F.lit(mark), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def free_name(name: str, docs: DataFrame) -> str:
    """``name``, made longer until ``docs`` has no such column in any case."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def numbered(docs: DataFrame, name: str) -> tuple[DataFrame, str]:
    """``docs`` written with a row number that stays the same in every later read, and its column's name.

    The number tells apart rows that agree in every column. The name is one that ``docs`` doesn't have.
    """
    row = free_name("row_number", docs)
    return written(docs.withColumn(row, F.monotonically_increasing_id()), name), row


class WordMemory:
    """What a task has learned about words, so that each is worked out once.

    ``learn`` gives the values of new words. The memory forgets all words before they take over ``most`` bytes;
    ``entry`` is about what a word takes besides its letters. Empty it at the end of a task: Spark keeps Python
    processes for later tasks.
    """

    def __init__(self, learn: Callable[[list[str]], list], most: int = 48 << 20, entry: int = 260):
        self.learn, self.most, self.entry = learn, most, entry
        self.known: dict[str, object] = {}
        self.size = 0

    def table(self, texts: list[list[str]]) -> dict:
        """A dictionary that holds the values of all words of ``texts``, for use until the next call."""
        words = set(chain.from_iterable(texts))
        new = list(words.difference(self.known))
        size = sum(map(len, new)) + self.entry * len(new)
        if self.size + size > self.most and self.known:
            self.forget()
            new = list(words)
            size = sum(map(len, new)) + self.entry * len(new)
        if new:
            self.known.update(zip(new, self.learn(new)))
            self.size += size
        return self.known

    def forget(self) -> None:
        self.known, self.size = {}, 0

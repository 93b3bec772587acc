"""Preference pairs as a shared prompt and two completions.

A pair holds two conversations of which one is preferred. The turns that both
begin with are rendered once, as the prompt; what follows is rendered for each
side with a mask that tells which characters to train on: what the assistant
says, and the mark that ends its turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Marks before a turn's role, between role and text, and after the text.
BEGIN, BREAK, END = "<|turn|>", "\n", "<|end|>\n"
#: The role whose turns are learned.
LEARNED = "assistant"


def common_turns(a: Column, b: Column) -> Column:
    """Number of turns that two conversations share from the start."""
    differ = F.transform(F.slice(a, F.lit(1), F.least(F.size(a), F.size(b))), lambda turn, k: ~turn.eqNullSafe(F.get(b, k)))
    first = F.array_position(differ, True)
    return F.when(first > 0, first - 1).otherwise(F.size(differ)).cast("int")


def _header(turn: Column) -> Column:
    return F.concat(F.lit(BEGIN), F.coalesce(turn["role"], F.lit("")), F.lit(BREAK))


def _said(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit(END))


def rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_header(t), _said(t))), "")


def masked(turns: Column) -> Column:
    """Start and end (exclusive) of the characters to train on in ``rendered(turns)``."""
    zero = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(done: Column, turn: Column) -> Column:
        start = done["at"] + F.length(_header(turn))
        end = start + F.length(_said(turn))
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(turn["role"].eqNullSafe(F.lit(LEARNED)), F.concat(done["spans"], span))
                        .otherwise(done["spans"]).alias("spans"))

    return F.aggregate(turns, zero, step, lambda done: done["spans"])


def preference_examples(pairs: DataFrame) -> DataFrame:
    """(pair_id, shared_turns, prompt, chosen, chosen_mask, rejected, rejected_mask) of each pair.

    ``pairs``: pair_id, and chosen and rejected as arrays of (role, text). A null conversation has no turns; equal
    conversations leave two empty completions, and one that the other goes on from leaves one. A null role or text is
    rendered as empty and equals only another null. Repeated pairs come out repeated; other columns are not used.
    """
    turns = lambda c: F.coalesce(F.transform(c, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))),
                                 F.array().cast("array<struct<role:string,text:string>>"))
    pairs = pairs.select("pair_id", turns("chosen").alias("a"), turns("rejected").alias("b"))
    pairs = pairs.withColumn("shared_turns", common_turns(F.col("a"), F.col("b")))
    rest = lambda c: F.slice(c, F.col("shared_turns") + 1, F.size(c))
    pairs = pairs.select("pair_id", "shared_turns", F.slice("a", F.lit(1), F.col("shared_turns")).alias("p"),
                         rest("a").alias("a"), rest("b").alias("b"))
    return pairs.select("pair_id", "shared_turns", rendered(F.col("p")).alias("prompt"),
                        rendered(F.col("a")).alias("chosen"), masked(F.col("a")).alias("chosen_mask"),
                        rendered(F.col("b")).alias("rejected"), masked(F.col("b")).alias("rejected_mask"))

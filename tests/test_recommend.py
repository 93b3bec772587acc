"""Related products and recommendations against brute force, and the models against simple baselines."""

import datetime as dt
import random
from pathlib import Path

import numpy as np
import pytest

from shelfmark.operators import  relisted

# Made-up reviews: one customer knows nearly every product, two products are known by nearly everyone.
DRAW = random.Random(5)
SEEN = {("busy", p) for p in range(40)} | {("second", p) for p in range(0, 40, 2)} | {("", 3), ("", 4)}
SEEN |= {(f"c{c}", p) for c in range(60) for p in {0, 1, DRAW.randrange(45), DRAW.randrange(45)}}


@pytest.fixture(scope="module")
def seen(spark):
    return spark.createDataFrame(sorted(SEEN), "customer string, id_product long")


def test_relisted_products_match_by_words(spark):
    """Case, order, repeats and spaces don't matter; equal similarity goes to the smallest id."""
    new = [(1, "The  Rivers of\u3000Europe"), (2, "europe OF rivers the the"), (3, None), (4, " \t "), (5, "a b c d e"),
           (6, "a b x y z"), (7, "alone"), (8, "one two three four")]
    known = [(20, "rivers of the Europe"), (10, "Rivers, of the Europe"), (11, "the europe of rivers"), (12, "a b c"),
             (12, "a b c d"), (13, None), (14, ""), (15, "one two three"), (16, "one two four"), (17, "one two")]
    got = relisted.match_titles(spark.createDataFrame(new, "id_product int, title string"),
                                spark.createDataFrame(known, "id_product long, title string"))
    assert sorted(map(tuple, got.collect())) == [(1, 11, 1.0), (2, 11, 1.0), (5, 12, 0.8), (8, 15, 0.75)]


@pytest.mark.parametrize("short", [0, 3, 10])
def test_relisted_products_are_the_best_of_all_pairs(spark, monkeypatch, short):
    """Made-up titles of few different words, so that nearly all share some."""
    draw = random.Random(3)
    titles = [" ".join(draw.choices("abcdefghijklmn", k=draw.randrange(1, 14))) for _ in range(300)]
    new, known = list(enumerate(titles[:100])), list(enumerate(titles[100:], 1000))
    want = []
    for i, title in new:
        a = set(title.split())
        like, at = max((len(a & b) / len(a | b), -k) for k, other in known if (b := set(other.split())))
        want += [(i, -at, like)] if like >= 0.6 else []
    monkeypatch.setattr(relisted, "SHORT", short)
    got = relisted.match_titles(spark.createDataFrame(new, "id_product int, title string"),
                                spark.createDataFrame(known, "id_product long, title string"))
    assert sorted(map(tuple, got.collect())) == want

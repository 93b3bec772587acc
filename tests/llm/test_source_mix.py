"""Targets and filling of the source mix, against brute force on random sources with ties."""

import random
from fractions import Fraction

from made_up import data_folder
from shelfmark.llm import mixing


def shares(sizes, weights=(1, 2, 3), most=3):
    """Targets by giving out what is left again and again, in exact numbers."""
    left, got, open_ = Fraction(sum(sizes)), [Fraction(0)] * len(sizes), set(range(len(sizes)))
    while left and open_:
        unit = left / sum(weights[i % 3] for i in open_)
        full = {i for i in open_ if got[i] + unit * weights[i % 3] >= most * sizes[i]}
        for i in full or open_:
            new = Fraction(most * sizes[i]) if full else got[i] + unit * weights[i % 3]
            left, got[i] = left - (new - got[i]), new
        open_ -= full or open_
    return got


def test_targets_with_ties(spark):
    draw = random.Random(4)
    cases = [[100, 200, 600], [5] * 7, [0, 0, 0], [0, 3, 0, 900], *([draw.choice([1, 2, 3, 6, 50, 999]) for _ in range(draw.randint(1, 9))] for _ in range(6))]
    for sizes in cases:
        sources = spark.createDataFrame([(f"s{i:02}", n, 1, 1.0) for i, n in enumerate(sizes)], "source string, source_size long, n_docs long, speed double")
        got = {r.source: r.target for r in mixing.source_targets(sources).collect()}
        assert all(abs(got[f"s{i:02}"] - float(t)) < 1e-6 * (1 + t) for i, t in enumerate(shares(sizes))), (sizes, got)


def test_sources_come_within_their_shortest_left_document(spark, scratch):
    draw = random.Random(6)
    names = ["a", "b", "c", "d", None]
    texts = ["word " * draw.choice([0, 1, 2, 7, 40, 300, 2500]) for _ in range(400)]
    got = mixing.document_mix(spark, data_folder(spark, scratch, texts, sources=names)).collect()
    assert len(got) == len(texts)
    for k in range(len(names)):
        own = [r for r in got if r.doc_id % len(names) == k]
        gap = own[0].target - sum(r.taken for r in own)
        left = [r.size for r in own if r.size and r.taken < 3 * r.size and r.taken <= own[0].target // own[0].source_size * r.size]
        assert all(r.size == texts[r.doc_id].count("word") and r.taken <= 3 * r.size for r in own)
        assert abs(gap) < min(left, default=1)


def test_nothing_to_mix(spark, scratch):
    docs = spark.read.parquet(data_folder(spark, scratch, ["a", None, ""]) + "/documents.parquet")
    assert mixing.mixed(docs.where("false")).count() == 0
    clash = docs.selectExpr("*", "1 as taken_row", "2 as col", "3 as times")
    mix = mixing.mix_documents(clash)
    assert mix.columns == clash.columns and mix.count() >= 1

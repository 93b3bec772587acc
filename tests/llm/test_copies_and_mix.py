"""Exact and near duplicates and the source mix, against brute force on small rows with odd ones among them."""

import random
import re

import numpy as np
import pytest

from shelfmark.llm import exact_dedup, mixing, quality_rules, simhash

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, row_number int"


def documents(spark, texts, sources=("a", "b", None)):
    """Rows with columns that the operators also use as names; the texts are made up."""
    rows = [(i, t, "en", sources[i % len(sources)], len(t or ""), "own", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def made_up_texts(n=60):
    draw = random.Random(3)
    texts = [" ".join(draw.choices("red green blue old new big small stone river tree".split(), k=draw.randint(1, 40))) for _ in range(n)]
    return [*texts, None, "", " \t\n", "one", "ONE", "long " * 20_000, *texts[:9], *(t.replace(" ", "\n\t ") for t in texts[3:9])]


def test_exact_duplicates(spark):
    texts = made_up_texts()
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    got = {r.doc_id: r for r in exact_dedup.exact_duplicates(documents(spark, texts)).collect()}
    for i, text in enumerate(plain):
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (plain.index(text), plain.count(text), plain.index(text) == i)


def test_rounds_of_merging_agree(spark):
    digests = exact_dedup.text_digests(documents(spark, made_up_texts()).repartition(5))
    runs = [sorted((bytes(r.digest), r.first_id, r.copies) for r in exact_dedup.merged_runs(digests, n).collect()) for n in (4, 64)]
    assert runs[0] == runs[1] and len(runs[0]) == len({r[0] for r in runs[0]})


def test_repeated_rows_leave_one(spark):
    docs = documents(spark, ["a b", "a  b", "c"])
    twice = docs.union(docs)
    kept = exact_dedup.drop_exact_duplicates(twice)
    assert kept.columns == twice.columns and sorted((r.doc_id, r.text, r.kept) for r in kept.collect()) == [(0, "a b", "own"), (2, "c", "own")]
    assert exact_dedup.drop_exact_duplicates(docs.where("doc_id < 0")).count() == 0


def groups(values, radius):
    top = list(range(len(values)))
    for _ in values:
        for i, v in enumerate(values):
            top[i] = min(top[j] for j, w in enumerate(values) if bin(v ^ w).count("1") <= radius)
    return top


@pytest.mark.parametrize("radius", [2, 24])
def test_near_duplicates(spark, radius):
    got = sorted(simhash.near_duplicates(documents(spark, made_up_texts()), radius=radius).collect(), key=lambda r: r.doc_id)
    values = [int(r.fingerprint, 16) for r in got]
    top = groups(values, radius)
    assert [r.component_id for r in got] == top
    assert values[60:63] == [0, 0, 0] and values[63] == values[64]


def test_near_copies_leave_one_of_each_group_without_or_with_repeated_ids(spark):
    texts = ["the red fox sleeps under a tree", "a big stone lies in the river", "new ships sail to old towns at night"]
    for ids in ([None] * 4, [7] * 4, [None, 7, 7, 3]):
        docs = spark.createDataFrame([*zip(ids, [*texts, texts[0]])], "doc_id long, text string")
        kept = [tuple(r) for r in simhash.drop_near_duplicates(docs).collect()]
        assert sorted(t for _, t in kept) == sorted(texts)
    assert (3, texts[0]) in kept


def test_tree_finds_all_within_reach():
    draw = np.random.default_rng(5)
    points = draw.integers(0, 1 << 63, 500).astype(np.uint64)
    points[250:] = points[:250] ^ (np.uint64(1) << draw.integers(0, 60, 250).astype(np.uint64))
    tree, found = simhash.grow(points, 8), set()
    simhash.walk(tree, points, 2, lambda leaf, of: found.update((int(points[q]), int(p)) for q in of for p in leaf
                                                                if np.bitwise_count(points[q] ^ p) <= 2))
    assert found == {(int(a), int(b)) for a in points for b in points[np.bitwise_count(a ^ points) <= 2]}


def test_near_duplicates_of_nothing_and_one(spark):
    docs = documents(spark, ["a b c d"])
    assert simhash.near_duplicates(docs.where("doc_id < 0")).count() == 0
    assert simhash.drop_near_duplicates(docs.union(docs)).count() == 1


def test_targets_share_by_weight_up_to_the_limit(spark):
    sources = spark.createDataFrame([("b", 10, 1, 1.0), ("a", 500, 9, 1.0), (None, 90, 3, 1.0)],
                                    "source string, source_size long, n_docs long, speed double")
    got = {r.source: r.target for r in mixing.source_targets(sources).collect()}
    # 600 words: b can take 30 at most and null 270, a gets what they leave.
    assert got == {"b": 30.0, None: 270.0, "a": 300.0}


def test_mix_comes_near_its_targets(spark):
    docs = documents(spark, made_up_texts(300))
    got = mixing.mixed(docs).collect()
    assert sorted(map(str, got)) == sorted(map(str, mixing.mixed(docs).collect())) and len(got) == docs.count()
    by_target = {}
    for r in got:
        assert r.taken % max(1, r.size) == 0 and r.taken <= 3 * r.size
        by_target.setdefault(r.target, []).append(r.taken)
    assert all(abs(sum(taken) - target) <= 40 or sum(taken) > 20_000 for target, taken in by_target.items())
    times = {r.doc_id: r.times for r in got}
    mix = mixing.mix_documents(docs)
    assert mix.columns == docs.columns and mix.count() == sum(times.values())


def test_columns_with_the_names_of_helpers(spark):
    docs = documents(spark, ["This is a line of a text that has more than ten words in it.", None]).selectExpr(
        "*", "1 as kept_row", "2 as quality_", "3 as Quality", "4 as own_quality", "5 as component")
    for step in (exact_dedup.drop_exact_duplicates, simhash.drop_near_duplicates, quality_rules.clean_documents):
        kept = step(docs)
        assert kept.columns == docs.columns and {(r.kept_row, r.Quality, r.own_quality) for r in kept.collect()} == {(1, 3, 4)}

"""Approximate statistics against their exact values and stated error bounds."""

import math

import pytest
from pyspark.sql import functions as F

import comparison as C
from shelfmark.operators import sketches
from shelfmark.sources import tables


@pytest.fixture(scope="module")
def review(spark):
    return tables.staged(spark, C.data_dir("sf0.01"), "stg_review").cache()


@pytest.fixture(scope="module")
def product(spark):
    return tables.staged(spark, C.data_dir("sf0.01"), "stg_product").cache()


def test_heavy_hitters_bounds(review):
    rows = review.where(F.col("customer").isNotNull())
    n = rows.count()
    exact = {r.customer: r.n for r in rows.groupBy("customer").agg(F.count("*").alias("n")).collect()}
    got = {r.customer: r.est_reviews for r in sketches.heavy_hitters(review.repartition(6)).collect()}
    for c, k in exact.items():
        if k >= 0.005 * n:
            assert c in got
    for c, est in got.items():
        assert exact[c] >= 0.004 * n
        assert abs(est - exact[c]) <= 0.001 * n
    assert "A0100000000000" in got


def test_heavy_hitters_with_tiny_summaries(spark):
    # Made-up customers: one writes 40% of rows, the rest are spread thin.
    rows = [("hot",)] * 400 + [(f"c{i % 300}",) for i in range(600)]
    df = spark.createDataFrame(rows, "customer string").repartition(4)
    got = {r.customer: r.est_reviews for r in sketches.heavy_hitters(df, share=0.2, slack=0.05).collect()}
    assert set(got) == {"hot"} and abs(got["hot"] - 400) <= 50


def test_distinct_reviewers_within_five_percent(product, review):
    exact = {r.id_product: r.n for r in review.groupBy("id_product")
             .agg(F.countDistinct("customer").alias("n")).collect()}
    for r in sketches.approx_distinct_reviewers_per_product(review).collect():
        assert abs(r.approx_customers - exact[r.id_product]) <= 0.05 * exact[r.id_product]
    groups = product.select("id_product", "prod_group").distinct()
    exact_g = {r.prod_group: r.n for r in review.join(groups, "id_product")
               .groupBy("prod_group").agg(F.countDistinct("customer").alias("n")).collect()}
    for r in sketches.approx_distinct_customers_per_group(product, review).collect():
        assert abs(r.approx_customers - exact_g[r.prod_group]) <= 0.05 * exact_g[r.prod_group]


def test_votes_quantiles_rank_condition(product, review):
    groups = product.select("id_product", "prod_group").distinct()
    votes = {}
    for r in review.join(groups, "id_product").select("prod_group", "votes").collect():
        votes.setdefault(r.prod_group, []).append(r.votes)
    for r in sketches.votes_quantiles(product, review).collect():
        vs = votes[r.prod_group]
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vs
            assert sum(x <= v for x in vs) >= (q - 0.01) * len(vs)
            assert sum(x < v for x in vs) <= (q + 0.01) * len(vs)


def test_sample_is_reproducible_and_sized(review):
    a = sketches.sample_rows(review, "id_review", 0.01, 7)
    b = sketches.sample_rows(review.repartition(5), "id_review", 0.01, 7)
    ids_a = sorted(r.id_review for r in a.collect())
    assert ids_a == sorted(r.id_review for r in b.collect())
    n = review.count()
    assert abs(len(ids_a) - n * 0.01) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1
    assert len(set(ids_a)) == len(ids_a)

"""Approximate and sampled review statistics.

* Distinct reviewers use mergeable HyperLogLog sketches: one sketch per
  product (built with map-side combining, so the hot product is one partial
  sketch per task), then unions of product sketches per group. No review row
  is joined to the product table.
* Vote quantiles come from a per-(product, votes) histogram, summed per group;
  the histogram is small because votes take few distinct values, and the
  chosen value is exact, which is within any approximate bound.
* Heavy hitters come from a frequent-items sketch: each task keeps a bounded
  number of counters over its rows, and the sketches are merged.
* Sampling draws each row independently by a seeded hash of its id, so the
  sample does not depend on how the table is split.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HLL_LG_K = 14  # 2^14 registers: relative standard error about 0.8% once a sketch is dense


def _named(customer: str) -> Column:
    """A customer as the sketches count it: they pass over empty texts, which are a value here."""
    return F.concat(F.lit("="), F.col(customer))


def _product_groups(product: DataFrame) -> DataFrame:
    return product.select("id_product", "prod_group").distinct()


def approx_distinct_reviewers_per_product(review: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per product, an HLL sketch estimate of distinct customers.

    The sketches keep exact coupon lists while a product has few reviewers,
    so small counts come out exact and large ones within the sketch's error.
    """
    return review.groupBy("id_product").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(_named("customer"), lg_k)).cast("double").alias("approx_customers"))


def approx_distinct_customers_per_group(product: DataFrame, review: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    sketches = review.groupBy("id_product").agg(F.hll_sketch_agg(_named("customer"), lg_k).alias("sk"))
    return (
        _product_groups(product).join(sketches, "id_product")
        .groupBy("prod_group")
        .agg(F.hll_union_agg("sk", True).alias("sk"))
        .select("prod_group", F.hll_sketch_estimate("sk").cast("double").alias("approx_customers"))
    )


def votes_quantiles(product: DataFrame, review: DataFrame, quantiles=(0.5, 0.9, 0.99)) -> DataFrame:
    """Per group, the smallest votes value v with at least q of the group's rows at or below v."""
    hist = review.groupBy("id_product", "votes").agg(F.count(F.lit(1)).alias("n"))
    per_group = (
        _product_groups(product).join(hist, "id_product")
        .groupBy("prod_group", "votes").agg(F.sum("n").alias("n"))
    )
    w = Window.partitionBy("prod_group").orderBy(F.asc_nulls_first("votes")).rowsBetween(
        Window.unboundedPreceding, 0)
    tot = Window.partitionBy("prod_group")
    cum = (per_group.where(F.col("votes").isNotNull())
           .withColumn("cum", F.sum("n").over(w))
           .withColumn("total", F.sum("n").over(tot)))
    names = [f"p{round(qv * 100)}" for qv in quantiles]
    aggs = [F.min(F.when(F.col("cum") >= F.lit(qv) * F.col("total"), F.col("votes"))).cast("int").alias(name)
            for qv, name in zip(quantiles, names)]
    return cum.groupBy("prod_group").agg(*aggs)


def heavy_hitters(review: DataFrame, share: float = 0.005, slack: float = 0.001) -> DataFrame:
    """Customers with at least ``share`` of non-NULL reviews, counts within ``slack`` * n.

    A sketch of m counters is off by at most 3.5 / m of all rows, here half the slack. Customers are reported from
    share - slack / 2 upward, so all with the full share are there and none below share - slack.
    """
    most = math.ceil(1 / (share - slack))  # no more customers can have such a share
    top = F.call_function("approx_top_k", _named("customer"), F.lit(most), F.lit(math.ceil(7 / slack)))
    found = review.where(F.col("customer").isNotNull()).agg(top.alias("top"), F.count(F.lit(1)).alias("n"))
    return (found.select("n", F.explode("top").alias("t")).where(F.col("t.count") >= (share - slack / 2) * F.col("n"))
            .select(F.substring("t.item", 2, 1 << 30).alias("customer"), F.col("t.count").alias("est_reviews")))


def sample_rows(df: DataFrame, key: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by a seeded hash of ``key``."""
    scale = 1 << 30
    u = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(scale))
    return df.where(u < F.lit(int(round(fraction * scale))))

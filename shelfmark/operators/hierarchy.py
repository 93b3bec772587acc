"""The category tree: transitive closure, depth and subtree product counts.

The closure is built breadth first with joins: each round extends the newest
(category, ancestor) pairs by one parent link and keeps only pairs not seen
before, so it stops after as many rounds as the deepest chain (or cycle)
needs. Each round's pairs are checkpointed into the shared checkpoint folder,
which keeps the plan short and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.session import checkpoint_root


def parent_links(category: DataFrame) -> DataFrame:
    """Distinct (id_category, id_father) pairs with a non-NULL father."""
    return (category.where(F.col("id_category_father").isNotNull())
            .select("id_category", F.col("id_category_father").alias("id_father")).distinct())


def category_ancestors(category: DataFrame) -> DataFrame:
    """Every (id_category, id_ancestor, distance) reachable over one or more parent links."""
    checkpoint_root(category.sparkSession)
    links = parent_links(category).checkpoint()
    step = links.select(F.col("id_category").alias("via"), F.col("id_father").alias("next"))
    frontier = links.select("id_category", F.col("id_father").alias("id_ancestor"), F.lit(1).alias("distance"))
    known = frontier.checkpoint()
    frontier = known
    distance = 1
    while True:
        distance += 1
        extended = (
            frontier.join(step, frontier["id_ancestor"] == step["via"])
            .select("id_category", F.col("next").alias("id_ancestor"))
            .distinct()
            .join(known.select("id_category", "id_ancestor"), ["id_category", "id_ancestor"], "left_anti")
            .withColumn("distance", F.lit(distance))
            .checkpoint()
        )
        if extended.isEmpty():
            break
        known = known.unionByName(extended).checkpoint()
        frontier = extended
    return known.select("id_category", "id_ancestor", F.col("distance").cast("int").alias("distance"))


def category_depth(category: DataFrame, ancestors: DataFrame | None = None) -> DataFrame:
    """Depth and top node of every category; NULL for conflicting fathers or cycles on the chain."""
    ancestors = ancestors if ancestors is not None else category_ancestors(category)
    fathers = parent_links(category).groupBy("id_category").agg(F.count(F.lit(1)).alias("n_fathers"))
    # A node is unclear if it has conflicting fathers or is its own ancestor.
    own = ancestors.where(F.col("id_category") == F.col("id_ancestor")).select("id_category").distinct()
    unclear = (fathers.where(F.col("n_fathers") > 1).select("id_category")
               .unionByName(own).distinct().withColumn("unclear", F.lit(True)))
    chain = ancestors.select("id_category", F.col("id_ancestor").alias("node"), "distance").unionByName(
        category.select("id_category").distinct().select("id_category", F.col("id_category").alias("node"),
                                                         F.lit(0).alias("distance")))
    flagged = chain.join(unclear.withColumnRenamed("id_category", "node"), "node", "left")
    per_id = flagged.groupBy("id_category").agg(
        F.max(F.coalesce("unclear", F.lit(False))).alias("bad"),
        F.max_by("node", "distance").alias("top"),
        F.max("distance").alias("depth"),
    )
    ids = category.select("id_category").distinct()
    return ids.join(per_id, "id_category", "left").select(
        "id_category",
        F.when(~F.col("bad"), F.col("top")).alias("top_id"),
        F.when(~F.col("bad"), F.col("depth")).cast("int").alias("depth"),
    )


def category_subtree_product_counts(category: DataFrame, product_category: DataFrame,
                                    ancestors: DataFrame | None = None) -> DataFrame:
    """Distinct products linked to each category itself and to it or anything below it."""
    ancestors = ancestors if ancestors is not None else category_ancestors(category)
    links = product_category.select("id_product", F.col("id_category_son").alias("id_category")).distinct()
    direct = links.groupBy("id_category").agg(F.count(F.lit(1)).alias("n_direct"))
    lifted = (links.join(ancestors.select("id_category", "id_ancestor"), "id_category")
              .select(F.col("id_ancestor").alias("id_category"), "id_product"))
    subtree = (links.unionByName(lifted).distinct()
               .groupBy("id_category").agg(F.count(F.lit(1)).alias("n_subtree")))
    ids = category.select("id_category").distinct()
    return (ids.join(direct, "id_category", "left").join(subtree, "id_category", "left")
            .select("id_category",
                    F.coalesce("n_direct", F.lit(0)).cast("long").alias("n_direct"),
                    F.coalesce("n_subtree", F.lit(0)).cast("long").alias("n_subtree")))


# ---------------------------------------------------------------- the same results in SQL
# Plain-SQL statements of the tree queries above, used to check them. The
# recursion is bounded by the number of links, so cycles terminate.

_ANCESTORS_CTE = """
WITH RECURSIVE links AS (
  SELECT DISTINCT id_category, id_category_father AS id_father FROM stg_category WHERE id_category_father IS NOT NULL
), walk(id_category, id_ancestor, distance) AS (
  SELECT id_category, id_father, 1 FROM links
  UNION
  SELECT w.id_category, l.id_father, w.distance + 1
  FROM walk w JOIN links l ON l.id_category = w.id_ancestor
  WHERE w.distance < (SELECT COUNT(*) FROM links)
), ancestors AS (
  SELECT id_category, id_ancestor, CAST(MIN(distance) AS INTEGER) AS distance FROM walk GROUP BY 1, 2
)"""

CATEGORY_ANCESTORS_SQL = _ANCESTORS_CTE + "\nSELECT * FROM ancestors"

CATEGORY_SUBTREE_PRODUCT_COUNTS_SQL = _ANCESTORS_CTE + """,
pc AS (SELECT DISTINCT id_product, id_category_son AS id_category FROM stg_product_category),
lifted AS (
  SELECT id_category, id_product FROM pc
  UNION
  SELECT a.id_ancestor, pc.id_product FROM pc JOIN ancestors a USING (id_category)
)
SELECT c.id_category,
  (SELECT COUNT(*) FROM pc WHERE pc.id_category = c.id_category) AS n_direct,
  (SELECT COUNT(*) FROM lifted l WHERE l.id_category = c.id_category) AS n_subtree
FROM (SELECT DISTINCT id_category FROM stg_category) c"""

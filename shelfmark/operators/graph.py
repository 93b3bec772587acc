"""The similar-product graph: resolved links, reciprocity, reach, components, PageRank.

A link p -> q exists when a similar row (p, a) names an ASIN a carried by a
product row with id q. Links are resolved with one equi-join on the ASIN
after collapsing repeated rows; a heavily linked target (one hot ASIN) is a
skewed join key, which adaptive execution splits (skew-join handling).

Iterative algorithms (components, PageRank) run a few Spark jobs per round
over DataFrames and checkpoint their state into the shared checkpoint folder
every round, so plans stay short and a lost executor costs one round, not the
run.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.session import checkpoint_root


def product_nodes(product: DataFrame) -> DataFrame:
    return product.select("id_product").where(F.col("id_product").isNotNull()).distinct()


def resolved_links(product: DataFrame, similar: DataFrame) -> DataFrame:
    """Distinct links (src, dst) between products (self links kept)."""
    nodes = product_nodes(product)
    by_asin = product.where(F.col("asin").isNotNull()).select("asin", F.col("id_product").alias("dst")).distinct()
    pairs = similar.select(F.col("id_product").alias("src"), F.col("asin_similar").alias("asin")).distinct()
    return (
        pairs.join(by_asin, "asin")
        .select("src", "dst")
        .distinct()
        .join(nodes.withColumnRenamed("id_product", "src"), "src", "left_semi")
    )


def reciprocal_pairs(product: DataFrame, similar: DataFrame) -> DataFrame:
    links = resolved_links(product, similar).where(F.col("src") != F.col("dst"))
    back = links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return (links.join(back, ["src", "dst"], "left_semi")
            .where(F.col("src") < F.col("dst"))
            .select(F.col("src").alias("id_a"), F.col("dst").alias("id_b")))


def two_hop_counts(product: DataFrame, similar: DataFrame) -> DataFrame:
    """Per node: distinct other nodes reachable in one link, and in one or two links."""
    nodes = product_nodes(product)
    links = resolved_links(product, similar).persist(StorageLevel.MEMORY_AND_DISK)
    second = links.select(F.col("src").alias("mid"), F.col("dst").alias("dst2"))
    two = (links.join(second, links["dst"] == second["mid"])
           .select("src", F.col("dst2").alias("dst")))
    reach = links.select("src", "dst").unionByName(two).where(F.col("src") != F.col("dst")).distinct()
    one = links.where(F.col("src") != F.col("dst")).groupBy("src").agg(F.count(F.lit(1)).alias("n_one"))
    both = reach.groupBy("src").agg(F.count(F.lit(1)).alias("n_two"))
    return (nodes.join(one.withColumnRenamed("src", "id_product"), "id_product", "left")
            .join(both.withColumnRenamed("src", "id_product"), "id_product", "left")
            .select("id_product", F.coalesce("n_one", F.lit(0)).cast("long").alias("n_one"),
                    F.coalesce("n_two", F.lit(0)).cast("long").alias("n_two")))


def _undirected(edges: DataFrame) -> DataFrame:
    """Both directions of every edge (u, v), u != v."""
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Smallest node id of each node's component (alternating large-star / small-star).

    ``nodes``: column ``id``; ``edges``: columns ``u``, ``v`` (direction ignored).
    Each round rewires every edge towards the smallest id in its neighbourhood;
    the edge set shrinks to stars around each component's minimum in
    O(log^2 n) rounds (Kiveris et al., "Connected Components in MapReduce and
    Beyond", 2014). ``max_rounds`` only guards against a bug: reaching it raises.
    """
    checkpoint_root(edges.sparkSession)
    e = (edges.where(F.col("u") != F.col("v"))
         .select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct().checkpoint())
    for _ in range(max_rounds):
        # Large star: connect each strictly larger neighbour of u to the min of u's neighbourhood.
        d = _undirected(e)
        m = d.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = (d.join(m, "u").where(F.col("v") > F.col("u"))
                 .select(F.col("v").alias("u"), F.col("m").alias("v")))
        large = (large.where(F.col("u") != F.col("v"))
                 .select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct().checkpoint())
        # Small star: connect u and its smaller neighbours to the min of that set.
        d2 = _undirected(large).where(F.col("v") < F.col("u"))
        m2 = d2.groupBy("u").agg(F.min("v").alias("m"))
        small = (d2.join(m2, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
                 .unionByName(m2.select(F.col("u").alias("a"), F.col("m").alias("b")))
                 .where(F.col("a") != F.col("b"))
                 .select(F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v")).distinct().checkpoint())
        changed = (small.exceptAll(e).limit(1).count() + e.exceptAll(small).limit(1).count()) > 0
        e = small
        if not changed:
            break
    else:
        raise RuntimeError("connected components did not converge")
    label = _undirected(e).groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("component"))
    return (nodes.join(label.withColumnRenamed("u", "id"), "id", "left")
            .select("id", F.coalesce("component", "id").alias("component")))


def similar_components(product: DataFrame, similar: DataFrame) -> DataFrame:
    nodes = product_nodes(product).withColumnRenamed("id_product", "id")
    links = resolved_links(product, similar).select(F.col("src").alias("u"), F.col("dst").alias("v"))
    comp = connected_components(nodes, links)
    return comp.select(F.col("id").alias("id_product"), F.col("component").cast("long").alias("component_id"))


def pagerank(nodes: DataFrame, links: DataFrame, damping: float = 0.85, rel_tol: float = 1e-5,
             max_rounds: int = 1000) -> DataFrame:
    """PageRank with dangling mass spread uniformly over all nodes.

    ``nodes``: column ``id``; ``links``: distinct (src, dst), no self links.
    Stops when no score moved by more than ``rel_tol`` of itself in a round;
    with damping d the remaining error is at most about d / (1 - d) times that.
    Per round: one join of the links with the scores, one aggregation per
    target (combined map-side, so a node with a huge in-degree is cheap) and
    one small aggregate giving the change and the next dangling mass.
    """
    checkpoint_root(nodes.sparkSession)
    nodes = nodes.select("id").distinct().checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("score", F.lit(0.0))
    out_deg = links.groupBy("src").agg(F.count(F.lit(1)).alias("out"))
    weighted = links.join(out_deg, "src").select("src", "dst", (1.0 / F.col("out")).alias("w")).checkpoint()
    has_out = out_deg.select(F.col("src").alias("id"), F.lit(True).alias("has_out"))
    rank = nodes.join(has_out, "id", "left").select(
        "id", F.coalesce("has_out", F.lit(False)).alias("has_out"), F.lit(1.0 / n).alias("score")).checkpoint()
    dangling = rank.where(~F.col("has_out")).agg(F.sum("score")).first()[0] or 0.0
    for _ in range(max_rounds):
        contrib = (weighted.join(rank.select(F.col("id").alias("src"), "score"), "src")
                   .groupBy("dst").agg(F.sum(F.col("w") * F.col("score")).alias("c")))
        base = (1.0 - damping) / n + damping * dangling / n
        new_score = F.lit(base) + damping * F.coalesce("c", F.lit(0.0))
        new = (rank.join(contrib.withColumnRenamed("dst", "id"), "id", "left")
               .select("id", "has_out", new_score.alias("score"),
                       (F.abs(new_score - F.col("score")) / new_score).alias("rel_change")))
        # The scores feed two branches of the next round's plan; checkpointing
        # every round keeps that plan from doubling in size each round.
        new = new.checkpoint()
        stats = new.agg(F.max("rel_change"), F.sum(F.when(~F.col("has_out"), F.col("score")))).first()
        rank = new.drop("rel_change")
        dangling = stats[1] or 0.0
        if stats[0] < rel_tol:
            break
    else:
        raise RuntimeError("PageRank did not converge")
    return rank.select("id", "score")


def similar_pagerank(product: DataFrame, similar: DataFrame, damping: float = 0.85) -> DataFrame:
    nodes = product_nodes(product).withColumnRenamed("id_product", "id")
    links = resolved_links(product, similar).where(F.col("src") != F.col("dst"))
    pr = pagerank(nodes, links, damping)
    return pr.select(F.col("id").alias("id_product"), "score")


# ---------------------------------------------------------------- the same results in SQL
# Plain-SQL statements of the graph queries above, used to check them.

_LINKS_CTE = """
WITH nodes AS (SELECT DISTINCT id_product FROM stg_product WHERE id_product IS NOT NULL),
links AS (
  SELECT DISTINCT s.id_product AS src, p.id_product AS dst
  FROM stg_similar s JOIN stg_product p ON p.asin = s.asin_similar
  WHERE s.id_product IN (SELECT id_product FROM nodes)
)"""

RECIPROCAL_SIMILAR_PAIRS_SQL = _LINKS_CTE + """
SELECT a.src AS id_a, a.dst AS id_b FROM links a JOIN links b ON a.src = b.dst AND a.dst = b.src
WHERE a.src < a.dst"""

SIMILAR_TWO_HOP_COUNTS_SQL = _LINKS_CTE + """,
reach AS (
  SELECT src, dst FROM links
  UNION SELECT a.src, b.dst FROM links a JOIN links b ON a.dst = b.src
)
SELECT n.id_product,
  (SELECT COUNT(*) FROM links l WHERE l.src = n.id_product AND l.dst <> l.src) AS n_one,
  (SELECT COUNT(*) FROM reach r WHERE r.src = n.id_product AND r.dst <> r.src) AS n_two
FROM nodes n"""

SIMILAR_COMPONENTS_SQL = """
WITH RECURSIVE nodes AS (SELECT DISTINCT id_product FROM stg_product WHERE id_product IS NOT NULL),
links AS (
  SELECT DISTINCT s.id_product AS u, p.id_product AS v
  FROM stg_similar s JOIN stg_product p ON p.asin = s.asin_similar
  WHERE s.id_product IN (SELECT id_product FROM nodes) AND s.id_product <> p.id_product
), edges AS (SELECT u, v FROM links UNION SELECT v, u FROM links),
reach(id_product, other) AS (
  SELECT id_product, id_product FROM nodes
  UNION
  SELECT r.id_product, e.v FROM reach r JOIN edges e ON e.u = r.other
)
SELECT id_product, MIN(other) AS component_id FROM reach GROUP BY id_product"""

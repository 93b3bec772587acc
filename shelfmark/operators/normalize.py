"""Normalise framed dump lines into the six catalogue relations.

Every function takes the flat framed lines (or the per-record summary) and
returns one relation. Conflicts between repeated records are settled by dump
order with ``min_by`` over an order key, which aggregates on the map side, so
a category on nearly every path (a root such as Books) or a product delivered
many times never gathers its rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions import dump_syntax as ds
from shelfmark.functions import sql_fragments as sf
from shelfmark.operators import records as rec

PRODUCT_COLUMNS = ["id_product", "asin", "title", "prod_group", "total_review", "salesrank", "avg_rating"]
REVIEW_COLUMNS = ["id_review", "id_product", "data_review", "customer", "rating", "votes", "helpful"]


def product_candidates(summary: DataFrame) -> DataFrame:
    """One product row per record (repeated ids included), with record_no for ordering."""
    total, _, avg = rec.review_summary_columns(F.col("reviews_line"))
    return summary.where(F.col("id_product").isNotNull()).select(
        "record_no", "id_product", "asin", "title", "prod_group", total, "salesrank", avg)


def product_table(summary: DataFrame) -> DataFrame:
    """One row per id_product; the first record in dump order supplies every column."""
    cols = [c for c in PRODUCT_COLUMNS if c != "id_product"]
    return (
        product_candidates(summary)
        .groupBy("id_product")
        .agg(F.min_by(F.struct(*cols), F.col("record_no")).alias("p"))
        .select("id_product", *[F.col(f"p.{c}").alias(c) for c in cols])
    )


def decoded_paths(framed: DataFrame) -> DataFrame:
    """Path lines with tokens decoded to (name, id); tokens whose id is not an integer are dropped.

    Columns: record_no, id_product, line_no, path (array<struct<name, id>>, root first).
    """
    decoded = F.transform(
        "tokens", lambda t: F.struct(ds.category_name(t).alias("name"), ds.category_id(t).alias("id")))
    return rec.path_lines(framed).select(
        "record_no", "id_product", "line_no",
        F.filter(decoded, lambda x: x["id"].isNotNull()).alias("path"))


def path_nodes(framed: DataFrame) -> DataFrame:
    """One row per decoded token on a path.

    Columns: record_no, id_product, line_no, pos (0 = root), from_leaf
    (0 = leaf), id_category, category_name, child_id (leaf-side neighbour),
    parent_id (root-side neighbour).
    """
    return (
        decoded_paths(framed)
        .select("record_no", "id_product", "line_no", "path", F.posexplode("path").alias("pos", "node"))
        .select(
            "record_no", "id_product", "line_no", "pos",
            (F.size("path") - 1 - F.col("pos")).alias("from_leaf"),
            F.col("node.id").alias("id_category"),
            F.col("node.name").alias("category_name"),
            F.get(F.col("path"), F.col("pos") + 1)["id"].alias("child_id"),
            F.get(F.col("path"), F.col("pos") - 1)["id"].alias("parent_id"),
        )
    )


def category_edges(framed: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """Distinct (id_category, category_name, id_category_father) triples of the leaf-to-root walk.

    ``nodes`` (the output of ``path_nodes``) may be passed in when it is already materialised.
    """
    nodes = nodes if nodes is not None else path_nodes(framed)
    return nodes.select("id_category", "category_name", F.col("child_id").alias("id_category_father")).distinct()


def categories_table(framed: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """One row per category id from its first emission (record, path, leaf first).

    For compatibility with existing catalogue tables, the father column holds the id visited just before
    (a child on the path), NULL where the category first appeared as a leaf.
    """
    nodes = nodes if nodes is not None else path_nodes(framed)
    order = F.struct("record_no", "line_no", "from_leaf")
    return (
        nodes.groupBy("id_category")
        .agg(F.min_by(F.struct("category_name", "child_id"), order).alias("f"))
        .select("id_category", F.col("f.category_name").alias("category_name"),
                F.col("f.child_id").alias("id_category_father"))
    )


def categories_parent_link(framed: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """Categories whose father is the real parent (root-side neighbour), from the first appearance."""
    nodes = nodes if nodes is not None else path_nodes(framed)
    order = F.struct("record_no", "line_no", "pos")
    return (
        nodes.groupBy("id_category")
        .agg(F.min_by(F.struct("category_name", "parent_id"), order).alias("f"))
        .select("id_category", F.col("f.category_name").alias("category_name"),
                F.col("f.parent_id").alias("id_category_father"))
    )


def product_categories_table(framed: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """Distinct (id_product, id_category_son) for every node on any path of the product."""
    nodes = nodes if nodes is not None else path_nodes(framed)
    return (
        nodes.where(F.col("id_product").isNotNull())
        .select("id_product", F.col("id_category").alias("id_category_son"))
        .distinct()
    )


def similar_pairs(summary: DataFrame) -> DataFrame:
    """Candidate edges: every element after the declared count of each record's similar list."""
    return (
        summary.where(F.col("has_similar"))
        .select("record_no", "id_product", F.posexplode("similar").alias("pos", "asin_similar"))
        .where(F.col("pos") >= 1)
        .select("record_no", F.col("pos").cast("int").alias("pos"), "id_product", "asin_similar")
    )


def _first_seen(summary: DataFrame) -> DataFrame:
    return summary.where(F.col("asin").isNotNull()).groupBy("asin").agg(
        F.min("record_no").alias("first_seen"))


def product_similar(summary: DataFrame, scope: str = "seen", earlier: DataFrame | None = None) -> DataFrame:
    """Similar edges whose target ASIN is on a record.

    scope='seen': the target must appear at or before the linking record (the
    catalogue's established rule). scope='catalog': anywhere in the dump.
    ``earlier`` (asin) holds ASINs that were seen before this dump.
    Repeated pairs are collapsed before the join, keeping each pair's latest
    record, which is the one most likely to satisfy the order rule.
    """
    if scope not in ("seen", "catalog"):
        raise ValueError("scope must be 'seen' or 'catalog'")
    pairs = (
        similar_pairs(summary)
        .where(F.col("id_product").isNotNull())
        .groupBy("id_product", "asin_similar")
        .agg(F.max("record_no").alias("last_record"))
    )
    seen = _first_seen(summary)
    if earlier is not None:
        seen = (seen.unionByName(earlier.select("asin", F.lit(0).cast("long").alias("first_seen")))
                .groupBy("asin").agg(F.min("first_seen").alias("first_seen")))
    cond = pairs["asin_similar"] == seen["asin"]
    if scope == "seen":
        cond = cond & (seen["first_seen"] <= pairs["last_record"])
    return pairs.join(seen, cond, "left_semi").select("id_product", "asin_similar")


def review_table(framed: DataFrame) -> DataFrame:
    """Every review line, duplicates kept, numbered 1..N in dump order."""
    return rec.numbered_reviews(framed).select(*REVIEW_COLUMNS)


def review_rows_with_raw_date(framed: DataFrame) -> DataFrame:
    """Review rows with the raw date token, as staged (no id column)."""
    return rec.numbered_reviews(framed).select(
        "id_review", "id_product", F.col("date_text").alias("data_review"), "customer", "rating", "votes", "helpful")


def customer_table(framed: DataFrame) -> DataFrame:
    """Distinct review authors, compared exactly."""
    return (
        framed.where(F.col("kind") == "review")
        .select(F.get(ds.nonempty_space_pieces(F.col("text")), 2).alias("id_customer"))
        .where(F.col("id_customer").isNotNull())
        .distinct()
    )


def decode_category_tokens(framed: DataFrame) -> DataFrame:
    """Every distinct raw category token with its decoded name and integer id."""
    return (
        rec.path_lines(framed)
        .select(F.explode("tokens").alias("token"))
        .distinct()
        .select("token", ds.category_name(F.col("token")).alias("category_name"),
                ds.category_id(F.col("token")).alias("id_category"))
    )


# ---------------------------------------------------------------- the same results in SQL
# Plain-SQL statements of the relations above, used to check them.

PRODUCT_TABLE_SQL = sf.RECORD_ATTRIBUTES_CTE + """
SELECT id_product, asin, title, prod_group, total_review, salesrank, avg_rating
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY id_product ORDER BY record_no) AS rn
      FROM records WHERE id_product IS NOT NULL)
WHERE rn = 1"""

CATEGORY_EDGES_SQL = sf.PATH_NODES_CTE + """
SELECT DISTINCT id_category, category_name, child_id AS id_category_father FROM nodes"""

CATEGORIES_TABLE_SQL = sf.PATH_NODES_CTE + """
SELECT id_category, category_name, child_id AS id_category_father
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY id_category ORDER BY record_no, line_no, n - pos) AS rn FROM nodes)
WHERE rn = 1"""

CATEGORIES_PARENT_LINK_SQL = sf.PATH_NODES_CTE + """
SELECT id_category, category_name, parent_id AS id_category_father
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY id_category ORDER BY record_no, line_no, pos) AS rn FROM nodes)
WHERE rn = 1"""

PRODUCT_CATEGORIES_TABLE_SQL = sf.PATH_NODES_CTE + """
SELECT DISTINCT id_product, id_category AS id_category_son FROM nodes WHERE id_product IS NOT NULL"""

DECODE_CATEGORY_TOKENS_SQL = sf.PATH_NODES_CTE + """
SELECT DISTINCT tok AS token,
  NULLIF(""" + sf.strip("split_part(tok, '[', 1)") + """, '') AS category_name,
  """ + sf.as_int(sf.strip("regexp_replace(string_split(tok, '[')[-1], '\\]+$', '')")) + """ AS id_category
FROM token_rows"""

SIMILAR_PAIRS_SQL = sf.SIMILAR_ELEMENTS_CTE + """
SELECT CAST(record_no AS BIGINT) AS record_no, pos, id_product, asin_similar FROM pairs"""

PRODUCT_SIMILAR_SEEN_SQL = sf.SIMILAR_ELEMENTS_CTE + """,
seen AS (SELECT asin, MIN(record_no) AS first_seen FROM records WHERE asin IS NOT NULL GROUP BY asin)
SELECT DISTINCT p.id_product, p.asin_similar
FROM pairs p JOIN seen s ON s.asin = p.asin_similar AND s.first_seen <= p.record_no
WHERE p.id_product IS NOT NULL"""

PRODUCT_SIMILAR_CATALOG_SQL = sf.SIMILAR_ELEMENTS_CTE + """
SELECT DISTINCT p.id_product, p.asin_similar
FROM pairs p WHERE p.id_product IS NOT NULL
  AND p.asin_similar IN (SELECT asin FROM records WHERE asin IS NOT NULL)"""

REVIEW_TABLE_SQL = sf.REVIEW_LINES_CTE + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY record_no, line_no) AS BIGINT) AS id_review,
       id_product, data_review, customer, rating, votes, helpful
FROM review_rows"""

CUSTOMER_TABLE_SQL = sf.REVIEW_LINES_CTE + """
SELECT DISTINCT customer AS id_customer FROM review_rows WHERE customer IS NOT NULL"""

DUMP_TOP_REVIEWED_PRODUCTS_SQL = sf.RECORDS_AND_REVIEWS_CTE + """,
product AS (
  SELECT id_product, title
  FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY id_product ORDER BY record_no) AS rn
        FROM records WHERE id_product IS NOT NULL)
  WHERE rn = 1
), counts AS (SELECT id_product, COUNT(*) AS n FROM review_rows GROUP BY id_product)
SELECT p.id_product, p.title, COALESCE(c.n, 0) AS quantidade_reviews
FROM product p LEFT JOIN counts c USING (id_product)
ORDER BY quantidade_reviews DESC, p.id_product LIMIT 5"""

"""One record per product or category for its page, and category paths set beside the category tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.functions import sql_fragments as sf
from shelfmark.operators import normalize as nz
from shelfmark.session import checkpoint_root


def _listed(order: str, value: str, condition=None):
    """The values of a group in their order, as an array."""
    entry = F.struct(F.col(order).alias("at"), F.col(value).alias("value"))
    entries = F.array_sort(F.collect_list(entry if condition is None else F.when(condition, entry)))
    return F.transform(entries, lambda x: x["value"])


def product_pages(product: DataFrame, product_similar: DataFrame, review: DataFrame, k: int = 5) -> DataFrame:
    """Per product: its data, the similar products that sell better, and its most helpful good and bad reviews.

    A sales rank below 1 counts as none, and any rank is better than none. Good reviews have a rating of 4 or 5, bad
    ones 1 or 2; of each the k with the most helpful votes are listed. Lists may be empty but not null.
    """
    rank = F.when(F.col("salesrank") >= 1, F.col("salesrank"))
    ranked = product.select("id_product", "asin", rank.alias("rank"))
    other = ranked.toDF("other_id", "other_asin", "other_rank").where("other_rank IS NOT NULL AND other_asin IS NOT NULL")
    better = (product_similar.join(other, F.col("asin_similar") == F.col("other_asin"))
              .join(ranked.select("id_product", "rank"), "id_product")
              .where("other_id <> id_product AND (rank IS NULL OR other_rank < rank)")
              .select("id_product", "other_id", F.struct("other_rank", "other_id").alias("at"))
              .groupBy("id_product").agg(_listed("at", "other_id").alias("better_similar")))

    side = F.when(F.col("rating").isin(4, 5), "good").when(F.col("rating").isin(1, 2), "bad")
    helpful = Window.partitionBy("id_product", "side").orderBy(F.desc_nulls_last("helpful"), "id_review")
    chosen = (review.select("id_product", "id_review", "helpful", side.alias("side")).where("side IS NOT NULL")
              .withColumn("at", F.row_number().over(helpful)).where(F.col("at") <= k)
              .groupBy("id_product").agg(_listed("at", "id_review", F.col("side") == "good").alias("good_reviews"),
                                         _listed("at", "id_review", F.col("side") == "bad").alias("bad_reviews")))
    filled = lambda c, kind: F.coalesce(c, F.array().cast(f"array<{kind}>")).alias(c)
    return (product.select("id_product", "asin", "title", "prod_group")
            .join(better, "id_product", "left").join(chosen, "id_product", "left")
            .select("id_product", "asin", "title", "prod_group", filled("better_similar", "int"),
                    filled("good_reviews", "bigint"), filled("bad_reviews", "bigint")))


def category_pages(categories: DataFrame, product_categories: DataFrame, product: DataFrame, review: DataFrame,
                   k: int = 5) -> DataFrame:
    """Per category: its subcategories, number of products, mean rating, best sellers and busiest reviewers.

    ``categories`` names each category's real father; ``review`` has id_product, customer and rating. Ratings outside
    1 to 5 and sales ranks below 1 count as none. Lists may be empty but not null; at equal rank or count the smaller
    id comes first. Reviews are added up per product and customer before they meet the categories, since a product has
    many of those.
    """
    links = (product_categories.where("id_product IS NOT NULL")
             .select("id_product", F.col("id_category_son").alias("id_category")))
    children = (categories.where("id_category_father IS NOT NULL").groupBy(F.col("id_category_father").alias("id_category"))
                .agg(F.array_sort(F.collect_list(F.col("id_category"))).alias("subcategories")))

    rated = F.col("rating").between(1, 5)
    written = (review.where("id_product IS NOT NULL").groupBy("id_product", "customer")
               .agg(F.count(F.lit(1)).alias("n"), F.count_if(rated).alias("n_rated"),
                    F.sum(F.when(rated, F.col("rating"))).alias("stars")))
    by_customer = (links.join(written, "id_product").groupBy("id_category", "customer")
                   .agg(F.sum("n").alias("n"), F.sum("n_rated").alias("n_rated"), F.sum("stars").alias("stars")).checkpoint())
    ratings = by_customer.groupBy("id_category").agg((F.sum("stars") / F.nullif(F.sum("n_rated"), F.lit(0))).alias("mean_rating"))

    def first(rows: DataFrame, order: list, value: str, name: str) -> DataFrame:
        place = F.row_number().over(Window.partitionBy("id_category").orderBy(*order))
        return (rows.withColumn("at", place).where(F.col("at") <= k)
                .groupBy("id_category").agg(_listed("at", value).alias(name)))

    sold = links.join(product.where("salesrank >= 1").select("id_product", "salesrank"), "id_product")
    sellers = first(sold, ["salesrank", "id_product"], "id_product", "best_sellers")
    customers = first(by_customer.where("customer IS NOT NULL"), [F.desc("n"), F.asc("customer")], "customer", "top_customers")
    sizes = links.groupBy("id_category").agg(F.count(F.lit(1)).alias("n_products"))
    filled = lambda c, kind: F.coalesce(c, F.array().cast(f"array<{kind}>")).alias(c)
    pages = categories.select("id_category", "category_name")
    for part in (children, sizes, ratings, sellers, customers):
        pages = pages.join(part, "id_category", "left")
    return pages.select("id_category", "category_name", filled("subcategories", "int"),
                        F.coalesce("n_products", F.lit(0)).alias("n_products"), "mean_rating",
                        filled("best_sellers", "int"), filled("top_customers", "string"))


def tree_paths(categories: DataFrame) -> DataFrame:
    """The way from the top to each category: id_category, ids, names.

    Every round doubles how far the paths reach, so a tree of depth d takes log2(d) rounds. Categories whose fathers
    form a cycle have no top and are left out.
    """
    checkpoint_root(categories.sparkSession)
    paths = categories.select("id_category", F.array("id_category").alias("ids"), F.array("category_name").alias("names"),
                              F.col("id_category_father").alias("up")).checkpoint()
    for _ in range(paths.count().bit_length()):
        if paths.where("up IS NOT NULL").isEmpty():
            break
        above = paths.toDF("up", "above_ids", "above_names", "next")
        longer = lambda before, own: F.when(F.col(before).isNull(), F.col(own)).otherwise(F.concat(before, own)).alias(own)
        paths = (paths.join(above, "up", "left")
                 .select("id_category", longer("above_ids", "ids"), longer("above_names", "names"), F.col("next").alias("up"))
                 .checkpoint())
    return paths.where("up IS NULL").drop("up")


def category_paths_report(framed: DataFrame) -> DataFrame:
    """Per product and category that ends one of its paths: the tree's path, and whether all such dump paths equal it."""
    tree = tree_paths(nz.categories_parent_link(framed))
    ids = F.transform("path", lambda node: node["id"])
    own = (nz.decoded_paths(framed).where(F.col("id_product").isNotNull() & (F.size("path") > 0))
           .select("id_product", ids.alias("own_ids"), F.element_at("path", -1)["id"].alias("id_category")))
    return (own.join(tree.select("id_category", "ids"), "id_category").groupBy("id_product", "id_category")
            .agg(F.bool_and(F.col("own_ids") == F.col("ids")).alias("matches_dump"))
            .join(tree.select("id_category", F.col("names").alias("tree_path")), "id_category")
            .select("id_product", "id_category", "tree_path", "matches_dump"))


# ---------------------------------------------------------------- the same results in SQL

PRODUCT_PAGES_SQL = sf.SIMILAR_ELEMENTS_CTE + sf.REVIEW_LINES_PART + """,
product AS (
  SELECT *, CASE WHEN salesrank >= 1 THEN salesrank END AS sold
  FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY id_product ORDER BY record_no) AS rn
        FROM records WHERE id_product IS NOT NULL)
  WHERE rn = 1
), seen AS (SELECT asin, MIN(record_no) AS first_seen FROM records WHERE asin IS NOT NULL GROUP BY asin),
links AS (
  SELECT DISTINCT p.id_product, p.asin_similar
  FROM pairs p JOIN seen s ON s.asin = p.asin_similar AND s.first_seen <= p.record_no
), better AS (
  SELECT p.id_product, list(o.id_product ORDER BY o.sold, o.id_product) AS ids
  FROM links l JOIN product p USING (id_product) JOIN product o ON o.asin = l.asin_similar
  WHERE o.id_product <> p.id_product AND o.sold IS NOT NULL AND (p.sold IS NULL OR o.sold < p.sold)
  GROUP BY 1
), numbered AS (
  SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY record_no, line_no) AS BIGINT) AS id_review,
    CASE WHEN rating IN (4, 5) THEN 'good' WHEN rating IN (1, 2) THEN 'bad' END AS side
  FROM review_rows
), chosen AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY id_product, side ORDER BY helpful DESC NULLS LAST, id_review) AS place
  FROM numbered WHERE side IS NOT NULL
), lists AS (
  SELECT id_product, side, list(id_review ORDER BY place) AS ids FROM chosen WHERE place <= 5 GROUP BY 1, 2
)
SELECT p.id_product, p.asin, p.title, p.prod_group, COALESCE(b.ids, []), COALESCE(g.ids, []), COALESCE(w.ids, [])
FROM product p LEFT JOIN better b USING (id_product)
LEFT JOIN lists g ON g.id_product = p.id_product AND g.side = 'good'
LEFT JOIN lists w ON w.id_product = p.id_product AND w.side = 'bad'"""

CATEGORY_PAGES_SQL = sf.RECORDS_AND_REVIEWS_CTE + sf.PATH_NODES_PART + """,
product AS (
  SELECT id_product, salesrank
  FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY id_product ORDER BY record_no) AS rn
        FROM records WHERE id_product IS NOT NULL)
  WHERE rn = 1
), tree AS (
  SELECT id_category, category_name, parent_id
  FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY id_category ORDER BY record_no, line_no, pos) AS rn FROM nodes)
  WHERE rn = 1
), links AS (SELECT DISTINCT id_product, id_category FROM nodes WHERE id_product IS NOT NULL),
children AS (SELECT parent_id AS id_category, list(id_category ORDER BY id_category) AS ids FROM tree GROUP BY 1),
sizes AS (SELECT id_category, COUNT(*) AS n FROM links GROUP BY 1),
own AS (SELECT l.id_category, r.customer, r.rating FROM links l JOIN review_rows r USING (id_product)),
ratings AS (SELECT id_category, AVG(rating) AS mean_rating FROM own WHERE rating BETWEEN 1 AND 5 GROUP BY 1),
sellers AS (
  SELECT id_category, list(id_product ORDER BY salesrank, id_product)[1:5] AS ids
  FROM links JOIN product USING (id_product) WHERE salesrank >= 1 GROUP BY 1
), busy AS (SELECT id_category, customer, COUNT(*) AS n FROM own WHERE customer IS NOT NULL GROUP BY 1, 2),
customers AS (SELECT id_category, list(customer ORDER BY n DESC, customer)[1:5] AS ids FROM busy GROUP BY 1)
SELECT t.id_category, t.category_name, COALESCE(c.ids, []), COALESCE(s.n, 0), r.mean_rating,
  COALESCE(b.ids, []), COALESCE(w.ids, [])
FROM tree t LEFT JOIN children c USING (id_category) LEFT JOIN sizes s USING (id_category)
LEFT JOIN ratings r USING (id_category) LEFT JOIN sellers b USING (id_category) LEFT JOIN customers w USING (id_category)"""

CATEGORY_PATHS_REPORT_SQL = sf.PATH_NODES_CTE.replace("WITH", "WITH RECURSIVE", 1) + """,
tree AS (
  SELECT id_category, category_name, parent_id
  FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY id_category ORDER BY record_no, line_no, pos) AS rn FROM nodes)
  WHERE rn = 1
), climb(id_category, ids, names, up) AS (
  SELECT id_category, [id_category], [category_name], parent_id FROM tree
  UNION ALL
  SELECT c.id_category, list_prepend(t.id_category, c.ids), list_prepend(t.category_name, c.names), t.parent_id
  FROM climb c JOIN tree t ON t.id_category = c.up
), dump_paths AS (
  SELECT record_no, line_no, id_product, list(id_category ORDER BY pos) AS ids
  FROM nodes WHERE id_product IS NOT NULL GROUP BY 1, 2, 3
)
SELECT d.id_product, c.id_category, c.names AS tree_path, bool_and(d.ids = c.ids) AS matches_dump
FROM dump_paths d JOIN climb c ON c.id_category = d.ids[-1] AND c.up IS NULL
GROUP BY 1, 2, 3"""

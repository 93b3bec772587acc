"""The statistics view and the catalogue reports.

Counts are aggregated per product *before* any join (reviews of one hot
product collapse to one partial row per task), and joins then run one row per
product on each side. Top-k reports use ``orderBy(...).limit(k)``, which plans
as a bounded TakeOrderedAndProject instead of a global sort.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.functions.dump_syntax import strip, to_date
from shelfmark.functions.sql_fragments import VALID_DATE

# Report names as exported (file name = report name + '.csv'), in run order.
REPORT_COUNT_PRODUCTS = "01_contagem_total_produtos"
REPORT_TOP_PRODUCTS = "02_top_5_produtos_com_mais_reviews"
REPORT_COUNT_REVIEWS = "03_quantidade_de_review"

#: The view's counts: for each the column whose values it counts, in reviews, similar links and category links.
VIEW_COUNTS = {"downloaded": "id_review", "num_similares": "asin_similar", "num_categorias": "id_category_son"}


def count_products(product: DataFrame) -> DataFrame:
    """Report 1: every product row, discontinued and repeated rows included."""
    return product.agg(F.count(F.lit(1)).alias("total_de_produtos"))


def count_reviews(review: DataFrame) -> DataFrame:
    """Report 3: every review row."""
    return review.agg(F.count(F.lit(1)).alias("count"))


def reviews_per_product(review: DataFrame) -> DataFrame:
    return review.groupBy("id_product").agg(F.count("id_review").alias("review_count"))


def categories_per_product(product_categories: DataFrame) -> DataFrame:
    return product_categories.groupBy("id_product").agg(F.count("id_category_son").alias("category_count"))


def similar_per_product(product_similar: DataFrame) -> DataFrame:
    return product_similar.groupBy("id_product").agg(F.count("asin_similar").alias("similar_count"))


def view_review(product: DataFrame, review: DataFrame, product_similar: DataFrame,
                product_categories: DataFrame) -> DataFrame:
    """Per distinct product: review, similar and category row counts, zero-filled.

    The rows of all four tables meet in one aggregation, which is combined before its only shuffle.
    """
    known = product.select("id_product", F.lit(True).alias("known"), *(F.lit(0).alias(name) for name in VIEW_COUNTS))
    entries = known.unionByName(_count_entries(review, product_similar, product_categories).withColumn("known", F.lit(False)))
    return (entries.groupBy("id_product").agg(F.bool_or("known").alias("known"), *(F.sum(name).alias(name) for name in VIEW_COUNTS))
            .where("known").drop("known"))


def _count_entries(*tables: DataFrame) -> DataFrame:
    """A row for each row of the tables (reviews, similar links, category links), with 1 in the column that counts it."""
    entries = [rows.select("id_product", *((F.col(column).isNotNull().cast("int") if other == name else F.lit(0)).alias(other)
                                           for other in VIEW_COUNTS))
               for rows, (name, column) in zip(tables, VIEW_COUNTS.items())]
    return functools.reduce(DataFrame.unionByName, entries)


def added_counts(review: DataFrame, product_similar: DataFrame, product_categories: DataFrame) -> DataFrame:
    """What these rows add to the view's counts: a row for each product that they name."""
    return (_count_entries(review, product_similar, product_categories).where(F.col("id_product").isNotNull())
            .groupBy("id_product").agg(*(F.sum(name).alias(name) for name in VIEW_COUNTS)))


def register_view_review(product: DataFrame, review: DataFrame, product_similar: DataFrame,
                         product_categories: DataFrame, name: str = "view_review") -> DataFrame:
    """Register the statistics view under a name and return it."""
    view = view_review(product, review, product_similar, product_categories)
    view.createOrReplaceTempView(name)
    return view


def _one_title(product: DataFrame) -> DataFrame:
    return product.groupBy("id_product").agg(F.min("title").alias("title"))


def top_reviewed_products(product: DataFrame, review: DataFrame, k: int = 5) -> DataFrame:
    """Report 2: the k products with most review rows; ties by ascending id; zero counts eligible."""
    return (
        _one_title(product)
        .join(reviews_per_product(review), "id_product", "left")
        .select("id_product", "title", F.coalesce("review_count", F.lit(0)).cast("long").alias("quantidade_reviews"))
        .orderBy(F.desc("quantidade_reviews"), F.asc("id_product"))
        .limit(k)
    )


def top_reviewed_records(summary: DataFrame, k: int = 5) -> DataFrame:
    """Report 2 straight from a dump's records, whose review lines are counted already."""
    return (
        summary.where(F.col("id_product").isNotNull())
        .groupBy("id_product")
        .agg(F.min_by("title", "record_no").alias("title"), F.sum("review_lines").cast("long").alias("quantidade_reviews"))
        .orderBy(F.desc("quantidade_reviews"), F.asc("id_product"))
        .limit(k)
    )


def join_product_view(product: DataFrame, review: DataFrame) -> DataFrame:
    """Every product row with its title and its review row count (0 if none)."""
    return (
        product.select("id_product", "title")
        .join(reviews_per_product(review), "id_product", "left")
        .select("id_product", "title", F.coalesce("review_count", F.lit(0)).cast("long").alias("downloaded"))
    )


def report_for_asin(product: DataFrame, review: DataFrame, product_similar: DataFrame,
                    product_categories: DataFrame, asin: str) -> DataFrame:
    """The view's counts for the product(s) carrying one ASIN (exact after stripping the argument)."""
    wanted = product.where(F.col("asin") == strip(F.lit(asin)))
    titled = wanted.groupBy("id_product").agg(F.min("title").alias("title"))
    ids = wanted.select("id_product").distinct()
    own = (rows.join(ids, "id_product", "left_semi") for rows in (review, product_similar, product_categories))
    counts = view_review(ids, *own)
    return titled.join(counts, "id_product").select(
        "id_product", "title", "downloaded", "num_similares", "num_categorias")


def rating_histogram_per_product(review: DataFrame) -> DataFrame:
    r = F.col("rating")
    return review.groupBy("id_product").agg(
        *[F.count_if(r == i).alias(f"n{i}") for i in range(1, 6)],
        F.count_if(r.isNull() | ~r.between(1, 5)).alias("n_other"),
    )


def _rated(review: DataFrame) -> DataFrame:
    """Per product: review rows, rows rated 1..5 and the sum of those ratings."""
    ok = F.col("rating").between(1, 5)
    return review.groupBy("id_product").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(ok).alias("n_rated"),
        F.sum(F.when(ok, F.col("rating"))).alias("sum_rated"),
    )


def recomputed_avg_rating(product: DataFrame, review: DataFrame) -> DataFrame:
    pairs = product.select("id_product", F.col("avg_rating").alias("declared_avg")).distinct()
    return (
        pairs.join(_rated(review), "id_product", "left")
        .select(
            "id_product", "declared_avg",
            F.coalesce("n_rated", F.lit(0)).cast("long").alias("n_rated"),
            (F.col("sum_rated") / F.col("n_rated")).cast("double").alias("computed_avg"),
        )
    )


def group_summary(product: DataFrame, review: DataFrame) -> DataFrame:
    pairs = product.select("id_product", "prod_group").distinct()
    return (
        pairs.join(_rated(review), "id_product", "left")
        .groupBy("prod_group")
        .agg(
            F.count("id_product").alias("n_products"),
            F.coalesce(F.sum("n_rows"), F.lit(0)).cast("long").alias("n_reviews"),
            (F.sum("sum_rated") / F.sum("n_rated")).cast("double").alias("mean_rating"),
        )
    )


def top_products_per_group(product: DataFrame, review: DataFrame, k: int = 3) -> DataFrame:
    """Per group, the k products with most reviews (ties by id).

    ``row_number() <= k`` lets Spark insert a partial window-group limit before
    the shuffle, so each task sends at most k rows per group.
    """
    pairs = product.where(F.col("prod_group").isNotNull()).select("prod_group", "id_product").distinct()
    counted = pairs.join(reviews_per_product(review), "id_product", "left").select(
        "prod_group", "id_product", F.coalesce("review_count", F.lit(0)).cast("long").alias("n_reviews"))
    w = Window.partitionBy("prod_group").orderBy(F.desc("n_reviews"), F.asc("id_product"))
    return (
        counted.withColumn("rnk", F.row_number().over(w))
        .where(F.col("rnk") <= k)
        .select("prod_group", F.col("rnk").cast("int").alias("rnk"), "id_product", "n_reviews")
    )


def top_customers(review: DataFrame, k: int = 10) -> DataFrame:
    top = (
        review.where(F.col("customer").isNotNull())
        .groupBy("customer").agg(F.count(F.lit(1)).alias("n_reviews"))
        .orderBy(F.desc("n_reviews"), F.asc("customer"))
        .limit(k)
    )
    # At most k rows remain, so numbering them needs no partitioning.
    w = Window.orderBy(F.desc("n_reviews"), F.asc("customer"))
    return top.select(F.row_number().over(w).cast("int").alias("rnk"), "customer", "n_reviews")


def valid_date(raw_col: str = "data_review"):
    """A staged date text typed when it is a real year-month-day date, else NULL."""
    return to_date(F.col(raw_col))


def customer_activity(review: DataFrame) -> DataFrame:
    d = valid_date()
    return (
        review.where(F.col("customer").isNotNull())
        .groupBy("customer")
        .agg(
            F.count(F.lit(1)).alias("n_reviews"),
            F.count_distinct("id_product").alias("n_products"),
            F.min(d).alias("first_review"),
            F.max(d).alias("last_review"),
        )
    )


def customer_retention(review: DataFrame) -> DataFrame:
    """How many customers still write reviews in the months after their first one, by month of first review.

    Customers are brought down to the different months in which they wrote before anything is compared.
    """
    active = (review.where(F.col("customer").isNotNull()).select("customer", F.trunc(valid_date(), "month").alias("month"))
              .where(F.col("month").isNotNull()).distinct())
    started = active.withColumn("first_month", F.min("month").over(Window.partitionBy("customer")))
    later = F.months_between("month", "first_month").cast("int").alias("months_later")
    counts = started.groupBy("first_month", later).agg(F.count(F.lit(1)).alias("n_customers"))
    # All who start in a month write in it, so none of its later months counts more.
    everyone = F.max("n_customers").over(Window.partitionBy("first_month"))
    return counts.withColumn("share", F.col("n_customers") / everyone)


def monthly_review_counts(review: DataFrame) -> DataFrame:
    ok = F.col("rating").between(1, 5)
    return (
        review.withColumn("d", valid_date())
        .where(F.col("d").isNotNull())
        .groupBy(F.trunc("d", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_reviews"),
            F.count_distinct("id_product").alias("n_products"),
            F.avg(F.when(ok, F.col("rating"))).alias("mean_rating"),
        )
    )


def helpfulness_by_product(review: DataFrame) -> DataFrame:
    return (
        review.groupBy("id_product")
        .agg(F.sum("votes").cast("long").alias("total_votes"), F.sum("helpful").cast("long").alias("total_helpful"))
        .withColumn("helpful_share",
                    F.when(F.col("total_votes") != 0, F.col("total_helpful") / F.col("total_votes")).cast("double"))
    )


def group_year_review_cube(product: DataFrame, review: DataFrame) -> DataFrame:
    """Review counts by (group, year) with per-group, per-year and overall subtotals.

    Reviews are first counted per (product, year), so the hot product enters
    the join as a handful of rows; the cube then sums those counts.
    """
    per_product_year = (
        review.withColumn("d", valid_date())
        .where(F.col("d").isNotNull())
        .groupBy("id_product", F.year("d").alias("review_year"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    pairs = product.select("id_product", "prod_group").distinct()
    joined = pairs.join(per_product_year, "id_product")
    cubed = joined.cube("prod_group", "review_year").agg(
        F.sum("n").cast("long").alias("n_reviews"), F.grouping_id().alias("gid"))
    level = (F.when(F.col("gid") == 0, "detail").when(F.col("gid") == 1, "group")
             .when(F.col("gid") == 2, "year").otherwise("all"))
    return cubed.select(level.alias("level"), "prod_group", F.col("review_year").cast("int").alias("review_year"),
                        "n_reviews")


def product_rating_trend(review: DataFrame) -> DataFrame:
    """Per product and day with ratings of 1 to 5: their number and mean, on that day and up to it."""
    days = (review.where(F.col("rating").between(1, 5)).select("id_product", to_date(F.col("data_review")).alias("day"), "rating")
            .where("day IS NOT NULL").groupBy("id_product", "day")
            .agg(F.count(F.lit(1)).alias("n_day"), F.sum("rating").alias("stars")))
    so_far = Window.partitionBy("id_product").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (days.withColumn("n_so_far", F.sum("n_day").over(so_far)).withColumn("stars_so_far", F.sum("stars").over(so_far))
            .select("id_product", "day", "n_day", (F.col("stars") / F.col("n_day")).alias("mean_day"),
                    "n_so_far", (F.col("stars_so_far") / F.col("n_so_far")).alias("mean_so_far")))


# ---------------------------------------------------------------- the same results in SQL
# Plain-SQL statements of the reports above over the staged relations, used to check them.

COUNT_PRODUCTS_SQL = "SELECT COUNT(*) AS total_de_produtos FROM stg_product"

COUNT_REVIEWS_SQL = 'SELECT COUNT(*) AS "count" FROM stg_review'

REVIEWS_PER_PRODUCT_SQL = (
    "SELECT id_product, COUNT(id_review) AS review_count FROM stg_review GROUP BY id_product")

CATEGORIES_PER_PRODUCT_SQL = (
    "SELECT id_product, COUNT(id_category_son) AS category_count FROM stg_product_category GROUP BY id_product")

SIMILAR_PER_PRODUCT_SQL = (
    "SELECT id_product, COUNT(asin_similar) AS similar_count FROM stg_similar GROUP BY id_product")

#: The view over any four tables that hold the relations.
VIEW_REVIEW_OVER = """
SELECT id_product, CAST(SUM(reviews) AS BIGINT) AS downloaded, CAST(SUM(links) AS BIGINT) AS num_similares,
       CAST(SUM(nodes) AS BIGINT) AS num_categorias
FROM (
  SELECT id_product, 1 AS products, 0 AS reviews, 0 AS links, 0 AS nodes FROM {product}
  UNION ALL SELECT id_product, 0, CAST(id_review IS NOT NULL AS INT), 0, 0 FROM {review}
  UNION ALL SELECT id_product, 0, 0, CAST(asin_similar IS NOT NULL AS INT), 0 FROM {product_similar}
  UNION ALL SELECT id_product, 0, 0, 0, CAST(id_category_son IS NOT NULL AS INT) FROM {product_categories}
) AS entries
GROUP BY id_product HAVING SUM(products) > 0"""

VIEW_REVIEW_SQL = VIEW_REVIEW_OVER.format(product="stg_product", review="stg_review", product_similar="stg_similar",
                                          product_categories="stg_product_category")

TOP_REVIEWED_PRODUCTS_SQL = """
SELECT p.id_product, p.title, COALESCE(r.n, 0) AS quantidade_reviews
FROM (SELECT id_product, MIN(title) AS title FROM stg_product GROUP BY id_product) p
LEFT JOIN (SELECT id_product, COUNT(*) AS n FROM stg_review GROUP BY id_product) r USING (id_product)
ORDER BY quantidade_reviews DESC, p.id_product LIMIT 5"""

JOIN_PRODUCT_VIEW_SQL = """
SELECT p.id_product, p.title, COALESCE(r.n, 0) AS downloaded
FROM stg_product p
LEFT JOIN (SELECT id_product, COUNT(id_review) AS n FROM stg_review GROUP BY id_product) r USING (id_product)"""

RATING_HISTOGRAM_PER_PRODUCT_SQL = """
SELECT id_product,
  COUNT(*) FILTER (WHERE rating = 1) AS n1, COUNT(*) FILTER (WHERE rating = 2) AS n2,
  COUNT(*) FILTER (WHERE rating = 3) AS n3, COUNT(*) FILTER (WHERE rating = 4) AS n4,
  COUNT(*) FILTER (WHERE rating = 5) AS n5,
  COUNT(*) FILTER (WHERE rating IS NULL OR rating NOT BETWEEN 1 AND 5) AS n_other
FROM stg_review GROUP BY id_product"""

RECOMPUTED_AVG_RATING_SQL = """
SELECT p.id_product, p.avg_rating AS declared_avg, COALESCE(r.n_rated, 0) AS n_rated,
       r.sum_rated / r.n_rated AS computed_avg
FROM (SELECT DISTINCT id_product, avg_rating FROM stg_product) p
LEFT JOIN (SELECT id_product, COUNT(*) FILTER (WHERE rating BETWEEN 1 AND 5) AS n_rated,
                  SUM(rating) FILTER (WHERE rating BETWEEN 1 AND 5) AS sum_rated
           FROM stg_review GROUP BY id_product) r USING (id_product)"""

GROUP_SUMMARY_SQL = """
SELECT p.prod_group, COUNT(p.id_product) AS n_products, CAST(COALESCE(SUM(r.n_rows), 0) AS BIGINT) AS n_reviews,
       SUM(r.sum_rated) / SUM(r.n_rated) AS mean_rating
FROM (SELECT DISTINCT id_product, prod_group FROM stg_product) p
LEFT JOIN (SELECT id_product, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE rating BETWEEN 1 AND 5) AS n_rated,
                  SUM(rating) FILTER (WHERE rating BETWEEN 1 AND 5) AS sum_rated
           FROM stg_review GROUP BY id_product) r USING (id_product)
GROUP BY p.prod_group"""

TOP_PRODUCTS_PER_GROUP_SQL = """
SELECT prod_group, CAST(rnk AS INTEGER) AS rnk, id_product, n_reviews FROM (
  SELECT p.prod_group, p.id_product, COALESCE(r.n, 0) AS n_reviews,
         ROW_NUMBER() OVER (PARTITION BY p.prod_group ORDER BY COALESCE(r.n, 0) DESC, p.id_product) AS rnk
  FROM (SELECT DISTINCT prod_group, id_product FROM stg_product WHERE prod_group IS NOT NULL) p
  LEFT JOIN (SELECT id_product, COUNT(*) AS n FROM stg_review GROUP BY id_product) r USING (id_product))
WHERE rnk <= 3"""

TOP_CUSTOMERS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY n_reviews DESC, customer) AS INTEGER) AS rnk, customer, n_reviews
FROM (SELECT customer, COUNT(*) AS n_reviews FROM stg_review WHERE customer IS NOT NULL GROUP BY customer)
ORDER BY n_reviews DESC, customer LIMIT 10"""

CUSTOMER_ACTIVITY_SQL = f"""
SELECT customer, COUNT(*) AS n_reviews, COUNT(DISTINCT id_product) AS n_products,
       MIN({VALID_DATE}) AS first_review, MAX({VALID_DATE}) AS last_review
FROM stg_review WHERE customer IS NOT NULL GROUP BY customer"""

MONTHLY_REVIEW_COUNTS_SQL = f"""
SELECT CAST(date_trunc('month', d) AS DATE) AS month, COUNT(*) AS n_reviews,
       COUNT(DISTINCT id_product) AS n_products,
       AVG(rating) FILTER (WHERE rating BETWEEN 1 AND 5) AS mean_rating
FROM (SELECT *, {VALID_DATE} AS d FROM stg_review) WHERE d IS NOT NULL
GROUP BY 1"""

HELPFULNESS_BY_PRODUCT_SQL = """
SELECT id_product, CAST(SUM(votes) AS BIGINT) AS total_votes, CAST(SUM(helpful) AS BIGINT) AS total_helpful,
       CASE WHEN SUM(votes) <> 0 THEN SUM(helpful) / SUM(votes) END AS helpful_share
FROM stg_review GROUP BY id_product"""

GROUP_YEAR_REVIEW_CUBE_SQL = f"""
SELECT CASE GROUPING(p.prod_group, year(r.d)) WHEN 0 THEN 'detail' WHEN 1 THEN 'group'
            WHEN 2 THEN 'year' ELSE 'all' END AS level,
       p.prod_group, CAST(year(r.d) AS INTEGER) AS review_year, COUNT(*) AS n_reviews
FROM (SELECT id_product, {VALID_DATE} AS d FROM stg_review) r
JOIN (SELECT DISTINCT id_product, prod_group FROM stg_product) p USING (id_product)
WHERE r.d IS NOT NULL
GROUP BY CUBE (p.prod_group, year(r.d))"""

PRODUCT_RATING_TREND_SQL = f"""
WITH rated AS (
  SELECT id_product, {VALID_DATE} AS day, rating FROM stg_review WHERE rating BETWEEN 1 AND 5
), days AS (SELECT DISTINCT id_product, day FROM rated WHERE day IS NOT NULL)
SELECT d.id_product, d.day, COUNT(*) FILTER (WHERE r.day = d.day) AS n_day,
  AVG(r.rating) FILTER (WHERE r.day = d.day) AS mean_day, COUNT(*) AS n_so_far, AVG(r.rating) AS mean_so_far
FROM days d JOIN rated r ON r.id_product = d.id_product AND r.day <= d.day
GROUP BY 1, 2"""

CUSTOMER_RETENTION_SQL = f"""
WITH active AS (
  SELECT DISTINCT customer, CAST(date_trunc('month', {VALID_DATE}) AS DATE) AS month
  FROM stg_review WHERE customer IS NOT NULL AND {VALID_DATE} IS NOT NULL
), started AS (SELECT customer, MIN(month) AS first_month FROM active GROUP BY customer),
sizes AS (SELECT first_month, COUNT(*) AS n FROM started GROUP BY first_month)
SELECT first_month, CAST(date_diff('month', first_month, month) AS INTEGER) AS months_later,
  COUNT(*) AS n_customers, COUNT(*) / ANY_VALUE(n) AS share
FROM active JOIN started USING (customer) JOIN sizes USING (first_month) GROUP BY ALL"""

"""A catalogue that follows its newest deliveries.

What the newest delivery of a product says replaces all that older ones said:
its values, category links, similar links and reviews. Deliveries may come late,
in any order or twice.

A run reads the deliveries that are not applied yet and keeps, for each product,
the lines of the newest one, unless the catalogue already has a newer one. Links and
reviews go to a folder of the run and are never rewritten; the product table says
from which run a product's rows count. Only this table and the counts are written anew,
with one row per product. The last write of a run records it, and with that
readers pass from the old catalogue to the new one.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions import sql_fragments as sf
from shelfmark.operators import normalize as nz
from shelfmark.operators import records as rec
from shelfmark.operators.framing import frame_lines

VALUES = ("asin", "title", "prod_group", "salesrank")
#: Tables that runs add to.
ADDED = ("product_categories", "product_similar", "review")
LOG_SCHEMA = "run string, run_no int, file_name string"


def applied(spark: SparkSession, state: str) -> tuple[set[str], list[str]]:
    """Names of the applied deliveries, and the runs that applied them in order."""
    try:
        log = spark.read.schema(LOG_SCHEMA).parquet(f"{state}/applied").collect()  # a row per delivery
    except AnalysisException:  # nothing is applied yet
        log = []
    return {r["file_name"] for r in log}, [run for _, run in sorted({(r["run_no"], r["run"]) for r in log})]


def newest_lines(framed: DataFrame, times: DataFrame, product: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """For each product its newest delivery here, if ``product`` has none as new, and the framed lines of these."""
    newest = (framed.where(F.col("id_product").isNotNull()).select("id_product", "file_name").distinct()
              .join(times, "file_name").groupBy("id_product").agg(F.max(F.struct("file_time", "file_name")).alias("delivery")))
    if product is not None:
        newer = product.select("id_product", F.col("delivery").alias("newer"))
        newest = newest.join(newer, "id_product", "left").where(F.col("newer").isNull() | (F.col("delivery") > F.col("newer"))).drop("newer")
    wanted = newest.select("id_product", F.col("delivery.file_name").alias("file_name"))
    return newest, framed.join(wanted, ["id_product", "file_name"], "left_semi").select(framed.columns)


def similar_counts(product: DataFrame, similar: DataFrame) -> DataFrame:
    """(id_product, num_similares): different ASINs that a product lists as similar and that products of the catalogue have."""
    known = product.select(F.col("asin").alias("asin_similar")).where(F.col("asin_similar").isNotNull()).distinct()
    return similar.distinct().join(known, "asin_similar", "left_semi").groupBy("id_product").agg(F.count(F.lit(1)).alias("num_similares"))


def apply_deliveries(spark: SparkSession, lines: DataFrame, state: str) -> int:
    """Bring the catalogue under ``state`` up to the deliveries among ``lines``; returns how many were new.

    A delivery is a file, known by its name; its lines have to be complete.
    """
    done, runs = applied(spark, state)
    times = lines.groupBy("file_name").agg(F.min("file_time").alias("file_time"))
    new = [(r["file_name"], r["file_time"]) for r in times.collect() if r["file_name"] not in done]
    if not new:
        return 0
    run = uuid.uuid4().hex[:12]
    times = spark.createDataFrame(new, times.schema)

    def stored(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{state}/{name}/run={run}")
        return spark.read.schema(df.schema).parquet(f"{state}/{name}/run={run}")

    before = spark.read.parquet(f"{state}/product/run={runs[-1]}") if runs else None
    framed = stored("framed", frame_lines(lines.join(times.select("file_name"), "file_name", "left_semi")))
    newest, own = newest_lines(framed, times, before)
    newest, own = stored("newest", newest), stored("lines", own)
    summary = stored("records", rec.record_summary(own))

    links = stored("product_categories", nz.product_categories_table(own))
    stored("product_similar", nz.similar_pairs(summary).select("id_product", "asin_similar").distinct())
    stored("review", nz.review_table(own))
    reviews = summary.groupBy("id_product").agg(F.sum("review_lines").cast("long").alias("downloaded"))
    categories = links.groupBy("id_product").agg(F.count(F.lit(1)).alias("num_categorias"))
    product = (nz.product_table(summary).select("id_product", *VALUES).join(newest, "id_product").join(reviews, "id_product")
               .join(categories, "id_product", "left").fillna(0, ["num_categorias"]).withColumn("from_run", F.lit(run)))
    if before is not None:
        product = product.unionByName(before.join(newest.select("id_product"), "id_product", "left_anti"))
    product = stored("product", product)
    stored("similar_counts", similar_counts(product, current_rows(spark, state, "product_similar", product, [*runs, run])))

    log = [(run, len(runs), name) for name, _ in new]
    spark.createDataFrame(log, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{state}/applied")
    return len(new)


def current_rows(spark: SparkSession, state: str, table: str, product: DataFrame, runs: list[str]) -> DataFrame:
    """The rows of an added table that come from the newest delivery of their product."""
    rows = spark.read.option("basePath", f"{state}/{table}").parquet(*(f"{state}/{table}/run={run}" for run in runs))
    rows = rows.withColumn("from_run", F.col("run").cast("string")).drop("run")
    return rows.join(product.select("id_product", "from_run"), ["id_product", "from_run"], "left_semi").drop("from_run")


def current_table(spark: SparkSession, state: str, table: str) -> DataFrame:
    """A table of the catalogue after the last recorded run: product with its counts, or one of ADDED."""
    _, runs = applied(spark, state)
    if not runs:
        raise ValueError(f"no delivery is applied under {state}")
    product = spark.read.parquet(f"{state}/product/run={runs[-1]}")
    if table in ADDED:
        return current_rows(spark, state, table, product, runs)
    similar = spark.read.parquet(f"{state}/similar_counts/run={runs[-1]}")
    return product.join(similar, "id_product", "left").select(
        "id_product", *VALUES, "downloaded", F.coalesce("num_similares", F.lit(0)).alias("num_similares"), "num_categorias")


# ---------------------------------------------------------------- the same result in SQL

LATEST_CATALOG_SQL = (sf.SIMILAR_ELEMENTS_CTE + sf.PATH_NODES_CTE[len(sf.DUMP_LINES_CTE):]).replace("FROM dump_lines", "FROM delivery_lines") + """,
files AS (SELECT file_name, MIN(file_time) AS file_time FROM delivery_lines GROUP BY file_name),
delivered AS (
  SELECT DISTINCT l.id_product, l.record_no, DENSE_RANK() OVER (PARTITION BY l.id_product ORDER BY f.file_time DESC, f.file_name DESC) AS age
  FROM lines l JOIN files f USING (file_name) WHERE l.id_product IS NOT NULL
), own AS (
  SELECT r.*, ROW_NUMBER() OVER (PARTITION BY r.id_product ORDER BY r.record_no) AS rn
  FROM records r JOIN delivered d USING (record_no) WHERE d.age = 1
), products AS (SELECT * FROM own WHERE rn = 1)
SELECT p.id_product, p.asin, p.title, p.prod_group, p.salesrank,
  CAST((SELECT SUM(o.review_lines) FROM own o WHERE o.id_product = p.id_product) AS BIGINT) AS downloaded,
  (SELECT COUNT(DISTINCT s.asin_similar) FROM pairs s JOIN own o USING (record_no)
   WHERE o.id_product = p.id_product AND s.asin_similar IN (SELECT asin FROM products)) AS num_similares,
  (SELECT COUNT(DISTINCT n.id_category) FROM nodes n JOIN own o USING (record_no)
   WHERE o.id_product = p.id_product) AS num_categorias
FROM products p"""

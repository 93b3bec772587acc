"""The history of each product over repeated deliveries of its record.

What every delivery said about each product is stored once. The versions follow
from these rows alone, so it doesn't matter in which order the deliveries
arrive: a late one is stored beside the others and takes its place by its time.

A run stores the rows of all new deliveries and the history that follows, each in
a folder of its own, and records both in one last write. Until then nothing
refers to them, so a run that stops midway is done again from the start.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmark.functions import sql_fragments as sf
from shelfmark.operators import records as rec
from shelfmark.operators.framing import frame_lines

VALUES = ["asin", "title", "prod_group", "total_review", "salesrank", "avg_rating"]


def delivered_products(lines: DataFrame) -> DataFrame:
    """What each delivery says about each product: file_name, file_time, id_product and its values.

    Of several records of a product in one delivery the first counts.
    """
    total, _, average = rec.review_summary_columns(F.col("reviews_line"))
    times = lines.groupBy("file_name").agg(F.min("file_time").alias("file_time"))
    return (rec.record_summary(frame_lines(lines)).where(F.col("id_product").isNotNull())
            .select("record_no", "file_name", "id_product", "asin", "title", "prod_group", total, "salesrank", average)
            .groupBy("file_name", "id_product").agg(F.min_by(F.struct(*VALUES), "record_no").alias("said"))
            .join(times, "file_name").select("file_name", "file_time", "id_product", "said.*"))


def product_versions(delivered: DataFrame) -> DataFrame:
    """A version for each change of a product's values, with the time from which and until which it held."""
    by_time = Window.partitionBy("id_product").orderBy("file_time", "file_name")
    changed = (delivered.withColumn("said", F.struct(*VALUES)).withColumn("before", F.lag("said").over(by_time))
               .where(F.col("before").isNull() | ~F.col("said").eqNullSafe(F.col("before"))))
    return changed.select("id_product", F.row_number().over(by_time).alias("version"), F.col("file_time").alias("valid_from"),
                          F.lead("file_time").over(by_time).alias("valid_to"), *VALUES)


def _log(spark: SparkSession, state: str) -> DataFrame | None:
    """Applied deliveries: run_no, run, file_name."""
    try:
        return spark.read.parquet(f"{state}/applied")
    except AnalysisException:  # nothing is applied yet
        return None


def apply_deliveries(spark: SparkSession, lines: DataFrame, state: str) -> int:
    """Add the deliveries among ``lines`` that are not applied yet to the stored history; returns their number.

    A delivery is a file, known by its name; its lines have to be complete.
    """
    log = _log(spark, state)
    files = lines.select("file_name").distinct()
    new = files if log is None else files.join(log.select("file_name"), "file_name", "left_anti")
    run, folder = uuid.uuid4().hex[:12], f"{state}/delivered"
    new.write.parquet(f"{state}/new/{run}")
    new = spark.read.schema(new.schema).parquet(f"{state}/new/{run}")
    n_new = new.count()
    if not n_new:
        return 0
    delivered_products(lines.join(new, "file_name", "left_semi")).write.parquet(f"{folder}/{run}")
    runs = [] if log is None else [r["run"] for r in log.select("run").distinct().collect()]
    delivered = spark.read.parquet(*(f"{folder}/{r}" for r in [*runs, run]))
    product_versions(delivered).write.parquet(f"{state}/history/{run}")
    (new.select(F.lit(len(runs)).alias("run_no"), F.lit(run).alias("run"), "file_name")
     .coalesce(1).write.mode("append").parquet(f"{state}/applied"))
    return n_new


def product_history(spark: SparkSession, state: str) -> DataFrame:
    """The stored history after the last run."""
    log = _log(spark, state)
    if log is None:
        raise ValueError(f"no delivery is applied under {state}")
    return spark.read.parquet(f"{state}/history/{log.agg(F.max_by('run', 'run_no')).first()[0]}")


# ---------------------------------------------------------------- the same result in SQL

PRODUCT_VERSION_HISTORY_SQL = sf.RECORD_ATTRIBUTES_CTE.replace("FROM dump_lines", "FROM delivery_lines") + """,
files AS (SELECT file_name, MIN(file_time) AS file_time FROM delivery_lines GROUP BY file_name),
delivered AS (
  SELECT *, [CAST(asin AS VARCHAR), title, prod_group, CAST(total_review AS VARCHAR), CAST(salesrank AS VARCHAR),
             CAST(avg_rating AS VARCHAR)] AS said
  FROM (SELECT r.*, f.file_name, f.file_time,
               ROW_NUMBER() OVER (PARTITION BY f.file_name, r.id_product ORDER BY r.record_no) AS rn
        FROM records r JOIN (SELECT DISTINCT record_no, file_name FROM lines) USING (record_no)
        JOIN files f USING (file_name) WHERE r.id_product IS NOT NULL)
  WHERE rn = 1
), compared AS (
  SELECT *, LAG(said) OVER (PARTITION BY id_product ORDER BY file_time, file_name) AS before FROM delivered
)
SELECT id_product,
  CAST(ROW_NUMBER() OVER (PARTITION BY id_product ORDER BY file_time, file_name) AS INTEGER) AS version,
  file_time AS valid_from, LEAD(file_time) OVER (PARTITION BY id_product ORDER BY file_time, file_name) AS valid_to,
  asin, title, prod_group, total_review, salesrank, avg_rating
FROM compared WHERE before IS NULL OR said IS DISTINCT FROM before"""

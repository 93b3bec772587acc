"""Structured Streaming jobs over reviews and dump files as they arrive.

Running counts do not depend on order and stream the review files themselves.
Jobs that do depend on it stream announcements (``replay``) of complete id
ranges or dump files, and each batch reads the announced rows in parallel.

Every job reads a file stream (``readStream.parquet`` with a limit of files or
bytes for a batch), keeps its progress in a checkpoint folder, and
writes each micro-batch's output into its own ``batch=<id>`` folder with
overwrite mode. A batch that is re-run after a stop rewrites exactly its own
folder and reads only the folders of earlier batches, so restarting from the
checkpoint never loses or double counts rows (exactly-once output).

Running counts use Spark's state store (``groupBy().count()`` in update mode);
the per-batch functions receive only the keys that changed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfmark.functions.dump_syntax import to_date
from shelfmark.functions.sql_fragments import DUMP_LINES_CTE, VALID_DATE, colon_field
from shelfmark.operators import records as rec
from shelfmark.operators.framing import frame_lines
from shelfmark.operators.prefix import running_max_before
from shelfmark.session import checkpoint_root
from shelfmark.streaming.replay import DELIVERY_SCHEMA, RANGE_SCHEMA

REVIEW_SCHEMA = T.StructType([
    T.StructField("id_review", T.LongType()),
    T.StructField("id_product", T.LongType()),
    T.StructField("data_review", T.StringType()),
    T.StructField("customer", T.StringType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("votes", T.IntegerType()),
    T.StructField("helpful", T.IntegerType()),
])


#: Size of a batch of files; a batch costs some seconds whatever it holds, so small files are read together.
BATCH_BYTES = 128 << 20


def announced_reviews(ranges: DataFrame, review: DataFrame) -> DataFrame:
    """Reviews whose ids lie in the announced ranges (a file of announcements holds one)."""
    lo, hi = ranges.agg(F.min("first_id"), F.max("last_id")).first()
    return review.where(F.col("id_review").between(lo, hi) if lo is not None else F.lit(False))


def file_stream(spark: SparkSession, source: str, schema: T.StructType | str, files_per_batch: int | None = 1) -> DataFrame:
    """The files of a folder, so many in a batch, or as many as make up ``BATCH_BYTES`` if that is None."""
    size = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.schema(schema).option(*size).parquet(source)


def run_until_caught_up(stream: DataFrame, batch_fn, checkpoint: str, output_mode: str = "append",
                        max_batches: int | None = None) -> None:
    """Process everything available now (optionally stop after ``max_batches``), then stop."""
    writer = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .foreachBatch(batch_fn))
    if max_batches is None:
        writer.trigger(availableNow=True).start().awaitTermination()
        return
    q = writer.trigger(processingTime="0 seconds").start()
    try:
        while True:
            progress = q.lastProgress
            if progress is not None and progress.get("batchId", -1) + 1 >= max_batches:
                break
            if not q.isActive:
                break
            q.awaitTermination(0.2)
    finally:
        q.stop()


def read_batches(spark: SparkSession, folder: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """Rows written by earlier batches (``batch`` < before); empty if nothing was written yet."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch", T.LongType())])
    try:
        df = spark.read.schema(full).parquet(folder)
    except AnalysisException:
        return spark.createDataFrame([], full)
    return df.where(F.col("batch") < before) if before is not None else df


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/batch={batch_id}")


def _copy(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields))


# ------------------------------------------------------------ running counts

COUNT_SCHEMA = T.StructType([T.StructField("id_product", T.LongType()), T.StructField("review_count", T.LongType())])


def streaming_review_counts(spark: SparkSession, source: str, work: str, files_per_batch: int | None = 1,
                            max_batches: int | None = None) -> DataFrame:
    """Running review count per product; each batch upserts the changed counts."""
    updates = f"{work}/updates"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("id_product", F.col("count").alias("review_count")), updates, batch_id)

    counts = file_stream(spark, source, REVIEW_SCHEMA, files_per_batch).groupBy("id_product").count()
    run_until_caught_up(counts, upsert, f"{work}/checkpoint", "update", max_batches)
    return review_counts_table(spark, work)


def review_counts_table(spark: SparkSession, work: str) -> DataFrame:
    """Current counts: the latest upserted count of each product (counts only grow)."""
    return (read_batches(spark, f"{work}/updates", _copy(COUNT_SCHEMA))
            .groupBy("id_product").agg(F.max("review_count").alias("review_count")))


# ------------------------------------------------------------ live top-k

TOP_SCHEMA = T.StructType([T.StructField("rnk", T.IntegerType()), T.StructField("id_product", T.LongType()),
                           T.StructField("n_reviews", T.LongType())])


def streaming_top_products(spark: SparkSession, source: str, work: str, k: int = 10, files_per_batch: int | None = 1,
                           max_batches: int | None = None) -> DataFrame:
    """Live top-k products by review count, rewritten in full after each batch.

    Counts only grow, so the new top-k lies within the previous top-k plus the
    products whose counts changed in this batch: each batch ranks at most
    k + (changed keys) rows, never the whole state.
    """
    tops = f"{work}/top"

    def rewrite(changed: DataFrame, batch_id: int) -> None:
        prev = read_batches(spark, tops, _copy(TOP_SCHEMA), before=batch_id)
        last = prev.agg(F.max("batch")).first()[0]
        prev_top = prev.where(F.col("batch") == last).select("id_product", "n_reviews") if last is not None \
            else spark.createDataFrame([], "id_product long, n_reviews long")
        cand = (changed.select("id_product", F.col("count").alias("n_reviews")).unionByName(prev_top)
                .groupBy("id_product").agg(F.max("n_reviews").alias("n_reviews")))
        w = Window.orderBy(F.desc("n_reviews"), F.asc("id_product"))
        top = cand.orderBy(F.desc("n_reviews"), F.asc("id_product")).limit(k)
        write_batch(top.select(F.row_number().over(w).cast("int").alias("rnk"), "id_product", "n_reviews"),
                    tops, batch_id)

    counts = file_stream(spark, source, REVIEW_SCHEMA, files_per_batch).groupBy("id_product").count()
    run_until_caught_up(counts, rewrite, f"{work}/checkpoint", "update", max_batches)
    return current_top(spark, work)


def current_top(spark: SparkSession, work: str) -> DataFrame:
    all_tops = read_batches(spark, f"{work}/top", _copy(TOP_SCHEMA))
    last = all_tops.agg(F.max("batch").alias("last"))
    return all_tops.join(last, all_tops["batch"] == last["last"]).select("rnk", "id_product", "n_reviews")


# ------------------------------------------------------------ first review per customer

FIRST_SCHEMA = T.StructType([
    T.StructField("customer", T.StringType()), T.StructField("first_id_review", T.LongType()),
    T.StructField("id_product", T.LongType()), T.StructField("data_review", T.StringType())])


def stream_first_review_per_customer(spark: SparkSession, source: str, read_reviews: Callable[[], DataFrame],
                                     work: str, max_batches: int | None = None) -> DataFrame:
    """Emit each customer's first review once; customers seen in earlier batches are skipped.

    ``source`` holds announced id ranges, ascending; ``read_reviews`` gives the table as it is now.
    """
    out = f"{work}/first"

    def emit(batch: DataFrame, batch_id: int) -> None:
        firsts = (announced_reviews(batch, read_reviews()).where(F.col("customer").isNotNull())
                  .groupBy("customer")
                  .agg(F.min_by(F.struct("id_review", "id_product", "data_review"), F.col("id_review")).alias("r"))
                  .select("customer", F.col("r.id_review").alias("first_id_review"),
                          F.col("r.id_product").alias("id_product"), F.col("r.data_review").alias("data_review")))
        seen = read_batches(spark, out, _copy(FIRST_SCHEMA), before=batch_id).select("customer")
        write_batch(firsts.join(seen, "customer", "left_anti"), out, batch_id)

    run_until_caught_up(file_stream(spark, source, RANGE_SCHEMA), emit,
                        f"{work}/checkpoint", "append", max_batches)
    return read_batches(spark, out, _copy(FIRST_SCHEMA)).drop("batch")


# ------------------------------------------------------------ weekly windows with late rows

WEEK_SCHEMA = T.StructType([T.StructField("week_start", T.DateType()), T.StructField("n_reviews", T.LongType())])
MAXDATE_SCHEMA = T.StructType([T.StructField("max_date", T.DateType())])
LATE_SCHEMA = T.StructType([
    T.StructField("id_review", T.LongType()), T.StructField("review_date", T.DateType()),
    T.StructField("latest_before", T.DateType())])


def weekly_review_windows(spark: SparkSession, source: str, read_reviews: Callable[[], DataFrame], work: str,
                          late_days: int = 180, max_batches: int | None = None) -> DataFrame:
    """Reviews per Monday-to-Sunday week of the review date, late rows counted and also listed.

    A row is late when its date is more than ``late_days`` before the latest
    valid date among rows with a smaller id. The latest date of earlier
    batches is kept as one row per batch; inside a batch a blocked running
    max gives the latest earlier date. ``source`` holds announced id ranges,
    ascending; ``read_reviews`` gives the table as it is now.
    """
    weeks, late, maxes = f"{work}/weeks", f"{work}/late", f"{work}/max_date"

    def process(batch: DataFrame, batch_id: int) -> None:
        valid = announced_reviews(batch, read_reviews()).select("id_review", to_date(F.col("data_review")).alias("review_date")) \
            .where(F.col("review_date").isNotNull())
        before = read_batches(spark, maxes, _copy(MAXDATE_SCHEMA), before=batch_id).agg(F.max("max_date")).first()[0]
        with_prev = running_max_before(valid, "id_review", "review_date", "prev")
        latest = F.greatest(F.col("prev"), F.lit(before).cast("date")) if before is not None else F.col("prev")
        tagged = with_prev.withColumn("latest_before", latest).checkpoint()
        write_batch(tagged.where(F.datediff("latest_before", "review_date") > late_days)
                    .select("id_review", "review_date", "latest_before"), late, batch_id)
        write_batch(tagged.groupBy(F.trunc("review_date", "week").alias("week_start"))  # its Monday
                    .agg(F.count(F.lit(1)).alias("n_reviews")), weeks, batch_id)
        write_batch(tagged.agg(F.max("review_date").alias("max_date")), maxes, batch_id)

    checkpoint_root(spark)
    run_until_caught_up(file_stream(spark, source, RANGE_SCHEMA), process,
                        f"{work}/checkpoint", "append", max_batches)
    return weekly_counts(spark, work)


def weekly_counts(spark: SparkSession, work: str) -> DataFrame:
    return (read_batches(spark, f"{work}/weeks", _copy(WEEK_SCHEMA))
            .groupBy("week_start").agg(F.sum("n_reviews").cast("long").alias("n_reviews")))


def late_rows(spark: SparkSession, work: str) -> DataFrame:
    return read_batches(spark, f"{work}/late", _copy(LATE_SCHEMA)).drop("batch")


# ------------------------------------------------------------ dump files as they arrive

INGEST_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("first_line_no", T.LongType()),
    T.StructField("id_product", T.IntegerType()), T.StructField("asin", T.StringType()),
    T.StructField("n_reviews", T.IntegerType())])


def stream_dump_ingest(spark: SparkSession, source: str, read_lines: Callable[[], DataFrame], work: str,
                       max_batches: int | None = None) -> DataFrame:
    """Parse each complete dump file into records and append them; a file is never processed twice.

    ``source`` holds one announcement per complete file, with its number of
    lines; ``read_lines`` gives the stored dump lines as they are now, in any
    number of parts. If lines of an announced file are missing, the stream
    stops with an error before it writes anything of that batch, and takes the
    batch up again when it is restarted.
    """
    out = f"{work}/records"

    def ingest(batch: DataFrame, batch_id: int) -> None:
        done = read_batches(spark, out, _copy(INGEST_SCHEMA), before=batch_id).select("file_name").distinct()
        fresh = {r["file_name"]: r["n_lines"] for r in batch.join(done, "file_name", "left_anti").collect()}
        lines = read_lines().where(F.col("file_name").isin(list(fresh)))
        stored = {r["file_name"]: r["count"] for r in lines.groupBy("file_name").count().collect()}
        missing = sorted(name for name, n in fresh.items() if stored.get(name, 0) < n)
        if missing:
            raise ValueError(f"announced dump files with missing lines: {missing}")
        summary = rec.record_summary(frame_lines(lines))
        write_batch(summary.select("file_name", "first_line_no", "id_product", "asin",
                                   F.col("review_lines").alias("n_reviews")), out, batch_id)

    run_until_caught_up(file_stream(spark, source, DELIVERY_SCHEMA), ingest,
                        f"{work}/checkpoint", "append", max_batches)
    return read_batches(spark, out, _copy(INGEST_SCHEMA)).drop("batch")


# ---------------------------------------------------------------- the same results in SQL
# Plain-SQL statements of each stream's final result once every file is processed.

STREAMING_REVIEW_COUNTS_SQL = (
    "SELECT id_product, COUNT(*) AS review_count FROM stg_review GROUP BY id_product")

STREAMING_TOP_PRODUCTS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY n_reviews DESC, id_product) AS INTEGER) AS rnk, id_product, n_reviews
FROM (SELECT id_product, COUNT(*) AS n_reviews FROM stg_review GROUP BY id_product)
ORDER BY n_reviews DESC, id_product LIMIT 10"""

STREAM_FIRST_REVIEW_PER_CUSTOMER_SQL = """
SELECT customer, id_review AS first_id_review, id_product, data_review
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer ORDER BY id_review) AS rn
      FROM stg_review WHERE customer IS NOT NULL)
WHERE rn = 1"""

WEEKLY_REVIEW_WINDOWS_SQL = f"""
SELECT CAST(date_trunc('week', d) AS DATE) AS week_start, COUNT(*) AS n_reviews
FROM (SELECT {VALID_DATE} AS d FROM stg_review) WHERE d IS NOT NULL GROUP BY 1"""

STREAM_DUMP_INGEST_SQL = DUMP_LINES_CTE + """
SELECT MIN(file_name) AS file_name, CAST(MIN(first_line_no) AS BIGINT) AS first_line_no,
  MIN(id_product) AS id_product,
  arg_max_null(NULLIF(""" + colon_field("t") + """, ''), line_no) FILTER (WHERE kind = 'asin') AS asin,
  CAST(COUNT(*) FILTER (WHERE kind = 'review') AS INTEGER) AS n_reviews
FROM lines GROUP BY record_no"""

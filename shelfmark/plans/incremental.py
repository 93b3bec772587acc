"""Merging deliveries into a catalogue, inserting only what is absent.

Each dump file is a delivery. All deliveries that wait are merged in one run:
their lines are read once and framed in the order of delivery, so the first
record of a new key wins as if the files had been merged one by one.

The catalogue's tables are partitioned by run and bucketed by key. A run brings
its own new rows to the buckets and compares them there; the stored keys stay
where they are. It writes its rows to a partition of its own in every table and
then records itself in one last write. Until then nobody reads its partitions,
so after a stop the run is done again from the start, and what it left is never
read.

Each run also stores how many reviews, similar links and category links it added
to each product. The statistics view adds these counts up and reads neither
reviews nor links.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators import normalize as nz
from shelfmark.operators import records as rec
from shelfmark.operators import reports as rp
from shelfmark.operators.framing import frame_lines

#: The tables with their keys, by which they are bucketed; reviews have no key and are only added.
MERGED_TABLES = {
    "product": ("id_product",), "categories": ("id_category",), "product_categories": ("id_product", "id_category_son"),
    "product_similar": ("id_product", "asin_similar"), "customer": ("id_customer",), "review": (), "seen_asin": ("asin",),
    "product_counts": ("id_product",),
}
LOG_SCHEMA = "run string, file_name string, run_no int, buckets int, n_reviews long"


class MergedCatalog:
    """The tables of one merged catalogue, as the recorded runs left them.

    ``state``: their folder, on storage that all machines share. Any session can go on with it.
    """

    def __init__(self, spark: SparkSession, state: str):
        self.spark, self.state = spark, state.rstrip("/")
        self.database = "merged_" + hashlib.md5(self.state.encode()).hexdigest()[:12]
        try:
            log = spark.read.schema(LOG_SCHEMA).parquet(f"{self.state}/_applied").collect()  # a row per delivery
        except AnalysisException:  # nothing is merged yet
            log = []
        self.files = {r["file_name"] for r in log}
        self.runs = sorted({r["run"] for r in log})
        self.n_reviews = sum({r["run"]: r["n_reviews"] for r in log}.values())
        self.buckets = log[0]["buckets"] if log else int(spark.conf.get("spark.sql.shuffle.partitions"))

    def _name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def define(self, table: str, columns: str) -> None:
        """Make the table known to this session, with the partitions that are there."""
        key = ", ".join(MERGED_TABLES[table])
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.state}'")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self._name(table)} ({columns}, run STRING) USING parquet "
                       f"PARTITIONED BY (run) {f'CLUSTERED BY ({key}) INTO {self.buckets} BUCKETS' if key else ''} "
                       f"LOCATION '{self.state}/{table}'")
        if self.runs:  # the folders are there
            self.spark.catalog.recoverPartitions(self._name(table))

    def read(self, table: str) -> DataFrame:
        """The rows of all recorded runs."""
        return self.spark.table(self._name(table)).where(F.col("run").isin(self.runs)).drop("run")

    def add(self, table: str, rows: DataFrame, run: str) -> DataFrame:
        """Write rows to the run's partition and read them back."""
        key = MERGED_TABLES[table]
        writer = rows.withColumn("run", F.lit(run)).write.format("parquet").partitionBy("run").mode("append")
        (writer.bucketBy(self.buckets, *key) if key else writer).saveAsTable(self._name(table))
        return self.spark.table(self._name(table)).where(F.col("run") == run).drop("run")

    def absent(self, table: str, rows: DataFrame) -> DataFrame:
        """The rows whose key no recorded run has; only they are moved."""
        key = [*MERGED_TABLES[table]]
        return rows.join(self.read(table).select(*key), key, "left_anti")


def deliveries(dump_lines: DataFrame) -> list[str]:
    """Names of the dump files in order of delivery (one small row per file)."""
    files = dump_lines.groupBy("file_name").agg(F.min("file_time").alias("file_time")).collect()
    return [r["file_name"] for r in sorted(files, key=lambda r: (r["file_time"], r["file_name"]))]


def _in_order(dump_lines: DataFrame, names: list[str]) -> DataFrame:
    """The lines of these files, whose names become their places in the order of delivery."""
    spark = dump_lines.sparkSession
    places = spark.createDataFrame([(name, f"{k:012}") for k, name in enumerate(names)], "name string, place string")
    wanted = dump_lines.where(F.col("file_name").between(min(names), max(names)))
    return (wanted.join(places, F.col("file_name") == F.col("name"))
            .select(F.col("place").alias("file_name"), "file_time", "line_no", "line"))


def merge_deliveries(spark: SparkSession, dump_lines: DataFrame, names: list[str], state: str) -> int:
    """Merge these files in one run, without those that are merged already; returns how many were new."""
    catalog = MergedCatalog(spark, state)
    names = [name for name in names if name not in catalog.files]
    if not names:
        return 0
    run = uuid.uuid4().hex[:12]
    parsed = f"{catalog.state}/_parsed/{run}"
    frame_lines(_in_order(dump_lines, names)).write.parquet(f"{parsed}/lines")
    framed = spark.read.parquet(f"{parsed}/lines")
    rec.record_summary(framed).write.parquet(f"{parsed}/records")
    summary = spark.read.parquet(f"{parsed}/records")
    nz.path_nodes(framed).write.parquet(f"{parsed}/path_nodes")
    nodes = spark.read.parquet(f"{parsed}/path_nodes")

    reviews = nz.review_table(framed).withColumn("id_review", F.col("id_review") + catalog.n_reviews)
    rows = {"product": nz.product_table(summary), "categories": nz.categories_table(framed, nodes),
            "product_categories": nz.product_categories_table(framed, nodes), "customer": nz.customer_table(framed),
            "seen_asin": summary.where(F.col("asin").isNotNull()).select("asin").distinct()}
    shapes = rows | {"review": reviews, "product_similar": summary.select("id_product", F.col("asin").alias("asin_similar"))}
    for table, df in shapes.items():
        catalog.define(table, ", ".join(f"`{name}` {kind}" for name, kind in df.dtypes))
    catalog.define("product_counts", "id_product INT, " + ", ".join(f"{name} BIGINT" for name in rp.VIEW_COUNTS))

    new = {table: catalog.add(table, catalog.absent(table, df), run) for table, df in rows.items()}
    # A similar link stays if its ASIN was seen in an earlier run, or here at or before its record.
    targets = nz.similar_pairs(summary).select(F.col("asin_similar").alias("asin")).distinct()
    earlier = targets.join(catalog.read("seen_asin"), "asin", "left_semi")
    new["product_similar"] = catalog.add(
        "product_similar", catalog.absent("product_similar", nz.product_similar(summary, "seen", earlier)), run)
    new["review"] = catalog.add("review", reviews, run)
    catalog.add("product_counts", rp.added_counts(new["review"], new["product_similar"], new["product_categories"]), run)

    n_reviews = new["review"].count()
    log = [(run, name, len(catalog.runs), catalog.buckets, n_reviews) for name in names]
    spark.createDataFrame(log, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{catalog.state}/_applied")
    return len(names)


def incremental_merge(spark: SparkSession, dump_lines: DataFrame, state: str, max_deliveries: int | None = None) -> int:
    """Merge every delivery not yet recorded, in one run; returns how many there were.

    A file that turns up late is merged once, after those already there, whatever its time.
    """
    done = MergedCatalog(spark, state).files
    waiting = [name for name in deliveries(dump_lines) if name not in done][:max_deliveries]
    return merge_deliveries(spark, dump_lines, waiting, state)


def merged_table(spark: SparkSession, state: str, table: str) -> DataFrame:
    """A table of the catalogue as the last recorded run left it."""
    catalog = MergedCatalog(spark, state)
    if not catalog.runs:
        raise ValueError(f"nothing is merged under {state}")
    if not spark.catalog.tableExists(catalog._name(table)):
        stored = spark.read.parquet(f"{catalog.state}/{table}").drop("run")
        catalog.define(table, ", ".join(f"`{name}` {kind}" for name, kind in stored.dtypes))
    return catalog.read(table)


def merged_view(spark: SparkSession, state: str) -> DataFrame:
    """The statistics view of the merged catalogue: review, similar and category counts of each product.

    It reads the products and one row of counts for each run that added to a product.
    """
    counts = merged_table(spark, state, "product_counts").groupBy("id_product").agg(*(F.sum(c).alias(c) for c in rp.VIEW_COUNTS))
    return (merged_table(spark, state, "product").select("id_product").join(counts, "id_product", "left")
            .select("id_product", *(F.coalesce(c, F.lit(0)).alias(c) for c in rp.VIEW_COUNTS)))

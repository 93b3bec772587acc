"""Announce what a table holds, piece by piece, for streams that read the pieces themselves.

A stream over announcements gets one small row for each piece of work: a range
of ids, or a complete delivery with its number of lines. The batch then reads
the announced rows from the table, in parallel, however large they are. Each
call writes its announcements one file after another, so a file stream takes
them in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RANGE_SCHEMA = "first_id long, last_id long"
DELIVERY_SCHEMA = "file_name string, file_time timestamp_ntz, n_lines long"
DELIVERIES_PER_FILE = 100


def announce_range(spark: SparkSession, first_id: int, last_id: int, folder: str) -> None:
    """Announce that all rows with ids from first_id to last_id are there."""
    (spark.range(0, 1, 1, numPartitions=1)
     .select(F.lit(first_id).cast("long").alias("first_id"), F.lit(last_id).cast("long").alias("last_id"))
     .write.mode("append").parquet(folder))


def announce_id_ranges(df: DataFrame, id_column: str, folder: str, n_ranges: int) -> None:
    """Announce the rows of ``df`` as ``n_ranges`` consecutive ranges of ids."""
    lo, hi = df.agg(F.min(id_column), F.max(id_column)).first()
    if lo is None:
        return
    width = -(-(hi - lo + 1) // n_ranges)
    for start in range(lo, hi + 1, width):
        announce_range(df.sparkSession, start, min(start + width - 1, hi), folder)


def announce_deliveries(dump_lines: DataFrame, folder: str, per_file: int = DELIVERIES_PER_FILE) -> None:
    """Announce each dump file of ``dump_lines`` as complete, in order of delivery, ``per_file`` to a file."""
    (dump_lines.groupBy("file_name").agg(F.min("file_time").alias("file_time"), F.count(F.lit(1)).alias("n_lines"))
     .orderBy("file_time", "file_name")
     .write.mode("append").option("maxRecordsPerFile", per_file).parquet(folder))

"""Read raw dump text files into the ``dump_lines`` shape, in parallel.

``spark.read.text`` splits each file into byte ranges (one task per split)
and yields its lines without their line breaks (LF, CR LF or CR). Line
numbers are a prefix count over (file, split start, position in the split):
one small aggregate counts the lines of every split, a window over those
counts (one row per split) gives each split its first line number, and the
position inside a split comes from ``monotonically_increasing_id`` of the
scan itself, so no task ever holds more than one split. A split's rows are
contiguous within its task and the split-to-task packing is fixed for a given
set of files, so re-running a task gives the same ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_dump_text(spark: SparkSession, path: str) -> DataFrame:
    """``file_name, file_time, line_no, line`` for every line of the text file at ``path`` or of all files below it.

    ``file_name`` is the whole path, so files of the same name in different folders stay apart.
    """
    raw = (spark.read.option("recursiveFileLookup", "true").text(path)
           .select(F.col("value").alias("line"),
                   F.col("_metadata.file_path").alias("file_name"),
                   F.col("_metadata.file_modification_time").alias("file_time"),
                   F.col("_metadata.file_block_start").alias("split_start"),
                   F.monotonically_increasing_id().alias("pos")))
    splits = raw.groupBy("file_name", "split_start").agg(F.count(F.lit(1)).alias("n"), F.min("pos").alias("first_pos"))
    before = Window.partitionBy("file_name").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("file_name", "split_start", "first_pos",
                            F.coalesce(F.sum("n").over(before), F.lit(0)).alias("lines_before"))
    return (raw.join(offsets, ["file_name", "split_start"])
            .select("file_name", F.col("file_time").cast("timestamp_ntz").alias("file_time"),
                    (F.col("lines_before") + F.col("pos") - F.col("first_pos") + 1).alias("line_no"),
                    "line"))

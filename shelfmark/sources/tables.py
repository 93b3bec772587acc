"""Readers for the catalogue's input tables.

A data folder holds one Parquet table per relation, ``<folder>/<name>.parquet``:
``dump_lines`` (the raw dump, one row per line) and the staged relations
``stg_product``, ``stg_similar``, ``stg_category``, ``stg_product_category``,
``stg_customer`` and ``stg_review``. Readers select only the columns a job
needs so the scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DUMP_LINES = "dump_lines"
STAGED = ("stg_product", "stg_similar", "stg_category", "stg_product_category", "stg_customer", "stg_review")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_path(folder: str, name: str) -> str:
    """A table as the source of a file stream, which takes a single file only from a pattern."""
    return table_path(folder, name)[:-1] + "[t]"


def read_table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def dump_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The raw dump: file_name, file_time, line_no, line."""
    return read_table(spark, folder, DUMP_LINES, "file_name", "file_time", "line_no", "line")


def staged(spark: SparkSession, folder: str, name: str) -> DataFrame:
    if name not in STAGED:
        raise ValueError(f"unknown staged relation {name!r}")
    return read_table(spark, folder, name)

"""Headerless CSV staging files and CSV report export.

The staging dialect matches a bulk ``COPY ... CSV`` load: no header, fields
quoted only when needed with quotes doubled, NULL and empty strings both
written as empty fields, rows ending in CR LF, UTF-8. Spark writes each
output as a folder of part files, one per task, so export stays parallel.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

STAGING_WRITE_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "lineSep": "\r\n",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

STAGING_READ_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-M-d",
    "mode": "FAILFAST",
    "lineSep": "\r\n",
}

# Column order and types of each staging file (the review file has no id column).
STAGING_SCHEMAS = {
    "product": "id_product INT, asin STRING, title STRING, prod_group STRING, total_review INT, "
               "salesrank INT, avg_rating DOUBLE",
    "product_similar": "id_product INT, asin_similar STRING",
    "categories": "id_category INT, category_name STRING, id_category_father INT",
    "product_categories": "id_product INT, id_category_son INT",
    "customer": "id_customer STRING",
    "review": "id_product INT, data_review DATE, customer STRING, rating INT, votes INT, helpful INT",
}


def write_staging_csv(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").options(**STAGING_WRITE_OPTIONS).csv(path)


def read_staging_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one staging output by column position into its typed columns; a bad row fails the read."""
    return spark.read.options(**STAGING_READ_OPTIONS).schema(STAGING_SCHEMAS[name]).csv(path)


def count_csv_rows(spark: SparkSession, path: str) -> int:
    """Rows in a written CSV output, counted from the files."""
    schema = T.StructType([T.StructField("c0", T.StringType())])
    return spark.read.options(**STAGING_READ_OPTIONS).option("mode", "PERMISSIVE").schema(schema).csv(path).count()


def export_report_csv(df: DataFrame, output_dir: str, name: str) -> str:
    """Write a small report with a header as the file ``<output_dir>/<name>.csv``, replacing an earlier one."""
    path, parts = f"{output_dir.rstrip('/')}/{name}.csv", f"{output_dir.rstrip('/')}/_{name}-{uuid.uuid4().hex[:12]}"
    (df.coalesce(1).write
     .options(header="true", quote='"', escape='"', emptyValue="", nullValue="", lineSep="\r\n")
     .csv(parts))
    publish_part(df.sparkSession, parts, path)
    return path


def publish_part(spark: SparkSession, parts: str, path: str) -> None:
    """Give the only part file in the folder ``parts`` the name ``path``; readers see the earlier file or the new one."""
    hadoop, settings = spark._jvm.org.apache.hadoop.fs, spark._jsc.hadoopConfiguration()
    folder = hadoop.Path(parts)
    files = hadoop.FileContext.getFileContext(folder.getFileSystem(settings).getUri(), settings)
    part, = (f.getPath() for f in files.util().listStatus(folder) if f.getPath().getName().startswith("part-"))
    kind = getattr(hadoop, "Options$Rename")
    how = spark.sparkContext._gateway.new_array(kind, 1)
    how[0] = kind.OVERWRITE
    files.rename(part, hadoop.Path(path), how)
    files.delete(folder, True)  # made above for this report

"""CSV and JDBC round trips, report export, whole loads, and the learned models."""

import os

import pytest

import comparison as C
import golden as G
from conftest import dump_frame
from shelfmark.operators import normalize as nz
from shelfmark.operators import records as rec
from shelfmark.operators.framing import frame_lines
from shelfmark.sources import csv_staging as cs


def golden_frames(spark):
    framed = frame_lines(dump_frame(spark, G.GOLDEN_DUMP))
    return framed, rec.record_summary(framed)


def test_text_dump_reads_back_as_lines(spark, scratch):
    from shelfmark.sources.dump_text import read_dump_text
    text = G.GOLDEN_DUMP.replace("\n", "\r\n", 5)
    with open(f"{scratch}/dump-a.txt", "w", encoding="utf-8", newline="") as f:
        f.write(text)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
        lines = read_dump_text(spark, f"{scratch}/dump-a.txt")
        got = [(r.line_no, r.line) for r in lines.orderBy("line_no").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = list(enumerate(G.GOLDEN_DUMP.rstrip("\n").split("\n"), start=1))
    assert got == want
    framed = frame_lines(lines)
    assert C.spark_rows(nz.review_table(framed)) == C.spark_rows(nz.review_table(golden_frames(spark)[0]))


def test_staging_csv_keeps_line_breaks_and_can_be_split(spark, scratch):
    # Made-up titles with stray line breaks inside; small splits make several tasks read one file.
    rows = [(i, f"A{i}", f'say "{i}",\rthen {"x" * 50}', None, i, None, 1.5) for i in range(200)]
    df = spark.createDataFrame(rows, cs.STAGING_SCHEMAS["product"])
    cs.write_staging_csv(df.coalesce(1), f"{scratch}/product")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
        back = cs.read_staging_csv(spark, f"{scratch}/product", "product")
        assert back.rdd.getNumPartitions() > 3
        assert C.spark_rows(back) == C.spark_rows(df) and cs.count_csv_rows(spark, f"{scratch}/product") == 200
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)

"""Values at the edge of what counts as a number, a date or a customer, and late deliveries."""

import datetime as dt

from pyspark.sql import functions as F

from shelfmark.functions.dump_syntax import WHITESPACE_CLASS, strip, to_date, to_double
from shelfmark.operators import reports, sketches
from shelfmark.plans import incremental
from conftest import DUMP_SCHEMA, dump_rows


def test_numbers_and_dates_are_strict(spark):
    texts = ["4.5", "-1", "1e2", "4.5f", "4.5d", "0x1p3", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(to_double(F.col("t"))).collect()
    assert [r[0] for r in rows] == [4.5, -1.0, 100.0, None, None, None, None, None]
    texts = ["2001-7-8", "2001-07-08", "2001-007-8", "-2001-7-8", "2003-2-30"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(to_date(F.col("t"))).collect()
    assert [r[0] for r in rows] == [dt.date(2001, 7, 8)] * 2 + [None] * 3


def test_white_space_is_stripped_as_the_pattern_says(spark):
    """Every character up to U+30FF, at both ends and inside; made up for the test."""
    rows = spark.createDataFrame([(f" {c}\n{c}a{c}]{c} \t",) for c in map(chr, range(1, 0x3100))], "t string")
    pattern = F.regexp_replace("t", f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")
    assert rows.where(~strip(F.col("t")).eqNullSafe(pattern)).count() == 0


def test_an_empty_customer_counts(spark):
    review = spark.createDataFrame([(1, ""), (1, "a"), (1, None), (2, "")], "id_product int, customer string")
    got = {r.id_product: r.approx_customers for r in sketches.approx_distinct_reviewers_per_product(review).collect()}
    assert got == {1: 2.0, 2: 1.0}


def test_counts_per_product(spark):
    product = spark.createDataFrame([(1,), (1,), (2,)], "id_product int")
    review = spark.createDataFrame([(10, 1), (11, 1), (12, 3)], "id_review long, id_product int")
    similar = spark.createDataFrame([(2, "x")], "id_product int, asin_similar string")
    nodes = spark.createDataFrame([(1, 5), (2, 5), (2, 6)], "id_product int, id_category_son int")
    got = sorted(map(tuple, reports.view_review(product, review, similar, nodes).collect()))
    assert got == [(1, 2, 0, 1), (2, 0, 1, 2)]


def dump_record(number, title):
    return f"Id:   {number}\nASIN: 000000000{number}\n  title: {title}\n  group: Book\n"


def test_a_late_file_is_merged_once(spark, scratch):
    """Files a and c are merged before b arrives, whose time lies between theirs."""
    files = {name: spark.createDataFrame(dump_rows(dump_record(n, name), name, dt.datetime(2006, 7, n)), DUMP_SCHEMA)
             for n, name in enumerate("abc", 1)}
    assert incremental.incremental_merge(spark, files["a"].union(files["c"]), scratch) == 2
    every = files["a"].union(files["b"]).union(files["c"])
    assert incremental.incremental_merge(spark, every, scratch) == 1
    assert incremental.incremental_merge(spark, every, scratch) == 0
    got = sorted((r.id_product, r.title) for r in incremental.merged_table(spark, scratch, "product").collect())
    assert got == [(1, "a"), (2, "b"), (3, "c")]

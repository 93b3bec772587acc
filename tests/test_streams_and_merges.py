"""Streams and delivery merges: exact final results, and restarts that neither lose nor repeat work."""

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

import golden as G
from conftest import dump_frame
from shelfmark.operators import normalize
from shelfmark.operators import records as rec
from shelfmark.operators import reports
from shelfmark.operators.framing import frame_lines
from shelfmark.plans import incremental
from shelfmark.streaming import jobs as streams
from shelfmark.streaming.replay import announce_deliveries, announce_id_ranges

# Made-up reviews: three products, a few customers, some bad and late dates.
REVIEWS = [
    (1, 10, "2001-01-01", "C1", 5, 1, 1), (2, 10, "2001-01-03", "C2", 4, 0, 0),
    (3, 11, "2001-01-08", "C1", 3, 2, 1), (4, 12, "bad", "C3", 2, 0, 0),
    (5, 10, "2001-12-30", None, 1, 0, 0), (6, 11, "2001-01-02", "C4", 5, 3, 3),
    (7, 12, "2002-01-01", "C2", 4, 1, 0), (8, 10, "2001-05-05", "C5", 3, 0, 0),
    (9, 10, "2002-02-02", "C1", 2, 0, 0), (10, 11, "", "C6", 1, 0, 0),
]


@pytest.fixture()
def review_source(spark, scratch):
    df = spark.createDataFrame(REVIEWS, streams.REVIEW_SCHEMA)
    df.repartition(5).write.parquet(f"{scratch}/src")
    return df, f"{scratch}/src"


@pytest.fixture()
def review_ranges(review_source, scratch):
    df, _ = review_source
    announce_id_ranges(df, "id_review", f"{scratch}/ranges", 5)
    return lambda: df, f"{scratch}/ranges"


def test_review_counts_survive_a_restart(spark, scratch, review_source):
    df, src = review_source
    work = f"{scratch}/counts"
    streams.streaming_review_counts(spark, src, work, max_batches=2)
    got = streams.streaming_review_counts(spark, src, work)
    want = df.groupBy("id_product").count()
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_top_products_and_first_reviews(spark, scratch, review_source, review_ranges):
    df, src = review_source
    top = streams.streaming_top_products(spark, src, f"{scratch}/top", k=2)
    assert [tuple(r) for r in top.orderBy("rnk").collect()] == [(1, 10, 5), (2, 11, 3)]
    read, ranges = review_ranges
    streams.stream_first_review_per_customer(spark, ranges, read, f"{scratch}/first", max_batches=3)
    first = streams.stream_first_review_per_customer(spark, ranges, read, f"{scratch}/first")
    got = {r.customer: r.first_id_review for r in first.collect()}
    assert got == {"C1": 1, "C2": 2, "C3": 4, "C4": 6, "C5": 8, "C6": 10}


def test_weekly_windows_count_late_rows(spark, scratch, review_ranges):
    read, ranges = review_ranges
    weeks = streams.weekly_review_windows(spark, ranges, read, f"{scratch}/weeks")
    got = {r.week_start: r.n_reviews for r in weeks.collect()}
    assert got[dt.date(2001, 1, 1)] == 3 and got[dt.date(2001, 1, 8)] == 1 and got[dt.date(2001, 12, 24)] == 1
    assert sum(got.values()) == 8
    late = {r.id_review for r in streams.late_rows(spark, f"{scratch}/weeks").collect()}
    assert late == {6, 8}


DUMP_B = """Id: 4
ASIN: A000000004
  title: Changed title
  group: DVD
  reviews: total: 1  downloaded: 1  avg rating: 5
    2006-1-1  cutomer: C9  rating: 5  votes: 0  helpful: 0

Id: 9
ASIN: A000000009
  title: New product
  similar: 1  A000000001
  reviews: total: 0  downloaded: 0  avg rating: 0
"""


def test_incremental_merge_resumes_and_is_idempotent(spark, scratch):
    lines = dump_frame(spark, (G.GOLDEN_DUMP, "dump-a.txt"), (DUMP_B, "dump-b.txt"))
    state = f"{scratch}/merge"
    assert incremental.incremental_merge(spark, lines, state, max_deliveries=1) == 1
    assert incremental.incremental_merge(spark, lines, state) == 1
    assert incremental.incremental_merge(spark, lines, state) == 0
    product = {r.id_product: r.title for r in incremental.merged_table(spark, state, "product").collect()}
    assert product[4] == "A helpful cutomer handbook" and product[9] == "New product"
    review = incremental.merged_table(spark, state, "review")
    assert sorted(r.id_review for r in review.collect()) == [1, 2, 3, 4, 5, 6]
    similar = {tuple(r) for r in incremental.merged_table(spark, state, "product_similar").collect()}
    assert (9, "A000000001") in similar
    before = sorted(map(tuple, review.collect()))
    assert incremental.merge_deliveries(spark, lines, ["dump-a.txt"], state) == 0
    assert sorted(map(tuple, incremental.merged_table(spark, state, "review").collect())) == before


def test_a_merge_decodes_category_paths_once(spark, scratch, monkeypatch):
    decoded, decode = [], normalize.decoded_paths
    monkeypatch.setattr(normalize, "decoded_paths", lambda framed: decoded.append(1) or decode(framed))
    assert incremental.incremental_merge(spark, dump_frame(spark, (G.GOLDEN_DUMP, "dump-a.txt")), f"{scratch}/merge") == 1
    assert len(decoded) == 1


TABLES = [name for name in incremental.MERGED_TABLES if name != "product_counts"]


def contents(spark, state):
    return {name: sorted(map(str, incremental.merged_table(spark, state, name).collect())) for name in TABLES}


def test_one_run_merges_like_one_run_for_each_delivery_also_after_a_stop(spark, scratch, monkeypatch):
    lines = dump_frame(spark, (G.GOLDEN_DUMP, "dump-b.txt"), (DUMP_B, "dump-a.txt"), (DUMP_B.replace("Id: 9", "Id: 11"), "dump-c.txt"))
    for _ in range(3):
        assert incremental.incremental_merge(spark, lines, f"{scratch}/single", max_deliveries=1) == 1
    assert incremental.incremental_merge(spark, lines, f"{scratch}/first", max_deliveries=1) == 1
    with monkeypatch.context() as patch:  # a run that stops before it is recorded
        patch.setattr(incremental.rp, "added_counts", lambda *tables: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            incremental.incremental_merge(spark, lines, f"{scratch}/first")
    assert len(contents(spark, f"{scratch}/first")["product"]) < len(contents(spark, f"{scratch}/single")["product"])
    assert incremental.incremental_merge(spark, lines, f"{scratch}/first") == 2
    assert contents(spark, f"{scratch}/first") == contents(spark, f"{scratch}/single")


def test_merged_view_counts_without_reading_reviews(spark, scratch):
    lines = dump_frame(spark, (G.GOLDEN_DUMP, "dump-a.txt"), (DUMP_B, "dump-b.txt"))
    state = f"{scratch}/merge"
    for _ in range(3):
        incremental.incremental_merge(spark, lines, state, max_deliveries=1)
    view = incremental.merged_view(spark, state)
    tables = (incremental.merged_table(spark, state, t) for t in ("product", "review", "product_similar", "product_categories"))
    assert sorted(map(tuple, view.collect())) == sorted(map(tuple, reports.view_review(*tables).collect()))
    plan = view._jdf.queryExecution().executedPlan().toString()
    assert "product_counts" in plan and "/review" not in plan and "Exchange hashpartitioning" not in plan


def test_stored_keys_stay_in_their_buckets(spark, scratch):
    state = f"{scratch}/merge"
    incremental.incremental_merge(spark, dump_frame(spark, (G.GOLDEN_DUMP, "dump-a.txt")), state)
    catalog = incremental.MergedCatalog(spark, state)
    new = spark.range(100).selectExpr("cast(id as int) as id_product", "'x' as asin")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = catalog.absent("product", new)._jdf.queryExecution().sparkPlan().toString()
        moved = catalog.absent("product", new)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "left_anti" in plan.lower().replace("leftanti", "left_anti") and moved.count("Exchange hashpartitioning") == 1


def test_dump_ingest_stream_matches_batch_parse(spark, scratch):
    lines = dump_frame(spark, (G.GOLDEN_DUMP, "dump-a.txt"), (DUMP_B, "dump-b.txt"))
    lines.where("line_no % 3 = 0").write.parquet(f"{scratch}/lines")
    announce_deliveries(lines, f"{scratch}/land", per_file=1)
    src, work = f"{scratch}/land", f"{scratch}/ingest"
    read = lambda: spark.read.parquet(f"{scratch}/lines")
    with pytest.raises(StreamingQueryException, match="missing lines"):
        streams.stream_dump_ingest(spark, src, read, work)
    for rest in (1, 2):
        lines.where(F.col("line_no") % 3 == rest).write.mode("append").parquet(f"{scratch}/lines")
    streams.stream_dump_ingest(spark, src, read, work, max_batches=1)
    announce_deliveries(lines, src)  # announced again: nothing is parsed twice
    got = streams.stream_dump_ingest(spark, src, read, work)
    summary = rec.record_summary(frame_lines(lines))
    want = summary.select("file_name", "first_line_no", "id_product", "asin", F.col("review_lines"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert got.count() == 8


def test_small_files_are_read_in_one_batch(spark, scratch):
    spark.range(30).selectExpr("id AS id_review", "id % 3 AS id_product").repartition(6).write.parquet(f"{scratch}/reviews")
    counts = streams.streaming_review_counts(spark, f"{scratch}/reviews", f"{scratch}/work", files_per_batch=None)
    assert sorted(map(tuple, counts.collect())) == [(0, 10), (1, 10), (2, 10)]
    assert streams.read_batches(spark, f"{scratch}/work/updates", streams.COUNT_SCHEMA).select("batch").distinct().count() == 1

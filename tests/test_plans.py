"""Physical plans: no Python in the parsing path, no cartesian products, pruned scans, bounded top-k."""

import comparison as C
from shelfmark import jobs, session
from shelfmark.operators import normalize as nz
from shelfmark.operators.framing import frame_lines
from shelfmark.operators.records import record_summary
from shelfmark.sources import tables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_parsing_stays_in_the_jvm(spark):
    framed = frame_lines(tables.dump_lines(spark, C.data_dir("sf0.001")))
    summary = record_summary(framed)
    for table in (nz.review_table(framed), nz.product_table(summary), nz.categories_table(framed),
                  nz.product_similar(summary, "seen")):
        plan = plan_of(table)
        assert "Python" not in plan and "CartesianProduct" not in plan and "BroadcastNestedLoop" not in plan


def test_counts_read_no_data_columns(spark):
    plan = plan_of(jobs.reviews_per_product(spark, C.data_dir("sf0.001")))
    assert "ReadSchema: struct<id_review:bigint,id_product:bigint>" in plan.replace("\n", " ") or \
        "struct<id_review:bigint,id_product:bigint>" in plan


def test_top_k_is_bounded(spark):
    plan = plan_of(jobs.top_reviewed_products(spark, C.data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan


def test_window_top_k_limits_before_the_shuffle(spark):
    plan = plan_of(jobs.top_products_per_group(spark, C.data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan


def test_heavy_hitters_stay_in_the_jvm(spark):
    assert "Python" not in plan_of(jobs.heavy_hitter_customers(spark, C.data_dir("sf0.001")))


def test_tasks_that_group_many_rows_stay_small(spark):
    """The rows of a task don't grow with the table, and the session's settings return."""
    names = ["spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes"]
    before = [spark.conf.get(name) for name in names]
    with session.small_tasks(spark, 50_000_000):
        assert ", 51)" in plan_of(spark.range(9).selectExpr("id % 5 AS k").groupBy("k").count())
    assert [spark.conf.get(name) for name in names] == before

"""Reports and checks on a few made-up rows, against results worked out by hand."""

import datetime as dt

import pytest

from shelfmark.operators import quality, reports

PRODUCTS = [(1, "A1", "One", "Book", 4, 10, 4.5), (2, "A2", "Two", "Music", 2, None, 0.0),
            (2, "A2", "Two", "Music", 2, None, 0.0), (3, "A3", "Three", None, 0, 7, None)]
REVIEWS = [(1, 1, "2001-1-1", "c1", 5, 2, 1), (2, 1, "2001-01-01", "c2", 4, 0, 0), (3, 1, "2001-1-2", "c1", 0, 4, 5),
           (4, 1, "2001-1-2", "c1", 0, 4, 5), (5, 2, None, None, 2, -1, 0), (6, 2, "2001-2-30", "c3", 1, 3, 3)]


@pytest.fixture(scope="module")
def product(spark):
    return spark.createDataFrame(PRODUCTS, "id_product long, asin string, title string, prod_group string, "
                                           "total_review int, salesrank int, avg_rating double")


@pytest.fixture(scope="module")
def review(spark):
    return spark.createDataFrame(REVIEWS, "id_review long, id_product long, data_review string, customer string, "
                                          "rating int, votes int, helpful int")


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_product_reports(spark, product, review):
    assert rows(reports.join_product_view(product, review)) == [(1, "One", 4), (2, "Two", 2), (2, "Two", 2), (3, "Three", 0)]
    similar = spark.createDataFrame([(1, "A2"), (2, "A1")], "id_product long, asin_similar string")
    categories = spark.createDataFrame([(1, 10), (1, 11)], "id_product long, id_category_son long")
    assert rows(reports.report_for_asin(product, review, similar, categories, " A1 ")) == [(1, "One", 4, 1, 2)]
    assert rows(reports.recomputed_avg_rating(product, review)) == [(1, 4.5, 2, 4.5), (2, 0.0, 2, 1.5), (3, None, 0, None)]


def test_review_reports(review):
    assert rows(reports.rating_histogram_per_product(review)) == [(1, 0, 0, 0, 1, 1, 2), (2, 1, 1, 0, 0, 0, 0)]
    assert rows(reports.top_customers(review, 2)) == [(1, "c1", 3), (2, "c2", 1)]
    assert rows(reports.helpfulness_by_product(review)) == [(1, 10, 11, 1.1), (2, 2, 3, 1.5)]
    assert rows(reports.product_rating_trend(review)) == [(1, dt.date(2001, 1, 1), 2, 4.5, 2, 4.5)]


def test_review_checks(review, scratch):
    split = quality.write_review_date_split(review, f"{scratch}/clean", f"{scratch}/quarantine")
    assert rows(split) == [(5, None, "null"), (6, "2001-2-30", "invalid")]
    assert review.sparkSession.read.parquet(f"{scratch}/clean").count() == 4
    assert rows(quality.duplicate_reviews(review)) == [(1, "2001-1-2", "c1", 0, 4, 5, 2, 3)]
    assert rows(quality.review_value_anomalies(review)) == [
        (3, "helpful_gt_votes"), (3, "rating"), (4, "helpful_gt_votes"), (4, "rating"), (5, "helpful_gt_votes"), (5, "votes")]


def test_repeated_products(spark, product):
    assert quality.distinct_rows(product).count() == 3
    other = product.sparkSession.createDataFrame([(2, "A0", "Zwei", "Music", 9, 1, 1.0)], product.schema)
    kept = quality.first_row_per_key(product.unionByName(other))
    assert [r[:3] for r in rows(kept)] == [(1, "A1", "One"), (2, "A0", "Zwei"), (3, "A3", "Three")]


def test_repeated_reviews_are_grouped_in_small_tasks(spark, monkeypatch):
    asked, tasks = [], quality.small_tasks
    monkeypatch.setattr(quality, "small_tasks", lambda session, rows: asked.append(rows) or tasks(session, rows))
    review = spark.range(6).selectExpr("id AS id_review", "id % 5 AS id_product", "'2001-1-1' AS data_review", "'c' AS customer",
                                       "5 AS rating", "0 AS votes", "0 AS helpful")
    assert [(r.id_product, r.n_rows, r.first_id_review) for r in quality.duplicate_reviews(review).collect()] == [(0, 2, 0)]
    assert asked == [6]

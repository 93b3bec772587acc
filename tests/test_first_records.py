"""The first records of a dump are found without moving the lines behind them."""

import os

import golden as G
from conftest import dump_frame
from shelfmark import jobs
from shelfmark.operators.framing import first_lines, frame_lines
from shelfmark.operators.records import first_n_records, record_summary


def test_same_records_from_fewer_lines(spark):
    lines = dump_frame(spark, *[(G.GOLDEN_DUMP, f"dump-{k}.txt") for k in range(4)])
    whole = record_summary(frame_lines(lines, 5))
    for n in (0, 1, 4, 6, 7, 20, 23, 24, 99):
        some = first_lines(lines, n, 5)
        got = first_n_records(record_summary(frame_lines(some, 5)), n)
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, first_n_records(whole, n).collect()))
        assert some.count() < lines.count() or n >= 23
    assert first_lines(lines, 3, 5).count() == first_lines(lines.where("file_name < 'dump-2'"), 3, 5).count()
    assert first_lines(lines.where("false"), 3).count() == 0


def test_streams_read_a_table_that_is_one_file(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert os.path.isfile(f"{folder}/stg_review.parquet")
    counts = {r.id_product: r.review_count for r in jobs.streaming_review_counts(spark, folder).collect()}
    assert counts == {r.id_product: r.review_count for r in jobs.reviews_per_product(spark, folder).collect()}
    top = jobs.streaming_top_products(spark, folder).orderBy("rnk").collect()
    assert [(r.id_product, r.n_reviews) for r in top] == sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:10]

"""Framing must not depend on block size, shuffle partitioning or how files are split."""

import pytest

import comparison as C
import golden as G
from conftest import dump_frame
from shelfmark.operators import normalize as nz
from shelfmark.operators import records as rec
from shelfmark.operators.framing import frame_lines
from shelfmark.sources import tables


@pytest.fixture(scope="module")
def lines(spark):
    return tables.dump_lines(spark, C.data_dir("sf0.001"))


def results(framed):
    return (C.spark_rows(rec.read_records(framed)), C.spark_rows(nz.review_table(framed)),
            C.spark_rows(rec.extract_reviews(framed)))


def test_block_sizes_agree(lines):
    base = results(frame_lines(lines))
    for block in (7, 64, 1000):
        assert results(frame_lines(lines, block)) == base


def test_shuffle_partitions_agree(spark, lines):
    base = results(frame_lines(lines, 50))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        assert results(frame_lines(lines.repartition(5), 50)) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_line_counts_add_up(lines):
    framed = frame_lines(lines, 100)
    records = rec.read_records(framed)
    n_lines = sum(r.n_lines for r in records.collect())
    preamble = lines.count() - framed.count()
    assert n_lines + preamble == lines.count()
    ids = sorted(r.record_no for r in records.collect())
    assert ids == list(range(1, len(ids) + 1))


def test_many_files_are_numbered_in_file_order(spark):
    n_files = 12
    files = dump_frame(spark, *[(G.GOLDEN_DUMP, f"dump-{i:03d}.txt") for i in range(n_files)])
    framed = frame_lines(files, 5)
    records = sorted(rec.read_records(framed).collect(), key=lambda r: (r.file_name, r.first_line_no))
    assert [r.record_no for r in records] == list(range(1, 6 * n_files + 1))
    reviews = nz.review_table(framed).select("id_review").collect()
    assert sorted(r.id_review for r in reviews) == list(range(1, len(reviews) + 1))
    one = nz.review_table(frame_lines(dump_frame(spark, G.GOLDEN_DUMP))).count()
    assert len(reviews) == one * n_files

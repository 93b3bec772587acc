"""The six-record dump parsed into every relation, checked against hand-derived tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

import golden as G
from conftest import dump_frame
from shelfmark.operators import normalize as nz
from shelfmark.operators import records as rec
from shelfmark.operators import reports as rp
from shelfmark.operators.framing import frame_lines


@pytest.fixture(scope="module")
def framed(spark):
    return frame_lines(dump_frame(spark, G.GOLDEN_DUMP)).cache()


@pytest.fixture(scope="module")
def summary(framed):
    return rec.record_summary(framed).cache()


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_records_and_preamble(framed):
    got = rows(rec.read_records(framed).select("record_no", "id_product", "first_line_no"))
    assert [r[:2] for r in got] == [(i + 1, i) for i in range(6)]
    assert got[0][2] == 4


def test_product_table(summary):
    assert rows(nz.product_table(summary)) == sorted(G.PRODUCTS, key=repr)


def test_categories_both_links(framed):
    assert rows(nz.categories_table(framed)) == sorted(G.CATEGORIES_CHILD, key=repr)
    assert rows(nz.categories_parent_link(framed)) == sorted(G.CATEGORIES_PARENT, key=repr)


def test_category_edges_include_later_triples(framed):
    edges = set(rows(nz.category_edges(framed)))
    assert (10, "Books", 13) in edges and (11, "Nature", None) in edges


def test_review_table(framed):
    got = [(r[0], r[1], str(r[2]), *r[3:]) for r in rows(nz.review_table(framed))]
    assert got == G.REVIEWS


def test_bridge_similar_customer(framed, summary):
    assert rows(nz.product_categories_table(framed)) == sorted(G.PRODUCT_CATEGORIES)
    assert rows(nz.product_similar(summary, "seen")) == sorted(G.SIMILAR_SEEN)
    assert rows(nz.product_similar(summary, "catalog")) == sorted(G.SIMILAR_CATALOG)
    assert rows(nz.customer_table(framed)) == [("C1",), ("C2",), ("C3",)]


def test_reports_and_view(framed, summary):
    product, review = nz.product_table(summary), nz.review_table(framed)
    assert rp.count_products(product).first()[0] == 6
    assert rp.count_reviews(review).first()[0] == 5
    top = [(r.id_product, r.quantidade_reviews) for r in rp.top_reviewed_products(product, review, 5).collect()]
    assert top == [(1, 2), (2, 2), (4, 1), (0, 0), (3, 0)]
    view = {r[0]: tuple(r[1:]) for r in rp.view_review(
        product, review, nz.product_similar(summary), nz.product_categories_table(framed)).collect()}
    assert view == G.VIEW_COUNTS


def test_title_with_review_words_is_a_title(framed):
    kinds = {r.line_no: r.kind for r in framed.select("line_no", "kind").collect()}
    title_line = [ln for ln, k in kinds.items() if k == "title"]
    assert len(title_line) == 4


def test_parse_records_nested(framed):
    parsed = {r.id_product: r for r in rec.parse_records(framed).collect()}
    assert [x.customer for x in parsed[2].reviews] == ["C1", "C1"]
    assert parsed[2].reviews[0].data_review == dt.date(2004, 2, 29)
    assert parsed[1].category_paths == [["Books[10]", "Nature[11]", "Rivers[12]"], ["Books[10]", "Travel[13]"]]
    assert parsed[0].similar is None and parsed[3].similar == ["0"]
    assert parsed[0].reviews == [] and parsed[1].errors == []


def test_extractors(framed, summary):
    s = {r.id_product: r for r in rec.extract_review_summary(summary).collect()}
    assert (s[1].total_review, s[1].declared_downloaded, s[1].avg_rating) == (3, 2, 4.5)
    assert 0 not in s and 5 not in s
    tokens = {r.token: (r.category_name, r.id_category) for r in nz.decode_category_tokens(framed).collect()}
    assert tokens["Ana [live][21]"] == ("Ana", 21)
    assert tokens["[20]"] == (None, 20)
    assert tokens["Broken[x]"] == ("Broken", None)
    assert rec.record_errors(framed).count() == 0
    assert rows(rec.first_n_records(summary, 2)) == [(1, 0, "A000000000"), (2, 1, "A000000001")]


def test_review_lines_counted_per_record(summary):
    dv = rows(rec.declared_vs_loaded_counts(summary).select("id_product"))
    # Record 1 declares 2 paths and 2 downloads and carries both: not flagged.
    assert (1,) not in dv


def test_pairs_keep_repeats_and_self_links(summary):
    pairs = rows(nz.similar_pairs(summary).where(F.col("id_product") == 2).select("pos", "asin_similar"))
    assert pairs == [(1, "A000000001"), (2, "A000000001"), (3, "A000000002")]

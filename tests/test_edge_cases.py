"""One change at a time to the six-record dump, and the outcome each must have."""

import pytest

import golden as G
from conftest import dump_frame
from shelfmark.operators import normalize as nz
from shelfmark.operators import records as rec
from shelfmark.operators.framing import frame_lines


def tables_of(spark, *texts):
    framed = frame_lines(dump_frame(spark, *texts))
    summary = rec.record_summary(framed)
    return {
        "product": sorted(tuple(r) for r in nz.product_table(summary).collect()),
        "review": sorted(tuple(r) for r in nz.review_table(framed).collect()),
        "categories": sorted((tuple(r) for r in nz.categories_table(framed).collect()), key=repr),
        "similar": sorted(tuple(r) for r in nz.product_similar(summary).collect()),
    }


def test_layout_variants_give_same_tables(spark):
    base = tables_of(spark, G.GOLDEN_DUMP)
    crlf = G.GOLDEN_DUMP.replace("\n", "\r\n")
    no_preamble = G.GOLDEN_DUMP.split("\n", 3)[3]
    indented = G.GOLDEN_DUMP.replace("Id:   3", "   Id:   3")
    for variant in (crlf, no_preamble, indented, G.GOLDEN_DUMP.rstrip("\n")):
        assert tables_of(spark, variant) == base


def test_empty_dump(spark):
    framed = frame_lines(dump_frame(spark, ""))
    assert framed.count() == 0
    assert nz.review_table(framed).count() == 0


def test_second_title_wins(spark):
    text = G.GOLDEN_DUMP.replace("  title: Canções\n", "  title: Canções\n  title: Later\n")
    products = {r[0]: r[2] for r in tables_of(spark, text)["product"]}
    assert products[2] == "Later"


def test_misspelled_marker_is_ignored(spark):
    text = G.GOLDEN_DUMP.replace("2005-1-1  cutomer: C3", "2005-1-1  customer: C3")
    assert len(tables_of(spark, text)["review"]) == 4


def test_record_order_decides_similar_links(spark):
    parts = G.GOLDEN_DUMP.split("\n\n")
    swapped = "\n\n".join(parts[:2] + [parts[3], parts[2]] + parts[4:])
    similar = tables_of(spark, swapped)["similar"]
    assert (1, "A000000002") in similar and (2, "A000000001") not in similar


def test_repeated_record_keeps_first_row(spark):
    record4 = G.GOLDEN_DUMP.split("\n\n")[5].replace("A helpful cutomer handbook", "Another title")
    t = tables_of(spark, G.GOLDEN_DUMP + "\n" + record4 + "\n")
    assert {r[0]: r[2] for r in t["product"]}[4] == "A helpful cutomer handbook"
    assert len(t["review"]) == 6
    assert (4, "A000000005") in t["similar"]


LOADED = {t: "loaded" for t in ["product", "categories", "product_categories", "product_similar", "customer",
                                "review"]}


def test_record_errors_list_each_bad_value(spark):
    # Made-up broken values, one per kind of problem.
    text = (G.GOLDEN_DUMP.replace("salesrank: 7", "salesrank: n/a")
            .replace("rating: 2  votes:   4  helpful:   0", "rating: x  votes:   4  helpful:")
            .replace("2001-7-8  cutomer", "2001-2-30  cutomer")
            .replace("Id:   5", "Id:   5b")
            .replace("total: 0  downloaded: 0  avg rating: 0", "total: 0 downloaded: 0 avg rating: 0"))
    errors = rec.record_errors(frame_lines(dump_frame(spark, text)))
    got = sorted((r.field, r.raw) for r in errors.collect())
    assert got == sorted([
        ("salesrank", "n/a"), ("rating", "x"),
        ("helpful", "2005-1-1  cutomer: C3  rating: x  votes:   4  helpful:"),
        ("data_review", "2001-2-30"), ("id", "5b"),
        ("avg_rating", "reviews: total: 0 downloaded: 0 avg rating: 0"),
    ])

"""Product histories over late and repeated deliveries, and loads that set bad rows aside."""

import datetime as dt

import pytest

import comparison as C
from conftest import dump_frame
from shelfmark.plans import history, latest
from shelfmark.plans.quarantined_load import TARGETS, quarantined_load
from shelfmark.sources import tables


def delivery(title: str, rank: int) -> str:
    return f"Id:   1\nASIN: A1\n  title: {title}\n  group: Book\n  salesrank: {rank}\n\nId: 2\nASIN: A2\n  discontinued product\n"


@pytest.fixture()
def lines(spark):
    return dump_frame(spark, (delivery("First", 5), "z.txt"), (delivery("Second", 5), "a.txt"), (delivery("First", 5), "m.txt"))


WANTED = [(1, 1, 1, 2, "First"), (1, 2, 2, 3, "Second"), (1, 3, 3, None, "First"), (2, 1, 1, None, None)]


def versions(spark, state):
    day = lambda t: t and t.day
    return sorted((r.id_product, r.version, day(r.valid_from), day(r.valid_to), r.title)
                  for r in history.product_history(spark, state).collect())


def test_late_and_repeated_deliveries_give_the_same_history(spark, scratch, lines):
    assert history.apply_deliveries(spark, lines.where("file_name <> 'a.txt'"), scratch) == 2
    assert versions(spark, scratch) == [(1, 1, 1, None, "First"), (2, 1, 1, None, None)]
    assert history.apply_deliveries(spark, lines, scratch) == 1
    assert versions(spark, scratch) == WANTED
    assert history.apply_deliveries(spark, lines, scratch) == 0
    assert versions(spark, scratch) == WANTED


def test_a_stopped_run_is_done_again(spark, scratch, lines, monkeypatch):
    history.apply_deliveries(spark, lines.where("file_name = 'z.txt'"), scratch)
    with monkeypatch.context() as m:
        m.setattr(history, "product_versions", lambda delivered: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            history.apply_deliveries(spark, lines, scratch)
    assert versions(spark, scratch) == [(1, 1, 1, None, "First"), (2, 1, 1, None, None)]
    assert history.apply_deliveries(spark, lines, scratch) == 2
    assert versions(spark, scratch) == WANTED


def test_sound_rows_are_loaded_and_others_set_aside(spark, scratch):
    # Made-up rows, one for each reason and place where it can occur.
    frame = lambda rows, schema: spark.createDataFrame(rows, schema)
    product = lambda i, asin: (i, asin, "Title", "Book", 0, 1, 1.0)
    staged = {
        "stg_product": frame([product(1, "A1"), product(1, "A1"), product(2, "A1"), product(3, "x" * 21), product(4, "A5"),
                              product(4, "A4"), product(5, None), product(6, None)],
                             "id_product long, asin string, title string, prod_group string, total_review int, "
                             "salesrank int, avg_rating double"),
        "stg_customer": frame([("c1",), ("c1",), ("c" * 15,)], "id_customer string"),
        "stg_category": frame([(1, "Top", None), (2, "Lost", 9), (3, "Below", 2), (6, "Lower", 3), (4, "Ring", 5), (5, "Ring", 4)],
                              "id_category long, category_name string, id_category_father long"),
        "stg_product_category": frame([(1, 1), (2, 1), (1, 6)], "id_product long, id_category_son long"),
        "stg_similar": frame([(1, "A4"), (1, "A5")], "id_product long, asin_similar string"),
        "stg_review": frame([(1, 1, "2001-1-1", "c1", 5, 0, 0), (2, 1, "2001-2-30", "c1", 5, 0, 0),
                             (3, 3, "2001-1-1", "c1", 5, 0, 0), (4, 1, None, None, 5, 0, 0)],
                            "id_review long, id_product long, data_review string, customer string, rating int, votes int, helpful int"),
    }
    got = sorted(map(tuple, quarantined_load(spark, staged, scratch, "sound_by_hand").collect()))
    assert got == sorted([
        ("stg_product", "2", "asin"), ("stg_product", "3", "type"), ("stg_product", "4", "key"),
        ("stg_customer", "c" * 15, "type"), ("stg_category", "2", "reference"), ("stg_category", "3", "reference"),
        ("stg_category", "6", "reference"), ("stg_product_category", "2|1", "reference"),
        ("stg_product_category", "1|6", "reference"), ("stg_similar", "1|A5", "reference"),
        ("stg_review", "2", "type"), ("stg_review", "3", "reference")])
    assert sorted(r.id_product for r in spark.table("sound_by_hand.product").collect()) == [1, 4, 5, 6]
    dates = {r.id_review: r.data_review for r in spark.table("sound_by_hand.review").collect()}
    assert dates == {1: dt.date(2001, 1, 1), 4: None}


def test_loaded_and_quarantined_rows_add_up(spark, scratch):
    staged = {name: tables.staged(spark, C.data_dir("odd"), name) for name in tables.STAGED}
    quarantined_load(spark, staged, scratch, "sound_odd")
    for name, target in TARGETS.items():
        merged = staged[name] if name == "stg_review" else staged[name].distinct()
        parts = [spark.table(f"sound_odd.{t}").count() for t in (target, f"quarantined_{target}")]
        assert sum(parts) == merged.count() and parts[0] > 0


def full_delivery(title: str, asin: str, customers: list[str]) -> str:
    """A made-up delivery of one product with links and reviews."""
    reviews = "\n".join(f"    2001-1-{k + 1}  cutomer: {c}  rating: 5  votes: 0  helpful: 0" for k, c in enumerate(customers))
    return (f"Id: 1\nASIN: A1\n  title: {title}\n  similar: 2  A1  {asin}\n  categories: 1\n   |Books[1]|{title}[{len(title)}]\n"
            f"  reviews: total: {len(customers)}  downloaded: {len(customers)}  avg rating: 5\n{reviews}\n")


def test_the_newest_delivery_of_a_product_counts_whenever_it_comes(spark, scratch, monkeypatch):
    lines = dump_frame(spark, (full_delivery("Old", "A2", ["C1"]) + "Id: 2\nASIN: A2\n", "c.txt"),
                       (full_delivery("Newer", "A9", ["C1", "C2", "C2"]), "a.txt"), ("Id: 3\nASIN: A9\n", "b.txt"))
    want = [(1, "A1", "Newer", None, None, 3, 2, 2), (2, "A2", None, None, None, 0, 0, 0), (3, "A9", None, None, None, 0, 0, 0)]
    for k, order in enumerate((["c.txt", "a.txt", "b.txt"], ["b.txt", "a.txt", "c.txt"], ["a.txt"])):
        state = f"{scratch}/{k}"
        for name in order:
            assert latest.apply_deliveries(spark, lines.where(f"file_name = '{name}'"), state) == 1
        assert latest.apply_deliveries(spark, lines, state) == 3 - len(order)
        assert sorted(map(tuple, latest.current_table(spark, state, "product").collect())) == want
        assert sorted(r.customer for r in latest.current_table(spark, state, "review").collect()) == ["C1", "C2", "C2"]
        assert latest.current_table(spark, state, "product_similar").count() == 2

    state = f"{scratch}/stopped"
    latest.apply_deliveries(spark, lines.where("file_name = 'c.txt'"), state)
    before = latest.current_table(spark, state, "product").collect()
    with monkeypatch.context() as patch:
        patch.setattr(latest, "similar_counts", lambda *tables: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            latest.apply_deliveries(spark, lines, state)
    assert latest.current_table(spark, state, "product").collect() == before
    assert latest.apply_deliveries(spark, lines, state) == 2
    assert sorted(map(tuple, latest.current_table(spark, state, "product").collect())) == want

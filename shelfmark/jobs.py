"""Runnable catalogue jobs: each takes a session and a data folder and returns a DataFrame.

The data folder holds the Parquet tables described in ``sources.tables``.
Jobs that write (loads, exports, streams) put their output under a fresh
folder inside the session's shared checkpoint location (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators import graph, hierarchy, models, pages, recommend, relisted, sketches
from shelfmark.operators import normalize as nz
from shelfmark.operators import quality as q
from shelfmark.operators import records as rec
from shelfmark.operators import reports as rp
from shelfmark.operators.framing import first_lines, frame_lines
from shelfmark.plans import catalog_load, exports, history, incremental, latest
from shelfmark.plans.catalog_load import load_catalog, load_staged, parse_dump
from shelfmark.plans.quarantined_load import quarantined_load
from shelfmark.sources.csv_staging import STAGING_SCHEMAS
from shelfmark.sources.jdbc import embedded_url
from shelfmark.streaming import jobs as streams
from shelfmark.streaming import replay
from shelfmark.session import checkpoint_root, scratch_path
from shelfmark.sources import tables


# ---------------------------------------------------------------- the dump

def _framed(spark: SparkSession, folder: str) -> DataFrame:
    return frame_lines(tables.dump_lines(spark, folder))


def _framed_once(spark: SparkSession, folder: str) -> DataFrame:
    """Framed lines written once to the shared checkpoint folder, for jobs that read them several times.

    Numbering reviews reads the framed lines in three branches; without the
    checkpoint each branch would frame the dump again.
    """
    checkpoint_root(spark)
    return _framed(spark, folder).checkpoint()


def _stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a table to a fresh folder and return it as read back."""
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def _summary(spark: SparkSession, folder: str) -> DataFrame:
    return rec.record_summary(_framed(spark, folder))


def read_records(spark, folder):
    """One row per dump record, preambles dropped."""
    return rec.read_records(_framed(spark, folder))


def parse_records(spark, folder):
    """One nested row per record with all fields, reviews and errors."""
    return rec.parse_records(_framed_once(spark, folder))


def extract_attributes(spark, folder):
    return rec.extract_attributes(_summary(spark, folder))


def extract_review_summary(spark, folder):
    return rec.extract_review_summary(_summary(spark, folder))


def extract_category_paths(spark, folder):
    framed = _framed(spark, folder)
    return rec.extract_category_paths(framed, rec.record_summary(framed))


def extract_reviews(spark, folder):
    return rec.extract_reviews(_framed_once(spark, folder))


def extract_similar(spark, folder):
    return rec.extract_similar(_summary(spark, folder))


def decode_category_tokens(spark, folder):
    return nz.decode_category_tokens(_framed(spark, folder))


def record_errors(spark, folder):
    """The values that keep the dump from loading, written to a quarantine table."""
    return _stored(spark, rec.record_errors(_framed(spark, folder)), "record-errors")


def first_n_products(spark, folder, n: int = 1000):
    """The first n records of the dump; only the lines up to there are framed."""
    lines = first_lines(tables.dump_lines(spark, folder), n)
    return rec.first_n_records(rec.record_summary(frame_lines(lines)), n)


def declared_vs_loaded_counts(spark, folder):
    return rec.declared_vs_loaded_counts(_summary(spark, folder))


def product_table(spark, folder):
    return _stored(spark, nz.product_table(_summary(spark, folder)), "product")


def category_edges(spark, folder):
    return nz.category_edges(_framed(spark, folder))


def categories_table(spark, folder):
    return _stored(spark, nz.categories_table(_framed(spark, folder)), "categories")


def categories_parent_link(spark, folder):
    return nz.categories_parent_link(_framed(spark, folder))


def product_categories_table(spark, folder):
    return _stored(spark, nz.product_categories_table(_framed(spark, folder)), "product-categories")


def similar_pairs(spark, folder):
    return nz.similar_pairs(_summary(spark, folder))


def product_similar_seen(spark, folder):
    return _stored(spark, nz.product_similar(_summary(spark, folder), "seen"), "product-similar")


def product_similar_catalog(spark, folder):
    return nz.product_similar(_summary(spark, folder), "catalog")


def review_table(spark, folder):
    return _stored(spark, nz.review_table(_framed_once(spark, folder)), "review")


def customer_table(spark, folder):
    return _stored(spark, nz.customer_table(_framed(spark, folder)), "customer")


def product_pages(spark, folder, k: int = 5):
    """A stored page record per product: its data, better-selling similar products, most helpful reviews."""
    framed = _framed_once(spark, folder)
    summary = _stored(spark, rec.record_summary(framed), "records")
    return _stored(spark, pages.product_pages(nz.product_table(summary), nz.product_similar(summary, "seen"),
                                              nz.review_table(framed), k), "product-pages")


def category_pages(spark, folder, k: int = 5):
    """A stored page record per category: subcategories, size, mean rating, best sellers and busiest reviewers."""
    framed = _framed_once(spark, folder)
    nodes = _stored(spark, nz.path_nodes(framed), "path-nodes")
    return _stored(spark, pages.category_pages(
        nz.categories_parent_link(framed, nodes), nz.product_categories_table(framed, nodes),
        nz.product_table(rec.record_summary(framed)), rec.review_lines(framed), k), "category-pages")


def match_relisted_products(spark, folder, least: float = 0.6):
    """Products that the dump adds, with the known product that each probably repeats under a new id."""
    known = _stg(spark, folder, "stg_product")
    delivered = nz.product_table(_summary(spark, folder))
    return relisted.match_titles(delivered.join(known, "id_product", "left_anti"), known, least)


def category_paths_report(spark, folder):
    return pages.category_paths_report(_framed_once(spark, folder))


def load_catalog_job(spark, folder):
    """Full refresh of the six tables and the view from the dump; status per table."""
    return load_catalog(spark, folder, scratch_path(spark, "catalog"), database="catalog")


def load_table_checked(spark, folder):
    """All-or-nothing load of the staged relations; status per table."""
    return load_staged(spark, folder, scratch_path(spark, "staged-catalog"), database="catalog_staged")


def quarantined_catalog_load(spark, folder):
    """Load every sound staged row and quarantine the others; the quarantined rows' keys and reasons."""
    return quarantined_load(spark, _stg_all(spark, folder), scratch_path(spark, "sound-catalog"), "catalog_sound")


# ---------------------------------------------------------------- staged relations

def _stg(spark, folder, name):
    return tables.staged(spark, folder, name)


def _stg_all(spark, folder):
    return {n: _stg(spark, folder, n) for n in tables.STAGED}


def count_products(spark, folder):
    return rp.count_products(_stg(spark, folder, "stg_product"))


def count_reviews(spark, folder):
    return rp.count_reviews(_stg(spark, folder, "stg_review"))


def reviews_per_product(spark, folder):
    return rp.reviews_per_product(_stg(spark, folder, "stg_review"))


def categories_per_product(spark, folder):
    return rp.categories_per_product(_stg(spark, folder, "stg_product_category"))


def similar_per_product(spark, folder):
    return rp.similar_per_product(_stg(spark, folder, "stg_similar"))


def view_review(spark, folder):
    s = _stg_all(spark, folder)
    return rp.register_view_review(s["stg_product"], s["stg_review"], s["stg_similar"], s["stg_product_category"])


def top_reviewed_products(spark, folder, k: int = 5):
    return rp.top_reviewed_products(_stg(spark, folder, "stg_product"), _stg(spark, folder, "stg_review"), k)


def join_product_view(spark, folder):
    return rp.join_product_view(_stg(spark, folder, "stg_product"), _stg(spark, folder, "stg_review"))


def report_for_asin(spark, folder, asin: str | None = None):
    """Counts for one ASIN; by default the ASIN of the most-reviewed staged product."""
    s = _stg_all(spark, folder)
    if asin is None:
        top = rp.top_reviewed_products(s["stg_product"], s["stg_review"], 1).select("id_product")
        row = s["stg_product"].join(top, "id_product").where("asin IS NOT NULL").agg({"asin": "min"}).first()
        asin = row[0] if row and row[0] is not None else ""
    return rp.report_for_asin(s["stg_product"], s["stg_review"], s["stg_similar"], s["stg_product_category"], asin)


def rating_histogram_per_product(spark, folder):
    return rp.rating_histogram_per_product(_stg(spark, folder, "stg_review"))


def recomputed_avg_rating(spark, folder):
    return rp.recomputed_avg_rating(_stg(spark, folder, "stg_product"), _stg(spark, folder, "stg_review"))


def group_summary(spark, folder):
    return rp.group_summary(_stg(spark, folder, "stg_product"), _stg(spark, folder, "stg_review"))


def top_products_per_group(spark, folder, k: int = 3):
    return rp.top_products_per_group(_stg(spark, folder, "stg_product"), _stg(spark, folder, "stg_review"), k)


def top_customers(spark, folder, k: int = 10):
    return rp.top_customers(_stg(spark, folder, "stg_review"), k)


def customer_activity(spark, folder):
    return rp.customer_activity(_stg(spark, folder, "stg_review"))


def customer_retention(spark, folder):
    return rp.customer_retention(_stg(spark, folder, "stg_review"))


def monthly_review_counts(spark, folder):
    return rp.monthly_review_counts(_stg(spark, folder, "stg_review"))


def helpfulness_by_product(spark, folder):
    return rp.helpfulness_by_product(_stg(spark, folder, "stg_review"))


def group_year_review_cube(spark, folder):
    return rp.group_year_review_cube(_stg(spark, folder, "stg_product"), _stg(spark, folder, "stg_review"))


def product_rating_trend(spark, folder):
    return rp.product_rating_trend(_stg(spark, folder, "stg_review"))


def also_reviewed_products(spark, folder, k: int = 5, min_customers: int = 2):
    return recommend.also_reviewed_products(_stg(spark, folder, "stg_review"), k, min_customers)


def key_violations(spark, folder):
    return q.key_violations(_stg_all(spark, folder))


def type_violations(spark, folder):
    return q.type_violations(_stg_all(spark, folder))


def foreign_key_orphans(spark, folder):
    return q.foreign_key_orphans(_stg_all(spark, folder))


def review_date_quarantine(spark, folder):
    """Write clean and quarantined reviews under a fresh folder; return the quarantine."""
    out = scratch_path(spark, "review-dates")
    return q.write_review_date_split(_stg(spark, folder, "stg_review"), f"{out}/clean", f"{out}/quarantine")


def duplicate_reviews(spark, folder):
    return q.duplicate_reviews(_stg(spark, folder, "stg_review"))


def review_value_anomalies(spark, folder):
    return q.review_value_anomalies(_stg(spark, folder, "stg_review"))


def total_review_mismatch(spark, folder):
    return q.total_review_mismatch(_stg(spark, folder, "stg_product"), _stg(spark, folder, "stg_review"))


def distinct_rows(spark, folder):
    return q.distinct_rows(_stg(spark, folder, "stg_product"))


def first_row_per_key(spark, folder):
    return q.first_row_per_key(_stg(spark, folder, "stg_product"))


# ---------------------------------------------------------------- loads, exports, merges

def export_staging_csv(spark, folder):
    """Six headerless staging CSV outputs from one parse of the dump; rows per output."""
    return exports.export_staging_csv(spark, folder, scratch_path(spark, "staging-csv"))


def read_typed_csv(spark, folder):
    """Review rows read back by position from the staging CSV written for the dump."""
    out = scratch_path(spark, "staging-csv")
    exports.export_staging_csv(spark, folder, out)
    return exports.read_staging_folder(spark, out)["review"]


def run_reports(spark, folder):
    """Run and export the three named reports over the staged relations; status per report."""
    reports = exports.catalog_reports(_stg(spark, folder, "stg_product"), _stg(spark, folder, "stg_review"))
    return exports.run_reports(spark, reports, scratch_path(spark, "reports"))


def load_text_dump(spark, path):
    """Load the catalogue from text files; the stored review table, empty if it was not loaded."""
    status = catalog_load.load_text_dump(spark, path, scratch_path(spark, "text-catalog"), database="catalog_text")
    if status.where("table_name = 'review' AND status = 'loaded'").isEmpty():
        return spark.createDataFrame([], "id_review long, " + STAGING_SCHEMAS["review"])
    return spark.table("catalog_text.review")


def jdbc_catalog_export(spark, folder, url: str | None = None, properties: dict | None = None):
    """Write the dump's six tables to a database and read review back in id ranges.

    Without a ``url`` the database is one inside this process, for local runs.
    """
    work = scratch_path(spark, "jdbc")
    framed, summary = parse_dump(spark, tables.dump_lines(spark, folder), f"{work}/_parse")
    frames = exports.staging_frames(framed, summary)
    frames["review"] = nz.review_table(framed)
    return exports.jdbc_catalog_export(spark, frames, url or embedded_url("catalog_" + work.rsplit("-", 1)[-1]),
                                       properties=properties)


def insert_if_absent(spark, folder):
    """A stored copy of the staged products, with the dump products whose id is new appended to it."""
    target = scratch_path(spark, "products")
    _stg(spark, folder, "stg_product").write.parquet(target)
    new = nz.product_table(_summary(spark, folder)).withColumn("id_product", F.col("id_product").cast("long"))
    return exports.append_if_absent(spark, target, new, ["id_product"])


def incremental_catalog_merge(spark, folder):
    """Merge the dump files, each a delivery, in order of delivery, inserting only what is absent; the final product table."""
    state = scratch_path(spark, "merge")
    incremental.incremental_merge(spark, tables.dump_lines(spark, folder), state)
    return incremental.merged_table(spark, state, "product").select(*nz.PRODUCT_COLUMNS)


def latest_catalog_merge(spark, folder):
    """The products with their counts after each delivery has replaced what older ones said of its products."""
    state = scratch_path(spark, "latest-catalog")
    latest.apply_deliveries(spark, tables.read_table(spark, folder, "delivery_lines"), state)
    return latest.current_table(spark, state, "product")


def product_version_history(spark, folder):
    """The versions of each product over the deliveries, stored as a table."""
    state = scratch_path(spark, "product-history")
    history.apply_deliveries(spark, tables.read_table(spark, folder, "delivery_lines"), state)
    return history.product_history(spark, state)


# ---------------------------------------------------------------- hierarchy and graph

def category_ancestors(spark, folder):
    return hierarchy.category_ancestors(_stg(spark, folder, "stg_category"))


def category_depth(spark, folder):
    return hierarchy.category_depth(_stg(spark, folder, "stg_category"))


def category_subtree_product_counts(spark, folder):
    return hierarchy.category_subtree_product_counts(_stg(spark, folder, "stg_category"),
                                                     _stg(spark, folder, "stg_product_category"))


def reciprocal_similar_pairs(spark, folder):
    return graph.reciprocal_pairs(_stg(spark, folder, "stg_product"), _stg(spark, folder, "stg_similar"))


def similar_components(spark, folder):
    return graph.similar_components(_stg(spark, folder, "stg_product"), _stg(spark, folder, "stg_similar"))


def similar_pagerank(spark, folder):
    return graph.similar_pagerank(_stg(spark, folder, "stg_product"), _stg(spark, folder, "stg_similar"))


def similar_two_hop_counts(spark, folder):
    return graph.two_hop_counts(_stg(spark, folder, "stg_product"), _stg(spark, folder, "stg_similar"))


# ---------------------------------------------------------------- sketches and samples

def approx_distinct_customers_per_group(spark, folder):
    return sketches.approx_distinct_customers_per_group(_stg(spark, folder, "stg_product"),
                                                        _stg(spark, folder, "stg_review"))


def approx_distinct_reviewers_per_product(spark, folder):
    return sketches.approx_distinct_reviewers_per_product(_stg(spark, folder, "stg_review"))


def approx_votes_quantiles(spark, folder):
    return sketches.votes_quantiles(_stg(spark, folder, "stg_product"), _stg(spark, folder, "stg_review"))


def heavy_hitter_customers(spark, folder):
    return sketches.heavy_hitters(_stg(spark, folder, "stg_review"))


def sample_reviews(spark, folder, fraction: float = 0.01, seed: int = 42):
    return sketches.sample_rows(_stg(spark, folder, "stg_review"), "id_review", fraction, seed)


# ---------------------------------------------------------------- models

def rating_prediction(spark, folder):
    return models.rating_prediction(_stg(spark, folder, "stg_review"))


def rating_prediction_eval(spark, folder, cutoff: str = "2005-07-01"):
    """Predicted ratings of later reviews, beside the mean rating of the earlier ones."""
    return models.later_ratings(tables.read_table(spark, folder, "taste_review"), cutoff)


def group_from_title(spark, folder):
    return models.group_from_title(_stg(spark, folder, "stg_product"))


def review_based_recommendations(spark, folder):
    return recommend.review_based_recommendations(_stg(spark, folder, "stg_product"), _stg(spark, folder, "stg_review"))


def review_based_recommendations_eval(spark, folder, k: int = 10):
    """Whether each regular customer's last reviewed product is recommended when it is hidden."""
    return recommend.hidden_product_hits(tables.read_table(spark, folder, "panel_review"), k)


def helpful_votes_model(spark, folder):
    return models.helpful_votes_model(_stg(spark, folder, "stg_product"), _stg(spark, folder, "stg_review"))


def helpful_votes_model_eval(spark, folder, cutoff: str = "2005-07-01"):
    """Predicted helpful shares of later reviews, beside the mean share of the earlier ones."""
    return models.later_helpful_shares(tables.read_table(spark, folder, "panel_review"), cutoff)


# ---------------------------------------------------------------- streams

def _review_files(folder: str) -> str:
    return tables.stream_path(folder, "stg_review")


def _announced_reviews(spark, folder, n_ranges: int = 8) -> str:
    source = scratch_path(spark, "review-ranges")
    replay.announce_id_ranges(_stg(spark, folder, "stg_review"), "id_review", source, n_ranges)
    return source


def streaming_review_counts(spark, folder):
    return streams.streaming_review_counts(spark, _review_files(folder), scratch_path(spark, "review-counts"), files_per_batch=None)


def weekly_review_windows(spark, folder):
    return streams.weekly_review_windows(spark, _announced_reviews(spark, folder),
                                         lambda: _stg(spark, folder, "stg_review"), scratch_path(spark, "weekly"))


def stream_first_review_per_customer(spark, folder):
    return streams.stream_first_review_per_customer(
        spark, _announced_reviews(spark, folder), lambda: _stg(spark, folder, "stg_review"),
        scratch_path(spark, "first-review"))


def streaming_top_products(spark, folder):
    return streams.streaming_top_products(spark, _review_files(folder), scratch_path(spark, "top-products"), files_per_batch=None)


def stream_dump_ingest(spark, folder):
    source = scratch_path(spark, "dump-deliveries")
    replay.announce_deliveries(tables.dump_lines(spark, folder), source)
    return streams.stream_dump_ingest(spark, source, lambda: tables.dump_lines(spark, folder),
                                      scratch_path(spark, "dump-ingest"))


def dump_top_reviewed_products(spark, folder, k: int = 5):
    """The k most-reviewed products, parsed straight from the dump (ties by ascending id)."""
    return rp.top_reviewed_records(_summary(spark, folder), k)

"""Record-level extraction from framed dump lines.

All extractors start from the flat framed lines of ``framing.frame_lines``.
Scalar attributes are "last line of its kind wins", computed with ``max_by``
in one aggregation per record; that aggregation combines on the map side, so a
record with very many review lines costs no more than a few partial rows.
Nested, one-row-per-record shapes (paths, reviews, errors as arrays) are built
only where a result asks for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions import dump_syntax as ds
from shelfmark.functions import sql_fragments as sf
from shelfmark.operators.framing import frame_lines, number_reviews

REVIEW_STRUCT = "struct<data_review: date, customer: string, rating: int, votes: int, helpful: int>"
ERROR_STRUCT = "struct<field: string, raw: string>"


def _last_of(kind: str, value):
    """Value on the last line of the given kind in the group (NULL if none)."""
    is_kind = F.col("kind") == kind
    return F.max_by(F.when(is_kind, value), F.when(is_kind, F.col("line_no")))


def record_summary(framed: DataFrame) -> DataFrame:
    """One row per record with its scalar fields and line counts.

    Columns: record_no, file_name, first_line_no, id_product, n_lines, asin,
    title, prod_group, salesrank_text, salesrank, similar, has_similar,
    declared_categories, path_lines, reviews_line, review_lines.
    """
    t = F.col("text")
    return (
        framed.groupBy("record_no")
        .agg(
            F.min("file_name").alias("file_name"),
            F.min("first_line_no").alias("first_line_no"),
            F.min("id_product").alias("id_product"),
            F.count("*").cast("int").alias("n_lines"),
            _last_of("asin", ds.empty_to_null(ds.colon_field(t))).alias("asin"),
            _last_of("title", ds.empty_to_null(ds.after_first_colon(t))).alias("title"),
            _last_of("group", ds.empty_to_null(ds.colon_field(t))).alias("prod_group"),
            _last_of("salesrank", ds.colon_field(t)).alias("salesrank_text"),
            _last_of("similar", ds.similar_tokens(t)).alias("similar"),
            _last_of("categories", ds.strip(F.get(ds.space_pieces(t), 1))).alias("categories_text"),
            F.count_if(F.col("kind") == "path").cast("int").alias("path_lines"),
            _last_of("reviews", t).alias("reviews_line"),
            F.count_if(F.col("kind") == "review").cast("int").alias("review_lines"),
        )
        .withColumn("salesrank", ds.to_int(ds.empty_to_null(F.col("salesrank_text"))))
        .withColumn("declared_categories", ds.to_int(F.col("categories_text")))
        .withColumn("has_similar", F.col("similar").isNotNull())
        .drop("categories_text")
    )


def read_records(framed: DataFrame) -> DataFrame:
    """One row per record: record_no, file_name, first_line_no, id_product, n_lines."""
    return (
        framed.groupBy("record_no")
        .agg(
            F.min("file_name").alias("file_name"),
            F.min("first_line_no").alias("first_line_no"),
            F.min("id_product").alias("id_product"),
            F.count("*").cast("int").alias("n_lines"),
        )
        .select("record_no", "file_name", "first_line_no", "id_product", "n_lines")
    )


def extract_attributes(summary: DataFrame) -> DataFrame:
    return summary.select("record_no", "id_product", "asin", "title", "prod_group", "salesrank")


def review_summary_columns(reviews_line):
    pieces = ds.space_pieces(reviews_line)
    return (
        ds.to_int(ds.strip(F.get(pieces, 2))).alias("total_review"),
        ds.to_int(ds.strip(F.get(pieces, 5))).alias("declared_downloaded"),
        ds.to_double(ds.strip(F.get(pieces, 9))).alias("avg_rating"),
    )


def extract_review_summary(summary: DataFrame) -> DataFrame:
    """Declared totals from each record's last reviews line (records without one are absent)."""
    return summary.where(F.col("reviews_line").isNotNull()).select(
        "record_no", "id_product", *review_summary_columns(F.col("reviews_line")))


def extract_similar(summary: DataFrame) -> DataFrame:
    return summary.where(F.col("has_similar")).select("record_no", "id_product", "similar")


def path_lines(framed: DataFrame) -> DataFrame:
    """Flat category path lines: record_no, id_product, line_no, tokens (raw, root first)."""
    return framed.where(F.col("kind") == "path").select(
        "record_no", "id_product", "line_no", ds.path_tokens(F.col("text")).alias("tokens"))


def extract_category_paths(framed: DataFrame, summary: DataFrame) -> DataFrame:
    """Declared category count and the record's paths in line order (empty list if none)."""
    paths = (
        path_lines(framed)
        .groupBy("record_no")
        .agg(F.array_sort(F.collect_list(F.struct("line_no", "tokens"))).alias("p"))
        .select("record_no", F.transform("p", lambda x: x["tokens"]).alias("category_paths"))
    )
    return (
        summary.select("record_no", "id_product", "declared_categories")
        .join(paths, "record_no", "left")
        .select("record_no", "id_product", "declared_categories",
                F.coalesce(F.col("category_paths"), F.array().cast("array<array<string>>")).alias("category_paths"))
    )


def review_lines(framed: DataFrame) -> DataFrame:
    """Flat review lines with their five typed fields and the raw pieces.

    Columns: file_name, blk, line_no, record_no, id_product, text, date_text,
    data_review, customer, rating_text, votes_text, helpful_text, rating,
    votes, helpful.
    """
    p = ds.nonempty_space_pieces(F.col("text"))
    return (
        framed.where(F.col("kind") == "review")
        .select("file_name", "blk", "line_no", "record_no", "id_product", "text",
                F.get(p, 0).alias("date_text"), F.get(p, 2).alias("customer"),
                F.get(p, 4).alias("rating_text"), F.get(p, 6).alias("votes_text"),
                F.get(p, 8).alias("helpful_text"))
        .withColumn("data_review", ds.to_date(F.col("date_text")))
        .withColumn("rating", ds.to_int(F.col("rating_text")))
        .withColumn("votes", ds.to_int(F.col("votes_text")))
        .withColumn("helpful", ds.to_int(F.col("helpful_text")))
    )


def numbered_reviews(framed: DataFrame) -> DataFrame:
    """Review lines with id_review (1..N in dump order) and review_pos (1..n in the record)."""
    return number_reviews(review_lines(framed))


def extract_reviews(framed: DataFrame) -> DataFrame:
    return numbered_reviews(framed).select(
        "record_no", "review_pos", "id_product", "data_review", "customer", "rating", "votes", "helpful")


def line_errors(framed: DataFrame) -> DataFrame:
    """One row per value that makes a record unloadable.

    Columns: record_no, id_product, line_no, seq (order within the line),
    field, raw. Fields: id, salesrank, total_review, avg_rating, rating,
    votes, helpful, data_review. ``raw`` is the offending piece, or the whole
    stripped line when the piece is missing.
    """
    t = F.col("text")
    kind = F.col("kind")

    def err(field: str, cond, raw):
        return F.when(cond, F.struct(F.lit(field).alias("field"), raw.alias("raw")))

    id_piece = ds.colon_field(t)
    rank_piece = ds.colon_field(t)
    rs = ds.space_pieces(t)
    total_piece, avg_piece = F.get(rs, 2), F.get(rs, 9)
    rp = ds.nonempty_space_pieces(t)

    def int_piece_err(field: str, piece):
        return err(field, piece.isNull() | ds.to_int(piece).isNull(), F.coalesce(piece, t))

    candidates = F.when(kind == "id", F.array(err("id", ds.to_int(id_piece).isNull(), id_piece))) \
        .when(kind == "salesrank",
              F.array(err("salesrank", (rank_piece != "") & ds.to_int(rank_piece).isNull(), rank_piece))) \
        .when(kind == "reviews", F.array(
            err("total_review", total_piece.isNull() | ds.to_int(ds.strip(total_piece)).isNull(),
                F.coalesce(total_piece, t)),
            err("avg_rating", avg_piece.isNull() | ds.to_double(ds.strip(avg_piece)).isNull(),
                F.coalesce(avg_piece, t)))) \
        .when(kind == "review", F.array(
            err("data_review", ds.to_date(F.get(rp, 0)).isNull(), F.coalesce(F.get(rp, 0), t)),
            int_piece_err("rating", F.get(rp, 4)),
            int_piece_err("votes", F.get(rp, 6)),
            int_piece_err("helpful", F.get(rp, 8))))
    return (
        framed.where(kind.isin("id", "salesrank", "reviews", "review"))
        .select("record_no", "id_product", "line_no", F.posexplode(candidates).alias("seq", "e"))
        .where(F.col("e").isNotNull())
        .select("record_no", "id_product", "line_no", "seq", F.col("e.field").alias("field"),
                F.col("e.raw").alias("raw"))
    )


def record_errors(framed: DataFrame) -> DataFrame:
    return line_errors(framed).select("record_no", "id_product", "field", "raw")


def parse_records(framed: DataFrame) -> DataFrame:
    """One nested row per record with every field, its reviews and its errors.

    This is the presentation shape of a parsed record. The loaders never use
    it: they read the flat framed lines, so no record's reviews are ever
    gathered into one row on their way into the tables.
    """
    summary = record_summary(framed)
    paths = extract_category_paths(framed, summary).select("record_no", "category_paths")
    reviews = (
        numbered_reviews(framed)
        .groupBy("record_no")
        .agg(F.array_sort(F.collect_list(F.struct(
            "review_pos", "data_review", "customer", "rating", "votes", "helpful"))).alias("rv"))
        .select("record_no", F.transform("rv", lambda r: F.struct(
            r["data_review"].alias("data_review"), r["customer"].alias("customer"),
            r["rating"].alias("rating"), r["votes"].alias("votes"),
            r["helpful"].alias("helpful"))).alias("reviews"))
    )
    errors = (
        line_errors(framed)
        .groupBy("record_no")
        .agg(F.array_sort(F.collect_list(F.struct("line_no", "seq", "field", "raw"))).alias("ev"))
        .select("record_no", F.transform("ev", lambda e: F.struct(
            e["field"].alias("field"), e["raw"].alias("raw"))).alias("errors"))
    )
    total, downloaded, avg = review_summary_columns(F.col("reviews_line"))
    return (
        summary.join(paths, "record_no", "left")
        .join(reviews, "record_no", "left")
        .join(errors, "record_no", "left")
        .select(
            "record_no", "id_product", "asin", "title", "prod_group", "salesrank",
            F.when(F.col("has_similar"), F.col("similar")).alias("similar"),
            "declared_categories", "category_paths", total, downloaded, avg,
            F.coalesce(F.col("reviews"), F.array().cast(f"array<{REVIEW_STRUCT}>")).alias("reviews"),
            F.coalesce(F.col("errors"), F.array().cast(f"array<{ERROR_STRUCT}>")).alias("errors"),
        )
    )


def first_n_records(summary: DataFrame, n: int = 1000) -> DataFrame:
    """The first n records of the dump (record_no is already a dense 1-based position)."""
    return summary.where(F.col("record_no") <= n).select("record_no", "id_product", "asin")


def declared_vs_loaded_counts(summary: DataFrame) -> DataFrame:
    """Records whose declared downloaded or category counts disagree with their lines."""
    _, downloaded, _ = review_summary_columns(F.col("reviews_line"))
    s = summary.where(F.col("reviews_line").isNotNull()).select(
        "record_no", "id_product", downloaded, F.col("review_lines"),
        "declared_categories", F.col("path_lines"))
    return s.where(
        ~F.col("declared_downloaded").eqNullSafe(F.col("review_lines"))
        | ~F.col("declared_categories").eqNullSafe(F.col("path_lines"))
    )


__all__ = [
    "frame_lines", "record_summary", "read_records", "extract_attributes", "extract_review_summary",
    "extract_similar", "extract_category_paths", "extract_reviews", "record_errors", "parse_records",
    "first_n_records", "declared_vs_loaded_counts", "path_lines", "review_lines", "numbered_reviews",
]


# ---------------------------------------------------------------- the same results in SQL
# Plain-SQL statements of the extractors above, used to check them.

READ_RECORDS_SQL = sf.DUMP_LINES_CTE + """
SELECT CAST(record_no AS BIGINT) AS record_no, MIN(file_name) AS file_name,
       CAST(MIN(first_line_no) AS BIGINT) AS first_line_no, MIN(id_product) AS id_product,
       CAST(COUNT(*) AS INTEGER) AS n_lines
FROM lines GROUP BY record_no"""

EXTRACT_ATTRIBUTES_SQL = sf.RECORD_ATTRIBUTES_CTE + """
SELECT CAST(record_no AS BIGINT) AS record_no, id_product, asin, title, prod_group, salesrank FROM records"""

EXTRACT_REVIEW_SUMMARY_SQL = sf.RECORD_ATTRIBUTES_CTE + """
SELECT CAST(record_no AS BIGINT) AS record_no, id_product, total_review, declared_downloaded, avg_rating
FROM records WHERE reviews_line IS NOT NULL"""

EXTRACT_REVIEWS_SQL = sf.REVIEW_LINES_CTE + """
SELECT CAST(record_no AS BIGINT) AS record_no,
       CAST(ROW_NUMBER() OVER (PARTITION BY record_no ORDER BY line_no) AS INTEGER) AS review_pos,
       id_product, data_review, customer, rating, votes, helpful
FROM review_rows"""

EXTRACT_SIMILAR_SQL = sf.SIMILAR_ELEMENTS_CTE + """
SELECT CAST(record_no AS BIGINT) AS record_no, id_product, l AS similar FROM similar_lists"""

FIRST_N_PRODUCTS_SQL = sf.RECORD_ATTRIBUTES_CTE + """
SELECT CAST(record_no AS BIGINT) AS record_no, id_product, asin FROM records WHERE record_no <= 1000"""

DECLARED_VS_LOADED_COUNTS_SQL = sf.RECORD_ATTRIBUTES_CTE + """
SELECT CAST(record_no AS BIGINT) AS record_no, id_product, declared_downloaded,
       CAST(review_lines AS INTEGER) AS review_lines, declared_categories, CAST(path_lines AS INTEGER) AS path_lines
FROM records
WHERE reviews_line IS NOT NULL
  AND (declared_downloaded IS DISTINCT FROM CAST(review_lines AS INTEGER)
       OR declared_categories IS DISTINCT FROM CAST(path_lines AS INTEGER))"""

"""Data-quality checks: keys, types and lengths, references, and review anomalies.

The catalogue's constraints (primary and unique keys, VARCHAR limits, typed
dates, foreign keys) are checked as DataFrame jobs. Each check returns the
offending values, so a load can fail with the rows that broke it listed.
Key and reference checks aggregate (map-side) before they shuffle, so a value
repeated by a third of all rows costs one partial row per task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.dump_syntax import to_date, trimmed_length
from shelfmark.functions.sql_fragments import VALID_DATE
from shelfmark.session import checkpoint_root, small_tasks

PRODUCT_COLUMNS = ["id_product", "asin", "title", "prod_group", "total_review", "salesrank", "avg_rating"]


@dataclass(frozen=True)
class KeyRule:
    table: str
    columns: tuple[str, ...]
    primary: bool = True

    @property
    def name(self) -> str:
        return f"{self.table}.{'+'.join(self.columns)}"


@dataclass(frozen=True)
class LengthRule:
    table: str
    column: str
    limit: int
    row_key: str


@dataclass(frozen=True)
class ReferenceRule:
    child: str
    column: str
    parent: str
    parent_column: str

    @property
    def name(self) -> str:
        return f"{self.child}.{self.column}"


# Keys of the staged relations: primary keys, and the unique ASIN (NULLs allowed).
STAGED_KEYS = [
    KeyRule("stg_product", ("id_product",)),
    KeyRule("stg_product", ("asin",), primary=False),
    KeyRule("stg_similar", ("id_product", "asin_similar")),
    KeyRule("stg_category", ("id_category",)),
    KeyRule("stg_product_category", ("id_product", "id_category_son")),
    KeyRule("stg_customer", ("id_customer",)),
    KeyRule("stg_review", ("id_review",)),
]

# Column length limits (characters, trailing spaces not counted).
STAGED_LENGTHS = [
    LengthRule("stg_product", "asin", 20, "id_product"),
    LengthRule("stg_product", "title", 500, "id_product"),
    LengthRule("stg_product", "prod_group", 300, "id_product"),
    LengthRule("stg_category", "category_name", 100, "id_category"),
    LengthRule("stg_customer", "id_customer", 14, "id_customer"),
    LengthRule("stg_review", "customer", 20, "id_review"),
]

# The seven references between the staged relations (child -> parent).
STAGED_REFERENCES = [
    ReferenceRule("stg_similar", "id_product", "stg_product", "id_product"),
    ReferenceRule("stg_similar", "asin_similar", "stg_product", "asin"),
    ReferenceRule("stg_category", "id_category_father", "stg_category", "id_category"),
    ReferenceRule("stg_product_category", "id_product", "stg_product", "id_product"),
    ReferenceRule("stg_product_category", "id_category_son", "stg_category", "id_category"),
    ReferenceRule("stg_review", "customer", "stg_customer", "id_customer"),
    ReferenceRule("stg_review", "id_product", "stg_product", "id_product"),
]


def _as_text(c: str):
    return F.col(c).cast("string")


def key_violations_of(df: DataFrame, rule: KeyRule) -> DataFrame:
    """Duplicate key values (and, for primary keys, rows with a NULL key column)."""
    cols = list(rule.columns)
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    value = F.concat_ws("|", *[_as_text(c) for c in cols])
    dups = (
        df.where(~any_null)
        .groupBy(*cols).agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
        .select(F.lit(rule.name).alias("key_name"), value.alias("key_value"),
                F.lit("duplicate").alias("problem"), "n_rows")
    )
    if not rule.primary:
        return dups
    nulls = (
        df.where(any_null).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 0)
        .select(F.lit(rule.name).alias("key_name"), F.lit(None).cast("string").alias("key_value"),
                F.lit("null").alias("problem"), "n_rows")
    )
    return dups.unionByName(nulls)


def length_violations_of(df: DataFrame, rule: LengthRule) -> DataFrame:
    return df.where(trimmed_length(F.col(rule.column)) > rule.limit).select(
        F.lit(f"{rule.table}.{rule.column}").alias("column_name"),
        _as_text(rule.row_key).alias("row_key"),
        F.col(rule.column).cast("string").alias("raw"),
    )


def date_violations_of(df: DataFrame, table: str, column: str, row_key: str) -> DataFrame:
    """Non-NULL date texts that are not real year-month-day dates."""
    return df.where(F.col(column).isNotNull() & to_date(F.col(column)).isNull()).select(
        F.lit(f"{table}.{column}").alias("column_name"), _as_text(row_key).alias("row_key"),
        F.col(column).cast("string").alias("raw"))


def orphans_of(child: DataFrame, parent: DataFrame, rule: ReferenceRule) -> DataFrame:
    """Distinct non-NULL child values with no equal parent value, with their row counts."""
    counts = (
        child.where(F.col(rule.column).isNotNull())
        .groupBy(F.col(rule.column).alias("v")).agg(F.count(F.lit(1)).alias("n_rows"))
    )
    keys = parent.select(F.col(rule.parent_column).alias("v")).where(F.col("v").isNotNull()).distinct()
    return counts.join(keys, "v", "left_anti").select(
        F.lit(rule.name).alias("fk_name"), F.col("v").cast("string").alias("orphan_value"), "n_rows")


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def key_violations(tables: dict[str, DataFrame], rules=STAGED_KEYS) -> DataFrame:
    """Key violations of all rules, found at once and stored, in tasks whose memory doesn't grow with the tables."""
    spark = tables[rules[0].table].sparkSession
    checkpoint_root(spark)
    with small_tasks(spark, max(tables[name].count() for name in {r.table for r in rules})):
        return _union_all([key_violations_of(tables[r.table], r) for r in rules]).checkpoint()


def type_violations(tables: dict[str, DataFrame]) -> DataFrame:
    frames = [length_violations_of(tables[r.table], r) for r in STAGED_LENGTHS]
    frames.append(date_violations_of(tables["stg_review"], "stg_review", "data_review", "id_review"))
    return _union_all(frames)


def foreign_key_orphans(tables: dict[str, DataFrame], rules=STAGED_REFERENCES) -> DataFrame:
    return _union_all([orphans_of(tables[r.child], tables[r.parent], r) for r in rules])


def review_date_split(review: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split staged reviews into (clean rows with a DATE column, quarantined rows)."""
    d = to_date(F.col("data_review"))
    typed = review.withColumn("_d", d)
    clean = typed.where(F.col("_d").isNotNull()).withColumn("data_review", F.col("_d")).drop("_d")
    reason = (F.when(F.col("data_review").isNull(), "null")
              .when(F.col("data_review") == "", "empty").otherwise("invalid"))
    quarantine = typed.where(F.col("_d").isNull()).select(
        "id_review", F.col("data_review").alias("raw"), reason.alias("reason"))
    return clean, quarantine


def write_review_date_split(review: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write the clean and quarantined reviews as Parquet; return the quarantine as written."""
    clean, quarantine = review_date_split(review)
    clean.write.mode("overwrite").parquet(clean_path)
    quarantine.write.mode("overwrite").parquet(quarantine_path)
    return review.sparkSession.read.parquet(quarantine_path)


def duplicate_reviews(review: DataFrame) -> DataFrame:
    """Groups of reviews equal in every column but id_review (NULLs compare equal), found at once and stored."""
    cols = ["id_product", "data_review", "customer", "rating", "votes", "helpful"]
    checkpoint_root(review.sparkSession)
    with small_tasks(review.sparkSession, review.count()):
        return (
            review.groupBy(*cols)
            .agg(F.count(F.lit(1)).alias("n_rows"), F.min("id_review").alias("first_id_review"))
            .where(F.col("n_rows") > 1)
            .checkpoint()
        )


def review_value_anomalies(review: DataFrame) -> DataFrame:
    problems = F.array(
        F.when(~F.col("rating").between(1, 5), F.lit("rating")),
        F.when(F.col("votes") < 0, F.lit("votes")),
        F.when(F.col("helpful") < 0, F.lit("helpful")),
        F.when(F.col("helpful") > F.col("votes"), F.lit("helpful_gt_votes")),
    )
    return (
        review.select("id_review", F.explode(F.array_compact(problems)).alias("problem"))
    )


def total_review_mismatch(product: DataFrame, review: DataFrame) -> DataFrame:
    counts = review.groupBy("id_product").agg(F.count(F.lit(1)).alias("review_rows"))
    pairs = product.where(F.col("total_review").isNotNull()).select("id_product", "total_review").distinct()
    return (
        pairs.join(counts, "id_product", "left")
        .select("id_product", "total_review", F.coalesce("review_rows", F.lit(0)).cast("long").alias("review_rows"))
        .withColumn("difference", (F.col("total_review") - F.col("review_rows")).cast("long"))
        .where(F.col("difference") != 0)
    )


def distinct_rows(df: DataFrame) -> DataFrame:
    return df.distinct()


def first_row_per_key(df: DataFrame, key: str = "id_product", columns=PRODUCT_COLUMNS) -> DataFrame:
    """One whole input row per key; the smallest row wins, so the choice is deterministic."""
    rest = [c for c in columns if c != key]
    return (
        df.groupBy(key).agg(F.min(F.struct(*rest)).alias("r"))
        .select(key, *[F.col(f"r.{c}").alias(c) for c in rest])
    )


# ---------------------------------------------------------------- the same results in SQL
# Plain-SQL statements of the checks above over the staged relations, used to check them.

def _key_sql(table: str, cols: tuple[str, ...], primary: bool) -> str:
    name = f"{table}.{'+'.join(cols)}"
    value = " || '|' || ".join(f"CAST({c} AS VARCHAR)" for c in cols)
    not_null = " AND ".join(f"{c} IS NOT NULL" for c in cols)
    any_null = " OR ".join(f"{c} IS NULL" for c in cols)
    dup = (f"SELECT '{name}' AS key_name, {value} AS key_value, 'duplicate' AS problem, COUNT(*) AS n_rows "
           f"FROM {table} WHERE {not_null} GROUP BY {', '.join(cols)} HAVING COUNT(*) > 1")
    if not primary:
        return dup
    nul = (f"SELECT '{name}', CAST(NULL AS VARCHAR), 'null', COUNT(*) FROM {table} WHERE {any_null} "
           f"HAVING COUNT(*) > 0")
    return dup + "\nUNION ALL\n" + nul


KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(_key_sql(r.table, r.columns, r.primary) for r in STAGED_KEYS)

TYPE_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{r.table}.{r.column}' AS column_name, CAST({r.row_key} AS VARCHAR) AS row_key, "
     f"CAST({r.column} AS VARCHAR) AS raw FROM {r.table} WHERE length(rtrim({r.column}, ' ')) > {r.limit}"
     for r in STAGED_LENGTHS]
    + [f"SELECT 'stg_review.data_review', CAST(id_review AS VARCHAR), data_review FROM stg_review "
       f"WHERE data_review IS NOT NULL AND {VALID_DATE} IS NULL"])

FOREIGN_KEY_ORPHANS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{r.child}.{r.column}' AS fk_name, CAST({r.column} AS VARCHAR) AS orphan_value, COUNT(*) AS n_rows "
    f"FROM {r.child} WHERE {r.column} IS NOT NULL AND {r.column} NOT IN "
    f"(SELECT {r.parent_column} FROM {r.parent} WHERE {r.parent_column} IS NOT NULL) GROUP BY {r.column}"
    for r in STAGED_REFERENCES)

REVIEW_DATE_QUARANTINE_SQL = f"""
SELECT id_review, data_review AS raw,
       CASE WHEN data_review IS NULL THEN 'null' WHEN data_review = '' THEN 'empty' ELSE 'invalid' END AS reason
FROM stg_review WHERE {VALID_DATE} IS NULL"""

DUPLICATE_REVIEWS_SQL = """
SELECT id_product, data_review, customer, rating, votes, helpful, COUNT(*) AS n_rows,
       MIN(id_review) AS first_id_review
FROM stg_review GROUP BY id_product, data_review, customer, rating, votes, helpful HAVING COUNT(*) > 1"""

REVIEW_VALUE_ANOMALIES_SQL = """
SELECT id_review, 'rating' AS problem FROM stg_review WHERE rating NOT BETWEEN 1 AND 5
UNION ALL SELECT id_review, 'votes' FROM stg_review WHERE votes < 0
UNION ALL SELECT id_review, 'helpful' FROM stg_review WHERE helpful < 0
UNION ALL SELECT id_review, 'helpful_gt_votes' FROM stg_review WHERE helpful > votes"""

TOTAL_REVIEW_MISMATCH_SQL = """
SELECT p.id_product, p.total_review, COALESCE(r.n, 0) AS review_rows,
       CAST(p.total_review - COALESCE(r.n, 0) AS BIGINT) AS difference
FROM (SELECT DISTINCT id_product, total_review FROM stg_product WHERE total_review IS NOT NULL) p
LEFT JOIN (SELECT id_product, COUNT(*) AS n FROM stg_review GROUP BY id_product) r USING (id_product)
WHERE p.total_review <> COALESCE(r.n, 0)"""

DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM stg_product"

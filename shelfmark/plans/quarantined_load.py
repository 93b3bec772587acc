"""A load of staged relations that keeps every sound row and sets the others aside.

Each row is loaded, or quarantined for the first reason that applies:

* ``type``: a text is too long for its column, or a date is none;
* ``key``: an earlier row (by its other columns) has the same primary key;
* ``asin``: a product with a smaller id has the same ASIN;
* ``reference``: it refers to a row that is not loaded.

Loaded rows go to the catalogue's tables, the others in full to tables named
``quarantined_<table>``, with their reason.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmark.functions.dump_syntax import to_date, trimmed_length
from shelfmark.operators.quality import STAGED_KEYS, STAGED_LENGTHS, STAGED_REFERENCES
from shelfmark.plans.checked_load import CatalogStore

#: Staged relations and the tables they are loaded into, parents first.
TARGETS = {"stg_product": "product", "stg_customer": "customer", "stg_category": "categories",
           "stg_product_category": "product_categories", "stg_similar": "product_similar", "stg_review": "review"}
PRIMARY_KEYS = {rule.table: list(rule.columns) for rule in STAGED_KEYS if rule.primary}


def _type_fault(table: str) -> Column:
    faults = [trimmed_length(F.col(rule.column)) > rule.limit for rule in STAGED_LENGTHS if rule.table == table]
    if table == "stg_review":
        faults.append(F.col("data_review").isNotNull() & to_date(F.col("data_review")).isNull())
    return reduce(lambda a, b: a | b, (F.coalesce(f, F.lit(False)) for f in faults), F.lit(False))


def _judged_alone(rows: DataFrame, table: str) -> DataFrame:
    """``rows`` with the column ``reason``, as far as a table's own rows decide it."""
    key = PRIMARY_KEYS[table]
    rest = [F.asc_nulls_last(c) for c in rows.columns if c not in key]
    first = Window.partitionBy(*key).orderBy("type_fault", *rest)
    rows = rows.withColumn("type_fault", _type_fault(table)).withColumn("place", F.row_number().over(first))
    reason = F.when(F.col("type_fault"), "type").when(F.col("place") > 1, "key")
    return rows.withColumn("reason", reason).drop("type_fault", "place")


def _repeated_asin(product: DataFrame) -> DataFrame:
    first = (product.where("reason IS NULL AND asin IS NOT NULL").groupBy(F.col("asin").alias("first_asin"))
             .agg(F.min("id_product").alias("first_id")))
    taken = F.col("reason").isNull() & (F.col("first_id") < F.col("id_product"))
    return (product.join(first, F.col("asin") == F.col("first_asin"), "left")
            .withColumn("reason", F.when(taken, "asin").otherwise(F.col("reason"))).drop("first_asin", "first_id"))


def _without_parent(rows: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """``rows`` with the reason ``reference`` where ``column`` names no row of ``parent``."""
    keys = parent.select(F.col(parent_column).alias("parent_key")).where("parent_key IS NOT NULL").distinct()
    lost = F.col("reason").isNull() & F.col(column).isNotNull() & F.col("parent_key").isNull()
    return (rows.join(keys, F.col(column) == F.col("parent_key"), "left")
            .withColumn("reason", F.when(lost, "reference").otherwise(F.col("reason"))).drop("parent_key"))


def _without_ancestor(store: CatalogStore, category: DataFrame) -> DataFrame:
    """Categories with the reason ``reference`` where the chain of fathers leads to one that is not loaded.

    Every round doubles how far a category looks up, so a tree of depth d takes log2(d) rounds. Fathers that form a
    cycle never lead outside and pass.
    """
    chain = store.write("fathers/0", category.where("reason IS NULL").select(
        "id_category", F.col("id_category_father").alias("up"), F.lit(False).alias("lost")))
    for step in range(1, chain.count().bit_length() + 2):
        if chain.where("up IS NOT NULL").isEmpty():
            break
        above = chain.select(F.col("id_category").alias("up"), F.col("up").alias("next"), F.col("lost").alias("above_lost"))
        lost = F.col("lost") | (F.col("up").isNotNull() & F.coalesce("above_lost", F.lit(True)))
        chain = store.write(f"fathers/{step}", chain.join(above, "up", "left")
                            .select("id_category", F.when(~lost, F.col("next")).alias("up"), lost.alias("lost")))
    lost_ids = chain.where("lost").select(F.col("id_category").alias("lost_id"))
    fallen = F.col("reason").isNull() & F.col("lost_id").isNotNull()
    return (category.join(lost_ids, F.col("id_category") == F.col("lost_id"), "left")
            .withColumn("reason", F.when(fallen, "reference").otherwise(F.col("reason"))).drop("lost_id"))


def quarantined_load(spark: SparkSession, staged: dict[str, DataFrame], location: str, database: str) -> DataFrame:
    """Load the sound rows of the staged relations; returns table_name, row_key and reason of the others.

    Exact repeats of a row are merged first, except among reviews. Loaded and quarantined rows of a table add up to
    these merged rows.
    """
    store = CatalogStore(spark, database, location)
    loaded, tables, reports = {}, {}, []
    for name, target in TARGETS.items():
        rows = staged[name] if name == "stg_review" else staged[name].distinct()
        judged = _judged_alone(rows, name)
        if name == "stg_product":
            judged = _repeated_asin(judged)
        for rule in (r for r in STAGED_REFERENCES if r.child == name):
            if rule.parent == name:
                judged = _without_ancestor(store, store.write(f"judged-alone/{target}", judged))
            else:
                judged = _without_parent(judged, rule.column, loaded[rule.parent], rule.parent_column)
        judged = store.write(f"judged/{target}", judged)
        sound = judged.where("reason IS NULL").drop("reason")
        if name == "stg_review":
            sound = sound.withColumn("data_review", to_date(F.col("data_review")))
        loaded[name] = store.write(target, sound)
        aside = store.write(f"quarantined_{target}", judged.where("reason IS NOT NULL"))
        tables |= {target: (target, loaded[name]), f"quarantined_{target}": (f"quarantined_{target}", aside)}
        row_key = F.concat_ws("|", *(F.col(c).cast("string") for c in PRIMARY_KEYS[name]))
        reports.append(aside.select(F.lit(name).alias("table_name"), row_key.alias("row_key"), "reason"))
    store.publish(tables, {})
    return reduce(DataFrame.unionByName, reports)

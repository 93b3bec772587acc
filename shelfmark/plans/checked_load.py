"""All-or-nothing table loads: write each table aside, check what was written, then publish.

A load is a list of ``TableLoad`` steps in dependency order. Each step's rows
are written to a folder of this load alone and read back; the checks run over
those stored rows, and references are checked against the parents as loaded (a
rejected parent counts as empty), so a rejected table rejects its dependants.
Only when every table is complete does the catalogue switch to the new folders.
The switch is one step for all tables: a single row, the view ``current_loads``,
names the load that each of them shows. A load that stops midway leaves the old
catalogue readable, and a rerun starts afresh.

The rows that made a load abort or a table fail are kept, with their reasons,
in the table ``load_problems`` beside the catalogue's tables.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STATUS_SCHEMA = "table_name string, status string, rows_written long"
PROBLEM_SCHEMA = "table_name string, reason string, found string"
PROBLEMS = "load_problems"


@dataclass
class TableLoad:
    """One table of a load: its rows and the checks that must find nothing.

    ``problems`` receives the tables loaded so far (name -> DataFrame; a
    rejected table is empty) and this table's stored rows, and returns the
    offending rows for each reason.
    """
    name: str
    rows: Callable[[], DataFrame]
    problems: Callable[[dict[str, DataFrame], DataFrame], dict[str, DataFrame]] = field(
        default=lambda loaded, rows: {})


class CatalogStore:
    """Parquet tables of one catalogue database; every load has a folder of its own at a shared location.

    For each table ``t``, the table ``t_loads`` has a partition for each load, and ``t`` is a view of the partition
    that ``current_loads`` names. Spark puts that name into the query as a constant, so only this folder is read.
    """

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark = spark
        self.database = database
        self.location = location.rstrip("/")
        self.load = uuid.uuid4().hex[:12]
        self.load_folder = f"{self.location}/load-{self.load}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Store rows in this load's folder and read them back; no table points to them yet."""
        df.write.parquet(f"{self.load_folder}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.load_folder}/{name}")

    def publish(self, tables: dict[str, tuple[str, DataFrame]], views: dict[str, str]) -> None:
        """Show these stored rows (name -> folder name and rows) in their tables, all at once; others stay as they are."""
        db = f"`{self.database}`"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{self.location}'")
        shown = self._current_loads()
        if not tables.keys() <= shown.keys():  # new tables start without a load
            shown = dict.fromkeys(tables, "") | shown
            self._switch(shown)
        for name, (folder, rows) in tables.items():
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {db}.`{name}_loads` ({columns}, in_load STRING) USING parquet "
                           f"PARTITIONED BY (in_load) LOCATION '{self.location}/loads/{name}'")
            self.spark.sql(f"ALTER TABLE {db}.`{name}_loads` ADD PARTITION (in_load = '{self.load}') "
                           f"LOCATION '{self.load_folder}/{folder}'")
            self.spark.sql(f"CREATE VIEW IF NOT EXISTS {db}.`{name}` AS SELECT {', '.join(f'`{c}`' for c in rows.columns)} "
                           f"FROM {db}.`{name}_loads` WHERE in_load = (SELECT `{name}` FROM {db}.current_loads)")
        for name, select in views.items():
            self.spark.sql(f"CREATE OR REPLACE VIEW {db}.`{name}` AS " + select.format(db=db))
        self._switch(shown | dict.fromkeys(tables, self.load))

    def _current_loads(self) -> dict[str, str]:
        """The load that each table shows; none before the first load."""
        if not self.spark.catalog.tableExists(f"{self.database}.current_loads"):
            return {}
        return self.spark.table(f"`{self.database}`.current_loads").first().asDict()

    def _switch(self, loads: dict[str, str]) -> None:
        row = ", ".join(f"'{load}' AS `{name}`" for name, load in loads.items())
        self.spark.sql(f"CREATE OR REPLACE VIEW `{self.database}`.current_loads AS SELECT {row}")


def _problem_rows(spark: SparkSession, table: str, problems: dict[str, DataFrame]) -> DataFrame:
    """All offending rows of a table in one query: table_name, reason and the row as JSON."""
    out = spark.createDataFrame([], PROBLEM_SCHEMA)
    for reason, rows in problems.items():
        out = out.unionByName(rows.select(F.lit(table).alias("table_name"), F.lit(reason).alias("reason"),
                                          F.to_json(F.struct("*")).alias("found")))
    return out


def run_checked_load(spark: SparkSession, store: CatalogStore, steps: list[TableLoad],
                     abort_check: DataFrame | None = None,
                     views: dict[str, str] | None = None) -> DataFrame:
    """Write, check and publish the tables; return one status row per table.

    ``abort_check``: a query that, if it finds any row, aborts the whole load,
    so existing tables stay unchanged; the rows go to ``load_problems``.
    ``views``: name -> SELECT text (over ``{db}``-qualified tables) created
    after the tables are published.
    """
    if abort_check is not None:
        found = store.write("aborting", _problem_rows(spark, "dump", {"no typed value": abort_check}))
        if not found.isEmpty():
            store.publish({PROBLEMS: ("aborting", found)}, {})
            return spark.createDataFrame([(s.name, "aborted", 0) for s in steps], STATUS_SCHEMA)

    loaded: dict[str, DataFrame] = {}
    folders, status = {}, []
    all_found = spark.createDataFrame([], PROBLEM_SCHEMA)
    for step in steps:
        rows, folder = store.write(step.name, step.rows()), step.name
        found = store.write(f"problems-{step.name}", _problem_rows(spark, step.name, step.problems(loaded, rows)))
        if found.isEmpty():
            status.append((step.name, "loaded", rows.count()))
        else:
            all_found = all_found.unionByName(found)
            folder = f"{step.name}-rejected"
            rows = store.write(folder, spark.createDataFrame([], rows.schema))
            status.append((step.name, "rejected", 0))
        loaded[step.name], folders[step.name] = rows, (folder, rows)
    folders[PROBLEMS] = (PROBLEMS, store.write(PROBLEMS, all_found))
    store.publish(folders, views or {})
    return spark.createDataFrame(status, STATUS_SCHEMA)


def orphan_rows(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child values of a non-NULL reference that no parent row has."""
    keys = parent.select(F.col(parent_column).alias(column)).where(F.col(column).isNotNull()).distinct()
    return child.select(column).where(F.col(column).isNotNull()).distinct().join(keys, column, "left_anti")

"""Session helpers: a sensible local session and the shared scratch location.

Jobs that write intermediate tables (the parsed dump, streaming state, staging
CSV) put them under the cluster's shared checkpoint folder, read from the
session's ``spark.checkpoint.dir`` setting. Where that is unset, a local session
uses the folder ``checkpoints`` under its warehouse location; on a cluster, whose
machines may not share that folder, it is an error.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def local_session(app_name: str = "shelfmark", cores: int = 8, shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local session configured like the cluster profile (AQE on, UI off, UTC)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "64k")  # text work needs all cores early
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "16g")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    Reads ``spark.checkpoint.dir`` (or the directory set on the context) and
    registers it on the context so ``DataFrame.checkpoint()`` uses it too.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
        if not root:
            if not sc.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
            root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/checkpoints"
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder name under the shared checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/shelfmark-{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def small_tasks(spark: SparkSession, rows: int, rows_per_task: int = 1_000_000) -> Iterator[None]:
    """Plans made and run inside deal out so many rows to tasks of about ``rows_per_task``.

    A task that groups rows by a nearly unique key holds them all, so its memory would otherwise grow with the table.
    """
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), rows // rows_per_task + 1)
    wanted = {"spark.sql.shuffle.partitions": str(tasks), "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(tasks),
              "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m", "spark.sql.files.maxPartitionBytes": "32m"}
    before = {name: spark.conf.get(name, None) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)

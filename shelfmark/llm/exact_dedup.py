"""Exact duplicates by a tree-merge of sorted digest runs.

Every partition sorts its text digests into a run in which a digest stands once,
with its smallest document id. Partitions then swap parts of their runs in
rounds: in each round a partition trades with ``FAN - 1`` others, gives away the
digests that they are responsible for and merges what it gets. After
log_FAN(partitions) rounds equal digests have met, and every partition holds an
even share of all digests. A text that a third of all documents share is one row
per partition before anything is sent, so no task sees more of it than that.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.common import SPACE, numbered, read_table, written

#: Runs that meet in one merge.
FAN = 4
#: Digests that a partition should hold at the end.
RUN_ROWS = 200_000


def _sorted(runs: DataFrame) -> DataFrame:
    return runs.sortWithinPartitions("digest", "n_bytes", F.col("first_id").asc_nulls_last(), "first_row")


def text_digests(docs: DataFrame, row: str | None = None) -> DataFrame:
    """(row, doc_id, digest, n_bytes): SHA-256 of each text after every run of white space became one space."""
    # A lone space already is what it would become.
    plain = F.regexp_replace(F.coalesce("text", F.lit("")), f"[{SPACE}]{{2,}}|[\\x09-\\x0D]", " ")
    number = F.col(row) if row else F.monotonically_increasing_id()
    return (docs.select(number.alias("row"), "doc_id", plain.alias("plain"))
            .select("row", "doc_id", F.unhex(F.sha2("plain", 256)).alias("digest"),
                    F.octet_length("plain").cast("long").alias("n_bytes")))


def _merge_equal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each digest of a sorted run: its first row, with the copies added up.

    Two rows are merged only if all 32 bytes of the digest and the text lengths agree.
    """
    held = None
    for batch in batches:
        if held is not None:
            batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0] if batch.num_rows else held
        if not batch.num_rows:
            continue
        digest = batch.column("digest")
        key = np.frombuffer(digest.buffers()[2], np.uint64)[digest.offset * 4:][: len(digest) * 4].reshape(-1, 4)
        size = batch.column("n_bytes").to_numpy()
        new = np.r_[True, (key[1:] != key[:-1]).any(axis=1) | (size[1:] != size[:-1])]
        starts = np.flatnonzero(new)
        copies = pa.array(np.add.reduceat(batch.column("copies").to_numpy(), starts))
        merged = batch.take(pa.array(starts))
        merged = pa.RecordBatch.from_arrays([copies if name == "copies" else merged.column(name) for name in batch.schema.names],
                                            schema=batch.schema)
        yield merged.slice(0, merged.num_rows - 1)
        held = merged.slice(merged.num_rows - 1)
    if held is not None:
        yield held


def merged_runs(digests: DataFrame, partitions: int) -> DataFrame:
    """(digest, n_bytes, first_id, first_row, copies): one row for each text. ``partitions``: a power of ``FAN``."""
    columns = "digest binary, n_bytes long, first_id long, first_row long, copies long, place int"
    share = F.pmod(F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("long"), F.lit(partitions)).cast("int")
    runs = digests.select("digest", "n_bytes", F.col("doc_id").cast("long").alias("first_id"),
                          F.col("row").alias("first_row"), F.lit(1).cast("long").alias("copies"),
                          F.pmod(F.spark_partition_id(), F.lit(partitions)).alias("place"))
    runs = _sorted(runs).mapInArrow(_merge_equal, columns)
    step = 1
    while step < partitions:
        # The partition's number in base FAN takes over one digit of the digest's share in each round.
        there = F.col("place") + (F.floor(share / step) % FAN - F.floor(F.col("place") / step) % FAN) * step
        swapped = runs.withColumn("place", there.cast("int")).repartitionById(partitions, F.col("place"))
        runs = _sorted(swapped).mapInArrow(_merge_equal, columns)
        step *= FAN
    return runs.drop("place")


def exact_duplicates(docs: DataFrame, row: str | None = None) -> DataFrame:
    """For each row of ``docs`` the document that stands for its text.

    Returns row, doc_id, keep_id, group_size, kept, text_sha256. Null and empty texts are equal. Of rows
    with equal texts the one with the smallest doc_id is kept (a null id only if there is no other); of rows
    that also share the id, one. An empty table gives an empty result. Columns beyond doc_id and text are not used.
    """
    digests = written(text_digests(docs, row), "digests")
    rounds = max(1, math.ceil(math.log(max(1, digests.count() / RUN_ROWS), FAN)))
    groups = written(merged_runs(digests, FAN ** (rounds + 1)).where("copies > 1"), "digest-groups")
    groups = groups.withColumnsRenamed({"digest": "g_digest", "n_bytes": "g_bytes"})
    single = F.col("copies").isNull()
    return (digests.join(groups, (F.col("digest") == F.col("g_digest")) & (F.col("n_bytes") == F.col("g_bytes")), "left")
            .select("row", "doc_id", F.when(single, F.col("doc_id")).otherwise(F.col("first_id")).alias("keep_id"),
                    F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
                    (single | (F.col("row") == F.col("first_row"))).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each text, all columns as they were."""
    rows, row = numbered(docs, "documents")
    kept = exact_duplicates(rows, row).where("kept").select(F.col("row").alias(row))
    return rows.join(kept, row, "left_semi").select(*(rows[f"`{c}`"] for c in docs.columns))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The exact copies among all documents of a data folder, one row per document."""
    return exact_duplicates(read_table(spark, folder, "documents")).drop("row")

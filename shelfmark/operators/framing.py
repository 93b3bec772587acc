"""Frame dump lines into records and number review lines, without one big window.

A dump is a table of lines ordered by (file_name, line_no). A record runs from
an ``Id:`` line to the line before the next one in the same file; lines before
a file's first ``Id:`` line are preamble. Record numbers, the owning ``Id:``
line of every line, review ids and review positions are all prefix
computations over that order.

A plain ``Window.orderBy`` would move the whole dump into one task, and a
window per record would put a hot record (one product re-delivered with a
large share of all reviews) into one task. Instead each file is cut into
blocks of ``block_lines`` consecutive line numbers:

1. one aggregate pass summarises every block (Id count, last Id line);
2. small windows over one file's block summaries give each block its
   carried-in state (Ids before it in the file, the last Id line), and a
   window over one row per file adds the Ids of earlier files;
3. a window partitioned by block finishes the prefix inside each block, so no
   task ever holds more than ``block_lines`` lines.

Only the window over files has no partitions, and it holds one row per file;
every other window holds the blocks of one file or the lines of one block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.functions import dump_syntax as ds
from shelfmark.session import checkpoint_root

# Block sizing: at most TARGET_BLOCKS blocks per file (a file's running sums
# hold one row per block) and at least MIN_BLOCK_LINES lines per block.
TARGET_BLOCKS = 1 << 20
MIN_BLOCK_LINES = 1 << 12
DEFAULT_BLOCK_LINES = None

FRAMED_COLUMNS = [
    "file_name", "file_time", "line_no", "blk", "record_no", "first_line_no",
    "id_product", "kind", "text",
]


def block_size_for(dump_lines: DataFrame) -> int:
    """Lines per block for this input: the max line number spread over TARGET_BLOCKS blocks."""
    top = dump_lines.agg(F.max("line_no")).first()[0] or 0
    return max(MIN_BLOCK_LINES, -(-int(top) // TARGET_BLOCKS))


def _before_block(blocks: DataFrame, count: str, name: str) -> DataFrame:
    """Add to each block the total of ``count`` over all earlier blocks in dump order."""
    in_file = Window.partitionBy("file_name").orderBy("blk").rowsBetween(Window.unboundedPreceding, -1)
    files = Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    earlier_files = (blocks.groupBy("file_name").agg(F.sum(count).alias("n_file"))
                     .select("file_name", F.coalesce(F.sum("n_file").over(files), F.lit(0)).alias("n_earlier")))
    return (blocks.withColumn("n_in_file", F.coalesce(F.sum(count).over(in_file), F.lit(0)))
            .join(earlier_files, "file_name")
            .withColumn(name, F.col("n_earlier") + F.col("n_in_file"))
            .drop("n_earlier", "n_in_file"))


def classify_lines(dump_lines: DataFrame, block_lines: int) -> DataFrame:
    """Bring each block's lines together, then strip each line and claim it by the grammar.

    The windows over blocks need this exchange anyway; made first, it carries
    the bare lines and spreads the text work even if the dump is one file part.
    """
    is_id = F.col("kind") == "id"
    return (
        dump_lines.select("file_name", "file_time", "line_no", "line",
                          F.expr(f"line_no div {int(block_lines)}").alias("blk"))
        .repartition("file_name", "blk")
        .withColumn("text", ds.strip(F.col("line")))
        .withColumn("kind", ds.line_kind(F.col("text")))
        .withColumn("id_line", F.when(is_id, F.col("line_no")))
        .withColumn("id_val", F.when(is_id, ds.to_int(ds.colon_field(F.col("text")))))
        .drop("line")
    )


def block_heads(dump_lines: DataFrame, block_lines: int) -> DataFrame:
    """One row per block: file_name, blk, how many Id lines it holds (n_ids) and its last Id line.

    Only Id lines matter here, found with an anchored pattern that stops at the first non-space character instead of
    stripping every line.
    """
    is_id = F.col("line").rlike(f"^{ds.WHITESPACE_CLASS}*Id:")
    id_text = F.when(is_id, ds.strip(F.col("line")))
    return (
        dump_lines.select(
            "file_name",
            F.expr(f"line_no div {int(block_lines)}").alias("blk"),
            F.when(is_id, F.col("line_no")).alias("id_line"),
            ds.to_int(ds.colon_field(id_text)).alias("id_val"))
        .groupBy("file_name", "blk")
    ).agg(
        F.count("id_line").alias("n_ids"),
        F.max("id_line").alias("last_id_line"),
        F.max_by("id_val", "id_line").alias("last_id_val"),
    )


def first_lines(dump_lines: DataFrame, n: int, block_lines: int | None = DEFAULT_BLOCK_LINES) -> DataFrame:
    """The lines of whole blocks, from the start of the dump on, that hold its first ``n`` records completely.

    The records of each block are counted first, so the lines behind are left out before any line is moved.
    """
    block_lines = block_lines or block_size_for(dump_lines)
    blocks = _before_block(block_heads(dump_lines, block_lines), "n_ids", "ids_before")
    # Record n ends where record n + 1 begins.
    last = blocks.where(F.col("ids_before") + F.col("n_ids") > n).agg(F.min(F.struct("file_name", "blk")).alias("last")).first()["last"]
    if last is None:
        return dump_lines
    in_last_file = (F.col("file_name") == last["file_name"]) & (F.col("line_no") < (last["blk"] + 1) * block_lines)
    return dump_lines.where((F.col("file_name") < last["file_name"]) | in_last_file)


def frame_lines(dump_lines: DataFrame, block_lines: int | None = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Assign every non-preamble line its record.

    Output columns: file_name, file_time, line_no, blk, record_no (1-based
    position of the record in dump order), first_line_no (its Id line),
    id_product (integer value of the Id, NULL if not an integer), kind and
    text (the stripped line). Preamble lines are dropped. ``block_lines``
    defaults to a size derived from the input (``block_size_for``).
    """
    checkpoint_root(dump_lines.sparkSession)
    block_lines = block_lines or block_size_for(dump_lines)
    lines = classify_lines(dump_lines, block_lines)

    # 1. One row per block: how many Id lines it holds and its last Id line.
    blocks = block_heads(dump_lines, block_lines).checkpoint()  # small, and read by several windows
    # 2. Carried-in state per block, from earlier blocks of its file and from earlier files.
    before_in_file = Window.partitionBy("file_name").orderBy("blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = _before_block(blocks, "n_ids", "ids_before").select(
        "file_name", "blk", "ids_before",
        F.max("last_id_line").over(before_in_file).alias("carry_line"),
        F.max_by("last_id_val", "last_id_line").over(before_in_file).alias("carry_val"),
    )
    # 3. Finish the prefix inside each block.
    in_block = Window.partitionBy("file_name", "blk").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    framed = (
        lines.join(carried, ["file_name", "blk"])
        .withColumn("ids_in", F.count("id_line").over(in_block))
        .withColumn("own_line", F.max("id_line").over(in_block))
        .withColumn("own_val", F.max_by("id_val", "id_line").over(in_block))
        .where(F.col("own_line").isNotNull() | F.col("carry_line").isNotNull())
        .select(
            "file_name", "file_time", "line_no", "blk",
            (F.col("ids_before") + F.col("ids_in")).cast("long").alias("record_no"),
            F.coalesce("own_line", "carry_line").alias("first_line_no"),
            F.when(F.col("own_line").isNotNull(), F.col("own_val")).otherwise(F.col("carry_val")).alias("id_product"),
            "kind", "text",
        )
    )
    return framed


def number_reviews(review_lines: DataFrame) -> DataFrame:
    """Number review lines 1..N in dump order and 1..n within their record.

    Input: framed lines of kind 'review' (needs file_name, blk, line_no,
    record_no). Adds ``id_review`` (global, dense) and ``review_pos``.
    Counts are gathered per (block, record) piece; a record spanning many
    blocks (the hot product) is handled block by block.
    """
    pieces = review_lines.groupBy("file_name", "blk", "record_no").agg(F.count("*").alias("n"))
    block_totals = pieces.groupBy("file_name", "blk").agg(F.sum("n").alias("n_blk"))
    block_offsets = _before_block(block_totals, "n_blk", "blk_before").select("file_name", "blk", "blk_before")
    in_block = Window.partitionBy("file_name", "blk").orderBy("record_no").rowsBetween(Window.unboundedPreceding, -1)
    same_record = Window.partitionBy("record_no").orderBy("file_name", "blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        pieces.join(block_offsets, ["file_name", "blk"])
        .select(
            "file_name", "blk", "record_no",
            (F.col("blk_before") + F.coalesce(F.sum("n").over(in_block), F.lit(0))).alias("piece_before"),
            F.coalesce(F.sum("n").over(same_record), F.lit(0)).alias("record_before"),
        )
    )
    rn = Window.partitionBy("file_name", "blk", "record_no").orderBy("line_no")
    return (
        review_lines.join(offsets, ["file_name", "blk", "record_no"])
        .withColumn("rn", F.row_number().over(rn))
        .withColumn("id_review", (F.col("piece_before") + F.col("rn")).cast("long"))
        .withColumn("review_pos", (F.col("record_before") + F.col("rn")).cast("int"))
        .drop("piece_before", "record_before", "rn")
    )

"""Texts rearranged so that a model learns to fill in their middle.

A text is cut at two places into prefix, middle and suffix, and the middle moves
to the end, with marks between the parts. All texts of a batch are moved at once:
the change of displacement is noted where a part begins, a running sum gives the
displacement of every byte, and one scatter writes the output. The way back finds
the marks in an output and gathers its bytes by the same kind of displacement.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.common import read_table

#: Marks before the prefix, the suffix and the middle; three bytes each.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARK = 3
#: Bytes of text that are moved at once, unless one text is longer.
BLOCK = 1 << 21


def raw_texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column without nulls, and where each text begins in them, with their end as last."""
    _, places, data = column.buffers()
    at = np.frombuffer(places, np.int32)[column.offset: column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw[at[0]: at[-1]], at - at[0]


def text_column(raw: np.ndarray, at: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(len(at) - 1, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(raw))


def blocks(batches: Iterator[pa.RecordBatch], name: str) -> Iterator[pa.RecordBatch]:
    """The rows in slices of about BLOCK bytes of the text column ``name``."""
    for batch in batches:
        if batch.num_rows:
            _, at = raw_texts(batch.column(name))
            cuts = np.unique(np.searchsorted(at, np.arange(0, at[-1], BLOCK), "right") - 1)
            for first, end in zip(cuts, [*cuts[1:], batch.num_rows]):
                yield batch.slice(first, end - first)
            if not len(cuts):
                yield batch


def displacements(starts: np.ndarray, moves: np.ndarray, size: int) -> np.ndarray:
    """How far each of ``size`` bytes moves, if those from each start on (in order) move as far as stated beside it."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, np.diff(moves, prepend=0))
    return np.cumsum(change)[:size]


def token_ends(raw: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Where the tokens end: behind each word, and behind white space that ends a text."""
    space = (raw == 32) | ((raw >= 9) & (raw <= 13))
    last = np.zeros(len(raw), bool)
    last[:-1] = ~space[:-1] & space[1:]
    last[at[1:][at[1:] > at[:-1]] - 1] = True
    return np.flatnonzero(last) + 1


def _rearrange(batch: pa.RecordBatch) -> pa.RecordBatch:
    raw, at = raw_texts(batch.column("text"))
    plain, suffix_first = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("plain", "suffix_first"))
    ends = token_ends(raw, at)
    ahead = np.searchsorted(ends, at, "right")  # tokens of the texts before
    n = np.diff(ahead)
    draws = np.stack([batch.column(c).to_numpy() % (n + 1) for c in ("draw_1", "draw_2")])
    begin, end, places = at[:-1], at[1:], np.r_[0, ends]
    cuts = [np.where(k > 0, places[ahead[:-1] + k], begin) for k in (draws.min(axis=0), draws.max(axis=0))]
    prefix, middle, suffix = cuts[0] - begin, cuts[1] - cuts[0], end - cuts[1]

    out_at = np.r_[0, np.cumsum(end - begin + np.where(plain, 0, 3 * MARK))]
    first = out_at[:-1]
    # New places of the parts, in the order of the text, and of the marks before them.
    to = [np.where(plain, first, first + MARK + np.where(suffix_first, suffix + MARK, 0)),
          np.where(plain, first + prefix, first + prefix + suffix + 3 * MARK),
          np.where(plain, first + prefix + middle, first + MARK + np.where(suffix_first, 0, prefix + MARK))]
    starts = np.stack([begin, *cuts], axis=1).ravel()
    moved = displacements(starts, np.stack(to, axis=1).ravel() - starts, len(raw))
    out = np.empty(out_at[-1], np.uint8)
    out[np.arange(len(raw)) + moved] = raw
    for place, mark in zip(to, (PREFIX, MIDDLE, SUFFIX)):
        out[(place[~plain] - MARK)[:, None] + np.arange(MARK)] = np.frombuffer(mark.encode(), np.uint8)

    letters = np.r_[0, np.cumsum((raw & 0xC0) != 0x80)]  # bytes that begin a character, up to each place
    form = np.where(plain, "plain", np.where(suffix_first, "spm", "psm"))
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id"), pa.array(n), pa.array(form, pa.string()),
         pa.array(letters[cuts[0]] - letters[begin], mask=plain), pa.array(letters[cuts[1]] - letters[cuts[0]], mask=plain),
         text_column(out, out_at)], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def _restore(batch: pa.RecordBatch) -> pa.Array:
    raw, at = raw_texts(batch.column("output"))
    form = batch.column("form").to_numpy(zero_copy_only=False)
    moved = np.flatnonzero(form != "plain")
    kinds = np.zeros(256, bool)
    kinds[[ord(m[1]) for m in (PREFIX, SUFFIX, MIDDLE)]] = True
    marks = np.flatnonzero((raw[:-2] == ord("<")) & kinds[raw[1:-1]] & (raw[2:] == ord(">")))
    of = np.searchsorted(at, marks, "right") - 1
    # The parts of a moved text hold no mark, so three are left for each; one over two texts is none.
    marks = marks[(form[of] != "plain") & (marks + MARK <= at[of + 1])].reshape(-1, 3)
    suffix_first = form[moved] == "spm"
    one, two, three, end = marks[:, 0] + MARK, marks[:, 1] + MARK, marks[:, 2] + MARK, at[moved + 1]
    sizes = np.stack([two - MARK - one, three - MARK - two, end - three], axis=1)
    begins = np.stack([one, two, three], axis=1)
    order = np.where(suffix_first[:, None], [1, 2, 0], [0, 2, 1])  # prefix, middle, suffix among the parts of the output
    begins, sizes = (np.take_along_axis(x, order, axis=1) for x in (begins, sizes))

    text_at = np.r_[0, np.cumsum(np.diff(at) - np.where(form != "plain", 3 * MARK, 0))]
    starts, sources = (np.repeat(x[:-1], 3).reshape(-1, 3) for x in (text_at, at))
    starts[moved] += np.c_[np.zeros(len(moved), np.int64), np.cumsum(sizes[:, :2], axis=1)]
    sources[moved] = begins
    back = displacements(starts.ravel(), (sources - starts).ravel(), text_at[-1])
    return text_column(raw[np.arange(text_at[-1]) + back], text_at)


def fill_in_middle(docs: DataFrame, seed: int = 42, share: int = 50, suffix_first: int = 80) -> DataFrame:
    """Each text of ``docs`` in the form that a model is trained on: doc_id, n, form, prefix_chars, middle_chars, output.

    A text of n tokens (words with the white space before them, and white space at the end) is cut behind two numbers
    of tokens that follow from ``seed`` and the doc_id, so reruns agree. ``share`` % of the texts are moved: to prefix,
    suffix, middle (psm), or in ``suffix_first`` % of them to suffix, prefix, middle (spm). The others are plain, as are
    null and empty texts and those that hold a mark; their output is the text and their two lengths are null. Rows
    with null or repeated ids are cut alike; columns beyond doc_id and text are not used.
    """
    text = F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = lambda k: F.conv(F.substring("digest", 8 * k + 1, 8), 16, 10).cast("long")
    marked: Column = F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE)
    drawn = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), digest.alias("digest")).select(
        "doc_id", "text", draw(0).alias("draw_1"), draw(1).alias("draw_2"),
        ((F.col("text") == "") | marked | (draw(2) % 100 >= share)).alias("plain"),
        (draw(3) % 100 < suffix_first).alias("suffix_first"))
    return drawn.mapInArrow(lambda batches: map(_rearrange, blocks(batches, "text")),
                            "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(samples: DataFrame) -> DataFrame:
    """``samples`` (with form and output, as above) with the column text: what each output was made from."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "output"):
            yield pa.RecordBatch.from_arrays([*batch.columns, _restore(batch)], [*batch.schema.names, "text"])

    columns = ", ".join(f"{name} {kind}" for name, kind in samples.dtypes)
    return samples.mapInArrow(work, f"{columns}, text string")


def document_middles(spark: SparkSession, folder: str) -> DataFrame:
    """Form, cuts and digests of every document of a data folder, with the digest of the text rebuilt from the output."""
    return restored(fill_in_middle(read_table(spark, folder, "documents"))).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2("text", 256).alias("restored_sha256"))

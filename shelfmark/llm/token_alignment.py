"""How the tokens of two tokenizers lie on each other.

Both tokenizers cut the same bytes. For the start of each token an as-of join
within the document finds the token of the other side that covers it; both
directions together are all pairs that overlap. Places where both sides end a
token cut a document into groups, the smallest parts that both can encode.

How often two ids meet is counted in documents over the whole corpus. The table
of these counts can be large, so nobody gets all of it: texts are worked on in
blocks, a block lists its different pairs of ids once, and gets back the counts
of just those.
"""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelfmark.llm.common import WordMemory, read_table, written

#: Characters of text in a block, unless one text is longer.
BLOCK = 1 << 21
#: Words that are encoded together.
TOGETHER = 2000
#: Stands for a space in pieces.
BLANK = "▁"

ALIGNED = ("block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
           "slots array<int>, times array<int>, pairs array<long>, pair_docs array<int>")


def byte_of_letter() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if it prints, else the next free one from 256 on."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in prints]
    return {chr(b): b for b in prints} | {chr(256 + k): b for k, b in enumerate(others)}


class TwoTokenizers:
    """Encodes texts with a byte-level tokenizer (side A, with a space before the text) and a piece model (side B)."""

    def __init__(self, a_path: str, b_path: str):
        self.a = Tokenizer.from_file(a_path)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=b_path)
        letters = byte_of_letter()
        entries = (self.a.id_to_token(i) for i in range(self.a.get_vocab_size()))
        self.a_bytes = [bytes(map(letters.get, e)) if all(c in letters for c in e) else e.encode() for e in entries]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(BLANK, " ").encode() for i, p in enumerate(pieces)]
        self.sizes = [np.array([len(x) for x in side], np.int64) for side in (self.a_bytes, self.b_bytes)]
        #: Texts of ids with what follows them in a list of groups, one after the other for each mark in MARKS.
        self.shown = [np.array([f"{i}{mark}" for mark in self.MARKS for i in range(len(side))], object)
                      for side in (self.a_bytes, self.b_bytes)]
        # Words can be encoded one by one if no piece goes on behind a space.
        self.by_word = not any(re.search(f"[^{BLANK}]{BLANK}", p) for p in pieces)
        self.odd_space = re.compile(r"\s |^ | $").search
        self.words = WordMemory(self._encode_words, most=80 << 20, entry=330)

    MARKS = (",", "|", ";", "")

    def _encode(self, text: str) -> tuple[bytes, bytes] | None:
        """Ids of both sides; None if they don't stand for exactly a space and the text."""
        a = self.a.encode_batch_fast([" " + text], add_special_tokens=False)[0].ids
        b = self.b.encode(text, num_threads=1)
        same = b"".join(map(self.a_bytes.__getitem__, a)) == b"".join(map(self.b_bytes.__getitem__, b)) == b" " + text.encode()
        return (array("I", a).tobytes(), array("I", b).tobytes()) if same else None

    def _encode_words(self, words: list[str]) -> list[tuple[bytes, bytes] | None]:
        """The same for each word; many are encoded as one text, whose ids are cut where words begin."""
        if len(words) > TOGETHER:
            return [x for k in range(0, len(words), TOGETHER) for x in self._encode_words(words[k: k + TOGETHER])]
        text = " ".join(words)
        found = self._encode(text)
        if found is None:  # because of some word: look for it in either half
            half = len(words) // 2
            return [*self._encode_words(words[:half]), *self._encode_words(words[half:])] if half else [None]
        begins = np.flatnonzero(np.frombuffer(b" " + text.encode(), np.uint8) == 32)
        sides = []
        for ids, sizes in zip(found, self.sizes):
            ends = np.cumsum(sizes[np.frombuffer(ids, np.uint32)])
            at = [*(4 * np.searchsorted(ends, begins, "right")).tolist(), len(ids)]
            sides.append([ids[i:j] for i, j in zip(at, at[1:])])
        return list(zip(*sides))

    def encode(self, texts: list[str]) -> list[tuple[bytes, bytes] | None]:
        parts = [t.split(" ") if self.by_word and t and not self.odd_space(t) else [] for t in texts]
        known = self.words.table(parts)
        out = []
        for text, words in zip(texts, parts):
            found = [known[w] for w in words] or [self._encode(text) if text else None]
            out.append(None if None in found else tuple(b"".join(side) for side in zip(*found)))
        return out


@functools.cache
def loaded(a_path: str, b_path: str) -> TwoTokenizers:
    """Both tokenizers, once for each Python process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
    return TwoTokenizers(a_path, b_path)


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
    """(doc, a, b): all pairs of tokens that overlap. ``a``, ``b``: doc, start and the token's own column, in order of start.

    Starts count from the first document on, and in each document both sides cover the same range without gaps.
    """
    covered = pd.merge_asof(a, b, on="start", by="doc")
    inside = b[~np.isin(b["start"], a["start"])]  # tokens that start together are linked already
    return pd.concat([covered, pd.merge_asof(inside, a, on="start", by="doc")])[["doc", "a", "b"]]


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)].astype(np.int32)), pa.array(values))


def align(texts: list[str], both: TwoTokenizers) -> dict[str, object]:
    """Columns of ALIGNED for a block of texts, without block and doc_id.

    pairs: the different pairs of ids of the block and pair_docs the number of its texts that link them, both in its
    first row; slots: places in that list of the pairs that a text links, and times how often.
    """
    found = both.encode(texts)
    ids = [np.frombuffer(b"".join(f[k] for f in found if f), np.uint32).astype(np.int64) for k in (0, 1)]
    n = [np.array([len(f[k]) // 4 if f else 0 for f in found], np.int64) for k in (0, 1)]
    docs = np.arange(len(texts))
    of = [np.repeat(docs, x) for x in n]
    ends = [np.cumsum(both.sizes[k][ids[k]]) for k in (0, 1)]
    sides = [pd.DataFrame({"doc": of[k], "start": ends[k] - both.sizes[k][ids[k]], "ab"[k]: np.arange(len(ids[k]))}) for k in (0, 1)]
    links = overlaps(*sides)

    # Both sides end a token: the last of its group on either side.
    last = [np.isin(ends[k], ends[1 - k], assume_unique=True) for k in (0, 1)]
    cuts = [np.flatnonzero(x) + 1 for x in last]
    group = [np.cumsum(x) - x for x in last]
    shown = np.empty(len(ids[0]) + len(ids[1]), object)
    final = np.zeros(len(cuts[1]), bool)  # groups that end a text
    final[np.searchsorted(cuts[1], np.cumsum(n[1])[n[1] > 0])] = True
    mark = [np.where(last[0], 1, 0), np.where(last[1], np.where(final[group[1]], 3, 2), 0)]
    shown[np.arange(len(ids[0])) + np.r_[0, cuts[1]][group[0]]] = both.shown[0][mark[0] * len(both.a_bytes) + ids[0]]
    shown[np.arange(len(ids[1])) + cuts[0][group[1]]] = both.shown[1][mark[1] * len(both.b_bytes) + ids[1]]
    bounds, shown = np.r_[0, np.cumsum(n[0] + n[1])].tolist(), shown.tolist()

    pair = ids[0][links["a"].to_numpy()] << 32 | ids[1][links["b"].to_numpy()]
    pairs, slots = np.unique(pair, return_inverse=True)
    doc_slots, times = np.unique(links["doc"].to_numpy() * max(1, len(pairs)) + slots, return_counts=True)
    doc, slots = np.divmod(doc_slots, max(1, len(pairs)))
    first = np.r_[len(pairs), np.zeros(len(texts) - 1, np.int64)]
    return {
        "n_a": n[0], "n_b": n[1], "n_groups": np.bincount(of[1][last[1]], minlength=len(texts)),
        "n_links": np.bincount(links["doc"], minlength=len(texts)),
        "groups": ["".join(shown[i:j]) for i, j in zip(bounds, bounds[1:])],
        "slots": _lists(slots.astype(np.int32), in_doc := np.bincount(doc, minlength=len(texts))),
        "times": _lists(times.astype(np.int32), in_doc),
        "pairs": _lists(pairs, first),
        "pair_docs": _lists(np.bincount(slots, minlength=len(pairs)).astype(np.int32), first),
    }


def aligned(docs: DataFrame, a_path: str | None = None, b_path: str | None = None) -> DataFrame:
    """The tokens of each text on both sides, and how they lie on each other; see ALIGNED and :func:`align`.

    groups: ids of side A, a bar and ids of side B for each group, groups divided by semicolons. ``a_path``,
    ``b_path``: tokenizer files at the same place on every machine, by default byte_bpe_50k.json and
    piece_bpe_32k.model in the folder that TOKENIZER_DIR names there. Null and empty texts, and those that either
    side doesn't give back byte for byte, have no tokens. Rows with null or repeated ids are aligned as they are;
    columns beyond doc_id and text are not used. The result has to be written before it is read twice.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = os.environ.get("TOKENIZER_DIR", "")
        both = loaded(a_path or os.path.join(folder, "byte_bpe_50k.json"), b_path or os.path.join(folder, "piece_bpe_32k.model"))
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            ends = np.cumsum(batch.column("size").to_numpy())
            cuts = np.flatnonzero(np.diff(ends // BLOCK, prepend=0)) if batch.num_rows else []
            for i, j in zip([0, *cuts], [*cuts, batch.num_rows]):
                if i < j:
                    some = align(batch.column("text").slice(i, j - i).to_pylist(), both)
                    some = {"block": np.full(j - i, block), "doc_id": batch.column("doc_id").slice(i, j - i)} | some
                    yield pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in some.values()], list(some))
                    block += 1
        both.words.forget()

    text = F.coalesce("text", F.lit(""))
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.length(text).alias("size"))
            .mapInArrow(work, ALIGNED))


def pair_counts(found: DataFrame) -> DataFrame:
    """(pair, n, best): in how many documents two ids meet, and whether the A id meets none in more.

    pair: the A id in the upper half of the number, the B id in the lower. ``found``: written result of :func:`aligned`.
    """
    held = found.where(F.size("pairs") > 0).select(F.explode(F.arrays_zip("pairs", "pair_docs")).alias("p"))
    counts = held.groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.pair_docs").alias("n"))
    most = counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("n").alias("most"))
    return (counts.join(most, F.shiftright("pair", 32) == F.col("a"))
            .select("pair", "n", (F.col("n") == F.col("most")).alias("best")))


def counted_links(found: DataFrame, counts: DataFrame) -> DataFrame:
    """``found`` with n_best (links whose pair is the best of its A id) and count_sum (counts of all its links added up)."""
    of_block = (found.where(F.size("pairs") > 0).select("block", F.posexplode("pairs").alias("slot", "pair")).join(counts, "pair")
                .select(F.col("block").alias("of_block"), "slot", "n", "best"))
    rest = found.drop("pairs", "pair_docs")
    columns = ", ".join(f"{name} {kind}" for name, kind in rest.drop("slots", "times").dtypes)

    def look_up(rows: pa.Table, counted: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        of = np.argsort(counted.column("slot").to_numpy())
        n, best = (counted.column(c).to_numpy()[of].astype(np.int64) for c in ("n", "best"))
        slots, times = (rows.column(c) for c in ("slots", "times"))
        at = np.r_[0, np.cumsum(pc.list_value_length(slots).to_numpy().astype(np.int64))]
        slots, times = (np.concatenate([c.flatten().to_numpy() for c in x.chunks] or [np.zeros(0, np.int64)]) for x in (slots, times))
        sums = [np.diff(np.r_[0, np.cumsum(x[slots] * times)][at]) for x in (best, n)]
        return rows.drop_columns(["slots", "times"]).append_column("n_best", pa.array(sums[0])).append_column("count_sum", pa.array(sums[1]))

    return rest.groupBy("block").cogroup(of_block.groupBy("of_block")).applyInArrow(look_up, f"{columns}, n_best long, count_sum long")


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Groups and links of two tokenizers for every document of a data folder."""
    groups = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    found = written(aligned(read_table(spark, folder, "documents")).withColumn("groups_sha256", groups).drop("groups"), "aligned")
    return counted_links(found, written(pair_counts(found), "pair-counts")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")

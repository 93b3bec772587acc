"""Token ids in Arrow files of equal-length sequences.

All documents, in the order of their ids, form one stream of tokens. A task cuts
its part of the stream into sequences of ``LENGTH`` ids and writes them as
fixed-size lists into one Arrow file, with a mask beside them that tells padding
from tokens. All batches but the last of a file hold the same number of
sequences, so position n of the stream is found by arithmetic, and a mapped file
is read without copying it. A table lists where each document lies.
"""

from __future__ import annotations

import functools
import os
import re
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfmark.llm.common import read_table, written
from shelfmark.llm.web_archives import opened
from shelfmark.session import scratch_path

#: Ids in a sequence, and sequences in a batch of a file.
LENGTH, SEQUENCES = 2048, 64
#: Id that ends a document.
END = 2
#: Words whose ids a task remembers at most.
REMEMBERED = 1_500_000
#: Words that the tokenizer gets in one text; it is slower with longer texts and with more of them.
TOGETHER = 20


def file_schema(ids: int) -> pa.Schema:
    """Columns of a file for a tokenizer with so many ids: the ids take two bytes if they fit."""
    return pa.schema([("ids", pa.list_(pa.uint16() if ids <= 1 << 16 else pa.uint32(), LENGTH)), ("mask", pa.list_(pa.bool_(), LENGTH))])


#: Columns of the table that lists the documents.
INDEX_SCHEMA = "part int, file string, doc_id long, place long, n_tokens long"


class WordEncoder:
    """Encodes texts with a tokenizer whose tokens never reach over white space, and remembers the words it met.

    The tokenizer has to ignore case and to keep letters apart from other marks.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {"": b""}
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(special) or "(?!)", re.IGNORECASE).search
        self.marks = {m: self._ids([m])[0] for m in ".,"}
        self.between, = self.tokenizer.encode("|", add_special_tokens=False).ids

    def _ids(self, words: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [np.array(e.ids, np.uint32).tobytes() for e in found]

    def _learn(self, words: list[str]) -> None:
        # Most words differ from known ones in case or in the mark behind them only.
        # Special tokens are told by case, so what looks like one stays as it is.
        plain = {w: w.lower() if w.isascii() and not self.special(w) else w for w in words}
        parts = {w: (p[:-1], p[-1]) if p[-1] in self.marks and p[-2:-1].isalpha() else (p, "") for w, p in plain.items()}
        new = {p for p, _ in parts.values() if p not in self.known}
        alone = [p for p in new if "|" in p or self.special(p)]
        together = list(new.difference(alone))
        for k in range(0, len(together), 1000):  # several words in one text, with a mark between them that none of them holds
            some = together[k: k + 1000]
            texts = [" | ".join(some[i: i + TOGETHER]) + " |" for i in range(0, len(some), TOGETHER)]
            found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            ids = np.array([*chain.from_iterable(e.ids for e in found)], np.uint32)
            ends, raw = np.flatnonzero(ids == self.between) * 4, ids.tobytes()
            self.known.update(zip(some, map(raw.__getitem__, map(slice, [0, *(ends + 4).tolist()], ends.tolist()))))
        self.known.update(zip(alone, self._ids(alone)))
        self.known.update((w, self.known[p] + self.marks.get(mark, b"")) for w, (p, mark) in parts.items())

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        words = [t.replace("\n", " ").split(" ") for t in texts]
        new = set(chain.from_iterable(words)).difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.known = {"": b""}
            new = {w for of in words for w in of if w}
        if new:
            self._learn(list(new))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, of)), np.uint32) for of in words]


@functools.cache
def loaded(path: str) -> WordEncoder:
    """One tokenizer for each Python worker and file."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
    return WordEncoder(path)


class TokenWriter:
    """Packs ids into the sequences of one file."""

    def __init__(self, folder: str, schema: pa.Schema):
        self.schema = schema
        self.path = f"{folder}/{uuid.uuid4().hex}.arrow"
        system, path = opened(self.path)
        system.create_dir(path.rpartition("/")[0], recursive=True)
        self.out = system.open_output_stream(path)
        self.file = pa.ipc.new_file(self.out, schema)
        self.held: list[np.ndarray] = []
        self.waiting = self.size = 0

    def add(self, ids: np.ndarray) -> None:
        self.held.append(ids)
        self.waiting += len(ids)
        self.size += len(ids)
        if self.waiting >= LENGTH * SEQUENCES:
            self._flush(LENGTH * SEQUENCES)

    def _flush(self, step: int) -> None:
        ids = np.concatenate(self.held or [np.zeros(0, np.uint32)])
        for k in range(0, len(ids) - step + 1, step):
            self._write(ids[k: k + step])
        self.held = [ids[len(ids) // step * step:]]
        self.waiting = len(self.held[0])

    def _write(self, ids: np.ndarray) -> None:
        padded = np.zeros(-(-len(ids) // LENGTH) * LENGTH, np.uint32)
        padded[: len(ids)] = ids
        columns = padded, np.arange(len(padded)) < len(ids)
        self.file.write_batch(pa.RecordBatch.from_arrays(
            [pa.FixedSizeListArray.from_arrays(pa.array(x).cast(f.type.value_type), LENGTH) for x, f in zip(columns, self.schema)],
            schema=self.schema))

    def close(self) -> None:
        if self.waiting:
            self._write(np.concatenate(self.held))
        self.file.close()
        self.out.close()


class TokenFile:
    """Random access to the ids of a file; a file on a mounted folder is mapped and not copied."""

    def __init__(self, path: str):
        system, inner = opened(path)
        local = system.type_name == "local"
        self.file = pa.ipc.open_file(pa.memory_map(inner) if local else system.open_input_file(inner))

    def tokens(self, place: int, n: int) -> np.ndarray:
        """``n`` ids from position ``place`` on."""
        step, parts = LENGTH * SEQUENCES, []
        while n > 0:
            ids = self.file.get_batch(place // step).column("ids").flatten().to_numpy()[place % step:][:n]
            parts.append(ids)
            place, n = place + len(ids), n - len(ids)
        return parts[0] if len(parts) == 1 else np.concatenate(parts or [np.zeros(0, np.uint32)])


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Encode all texts and write them into token files under ``folder``; returns where each document lies.

    Columns: part (number of the file in the order of the ids), file, doc_id, place (in the file), n_tokens (with the
    end id), start (ids of all documents before it). ``tokenizer``: a tokenizer file at the same place on every
    machine; by default word_bpe_49k.json in the folder that TOKENIZER_DIR names there. Null and empty texts are just
    an end id. Null ids come first; rows that share an id follow each other in the order of their texts.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = loaded(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        end, writer = np.array([END], np.uint32), None
        for batch in batches:
            writer = writer or TokenWriter(folder, file_schema(encoder.tokenizer.get_vocab_size()))
            sizes, first = [], writer.size
            texts = batch.column("text").to_pylist()
            for k in range(0, len(texts), 500):
                for ids in encoder.encode(texts[k: k + 500]):
                    writer.add(np.concatenate([ids, end]))
                    sizes.append(len(ids) + 1)
            n = np.array(sizes, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("part"), pa.array([writer.path] * len(n), pa.string()), batch.column("doc_id"),
                 pa.array(first + np.cumsum(n) - n), pa.array(n)], ["part", "file", "doc_id", "place", "n_tokens"])
        if writer:
            writer.close()

    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
               .select(F.spark_partition_id().alias("part"), "doc_id", "text"))
    index = written(ordered.mapInArrow(work, INDEX_SCHEMA), "token-index")
    # One row per file.
    before = Window.orderBy("p").rowsBetween(Window.unboundedPreceding, -1)
    files = (index.groupBy(F.col("part").alias("p")).agg(F.sum("n_tokens").alias("n"))
             .select("p", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ahead")))
    return (index.join(files, F.col("part") == F.col("p"))
            .select("part", "file", "doc_id", "place", "n_tokens", (F.col("ahead") + F.col("place")).alias("start")))


def read_token_files(index: DataFrame) -> DataFrame:
    """``index`` (as written above) with the column ids: each document's ids, read from the files; binary, little-endian."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = file = None
        for batch in batches:
            files, places, sizes = (batch.column(c).to_pylist() for c in ("file", "place", "n_tokens"))
            for start in range(0, len(files), 500):
                ids = []
                for k in range(start, min(start + 500, len(files))):
                    if files[k] != path:
                        path, file = files[k], TokenFile(files[k])
                    ids.append(file.tokens(places[k], sizes[k]).astype("<u4").tobytes())
                some = batch.slice(start, len(ids))
                yield pa.RecordBatch.from_arrays([*some.columns, pa.array(ids, pa.binary())], [*some.schema.names, "ids"])

    columns = ", ".join(f"{name} {kind}" for name, kind in index.dtypes)
    return index.mapInArrow(work, f"{columns}, ids binary")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the tokens of all documents of a data folder into token files and check them in: one row per document."""
    index = write_token_files(read_table(spark, folder, "documents"), scratch_path(spark, "tokens"))
    return read_token_files(index).select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                                          F.crc32("ids").alias("ids_crc32"))

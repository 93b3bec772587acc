"""Byte-level BPE on padded matrices.

Texts are cut into pieces by the tokenizer's split pattern. Pieces that a task
has not met yet are laid out as rows of numpy matrices, pieces of similar length
together. In every round each row merges its leftmost pair of lowest rank; the
pair is looked up in a hash table for all rows at once, and the row closes up by
one column. Rows without a pair left are done and leave the matrix.
"""

from __future__ import annotations

import base64
import functools
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.common import WordMemory, read_table

#: Split pattern of the tokenizer: contractions, letters, digits, other marks, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Cells of a matrix at most.
CELLS = 1 << 20
#: Bytes of a piece from which it is merged on its own: a round per merge would cost the square of its length.
LONG = 512
#: Bytes that the ids of known words take at most in a task.
REMEMBERED = 100 << 20

_NONE = np.int32(1 << 30)


class PairRanks:
    """Hash table from two adjacent token ids to the id of the token they merge into."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {(ranks[t[:k]] << 32 | ranks[t[k:]]): r for t, r in ranks.items() for k in range(1, len(t))
                 if t[:k] in ranks and t[k:] in ranks}
        self.bits = max(4, (4 * len(pairs)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full(1 << self.bits, _NONE, np.int32)
        keys, values = np.array(list(pairs), np.int64), np.array(list(pairs.values()), np.int32)
        slots = self._slot(keys)
        while len(keys):  # those that find their slot taken try the next one
            free = self.keys[slots] == -1
            _, first = np.unique(slots, return_index=True)
            put = np.zeros(len(keys), bool)
            put[first] = True
            put &= free
            self.keys[slots[put]], self.values[slots[put]] = keys[put], values[put]
            keys, values, slots = keys[~put], values[~put], (slots[~put] + 1) & (len(self.keys) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged ids, which are also the ranks; _NONE where the pair doesn't merge or an id is below 0."""
        keys = left.astype(np.int64) << 32 | right.astype(np.int64)
        slots = self._slot(keys)
        there = self.keys[slots]
        out = np.where(there == keys, self.values[slots], _NONE)
        open_ = np.flatnonzero((there != keys) & (there != -1))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & (len(self.keys) - 1)
            there = self.keys[slots[open_]]
            hit = there == keys[open_]
            out[open_[hit]] = self.values[slots[open_[hit]]]
            open_ = open_[~hit & (there != -1)]
        out[(left < 0) | (right < 0)] = _NONE
        return out


def token_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a .tiktoken file with their ranks, which are their ids: lines of a token in base 64 and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(t): int(r) for t, r in (line.split() for line in lines if line.strip())}


def bytes_of(ids: bytes, tokens: dict[int, bytes]) -> bytes:
    """What little-endian unsigned 32-bit ids stand for."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


class ByteBpe:
    """Encodes with the ranks of a .tiktoken file."""

    def __init__(self, path: str):
        self.ranks = token_ranks(path)
        self.tokens = dict(zip(self.ranks.values(), self.ranks))
        self.pairs = PairRanks(self.ranks)
        self.first = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.split = regex.compile(PATTERN).findall
        self.unsafe = regex.compile(r"\s ").search
        self.known = WordMemory(self._learn, REMEMBERED)

    def merge(self, pieces: list[bytes]) -> list[np.ndarray]:
        """The ids of each piece."""
        out: list = [None] * len(pieces)
        buckets: dict[int, list[int]] = {}
        for k, piece in enumerate(pieces):
            if piece in self.ranks:
                out[k] = np.array([self.ranks[piece]], np.int32)
            elif len(piece) > LONG:
                out[k] = self._merge_long(piece)
            else:
                buckets.setdefault((len(piece) + 3) // 4 * 4, []).append(k)
        for width, of in buckets.items():
            step = max(1, CELLS // width)
            for start in range(0, len(of), step):
                self._merge_matrix(pieces, of[start: start + step], width, out)
        return out

    def _merge_matrix(self, pieces: list[bytes], of: list[int], width: int, out: list) -> None:
        raw = np.frombuffer(b"".join(pieces[k].ljust(width, b"\0") for k in of), np.uint8).reshape(-1, width)
        size = np.fromiter((len(pieces[k]) for k in of), np.int64, len(of))
        ids = np.where(np.arange(width) < size[:, None], self.first[raw], np.int32(-1))
        rank = np.full(ids.shape, _NONE, np.int32)  # of each id with the one to its right
        rank[:, :-1] = self.pairs.of(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), -1)
        of_row = np.array(of)
        while len(ids):
            at = rank.argmin(axis=1)  # the leftmost of equal ranks
            low = rank[np.arange(len(ids)), at]
            done = low == _NONE
            if done.any():
                for k, row, n in zip(of_row[done].tolist(), ids[done], size[done].tolist()):
                    out[k] = row[:n].copy()
                ids, rank, size, of_row, at, low = (x[~done] for x in (ids, rank, size, of_row, at, low))
                if not len(ids):
                    return
            rows = np.arange(len(ids))
            ids[rows, at] = low
            stay = np.arange(ids.shape[1]) != (at + 1)[:, None]
            ids, rank, size = ids[stay].reshape(len(ids), -1), rank[stay].reshape(len(ids), -1), size - 1
            right = np.where(at + 1 < ids.shape[1], ids[rows, np.minimum(at + 1, ids.shape[1] - 1)], -1)
            rank[rows, at] = self.pairs.of(ids[rows, at], right)
            inner = np.flatnonzero(at)
            rank[inner, at[inner] - 1] = self.pairs.of(ids[inner, at[inner] - 1], ids[inner, at[inner]])

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """The same merges for one long piece, with a heap in place of the search for the lowest rank."""
        ids: list = self.first[np.frombuffer(piece, np.uint8)].tolist()
        n, tokens, ranks = len(ids), self.tokens, self.ranks
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        pair = lambda i, j: ranks.get(tokens[ids[i]] + tokens[ids[j]]) if j < n else None
        heap = [(r, i, ids[i], ids[i + 1]) for i in range(n - 1) if (r := pair(i, i + 1)) is not None]
        heapq.heapify(heap)
        while heap:
            r, i, a, b = heapq.heappop(heap)
            j = after[i] if ids[i] == a else n
            if j >= n or ids[j] != b:
                continue  # one of the two has merged meanwhile
            ids[i], ids[j], after[i] = r, None, after[j]
            if after[i] < n:
                before[after[i]] = i
            for k, m in ((before[i], i), (i, after[i])):
                if k >= 0 and m < n and (s := pair(k, m)) is not None:
                    heapq.heappush(heap, (s, k, ids[k], ids[m]))
        return np.array([x for x in ids if x is not None], np.int32)

    def _words(self, text: str) -> list[str]:
        """Parts that can be cut into pieces one by one, without changing the pieces."""
        # A space starts a piece if it stands between a word and another; after white space it may not.
        if self.unsafe(text):
            return self.split(text)
        head, *rest = text.split(" ")
        return [head, *[" " + w for w in rest]]

    def _learn(self, words: list[str]) -> list[bytes]:
        pieces = [self.split(w) for w in words]
        own = list({p for parts in pieces for p in parts})
        ids = dict(zip(own, (x.astype("<u4").tobytes() for x in self.merge([p.encode() for p in own]))))
        return [b"".join([ids[p] for p in parts]) for parts in pieces]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        words = [self._words(t) for t in texts]
        known = self.known.table(words)
        return [b"".join([known[w] for w in of]) for of in words]

    def decode(self, ids: bytes) -> bytes:
        return bytes_of(ids, self.tokens)


def rank_file(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@functools.cache
def loaded(path: str) -> ByteBpe:
    """One tokenizer for each Python worker and file."""
    return ByteBpe(path)


def blocks_of(texts: list[str | None], letters: int = 1 << 21) -> Iterator[list[str]]:
    """The texts, null as empty, in blocks of about so many characters."""
    block, size = [], 0
    for text in texts:
        block.append(text or "")
        size += len(block[-1])
        if size >= letters:
            yield block
            block, size = [], 0
    if block:
        yield block


def encoded(docs: DataFrame, path: str | None = None, decode: bool = False) -> DataFrame:
    """(doc_id, ids): the token ids of each text, as little-endian unsigned 32-bit integers in a binary column.

    With ``decode`` also bytes, which is what the ids stand for; one Python process per core then does both ways.
    ``path``: the rank file, at the same place on every machine; by default byte_bpe_50k.tiktoken in the folder
    that TOKENIZER_DIR names there. Null and empty texts have no ids. Rows are encoded one by one, so repeated
    rows and null ids come out as they are; columns beyond doc_id and text are not used.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = loaded(rank_file(path))
        for batch in batches:
            at = 0
            for texts in blocks_of(batch.column("text").to_pylist()):
                ids = bpe.encode(texts)
                columns = {"doc_id": batch.column("doc_id").slice(at, len(texts)), "ids": pa.array(ids, pa.binary())}
                if decode:
                    columns["bytes"] = pa.array(map(bpe.decode, ids), pa.binary())
                yield pa.RecordBatch.from_arrays([*columns.values()], [*columns])
                at += len(texts)
        bpe.known.forget()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        work, "doc_id long, ids binary" + ", bytes binary" * decode)


def decoded(tokens: DataFrame, path: str | None = None) -> DataFrame:
    """``tokens`` (doc_id, ids) with the column bytes: what the ids stand for, byte for byte."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in token_ranks(rank_file(path)).items()}
        for batch in batches:
            raw = pa.array([bytes_of(x.as_py(), tokens) for x in batch.column("ids")], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("ids"), raw], ["doc_id", "ids", "bytes"])

    return tokens.select("doc_id", "ids").mapInArrow(work, "doc_id long, ids binary, bytes binary")


def token_digests(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Number and SHA-256 of each text's ids, and SHA-256 of what they decode to."""
    return encoded(docs, path, decode=True).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document of a data folder, checked by a round trip."""
    return token_digests(read_table(spark, folder, "documents"))

"""Near-duplicates: SimHash fingerprints searched with a vantage-point tree.

Each document gets a 64-bit fingerprint of its word shingles; fingerprints that
differ in few bits are linked. Equal fingerprints are one point of the search,
however many documents share them.

The points are spread over shards by a small vantage-point tree: an inner node
holds a fingerprint and a distance, and sends nearer points one way and farther
ones the other. By the triangle inequality, whatever lies within ``radius`` bits
of a point is either in the point's own shard or in one that a walk with that
much slack also reaches; the point is sent there as a query. Each shard builds a
tree of its own over its points and searches it the same way. A shard returns
stars and not all pairs, so a dense group of near copies stays linear in size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.common import numbered, read_table, written
from shelfmark.operators.graph import connected_components

#: Fingerprints per shard of the sample that the spreading tree is fitted on.
SAMPLE_PER_SHARD = 32
#: Fingerprints in a leaf of a shard's own tree.
LEAF = 64
#: Queries that a shard looks up at once.
BLOCK = 4096

_LANE = np.uint64(0x0101010101010101)


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text: a bit is set if it is set in over half of the shingles' hashes; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: A-Z and ASCII white space only
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1]
    last = min(shingle, len(words)) - 1
    hashed = xxhash.xxh64_intdigest
    h = np.fromiter((hashed(line[a:b], 42) for a, b in zip(starts[: len(words) - last].tolist(), ends[last:].tolist())),
                    np.uint64, len(words) - last)
    # Eight counters of one byte in a word, so at most 255 hashes are added up at a time.
    count = np.zeros(64, np.int64)
    cuts = np.arange(0, len(h), 255)
    for bit in range(8):
        lanes = np.add.reduceat((h >> np.uint64(bit)) & _LANE, cuts)
        count[bit::8] = lanes.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return int(sum(1 << k for k in np.flatnonzero(2 * count > len(h)).tolist()))


def fingerprints(docs: DataFrame, shingle: int, row: str | None = None) -> DataFrame:
    """(row, doc_id, fingerprint as a signed long) of each row."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column("text")), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc_id"), pa.array(found.view(np.int64))],
                                             ["row", "doc_id", "fingerprint"])

    number = F.col(row) if row else F.monotonically_increasing_id()
    return (docs.select(number.alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(work, "row long, doc_id long, fingerprint long"))


def grow(points: np.ndarray, most: int, depth: int = 64) -> tuple | np.ndarray:
    """A vantage-point tree: (vantage point, distance, nearer part, farther part), or the points of a leaf."""
    if len(points) <= most or not depth:
        return points
    # Of a few candidates, the one whose distances are spread widest separates best.
    tried = points[:: max(1, len(points) // 8)][:8]
    far = np.bitwise_count(tried[:, None] ^ points[None, :])
    best = int(far.std(axis=1).argmax())
    cut = int(np.median(far[best]))
    near = far[best] <= cut
    if near.all():
        near = far[best] < cut
        cut -= 1
    if not near.any():
        return points
    return tried[best], cut, grow(points[near], most, depth - 1), grow(points[~near], most, depth - 1)


def walk(tree: tuple | np.ndarray, queries: np.ndarray, radius: int, found: Callable, of: np.ndarray | None = None) -> None:
    """Call found(leaf, query numbers) for every leaf that can hold points within ``radius`` of these queries."""
    of = np.arange(len(queries)) if of is None else of
    if not len(of):
        return
    if not isinstance(tree, tuple):
        found(tree, of)
        return
    point, cut, near, far = tree
    away = np.bitwise_count(queries[of] ^ point).astype(np.int64)
    walk(near, queries, radius, found, of[away - radius <= cut])
    walk(far, queries, radius, found, of[away + radius > cut])


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same values as the pairs (a, b), at most one for each value."""
    values, at = np.unique(np.r_[a, b], return_inverse=True)
    a, b, top = at[: len(a)], at[len(a):], np.arange(len(values))
    while True:
        low = np.minimum(top[a], top[b])
        before = top.copy()
        np.minimum.at(top, top[a], low)
        np.minimum.at(top, top[b], low)
        top = top[top]
        if (top == before).all() and (top[a] == top[b]).all():
            break
    own = top != np.arange(len(values))
    return values[own], values[top[own]]


def near_links(points: DataFrame, n: int, radius: int) -> DataFrame:
    """Links (u, v) between distinct fingerprints that join all those within ``radius`` bits of each other.

    ``points``: column fingerprint, ``n`` distinct values. The shards grow with the square root of ``n``; the
    sample that fits the spreading tree has ``SAMPLE_PER_SHARD`` values for each.
    """
    shards = 1 << max(0, math.ceil(math.log2(max(1.0, math.sqrt(n) / 4))))
    sample = [r[0] for r in points.orderBy(F.xxhash64("fingerprint"), "fingerprint")
              .limit(min(n // 2, shards * SAMPLE_PER_SHARD)).collect()]
    tree = grow(np.array(sample, np.int64).view(np.uint64), max(1, len(sample) // shards))
    leaves: list = []

    def number(node: tuple | np.ndarray) -> tuple | int:
        if isinstance(node, tuple):
            return node[0], node[1], number(node[2]), number(node[3])
        leaves.append(node)
        return len(leaves) - 1

    tree = number(tree)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("fingerprint").to_numpy().view(np.uint64)
            home = np.zeros(len(own), np.int32)
            walk(tree, own, 0, lambda leaf, of: home.__setitem__(of, leaf))
            to, value, asks = [home], [own], [np.zeros(len(own), bool)]

            def ask(leaf: int, of: np.ndarray) -> None:
                of = of[home[of] < leaf]  # of two shards that reach each other, one asks the other
                to.append(np.full(len(of), leaf, np.int32))
                value.append(own[of])
                asks.append(np.ones(len(of), bool))

            walk(tree, own, radius, ask)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(to)), pa.array(np.concatenate(value).view(np.int64)),
                                              pa.array(np.concatenate(asks))], ["shard", "fingerprint", "asks"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        own_tree = None

        def look_up(queries: np.ndarray) -> Iterator[pa.RecordBatch]:
            for k in range(0, len(queries), BLOCK):
                block, a, b = queries[k: k + BLOCK], [], []

                def compare(leaf: np.ndarray, of: np.ndarray) -> None:
                    q, p = np.nonzero(np.bitwise_count(block[of][:, None] ^ leaf[None, :]) <= radius)
                    a.append(block[of[q]])
                    b.append(leaf[p])

                walk(own_tree, block, radius, compare)
                if a:
                    u, v = stars(np.concatenate(a), np.concatenate(b))
                    yield pa.RecordBatch.from_arrays([pa.array(u.view(np.int64)), pa.array(v.view(np.int64))], ["u", "v"])

        for batch in batches:  # a shard's own points come before its queries
            values = batch.column("fingerprint").to_numpy().view(np.uint64)
            asks = batch.column("asks").to_numpy(zero_copy_only=False)
            if not asks.all():
                held.append(values[~asks])
            if asks.any():
                if own_tree is None:
                    own = np.concatenate(held or [values[:0]])
                    own_tree = grow(own, LEAF)
                    yield from look_up(own)
                yield from look_up(values[asks])
        if own_tree is None and held:
            own = np.concatenate(held)
            own_tree = grow(own, LEAF)
            yield from look_up(own)

    return (points.select("fingerprint").mapInArrow(spread, "shard int, fingerprint long, asks boolean")
            .repartitionById(max(1, len(leaves)), F.col("shard")).sortWithinPartitions("asks")
            .mapInArrow(search, "u long, v long"))


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2, row: str | None = None) -> DataFrame:
    """For each row of ``docs`` its fingerprint and the smallest doc_id of the group it belongs to.

    Returns row, doc_id, fingerprint (16 hex digits), component_id, group_id. The last is one of the group's fingerprints
    and tells groups apart also where doc_ids are null or repeated. Two rows are linked if their fingerprints
    differ in at most ``radius`` bits; a group is what links reach. Null and empty texts have fingerprint 0 and are
    linked like others; a text of fewer words than ``shingle`` is one shingle. A null doc_id is the smallest only in
    a group without any other. Columns beyond doc_id and text are not used.
    """
    own = written(fingerprints(docs, shingle, row), "fingerprints")
    points = written(own.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
                     .withColumn("group_id", F.col("fingerprint")), "points")
    n = points.count()
    if n > 1:
        links = written(near_links(points, n, radius), "near-links")
        nodes = links.select(F.col("u").alias("id")).unionByName(links.select(F.col("v").alias("id"))).distinct()
        joined = written(connected_components(nodes, links)
                         .join(points, F.col("id") == F.col("fingerprint")).select("id", "component", "first_id"), "joined")
        # The groups of several fingerprints; elsewhere the group is the fingerprint.
        first = joined.groupBy("component").agg(F.min("first_id").alias("least_id"))
        groups = joined.join(first, "component").select(F.col("id").alias("fingerprint"), "component", "least_id")
        points = written(points.join(groups, "fingerprint", "left")
                         .select("fingerprint", F.coalesce("least_id", "first_id").alias("first_id"),
                                 F.coalesce("component", "group_id").alias("group_id")), "groups")
    return own.join(points, "fingerprint").select(
        "row", "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("first_id").alias("component_id"), "group_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: the one with the smallest doc_id, null last."""
    rows, row = numbered(docs, "documents")
    found = near_duplicates(rows, shingle, radius, row)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    first = found.groupBy("group_id").agg(F.min(order).alias("first")).select(F.col("first.row").alias(row))
    return rows.join(first, row, "left_semi").select(*(rows[f"`{c}`"] for c in docs.columns))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicates among all documents of a data folder, one row per document."""
    return near_duplicates(read_table(spark, folder, "documents")).drop("row", "group_id")

"""Mixing sources to target weights with weighted sampling without replacement.

Every document draws an exponential key divided by its quality weight
(Efraimidis and Spirakis, 2006); in the order of these keys the first documents
of a source are a weighted sample of any size. A source takes all its documents
as many whole times as its target allows, and the rest of the target from the
front of that order.

The order is cut into slices by key, about as many as a slice has documents. Sums
per slice tell in which slice a source reaches its target, and only that one is
sorted, so a source with a third of all documents is never sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmark.llm.common import SPACE, let, numbered, read_table, written
from shelfmark.llm.quality_rules import good_line

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (1, 2, 3)
#: Times that a document may be taken at most.
MOST_TIMES = 3
#: Weight of a text without any good line.
LEAST_WEIGHT = 0.05


def text_weight(text: Column) -> Column:
    """Quality weight of a text in (0, 1]: its share in lines that read like text, less for repeated lines."""

    def weight(lines: Column) -> Column:
        good = F.length(F.array_join(F.filter(lines, good_line), "\n")) / F.greatest(F.length(text), F.lit(1))
        return F.greatest(good * F.size(F.array_distinct(lines)) / F.size(lines), F.lit(LEAST_WEIGHT))

    return let(F.split(text, "\n"), weight)


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_times: int = MOST_TIMES) -> DataFrame:
    """Words to take from each source: (source_number, source, source_size, n_docs, speed, target).

    ``sources``: source, source_size, n_docs, speed; one row per source, which is what the windows here run over.
    Sources share the sum of all sizes by weight, in the order of their names with null last. None gets over
    ``most_times`` its size; what it can't take goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    numbers = sources.withColumn("source_number", F.row_number().over(by_name) - 1)
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), F.pmod("source_number", F.lit(len(weights))).cast("int") + 1)
    most = F.col("source_size") * most_times
    # The sources that reach their limit are those with the least room for each unit of weight.
    before = Window.orderBy(F.col("room"), F.col("source_number")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy(F.lit(1))
    total = lambda c, w: F.coalesce(F.sum(c).over(w), F.lit(0))
    level = (total("source_size", every) - total(most, before)) / (total("weight", every) - total("weight", before))
    levels = (numbers.withColumn("weight", weight).withColumn("room", most / F.col("weight"))
              .withColumn("level", level).withColumn("free", F.col("room") > F.col("level")))
    first_free = F.when(F.col("free"), F.struct("room", "source_number"))  # later ones of equal room have another level
    share = F.min_by("level", first_free).over(every)
    return (levels.withColumn("share", share)
            .select("source_number", "source", "source_size", "n_docs", "speed",
                    F.when(F.col("free"), F.col("share") * F.col("weight")).otherwise(most).cast("double").alias("target")))


def fill_round(sized: DataFrame, state: DataFrame) -> DataFrame:
    """``state`` with one more round: each source takes documents in the order of their keys as long as they fit.

    ``state``: source_number, gap (words still to take), rounds; a round is the gap at its start and the place in the
    order up to which all documents of at most that size were taken. Only the slice in which a source stops is sorted.
    """
    open_ = (sized.join(state.where("gap > 0"), "source_number")
             .where((F.col("size") <= F.col("gap")) & ~taken_before(F.col("rounds"))))
    slices = open_.groupBy("source_number", "gap", "slice").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source_number").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    ahead = slices.withColumn("ahead", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    # The first slice that doesn't fit as a whole, or one behind the last.
    stop = ahead.groupBy("source_number").agg(
        F.min(F.when(F.col("ahead") + F.col("words") > F.col("gap"), F.struct("slice", "ahead"))).alias("stop"),
        F.sum("words").alias("all_words"), F.max("slice").alias("last_slice"))
    stop = written(stop.select(F.col("source_number").alias("s"), F.coalesce("stop.slice", F.col("last_slice") + 1).alias("stop_slice"),
                               F.coalesce("stop.ahead", "all_words").alias("before")), "stops")
    inside = Window.partitionBy("source_number").orderBy("key", "row").rowsBetween(Window.unboundedPreceding, 0)
    last = (open_.join(stop, (F.col("source_number") == F.col("s")) & (F.col("slice") == F.col("stop_slice")))
            .select("source_number", "key", "row", "gap", (F.col("before") + F.sum("size").over(inside)).alias("words"))
            .where("words <= gap").groupBy(F.col("source_number").alias("n"))
            .agg(F.max(F.struct("key", "row")).alias("last"), F.max("words").alias("words")))
    found = state.join(stop, F.col("source_number") == F.col("s"), "left").join(last, F.col("source_number") == F.col("n"), "left")
    this = F.struct("gap", F.col("stop_slice").alias("slice"), F.col("last.key").alias("key"), F.col("last.row").alias("row"))
    return written(found.select(
        "source_number", (F.col("gap") - F.coalesce("words", "before", F.lit(0))).alias("gap"),
        F.when(F.col("s").isNull(), F.col("rounds")).otherwise(F.concat("rounds", F.array(this))).alias("rounds")), "fill")


def taken_before(rounds: Column) -> Column:
    """Whether one of the ``rounds`` of its source took a document (size, slice, key, row)."""
    return F.exists(rounds, lambda r: (F.col("size") <= r["gap"]) & (
        (F.col("slice") < r["slice"]) | ((F.col("slice") == r["slice"]) & F.coalesce(
            F.struct("key", "row") <= F.struct(r["key"].alias("key"), r["row"].alias("row")), F.lit(False)) & r["key"].isNotNull())))


def mixed(docs: DataFrame, seed: int = 17, row: str | None = None) -> DataFrame:
    """How often the mix takes each document: row, doc_id, size, source_size, target, times, taken.

    size: words of the text (null: none); taken: size x times. Documents fill what whole epochs leave of a source's
    target in the order of their keys; one that is too long is left out and the next ones are tried, until none fits.
    What is left then goes to one more document if that comes closer to the target. The keys follow from doc_id, text
    and ``seed``, so reruns agree; rows that agree in all of them may swap places. A null source is a source, a null
    doc_id an id. Empty texts weigh nothing and are taken with the documents around them.
    """
    text = F.coalesce("text", F.lit(""))
    size = F.regexp_count(text, F.lit(f"[^{SPACE}]+")).cast("long")
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", F.length("text")), 11) + 0.5) / float(1 << 53)
    number = F.col(row) if row else F.monotonically_increasing_id()
    drawn = written(docs.select(number.alias("row"), "doc_id", "source", size.alias("size"), text_weight(text).alias("weight"),
                                uniform.alias("uniform"))
                    .select("row", "doc_id", "source", "size", (-F.log("uniform") / F.col("weight")).alias("key"), "weight"), "sizes")
    sources = written(source_targets(drawn.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"), F.avg("weight").alias("speed"))), "targets")

    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    sources = sources.withColumn("epochs", epochs).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    slice_ = F.floor((1 - F.exp(-F.col("key") * F.col("speed"))) * F.ceil(F.sqrt("n_docs"))).cast("int")
    sized = drawn.join(sources.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).select(
        "row", "doc_id", "size", "source_size", "target", "source_number", "key", "epochs", slice_.alias("slice"))

    none = F.array().cast("array<struct<gap:double,slice:int,key:double,row:long>>")
    state = sources.select("source_number", F.col("rest").alias("gap"), none.alias("rounds"))
    left = float("inf")
    while left > (left := state.agg(F.sum("gap")).first()[0] or 0.0):
        state = fill_round(sized, state)
    front = sized.join(state, "source_number").withColumn("chosen", taken_before(F.col("rounds")))
    fits = ~F.col("chosen") & (F.col("size") > 0) & (F.col("size") < 2 * F.col("gap"))
    last = (front.where(fits).groupBy("source_number")
            .agg(F.min_by("row", F.struct(F.abs(F.col("size") - F.col("gap")), "key", "row")).alias("last_row")))
    times = F.col("epochs") + (F.col("chosen") | (F.col("row").eqNullSafe(F.col("last_row")))).cast("long")
    return (front.join(written(last, "last-rows"), "source_number", "left").withColumn("times", times)
            .select("row", "doc_id", "size", "source_size", "target", "times", (F.col("times") * F.col("size")).alias("taken")))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken."""
    rows, row = numbered(docs, "documents")
    times = mixed(rows, row=row).where("times > 0").select(F.col("row").alias(row), F.sequence(F.lit(1), F.col("times").cast("int")).alias("times"))
    return rows.join(times.select(row, F.explode("times")), row).select(*(rows[f"`{c}`"] for c in docs.columns))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all documents of a data folder takes from each."""
    return mixed(read_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken")

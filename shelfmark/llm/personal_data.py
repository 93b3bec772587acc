"""Personal data, and the words that give it away.

Addresses and numbers are found by pattern. Removing them alone may not be
enough: a word that the corpus only ever shows beside one address still points to
its owner. How strongly a term reveals an entity is measured by their pointwise
mutual information as a share of the entity's own information (Sánchez and Batet,
2016): 1 means that who reads the term knows the entity. Terms that reach a
threshold are marked as well.

The job is built from SQL functions. Copies of a text count once. Texts are read
twice: for the entities and words of each, and to mark what was found. An entity
or word is counted in whole texts, and a revealing term is marked wherever it
stands, also in texts that don't show the entity.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.common import let, read_table, written

#: Kinds of entities in the order in which they are listed.
KINDS = ("email", "ip", "card", "phone")
#: What replaces a span of each kind: a more general notion, or nothing for a term.
GENERAL = {"email": "[email]", "ip": "[ip]", "card": "[card]", "phone": "[phone]", "term": "[...]"}

# The patterns begin where a match can begin at all and never give back what they took, so long runs cost linear time.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])[0-9](?:[\x20-]?[0-9]){11,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
TERM = r"[\p{L}\p{M}]{3,}+"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

#: A word in more than one of so many texts is frequent. There are at most so many times the words of a mean text.
FREQUENT = 1000

#: Items of an array that are folded one after the other.
RUN = 128

_SPANS = "array<struct<start:int,end:int,value:string>>"


def in_runs(items: Column) -> Column:
    """An array cut into arrays of RUN items. Folding each of them and then the few results keeps long arrays linear."""
    last = F.greatest(F.floor((F.size(items) - 1) / RUN), F.lit(0)).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda k: F.slice(items, k * RUN + 1, F.lit(RUN)))


def carried(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each of the integer ``values`` what those before it combine to, from 0 on; then what all do."""
    step = lambda done, x: F.concat(done, F.array(combine(F.element_at(done, -1), x)))
    return F.aggregate(values, F.array(F.lit(0)), step)


def pattern_spans(text: Column, pattern: str, keep: Callable[[Column], Column] = lambda value: F.lit(True)) -> Column:
    """Start, end and value of the matches to keep, leftmost first, without overlaps; code points, end exclusive."""
    # What lies between the matches and the matches themselves alternate, which gives the positions.
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("found"))
    span = lambda start, end, value: F.struct(start.alias("start"), end.alias("end"), value.alias("value"))

    def step(done: Column, part: Column) -> Column:
        at = done["at"] + F.length(part["gap"])
        end = at + F.length(part["value"])
        return F.struct(F.coalesce(end, at).alias("at"), F.when(part["value"].isNotNull() & keep(part["value"]),
                                                                      F.concat(done["found"], F.array(span(at, end, part["value"]))))
                        .otherwise(done["found"]).alias("found"))

    def placed(runs: Column) -> Column:
        shifted = lambda at: F.transform(runs, lambda run, k: F.transform(
            run["found"], lambda s: span(s["start"] + F.get(at, k), s["end"] + F.get(at, k), s["value"])))
        return F.flatten(let(carried(F.transform(runs, lambda run: run["at"]), lambda x, y: x + y), shifted))

    return let(F.transform(let(parts, in_runs), lambda run: F.aggregate(run, start, step)), placed)


def replaced(text: Column, spans: Column, fill: Callable[..., Column], rest: Callable[[Column], Column]) -> Column:
    """``text`` with ``fill(span, at, first, end)`` in place of each of the ``spans`` (in order of start).

    at: where the spans before it end; first, end: what it covers besides them. ``rest(n)`` stands for the last n
    characters of a span that reaches into the next run.
    """

    def run_text(runs: Column, covered: Column) -> Callable[[Column, Column], Column]:
        def one(run: Column, k: Column) -> Column:
            begin = F.when(k == 0, 0).otherwise(run[0]["start"])
            stop = F.coalesce(F.get(runs, k + 1)[0]["start"], F.length(text))
            first_at = F.greatest(begin, F.get(covered, k))  # a long span can cover whole runs

            def filled(own: Column) -> Column:  # positions count from the run's begin
                part = own["text"]

                def step(done: Column, s: Column) -> Column:
                    at = done["at"]
                    first, end = F.greatest(s["start"], at), F.greatest(s["end"], at)
                    new = fill(s, at, F.least(first, own["stop"]), F.least(end, own["stop"]))
                    return F.struct(end.alias("at"), F.concat(
                        done["out"], F.substring(part, at - own["begin"] + 1, first - at), new).alias("out"))

                return F.aggregate(run, F.struct(own["at"].alias("at"), rest(F.least(own["at"], own["stop"]) - own["begin"]).alias("out")), step,
                                   lambda d: F.concat(d["out"], F.substring(part, d["at"] - own["begin"] + 1, F.length(part))))

            return let(F.struct(F.substring(text, begin + 1, stop - begin).alias("text"), begin.alias("begin"),
                                stop.alias("stop"), first_at.alias("at")), filled)

        return one

    def joined(runs: Column) -> Column:
        ends = F.transform(runs, lambda run: F.array_max(F.transform(run, lambda s: s["end"])))
        return let(carried(ends, F.greatest), lambda covered: F.array_join(F.transform(runs, run_text(runs, covered)), ""))

    return F.when(F.size(spans) == 0, text).otherwise(let(in_runs(spans), joined))


def entity_spans(text: Column) -> Column:
    """The entities of a text in order: array of (start, rank, end, value), rank being the kind's place in KINDS."""
    digits = lambda x: F.regexp_replace(x["value"], "[^0-9]", "")
    checks = (
        (EMAIL, text.contains("@"), lambda x: F.lit(True)),
        (IP, text.rlike(r"[0-9]\.[0-9]"), lambda x: x["value"].rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")),
        (CARD, text.rlike(r"[0-9][\x20-]?[0-9][\x20-]?[0-9][\x20-]?[0-9]"),
         lambda x: (F.length(digits(x)) <= 19) & F.call_function("luhn_check", digits(x))),
        (PHONE, text.contains("+"), lambda x: F.length(digits(x)).between(9, 15)),
    )

    def of_kind(rank: int, pattern: str, may: Column, holds: Callable[[Column], Column]) -> Column:
        spans = F.filter(F.when(may, pattern_spans(text, pattern)).otherwise(F.array().cast(_SPANS)), holds)
        return F.transform(spans, lambda x: F.struct(x["start"].alias("start"), F.lit(rank).alias("rank"),
                                                     x["end"].alias("end"), x["value"].alias("value")))

    found = [of_kind(rank, *check) for rank, check in enumerate(checks)]
    return F.array_sort(F.concat(*found))


def entity_names(spans: Column) -> Column:
    """The different entities among ``spans``; spellings of one address or number have the same name."""
    return F.array_distinct(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(F.array(*map(F.lit, KINDS)), s["rank"] + 1),
        F.when(s["rank"] == 0, F.lower(s["value"])).when(s["rank"] == 1, s["value"])
        .otherwise(F.regexp_replace(s["value"], "[^0-9]", "")))))


def blanked(text: Column, spans: Column) -> Column:
    """``text`` with blanks in place of the ``spans`` (in order), so that everything else keeps its position."""
    return replaced(text, spans, lambda s, at, first, end: F.repeat(F.lit(" "), end - first), lambda n: F.repeat(F.lit(" "), n))


def revealing_terms(texts: DataFrame, threshold: float) -> DataFrame:
    """(digest, terms) of the texts that hold terms which reveal an entity.

    ``texts``: number, digest, entities and words of different texts. A term reveals an entity if their mutual information is at
    least ``threshold`` of the entity's information. Counts are numbers of texts; one that holds both can be enough.
    """
    n = texts.count()
    held = written(texts.select(F.explode("words").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n_term")), "words")
    frequent = held.where(F.col("n_term") * FREQUENT > n)
    # Entities that the same texts hold share their terms, so one of them is enough: a list of addresses stays linear.
    shown = texts.select("number", F.explode("entities").alias("entity"))
    entities = (shown.groupBy("entity").agg(F.count(F.lit(1)).alias("n_entity"), F.bit_xor(F.xxhash64("number")).alias("a"),
                                            F.bit_xor(F.xxhash64("number", F.lit(1))).alias("b"))
                .groupBy("n_entity", "a", "b").agg(F.min("entity").alias("entity")).select("entity", "n_entity"))
    information = F.log(F.lit(n) / F.col("n_entity"))
    # No more texts hold both than hold the entity, which rules out most frequent words before they are counted.
    possible = F.col("n_term").isNull() | (F.log(F.lit(n) / F.col("n_term")) >= threshold * information - 1e-9)
    pairs = (shown.join(entities, "entity").join(texts.select("number", "words"), "number")
             .select("entity", "n_entity", F.explode("words").alias("term"))
             .join(F.broadcast(frequent), "term", "left").where((information > 0) & possible)
             .groupBy("entity", "n_entity", "term").agg(F.count(F.lit(1)).alias("n_both")))
    shared = F.log(F.col("n_both") * F.lit(n) / (F.col("n_entity") * F.col("n_term")))
    terms = written(pairs.join(held, "term").where(shared >= threshold * information).select("term").distinct(), "revealing-terms")
    harmless = frequent.join(terms, "term", "left_anti").select("term")
    return (texts.select("number", F.explode("words").alias("term")).join(F.broadcast(harmless), "term", "left_anti")
            .join(terms, "term", "left_semi").groupBy("number").agg(F.collect_set("term").alias("terms"))
            .join(texts.select("number", "digest"), "number").select("digest", "terms"))


def sanitised(text: Column, spans: Column) -> Column:
    """``text`` with each of the ``spans`` (start, kind, end; in order) replaced by its general notion."""
    general = F.create_map(*(F.lit(x) for pair in GENERAL.items() for x in pair))
    # Of a span that begins within the one before, the rest goes too.
    return replaced(text, spans, lambda s, at, first, end: F.when(s["start"] < at, "").otherwise(general[s["kind"]]), lambda n: F.lit(""))


def personal_data(docs: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Entities and revealing terms of each row, and its text without them: doc_id, entities, terms, sanitised.

    entities: array of (start, rank, end, value) as in :func:`entity_spans`; terms: array of (start, end) of every place
    outside the entities where a term stands that reveals an entity of any row. Null and empty texts have neither;
    repeated rows have the same. Columns beyond doc_id and text are not used.
    """
    text = F.col("text")
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("digest", F.md5("text"))
    words = lambda rest: F.array_distinct(F.transform(
        F.array_distinct(F.regexp_extract_all(rest, F.lit(TERM), F.lit(0))), F.lower))
    parts = docs.select("digest", let(entity_spans(text), lambda s: F.struct(
        entity_names(s).alias("entities"), words(blanked(text, s)).alias("words"))).alias("f"))
    different = parts.select("digest", "f.entities", "f.words").dropDuplicates(["digest"])
    texts = written(different.withColumn("number", F.monotonically_increasing_id()), "texts")  # shorter than the digest
    marked = written(revealing_terms(texts, threshold), "marked")

    def places(spans: Column) -> Column:
        found = pattern_spans(blanked(text, spans), TERM, lambda value: F.array_contains("terms", F.lower(value)))
        return F.when(F.col("terms").isNull(), F.array().cast(_SPANS)).otherwise(found)

    found = docs.join(marked, "digest", "left").select("doc_id", "text", let(entity_spans(text), lambda s: F.struct(
        s.alias("entities"), F.transform(places(s), lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end")))
        .alias("terms"))).alias("f"))
    found = found.select("doc_id", "text", "f.entities", "f.terms")
    span = lambda s, kind: F.struct(s["start"].alias("start"), kind.alias("kind"), s["end"].alias("end"))
    spans = F.array_sort(F.concat(
        F.transform("entities", lambda s: span(s, F.element_at(F.array(*map(F.lit, KINDS)), s["rank"] + 1))),
        F.transform("terms", lambda s: span(s, F.lit("term")))))
    return found.select("doc_id", "entities", "terms", sanitised(text, spans).alias("sanitised"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and spans of personal data in every document of a data folder."""
    found = personal_data(read_table(spark, folder, "documents"))
    kind = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["rank"] + 1)
    show = lambda kind, s: F.concat_ws(":", kind, s["start"], s["end"])
    count = lambda r: F.size(F.filter("entities", lambda s: s["rank"] == r)).cast("long")
    every = F.array_sort(F.concat(
        F.transform("entities", lambda s: F.struct(s["start"].alias("start"), s["rank"].alias("rank"), show(kind(s), s).alias("shown"))),
        F.transform("terms", lambda s: F.struct(s["start"].alias("start"), F.lit(len(KINDS)).alias("rank"),
                                                show(F.lit("term"), s).alias("shown")))))
    base = F.array_join(F.transform("entities", lambda s: show(kind(s), s)), ",")
    return found.select("doc_id", *(count(r).alias(f"n_{k}") for r, k in enumerate(KINDS)),
                        F.sha2(base, 256).alias("base_sha256"),
                        F.array_join(F.transform(every, lambda s: s["shown"]), ",").alias("spans"))

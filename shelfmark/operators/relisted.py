"""Find products that come back under a new id, by the words of their titles.

Titles are compared as sets of words. Comparing every new title with every known
one is out of reach. Short titles are looked up by all the sets of words that they
could share with a similar one; of the known titles with such a set and the same
length only the smallest id is needed, so common words cost nothing extra. Where one
of two titles is long, they are looked up by their rarest words: if two sets are
similar enough, they share one of the rarest words of each, as many as the wanted
similarity leaves room to miss. Products with the same words are merged first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions import sql_fragments as sf
from shelfmark.session import checkpoint_root

#: One or more characters of white space, as Unicode defines it.
UNICODE_SPACE = r"(?U)\s+"
#: Words of a short title, at most; it has up to 2 ** SHORT sets of words.
SHORT = 10


def title_words(title: Column) -> Column:
    """The distinct words of a title in lower case, sorted."""
    return F.array_sort(F.array_distinct(F.array_remove(F.split(F.lower(title), UNICODE_SPACE), "")))


def _word_sets(product: DataFrame) -> DataFrame:
    """(id_product, words) of the titles that have words."""
    return product.select("id_product", title_words(F.col("title")).alias("words")).where(F.size("words") > 0)


def _rarest_words(sets: DataFrame, least: float) -> DataFrame:
    """``sets`` (words, ranked: their frequency and the word) with ``rare``: the words by which a set has to be found.

    A set of n words shares at least ``least`` * n of them with any set that is similar enough, so one of the
    others plus one is shared.
    """
    n = F.size("words")
    shared = F.ceil(least * n - F.lit(1e-9)).cast("int")
    return sets.withColumn("rare", F.slice(F.transform("ranked", lambda x: x["word"]), F.lit(1), n - shared + 1))


def _best_short(sides: DataFrame, least: float) -> DataFrame:
    """(words, similarity, id_known): for short new titles, the best of the known titles that are short too.

    The words that two titles share are a set of both. Any smaller set gives them a similarity that is too low, so the
    highest one is right.
    """
    sets = (sides.where(F.size("words") <= SHORT).withColumn("n", F.size("words"))
            .withColumn("mask", F.explode(F.expr(f"filter(sequence(1, cast(pow(2, n) AS int) - 1), "
                                                 f"x -> bit_count(x) >= {least} * n - 1e-9)")))
            .select("words", "id_known", "n", F.expr("bit_count(mask)").alias("both"),
                    F.expr("concat_ws(' ', filter(words, (word, i) -> getbit(mask, i) = 1))").alias("shared")))
    there = (sets.where("id_known IS NOT NULL").groupBy("shared", F.col("n").alias("m"))
             .agg(F.min("id_known").alias("id_known")))
    similarity = F.col("both") / (F.col("n") + F.col("m") - F.col("both"))
    return (sets.where("id_known IS NULL").drop("id_known").join(there, "shared")
            .select("words", similarity.alias("similarity"), "id_known").where(F.col("similarity") >= least))


def match_titles(new: DataFrame, known: DataFrame, least: float = 0.6) -> DataFrame:
    """(id_product, id_known, similarity): the known product whose title is most like that of each new product.

    Both have id_product and title. The similarity is the number of words in both titles, divided by the number of
    words in at least one; pairs below ``least`` are left out, ties go to the smallest id. Products without a title
    or without words in it match nothing, and a product with several titles matches by the best of them.
    """
    checkpoint_root(new.sparkSession)
    new = _word_sets(new).checkpoint()
    known = _word_sets(known).groupBy("words").agg(F.min("id_product").alias("id_known"))
    sides = (new.select("words", F.lit(None).cast("long").alias("id_known")).distinct()
             .unionByName(known.select("words", F.col("id_known").cast("long")))).checkpoint()
    # A title that is similar to a long one has nearly as many words.
    word = sides.where(F.size("words") >= least * (SHORT + 1) - 1e-9).select("words", "id_known", F.explode("words").alias("word"))
    frequency = word.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    ranked = (word.join(frequency, "word").groupBy("words", "id_known")
              .agg(F.array_sort(F.collect_list(F.struct("n", "word"))).alias("ranked")))
    found_by = (_rarest_words(ranked, least).select("words", "id_known", "rare", F.explode("rare").alias("word")).checkpoint())

    asked = found_by.where("id_known IS NULL").select("word", "words", "rare")
    there = found_by.where("id_known IS NOT NULL").select(
        "word", "id_known", F.col("words").alias("known_words"), F.col("rare").alias("known_rare"))
    n, m = F.size("words"), F.size("known_words")
    both = F.size(F.array_intersect("words", "known_words"))
    similarity = both / (n + m - both)
    pairs = (asked.join(there.where(m > SHORT), "word")
             .unionByName(asked.where(n > SHORT).join(there.where(m <= SHORT), "word")))
    best = (pairs.where((n >= least * m - 1e-9) & (m >= least * n - 1e-9))
            .where(F.get(F.array_intersect("rare", "known_rare"), F.lit(0)) == F.col("word"))  # once for each pair
            .select("words", similarity.alias("similarity"), "id_known").where(F.col("similarity") >= least)
            .unionByName(_best_short(sides, least))
            .groupBy("words").agg(F.max(F.struct("similarity", (-F.col("id_known")).alias("at"))).alias("best")))
    return (new.join(best, "words").groupBy("id_product").agg(F.max("best").alias("best"))
            .select("id_product", (-F.col("best.at")).alias("id_known"), F.col("best.similarity").alias("similarity")))


# ---------------------------------------------------------------- the same result in SQL

_SPACE = r"[\s\v\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
_WORDS = f"list_distinct(list_filter(string_split_regex(lower(title), '{_SPACE}'), lambda x: x <> ''))"

MATCH_RELISTED_PRODUCTS_SQL = sf.RECORD_ATTRIBUTES_CTE + f""",
new AS (
  SELECT id_product, {_WORDS} AS words
  FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY id_product ORDER BY record_no) AS rn
        FROM records WHERE id_product IS NOT NULL)
  WHERE rn = 1 AND id_product NOT IN (SELECT id_product FROM stg_product)
), known AS (SELECT id_product AS id_known, {_WORDS} AS words FROM stg_product),
pairs AS (
  SELECT id_product, id_known, len(list_intersect(n.words, k.words)) AS shared, len(n.words) + len(k.words) AS total
  FROM new n, known k WHERE len(n.words) > 0 AND len(k.words) > 0
)
SELECT id_product, id_known, shared / (total - shared) AS similarity
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY id_product ORDER BY shared / (total - shared) DESC, id_known) AS rn
      FROM pairs WHERE shared / (total - shared) >= 0.6)
WHERE rn = 1"""

"""From raw documents to training tokens: clean, drop copies, mix the sources, encode.

Each stage takes what the one before it kept and is written before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.byte_bpe import encoded
from shelfmark.llm.common import written
from shelfmark.llm.exact_dedup import drop_exact_duplicates
from shelfmark.llm.mixing import mix_documents
from shelfmark.llm.quality_rules import clean_documents
from shelfmark.llm.simhash import drop_near_duplicates


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without their bad lines."""
    return clean_documents(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each text."""
    return drop_exact_duplicates(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each group of near-duplicates: shingles of three words, two bits apart at most."""
    return drop_near_duplicates(docs, shingle=3, radius=2)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the weights of their sources ask for."""
    return mix_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document of the mix, and the SHA-256 of the text that they decode to."""
    return encoded(docs, decode=True).select("doc_id", "ids", F.sha2("bytes", 256).alias("decoded_sha256"))


STAGES = [("quality rules", quality), ("exact copies", exact_copies), ("near copies", near_copies),
          ("mix", mix), ("tokens", tokens)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; the last one's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

"""From raw documents to training batches.

Each stage takes (spark, documents, folder) and returns the documents that it
keeps, with the columns of the documents table; the last returns batches.
Stages are written to the shared folder one by one, so a stage reads what the
one before has stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statline.llm import language, lines, mixing, packing, simhash
from statline.llm.text import free_name
from statline.session import stored


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that their labels make known; the others hold no letters, or are in another or too mixed to name."""
    return language.keep_known_languages(docs, language.fit_language_model(docs))


def unrepeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that an earlier one has; those with no word left go."""
    dropped = free_name(docs, "n_dropped")
    left = lines.drop_repeated_lines(docs, counts=(free_name(docs, "n_lines"), dropped))
    left = left.filter(F.col(dropped).eqNullSafe(0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return left.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near duplicates."""
    return simhash.one_of_each(docs, shingle_words=4, distance=4).select(*docs.columns)


def weighted_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in the numbers that bring every source to its target share of words."""
    return mixing.mixed_documents(docs)


def training_batches(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document's batch of similar lengths."""
    return packing.pack_documents(docs)


STAGES = [
    ("name languages", known_languages),
    ("drop repeated lines", unrepeated_lines),
    ("drop near duplicates", distinct_documents),
    ("mix sources", weighted_sources),
    ("pack batches", training_batches),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the batches."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

"""The corpus operators applied to stored tables, each a function of (spark, folder).

The folder holds documents.parquet, labels.parquet and embeddings.parquet.
Where an operator returns texts or trees, the query returns their digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statline.llm import embeddings, language, lines, mixing, packing, passages, personal_data, ranking, simhash, token_files, toxicity, whitening
from statline.llm.text import training_row
from statline.session import run_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a weighted mix of sources takes from each document, repeats counted."""
    mix = mixing.mix_sources(_table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"), "source")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints are linked by steps of at most 4 bits."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=4, distance=4)
    return found.withColumn("fingerprint", simhash.hex_digits(F.col("fingerprint")))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that a document is toxic, learned from four of five folds of the labelled ones."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    trained_on = training_row(F.col("doc_id"), folds=5, held_out=0)
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels.filter(trained_on)))
    return scored.select("doc_id", (~trained_on).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines each document loses because an earlier one has them, and the digest of what is left."""
    left = lines.drop_repeated_lines(_table(spark, folder, "documents"), least_length=10)
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2(text, 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two of three folds of the documents."""
    docs = _table(spark, folder, "documents")
    trained_on = training_row(F.col("doc_id"), folds=3, held_out=1)
    named = language.identify_language(docs, language.fit_language_model(docs.filter(trained_on)))
    return named.select("doc_id", (~trained_on).alias("held_out"), "lang_pred", "score", "rejected")


def length_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Batch, place and padded length of every document."""
    return packing.pack_documents(_table(spark, folder, "documents"))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words each document loses because an earlier one has the same 50 in a row, and the digest of what is left."""
    left = passages.remove_repeated_passages(_table(spark, folder, "documents"), window=50)
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def _listed(spans: Column) -> Column:
    """kind:start:end of every span, comma-joined, by start, then kind."""
    order = F.array(*[F.lit(k) for k in personal_data.KINDS])
    keyed = F.transform(spans, lambda s: F.struct(s["start"], F.array_position(order, s["kind"]).alias("turn"), s["end"], s["kind"]))
    return F.array_join(F.transform(F.array_sort(keyed), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def documents_with_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of e-mail and IP addresses, card and phone numbers in every document."""
    docs = _table(spark, folder, "documents")
    found = personal_data.find_personal_data(docs, personal_data.fit_field(docs))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[count(k) for k in personal_data.KINDS],
        F.sha2(_listed(F.col("found")).cast("binary"), 256).alias("base_sha256"),
        _listed(F.concat("found", "added")).alias("spans"),
        F.size("added").cast("long").alias("n_added"),
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings of one label with a cosine of 0.98 or more."""
    return embeddings.near_duplicates(_table(spark, folder, "embeddings"), least_cosine=0.98)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the 16 strongest principal components, scaled to variance 1."""
    white = whitening.whitened_embeddings(_table(spark, folder, "embeddings"), components=16)
    return white.withColumn("deviation", F.col("deviation").cast("long"))


def documents_for_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents whose terms match each benchmark item best."""
    return ranking.rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), most=10)


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to files, and report what the files hold of each document.

    The tokenizer's definition is in the folder that TOKENIZER_DIR names.
    """
    docs, written = _table(spark, folder, "documents"), run_dir(spark, "token-files")
    token_files.write_token_files(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", end_id=2, folder=written)
    copies = F.explode(F.sequence(F.lit(0), F.col("count").cast("int") - 1)).alias("copy")
    keys = docs.groupBy("doc_id").count().select("doc_id", copies)
    n_tokens = (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    return token_files.read_documents(spark, written, keys).select("doc_id", "start", n_tokens, F.crc32("ids").alias("ids_crc32"))

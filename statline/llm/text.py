"""What several corpus operators share: words, document ids and Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statline.session import stored

#: A word is a run of characters other than ASCII white space; bytes.split() cuts UTF-8 text the same way.
WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = " \t\n\x0b\f\r"


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def ascii_lower(text: Column) -> Column:
    """A-Z to lower case, every other letter unchanged."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))


def training_row(doc_id: Column, folds: int, held_out: int) -> Column:
    """False for the fold of documents (CRC-32 of the id's digits) that is kept from training."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds)) != held_out


def free_name(df: DataFrame, name: str) -> str:
    """The name, with as many underscores before it as it takes to be no column of `df`."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def map_batches(
    df: DataFrame, rows: Callable[[pa.RecordBatch], pa.RecordBatch | Iterable[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Apply a function of one Arrow batch to every batch, inside Spark's tasks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = rows(batch)
            yield from [out] if isinstance(out, pa.RecordBatch) else out

    return df.mapInArrow(run, schema)


def labelled_sample(rows: DataFrame, texts: DataFrame, label: str, per_label: int) -> DataFrame:
    """(doc_id, label, text as bytes) of at most `per_label` documents of each label, for fitting.

    `rows` has (doc_id, label), `texts` (doc_id, text).  The documents with
    the smallest hashes of their ids are chosen, so reruns agree.  The
    choice is made on ids alone, and its size is bounded, so it is broadcast
    to where the texts are read.  Of repeated ids one row is used.
    """
    clean = rows.filter(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    single = clean.groupBy("doc_id").agg(F.max(label).alias(label))
    counts = stored(single.groupBy(label).agg(F.count(F.lit(1)).alias("n")), "label-counts")
    # The ids of a common label must not meet in one task; labels are nearly always few.
    counts = F.broadcast(counts) if counts.count() <= 100_000 else counts
    place = F.xxhash64("doc_id")
    # Of a common label only the smallest hashes, about four times the number wanted, are ranked.
    low = single.join(counts, label).filter(place / 2.0**64 + 0.5 < F.lit(4.0 * per_label + 100) / F.col("n")).drop("n")
    order = Window.partitionBy(label).orderBy(place, "doc_id")
    chosen = low.withColumn("turn", F.row_number().over(order)).filter(F.col("turn") <= per_label).drop("turn")
    found = texts.select("doc_id", F.col("text").cast("binary").alias("text")).filter("text IS NOT NULL")
    return found.join(F.broadcast(chosen), "doc_id").select("doc_id", label, "text")


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """From batches sorted by a column: tables that end where a group ends."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]).combine_chunks() if rest is not None and rest.num_rows else table
        if table.num_rows:
            keys = table[key].to_numpy()
            whole = int(np.searchsorted(keys, keys[-1]))
            if whole:
                yield table.slice(0, whole)
            rest = table.slice(whole)
    if rest is not None and rest.num_rows:
        yield rest

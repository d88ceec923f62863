"""Rank documents for search items by weighted terms, without scoring every pair.

A document's impact vector says how much each term counts in it, an item's
vector how often it asks for a term; the score is their product, weighted by
how rare the terms are.  Only terms that some item has are kept.  Documents
are taken in buckets from the longest vector to the shortest, and an item
needs a bucket only if the product of the lengths (Cauchy-Schwarz) can reach
its tenth best score so far.  Inside a bucket, its heaviest terms are looked
up first: they and the length of what is left bound every document's score.
Whoever may still get in is scored exactly, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from heapq import nsmallest
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from statline.llm.text import map_batches
from statline.session import stored

#: Lower case for A-Z, a blank for every other ASCII character that is no digit or letter.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Room for rounding in the bounds, which are computed in double precision.
SLACK = 1 + 1e-9


def text_terms(text: bytes) -> list[bytes]:
    """Runs of ASCII letters and digits and of all other characters beyond ASCII."""
    return text.translate(TERM_BYTES).split()


@dataclass
class Item:
    """An item's terms, those that add most first, and its best documents so far.

    `asks` holds how often it has each term times the term's weight, `roots` the
    roots of those weights, and `rest` the lengths of its vector from each term on.
    Only scores of `enough` or more matter.
    """

    terms: np.ndarray
    asks: np.ndarray
    roots: np.ndarray
    rest: np.ndarray
    enough: int = 1
    best: list = field(default_factory=list)


def weigh_item(terms: np.ndarray, counts: np.ndarray, weights: np.ndarray) -> Item:
    """An item from its terms and their counts; `weights` are the whole vocabulary's."""
    own = counts * np.sqrt(weights[terms])
    order = np.argsort(-own, kind="stable")[: np.count_nonzero(own)]
    rest = np.sqrt(np.r_[np.cumsum(own[order][::-1] ** 2)[::-1], 0])
    terms, counts = terms[order], counts[order]
    return Item(terms, counts * weights[terms], np.sqrt(weights[terms]), rest)


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(doc_id, tie, n, terms, counts): a document's number of terms, and those of the vocabulary with their counts."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes, terms, counts = [], [], []
        for text in batch["text"].to_pylist():
            words = text_terms(text or b"")
            known = np.array([t for w in words if (t := vocabulary.get(w)) is not None], np.int32)
            own, times = np.unique(known, return_counts=True)
            sizes.append(len(words))
            terms.append(own)
            counts.append(times)
        lists = {"terms": pa.array(terms, pa.list_(pa.int32())), "counts": pa.array(counts, pa.list_(pa.int64()))}
        return pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "tie": batch["tie"], "n": pa.array(sizes, pa.int64())} | lists)

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.xxhash64("text").alias("tie"), F.col("text").cast("binary").alias("text"))
    return map_batches(texts, count, f"doc_id {kind}, tie long, n long, terms array<int>, counts array<long>")


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All entries of a list column, and where each row's begin and the last one's end."""
    ends = np.cumsum(np.r_[0, column.value_lengths().to_numpy(zero_copy_only=False)])
    return column.flatten().to_numpy(zero_copy_only=False), ends.astype(np.int64)


def impact_vectors(counted: DataFrame, weights: np.ndarray, documents: int, all_terms: int) -> DataFrame:
    """(doc_id, tie, length, terms, impacts): the impact of each term, longest vectors first in each partition."""

    def impacts(batch: pa.RecordBatch) -> pa.RecordBatch:
        (terms, ends), times = _flat(batch["terms"]), _flat(batch["counts"])[0]
        level = 25 + 75 * np.repeat(batch["n"].to_numpy(), np.diff(ends)) * documents // all_terms
        impact = 10**9 * times // (1000 * times + 8 * level)
        squares = weights[terms] * impact.astype(float) ** 2
        length = np.sqrt(np.add.reduceat(squares, ends[:-1])) if len(terms) else np.zeros(0)
        lists = {"terms": batch["terms"], "impacts": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(impact, pa.int64()))}
        return pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "tie": batch["tie"], "length": length} | lists)

    kind = counted.schema["doc_id"].dataType.simpleString()
    some = counted.filter(F.size("terms") > 0)
    found = map_batches(some, impacts, f"doc_id {kind}, tie long, length double, terms array<int>, impacts array<long>")
    return found.sortWithinPartitions(F.desc("length"))


def search_bucket(bucket: pa.RecordBatch, items: list[Item], size: int, most: int) -> None:
    """Take a bucket's documents into the items' best `most`; `size` is that of the vocabulary."""
    (terms, ends), impacts = _flat(bucket["terms"]), _flat(bucket["impacts"])[0]
    length = bucket["length"].to_numpy()
    longest = length.max() * SLACK
    held = np.diff(ends)
    rows = np.repeat(np.arange(len(length)), held)
    by_term = np.argsort(terms, kind="stable")
    starts = np.searchsorted(terms[by_term], np.arange(size + 1))
    asks = np.zeros(size, np.int64)
    for item in items:
        enough = max(item.enough, -item.best[-1][0]) if len(item.best) == most else item.enough
        # A document without any of the first terms is too short to get there by the others.
        first = int((item.rest[:-1] * longest >= enough).sum())
        if not first:
            continue
        at = [by_term[starts[t] : starts[t + 1]] for t in item.terms[:first]]
        places, times = np.concatenate(at), [len(a) for a in at]
        impact = impacts[places].astype(float)
        found = np.bincount(rows[places], np.repeat(item.asks[:first], times) * impact, len(length))
        seen = np.bincount(rows[places], (np.repeat(item.roots[:first], times) * impact) ** 2, len(length))
        others = np.sqrt(np.maximum(length**2 * SLACK - seen, 0)) * item.rest[first]
        able = np.flatnonzero((found > 0) & ((found + others) * SLACK >= enough))
        if not len(able):
            continue
        asks[item.terms] = item.asks
        begin = np.cumsum(held[able]) - held[able]
        entries = np.repeat(ends[able] - begin, held[able]) + np.arange(held[able].sum())
        scores = np.add.reduceat(asks[terms[entries]] * impacts[entries], begin)
        asks[item.terms] = 0
        good = scores >= enough
        chosen = pa.array(able[good])
        ids, ties = (bucket[c].take(chosen).to_pylist() for c in ("doc_id", "tie"))
        ranked = ((-s, i is None, i, t) for s, i, t in zip(scores[good].tolist(), ids, ties))
        item.best = nsmallest(most, [*item.best, *ranked])


def _search(vectors: DataFrame, items: list[Item], size: int, most: int, bucket_rows: int) -> DataFrame:
    """(item, doc_id, tie, score): the best documents that each task finds for every item (its place in the list)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, bucket_rows):
                search_bucket(batch.slice(at, bucket_rows), items, size, most)
        rows = [(place, i, tie, -s) for place, item in enumerate(items) for s, _, i, tie in item.best]
        if rows:
            columns = dict(zip(("item", "doc_id", "tie", "score"), map(list, zip(*rows))))
            yield pa.RecordBatch.from_pydict(columns, schema=pa.schema([("item", pa.int64()), ("doc_id", id_kind), ("tie", pa.int64()), ("score", pa.int64())]))

    kind = vectors.schema["doc_id"].dataType
    id_kind = to_arrow_type(kind)
    return vectors.mapInArrow(run, f"item long, doc_id {kind.simpleString()}, tie long, score long")


def _ranked(found: DataFrame, most: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"), "tie")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)


def _rank_block(docs: DataFrame, texts: list[bytes], most: int, bucket_rows: int) -> DataFrame:
    """(item, rank, doc_id, score) for a bounded block of items, given by their texts."""
    words = [text_terms(t) for t in texts]
    vocabulary = {w: i for i, w in enumerate(sorted({w for own in words for w in own}))}
    counted = stored(term_counts(docs, vocabulary), "term-counts")
    documents, all_terms = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(vocabulary), np.int64)
    for term, held_by in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = floor(1000 * log((2 * documents + 2) / (2 * held_by + 1)))
    items = [weigh_item(*np.unique(np.array([vocabulary[w] for w in own], int), return_counts=True), weights) for own in words]
    vectors = stored(impact_vectors(counted, weights, documents, all_terms), "impact-vectors")
    # The longest vectors of all set the scores to beat, then every task searches its own buckets.
    cut = (vectors.approxQuantile("length", [1 - 1 / 32], 0.01) or [0.0])[0]
    longest = stored(_ranked(_search(vectors.filter(F.col("length") >= cut), items, len(vocabulary), most, bucket_rows), most), "longest-vectors")
    for item, score in longest.filter(F.col("rank") == most).select("item", "score").collect():
        items[item].enough = max(score, 1)
    others = _search(vectors.filter(F.col("length") < cut), items, len(vocabulary), most, bucket_rows)
    return _ranked(longest.drop("rank").unionByName(others), most).select("item", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, most: int = 10, block_bytes: int = 8 << 20, bucket_rows: int = 2048) -> DataFrame:
    """(item_id, rank, doc_id, score): each item's `most` best documents with a score above 0.

    `docs` needs doc_id and text, `items` item_id and text.  Equal scores rank
    by doc_id, rows without an id last.  Null and texts without terms neither
    find nor are found.  A repeated item row counts once; different texts of
    one item_id are ranked each on its own, as are rows that share a doc_id.

    Items are searched in blocks of about `block_bytes` of text, each with a
    pass over the documents, so any number of items fits.
    """
    single = items.select("item_id", F.col("text").cast("binary").alias("text")).filter("text IS NOT NULL").distinct()
    total = single.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks, out = total // block_bytes + 1, None
    spark, kind = docs.sparkSession, items.schema["item_id"].dataType.simpleString()
    for block in range(blocks):
        rows = single.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)], f"item long, item_id {kind}")
        found = _rank_block(docs, [bytes(r["text"]) for r in rows], most, bucket_rows)
        named = found.join(names, "item").select("item_id", "rank", "doc_id", "score")
        out = named if out is None else out.unionByName(named)
    return out

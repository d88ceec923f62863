"""Batches of documents of similar length, with as little padding as possible.

Documents are padded to the upper bound of their length bucket.  The bounds
are chosen by dynamic programming over the histogram of all lengths, so that
the padding is the least that so many buckets allow.  Inside a bucket,
documents fill batches up to a budget of padded tokens.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statline.llm.text import word_count
from statline.session import stored

#: Lengths up to 2^7 are told apart one by one, longer ones by their first 8 binary digits.
LENGTH_BITS = 7
SLICE_ROWS = 100_000


def length_class(length: Column) -> Column:
    """The largest length with the same first 8 binary digits: under 1% above, 128 classes for each doubling."""
    spare = F.greatest(F.floor(F.log2(F.greatest(length, F.lit(1)) + 0.5)) - LENGTH_BITS, F.lit(0)).cast("int")
    width = F.pow(F.lit(2.0), spare).cast("long")
    return F.floor(length / width).cast("long") * width + width - 1


def best_bounds(longest: np.ndarray, documents: np.ndarray, buckets: int) -> list[int]:
    """Bucket bounds with the least padding, from each length class's longest length and document count.

    Padding to a bound costs the bound for each document below it, less the
    documents' own lengths, which no choice changes.  least[j] is the lowest
    cost of the first j classes in the buckets so far.
    """
    n = len(longest)
    if not n:
        return []
    upto = np.concatenate([[0], np.cumsum(documents)]).astype(float)
    least, chosen = np.concatenate([[0.0], np.full(n, np.inf)]), []
    for _ in range(min(buckets, n)):
        following, cut = np.full(n + 1, np.inf), np.zeros(n + 1, int)
        for j in range(1, n + 1):
            cost = least[:j] + longest[j - 1] * (upto[j] - upto[:j])
            cut[j] = cost.argmin()
            following[j] = cost[cut[j]]
        least = following
        chosen.append(cut)
    bounds, j = [], n
    for cut in reversed(chosen):
        bounds.append(int(longest[j - 1]))
        j = cut[j]
    return sorted(bounds)


def pack_documents(docs: DataFrame, budget: int = 65_536, buckets: int = 16) -> DataFrame:
    """(doc_id, n_tokens, padded_tokens, batch, place): every row's batch and its place in it.

    Tokens are words.  A batch holds documents of one bucket, `budget` padded
    tokens at most, or one longer document; every batch but a bucket's last
    is full.  Null and empty texts have length 0 and are padded like others.
    Documents of a bucket follow the order of a hash of their ids.  Their
    numbers come from counts of slices of that order, so no bucket has to fit
    into one task; rows that repeat an id may trade places in a rerun.
    """
    sized = stored(
        docs.select("doc_id", word_count(F.col("text")).alias("n_tokens"), F.xxhash64("doc_id").alias("turn")), "lengths"
    )
    histogram = (
        sized.groupBy(length_class(F.col("n_tokens")).alias("class"))
        .agg(F.max("n_tokens").alias("longest"), F.count(F.lit(1)).alias("documents"))
        .orderBy("class")
        .collect()  # 128 rows for each doubling of the longest length
    )
    counts = np.array([r["documents"] for r in histogram], np.int64)
    bounds = best_bounds(np.array([r["longest"] for r in histogram], np.int64), counts, buckets)
    bits = int(counts.sum() // SLICE_ROWS).bit_length()
    padded = F.element_at(F.filter(F.array(*[F.lit(b).cast("long") for b in bounds or [0]]), lambda b: b >= F.col("n_tokens")), 1)
    # The first bits of the hash, from the smallest to the largest.
    cut = F.shiftright("turn", 63 - bits) if bits else F.lit(0).cast("long")
    placed = sized.withColumn("padded_tokens", padded).withColumn("slice", cut)
    sizes = placed.groupBy("padded_tokens", "slice").agg(F.count(F.lit(1)).alias("rows"))
    earlier = Window.partitionBy("padded_tokens").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored(
        sizes.select("padded_tokens", "slice", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("offset")), "slice-offsets"
    )
    own = F.row_number().over(Window.partitionBy("padded_tokens", "slice").orderBy("turn", "doc_id")) - 1
    fitting = F.greatest(F.floor(F.lit(budget) / F.greatest("padded_tokens", F.lit(1))), F.lit(1))
    number = F.col("own") + F.col("offset")
    return (
        placed.withColumn("own", own)
        .join(offsets, ["padded_tokens", "slice"])
        .select(
            "doc_id",
            "n_tokens",
            "padded_tokens",
            F.concat_ws("-", "padded_tokens", F.floor(number / fitting)).alias("batch"),
            F.pmod(number, fitting).cast("int").alias("place"),
        )
    )

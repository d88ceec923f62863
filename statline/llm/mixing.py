"""Mix sources to target weights.

Every source gets a share of the words by its weight and gives whole
documents, some of them repeated, until the share is used up.  Which
documents go into the last, partial pass over a source is decided by a
threshold on a hash of the id: histograms of words by source and hash bucket
place the threshold, finer histograms of the one bucket that holds it place
it exactly, and documents are then filtered by it.  Nothing is sorted, and
only counts by source and bucket move between tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statline.llm.text import free_name, word_count
from statline.session import stored

HASH_BITS = 60
LEVEL_BITS = 12


def _place(doc_id: Column) -> Column:
    """The document's place in [0, 2^60): the same in every run."""
    return F.shiftrightunsigned(F.xxhash64(doc_id), 64 - HASH_BITS)


def document_sizes(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size in words) of every document; a null text has none."""
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), most_passes: int = 3) -> DataFrame:
    """(source, source_size, target): words to take from each source.

    Sources in code-point order, null last, take the weights in turn and
    share the words of all documents.  No target exceeds `most_passes` times
    its source; what a full source leaves is shared by weight among the rest.
    With the sources ordered by how soon they fill up, the shared level of
    words per weight is known from running sums, so no rounds are needed.
    Works on one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")))
        .withColumn("most", F.col("source_size") * most_passes)
    )
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    fuller = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(fuller), F.lit(0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(fuller), F.lit(0.0))
    )
    return sources.withColumn("level", level).select(
        "source",
        "source_size",
        F.least(F.col("most").cast("double"), F.max("level").over(everything) * F.col("weight")).alias("target"),
    )


def mixing_plan(sizes: DataFrame, targets: DataFrame, most_passes: int = 3) -> DataFrame:
    """(source, source_size, target, passes, below): how often each source is taken whole,
    and the hash place below which its documents are taken once more.

    The document at the threshold is taken if that brings the source nearer
    to its target, so a source misses it by at most half of one document.
    Copies of one id share a place and are taken or left together.
    """
    size = F.col("source_size")
    passes = F.when(size > 0, F.least(F.floor(F.col("target") / size), F.lit(most_passes))).otherwise(0)
    plan = stored(
        targets.withColumn("passes", passes.cast("long")).withColumn(
            "room", F.greatest(F.col("target") - F.col("passes") * size, F.lit(0.0))
        ),
        "mix-targets",
    )
    edge = plan.select("source", "room", F.lit(0).cast("long").alias("bucket"), F.lit(2).cast("long").alias("members"))
    for left in range(HASH_BITS - LEVEL_BITS, -1, -LEVEL_BITS):
        inside = sizes.withColumn("place", _place(F.col("doc_id"))).alias("d").join(
            edge.alias("e"),
            F.col("d.source").eqNullSafe(F.col("e.source"))
            & (F.shiftright("d.place", left + LEVEL_BITS) == F.col("e.bucket")),
        )
        histogram = inside.groupBy("d.source", "e.room", F.shiftright("d.place", left).alias("bucket")).agg(
            F.sum("d.size").alias("words"), F.count(F.lit(1)).alias("members")
        )
        so_far = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
        edge = stored(
            histogram.withColumn("upto", F.sum("words").over(so_far))
            .filter((F.col("upto") > F.col("room")) & (F.col("upto") - F.col("words") <= F.col("room")))
            .select("source", (F.col("room") - F.col("upto") + F.col("words")).alias("room"), "bucket", "words", "members"),
            "mix-edges",
        )
        if not edge.filter("members > 1").take(1):
            break
    nearer_with = (F.col("e.room") * 2 > F.col("e.words")).cast("long")
    return plan.alias("p").join(edge.alias("e"), F.col("p.source").eqNullSafe(F.col("e.source")), "left").select(
        "p.source",
        "p.source_size",
        "p.target",
        "p.passes",
        F.coalesce(F.shiftleft(F.col("e.bucket") + nearer_with, left), F.lit(0)).alias("below"),
    )


def times_taken(doc_id: Column, passes: Column, below: Column) -> Column:
    """How often the mix takes a document."""
    return passes + (_place(doc_id) < below).cast("long")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most_passes: int = 3) -> DataFrame:
    """(doc_id, source, size, source_size, target, times): the part of every document in the mix.

    `docs` needs doc_id, source and text; other columns are not read.  All
    rows return, also those taken 0 times.  A null source is a source of its
    own, a null or empty text has size 0, and an empty table gives no rows.
    """
    sizes = stored(document_sizes(docs), "mix-sizes")
    plan = stored(mixing_plan(sizes, source_targets(sizes, weights, most_passes), most_passes), "mix-plan")
    return sizes.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")), "left").select(
        "d.doc_id",
        "d.source",
        "d.size",
        "p.source_size",
        "p.target",
        times_taken(F.col("d.doc_id"), F.col("p.passes"), F.col("p.below")).alias("times"),
    )


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most_passes: int = 3) -> DataFrame:
    """The documents of the mix, whole rows, one row for each time a document is taken."""
    sizes = stored(document_sizes(docs), "mix-sizes")
    plan = stored(mixing_plan(sizes, source_targets(sizes, weights, most_passes), most_passes), "mix-plan")
    times = times_taken(F.col("d.doc_id"), F.col("p.passes"), F.col("p.below"))
    turn = free_name(docs, "turn")
    return (
        docs.alias("d")
        .join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")))
        .filter(times > 0)
        .select("d.*", F.explode(F.sequence(F.lit(1).cast("long"), times)).alias(turn))
        .drop(turn)
    )

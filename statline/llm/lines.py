"""Drop lines that other documents have already.

A line is known by its key: the line without white space at its ends, A-Z in
lower case.  Lines are told apart by 128 bits of hashes of their keys, and
only those hashes, ids and positions move between tasks; the texts move once,
to meet the positions that they lose.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statline.llm.text import WHITE_SPACE, ascii_lower
from statline.session import stored


def text_lines(text: Column) -> Column:
    """The lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_keys(docs: DataFrame, least_length: int) -> DataFrame:
    """(doc_id, version, pos, a, b): every line whose key is long enough, with the key's hashes.

    `version` is a hash of the text, so that rows which share an id but not
    a text keep their lines apart.
    """
    lines = docs.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", F.xxhash64("text").alias("version"), F.posexplode(text_lines(F.col("text"))).alias("pos", "line")
    )
    key = ascii_lower(F.btrim("line", F.lit(WHITE_SPACE)))
    return (
        lines.filter(F.char_length("line") >= least_length)
        .withColumn("key", key)
        .filter(F.char_length("key") >= least_length)
        .select("doc_id", "version", "pos", F.xxhash64("key").alias("a"), F.xxhash64(F.lit("second"), "key").alias("b"))
    )


def repeated_lines(docs: DataFrame, least_length: int = 10) -> DataFrame:
    """(doc_id, version, dropped): sorted positions of the lines that a document loses.

    A key found in two or more documents stays in the one with the smallest
    id.  Smallest and largest id of a key say whether it has two documents,
    so counts combine before they move, however common a line is.
    """
    keys = stored(line_keys(docs, least_length), "line-keys")
    shared = stored(
        keys.groupBy("a", "b")
        .agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"))
        .filter(F.col("owner") < F.col("last"))
        .drop("last"),
        "shared-lines",
    )
    return (
        keys.join(shared, ["a", "b"])
        .filter(F.col("doc_id") != F.col("owner"))
        .groupBy("doc_id", "version")
        .agg(F.array_sort(F.collect_set("pos")).alias("dropped"))
    )


def _without(lines: Column, dropped: Column) -> Column:
    """The lines before, between and after the dropped positions, each stretch copied once."""
    before = F.concat(F.array(F.lit(-1)), dropped)
    after = F.concat(dropped, F.array(F.size(lines)))
    stretch = lambda s: F.slice(lines, s["before"] + 2, s["after"] - s["before"] - 1)
    return F.flatten(F.transform(F.arrays_zip(before.alias("before"), after.alias("after")), stretch))


def drop_repeated_lines(docs: DataFrame, least_length: int = 10, counts: tuple[str, str] = ("n_lines", "n_dropped")) -> DataFrame:
    """All columns of `docs` with the shortened text, plus the numbers of lines and of dropped
    lines in columns named by `counts`, which replace columns of these names.

    Needs doc_id and text.  Rows without an id own no lines and lose none.
    Rows that repeat an id count as one document: they do not take lines
    from each other.  A null or empty text is one empty line, and stays;
    the lines left are joined by line feeds.
    """
    lost = repeated_lines(docs, least_length).alias("r")
    same = (F.col("d.doc_id") == F.col("r.doc_id")) & (F.xxhash64("d.text") == F.col("r.version"))
    lines = text_lines(F.col("d.text"))
    dropped = F.col("r.dropped")
    text = F.when(dropped.isNull(), F.col("d.text")).otherwise(F.array_join(_without(lines, dropped), "\n"))
    others = [F.col(f"d.`{c}`") if c != "text" else text.alias("text") for c in docs.columns if c not in counts]
    return docs.alias("d").join(lost, same, "left").select(
        *others,
        F.size(lines).cast("long").alias(counts[0]),
        F.coalesce(F.size(dropped), F.lit(0)).cast("long").alias(counts[1]),
    )

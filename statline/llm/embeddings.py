"""Near-duplicate embeddings by cross-polytope hashing.

A vector is turned by random sign flips and fast Hadamard transforms; the
axis it then lies nearest to, with its sign, is its hash.  Three hashes make a
bucket, and each vector is also put into the buckets that it would reach if
one hash took the second nearest axis (multiprobe).  Vectors that share a
bucket in any of several tables are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statline.llm.components import connected_components
from statline.llm.simhash import merge_labels
from statline.llm.text import map_batches, whole_groups
from statline.session import stored

TABLES = 5
HASHES = 3


def turn(vectors: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Three rounds of random signs and a fast Hadamard transform; the width is a power of two."""
    n, width = vectors.shape
    for _ in range(3):
        vectors = vectors * rng.choice([-1.0, 1.0], width)
        half = 1
        while half < width:
            pairs = vectors.reshape(n, -1, 2, half)
            vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, width)
            half *= 2
        vectors = vectors / np.sqrt(width)
    return vectors


def bucket_codes(vectors: np.ndarray) -> np.ndarray:
    """(rows, TABLES * (1 + HASHES)) buckets of unit vectors: in each table the own one, then the probes."""
    n, size = vectors.shape
    width = max(2, 1 << (size - 1).bit_length())
    padded, rng, out = np.pad(vectors, ((0, 0), (0, width - size))), np.random.default_rng(17), []
    rows = np.arange(n)
    for table in range(TABLES):
        near = []
        for _ in range(HASHES):
            turned = turn(padded, rng)
            best = np.argpartition(-np.abs(turned), 1, axis=1)[:, :2]
            swap = np.abs(turned[rows, best[:, 0]]) < np.abs(turned[rows, best[:, 1]])
            best[swap] = best[swap, ::-1]
            near.append(2 * best + (np.take_along_axis(turned, best, axis=1) < 0))
        for second in (None, *range(HASHES)):
            code = np.full(n, table, np.int64)
            for h, axes in enumerate(near):
                code = code * 2 * width + axes[:, int(h == second)]
            out.append(code)
    return np.stack(out, axis=1)


def _unit(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Unit vectors, in double precision, from a list column whose rows have one length."""
    values = np.array(column.to_pylist(), float)
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _with_codes(vectors: DataFrame) -> DataFrame:
    """Add each vector's buckets; they hold the label and length, so only vectors to compare meet."""

    columns = vectors.columns

    def code(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sizes = np.array([len(v) for v in batch["embedding"]], int)
        for size in np.unique(sizes):
            part = batch.take(pa.array(np.flatnonzero(sizes == size)))
            codes = pa.array(list(bucket_codes(_unit(part["embedding"]))), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_pydict({c: part[c] for c in columns} | {"codes": codes})

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema)
    coded = map_batches(vectors, code, f"{fields}, codes array<long>")
    own = F.transform("codes", lambda c: F.xxhash64("label", F.size("embedding"), c))
    return coded.select("node", "copies", "embedding", F.array_sort(F.array_distinct(own)).alias("buckets"))


def group_links(vectors: np.ndarray, copies: np.ndarray, buckets: list[np.ndarray], bucket: int, part: np.ndarray,
                cross: bool, least_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Of one bucket's vectors: how many others each is linked with, and the first that it is connected with.

    A pair that shares several buckets counts in the smallest of them alone.
    """
    n = len(vectors)
    near = vectors @ vectors.T >= least_cosine
    np.fill_diagonal(near, False)
    if cross:
        near &= part[:, None] != part[None, :]
    first = np.arange(n)
    merge_labels(first, *np.nonzero(np.triu(near)))
    if near.any():
        earlier = [b[b < bucket] for b in buckets]
        names, column = np.unique(np.concatenate(earlier), return_inverse=True)
        has = np.zeros((n, len(names)), np.float32)
        has[np.repeat(np.arange(n), [len(e) for e in earlier]), column] = 1
        has = has[:, has.sum(axis=0) > 1]
        near &= has @ has.T == 0
    return near @ copies, first


def _links(coded: DataFrame, least_cosine: float, most_in_group: int) -> DataFrame:
    """(node, n, other): links counted in one bucket, and a node of the same component, from every shared bucket.

    A bucket with more than `most_in_group` vectors is split into parts, and
    each two parts meet in a cell of their own.
    """
    members = coded.select("node", F.explode("buckets").alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    shared = stored(sizes.select("bucket", F.ceil(F.col("n") * 2 / most_in_group).cast("int").alias("parts")), "shared-buckets")
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    cells = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda p: F.struct(F.xxhash64("bucket", F.least(p, part), F.greatest(p, part)).alias("cell"), (p != part).alias("cross")),
    )
    met = members.join(shared, "bucket").select("node", "bucket", part.alias("part"), F.explode(cells).alias("c"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell"):
            cells = table["cell"].to_numpy()
            starts = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]])
            for start, end in zip(starts, np.r_[starts[1:], len(cells)]):
                if end - start < 2:
                    continue
                group = table.slice(start, end - start)
                nodes = group["node"].to_numpy()
                n, first = group_links(
                    _unit(group["embedding"]), group["copies"].to_numpy(), [np.array(b) for b in group["buckets"].to_pylist()],
                    group["bucket"][0].as_py(), group["part"].to_numpy(), group["cross"][0].as_py(), least_cosine,
                )
                some = (n > 0) | (first != np.arange(len(n)))
                yield pa.RecordBatch.from_pydict({"node": nodes[some], "n": n[some].astype(np.int64), "other": nodes[first[some]]})

    wide = met.join(coded, "node").select("c.cell", "c.cross", "bucket", "part", "node", "copies", "embedding", "buckets")
    return wide.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "node long, n long, other long")


def _comparable(label: Column, embedding: Column) -> Column:
    """Has a label and a direction: no null or non-finite component, and not all zero."""
    bad = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return label.isNotNull() & embedding.isNotNull() & ~bad & F.exists(embedding, lambda x: x != 0)


def near_duplicates(vectors: DataFrame, least_cosine: float = 0.98, most_in_group: int = 2000) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row of (vec_id, embedding, label).

    Vectors of one label and length link at a cosine of `least_cosine` or
    more; n_links counts the other ids linked directly, component_id is the
    smallest id that links reach, and kept says that it is the row's own.
    Equal vectors are compared once, known by a 64-bit hash.  Rows without a
    label, or whose vector is null, zero or not finite, link with nothing.
    """
    node = F.when(_comparable(F.col("label"), F.col("embedding")), F.xxhash64("label", "embedding"))
    named = stored(vectors.select("vec_id", node.alias("node")), "vector-names")
    single = named.filter("node IS NOT NULL").distinct().groupBy("node").agg(
        F.min("vec_id").alias("first_id"), F.count("vec_id").alias("copies")
    )
    single = stored(single, "distinct-vectors")
    distinct = vectors.select(node.alias("node"), "label", "embedding").filter("node IS NOT NULL").dropDuplicates(["node"])
    coded = stored(_with_codes(distinct.join(single.select("node", "copies"), "node")), "vector-buckets")
    found = stored(_links(coded, least_cosine, most_in_group), "vector-links")
    counts = found.groupBy("node").agg(F.sum("n").alias("n"))
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    rooted = stored(
        single.join(counts, "node", "left").join(roots, "node", "left").select(
            "node", "first_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("root")
        ),
        "vector-roots",
    )
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    known = stored(rooted.join(least, "root").select("node", "n_links", "component_id"), "vector-components")
    component = F.coalesce("component_id", "vec_id")
    return named.join(known, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )

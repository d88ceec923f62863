"""Table operators built from DataFrame primitives.

All of them are lazy DataFrame -> DataFrame functions that chain with
`df.transform`, so Catalyst sees one plan and pushes filters and column
pruning down to the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statline.schemas import Column as Spec
from statline.session import ensure_checkpoint_dir


def conform(df: DataFrame, spec: Sequence[Spec], keep: Iterable[str] = ()) -> DataFrame:
    """Select, rename and cast raw columns to the clean schema in one projection.

    Columns are found by raw name.  Casts use `try_cast`, so junk becomes
    NULL instead of failing the job.  Raw columns listed in `keep` pass
    through under their raw names (for example the export index).
    """
    out = [F.col(f"`{c.raw}`").try_cast(c.dtype).alias(c.clean) for c in spec]
    out += [F.col(f"`{k}`") for k in keep]
    return df.select(*out)


def drop_total_rows(df: DataFrame, column: str = "team", marker: str = "TOT") -> DataFrame:
    """Drop multi-team total rows; a NULL team is dropped too."""
    return df.filter(F.col(column).isNotNull() & (F.col(column) != marker))


def dedup_by_key(df: DataFrame, keys: Sequence[str], order_by: str = "row_id") -> DataFrame:
    """Keep the whole row with the smallest `order_by` value for every key.

    NULL key values form one group.  `row_number() == 1` is planned with a
    partial per-partition group limit before the shuffle, so a hot key is
    cut to one row per input partition before it moves, and the survivor
    does not depend on partitioning.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_by).asc_nulls_last())
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


#: Bits of an id that tell rows of a block apart; the other bits name the block.
BLOCK_BITS = 12


def without_ids(df: DataFrame, ids: DataFrame, id_col: str = "row_id") -> DataFrame:
    """Rows of `df` whose id is not NULL and not among `ids`, without shuffling them.

    The ids are sent to the tasks that read the rows: two bytes for each, in
    one array per block of 4,096 successive ids, as exports number their rows.
    """
    block = F.shiftright(id_col, BLOCK_BITS)
    place = F.col(id_col).bitwiseAND((1 << BLOCK_BITS) - 1).cast("short")
    blocks = ids.groupBy(block.alias("_block")).agg(F.collect_set(place).alias("_places"))
    rows = df.filter(F.col(id_col).isNotNull()).withColumn("_block", block)
    other = F.col("_places").isNull() | ~F.array_contains("_places", place)
    return rows.join(F.broadcast(blocks), "_block", "left").filter(other).select(*df.columns)


def first_by_unique_id(df: DataFrame, keys: Sequence[str], id_col: str = "row_id") -> DataFrame:
    """Keep, for every key, the row with the smallest `id_col`; ids must be unique.

    Only keys and ids are shuffled, never whole rows.  The smallest id per
    key comes from a hash aggregate that combines map-side, so a key holding
    a third of the rows leaves each map task as one row.  The ids of all
    other rows then tell the tasks that read the rows which to leave out
    (`without_ids`).  NULL keys form one group.

    Ids shrink so well when shuffled that adaptive execution would put many
    millions of them in one task, whose sort then spills; a stated number of
    partitions is left as it is.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    firsts = df.groupBy(*keys).agg(F.min(id_col).alias(id_col)).select(id_col).repartition(parts, id_col)
    return without_ids(df, df.select(id_col).repartition(parts, id_col).join(firsts, id_col, "left_anti"), id_col)


def ordinal_within(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    out_col: str,
    kind: str = "row_number",
    slices: int | None = None,
) -> DataFrame:
    """Row number or SQL rank of every row within its group, in the given order,
    without sending a whole group to one task.

    Rows are range-partitioned on (group, order) into `slices` balanced
    slices, so a group holding a third of the rows spreads over a third of
    the slices; rows equal on (group, order) never straddle two slices.  A
    row's ordinal is its ordinal inside its slice plus the number of the
    group's rows in earlier slices, taken from a per-slice count table of at
    most slices x groups rows.  The sliced rows are checkpointed once, so
    both reads see the same slices and a lost executor cannot move rows.
    """
    ensure_checkpoint_dir(df.sparkSession)
    slices = slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g) for g in group]
    sliced = df.repartitionByRange(slices, *keys, *order).withColumn("_slice", F.spark_partition_id()).checkpoint()
    fn = F.rank() if kind == "rank" else F.row_number()
    local = sliced.withColumn("_local", fn.over(Window.partitionBy("_slice", *keys).orderBy(*order)))
    sizes = sliced.groupBy("_slice", *keys).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_slice", *keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return local.join(offsets, ["_slice", *group], "inner").withColumn(
        out_col, (F.col("_offset") + F.col("_local")).cast("long")
    ).drop("_slice", "_local", "_offset")


def rank_within(
    df: DataFrame, group: str, value: str, rank_col: str = "rank", descending: bool = True, slices: int | None = None
) -> DataFrame:
    """SQL rank() of `value` within each `group` (ties share a rank, later ranks
    skip), computed over balanced range slices (see `ordinal_within`)."""
    order = F.col(value).desc() if descending else F.col(value).asc()
    ranked = ordinal_within(df, [group], [order], rank_col, "rank", slices)
    return ranked.withColumn(rank_col, F.col(rank_col).cast("int"))


def row_count(df: DataFrame) -> int:
    """Count a whole table (an action)."""
    return df.count()


def sort_by(df: DataFrame, column: str, descending: bool = False, ties: Sequence[str] = ()) -> DataFrame:
    """Full sort, NULLs last, ties broken by the listed columns."""
    c = F.col(column).desc_nulls_last() if descending else F.col(column).asc_nulls_last()
    return df.orderBy(c, *[F.col(t).asc_nulls_last() for t in ties])


def top_k(df: DataFrame, column: str, k: int, ties: Sequence[str] = ()) -> DataFrame:
    """The k rows with the largest value (planned as a per-partition top-k, then a merge)."""
    return sort_by(df, column, True, ties).limit(k)


def bottom_k(df: DataFrame, column: str, k: int, ties: Sequence[str] = ()) -> DataFrame:
    """The k rows with the smallest value."""
    return sort_by(df, column, False, ties).limit(k)


def top_n_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int, rank_col: str = "rank"
) -> DataFrame:
    """First n rows of every group in the given order, numbered 1..n without gaps."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def union_labelled(parts: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """UNION ALL of same-shaped results, each tagged with its label."""
    out = None
    for label, part in parts.items():
        tagged = part.select(F.lit(label).alias(label_col), "*")
        out = tagged if out is None else out.unionByName(tagged)
    if out is None:
        raise ValueError("no parts to union")
    return out

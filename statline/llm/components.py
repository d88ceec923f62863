"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statline.session import stored

HUB_LINKS = 100


def _with_least(links: DataFrame, least: DataFrame, n_links: int) -> DataFrame:
    """Add m of `least` (a, m, n) to the links of node a, of which there are up to n.

    Nodes with more links than `hub` are at most 100,000 by that choice, so
    they are broadcast, and their links stay where they are.
    """
    hub = max(HUB_LINKS, n_links // 50_000)
    hubs = F.broadcast(least.filter(F.col("n") > hub).drop("n"))
    return links.join(hubs, "a").union(links.join(hubs, "a", "left_anti").join(least.drop("n"), "a"))


def connected_components(links: DataFrame, most_rounds: int = 60) -> DataFrame:
    """(node, component) of every node in `links` (a, b); the component is its smallest node.

    Alternates two steps until nothing changes: link a node's larger
    neighbours to its smallest neighbour, then its smaller ones and itself.
    Each keeps the components whole and at most the number of links, and a
    component becomes a star within a few rounds, even a long chain.
    Smallest neighbours are aggregated before they move, and a node with very
    many links has its own sent to where the links are.  Every round is
    stored, and only its row count and a checksum reach the driver.
    """
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    now = stored(links.filter("a <> b").select(larger, smaller).distinct(), "links")
    print_of = lambda df: tuple(
        df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    )
    before = print_of(now)
    for _ in range(most_rounds):
        if not before[0]:
            break
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"), F.count(F.lit(1)).alias("n"))
        hung = stored(_with_least(both.filter("b > a"), least, before[0]).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct(), "hung-links")
        lowest = hung.groupBy("a").agg(F.min("b").alias("m"), F.count(F.lit(1)).alias("n"))
        joined = _with_least(hung, lowest, before[0]).filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        now = stored(joined.union(lowest.select("a", "m")).filter("a <> b").distinct(), "links")
        after = print_of(now)
        if after == before:
            break
        before = after
    else:
        raise RuntimeError(f"components did not settle within {most_rounds} rounds")
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )

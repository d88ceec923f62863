"""Comparable players: for each stint, the most similar ones of its season and what they earn.

Stints are points in the space of the salary models' features.  A season is
cut by random planes through its middle into cells that one task can compare,
several times over with other planes, so close points that one set of planes
parts share a cell of another.  A season that fits one cell is compared whole,
and its result is exact.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statline.operators import top_n_per_group
from statline.plans.views import STINT
from statline.schemas import SALARY_FEATURES
from statline.session import stored

TABLES = 8
MOST_PLANES = 32


def season_points(stints: DataFrame) -> DataFrame:
    """(player_name, season, team, salary, stints, point): features in units of their spread over the
    season's stints, which `stints` counts; a feature without spread is 0 for all."""
    spreads = stints.groupBy("season").agg(
        F.count(F.lit(1)).alias("stints"),
        *[F.avg(f).alias(f"{f}_mean") for f in SALARY_FEATURES],
        *[F.stddev_pop(f).alias(f"{f}_spread") for f in SALARY_FEATURES],
    )
    scaled = [
        F.when(F.col(f"{f}_spread") > 0, (F.col(f) - F.col(f"{f}_mean")) / F.col(f"{f}_spread")).otherwise(0.0)
        for f in SALARY_FEATURES
    ]
    return stints.join(spreads, "season").select(*STINT, "salary", "stints", F.array(*scaled).alias("point"))


def cell_codes(points: np.ndarray, stints: np.ndarray, most_in_cell: int) -> list[np.ndarray]:
    """Each point's cells, one for each set of planes; a season that fits one cell has only that."""
    planes = np.random.default_rng(11).normal(size=(points.shape[1], TABLES * MOST_PLANES))
    sides = (points @ planes > 0).reshape(-1, TABLES, MOST_PLANES)
    used = np.clip(np.ceil(np.log2(np.maximum(stints / most_in_cell, 1))), 0, MOST_PLANES)
    bits = np.where(np.arange(MOST_PLANES) < used[:, None, None], sides, False).astype(np.int64)
    codes = bits @ (1 << np.arange(MOST_PLANES)) + (np.arange(TABLES) << MOST_PLANES)
    return [row if planes_used else row[:1] for row, planes_used in zip(codes, used)]


def _in_cells(points: DataFrame, most_in_cell: int) -> DataFrame:
    """A row for each cell of a point.  Cells that are still too full, as where many points are
    equal, are split into parts, and each two parts meet in a cell of their own."""

    @F.pandas_udf("array<long>")
    def codes(point: pd.Series, stints: pd.Series) -> pd.Series:
        if not len(point):
            return pd.Series([], dtype=object)
        return pd.Series(cell_codes(np.stack(point), stints.to_numpy(), most_in_cell))

    placed = stored(points.withColumn("code", F.explode(codes("point", "stints"))).drop("stints"), "stint-cells")
    sizes = placed.groupBy("season", "code").agg(F.count(F.lit(1)).alias("n"))
    parts = F.when(F.col("n") > 2 * most_in_cell, F.ceil(F.col("n") / most_in_cell)).otherwise(1).cast("int")
    part = F.pmod(F.xxhash64(*STINT), F.col("parts")).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1), lambda p: F.struct(F.least(p, part).alias("low"), F.greatest(p, part).alias("high"))
    )
    return placed.join(sizes.select("season", "code", parts.alias("parts")), ["season", "code"]).select(
        *STINT, "salary", "point", "code", F.inline(pairs)
    )


def comparable_players(stints: DataFrame, partners: int = 5, most_in_cell: int = 1000) -> DataFrame:
    """Per stint, up to `partners` similar stints of other players of its season, the nearest first.

    `stints` has the salary models' rows with their team, all features
    present.  The distance is Euclidean over `season_points`, exact for the
    pairs returned; in seasons of more than `most_in_cell` stints a nearer
    one is missed now and then.
    """

    def nearest(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.reset_index(drop=True)
        points, players = np.stack(cell["point"]), pd.factorize(cell["player_name"])[0]
        mine, others, distances = [], [], []
        for i in range(len(cell)):
            distance = np.where(players == players[i], np.inf, np.linalg.norm(points - points[i], axis=1))
            best = np.argsort(distance, kind="stable")[:partners]
            best = best[np.isfinite(distance[best])]
            mine.append(np.full(len(best), i))
            others.append(best)
            distances.append(distance[best])
        stint, other = cell.iloc[np.concatenate(mine)], cell.iloc[np.concatenate(others)]
        return pd.DataFrame(
            {c: stint[c].to_numpy() for c in (*STINT, "salary")}
            | {f"similar_{name}": other[c].to_numpy() for name, c in (("player", "player_name"), ("team", "team"), ("salary", "salary"))}
            | {"distance": np.concatenate(distances)}
        )

    found = _in_cells(season_points(stints), most_in_cell).groupBy("season", "code", "low", "high").applyInPandas(
        nearest,
        "player_name string, season int, team string, salary long, similar_player string, similar_team string, "
        "similar_salary long, distance double",
    )
    order = [F.col("distance"), F.col("similar_player"), F.col("similar_team")]
    ranked = top_n_per_group(found.dropDuplicates([*STINT, "similar_player", "similar_team"]), STINT, order, partners)
    return ranked.select(*STINT, "rank", "salary", "similar_player", "similar_team", "similar_salary", "distance")

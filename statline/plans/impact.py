"""Player impact: how a player's minutes move the final margin of games, allowing
for who plays beside and against them.

The ratings of a season are a ridge regression of game margins on the minutes
of everybody who played, solved by conjugate gradients without a matrix of
pairs of players.  Seasons are independent of each other, so each is solved
in a task of its own.  Those too large for one are solved together by steps
that are joins and sums over the minutes played.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statline.functions import scaled_long
from statline.session import ensure_checkpoint_dir, stored

log = logging.getLogger(__name__)

GAME = ["season", "game_id"]
PLAYER = ["season", "player_name"]
FULL_GAME = 48
#: Lines of a season that one task solves; they take about 100 bytes each.
TASK_LINES = 5_000_000


def game_margins(box: DataFrame) -> DataFrame:
    """Per game of exactly two teams that both have points: `first_team`, the one
    whose code comes first, and `margin`, its points minus the other team's."""
    sides = box.groupBy(*GAME, "team").agg(F.sum("points").cast("double").alias("points"))
    games = sides.groupBy(*GAME).agg(
        F.count(F.lit(1)).alias("teams"), F.count("points").alias("scoring"), F.min("team").alias("first_team"),
        (F.min_by("points", "team") - F.max_by("points", "team")).alias("margin"),
    )
    return games.filter("teams = 2 AND scoring = 2").select(*GAME, "first_team", "margin")


def _times_minutes(minutes: DataFrame, ratings: DataFrame, column: str) -> DataFrame:
    """Per player, the sum over their games of weight * (sum of everybody's weight * `column`)."""
    games = minutes.join(ratings.select(*PLAYER, column), PLAYER).groupBy(*GAME).agg(F.sum(F.col("weight") * F.col(column)).alias("moved"))
    return minutes.join(games, GAME).groupBy(*PLAYER).agg(F.sum(F.col("weight") * F.col("moved")).alias("pulled"))


def _season_solver(penalty: float, tolerance: float, max_steps: int) -> Callable[[pa.Table], pa.Table]:
    def solve(lines: pa.Table) -> pa.Table:
        """Ratings of one season's players."""
        names = lines["player_name"].combine_chunks().dictionary_encode()
        player = names.indices.to_numpy()
        game = lines["game_id"].combine_chunks().dictionary_encode().indices.to_numpy()
        weight = lines["weight"].to_numpy()
        players = len(names.dictionary)
        # The gap is what is left of each player's equation; scale makes players of few and many minutes alike.
        gap = np.bincount(player, weight * lines["margin"].to_numpy(), players)
        scale = np.bincount(player, weight**2, players) + penalty
        rating, step = np.zeros(players), gap / scale
        old = gap @ step
        for _ in range(max_steps):
            if np.abs(gap).max() <= tolerance:
                break
            moved = np.bincount(game, weight * step[player])
            pulled = np.bincount(player, weight * moved[game], players) + penalty * step
            length = old / (step @ pulled)
            rating += length * step
            gap -= length * pulled
            new = gap @ (gap / scale)
            step = gap / scale + new / old * step
            old = new
        else:
            log.warning("impact ratings: an equation is still off by %g after %d steps", np.abs(gap).max(), max_steps)
        season = np.full(players, lines["season"][0].as_py(), "int32")
        return pa.table({"season": season, "player_name": names.dictionary, "rating": rating})

    return solve


def player_impact_ratings(
    box: DataFrame, penalty: float = 16.0, tolerance: float = 1e-5, max_steps: int = 300, checkpoint_every: int = 5,
    task_lines: int = TASK_LINES,
) -> DataFrame:
    """Per season and player name: games, minutes and rating in points per 48 minutes.

    Ratings minimise the squared errors of the margins plus `penalty` times
    the squared ratings.  Steps end when no equation is off by more than
    `tolerance`.  Seasons of more than `task_lines` lines are never gathered
    in one task.  Lines without a name count for the margins alone.
    """
    ensure_checkpoint_dir(box.sparkSession)
    box = box.select(*GAME, "player_name", "team", "points", "minutes").persist(StorageLevel.MEMORY_AND_DISK)
    share = F.col("minutes") / FULL_GAME
    # Stored, so that the planner knows the size and joins small tables without a shuffle.
    played = stored(
        box.filter("player_name IS NOT NULL").join(game_margins(box), GAME)
        .select(*GAME, "player_name", "minutes", "margin", F.when(F.col("team") == F.col("first_team"), share).otherwise(-share).alias("weight")),
        "impact-minutes",
    )
    box.unpersist()
    large = [r["season"] for r in played.groupBy("season").count().filter(F.col("count") > task_lines).collect()]
    rated = (
        played.filter(~F.col("season").isin(large)).select(*GAME, "player_name", "weight", "margin")
        .groupBy("season").applyInArrow(_season_solver(penalty, tolerance, max_steps), "season int, player_name string, rating double")
    )
    if large:
        rated = rated.unionByName(_solved_together(played.filter(F.col("season").isin(large)), penalty, tolerance, max_steps, checkpoint_every))
    totals = played.groupBy(*PLAYER).agg(
        F.count(F.lit(1)).alias("games"), (F.sum(scaled_long("minutes").cast("decimal(20,0)")).cast("double") / 1e6).alias("minutes")
    )
    return totals.join(rated, PLAYER).select(*PLAYER, "games", "minutes", "rating")


def _solved_together(played: DataFrame, penalty: float, tolerance: float, max_steps: int, checkpoint_every: int) -> DataFrame:
    """Ratings of seasons of any size; only four sums of each step reach the driver."""
    minutes = played.select(*GAME, "player_name", "weight").persist(StorageLevel.MEMORY_AND_DISK)
    # The gap is what is left of each player's equation; scale makes players of few and many minutes alike.
    state = played.groupBy(*PLAYER).agg(
        F.lit(0.0).alias("rating"),
        F.sum(F.col("weight") * F.col("margin")).alias("gap"),
        (F.sum(F.col("weight") * F.col("weight")) + penalty).alias("scale"),
    ).withColumn("step", F.col("gap") / F.col("scale")).checkpoint()
    kept = None
    for k in range(max_steps):
        pulled = (F.col("pulled") + F.lit(penalty) * F.col("step")).alias("pulled")
        current = state.join(_times_minutes(minutes, state, "step"), PLAYER).select(*state.columns, pulled)
        current = current.checkpoint() if k % checkpoint_every == checkpoint_every - 1 else current.persist(StorageLevel.MEMORY_AND_DISK)
        worst, old, curve, cross, square = current.agg(
            F.max(F.abs("gap")), F.sum(F.col("gap") ** 2 / F.col("scale")), F.sum(F.col("step") * F.col("pulled")),
            F.sum(F.col("gap") * F.col("pulled") / F.col("scale")), F.sum(F.col("pulled") ** 2 / F.col("scale")),
        ).first()
        if kept is not None:
            kept.unpersist()
        kept = current
        if worst is None or worst <= tolerance:
            break
        length = old / curve
        turn = max(old - 2 * length * cross + length**2 * square, 0.0) / old
        gap = F.col("gap") - F.lit(length) * F.col("pulled")
        state = current.select(
            *PLAYER, (F.col("rating") + F.lit(length) * F.col("step")).alias("rating"),
            gap.alias("gap"), "scale", (gap / F.col("scale") + F.lit(turn) * F.col("step")).alias("step"),
        )
    else:
        log.warning("impact ratings: an equation is still off by %g after %d steps", worst, max_steps)
    rated = state.select(*PLAYER, "rating").checkpoint()
    kept.unpersist()
    minutes.unpersist()
    return rated

"""Player-level summaries over the clean box scores and season statistics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statline.functions import exact_mean, exact_mean_over, normalize_name
from statline.functions.sql_text import d_mean, d_norm
from statline.operators import top_n_per_group
from statline.plans.cleaning import CLEAN_BOX_SCORES_CTE, CLEAN_SALARIES_CTE, CLEAN_SEASON_STATS_CTE
from statline.plans.views import PLAYER_SEASON_AVERAGES_CTE


def win_loss_splits(box: DataFrame) -> DataFrame:
    """Per player_name: games and scoring mean in wins and in losses."""
    rows = box.filter(F.col("win_loss").isin("W", "L"))
    won = F.col("win_loss") == "W"
    lost = F.col("win_loss") == "L"
    return rows.groupBy("player_name").agg(
        F.count(F.when(won, 1)).alias("win_games"),
        exact_mean("CASE WHEN win_loss = 'W' THEN points END", 1).alias("win_ppg"),
        F.count(F.when(lost, 1)).alias("loss_games"),
        exact_mean("CASE WHEN win_loss = 'L' THEN points END", 1).alias("loss_ppg"),
    )


def home_away_splits(box: DataFrame) -> DataFrame:
    """Per player_name: games and scoring mean at home and away."""
    home = F.col("is_home")
    away = ~F.col("is_home")
    return box.groupBy("player_name").agg(
        F.count(F.when(home, 1)).alias("home_games"),
        exact_mean("CASE WHEN is_home THEN points END", 1).alias("home_ppg"),
        F.count(F.when(away, 1)).alias("away_games"),
        exact_mean("CASE WHEN NOT is_home THEN points END", 1).alias("away_ppg"),
    )


def player_career_highs(box: DataFrame) -> DataFrame:
    """Per player_name: highest points in a game, how often reached, first game reaching it.

    Two aggregations, both combined map-side: per (name, points), then per name.
    """
    per_score = (
        box.filter(F.col("points").isNotNull() & F.col("player_name").isNotNull())
        .groupBy("player_name", "points")
        .agg(F.count(F.lit(1)).alias("n"), F.min("game_id").alias("first_game"))
    )
    best = per_score.groupBy("player_name").agg(
        F.max_by(F.struct("points", "n", "first_game"), "points").alias("b")
    )
    return best.select(
        "player_name",
        F.col("b.points").alias("career_high"),
        F.col("b.n").alias("times_reached"),
        F.col("b.first_game").alias("high_game_id"),
    )


def season_scoring_leaders(averages: DataFrame, k: int = 10, min_games: int = 20) -> DataFrame:
    """The k highest-scoring stints of each season among stints of at least min_games."""
    rows = averages.filter(
        (F.col("games_played") >= min_games) & F.col("ppg").isNotNull() & F.col("player_name").isNotNull()
    )
    order = [F.col("ppg").desc(), F.col("player_name").asc(), F.col("team").asc()]
    return top_n_per_group(rows, ["season"], order, k).select(
        "season", F.col("rank").cast("int").alias("rank"), "player_name", "team", "ppg", "games_played"
    )


def player_rolling_scoring(box: DataFrame, games: int = 10) -> DataFrame:
    """Per game, the player's scoring mean over it and the previous games-1 games of the season."""
    rows = box.filter(F.col("game_date").isNotNull() & F.col("player_name").isNotNull())
    w = (
        Window.partitionBy("player_name", "season")
        .orderBy("game_date", "game_id")
        .rowsBetween(-(games - 1), Window.currentRow)
    )
    return rows.select(
        "player_name", "game_id", "season", "game_date",
        F.count(F.lit(1)).over(w).cast("int").alias("games_in_window"),
        exact_mean_over("points", 1, w).alias("rolling_ppg"),
    )


def double_doubles(box: DataFrame) -> DataFrame:
    """Per player_name: games, double-doubles and triple-doubles (NULL counts as below 10)."""
    tens = sum(
        F.when(F.col(c) >= 10, 1).otherwise(0) for c in ("points", "rebounds", "assists", "steals", "blocks")
    )
    return (
        box.filter(F.col("player_name").isNotNull())
        .withColumn("_tens", tens)
        .groupBy("player_name")
        .agg(
            F.count(F.lit(1)).alias("games"),
            F.count(F.when(F.col("_tens") >= 2, 1)).alias("double_doubles"),
            F.count(F.when(F.col("_tens") >= 3, 1)).alias("triple_doubles"),
        )
    )


def player_scoring_consistency(box: DataFrame) -> DataFrame:
    """Per stint: games, mean and population standard deviation of points."""
    return (
        box.filter(F.col("points").isNotNull())
        .groupBy("player_name", "season", "team")
        .agg(
            F.count(F.lit(1)).alias("games"),
            F.avg("points").alias("mean_points"),
            F.stddev_pop("points").alias("stddev_points"),
        )
    )


def player_team_history(stints: DataFrame) -> DataFrame:
    """Per player_name: teams in order of first season with each, count and career span.

    A name's team list is bounded by the number of franchises.
    """
    per_team = stints.groupBy("player_name", "team").agg(
        F.min("season").alias("first"), F.max("season").alias("last")
    )
    return per_team.groupBy("player_name").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("first", "team"))), lambda s: s["team"]).alias("teams"),
        F.count(F.lit(1)).alias("team_count"),
        F.min("first").cast("int").alias("first_season"),
        F.max("last").cast("int").alias("last_season"),
    )


def traded_player_seasons(stints: DataFrame) -> DataFrame:
    """Player-seasons spread over two or more teams, with teams and games."""
    return (
        stints.groupBy("player_name", "season")
        .agg(
            F.count_distinct("team").alias("team_count"),
            F.sort_array(F.collect_set("team")).alias("teams"),
            F.sum("games_played").cast("long").alias("games_played"),
        )
        .filter(F.col("team_count") >= 2)
    )


def age_performance_curve(stints: DataFrame, min_games: int = 20) -> DataFrame:
    """Per age: stints of at least min_games and their rounded scoring and minutes means."""
    return (
        stints.filter((F.col("games_played") >= min_games) & F.col("age").isNotNull())
        .groupBy("age")
        .agg(
            F.count(F.lit(1)).alias("stints"),
            exact_mean("points", 1).alias("mean_points"),
            exact_mean("minutes_played", 1).alias("mean_minutes"),
        )
    )


def season_stats_reconciliation(stints: DataFrame, averages: DataFrame) -> DataFrame:
    """Games and scoring of each stint in the season statistics against the box-score averages."""
    s = stints.select("player_name", "season", "team", F.col("games_played").alias("stats_games"), F.col("points").alias("stats_ppg"))
    a = averages.select("player_name", "season", "team", F.col("games_played").alias("box_games"), F.col("ppg").alias("box_ppg"))
    return s.join(a, ["player_name", "season", "team"], "inner").select(
        "player_name", "season", "team", "stats_games", "box_games",
        (F.col("stats_games") - F.col("box_games")).alias("games_diff"),
        "stats_ppg", "box_ppg",
    )


def tot_row_reconciliation(raw_stats: DataFrame, stints: DataFrame) -> DataFrame:
    """Each multi-team total row against the clean stints it sums."""
    tot = (
        raw_stats.filter(F.col("tm") == "TOT")
        .groupBy(F.col("player").alias("player_name"), "season")
        .agg(F.min_by("g", "row_id").alias("tot_games"))
    )
    per = stints.groupBy("player_name", "season").agg(
        F.count(F.lit(1)).alias("stint_count"), F.sum("games_played").cast("long").alias("stint_games")
    )
    return tot.join(per, ["player_name", "season"], "left").select(
        "player_name", "season", F.col("tot_games").cast("int").alias("tot_games"),
        F.coalesce("stint_count", F.lit(0)).alias("stint_count"), "stint_games",
    )


def roster_profile_by_position(roster: DataFrame) -> DataFrame:
    """Per roster position: players, mean height and weight, undrafted count, draft-year span."""
    return roster.groupBy("position").agg(
        F.count(F.lit(1)).alias("players"),
        exact_mean("height_inches", 1).alias("mean_height"),
        exact_mean("weight_lbs", 1).alias("mean_weight"),
        F.count(F.when(F.col("draft_year").isNull(), 1)).alias("undrafted"),
        F.min("draft_year").alias("first_draft_year"),
        F.max("draft_year").alias("last_draft_year"),
    )


def namesake_report(roster: DataFrame) -> DataFrame:
    """Roster names carried by two or more distinct player ids, with the ids ascending."""
    return (
        roster.groupBy("full_name")
        .agg(F.count_distinct("player_id").alias("player_count"), F.sort_array(F.collect_set("player_id")).alias("player_ids"))
        .filter(F.col("player_count") >= 2)
    )


def position_scoring_by_era(stints: DataFrame, min_games: int = 20) -> DataFrame:
    """Per decade and listed position, over stints of at least min_games: count and
    rounded means of points, minutes, three-point attempts and effective shooting."""
    return (
        stints.filter((F.col("games_played") >= min_games) & F.col("position").isNotNull())
        .withColumn("era", (F.floor(F.col("season") / 10) * 10).cast("int"))
        .groupBy("era", "position")
        .agg(
            F.count(F.lit(1)).alias("stints"),
            exact_mean("points", 1).alias("mean_ppg"),
            exact_mean("minutes_played", 1).alias("mean_mpg"),
            exact_mean("fg3_attempted", 1).alias("mean_fg3a"),
            exact_mean("efg_pct", 3).alias("mean_efg_pct"),
        )
    )


def player_dimension(box: DataFrame, stints: DataFrame, salaries: DataFrame, roster: DataFrame) -> DataFrame:
    """One row per normalised player name over all sources, with its spellings and span.

    The most frequent spelling is the one to display (the smallest on a
    tie).  player_id is given only where one roster player has the name.
    Rows are counted per spelling first, so only spellings are normalised
    and gathered.
    """
    seen = [df.select("player_name", "season") for df in (box, stints, salaries)]
    seen.append(roster.select(F.col("full_name").alias("player_name"), F.lit(None).cast("int").alias("season")))
    spellings = (
        reduce(DataFrame.unionByName, seen).filter("player_name IS NOT NULL").groupBy("player_name")
        .agg(F.count(F.lit(1)).alias("rows"), F.min("season").alias("first"), F.max("season").alias("last"))
        .withColumn("normalized_name", normalize_name("player_name"))
    )
    names = spellings.groupBy("normalized_name").agg(
        F.min_by("player_name", F.struct(-F.col("rows"), "player_name")).alias("display_name"),
        F.array_sort(F.collect_list("player_name")).alias("spellings"),
        F.min("first").alias("first_season"),
        F.max("last").alias("last_season"),
    )
    listed = roster.groupBy(normalize_name("full_name").alias("normalized_name")).agg(
        F.count_distinct("player_id").alias("players"), F.min("player_id").alias("id")
    )
    return names.join(listed, "normalized_name", "left").select(
        *names.columns,
        F.coalesce("players", F.lit(0).cast("long")).alias("roster_players"),
        F.when(F.col("players") == 1, F.col("id")).alias("player_id"),
    )


# ---------------------------------------------------------------- SQL statements of the results
# DuckDB SQL over the raw tables, stating what the summaries return.

WIN_LOSS_SPLITS_SQL = f"""WITH {CLEAN_BOX_SCORES_CTE}
SELECT player_name, count(*) FILTER (WHERE win_loss = 'W') AS win_games,
  {d_mean("CASE WHEN win_loss = 'W' THEN points END", 1)} AS win_ppg,
  count(*) FILTER (WHERE win_loss = 'L') AS loss_games,
  {d_mean("CASE WHEN win_loss = 'L' THEN points END", 1)} AS loss_ppg
FROM clean_box WHERE win_loss IN ('W', 'L') GROUP BY player_name"""

HOME_AWAY_SPLITS_SQL = f"""WITH {CLEAN_BOX_SCORES_CTE}
SELECT player_name, count(*) FILTER (WHERE is_home) AS home_games,
  {d_mean("CASE WHEN is_home THEN points END", 1)} AS home_ppg,
  count(*) FILTER (WHERE NOT is_home) AS away_games,
  {d_mean("CASE WHEN NOT is_home THEN points END", 1)} AS away_ppg
FROM clean_box GROUP BY player_name"""

PLAYER_CAREER_HIGHS_SQL = f"""WITH {CLEAN_BOX_SCORES_CTE},
rows AS (SELECT * FROM clean_box WHERE points IS NOT NULL AND player_name IS NOT NULL),
highs AS (SELECT player_name, max(points) AS career_high FROM rows GROUP BY player_name)
SELECT h.player_name, h.career_high, count(*) AS times_reached,
  min(r.game_id COLLATE "C") AS high_game_id
FROM highs h JOIN rows r ON r.player_name = h.player_name AND r.points = h.career_high
GROUP BY h.player_name, h.career_high"""

SEASON_SCORING_LEADERS_SQL = f"""WITH {PLAYER_SEASON_AVERAGES_CTE},
ranked AS (
  SELECT season, CAST(row_number() OVER (PARTITION BY season ORDER BY ppg DESC,
      player_name COLLATE "C", team COLLATE "C") AS INTEGER) AS rank,
    player_name, team, ppg, games_played
  FROM averages WHERE games_played >= 20 AND ppg IS NOT NULL AND player_name IS NOT NULL)
SELECT * FROM ranked WHERE rank <= 10"""

PLAYER_ROLLING_SCORING_SQL = f"""WITH {CLEAN_BOX_SCORES_CTE}
SELECT player_name, game_id, season, game_date,
  CAST(count(*) OVER w AS INTEGER) AS games_in_window,
  CASE WHEN count(points) OVER w > 0 THEN sign(sum(CAST(points AS HUGEINT)) OVER w)
    * ((2 * abs(sum(CAST(points AS HUGEINT)) OVER w) * 10 + count(points) OVER w)
       // (2 * count(points) OVER w)) / 10 END AS rolling_ppg
FROM clean_box WHERE game_date IS NOT NULL AND player_name IS NOT NULL
WINDOW w AS (PARTITION BY player_name, season ORDER BY game_date, game_id COLLATE "C"
  ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)"""

DOUBLE_DOUBLES_SQL = f"""WITH {CLEAN_BOX_SCORES_CTE},
tens AS (
  SELECT player_name, (coalesce(points >= 10, false)::INT + coalesce(rebounds >= 10, false)::INT
    + coalesce(assists >= 10, false)::INT + coalesce(steals >= 10, false)::INT
    + coalesce(blocks >= 10, false)::INT) AS n
  FROM clean_box WHERE player_name IS NOT NULL)
SELECT player_name, count(*) AS games, count(*) FILTER (WHERE n >= 2) AS double_doubles,
  count(*) FILTER (WHERE n >= 3) AS triple_doubles
FROM tens GROUP BY player_name"""

PLAYER_SCORING_CONSISTENCY_SQL = f"""WITH {CLEAN_BOX_SCORES_CTE}
SELECT player_name, season, team, count(*) AS games, avg(points) AS mean_points,
  stddev_pop(points) AS stddev_points
FROM clean_box WHERE points IS NOT NULL GROUP BY player_name, season, team"""

PLAYER_TEAM_HISTORY_SQL = f"""WITH {CLEAN_SEASON_STATS_CTE},
per_team AS (SELECT player_name, team, min(season) AS first, max(season) AS last
  FROM clean_stats GROUP BY player_name, team)
SELECT player_name, list(team ORDER BY first, team COLLATE "C") AS teams, count(*) AS team_count,
  min(first) AS first_season, max(last) AS last_season
FROM per_team GROUP BY player_name"""

TRADED_PLAYER_SEASONS_SQL = f"""WITH {CLEAN_SEASON_STATS_CTE}
SELECT player_name, season, count(DISTINCT team) AS team_count,
  list(DISTINCT team ORDER BY team COLLATE "C") AS teams, CAST(sum(games_played) AS BIGINT) AS games_played
FROM clean_stats GROUP BY player_name, season HAVING count(DISTINCT team) >= 2"""

AGE_PERFORMANCE_CURVE_SQL = f"""WITH {CLEAN_SEASON_STATS_CTE}
SELECT age, count(*) AS stints, {d_mean('points', 1)} AS mean_points,
  {d_mean('minutes_played', 1)} AS mean_minutes
FROM clean_stats WHERE games_played >= 20 AND age IS NOT NULL GROUP BY age"""

SEASON_STATS_RECONCILIATION_SQL = f"""WITH {CLEAN_SEASON_STATS_CTE}, {PLAYER_SEASON_AVERAGES_CTE}
SELECT s.player_name, s.season, s.team, s.games_played AS stats_games, a.games_played AS box_games,
  s.games_played - a.games_played AS games_diff, s.points AS stats_ppg, a.ppg AS box_ppg
FROM clean_stats s JOIN averages a
  ON s.player_name = a.player_name AND s.season = a.season AND s.team = a.team"""

TOT_ROW_RECONCILIATION_SQL = f"""WITH {CLEAN_SEASON_STATS_CTE},
tot AS (SELECT player AS player_name, season, arg_min(g, row_id) AS tot_games
  FROM season_stats WHERE tm = 'TOT' GROUP BY player, season),
per AS (SELECT player_name, season, count(*) AS n, CAST(sum(games_played) AS BIGINT) AS games
  FROM clean_stats GROUP BY player_name, season)
SELECT t.player_name, t.season, t.tot_games, coalesce(p.n, 0) AS stint_count, p.games AS stint_games
FROM tot t LEFT JOIN per p ON t.player_name = p.player_name AND t.season = p.season"""

ROSTER_PROFILE_BY_POSITION_SQL = f"""
SELECT position, count(*) AS players, {d_mean('height_inches', 1)} AS mean_height,
  {d_mean('weight_lbs', 1)} AS mean_weight, count(*) FILTER (WHERE draft_year IS NULL) AS undrafted,
  min(draft_year) AS first_draft_year, max(draft_year) AS last_draft_year
FROM roster GROUP BY position"""

NAMESAKE_REPORT_SQL = """
SELECT full_name, count(DISTINCT player_id) AS player_count, list(DISTINCT player_id ORDER BY player_id) AS player_ids
FROM roster GROUP BY full_name HAVING count(DISTINCT player_id) >= 2"""

POSITION_SCORING_BY_ERA_SQL = f"""WITH {CLEAN_SEASON_STATS_CTE}
SELECT CAST(floor(season / 10) * 10 AS INTEGER) AS era, position, count(*) AS stints,
  {d_mean('points', 1)} AS mean_ppg, {d_mean('minutes_played', 1)} AS mean_mpg,
  {d_mean('fg3_attempted', 1)} AS mean_fg3a, {d_mean('efg_pct', 3)} AS mean_efg_pct
FROM clean_stats WHERE games_played >= 20 AND position IS NOT NULL GROUP BY ALL"""

PLAYER_DIMENSION_SQL = f"""WITH {CLEAN_BOX_SCORES_CTE}, {CLEAN_SEASON_STATS_CTE}, {CLEAN_SALARIES_CTE},
named AS (
  SELECT player_name, season FROM clean_box UNION ALL SELECT player_name, season FROM clean_stats
  UNION ALL SELECT player_name, season FROM clean_sal UNION ALL SELECT full_name, NULL FROM roster),
spelled AS (
  SELECT player_name, {d_norm('player_name')} AS norm, count(*) AS n, min(season) AS lo, max(season) AS hi
  FROM named WHERE player_name IS NOT NULL GROUP BY player_name),
listed AS (
  SELECT {d_norm('full_name')} AS norm, count(DISTINCT player_id) AS players, min(player_id) AS id
  FROM roster GROUP BY 1)
SELECT s.norm AS normalized_name, first(player_name ORDER BY n DESC, player_name COLLATE "C") AS display_name,
  list(player_name ORDER BY player_name COLLATE "C") AS spellings, min(lo) AS first_season, max(hi) AS last_season,
  coalesce(any_value(players), 0) AS roster_players, CASE WHEN any_value(players) = 1 THEN any_value(id) END AS player_id
FROM spelled s LEFT JOIN listed l ON l.norm = s.norm GROUP BY s.norm"""

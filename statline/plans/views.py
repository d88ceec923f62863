"""The five analytics views: season averages, careers, league trends,
statistics with salary, and the salary models' training rows.

Each view is defined once, by its columns' SQL expressions and its filters.
The functions apply them to DataFrames; `view_statements` turns them into
SQL that the catalog can store.

Means are exact and rounded half away from zero (`functions.exact_mean`),
so results do not move with partitioning.  Percentages and per-36 rates
are plain means of per-game values, not ratios of sums.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statline.functions import cost_per_point_sql, exact_mean_sql, per_million_sql
from statline.functions.sql_text import d_mean, d_micros, d_ratio
from statline.plans.cleaning import CLEAN_BOX_SCORES_CTE, CLEAN_SALARIES_CTE, CLEAN_SEASON_STATS_CTE

STINT = ["player_name", "season", "team"]
PLAYER_SEASON = ["player_name", "season"]


def _means(digits: int, **columns: str) -> dict[str, str]:
    return {name: exact_mean_sql(column, digits) for name, column in columns.items()}


def _totals(prefix: str) -> dict[str, str]:
    return {f"{prefix}_{column}": f"CAST(sum({column}) AS BIGINT)" for column in ("points", "rebounds", "assists")}


def _same(*names: str) -> dict[str, str]:
    return {name: name for name in names}


#: Per-game means of a stint: the column they are taken of, and their decimal places.
STINT_MEANS = {
    "mpg": ("minutes", 1), "ppg": ("points", 1), "rpg": ("rebounds", 1), "apg": ("assists", 1),
    "spg": ("steals", 1), "bpg": ("blocks", 1), "tpg": ("turnovers", 1),
    "fg_pct": ("fg_pct", 3), "fg3_pct": ("fg3_pct", 3), "ft_pct": ("ft_pct", 3), "ts_pct": ("true_shooting_pct", 3),
    "pts_per36": ("pts_per36", 1), "avg_plus_minus": ("plus_minus", 1),
}
STINT_AVERAGES = (
    {"games_played": "count(*)"}
    | {name: exact_mean_sql(column, digits) for name, (column, digits) in STINT_MEANS.items()}
    | _totals("total")
)

CAREERS = (
    {
        "first_season": "min(season)", "last_season": "max(season)", "seasons_played": "count(DISTINCT season)",
        "career_games": "count(*)",
    }
    | _totals("career")
    | _means(1, career_ppg="points", career_rpg="rebounds", career_apg="assists")
    | _means(3, career_ts_pct="true_shooting_pct")
)

LEAGUE_TRENDS = (
    {"total_players": "count(DISTINCT player_name)", "total_game_entries": "count(*)"}
    | _means(1, league_avg_ppg="points", league_avg_rpg="rebounds", league_avg_apg="assists")
    | _means(3, league_avg_fg_pct="fg_pct", league_avg_fg3_pct="fg3_pct")
    | _means(1, league_avg_fg3a="fg3_attempted")
    | _means(3, league_avg_ts_pct="true_shooting_pct")
)

#: Over stint averages joined with salaries; both ratios use the nominal salary.
PAID_AVERAGES = _same(
    *STINT, "games_played", "mpg", "ppg", "rpg", "apg", "ts_pct", "avg_plus_minus", "salary", "salary_inflation_adj"
) | {"cost_per_point": cost_per_point_sql("salary", "total_points"), "ppg_per_million": per_million_sql("ppg", "salary")}

#: Clean season statistics under the salary models' feature names.
STINT_FEATURES = (
    _same(*STINT, "position", "age", "games_played")
    | {
        "mpg": "minutes_played", "ppg": "points", "rpg": "total_rebounds", "apg": "assists", "spg": "steals",
        "bpg": "blocks",
    }
    | _same("fg_pct", "fg3_pct", "ft_pct", "efg_pct")
)
REGULAR = "games_played >= 20 AND minutes_played >= 10"
MODEL_SALARY = "salary_inflation_adj"


def listed(columns: Mapping[str, str]) -> list[str]:
    """Columns as items of a SELECT list."""
    return [name if name == sql else f"{sql} AS {name}" for name, sql in columns.items()]


def _summary(df: DataFrame, keys: Sequence[str], measures: Mapping[str, str]) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.expr(item) for item in listed(measures)])


def player_season_averages(box: DataFrame) -> DataFrame:
    """Per (player_name, season, team): games, rounded per-game means and season totals."""
    return _summary(box, STINT, STINT_AVERAGES)


def player_careers(box: DataFrame, min_games: int = 50) -> DataFrame:
    """Per player_name with at least `min_games` clean games: span, totals, means."""
    return _summary(box, ["player_name"], CAREERS).filter(F.col("career_games") >= min_games)


def league_trends(box: DataFrame) -> DataFrame:
    """Per season, ascending: distinct players, player-games and league-wide means."""
    return _summary(box, ["season"], LEAGUE_TRENDS).orderBy("season")


def player_stats_with_salary(averages: DataFrame, salaries: DataFrame) -> DataFrame:
    """Stint averages joined to the season's salary, with cost per point and points per million.

    Inner join on exact (player_name, season); every stint of a traded
    player carries the full salary.
    """
    return averages.join(salaries, PLAYER_SEASON).selectExpr(*listed(PAID_AVERAGES))


def regular_stints(stints: DataFrame) -> DataFrame:
    """Stints of regular players under the salary models' feature names (NULL fails each minimum)."""
    return stints.filter(REGULAR).selectExpr(*listed(STINT_FEATURES))


def salary_training_set(stints: DataFrame, salaries: DataFrame, keep_team: bool = False) -> DataFrame:
    """Stints of regular players joined to their inflation-adjusted salary, if that is above 0.

    The filters sit on each side of the join, so Catalyst applies them before the shuffle.
    """
    paid = salaries.filter(f"{MODEL_SALARY} > 0").selectExpr(*PLAYER_SEASON, f"{MODEL_SALARY} AS salary")
    joined = regular_stints(stints).join(paid, PLAYER_SEASON)
    return joined if keep_team else joined.drop("team")


def view_statements(namespace: str, min_games: int = 50) -> dict[str, str]:
    """SQL of the five views over the clean tables stored in `namespace`; the salary view reads the averages view."""

    def summary(keys: Sequence[str], measures: Mapping[str, str]) -> str:
        by = ", ".join(keys)
        return f"SELECT {by}, {', '.join(listed(measures))} FROM {namespace}.player_box_scores GROUP BY {by}"

    def with_salary(table: str, items: Sequence[str]) -> str:
        shared = ", ".join(PLAYER_SEASON)
        return f"SELECT {', '.join(items)} FROM {namespace}.{table} JOIN {namespace}.player_salaries USING ({shared})"

    features = {name: sql for name, sql in STINT_FEATURES.items() if name != "team"}
    return {
        "v_player_season_averages": summary(STINT, STINT_AVERAGES),
        "v_player_careers": f"{summary(['player_name'], CAREERS)} HAVING count(*) >= {min_games}",
        "v_league_trends": f"{summary(['season'], LEAGUE_TRENDS)} ORDER BY season",
        "v_player_stats_with_salary": with_salary("v_player_season_averages", listed(PAID_AVERAGES)),
        "v_ml_salary_training": with_salary("player_season_stats", [*listed(features), f"{MODEL_SALARY} AS salary"])
        + f" WHERE {REGULAR} AND {MODEL_SALARY} > 0",
    }


# ---------------------------------------------------------------- SQL statements of the results
# DuckDB SQL over the raw tables, stating what the views return.

_AVERAGES_SELECT = f"""SELECT player_name, season, team, count(*) AS games_played,
  {d_mean('minutes', 1)} AS mpg, {d_mean('points', 1)} AS ppg, {d_mean('rebounds', 1)} AS rpg,
  {d_mean('assists', 1)} AS apg, {d_mean('steals', 1)} AS spg, {d_mean('blocks', 1)} AS bpg,
  {d_mean('turnovers', 1)} AS tpg, {d_mean('fg_pct', 3)} AS fg_pct, {d_mean('fg3_pct', 3)} AS fg3_pct,
  {d_mean('ft_pct', 3)} AS ft_pct, {d_mean('true_shooting_pct', 3)} AS ts_pct,
  {d_mean('pts_per36', 1)} AS pts_per36, {d_mean('plus_minus', 1)} AS avg_plus_minus,
  CAST(sum(points) AS BIGINT) AS total_points, CAST(sum(rebounds) AS BIGINT) AS total_rebounds,
  CAST(sum(assists) AS BIGINT) AS total_assists
FROM clean_box GROUP BY player_name, season, team"""

PLAYER_SEASON_AVERAGES_CTE = f"""{CLEAN_BOX_SCORES_CTE},
averages AS ({_AVERAGES_SELECT})"""

PLAYER_SEASON_AVERAGES_SQL = f"WITH {PLAYER_SEASON_AVERAGES_CTE} SELECT * FROM averages"

PLAYER_CAREERS_SQL = f"""WITH {CLEAN_BOX_SCORES_CTE}
SELECT player_name, min(season) AS first_season, max(season) AS last_season,
  count(DISTINCT season) AS seasons_played, count(*) AS career_games,
  CAST(sum(points) AS BIGINT) AS career_points, CAST(sum(rebounds) AS BIGINT) AS career_rebounds,
  CAST(sum(assists) AS BIGINT) AS career_assists,
  {d_mean('points', 1)} AS career_ppg, {d_mean('rebounds', 1)} AS career_rpg,
  {d_mean('assists', 1)} AS career_apg, {d_mean('true_shooting_pct', 3)} AS career_ts_pct
FROM clean_box GROUP BY player_name HAVING count(*) >= 50"""

LEAGUE_TRENDS_SQL = f"""WITH {CLEAN_BOX_SCORES_CTE}
SELECT season, count(DISTINCT player_name) AS total_players, count(*) AS total_game_entries,
  {d_mean('points', 1)} AS league_avg_ppg, {d_mean('rebounds', 1)} AS league_avg_rpg,
  {d_mean('assists', 1)} AS league_avg_apg, {d_mean('fg_pct', 3)} AS league_avg_fg_pct,
  {d_mean('fg3_pct', 3)} AS league_avg_fg3_pct, {d_mean('fg3_attempted', 1)} AS league_avg_fg3a,
  {d_mean('true_shooting_pct', 3)} AS league_avg_ts_pct
FROM clean_box GROUP BY season ORDER BY season"""

PLAYER_STATS_WITH_SALARY_CTE = f"""{PLAYER_SEASON_AVERAGES_CTE},
{CLEAN_SALARIES_CTE},
with_salary AS (
  SELECT a.player_name, a.season, a.team, a.games_played, a.mpg, a.ppg, a.rpg, a.apg, a.ts_pct,
    a.avg_plus_minus, s.salary, s.salary_inflation_adj,
    CASE WHEN a.total_points > 0 THEN {d_ratio('s.salary', 'a.total_points', 0)} END AS cost_per_point,
    CASE WHEN s.salary > 0 THEN {d_ratio(d_micros('a.ppg'), 's.salary', 2)} END AS ppg_per_million
  FROM averages a JOIN clean_sal s ON a.player_name = s.player_name AND a.season = s.season)"""

PLAYER_STATS_WITH_SALARY_SQL = f"WITH {PLAYER_STATS_WITH_SALARY_CTE} SELECT * FROM with_salary"

SALARY_TRAINING_SET_CTE = f"""{CLEAN_SEASON_STATS_CTE},
{CLEAN_SALARIES_CTE},
training AS (
  SELECT st.player_name, st.season, st.team, st.position, st.age, st.games_played,
    st.minutes_played AS mpg, st.points AS ppg, st.total_rebounds AS rpg, st.assists AS apg,
    st.steals AS spg, st.blocks AS bpg, st.fg_pct, st.fg3_pct, st.ft_pct, st.efg_pct,
    s.salary_inflation_adj AS salary
  FROM clean_stats st JOIN clean_sal s ON st.player_name = s.player_name AND st.season = s.season
  WHERE st.games_played >= 20 AND st.minutes_played >= 10 AND s.salary_inflation_adj > 0)"""

SALARY_TRAINING_SET_SQL = f"WITH {SALARY_TRAINING_SET_CTE} SELECT * EXCLUDE (team) FROM training"

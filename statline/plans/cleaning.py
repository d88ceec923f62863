"""Cleaning of the four raw inputs into typed, de-duplicated tables.

Each cleaner takes the raw DataFrame (as read by `sources.raw`) and returns
the clean one.  Filters run before de-duplication, so a bad line never
displaces a good one, and the surviving duplicate is always the one with
the smallest export index (`row_id`, unique in every raw export), whatever
the partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statline.functions import (
    home_flag,
    is_plain_decimal,
    parse_game_date,
    parse_minutes,
    parse_money,
    per_minutes,
    true_shooting,
)
from statline.functions.sql_text import d_date, d_micros, d_minutes, d_money, d_ratio
from statline.operators import conform, drop_total_rows, first_by_unique_id
from statline.schemas import (
    BOX_SCORES,
    CLEAN_BOX_SCORE_COLUMNS,
    CLEAN_PAYROLL_COLUMNS,
    CLEAN_SALARY_COLUMNS,
    CLEAN_SEASON_STATS_COLUMNS,
    SEASON_STATS,
)
from statline.session import prefer_small_methods

BOX_SCORE_KEY = ["player_name", "game_id"]
SEASON_STATS_KEY = ["player_name", "season", "team"]
SALARY_KEY = ["player_name", "season"]


def typed_box_scores(raw: DataFrame, parse_dates: bool = True) -> DataFrame:
    """Raw box-score lines renamed and typed; minutes and dates parsed leniently.

    Keeps `row_id` and `loaded_at`.  No row is removed.  With
    `parse_dates=False` the date stays text, for parsing later.
    """
    cols = []
    for c in BOX_SCORES:
        if c.raw == "min":
            cols.append(parse_minutes(F.col("min")).alias("minutes"))
        elif c.raw == "game_date" and parse_dates:
            cols.append(parse_game_date(F.col("game_date")).alias("game_date"))
        else:
            cols.append(F.col(c.raw).try_cast(c.dtype).alias(c.clean))
    return raw.select(*cols)


def with_box_score_rates(df: DataFrame) -> DataFrame:
    """Add per-36-minute rates, true shooting and the home flag."""
    return df.withColumns(
        {
            "pts_per36": per_minutes("points", "minutes"),
            "reb_per36": per_minutes("rebounds", "minutes"),
            "ast_per36": per_minutes("assists", "minutes"),
            "true_shooting_pct": true_shooting("points", "fg_attempted", "ft_attempted"),
            "is_home": home_flag("matchup"),
        }
    )


def _finished(lines: DataFrame) -> DataFrame:
    prefer_small_methods(lines.sparkSession)
    return with_box_score_rates(lines.withColumn("game_date", parse_game_date("game_date")))


def clean_lines(raw: DataFrame, *keep: str) -> DataFrame:
    """Every raw line in the form of the clean table, with its row_id and the columns in `keep`; none is dropped."""
    return _finished(typed_box_scores(raw, parse_dates=False)).select("row_id", *keep, *CLEAN_BOX_SCORE_COLUMNS)


def clean_box_scores(raw: DataFrame, keep_row_id: bool = False) -> DataFrame:
    """One typed line per (player_name, game_id) with rates and home flag.

    Lines whose minutes are not a plain decimal above 0 drop first; then the
    smallest `row_id` of each key survives (names compare exactly, NULL
    names form one group).  Dates are parsed last, so those of duplicates never are.
    """
    played = typed_box_scores(raw, parse_dates=False).filter(F.col("minutes") > 0)
    out = _finished(first_by_unique_id(played, BOX_SCORE_KEY, "row_id"))
    cols = (["row_id"] if keep_row_id else []) + CLEAN_BOX_SCORE_COLUMNS
    return out.select(*cols)


def clean_season_stats(raw: DataFrame) -> DataFrame:
    """One typed row per (player_name, season, team), without total rows.

    Rows whose team is NULL or 'TOT' drop before de-duplication.
    """
    stints = drop_total_rows(conform(raw, SEASON_STATS), "team", "TOT")
    return first_by_unique_id(stints, SEASON_STATS_KEY, "row_id").select(*CLEAN_SEASON_STATS_COLUMNS)


def salary_amounts(raw: DataFrame) -> DataFrame:
    """Salary listings with money parsed, NULL where it is not usable."""
    return raw.select(
        F.col("row_id"),
        F.col("player_name"),
        F.col("season_start_year").alias("season"),
        parse_money("salary").alias("salary"),
        parse_money("inflation_adj_salary").alias("salary_inflation_adj"),
    )


def parsed_salaries(raw: DataFrame) -> DataFrame:
    """Salary listings with money parsed; rows with no usable salary dropped."""
    return salary_amounts(raw).filter(F.col("salary").isNotNull())


def clean_salaries(raw: DataFrame, keep_row_id: bool = False) -> DataFrame:
    """One whole-dollar salary per (player_name, season): the smallest usable row_id."""
    kept = first_by_unique_id(parsed_salaries(raw), SALARY_KEY, "row_id")
    return kept.select(*((["row_id"] if keep_row_id else []) + CLEAN_SALARY_COLUMNS))


def clean_payroll(raw: DataFrame) -> DataFrame:
    """Every payroll row whose payroll parses, repeats included."""
    return raw.select(
        F.col("team").alias("team_name"),
        F.col("season_start_year").alias("season"),
        parse_money("payroll").alias("payroll"),
        parse_money("inflation_adj_payroll").alias("payroll_inflation_adj"),
    ).filter(F.col("payroll").isNotNull()).select(*CLEAN_PAYROLL_COLUMNS)


def normalize_game_dates(raw: DataFrame) -> DataFrame:
    """Every raw line's date text next to the date it denotes (NULL when unreadable)."""
    return raw.select(
        F.col("row_id"),
        F.col("game_date").alias("game_date_text"),
        parse_game_date("game_date").alias("game_date"),
    )


QUARANTINE_RULES = ["minutes", "duplicate", "name", "date", "matchup"]
MATCHUP_SHAPE = r"^(.*) (vs\.|@) [A-Z]{3}$"


def quarantine_box_scores(raw: DataFrame) -> DataFrame:
    """Raw lines that fail validation, each with the first rule it breaks.

    Rules in order: 'minutes' (not a plain decimal above 0), 'duplicate'
    (a played line of the same key has a smaller row_id), 'name' (NULL
    name), 'date' (unreadable date), 'matchup' (not '<team> vs. XXX' or
    '<team> @ XXX').  The first played line of each key comes from a narrow
    aggregate that combines map-side; lines then meet it by their unique
    row_id, so no key, however hot, lands whole on one task.
    """
    lines = raw.select(
        "row_id", "player_name", "game_id", "team", "matchup", "game_date",
        (is_plain_decimal("min") & (parse_minutes("min") > 0)).alias("_played"),
    )
    firsts = (
        lines.filter("_played")
        .groupBy("player_name", "game_id")
        .agg(F.min("row_id").alias("row_id"))
        .select("row_id", F.lit(True).alias("_first"))
    )
    joined = lines.join(firsts, "row_id", "left")
    parts = F.regexp_extract(F.col("matchup"), MATCHUP_SHAPE, 1)
    bad_matchup = F.col("matchup").isNull() | ~F.col("matchup").rlike(MATCHUP_SHAPE) | (parts != F.col("team"))
    reason = (
        F.when(~F.col("_played"), "minutes")
        .when(F.col("_first").isNull(), "duplicate")
        .when(F.col("player_name").isNull(), "name")
        .when(parse_game_date("game_date").isNull(), "date")
        .when(F.coalesce(bad_matchup, F.lit(True)), "matchup")
    )
    return joined.select("row_id", reason.alias("reason")).filter(F.col("reason").isNotNull())


# ---------------------------------------------------------------- SQL statements of the results
# DuckDB SQL over the raw tables (views named box_scores, season_stats, ...),
# stating what the cleaners return; the tests compare both engines.

_BOX_COUNTS = (
    "fgm AS fg_made, fga AS fg_attempted, fg_pct, fg3m AS fg3_made, fg3a AS fg3_attempted, fg3_pct, "
    "ftm AS ft_made, fta AS ft_attempted, ft_pct, oreb AS off_rebounds, dreb AS def_rebounds, reb AS rebounds, "
    "ast AS assists, stl AS steals, blk AS blocks, tov AS turnovers, pf AS personal_fouls, pts AS points, plus_minus"
)
_PER36 = {
    f"{short}_per36": d_ratio(f"{stat} * 36 * 1000000", d_micros("minutes"), 1)
    for short, stat in (("pts", "points"), ("reb", "rebounds"), ("ast", "assists"))
}
CLEAN_BOX_SCORES_CTE = f"""bx_typed AS (
  SELECT row_id, season, game_id, player_name, team, {d_date('game_date')} AS game_date, matchup,
    wl AS win_loss, {d_minutes('min')} AS minutes, {_BOX_COUNTS}
  FROM box_scores),
bx_kept AS (
  SELECT * FROM bx_typed WHERE minutes > 0
  QUALIFY row_number() OVER (PARTITION BY player_name, game_id ORDER BY row_id) = 1),
clean_box AS (
  SELECT * EXCLUDE (row_id),
    {_PER36['pts_per36']} AS pts_per36, {_PER36['reb_per36']} AS reb_per36, {_PER36['ast_per36']} AS ast_per36,
    CASE WHEN 200 * fg_attempted + 88 * ft_attempted > 0
      THEN {d_ratio('100 * points', '200 * fg_attempted + 88 * ft_attempted', 3)} END AS true_shooting_pct,
    coalesce(contains(matchup, 'vs.'), false) AS is_home
  FROM bx_kept)"""

CLEAN_SEASON_STATS_CTE = """clean_stats AS (
  SELECT season, player AS player_name, pos AS position, age, tm AS team, g AS games_played,
    gs AS games_started, mp AS minutes_played, fg AS fg_made, fga AS fg_attempted, fg_pct,
    fg3 AS fg3_made, fg3a AS fg3_attempted, fg3_pct, fg2 AS fg2_made, fg2a AS fg2_attempted, fg2_pct,
    efg_pct, ft AS ft_made, fta AS ft_attempted, ft_pct, orb AS off_rebounds, drb AS def_rebounds,
    trb AS total_rebounds, ast AS assists, stl AS steals, blk AS blocks, tov AS turnovers,
    pf AS personal_fouls, pts AS points
  FROM season_stats WHERE tm IS NOT NULL AND tm <> 'TOT'
  QUALIFY row_number() OVER (PARTITION BY player, season, tm ORDER BY row_id) = 1)"""

CLEAN_SALARIES_CTE = f"""sal_parsed AS (
  SELECT row_id, player_name, season_start_year AS season, {d_money('salary')} AS salary,
    {d_money('inflation_adj_salary')} AS salary_inflation_adj
  FROM salaries),
clean_sal AS (
  SELECT player_name, season, salary, salary_inflation_adj FROM sal_parsed WHERE salary IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY player_name, season ORDER BY row_id) = 1)"""

CLEAN_PAYROLL_CTE = f"""clean_pay AS (
  SELECT * FROM (
    SELECT team AS team_name, season_start_year AS season, {d_money('payroll')} AS payroll,
      {d_money('inflation_adj_payroll')} AS payroll_inflation_adj
    FROM payroll) WHERE payroll IS NOT NULL)"""

CLEAN_BOX_SCORES_SQL = f"WITH {CLEAN_BOX_SCORES_CTE} SELECT * FROM clean_box"
CLEAN_SEASON_STATS_SQL = f"WITH {CLEAN_SEASON_STATS_CTE} SELECT * FROM clean_stats"
CLEAN_SALARIES_SQL = f"WITH {CLEAN_SALARIES_CTE} SELECT * FROM clean_sal"
CLEAN_PAYROLL_SQL = f"WITH {CLEAN_PAYROLL_CTE} SELECT * FROM clean_pay"
NORMALIZE_GAME_DATES_SQL = f"SELECT row_id, game_date AS game_date_text, {d_date('game_date')} AS game_date FROM box_scores"
QUARANTINE_BOX_SCORES_SQL = f"""
WITH lines AS (
  SELECT row_id, player_name, game_id, team, matchup, {d_date('game_date')} AS d,
    coalesce({d_minutes('min')} > 0, false) AS played
  FROM box_scores),
firsts AS (
  SELECT player_name, game_id, min(row_id) AS first_id FROM lines WHERE played GROUP BY player_name, game_id),
flagged AS (
  SELECT l.row_id, CASE
    WHEN NOT l.played THEN 'minutes'
    WHEN l.row_id <> f.first_id THEN 'duplicate'
    WHEN l.player_name IS NULL THEN 'name'
    WHEN l.d IS NULL THEN 'date'
    WHEN l.matchup IS NULL OR NOT (l.matchup = l.team || ' vs. ' || right(l.matchup, 3) OR l.matchup = l.team || ' @ ' || right(l.matchup, 3))
      OR NOT regexp_full_match(right(l.matchup, 3), '[A-Z]{{3}}') THEN 'matchup' END AS reason
  FROM lines l LEFT JOIN firsts f
    ON l.player_name IS NOT DISTINCT FROM f.player_name AND l.game_id = f.game_id)
SELECT row_id, reason FROM flagged WHERE reason IS NOT NULL"""

"""Team-level records, splits, payroll and roster summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statline.functions import exact_ratio, parse_game_date
from statline.operators import ordinal_within
from statline.functions.sql_text import d_date, d_ratio
from statline.plans.cleaning import CLEAN_BOX_SCORES_CTE, CLEAN_PAYROLL_CTE, CLEAN_SALARIES_CTE, CLEAN_SEASON_STATS_CTE

GAME = ["team", "season", "game_id"]


def team_game_results(raw_box: DataFrame, with_date: bool = False) -> DataFrame:
    """One row per (team, season, game_id) from all raw lines, repeats included.

    won: the team's lines there say 'W' and none 'L'; lost: the reverse.
    at_home / away: some lines' matchup contains ' vs. ' and none ' @ ', or the reverse.
    With `with_date`, also the earliest readable date of the team's lines there.
    """
    extra = [F.min(parse_game_date("game_date")).alias("game_date")] if with_date else []
    g = raw_box.groupBy(*GAME).agg(
        F.max(F.col("wl") == "W").alias("_w"),
        F.max(F.col("wl") == "L").alias("_l"),
        F.max(F.col("matchup").contains(" vs. ")).alias("_vs"),
        F.max(F.col("matchup").contains(" @ ")).alias("_at"),
        *extra,
    )
    t = F.lit(True)
    return g.select(
        *GAME,
        *(["game_date"] if with_date else []),
        (F.coalesce(F.col("_w"), F.lit(False)) & ~F.coalesce(F.col("_l"), F.lit(False))).alias("won"),
        (F.coalesce(F.col("_l"), F.lit(False)) & ~F.coalesce(F.col("_w"), F.lit(False))).alias("lost"),
        ((F.col("_vs") == t) & ~F.coalesce(F.col("_at"), F.lit(False))).alias("at_home"),
        ((F.col("_at") == t) & ~F.coalesce(F.col("_vs"), F.lit(False))).alias("away"),
    )


def team_season_records(raw_box: DataFrame) -> DataFrame:
    """Per (team, season): games, wins, losses and winning share."""
    games = team_game_results(raw_box)
    agg = games.groupBy("team", "season").agg(
        F.count(F.lit(1)).alias("games"),
        F.count(F.when(F.col("won"), 1)).alias("wins"),
        F.count(F.when(F.col("lost"), 1)).alias("losses"),
    )
    return agg.withColumn("win_pct", exact_ratio("wins", "wins + losses", 3))


def home_court_advantage(raw_box: DataFrame) -> DataFrame:
    """Per (team, season): winning share at home against winning share away."""
    decided = team_game_results(raw_box).filter((F.col("won") | F.col("lost")) & (F.col("at_home") | F.col("away")))
    agg = decided.groupBy("team", "season").agg(
        F.count(F.when(F.col("at_home"), 1)).alias("home_games"),
        F.count(F.when(F.col("at_home") & F.col("won"), 1)).alias("home_wins"),
        F.count(F.when(F.col("away"), 1)).alias("away_games"),
        F.count(F.when(F.col("away") & F.col("won"), 1)).alias("away_wins"),
    )
    return agg.select(
        "team", "season", "home_games", "home_wins",
        exact_ratio("home_wins", "home_games", 3).alias("home_win_pct"),
        "away_games", "away_wins",
        exact_ratio("away_wins", "away_games", 3).alias("away_win_pct"),
    )


def win_loss_consistency(raw_box: DataFrame) -> DataFrame:
    """Games whose lines do not show exactly two teams, one winner and one loser."""
    per_team = raw_box.groupBy("game_id", "team").agg(
        F.max(F.col("wl") == "W").alias("_w"), F.max(F.col("wl") == "L").alias("_l")
    )
    w = F.coalesce(F.col("_w"), F.lit(False))
    lo = F.coalesce(F.col("_l"), F.lit(False))
    per_game = per_team.groupBy("game_id").agg(
        F.count(F.col("team")).alias("team_count"),
        F.count(F.when(w & ~lo, 1)).alias("win_teams"),
        F.count(F.when(lo & ~w, 1)).alias("loss_teams"),
    )
    ok = (F.col("team_count") == 2) & (F.col("win_teams") == 1) & (F.col("loss_teams") == 1)
    return per_game.filter(~ok)


def team_game_totals(box: DataFrame) -> DataFrame:
    """Team box score per (game_id, team): season, players used and summed counts."""
    return box.groupBy("game_id", "team").agg(
        F.min("season").alias("season"),
        F.count(F.lit(1)).alias("players"),
        F.sum("points").cast("long").alias("points"),
        F.sum("rebounds").cast("long").alias("rebounds"),
        F.sum("assists").cast("long").alias("assists"),
    )


def team_season_payroll(payroll: DataFrame, franchises: DataFrame) -> DataFrame:
    """Payroll per (team code, season): clean payroll rows matched to a franchise by
    name with surrounding blanks trimmed; the largest amount when listed twice."""
    trimmed = payroll.select(
        F.regexp_replace("team_name", r"(?U)^\s+|\s+$", "").alias("team_name"), "season", "payroll"
    )
    per_name = trimmed.groupBy("team_name", "season").agg(F.max("payroll").alias("payroll"))
    fr = franchises.select(F.col("team_code").alias("team"), "team_name")
    return per_name.join(fr, "team_name", "inner").select("team", "season", "payroll")


def team_payroll_efficiency(records: DataFrame, team_payroll: DataFrame) -> DataFrame:
    """Per team-season with both: payroll, wins, losses and payroll per win."""
    return team_payroll.join(records, ["team", "season"], "inner").select(
        "team", "season", "payroll", "wins", "losses",
        F.when(F.col("wins") > 0, exact_ratio("payroll", "wins", 0)).alias("cost_per_win"),
    )


def salaried_stints(stints: DataFrame, salaries: DataFrame) -> DataFrame:
    """Stints joined to the season's salary on exact name; traded players carry it in full."""
    return stints.select("player_name", "season", "team").join(
        salaries.select("player_name", "season", "salary"), ["player_name", "season"], "inner"
    )


def salary_share_of_payroll(stints: DataFrame, salaries: DataFrame, team_payroll: DataFrame) -> DataFrame:
    """Each salaried stint's salary as a percentage of its team's payroll that season."""
    return salaried_stints(stints, salaries).join(team_payroll, ["team", "season"], "inner").select(
        "player_name", "season", "team", "salary", "payroll",
        (F.when(F.col("payroll") != 0, exact_ratio("CAST(salary AS DECIMAL(20,0)) * 100", "payroll", 2))).alias("share_pct"),
    )


def team_salary_vs_payroll(stints: DataFrame, salaries: DataFrame, team_payroll: DataFrame) -> DataFrame:
    """Per team-season: salaried stints, their summed salaries, the payroll and the gap."""
    listed = salaried_stints(stints, salaries).groupBy("team", "season").agg(
        F.count(F.lit(1)).alias("players"), F.sum("salary").cast("long").alias("listed_salaries")
    )
    return listed.join(team_payroll, ["team", "season"], "left").select(
        "team", "season", "players", "listed_salaries", "payroll",
        (F.col("payroll") - F.col("listed_salaries")).alias("gap"),
    )


def team_roster_turnover(stints: DataFrame) -> DataFrame:
    """Per (team, season): distinct players, how many return from last season, how many are new.

    A player's window within a team holds one row per season, so whether
    the previous row is the season before tells if the player returns.
    """
    members = stints.select("team", "season", "player_name").distinct()
    w = Window.partitionBy("team", "player_name").orderBy("season")
    back = (F.lag("season").over(w) == F.col("season") - 1) & F.col("player_name").isNotNull()
    agg = members.withColumn("_back", back).groupBy("team", "season").agg(
        F.count(F.col("player_name")).alias("roster_size"),
        F.count(F.when(F.col("_back"), 1)).alias("returning"),
    )
    return agg.withColumn("new_players", F.col("roster_size") - F.col("returning"))


def team_payroll_trend(payroll: DataFrame, franchises: DataFrame) -> DataFrame:
    """Per franchise and season: payroll in listed and in 2023 dollars, and the
    change in 2023 dollars from the franchise's previous season."""
    trimmed = payroll.select(
        F.regexp_replace("team_name", r"(?U)^\s+|\s+$", "").alias("team_name"), "season", "payroll", "payroll_inflation_adj"
    )
    per_name = trimmed.groupBy("team_name", "season").agg(
        F.max("payroll").alias("payroll"), F.max("payroll_inflation_adj").alias("payroll_adj")
    )
    fr = franchises.select(F.col("team_code").alias("team"), "team_name")
    cur = per_name.join(fr, "team_name", "inner").select("team", "season", "payroll", "payroll_adj")
    w = Window.partitionBy("team").orderBy("season")
    prev = F.when(F.lag("season").over(w) == F.col("season") - 1, F.lag("payroll_adj").over(w))
    return cur.withColumn("prev_payroll_adj", prev).select(
        "team", "season", "payroll", "payroll_adj", "prev_payroll_adj",
        F.when(
            F.col("prev_payroll_adj") != 0,
            exact_ratio("CAST(payroll_adj - prev_payroll_adj AS DECIMAL(20,0)) * 100", "prev_payroll_adj", 1),
        ).alias("change_pct"),
    )


def team_streaks(raw_box: DataFrame) -> DataFrame:
    """Per team-season: dated games and the longest runs of consecutive wins and losses.

    Games are ordered by date, then game id; a game that is neither a win nor
    a loss ends both runs.  Runs are islands: a game's position in the
    team-season minus its position among the team-season's games of the same
    result is constant along a run.  Positions come from `ordinal_within`,
    so a team-season with a large share of the games is split over slices,
    and runs are then counted by a map-side-combined aggregate.
    """
    games = team_game_results(raw_box, with_date=True).filter(F.col("game_date").isNotNull()).select(
        "team", "season", "game_id", "game_date",
        F.when(F.col("won"), "W").when(F.col("lost"), "L").otherwise("-").alias("_result"),
    )
    order = [F.col("game_date"), F.col("game_id")]
    numbered = ordinal_within(games, ["team", "season"], order, "_pos")
    numbered = ordinal_within(numbered, ["team", "season", "_result"], order, "_pos_result")
    islands = numbered.groupBy("team", "season", "_result", (F.col("_pos") - F.col("_pos_result")).alias("_island")).agg(
        F.count(F.lit(1)).alias("_run")
    )
    runs = islands.groupBy("team", "season").agg(
        F.sum("_run").alias("games"),
        F.coalesce(F.max(F.when(F.col("_result") == "W", F.col("_run"))), F.lit(0)).alias("longest_win_streak"),
        F.coalesce(F.max(F.when(F.col("_result") == "L", F.col("_run"))), F.lit(0)).alias("longest_loss_streak"),
    )
    return runs.select("team", "season", F.col("games").cast("long").alias("games"), "longest_win_streak", "longest_loss_streak")


# ---------------------------------------------------------------- SQL statements of the results
# DuckDB SQL over the raw tables, stating what the team summaries return.

GAME_RESULTS_CTE = """game_results AS (
  SELECT team, season, game_id,
    coalesce(bool_or(wl = 'W'), false) AND NOT coalesce(bool_or(wl = 'L'), false) AS won,
    coalesce(bool_or(wl = 'L'), false) AND NOT coalesce(bool_or(wl = 'W'), false) AS lost,
    coalesce(bool_or(contains(matchup, ' vs. ')), false) AND NOT coalesce(bool_or(contains(matchup, ' @ ')), false) AS at_home,
    coalesce(bool_or(contains(matchup, ' @ ')), false) AND NOT coalesce(bool_or(contains(matchup, ' vs. ')), false) AS away
  FROM box_scores GROUP BY team, season, game_id)"""

RECORDS_CTE = f"""{GAME_RESULTS_CTE},
records AS (
  SELECT team, season, count(*) AS games, count(*) FILTER (WHERE won) AS wins,
    count(*) FILTER (WHERE lost) AS losses
  FROM game_results GROUP BY team, season)"""

TEAM_SEASON_RECORDS_SQL = f"""WITH {RECORDS_CTE}
SELECT *, {d_ratio('wins', 'wins + losses', 3)} AS win_pct FROM records"""

HOME_COURT_ADVANTAGE_SQL = f"""WITH {GAME_RESULTS_CTE},
agg AS (
  SELECT team, season, count(*) FILTER (WHERE at_home) AS home_games,
    count(*) FILTER (WHERE at_home AND won) AS home_wins,
    count(*) FILTER (WHERE away) AS away_games, count(*) FILTER (WHERE away AND won) AS away_wins
  FROM game_results WHERE (won OR lost) AND (at_home OR away) GROUP BY team, season)
SELECT team, season, home_games, home_wins, {d_ratio('home_wins', 'home_games', 3)} AS home_win_pct,
  away_games, away_wins, {d_ratio('away_wins', 'away_games', 3)} AS away_win_pct
FROM agg"""

WIN_LOSS_CONSISTENCY_SQL = """WITH per_team AS (
  SELECT game_id, team, coalesce(bool_or(wl = 'W'), false) AS w, coalesce(bool_or(wl = 'L'), false) AS l
  FROM box_scores GROUP BY game_id, team),
per_game AS (
  SELECT game_id, count(team) AS team_count, count(*) FILTER (WHERE w AND NOT l) AS win_teams,
    count(*) FILTER (WHERE l AND NOT w) AS loss_teams
  FROM per_team GROUP BY game_id)
SELECT * FROM per_game WHERE NOT (team_count = 2 AND win_teams = 1 AND loss_teams = 1)"""

TEAM_GAME_TOTALS_SQL = f"""WITH {CLEAN_BOX_SCORES_CTE}
SELECT game_id, team, min(season) AS season, count(*) AS players, CAST(sum(points) AS BIGINT) AS points,
  CAST(sum(rebounds) AS BIGINT) AS rebounds, CAST(sum(assists) AS BIGINT) AS assists
FROM clean_box GROUP BY game_id, team"""

TEAM_PAYROLL_CTE = f"""{CLEAN_PAYROLL_CTE},
team_payroll AS (
  SELECT f.team_code AS team, p.season, max(p.payroll) AS payroll
  FROM clean_pay p JOIN franchises f ON regexp_replace(p.team_name, '^\\s+|\\s+$', '', 'g') = f.team_name
  GROUP BY f.team_code, p.season)"""

TEAM_PAYROLL_EFFICIENCY_SQL = f"""WITH {RECORDS_CTE}, {TEAM_PAYROLL_CTE}
SELECT p.team, p.season, p.payroll, r.wins, r.losses,
  CASE WHEN r.wins > 0 THEN {d_ratio('p.payroll', 'r.wins', 0)} END AS cost_per_win
FROM team_payroll p JOIN records r ON p.team = r.team AND p.season = r.season"""

SALARIED_STINTS_CTE = f"""{CLEAN_SEASON_STATS_CTE}, {CLEAN_SALARIES_CTE},
stints_paid AS (
  SELECT st.player_name, st.season, st.team, s.salary
  FROM clean_stats st JOIN clean_sal s ON st.player_name = s.player_name AND st.season = s.season)"""

SALARY_SHARE_OF_PAYROLL_SQL = f"""WITH {SALARIED_STINTS_CTE}, {TEAM_PAYROLL_CTE}
SELECT sp.player_name, sp.season, sp.team, sp.salary, tp.payroll,
  {d_ratio('sp.salary * 100', 'tp.payroll', 2)} AS share_pct
FROM stints_paid sp JOIN team_payroll tp ON sp.team = tp.team AND sp.season = tp.season"""

TEAM_SALARY_VS_PAYROLL_SQL = f"""WITH {SALARIED_STINTS_CTE}, {TEAM_PAYROLL_CTE},
listed AS (SELECT team, season, count(*) AS players, CAST(sum(salary) AS BIGINT) AS listed_salaries
  FROM stints_paid GROUP BY team, season)
SELECT l.team, l.season, l.players, l.listed_salaries, tp.payroll, tp.payroll - l.listed_salaries AS gap
FROM listed l LEFT JOIN team_payroll tp ON l.team = tp.team AND l.season = tp.season"""

TEAM_ROSTER_TURNOVER_SQL = f"""WITH {CLEAN_SEASON_STATS_CTE},
members AS (SELECT DISTINCT team, season, player_name FROM clean_stats),
agg AS (
  SELECT m.team, m.season, count(m.player_name) AS roster_size,
    count(p.player_name) AS "returning"
  FROM members m LEFT JOIN members p
    ON p.team = m.team AND p.season = m.season - 1 AND p.player_name = m.player_name
  GROUP BY m.team, m.season)
SELECT *, roster_size - "returning" AS new_players FROM agg"""

TEAM_PAYROLL_TREND_SQL = f"""WITH {CLEAN_PAYROLL_CTE},
cur AS (
  SELECT f.team_code AS team, p.season, max(p.payroll) AS payroll, max(p.payroll_inflation_adj) AS payroll_adj
  FROM clean_pay p JOIN franchises f ON regexp_replace(p.team_name, '^\\s+|\\s+$', '', 'g') = f.team_name
  GROUP BY f.team_code, p.season)
SELECT c.team, c.season, c.payroll, c.payroll_adj, p.payroll_adj AS prev_payroll_adj,
  {d_ratio('(c.payroll_adj - p.payroll_adj) * 100', 'p.payroll_adj', 1)} AS change_pct
FROM cur c LEFT JOIN cur p ON p.team = c.team AND p.season = c.season - 1"""

TEAM_STREAKS_SQL = f"""WITH {GAME_RESULTS_CTE},
dates AS (SELECT team, season, game_id, min({d_date('game_date')}) AS game_date FROM box_scores GROUP BY ALL),
games AS (
  SELECT g.*, d.game_date, CASE WHEN won THEN 'W' WHEN lost THEN 'L' ELSE '-' END AS result
  FROM game_results g JOIN dates d USING (team, season, game_id) WHERE d.game_date IS NOT NULL),
islands AS (
  SELECT team, season, result,
    row_number() OVER (PARTITION BY team, season ORDER BY game_date, game_id COLLATE "C")
    - row_number() OVER (PARTITION BY team, season, result ORDER BY game_date, game_id COLLATE "C") AS island
  FROM games),
runs AS (SELECT team, season, result, island, count(*) AS run FROM islands GROUP BY ALL)
SELECT team, season, CAST(sum(run) AS BIGINT) AS games,
  coalesce(max(run) FILTER (WHERE result = 'W'), 0) AS longest_win_streak,
  coalesce(max(run) FILTER (WHERE result = 'L'), 0) AS longest_loss_streak
FROM runs GROUP BY team, season"""

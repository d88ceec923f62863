"""Declared column specs for the raw inputs and the clean tables.

A raw column is found by name, never by position.  Each spec entry names
the column in the Parquet export, the header used by the original CSV
files, the clean name and the clean type.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    raw: str            # name in the Parquet export
    clean: str          # name in the clean table
    dtype: T.DataType   # clean type
    header: str = ""    # header in the original CSV files ("" = same as raw)
    raw_dtype: T.DataType | None = None  # type of the raw export column
    optional: bool = False  # CSV files may lack it

    @property
    def csv_header(self) -> str:
        return self.header or self.raw


S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()


def raw_schema(spec: list[Column]) -> T.StructType:
    """Schema used to read the raw export: only the named columns."""
    return T.StructType([T.StructField(c.raw, c.raw_dtype or c.dtype, True) for c in spec])


# Raw box-score export.  `min`, `game_date` stay text: they need lenient parsing.
BOX_SCORES = [
    Column("row_id", "row_id", L, "_c0"),
    Column("season", "season", I, "Season"),
    Column("game_id", "game_id", S, "Game_ID"),
    Column("player_name", "player_name", S, "PLAYER_NAME"),
    Column("team", "team", S, "Team"),
    Column("game_date", "game_date", S, "GAME_DATE"),
    Column("matchup", "matchup", S, "MATCHUP"),
    Column("wl", "win_loss", S, "WL"),
    Column("min", "minutes", S, "MIN"),
    Column("fgm", "fg_made", I, "FGM"),
    Column("fga", "fg_attempted", I, "FGA"),
    Column("fg_pct", "fg_pct", D, "FG_PCT"),
    Column("fg3m", "fg3_made", I, "FG3M"),
    Column("fg3a", "fg3_attempted", I, "FG3A"),
    Column("fg3_pct", "fg3_pct", D, "FG3_PCT"),
    Column("ftm", "ft_made", I, "FTM"),
    Column("fta", "ft_attempted", I, "FTA"),
    Column("ft_pct", "ft_pct", D, "FT_PCT"),
    Column("oreb", "off_rebounds", I, "OREB"),
    Column("dreb", "def_rebounds", I, "DREB"),
    Column("reb", "rebounds", I, "REB"),
    Column("ast", "assists", I, "AST"),
    Column("stl", "steals", I, "STL"),
    Column("blk", "blocks", I, "BLK"),
    Column("tov", "turnovers", I, "TOV"),
    Column("pf", "personal_fouls", I, "PF"),
    Column("pts", "points", I, "PTS"),
    Column("plus_minus", "plus_minus", I, "PLUS_MINUS"),
    Column("loaded_at", "loaded_at", T.TimestampNTZType(), optional=True),
]

# Raw season statistics: one row per player, season and team (or TOT).
SEASON_STATS = [
    Column("row_id", "row_id", L, "Unnamed: 0"),
    Column("season", "season", I, "Season"),
    Column("player", "player_name", S, "Player"),
    Column("pos", "position", S, "Pos"),
    Column("age", "age", I, "Age"),
    Column("tm", "team", S, "Tm"),
    Column("g", "games_played", I, "G"),
    Column("gs", "games_started", I, "GS"),
    Column("mp", "minutes_played", D, "MP"),
    Column("fg", "fg_made", D, "FG"),
    Column("fga", "fg_attempted", D, "FGA"),
    Column("fg_pct", "fg_pct", D, "FG%"),
    Column("fg3", "fg3_made", D, "3P"),
    Column("fg3a", "fg3_attempted", D, "3PA"),
    Column("fg3_pct", "fg3_pct", D, "3P%"),
    Column("fg2", "fg2_made", D, "2P"),
    Column("fg2a", "fg2_attempted", D, "2PA"),
    Column("fg2_pct", "fg2_pct", D, "2P%"),
    Column("efg_pct", "efg_pct", D, "eFG%"),
    Column("ft", "ft_made", D, "FT"),
    Column("fta", "ft_attempted", D, "FTA"),
    Column("ft_pct", "ft_pct", D, "FT%"),
    Column("orb", "off_rebounds", D, "ORB"),
    Column("drb", "def_rebounds", D, "DRB"),
    Column("trb", "total_rebounds", D, "TRB"),
    Column("ast", "assists", D, "AST"),
    Column("stl", "steals", D, "STL"),
    Column("blk", "blocks", D, "BLK"),
    Column("tov", "turnovers", D, "TOV"),
    Column("pf", "personal_fouls", D, "PF"),
    Column("pts", "points", D, "PTS"),
]

# Raw salary listings; money is text such as "$1,234,567".
SALARIES = [
    Column("row_id", "row_id", L, "_c0"),
    Column("player_name", "player_name", S, "playerName"),
    Column("season_start_year", "season", I, "seasonStartYear"),
    Column("salary", "salary", L, "salary", S),
    Column("inflation_adj_salary", "salary_inflation_adj", L, "inflationAdjSalary", S),
]

# Raw team payroll listings; no key.
PAYROLL = [
    Column("team", "team_name", S, "team"),
    Column("season_start_year", "season", I, "seasonStartYear"),
    Column("payroll", "payroll", L, "payroll", S),
    Column("inflation_adj_payroll", "payroll_inflation_adj", L, "inflationAdjPayroll", S),
]

FRANCHISES = [
    Column("team_code", "team_code", S),
    Column("team_name", "team_name", S),
    Column("first_season", "first_season", I),
    Column("last_season", "last_season", I),
    Column("conference", "conference", S),
]

ROSTER = [
    Column("player_id", "player_id", L),
    Column("full_name", "full_name", S),
    Column("position", "position", S),
    Column("height_inches", "height_inches", I),
    Column("weight_lbs", "weight_lbs", I),
    Column("draft_year", "draft_year", I),
]

RAW_SPECS = {
    "box_scores": BOX_SCORES,
    "season_stats": SEASON_STATS,
    "salaries": SALARIES,
    "payroll": PAYROLL,
    "franchises": FRANCHISES,
    "roster": ROSTER,
}

# Names of the original CSV files.
ORIGINAL_FILES = {
    "box_scores": "NBA Player Box Score Stats(1950 - 2022).csv",
    "season_stats": "NBA Player Stats(1950 - 2022).csv",
    "salaries": "NBA Salaries(1990-2023).csv",
    "payroll": "NBA Payroll(1990-2023).csv",
}

# Column order of the clean box-score table.
CLEAN_BOX_SCORE_COLUMNS = [c.clean for c in BOX_SCORES if c.clean not in ("row_id", "loaded_at")] + [
    "pts_per36", "reb_per36", "ast_per36", "true_shooting_pct", "is_home",
]
CLEAN_SEASON_STATS_COLUMNS = [c.clean for c in SEASON_STATS if c.clean != "row_id"]
CLEAN_SALARY_COLUMNS = ["player_name", "season", "salary", "salary_inflation_adj"]
CLEAN_PAYROLL_COLUMNS = ["team_name", "season", "payroll", "payroll_inflation_adj"]

# The salary models' eleven features, in order.
SALARY_FEATURES = [
    "age", "games_played", "mpg", "ppg", "rpg", "apg", "spg", "bpg",
    "fg_pct", "fg3_pct", "efg_pct",
]
# Features that must be present for a row to enter the models.
REQUIRED_FEATURES = ["fg_pct", "fg3_pct", "efg_pct"]

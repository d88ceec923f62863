"""SQL statements of query results, gathered by query name, and a comparer.

Each statement is DuckDB SQL over the raw tables registered as views under
their own names (box_scores, season_stats, salaries, payroll, franchises,
roster).  The statements live beside the code of the queries they state.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL that returns the same rows."""
    from statline.plans import cleaning, history, identities, players, quality, salary, teams, views

    return {
        "win_loss_splits": players.WIN_LOSS_SPLITS_SQL,
        "home_away_splits": players.HOME_AWAY_SPLITS_SQL,
        "player_career_highs": players.PLAYER_CAREER_HIGHS_SQL,
        "season_scoring_leaders": players.SEASON_SCORING_LEADERS_SQL,
        "player_rolling_scoring": players.PLAYER_ROLLING_SCORING_SQL,
        "double_doubles": players.DOUBLE_DOUBLES_SQL,
        "player_scoring_consistency": players.PLAYER_SCORING_CONSISTENCY_SQL,
        "player_team_history": players.PLAYER_TEAM_HISTORY_SQL,
        "traded_player_seasons": players.TRADED_PLAYER_SEASONS_SQL,
        "age_performance_curve": players.AGE_PERFORMANCE_CURVE_SQL,
        "season_stats_reconciliation": players.SEASON_STATS_RECONCILIATION_SQL,
        "tot_row_reconciliation": players.TOT_ROW_RECONCILIATION_SQL,
        "roster_profile_by_position": players.ROSTER_PROFILE_BY_POSITION_SQL,
        "namesake_report": players.NAMESAKE_REPORT_SQL,
        "player_dimension": players.PLAYER_DIMENSION_SQL,
        "team_season_records": teams.TEAM_SEASON_RECORDS_SQL,
        "home_court_advantage": teams.HOME_COURT_ADVANTAGE_SQL,
        "win_loss_consistency": teams.WIN_LOSS_CONSISTENCY_SQL,
        "team_game_totals": teams.TEAM_GAME_TOTALS_SQL,
        "team_payroll_efficiency": teams.TEAM_PAYROLL_EFFICIENCY_SQL,
        "salary_share_of_payroll": teams.SALARY_SHARE_OF_PAYROLL_SQL,
        "team_salary_vs_payroll": teams.TEAM_SALARY_VS_PAYROLL_SQL,
        "team_roster_turnover": teams.TEAM_ROSTER_TURNOVER_SQL,
        "team_payroll_trend": teams.TEAM_PAYROLL_TREND_SQL,
        "team_streaks": teams.TEAM_STREAKS_SQL,
        "position_scoring_by_era": players.POSITION_SCORING_BY_ERA_SQL,
        "salary_rank_in_season": salary.SALARY_RANK_IN_SEASON_SQL,
        "salary_growth_by_player": salary.SALARY_GROWTH_BY_PLAYER_SQL,
        "position_salary_summary": salary.POSITION_SALARY_SUMMARY_SQL,
        "value_per_million_leaders": salary.VALUE_PER_MILLION_LEADERS_SQL,
        "scoring_salary_correlation": salary.SCORING_SALARY_CORRELATION_SQL,
        "salary_join_coverage": salary.SALARY_JOIN_COVERAGE_SQL,
        "name_variant_report": salary.NAME_VARIANT_REPORT_SQL,
        "complete_salaries": salary.COMPLETE_SALARIES_SQL,
        "player_identities": identities.PLAYER_IDENTITIES_SQL,
        "clean_box_score_history": history.CLEAN_BOX_SCORE_HISTORY_SQL,
        "payroll_conflicts": salary.PAYROLL_CONFLICTS_SQL,
        "box_score_consistency_checks": quality.BOX_SCORE_CONSISTENCY_CHECKS_SQL,
        "duplicate_key_report": quality.DUPLICATE_KEY_REPORT_SQL,
        "era_coverage_report": quality.ERA_COVERAGE_REPORT_SQL,
        "late_box_score_rows": quality.LATE_BOX_SCORE_ROWS_SQL,
        "player_season_averages": views.PLAYER_SEASON_AVERAGES_SQL,
        "box_scores_incremental_merge": cleaning.CLEAN_BOX_SCORES_SQL,
        "salary_upsert": cleaning.CLEAN_SALARIES_SQL,
        "player_careers": views.PLAYER_CAREERS_SQL,
        "league_trends": views.LEAGUE_TRENDS_SQL,
        "player_stats_with_salary": views.PLAYER_STATS_WITH_SALARY_SQL,
        "salary_training_set": views.SALARY_TRAINING_SET_SQL,
        "clean_box_scores": cleaning.CLEAN_BOX_SCORES_SQL,
        "clean_season_stats": cleaning.CLEAN_SEASON_STATS_SQL,
        "clean_salaries": cleaning.CLEAN_SALARIES_SQL,
        "clean_payroll": cleaning.CLEAN_PAYROLL_SQL,
        "normalize_game_dates": cleaning.NORMALIZE_GAME_DATES_SQL,
        "quarantine_box_scores": cleaning.QUARANTINE_BOX_SCORES_SQL,
    }


TABLES = ("box_scores", "season_stats", "salaries", "payroll", "franchises", "roster")


def duckdb_rows(sql: str, folder: str, tables: Iterable[str] = TABLES) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB over `<folder>/<table>.parquet` views; return (columns, rows)."""
    import duckdb

    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x), digits) for x in v.toArray())
    if isinstance(v, int) and not isinstance(v, bool):
        return v
    return v


def multiset(rows: Iterable[Iterable], digits: int = 9) -> Counter:
    """Rows as a multiset of tuples with doubles compared to `digits` significant digits."""
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def differences(left: Counter, right: Counter, limit: int = 5) -> list[str]:
    """Human-readable differences between two multisets of rows."""
    out = []
    for row, n in (left - right).items():
        out.append(f"only left x{n}: {row}")
        if len(out) >= limit:
            break
    for row, n in (right - left).items():
        out.append(f"only right x{n}: {row}")
        if len(out) >= 2 * limit:
            break
    return out

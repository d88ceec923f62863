"""Queries over a made-up league of two teams, with results worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer

from statline import jobs
from statline.plans import models
from statline.schemas import RAW_SPECS, raw_schema

SHOOTING = {"fg_pct": 0.5, "fg3_pct": 0.4, "efg_pct": 0.55}
STINT = {"age": 25, "trb": 5.0, "ast": 3.0, "stl": 1.0, "blk": 0.5, "pts": 10.0} | SHOOTING
LEAGUE = {
    "season_stats": [
        STINT | {"row_id": 0, "season": 2000, "player": "Ann", "tm": "AAA", "g": 30, "mp": 20.0},
        STINT | {"row_id": 1, "season": 2001, "player": "Ann", "tm": "AAA", "g": 40, "mp": 20.0},
        STINT | {"row_id": 2, "season": 2001, "player": "Bob", "tm": "TOT", "g": 50, "mp": 14.0},
        STINT | {"row_id": 3, "season": 2001, "player": "Bob", "tm": "AAA", "g": 20, "mp": 12.0},
        STINT | {"row_id": 4, "season": 2001, "player": "Bob", "tm": "BBB", "g": 30, "mp": 15.0},
        STINT | {"row_id": 5, "season": 2001, "player": "Bob", "tm": "BBB", "g": 99, "mp": 15.0},
        STINT | {"row_id": 6, "season": 2001, "player": "Cyd", "tm": "BBB", "g": 19, "mp": 15.0},
    ],
    "salaries": [
        {"row_id": i, "player_name": name, "season_start_year": season, "salary": pay, "inflation_adj_salary": adjusted}
        for i, (name, season, pay, adjusted) in enumerate([
            ("Ann", 2000, "$100", "$200"), ("Ann", 2001, "$150", "$250"), ("Bob", 2001, "$1,000", "$2,000"),
            ("bob ", 2001, "$7", "$7"), ("Cyd", 2001, "$10", "$10"), ("Ann", 2001, "$999", "$999"),
        ])
    ],
    "payroll": [
        {"team": team, "season_start_year": season, "payroll": pay, "inflation_adj_payroll": pay}
        for team, season, pay in [
            ("Alphas", 2000, "$0"), ("Alphas ", 2001, "$3,000"), ("Alphas", 2001, "$4,000"), ("Betas", 2001, "$2,000"),
            ("Betas", 2001, "$1,500"),
        ]
    ],
    "franchises": [{"team_code": "AAA", "team_name": "Alphas"}, {"team_code": "BBB", "team_name": "Betas"}],
    "box_scores": [
        {"row_id": i, "season": 2001, "game_id": game, "player_name": name, "team": team, "matchup": matchup, "wl": wl,
         "min": minutes, "pts": points, "reb": rebounds, "ast": assists}
        for i, (game, name, team, matchup, wl, minutes, points, rebounds, assists) in enumerate([
            ("1", "Ann", "AAA", "AAA vs. BBB", "W", "36", 20, 10, 10), ("1", "Bob", "BBB", "BBB @ AAA", "L", "18", 11, 9, None),
            ("2", "Ann", "AAA", "AAA @ BBB", "L", "10", 5, 0, 0), ("2", "Bob", "BBB", "BBB vs. AAA", "W", "20", 10, 10, 0),
            ("3", "Ann", "AAA", "AAA vs. BBB", "W", "DNP", None, None, None),
        ])
    ],
}

EXPECTED = {
    "traded_player_seasons": {("Bob", 2001, 2, ("AAA", "BBB"), 50)},
    "tot_row_reconciliation": {("Bob", 2001, 50, 2, 50)},
    "team_roster_turnover": {("AAA", 2000, 1, 0, 1), ("AAA", 2001, 2, 1, 1), ("BBB", 2001, 2, 0, 2)},
    "payroll_conflicts": {("Betas", 2001, 2, 2, 1500, 2000)},
    "salary_share_of_payroll": {
        ("Ann", 2000, "AAA", 100, 0, None), ("Ann", 2001, "AAA", 150, 4000, 3.75), ("Bob", 2001, "AAA", 1000, 4000, 25.0),
        ("Bob", 2001, "BBB", 1000, 2000, 50.0), ("Cyd", 2001, "BBB", 10, 2000, 0.5),
    },
    "salary_growth_by_player": {
        ("Ann", 2000, 100, None, None), ("Ann", 2001, 150, 100, 50.0), ("Bob", 2001, 1000, None, None),
        ("bob ", 2001, 7, None, None), ("Cyd", 2001, 10, None, None),
    },
    "double_doubles": {("Ann", 2, 1, 1), ("Bob", 2, 1, 0)},
    "win_loss_splits": {("Ann", 1, 20.0, 1, 5.0), ("Bob", 1, 10.0, 1, 11.0)},
    "win_loss_consistency": {("3", 1, 1, 0)},
    "home_court_advantage": {("AAA", 2001, 2, 2, 1.0, 1, 0, 0.0), ("BBB", 2001, 1, 1, 1.0, 1, 0, 0.0)},
    "team_payroll_efficiency": {("AAA", 2001, 4000, 2, 1, 2000.0), ("BBB", 2001, 2000, 1, 1, 2000.0)},
    "name_variant_report": {("Bob", "bob ", "bob", 1)},
    "salary_join_coverage": {(2001, 2, 2, 2, 100.0)},
    "salary_feature_matrix": {
        (name, season, pay, (25.0, games, minutes, 10.0, 5.0, 3.0, 1.0, 0.5, 0.5, 0.4, 0.55))
        for name, season, pay, games, minutes in [
            ("Ann", 2000, 200.0, 30.0, 20.0), ("Ann", 2001, 250.0, 40.0, 20.0),
            ("Bob", 2001, 2000.0, 20.0, 12.0), ("Bob", 2001, 2000.0, 30.0, 15.0),
        ]
    },
}


@pytest.fixture(scope="module")
def league(spark, tmp_path_factory) -> str:
    root = tmp_path_factory.mktemp("league")
    for name, rows in LEAGUE.items():
        schema = raw_schema(RAW_SPECS[name])
        filled = [tuple(row.get(column) for column in schema.names) for row in rows]
        spark.createDataFrame(filled, schema).write.parquet(f"{root}/{name}.parquet")
    return str(root)


def _rows(df) -> list[tuple]:
    return [tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in df.collect()]


@pytest.mark.parametrize("name", EXPECTED)
def test_query(spark, league, name):
    rows = _rows(getattr(jobs, name)(spark, league))
    assert set(rows) == EXPECTED[name] and len(rows) == len(EXPECTED[name])


@pytest.fixture
def hundred_a_minute() -> PipelineModel:
    """A made-up model: 100 dollars for each minute per game."""
    return PipelineModel([SQLTransformer(statement="SELECT *, 100 * mpg AS prediction FROM __THIS__")])


def test_predictions_and_gaps(spark, league, hundred_a_minute):
    scored = models.salary_predictions(hundred_a_minute, jobs.model_rows(spark, league))
    rows = _rows(scored.select("player_name", "season", "actual_salary", "predicted_salary", "overpay_amount", "overpay_pct"))
    assert rows == [
        ("Bob", 2001, 2000, 1200.0, 800.0, 66.7), ("Bob", 2001, 2000, 1500.0, 500.0, 33.3),
        ("Ann", 2001, 250, 2000.0, -1750.0, -87.5), ("Ann", 2000, 200, 2000.0, -1800.0, -90.0),
    ]


def test_team_overpay(spark, league, hundred_a_minute):
    scored = models.predict(hundred_a_minute, jobs.model_rows(spark, league, keep_team=True))
    assert set(_rows(models.team_overpay_summary(scored))) == {
        ("AAA", 2000, 1, 200, 2000.0, -1800.0), ("AAA", 2001, 2, 2250, 3200.0, -475.0), ("BBB", 2001, 1, 2000, 1500.0, 500.0),
    }


def test_ranked_lists(spark, league, hundred_a_minute):
    scored = models.salary_predictions(hundred_a_minute, jobs.model_rows(spark, league))
    assert set(_rows(models.ranked_lists(scored, since=2001, k=2))) == {
        ("most_overpaid", 1, "Bob", 2001, 800.0), ("most_overpaid", 2, "Bob", 2001, 500.0),
        ("best_value", 1, "Ann", 2001, -1750.0), ("best_value", 2, "Bob", 2001, 500.0),
    }

"""Hand-computed cases for the parsers, rates, rounding and cleaners.

Every input row here is made up for the test.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from statline.functions import (
    exact_mean,
    home_flag,
    normalize_name,
    parse_game_date,
    parse_minutes,
    parse_money,
    per_minutes,
    residual_pct,
    true_shooting,
)
from statline.plans import cleaning, views
from statline.schemas import BOX_SCORES, SALARIES, SEASON_STATS, raw_schema


def one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


def test_minutes_parsing(spark):
    rows = [("34",), ("28.5",), ("DNP",), ("",), (None,), ("NaN",), ("-1",), ("34:12",), ("0",), ("0:00",)]
    got = [r["m"] for r in spark.createDataFrame(rows, "t string").select(parse_minutes("t").alias("m")).collect()]
    assert got == [34.0, 28.5, None, None, None, None, None, None, 0.0, None]


def test_game_dates(spark):
    rows = [("APR 05, 2021",), ("Apr 5, 2021",), ("April 5, 2021",), ("2021-04-05",), ("FEB 30, 2021",),
            ("junk",), (None,), ("unknown",)]
    got = [r["d"] for r in spark.createDataFrame(rows, "t string").select(parse_game_date("t").alias("d")).collect()]
    assert got == [dt.date(2021, 4, 5)] * 4 + [None] * 4


def test_money(spark):
    rows = [("$1,234,567",), ("$1,234.50",), ("n/a",), ("",), (None,), ("$0",), ("12abc",)]
    got = [r["m"] for r in spark.createDataFrame(rows, "t string").select(parse_money("t").alias("m")).collect()]
    assert got == [1234567, 1234, None, None, None, 0, None]


def test_home_flag(spark):
    rows = [("A vs. B",), ("A @ B",), ("A vs B",), (None,)]
    got = [r["h"] for r in spark.createDataFrame(rows, "t string").select(home_flag("t").alias("h")).collect()]
    assert got == [True, False, False, False]


def test_rates_and_rounding(spark):
    df = spark.createDataFrame(
        [(30, 40.0, 20, 10), (1, 16.0, 0, 0), (3, 10.0, 1, 0), (0, 10.0, 0, 0), (5, 10.0, None, 2)],
        "pts int, m double, fga int, fta int",
    )
    got = df.select(per_minutes("pts", "m").alias("p36"), true_shooting("pts", "fga", "fta").alias("ts")).collect()
    assert [r["p36"] for r in got] == [27.0, 2.3, 10.8, 0.0, 18.0]
    assert [r["ts"] for r in got] == [0.615, None, 1.5, None, None]


def test_exact_mean_is_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 0.111), (2, 0.25), (2, 0.2), (3, None), (4, -0.25), (4, -0.2)], "g int, x double")
    got = {r["g"]: r["m"] for r in df.groupBy("g").agg(exact_mean("x", 3).alias("m")).collect()}
    assert got == {1: 0.556, 2: 0.225, 3: None, 4: -0.225}
    got1 = {r["g"]: r["m"] for r in df.groupBy("g").agg(exact_mean("x", 1).alias("m")).collect()}
    assert got1[2] == 0.2 and got1[4] == -0.2


def test_residual_pct_signs(spark):
    df = spark.createDataFrame([(150, 100.0), (150, 0.0), (150, -50.0)], "a long, p double")
    assert [r["r"] for r in df.select(residual_pct("a", "p").alias("r")).collect()] == [50.0, None, -400.0]


def test_normalize_name(spark):
    # Made-up names with accents, case and blank variants.
    rows = [("  Éric   DUPRÉ ",), ("eric dupre",), ("Zoë\tO'Neal",), ("Nikola Jokić",)]
    got = [r["n"] for r in spark.createDataFrame(rows, "t string").select(normalize_name("t").alias("n")).collect()]
    assert got == ["eric dupre", "eric dupre", "zoe o'neal", "nikola jokic"]


def _raw_box(spark, rows):
    cols = [c.raw for c in BOX_SCORES]
    full = []
    for r in rows:
        base = {c: None for c in cols}
        base.update(r)
        full.append(tuple(base[c] for c in cols))
    return spark.createDataFrame(full, raw_schema(BOX_SCORES))


def test_clean_box_scores_dedup_and_filters(spark):
    # Made-up raw lines: a 0-minute first copy, two valid copies, junk minutes and a game id with zeros.
    rows = [
        dict(row_id=1, season=2020, game_id="0021", player_name="A", team="AAA", min="0", pts=5, fga=2, fta=0,
             matchup="AAA vs. BBB", game_date="Feb 30, 2021"),
        dict(row_id=2, season=2020, game_id="0021", player_name="A", team="AAA", min="20", pts=10, fga=8, fta=2,
             matchup="AAA vs. BBB", game_date="APR 05, 2021"),
        dict(row_id=3, season=2020, game_id="0021", player_name="A", team="AAA", min="25", pts=12, fga=8, fta=2,
             matchup="AAA vs. BBB", game_date="APR 05, 2021"),
        dict(row_id=4, season=2020, game_id="0022", player_name=None, team="AAA", min="12.5", pts=1, matchup=None),
        dict(row_id=5, season=2020, game_id="0022", player_name=None, team="AAA", min="30", pts=9),
        dict(row_id=6, season=2020, game_id="0023", player_name="B", team="AAA", min="DNP", pts=0),
        dict(row_id=7, season=2020, game_id="0023", player_name="B", team="AAA", min="34:12", pts=0),
    ]
    out = cleaning.clean_box_scores(_raw_box(spark, rows), keep_row_id=True).orderBy("row_id").collect()
    assert [r["row_id"] for r in out] == [2, 4]
    assert out[0]["game_id"] == "0021" and out[0]["minutes"] == 20.0 and out[0]["is_home"] is True
    assert out[0]["game_date"] == dt.date(2021, 4, 5)
    assert out[1]["is_home"] is False and out[1]["pts_per36"] == 2.9
    reasons = dict(cleaning.quarantine_box_scores(_raw_box(spark, rows)).collect())
    assert reasons == {1: "minutes", 3: "duplicate", 4: "name", 5: "duplicate", 6: "minutes", 7: "minutes"}


def _raw(spark, spec, rows):
    cols = [c.raw for c in spec]
    return spark.createDataFrame([tuple({**{c: None for c in cols}, **r}[c] for c in cols) for r in rows], raw_schema(spec))


def test_season_stats_drop_totals_and_nulls(spark):
    rows = [
        dict(row_id=1, season=2000, player="P", tm="AAA", g=10),
        dict(row_id=2, season=2000, player="P", tm="BBB", g=5),
        dict(row_id=3, season=2000, player="P", tm="TOT", g=15),
        dict(row_id=4, season=2000, player="P", tm=None, g=15),
        dict(row_id=5, season=2000, player="P", tm="AAA", g=11),
    ]
    out = cleaning.clean_season_stats(_raw(spark, SEASON_STATS, rows)).collect()
    assert sorted((r["team"], r["games_played"]) for r in out) == [("AAA", 10), ("BBB", 5)]


def test_salaries_keep_first_usable(spark):
    rows = [
        dict(row_id=1, player_name="P", season_start_year=2000, salary="n/a", inflation_adj_salary="$5"),
        dict(row_id=2, player_name="P", season_start_year=2000, salary="$1,234.50", inflation_adj_salary="junk"),
        dict(row_id=3, player_name="P", season_start_year=2000, salary="$9", inflation_adj_salary="$9"),
        dict(row_id=4, player_name="Q", season_start_year=2000, salary="$0", inflation_adj_salary="$0"),
    ]
    out = {r["player_name"]: r for r in cleaning.clean_salaries(_raw(spark, SALARIES, rows)).collect()}
    assert out["P"]["salary"] == 1234 and out["P"]["salary_inflation_adj"] is None
    assert out["Q"]["salary"] == 0


def test_traded_player_gets_full_salary_and_zero_guards(spark):
    box = spark.createDataFrame(
        [("P", 2000, "AAA", 0, 1, 1, 10.0), ("P", 2000, "BBB", 4, 1, 1, 10.0)],
        "player_name string, season int, team string, points int, rebounds int, assists int, minutes double",
    )
    for c in ("steals", "blocks", "turnovers", "plus_minus", "fg3_attempted"):
        box = box.withColumn(c, F.lit(None).cast("int"))
    for c in ("fg_pct", "fg3_pct", "ft_pct", "true_shooting_pct", "pts_per36"):
        box = box.withColumn(c, F.lit(None).cast("double"))
    sal = spark.createDataFrame([("P", 2000, 0, 0), ("P", 2001, 5, 5)], "player_name string, season int, salary long, salary_inflation_adj long")
    out = views.player_stats_with_salary(views.player_season_averages(box), sal).orderBy("team").collect()
    assert [r["team"] for r in out] == ["AAA", "BBB"]
    assert all(r["salary"] == 0 for r in out)
    assert out[0]["cost_per_point"] is None and out[0]["ppg_per_million"] is None

"""Impact ratings against a plain ridge regression, and the laws of salary ranges."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from statline.plans import impact, models, ranges
from statline.schemas import SALARY_FEATURES

LINES = "season int, game_id string, player_name string, team string, points int, minutes double"


def _ridge(lines, penalty=16.0):
    """Ratings of one season by a dense solve."""
    games = {}
    for _, game, name, team, points, minutes in lines:
        games.setdefault(game, []).append((name, team, points, minutes))
    names = sorted({line[2] for line in lines if line[2] is not None})
    weights, margins = [], []
    for rows in games.values():
        scores = {}
        for _, team, points, _ in rows:
            scores.setdefault(team, []).extend([] if points is None else [points])
        if len(scores) != 2 or not all(scores.values()):
            continue
        first, second = sorted(scores)
        row = dict.fromkeys(names, 0.0)
        for name, team, _, minutes in rows:
            if name is not None:
                row[name] += minutes / 48 * (1 if team == first else -1)
        weights.append([row[n] for n in names])
        margins.append(sum(scores[first]) - sum(scores[second]))
    w, m = np.array(weights), np.array(margins)
    solved = np.linalg.solve(w.T @ w + penalty * np.eye(len(names)), w.T @ m)
    return {n: (int((w[:, i] != 0).sum()), r) for i, (n, r) in enumerate(zip(names, solved)) if w[:, i].any()}


def test_ratings_of_ordinary_seasons_take_no_joined_steps(spark, monkeypatch):
    monkeypatch.setattr(impact, "_times_minutes", lambda *_: pytest.fail("a small season was solved by joins"))
    lines = [(2001, "g", "a", "AAA", 9, 48.0), (2001, "g", "b", "BBB", 5, 48.0)]
    found = impact.player_impact_ratings(spark.createDataFrame(lines, LINES)).collect()
    # Ratings a and -a minimise (4 - 2a)^2 + 16 * 2a^2.
    assert {r["player_name"]: round(r["rating"], 6) for r in found} == {"a": round(4 / 18, 6), "b": round(-4 / 18, 6)}


@pytest.mark.parametrize("task_lines", [impact.TASK_LINES, 0])
def test_ratings_equal_a_dense_solve(spark, task_lines):
    draw = random.Random(3)
    lines = []
    for season in (2001, 2002):
        for g in range(12):
            for team in draw.sample(["AAA", "BBB", "CCC"], 2):
                for p in draw.sample(range(6), 4):
                    name = None if p == 5 else f"{team}{p}"
                    lines.append((season, f"g{g}", name, team, draw.choice([None, *range(30)]), draw.randint(1, 96) / 2))
        # Left out: a game of one team, of three teams, and one whose second team has no points.
        lines += [(season, "one", "AAA1", "AAA", 9, 30.0), *((season, "three", f"{t}1", t, 9, 30.0) for t in ("AAA", "BBB", "CCC"))]
        lines += [(season, "blank", "AAA1", "AAA", 9, 30.0), (season, "blank", "only here", "BBB", None, 30.0)]
    found = impact.player_impact_ratings(spark.createDataFrame(lines, LINES), task_lines=task_lines).collect()
    for season in (2001, 2002):
        want = _ridge([line for line in lines if line[0] == season])
        got = {r["player_name"]: (r["games"], r["rating"]) for r in found if r["season"] == season}
        assert got.keys() == want.keys()
        for name, (games, rating) in want.items():
            assert got[name] == (games, pytest.approx(rating, rel=1e-3, abs=1e-6))


def test_ratings_of_no_games(spark):
    assert impact.player_impact_ratings(spark.createDataFrame([], LINES)).count() == 0


def _stints(spark, count):
    """Made-up stints whose pay follows the first feature, with some features missing."""
    draw = random.Random(5)
    rows = []
    for i in range(count):
        features = [draw.uniform(1, 30) for _ in SALARY_FEATURES]
        pay = int(1e5 * features[0] * draw.lognormvariate(0, 0.3))
        rows.append((f"p{i // 2}", 2000 + i % 2, "AAA", pay, *features))
    columns = ", ".join(f"{c} double" for c in SALARY_FEATURES)
    df = spark.createDataFrame(rows, f"player_name string, season int, team string, salary long, {columns}")
    return df.withColumn(models.IMPUTED[0], F.when(F.col("salary") % 5 > 0, F.col(models.IMPUTED[0])))


def test_a_range_does_not_depend_on_its_own_salary(spark):
    quick = models.BoostSettings(rounds=2, parallel_trees=2, max_depth=2)
    rows = _stints(spark, 300)
    mine = (F.col("player_name") == "p7") & (F.col("season") == 2001)
    other = rows.withColumn("salary", F.when(mine, F.lit(10**9)).otherwise(F.col("salary")))
    before, after = (ranges.salary_ranges(df, settings=quick).collect() for df in (rows, other))
    assert len(before) == 300 and all(r["low"] <= r["high"] for r in before)
    assert 0.7 < sum(r["verdict"] == "within" for r in before) / 300 < 0.9
    (old,), (new,) = ([r for r in found if (r["player_name"], r["season"]) == ("p7", 2001)] for found in (before, after))
    assert (old["low"], old["high"]) == (new["low"], new["high"]) and new["verdict"] == "overpaid"


def test_few_stints_have_no_range(spark):
    found = ranges.salary_ranges(_stints(spark, 20)).collect()
    assert len(found) == 20 and {(r["low"], r["high"], r["verdict"]) for r in found} == {(None, None, None)}

"""Comparable players against a plain comparison of all stints of a season."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd

from statline import jobs
from statline.plans.comparables import comparable_players
from statline.schemas import SALARY_FEATURES


def _farthest_allowed(stints: pd.DataFrame) -> dict[tuple, list[float]]:
    """Per stint, the sorted distances of its five nearest stints of other players."""
    out = {}
    for _, season in stints.groupby("season"):
        x = season[SALARY_FEATURES].to_numpy(float)
        spread = x.std(axis=0)
        x = x[:, spread > 0] / spread[spread > 0]
        names = season["player_name"].to_numpy()
        for i, key in enumerate(zip(names, season["season"], season["team"])):
            out[key] = sorted(np.linalg.norm(x - x[i], axis=1)[names != names[i]])[:5]
    return out


def _distances(rows) -> dict[tuple, list[float]]:
    out, partners = defaultdict(list), defaultdict(set)
    for r in sorted(rows, key=lambda r: r["rank"]):
        key = (r["player_name"], r["season"], r["team"])
        out[key].append(r["distance"])
        partners[key].add((r["similar_player"], r["similar_team"]))
        assert r["rank"] == len(out[key]) == len(partners[key]) and r["similar_player"] != r["player_name"]
    return out


def test_ordinary_seasons_are_exact(spark, data_root):
    root = f"{data_root}/sf0.01"
    want = _farthest_allowed(jobs.model_rows(spark, root, keep_team=True).dropna(subset=SALARY_FEATURES).toPandas())
    got = _distances(jobs.comparable_players(spark, root).collect())
    assert len(want) > 100
    for key, distances in want.items():
        np.testing.assert_allclose(got.get(key, []), distances, atol=1e-9)


def test_a_large_season_is_split_and_keeps_its_neighbours(spark):
    # Made-up stints: one season holds nearly all of them, hundreds of them equal; one feature is constant.
    rng = np.random.default_rng(5)
    x = rng.normal(size=(4000, 3)) @ rng.normal(size=(3, len(SALARY_FEATURES))) + 0.5 * rng.normal(size=(4000, len(SALARY_FEATURES)))
    x[:700] = x[0]
    x[:, 2] = 7.0
    stints = pd.DataFrame(x, columns=SALARY_FEATURES).assign(
        player_name=[f"P{i // 2 if i % 10 == 1 else i}" for i in range(4000)], team=[f"T{i}" for i in range(4000)],
        season=[1999 if i > 3996 else 2000 for i in range(4000)], salary=range(4000),
    )
    types = ", ".join(f"{f} double" for f in SALARY_FEATURES)
    df = spark.createDataFrame(stints, f"{types}, player_name string, team string, season int, salary long")
    got, want = _distances(comparable_players(df, most_in_cell=200).collect()), _farthest_allowed(stints)
    assert {k: len(v) for k, v in got.items()} == {k: len(v) for k, v in want.items() if v}
    near = [d <= want[key][-1] + 1e-9 for key, distances in got.items() for d in distances]
    assert np.mean(near) >= 0.9


def test_no_stints(spark, data_root):
    rows = jobs.model_rows(spark, f"{data_root}/sf0.01", keep_team=True).filter("season < 0")
    assert comparable_players(rows).collect() == []

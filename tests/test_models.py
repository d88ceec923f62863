"""Salary models: least squares against NumPy, held-out accuracy, metric laws,
save-and-load round trips, the split and the rankings."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from statline import jobs
from statline.oracle import multiset
from statline.plans import cleaning, models
from statline.schemas import SALARY_FEATURES
from statline.sources import raw_table


def _made_up_rows(spark, n=400, seed=7, nulls=True):
    """Made-up model rows: salary is a known linear function of the features plus noise."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, len(SALARY_FEATURES))) * 3 + 10
    w = np.arange(1, len(SALARY_FEATURES) + 1) * 1000.0
    y = x @ w + 50_000 + rng.normal(size=n) * 10
    rows = []
    for i in range(n):
        vals = [float(v) for v in x[i]]
        if nulls and i % 37 == 0:
            vals[6] = None  # spg missing: filled from the training mean
        rows.append((f"p{i % 150}", 2000 + i % 20, *vals, int(round(y[i]))))
    ddl = "player_name string, season int, " + ", ".join(f"{f} double" for f in SALARY_FEATURES) + ", salary long"
    return spark.createDataFrame(rows, ddl), x, y


def test_linear_weights_match_least_squares(spark):
    df, x, y = _made_up_rows(spark, nulls=False)
    model = models.fit_linear(models.feature_rows(df))
    got = {r["feature"]: r["weight"] for r in models.model_weights(spark, model).collect()}
    design = np.hstack([x, np.ones((len(x), 1))])
    coef, *_ = np.linalg.lstsq(design, np.round(y), rcond=None)
    for i, f in enumerate(SALARY_FEATURES):
        assert got[f] == pytest.approx(coef[i], rel=1e-6, abs=1e-6)
    assert got["__INTERCEPT__"] == pytest.approx(coef[-1], rel=1e-6)


def test_weights_reproduce_predictions(spark):
    df, _, _ = _made_up_rows(spark)
    rows = models.feature_rows(df)
    model = models.fit_linear(rows)
    weights = {r["feature"]: r["weight"] for r in models.model_weights(spark, model).collect()}
    means = {f: rows.agg(F.avg(f)).first()[0] for f in SALARY_FEATURES}
    for r in models.predict(model, rows).limit(40).collect():
        manual = weights["__INTERCEPT__"] + sum(
            weights[f] * (r[f] if r[f] is not None else means[f]) for f in SALARY_FEATURES
        )
        assert manual == pytest.approx(r["predicted_salary"], rel=1e-9)


def test_boosted_forests_beat_the_mean_on_held_out_rows(spark):
    df, _, _ = _made_up_rows(spark, n=600)
    rows = models.with_split(models.feature_rows(df))
    fitted = {models.BOOSTED: models.fit_boosted(rows.filter("split = 'train'"), models.BoostSettings(rounds=8))}
    m = models.model_comparison(fitted, rows.filter("split = 'eval'")).first()
    assert m["r2_score"] > 0.5
    assert m["explained_variance"] >= m["r2_score"] - 1e-12


def test_model_comparison_laws_on_sample(spark, data_root):
    out = {r["model"]: r for r in jobs.salary_model_comparison(spark, f"{data_root}/sf0.01").collect()}
    assert set(out) == {models.LINEAR, models.BOOSTED}
    for r in out.values():
        assert r["explained_variance"] >= r["r2_score"] - 1e-9
        assert r["mean_squared_error"] >= r["mean_absolute_error"] ** 2 * (1 - 1e-9)
        assert r["r2_score"] <= 1 and r["explained_variance"] <= 1
    # Held-out accuracy: both models predict salary better than the mean.
    assert out[models.BOOSTED]["r2_score"] > 0
    assert out[models.LINEAR]["r2_score"] > 0


def test_save_and_reload_predict_the_same(spark, data_root):
    out = {r["model"]: r for r in jobs.model_save_and_reload(spark, f"{data_root}/odd").collect()}
    assert set(out) == {models.LINEAR, models.BOOSTED}
    expected = models.feature_rows(jobs.salary_training_set(spark, f"{data_root}/odd")).count()
    for r in out.values():
        assert r["rows_scored"] == expected
        assert r["max_abs_difference"] == 0.0


def test_split_is_repeatable_and_about_a_fifth(spark, data_root):
    a = jobs.salary_train_eval_split(spark, f"{data_root}/sf0.1")
    b = a.repartition(7)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    counts = dict(a.groupBy("split").count().collect())
    share = counts["eval"] / (counts["eval"] + counts["train"])
    assert counts["eval"] + counts["train"] >= 500
    assert 0.15 <= share <= 0.25


def test_rankings_on_known_predictions(spark):
    # Made-up predictions: 21 rows tie on overpay_amount; the 20 kept are the same under any partitioning.
    rows = [(f"p{i:02d}", 2016, 1.0, 1.0, 1.0, 25, 100, 90.0, 10.0, 11.1) for i in range(21)]
    rows += [("old", 2010, 1.0, 1.0, 1.0, 25, 100, 0.0, 100.0, None), ("big", 2015, 1.0, 1.0, 1.0, 25, 100, 50.0, 50.0, 100.0)]
    ddl = ("player_name string, season int, ppg double, rpg double, apg double, age int, actual_salary long, "
           "predicted_salary double, overpay_amount double, overpay_pct double")
    preds = spark.createDataFrame(rows, ddl)
    top = [r["player_name"] for r in models.most_overpaid(preds).collect()]
    top2 = [r["player_name"] for r in models.most_overpaid(preds.repartition(5)).collect()]
    assert top == top2 and top[0] == "big" and "old" not in top and len(top) == 20
    bottom = models.best_value(preds).collect()
    assert all(r["season"] >= 2015 for r in bottom) and len(bottom) == 20
    ranked = models.ranked_lists(preds).collect()
    assert sorted({r["list"] for r in ranked}) == ["best_value", "most_overpaid"]
    first = [r for r in ranked if r["list"] == "most_overpaid" and r["rank"] == 1][0]
    assert first["player_name"] == "big"


def test_fitting_without_rows_fails_clearly(spark):
    df, _, _ = _made_up_rows(spark, n=10)
    with pytest.raises(ValueError, match="no complete salary-model rows"):
        models.fit_linear(models.feature_rows(df).filter("false"))


def test_rankings_are_empty_without_model_rows(spark, data_root):
    # The smallest sample has no stint with all three shooting percentages and a salary.
    root = f"{data_root}/sf0.001"
    assert jobs.model_rows(spark, root).count() == 0
    preds = jobs.salary_predictions(spark, root)
    assert preds.count() == 0 and preds.columns[-2:] == ["overpay_amount", "overpay_pct"]
    assert jobs.most_overpaid(spark, root).count() == 0
    assert jobs.salary_value_full_run(spark, root).columns == ["list", "rank", "player_name", "season", "overpay_amount"]


def test_importance_of_features(spark):
    # A constant feature cannot matter; points per game drive the made-up salary.
    rows = models.feature_rows(_made_up_rows(spark)[0].withColumn("games_played", F.lit(50.0)))
    model = models.fit_linear(rows)
    got = models.feature_importance(model, rows).collect()
    again = {r["feature"]: r["importance"] for r in models.feature_importance(model, rows.repartition(3)).collect()}
    found = {r["feature"]: r["importance"] for r in got}
    assert sorted(found) == sorted(SALARY_FEATURES)
    assert found == pytest.approx(again, abs=1e-3)
    assert found["games_played"] == pytest.approx(0, abs=1e-3)
    assert got[0]["importance"] == max(found.values()) > 1000


def test_forecast_ignores_later_salaries(spark, data_root):
    stints = cleaning.clean_season_stats(raw_table(spark, f"{data_root}/sf0.01", "season_stats"))
    salaries = cleaning.clean_salaries(raw_table(spark, f"{data_root}/sf0.01", "salaries"))
    latest = stints.agg(F.max("season")).first()[0]
    rows = [models.forecast_rows(stints, s).filter(F.col("season") < latest) for s in (salaries, salaries.filter(F.col("season") <= latest))]
    assert multiset(map(tuple, rows[0].collect())) == multiset(map(tuple, rows[1].collect()))
    by_key = {(r["player_name"], r["season"]): r["salary_inflation_adj"] for r in salaries.collect()}
    for r in rows[0].collect():
        assert r["next_salary"] == by_key.get((r["player_name"], r["season"] + 1))

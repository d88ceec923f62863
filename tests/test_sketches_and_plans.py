"""Approximate aggregates stay within their stated errors, and plans keep the
work on the JVM with filters and column pruning at the scan."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from statline import jobs
from statline.plans import history, quality
from statline.sources import raw_table


def test_distinct_players_within_five_percent(spark, data_root):
    root = f"{data_root}/sf0.1"
    est = dict(jobs.approx_players_per_season(spark, root).collect())
    exact = dict((r["season"], r["total_players"]) for r in jobs.league_trends(spark, root).collect())
    assert est.keys() == exact.keys()
    for season, n in exact.items():
        assert abs(est[season] - n) <= 0.05 * n


def _rank_ok(values, v, q):
    n = len(values)
    return sum(x <= v for x in values) / n >= q - 0.01 and sum(x < v for x in values) / n <= q + 0.01


def test_points_quantiles_within_rank_error(spark, data_root):
    root = f"{data_root}/sf0.1"
    got = {r["season"]: r for r in jobs.approx_points_quantiles(spark, root).collect()}
    per = jobs.clean_box_score_rows(spark, root).filter("points IS NOT NULL").groupBy("season").agg(
        F.collect_list("points").alias("v")
    )
    for r in per.collect():
        assert _rank_ok(r["v"], got[r["season"]]["points_p50"], 0.5)
        assert _rank_ok(r["v"], got[r["season"]]["points_p90"], 0.9)


def test_salary_quantiles_within_rank_error(spark, data_root):
    root = f"{data_root}/sf0.1"
    got = {r["season"]: r for r in jobs.approx_salary_quantiles(spark, root).collect()}
    per = jobs.clean_salary_rows(spark, root).groupBy("season").agg(F.collect_list("salary").alias("v"))
    for r in per.collect():
        assert _rank_ok(r["v"], got[r["season"]]["salary_p50"], 0.5)
        assert _rank_ok(r["v"], got[r["season"]]["salary_p90"], 0.9)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_query_plans(spark, data_root):
    root = f"{data_root}/sf0.001"
    for name in ("clean_box_scores", "player_season_averages", "name_variant_report", "salary_join_coverage",
                 "quarantine_box_scores", "team_payroll_efficiency", "player_rolling_scoring"):
        fn = getattr(jobs, name if name != "clean_box_scores" else "clean_box_score_rows")
        plan = _plan(fn(spark, root))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_dedup_plans_are_skew_safe_and_scan_prunes(spark, data_root):
    # Cleaning: narrow partial aggregate per key, then an anti-join of ids alone that can spill.
    # Few ids are broadcast by their size; the plan for many is looked at here.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(jobs.clean_box_score_rows(spark, f"{data_root}/sf0.001"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and "ShuffledHashJoin" not in plan and "LeftAnti" in plan and "partial_min(row_id" in plan
    # Only the ids of repeats are broadcast, and no whole row is shuffled or sorted.
    assert plan.count("BroadcastHashJoin") == 1 and "BroadcastHashJoin [_block" in plan
    cleaned = jobs.clean_box_score_rows(spark, f"{data_root}/sf0.001")
    moved = [line for line in cleaned._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")).split("\n\n") if ") Exchange" in line or ") Sort" in line]
    assert moved and not any("matchup" in step or "assists" in step for step in moved)
    # Merges: the window form, limited per partition before the shuffle.
    from statline.operators import dedup_by_key

    df = spark.createDataFrame([("a", 1, 2), ("a", 1, 1), ("b", 2, 3)], "k string, g int, row_id long")
    kept = dedup_by_key(df, ["k", "g"])
    assert sorted(r.row_id for r in kept.collect()) == [1, 3]
    assert "WindowGroupLimit" in _plan(kept)
    scan = _plan(jobs.salary_training_set(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters" in scan and "ReadSchema" in scan


def test_dedup_never_packs_ids_into_few_tasks(spark):
    from statline.operators import first_by_unique_id

    rows = spark.range(1000).selectExpr("id % 900 AS k", "id AS row_id")
    kept = first_by_unique_id(rows, ["k"])
    # Both sides of the join on ids keep the stated number of partitions, whatever their size.
    assert _plan(kept).count("hashpartitioning(row_id") == _plan(kept).count("REPARTITION_BY_NUM") >= 2
    assert sorted(r.row_id for r in kept.collect()) == list(range(900))


def _shuffled_and_sorted(df) -> list[str]:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    steps = df._jdf.queryExecution().explainString(mode).split("\n\n")
    return [step for step in steps if ") Exchange" in step or ") Sort" in step]


def test_history_and_key_report_never_shuffle_whole_lines(spark, data_root):
    root = f"{data_root}/sf0.001"
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for df in (history.clean_box_score_history(raw_table(spark, root, "box_scores")), jobs.duplicate_key_report(spark, root)):
            moved = _shuffled_and_sorted(df)
            assert moved and not any("matchup" in step for step in moved)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_key_report_tells_null_positions_apart(spark):
    rows = [("a", None, 5), ("a", 5, None), ("b", None, 5), ("b", None, 5), (None, 1, 1), (None, 1, 2), ("c", 1, 1)]
    table = spark.createDataFrame(rows, "k string, x int, y int")
    assert [tuple(r) for r in quality.duplicate_key_report({"t": (table, ["k"], [])}).collect()] == [("t", 7, 4, 3, 2)]

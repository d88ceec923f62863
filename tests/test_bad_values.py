"""Single bad values and odd inputs must not end a job."""

from __future__ import annotations

from pyspark.sql import functions as F

from statline import jobs
from statline.functions.numeric import exact_mean
from statline.plans import cleaning, models, quality
from statline.schemas import RAW_SPECS
from statline.sources import csv_scan, raw_table


def test_overlong_minutes_keep_their_line(spark, data_root):
    raw = raw_table(spark, f"{data_root}/sf0.001", "box_scores")
    row = cleaning.clean_box_scores(raw, keep_row_id=True).select("row_id").first()[0]
    odd = raw.withColumn("min", F.when(F.col("row_id") == row, "99999999999999").otherwise(F.col("min")))
    assert cleaning.clean_box_scores(odd, keep_row_id=True).filter(F.col("row_id") == row).count() == 1


def test_mean_of_huge_and_ordinary_values(spark):
    df = spark.createDataFrame([(3e12,), (1.0,), (2.0,), (None,)], "v double")
    assert df.agg(exact_mean("v", 1)).first()[0] == 1_000_000_000_001.0


def test_metrics_of_constant_labels(spark):
    scored = spark.createDataFrame([(5.0, 4.0), (5.0, 7.0)], f"{models.LABEL} double, predicted_salary double")
    row = models.evaluate(scored).first()
    assert row["mean_absolute_error"] == 1.5 and row["r2_score"] is None and row["explained_variance"] is None


def test_no_attempts(spark, data_root):
    raw = raw_table(spark, f"{data_root}/sf0.001", "box_scores")
    quality.box_score_consistency_checks(raw.withColumn("fga", F.lit(0)).withColumn("fgm", F.lit(0))).collect()


def test_either_index_header(spark, tmp_path):
    for header in ("", "Unnamed: 0"):
        path = tmp_path / f"stats{len(header)}.csv"
        others = [c.csv_header for c in RAW_SPECS["season_stats"] if c.raw not in ("row_id", "season", "player", "tm", "g")]
        path.write_text(f"{header},Season,Player,Tm,G,{','.join(others)}\n4,1999,A Player,AAA,70{',' * len(others)}\n")
        row = csv_scan(spark, str(path), RAW_SPECS["season_stats"]).first()
        assert (row["row_id"], row["season"], row["g"]) == (4, 1999, 70)
    path.write_text("Season,Player\n1999,A Player\n")
    try:
        csv_scan(spark, str(path), RAW_SPECS["season_stats"])
    except ValueError:
        return
    raise AssertionError("a file without a row index was read")


def test_export_reports_only_its_own_seasons(spark, data_root, tmp_path):
    every = jobs.partitioned_box_score_export(spark, f"{data_root}/sf0.001").collect()
    one = max(r["season"] for r in every)
    raw_table(spark, f"{data_root}/sf0.001", "box_scores").filter(F.col("season") == one).write.parquet(f"{tmp_path}/box_scores.parquet")
    assert [r["season"] for r in jobs.partitioned_box_score_export(spark, str(tmp_path)).collect()] == [one]


def test_boosted_model_does_not_depend_on_partitions(spark, data_root):
    rows = jobs.model_rows(spark, f"{data_root}/sf0.01")
    first = models.fit_boosted(rows, models.BoostSettings(rounds=3, partitions=16))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        second = models.fit_boosted(rows.repartition(5), models.BoostSettings(rounds=3, partitions=64))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    both = models.predict(second, models.predict(first, rows, "a"), "b")
    assert both.agg(F.max(F.abs(F.col("a") - F.col("b")))).first()[0] == 0


def test_residuals_by_season(spark):
    scored = spark.createDataFrame([(1999, 5.0, 4.0), (1999, 5.0, 8.0), (2000, 1.0, 3.0)], f"season int, {models.LABEL} double, predicted_salary double")
    found = {tuple(r) for r in models.residuals_by_season(scored).collect()}
    assert found == {(1999, 2, -1.0, 2.0), (2000, 1, -2.0, 0.0)}

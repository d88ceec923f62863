"""Whole-pipeline jobs: stored tables, reruns, catalog views, bulk loads and
the partitioned export."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from statline import jobs
from statline.plans import loading, quality
from statline.schemas import ORIGINAL_FILES, RAW_SPECS


def _fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"statline-{prefix}-")


def test_etl_stores_tables_and_reruns_without_doubling(spark, data_root):
    root, out = f"{data_root}/sf0.001", _fresh("etl")
    first = dict(loading.run_etl(spark, root, out, "etl_test").collect())
    second = dict(loading.run_etl(spark, root, out, "etl_test").collect())
    assert first == second
    assert first["player_box_scores"] == jobs.clean_box_score_rows(spark, root).count()
    assert first["team_payroll"] == jobs.clean_payroll_rows(spark, root).count()
    assert spark.table("etl_test.player_salaries").count() == first["player_salaries"]


def test_etl_reads_lines_in_small_pieces(spark, data_root):
    folder = _fresh("pieces")
    # Spark counts a file as 4 MB at least, so 80 files are 320 MB: a piece for each of the four cores by default.
    jobs.raw_table(spark, f"{data_root}/sf0.001", "box_scores").repartition(80).write.parquet(f"{folder}/lines")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    loading.run_etl(spark, f"{data_root}/sf0.001", f"{folder}/out", "pieces_test", {"box_scores": f"{folder}/lines"})
    assert len(spark.read.parquet(f"{folder}/out/player_box_scores").inputFiles()) >= 10
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before


def test_views_follow_later_table_loads(spark, data_root):
    out = _fresh("views")
    loading.run_etl(spark, f"{data_root}/sf0.001", out, "view_test")
    small = dict(loading.define_views(spark, "view_test").collect())
    assert small["v_player_season_averages"] == jobs.player_season_averages(spark, f"{data_root}/sf0.001").count()
    # Reload the tables from a larger sample: the stored views now see the new rows.
    root = f"{data_root}/sf0.01"
    loading.run_etl(spark, root, out, "view_test")
    for name, job in {
        "v_player_season_averages": jobs.player_season_averages,
        "v_player_careers": jobs.player_careers,
        "v_league_trends": jobs.league_trends,
        "v_player_stats_with_salary": jobs.player_stats_with_salary,
        "v_ml_salary_training": jobs.salary_training_set,
    }.items():
        view, rows = spark.table(f"view_test.{name}"), job(spark, root)
        assert sorted(view.columns) == sorted(rows.columns), name
        view = view.select(*rows.columns)
        assert view.count() == rows.count() > 0, name
        assert view.exceptAll(rows).isEmpty(), name


def test_bulk_load_keeps_file_schema_and_replaces(spark, data_root):
    root = f"{data_root}/sf0.001"
    sources = {"roster": f"{root}/roster.parquet", "payroll": f"{root}/payroll.parquet"}
    out = _fresh("bulk")
    loading.bulk_load(spark, sources, out, "bulk_test")
    shape = {r["table_name"]: (r["row_count"], r["column_count"]) for r in loading.bulk_load(spark, sources, out, "bulk_test").collect()}
    raw = spark.read.parquet(f"{root}/payroll.parquet")
    assert shape["payroll"] == (raw.count(), len(raw.columns))
    assert spark.table("bulk_test.roster").schema == spark.read.parquet(f"{root}/roster.parquet").schema


def test_partitioned_export_replaces_only_written_seasons(spark, data_root):
    clean = jobs.clean_box_score_rows(spark, f"{data_root}/sf0.001")
    path = _fresh("export") + "/by_season"
    loading.export_partitioned(clean, path)
    full = dict(loading.partition_row_counts(spark, path).collect())
    loading.export_partitioned(clean.filter(F.col("season") == 2000).limit(3), path)
    after = dict(loading.partition_row_counts(spark, path).collect())
    assert after[2000] == 3
    assert {k: v for k, v in after.items() if k != 2000} == {k: v for k, v in full.items() if k != 2000}
    loading.export_partitioned(clean, path)
    assert dict(loading.partition_row_counts(spark, path).collect()) == full


def test_partitioned_export_does_not_gather_whole_rows(spark, tmp_path):
    rows = spark.range(0, 100, numPartitions=2).selectExpr("id", "CAST(2000 + id % 5 AS INT) AS season")
    assert loading.export_partitioned(rows, f"{tmp_path}/rows") == [2000, 2001, 2002, 2003, 2004]
    # Each of the two tasks writes its own rows; one file a season would mean that they were shuffled.
    assert len(list(tmp_path.glob("rows/season=2000/*.parquet"))) == 2
    assert dict(loading.partition_row_counts(spark, f"{tmp_path}/rows").collect()) == dict.fromkeys(range(2000, 2005), 20)


def test_original_csv_files_load_under_either_index_header(spark, tmp_path):
    # Made-up lines in the original layout.
    values = {"Season": "2001", "seasonStartYear": "2001", "MIN": "12", "salary": '"$1,500"', "payroll": '"$2,500"', "Tm": "AAA",
              "Player": " Á Player", "playerName": "B", "team": "Town", "Game_ID": "0021", "PTS": "7"}
    found = []
    for index in ("", "Unnamed: 0"):
        folder = tmp_path / f"header{len(index)}"
        folder.mkdir()
        for name, file in ORIGINAL_FILES.items():
            headers = [c.csv_header for c in RAW_SPECS[name] if c.raw not in ("row_id", "loaded_at")]
            line = ",".join(values.get(h, "") for h in headers)
            (folder / file).write_text(f"{index},{','.join(headers)}\n0,{line}\n")
        elsewhere = folder / "moved.csv"
        elsewhere.write_text((folder / ORIGINAL_FILES["payroll"]).read_text() + "1,Town,2002,$5,$6\n")
        loading.run_etl(spark, str(folder), _fresh("csv"), "csv_test", {"payroll": str(elsewhere)})
        totals = quality.control_totals({name: spark.table(f"csv_test.{name}") for name in loading.CLEAN_TABLES})
        found.append({(r[0], r[1]): tuple(r)[2:] for r in totals.collect()})
    assert found[0] == found[1]
    assert found[0]["player_season_stats", "player_name"] == (1, 1, 9.0)
    assert found[0]["player_box_scores", "game_id"] == (1, 1, 4.0)
    assert found[0]["player_box_scores", "pts_per36"] == (1, 1, 21.0)
    assert found[0]["player_box_scores", "is_home"] == (1, 1, None)
    assert found[0]["player_box_scores", "assists"] == (1, 0, None)
    assert found[0]["player_salaries", "salary"] == (1, 1, 1500.0)
    assert found[0]["team_payroll", "payroll"] == (2, 2, 2505.0)

"""Readers, writers and catalog operations, and the small table operators."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from statline.operators import (
    bottom_k,
    ordinal_within,
    rank_within,
    sort_by,
    top_k,
    union_labelled,
)
from statline.plans import cleaning
from statline.schemas import BOX_SCORES, ORIGINAL_FILES, SALARIES
from statline.sources import (
    create_namespace,
    csv_scan,
    drop_table,
    external_table,
    raw_table,
    replace_view,
    store_table,
    write_parquet,
)


def _fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"statline-{prefix}-")


def test_csv_export_cleans_like_parquet(spark):
    # Made-up lines in the original CSV layout: index column, upper-case headers, '12.0' counts.
    header = ",".join(c.csv_header for c in BOX_SCORES)
    rows = [
        "0,1996,0021600001,A Player,AAA,OCT 05 1996,AAA vs. BBB,W,30,5,12.0,0.417,1,3,0.333,2,2,1.0,1,3,4,5,1,0,2,3,13,7,2017-01-01 00:00:00",
        "1,1996,0021600001,A Player,AAA,\"Oct 5, 1996\",AAA vs. BBB,W,31,5,12,0.417,1,3,0.333,2,2,1.0,1,3,4,5,1,0,2,3,13,7,2017-01-01 00:00:00",
        "2,1996,0021600002,B Player,BBB,1996-10-06,BBB @ AAA,L,DNP,0,0,,0,0,,0,0,,0,0,0,0,0,0,0,0,0,,2017-01-01 00:00:00",
    ]
    folder = _fresh("csv")
    with open(os.path.join(folder, "box_scores.csv"), "w") as fh:
        fh.write(header + "\n" + "\n".join(rows) + "\n")
    raw = raw_table(spark, folder, "box_scores")
    assert raw.columns == [c.raw for c in BOX_SCORES]
    out = cleaning.clean_box_scores(raw, keep_row_id=True).collect()
    assert len(out) == 1
    r = out[0]
    assert r["row_id"] == 0 and r["game_id"] == "0021600001" and r["fg_attempted"] == 12
    assert r["game_date"] is None and r["minutes"] == 30.0 and r["true_shooting_pct"] == round(13 / (2 * (12 + 0.44 * 2)), 3)


def test_csv_scan_without_spec_keeps_headers(spark):
    folder = _fresh("csv2")
    path = os.path.join(folder, "salaries.csv")
    with open(path, "w") as fh:
        fh.write("_c0,playerName,seasonStartYear,salary,inflationAdjSalary\n0,A,2000,\"$1,000\",\"$2,000\"\n")
    assert csv_scan(spark, path).columns == ["_c0", "playerName", "seasonStartYear", "salary", "inflationAdjSalary"]
    typed = csv_scan(spark, path, SALARIES)
    assert typed.first()["season_start_year"] == 2000
    assert cleaning.clean_salaries(typed).first()["salary"] == 1000


def test_catalog_round_trip(spark):
    root = _fresh("catalog")
    create_namespace(spark, "catalog_test", "made-up namespace for the test")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    assert write_parquet(df, f"{root}/t") == 2
    assert write_parquet(df.limit(1), f"{root}/t") == 1  # overwrite, not append
    external_table(spark, "catalog_test.t", f"{root}/t")
    external_table(spark, "catalog_test.t", f"{root}/t")
    assert spark.table("catalog_test.t").count() == 1
    assert store_table(spark, df, root, "m", "catalog_test") == 2
    replace_view(spark, "catalog_test.v", "SELECT id FROM catalog_test.m WHERE id > 1")
    assert spark.table("catalog_test.v").count() == 1
    drop_table(spark, "catalog_test.t")
    drop_table(spark, "catalog_test.t")
    assert spark.read.parquet(f"{root}/t").count() == 1  # files of an external table stay


def test_small_operators(spark):
    df = spark.createDataFrame(
        [(1, 5.0, "x", None), (2, -7.0, "y", 1), (3, 0.0, None, 2), (4, 3.0, "z", 3)], "id int, v double, s string, n int"
    )
    assert [r.id for r in sort_by(df, "v", descending=True).collect()] == [1, 4, 3, 2]
    assert [r.id for r in top_k(df, "v", 2).collect()] == [1, 4]
    assert [r.id for r in bottom_k(df, "v", 2).collect()] == [2, 3]
    u = union_labelled({"a": df.select("id"), "b": df.select("id")}, "part")
    assert u.columns == ["part", "id"] and u.count() == 8
    assert dict(u.groupBy("part").count().collect()) == {"a": 4, "b": 4}
    assert df.filter(F.col("s").isNull()).count() == 1


def test_rank_within_matches_rank_on_a_hot_group(spark):
    import random

    from pyspark.sql import Window

    rng = random.Random(3)
    # Made-up rows: one group holds two thirds of them, with many ties and some NULL values.
    rows = [(i, 2000 if i % 3 else rng.choice([1999, 2001]), None if i % 17 == 0 else rng.randint(1, 200)) for i in range(6000)]
    df = spark.createDataFrame(rows, "id int, season int, salary long")
    got = rank_within(df, "season", "salary", "r", slices=7).select("id", "r").collect()
    want = df.select("id", F.rank().over(Window.partitionBy("season").orderBy(F.col("salary").desc())).alias("r")).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_row_numbers_over_slices_match_a_plain_window(spark):
    from pyspark.sql import Window

    # Made-up games: one team holds most of them; slices are small so groups cross many.
    rows = [("BIG" if i % 5 else f"T{i % 3}", 2000 + i % 2, f"{i:06d}") for i in range(3000)]
    df = spark.createDataFrame(rows, "team string, season int, game_id string")
    got = ordinal_within(df, ["team", "season"], [F.col("game_id")], "n", slices=23).select("game_id", "n").collect()
    w = Window.partitionBy("team", "season").orderBy("game_id")
    want = df.select("game_id", F.row_number().over(w).alias("n")).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_csv_without_a_statistics_column_is_refused(spark):
    folder = _fresh("csv3")
    with open(f"{folder}/{ORIGINAL_FILES['salaries']}", "w") as fh:
        fh.write(",playerName,seasonStartYear,inflationAdjSalary\n0,A,2000,$5\n")
    with pytest.raises(ValueError, match="salary"):
        raw_table(spark, folder, "salaries")

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from statline import jobs
from statline.oracle import differences, multiset
from statline.plans import cleaning, salary
from statline.sources import raw_table


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_clean_table_of_any_moment(spark, data_root, folder):
    raw = raw_table(spark, f"{data_root}/{folder}", "box_scores")
    jobs.clean_box_score_history(spark, f"{data_root}/{folder}")
    moments = [r[0] for r in raw.select("loaded_at").distinct().orderBy("loaded_at").collect()]
    for moment in (moments[0], moments[len(moments) // 2], moments[-1]):
        then = multiset(map(tuple, jobs.clean_box_scores_as_of(spark, str(moment)).collect()))
        want = multiset(map(tuple, cleaning.clean_box_scores(raw.filter(F.col("loaded_at") <= F.lit(moment))).collect()))
        assert then == want, differences(then, want)


def test_every_row_gets_its_player_or_none(spark, data_root):
    root = f"{data_root}/odd"
    summary = jobs.player_identities(spark, root)
    for table, name, count in (("box_scores", "player_name", "box_score_lines"), ("season_stats", "player", "season_stats_rows"), ("salaries", "player_name", "salary_rows")):
        raw, stored = raw_table(spark, root, table), spark.table(f"statline.{table}_players")
        assert stored.count() == raw.count() == stored.join(raw, "row_id", "left_semi").count()
        assert summary.agg(F.sum(count)).first()[0] == raw.filter(F.col(name).isNotNull()).count()
    assert summary.filter("player_key IS NULL AND birth_year IS NOT NULL").count() == 0


def test_missing_amounts_are_filled_by_the_median_factor(spark):
    rows = [
        (1, "A", 2000, "$100", "$200"), (2, "B", 2000, "$100", "$300"), (3, "C", 2000, "$10", "n/a"), (4, "D", 2000, None, "$501"),
        (5, "D", 2000, "$7", "$21"), (6, "E", 2001, "n/a", "$5"), (7, "F", 2001, "$5", None), (8, "G", 2000, None, None),
    ]
    raw = spark.createDataFrame(rows, "row_id long, player_name string, season_start_year int, salary string, inflation_adj_salary string")
    found = {tuple(r) for r in salary.complete_salaries(raw).collect()}
    # The ratios of 2000 are 2, 3 and 3; 2001 has none.
    assert found == {
        ("A", 2000, 100, 200, None), ("B", 2000, 100, 300, None), ("C", 2000, 10, 30, "salary_inflation_adj"),
        ("D", 2000, 167, 501, "salary"), ("F", 2001, 5, None, None),
    }

"""Merges by key: any batch order, repeated batches and streamed batches all
give the same table as cleaning everything at once."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from statline import jobs
from statline.functions import parse_minutes
from statline.plans import cleaning
from statline.schemas import BOX_SCORES, raw_schema
from statline.sources import raw_table


def _fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"statline-{prefix}-")


def _season_lines(spark, first_id, games):
    """Made-up raw lines of one player, one for each of these (season, game number)."""
    names = [c.raw for c in BOX_SCORES]
    base = dict.fromkeys(names) | {"player_name": "A", "team": "AAA", "min": "12", "pts": 7}
    rows = [base | {"row_id": i, "season": s, "game_id": f"002{s % 100:02}{n:05}"} for i, (s, n) in enumerate(games, first_id)]
    return spark.createDataFrame([tuple(r[c] for c in names) for r in rows], raw_schema(BOX_SCORES)).coalesce(1)


def _dated_lines(spark, first_id, *dates):
    """Made-up raw lines: only the dates matter here."""
    names = [c.raw for c in BOX_SCORES]
    base = dict.fromkeys(names) | {"season": 2019, "team": "AAA"}
    rows = [base | {"row_id": i, "game_id": f"g{i}", "game_date": d} for i, d in enumerate(dates, first_id)]
    return spark.createDataFrame([tuple(r[c] for c in names) for r in rows], raw_schema(BOX_SCORES)).coalesce(1)


def _simulated_log(lines):
    """Merge (key, row_id, day, usable) lines one day after another in a dictionary."""
    table, log = {}, []
    for day in sorted({line[2] for line in lines}):
        today = [line for line in lines if line[2] == day]
        before = dict(table)
        for key, row_id, _, usable in today:
            if usable:
                table[key] = min(row_id, table.get(key, row_id))
        replaced = sum(table[k] != v for k, v in before.items())
        log.append((day, len(today), sum(line[3] for line in today), len(table) - len(before), replaced, len(table)))
    return log


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_load_log_matches_a_simulation(spark, data_root, folder):
    raw = raw_table(spark, f"{data_root}/{folder}", "box_scores")
    usable = F.coalesce(parse_minutes("min") > 0, F.lit(False))
    lines = [((r[0], r[1]), *r[2:]) for r in raw.select("player_name", "game_id", "row_id", F.to_date("loaded_at"), usable).collect()]
    log = [tuple(r) for r in jobs.box_score_load_log(spark, f"{data_root}/{folder}").orderBy("load_date").collect()]
    assert log == _simulated_log(lines)
    assert log[-1][-1] == cleaning.clean_box_scores(raw).count()

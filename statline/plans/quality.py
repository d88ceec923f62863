"""Data-quality reports over the raw exports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statline.functions import parse_game_date
from statline.functions.sql_text import d_date
from statline.operators import union_labelled


def box_score_consistency_checks(raw_box: DataFrame) -> DataFrame:
    """One row per (row_id, rule) for raw lines whose counts contradict each other.

    A rule is tested only when its inputs are present, except that a
    missing three-pointer count counts as 0 in the points rule.
    """
    c = F.col
    pts_expected = 2 * c("fgm") + F.coalesce(c("fg3m"), F.lit(0)) + c("ftm")
    made_over = F.greatest(
        F.coalesce(c("fgm") > c("fga"), F.lit(False)),
        F.coalesce(c("fg3m") > c("fg3a"), F.lit(False)),
        F.coalesce(c("ftm") > c("fta"), F.lit(False)),
    )
    ratio = F.try_divide(c("fgm").cast("decimal(20,6)"), c("fga").cast("decimal(20,6)"))
    pct_off = c("fg_pct").isNull() | (F.abs(c("fg_pct").cast("decimal(20,6)") - ratio) > F.lit(0.0005).cast("decimal(5,4)"))
    checks = [
        ("points", c("pts") != pts_expected),
        ("rebounds", c("reb") != c("oreb") + c("dreb")),
        ("made_over_attempted", made_over),
        ("threes_over_field_goals", c("fg3m") > c("fgm")),
        ("fg_pct", (c("fga") > 0) & c("fgm").isNotNull() & pct_off),
    ]
    rules = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])
    return raw_box.select("row_id", F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule"))


def duplicate_key_report(tables: dict[str, tuple[DataFrame, Sequence[str], Sequence[str]]]) -> DataFrame:
    """Per raw table: rows, distinct keys, repeated keys and keys whose repeats disagree.

    `tables` maps a name to (raw rows, key columns, columns ignored when
    comparing repeats).  Only keys and a 64-bit hash of the compared
    values are shuffled (NULL equal to NULL); two different rows of a key have
    the same hash once in 2^64 times.
    """
    out = None
    for name, (df, keys, ignore) in tables.items():
        values = [col for col in df.columns if col not in set(keys) | set(ignore)]
        # A hash passes over NULLs, so where they stand is hashed too.
        content = F.xxhash64(*values, *[F.col(f"`{col}`").isNull() for col in values])
        per_key = df.select(*keys, content.alias("_content")).groupBy(*keys).agg(
            F.count(F.lit(1)).alias("_rows"), F.min("_content").alias("_least"), F.max("_content").alias("_most")
        )
        part = per_key.agg(
            F.sum("_rows").cast("long").alias("rows"),
            F.count(F.lit(1)).alias("distinct_keys"),
            F.count(F.when(F.col("_rows") >= 2, 1)).alias("repeated_keys"),
            F.count(F.when(F.col("_least") < F.col("_most"), 1)).alias("conflicting_keys"),
        ).select(F.lit(name).alias("table_name"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def era_coverage_report(raw_box: DataFrame) -> DataFrame:
    """Per season: raw lines and the share of lines missing era-dependent statistics."""
    def share(col: str) -> F.Column:
        return F.avg(F.when(F.col(col).isNull(), 1.0).otherwise(0.0))

    return raw_box.groupBy("season").agg(
        F.count(F.lit(1)).alias("lines"),
        share("fg3a").alias("null_fg3a"),
        share("stl").alias("null_stl"),
        share("blk").alias("null_blk"),
        share("tov").alias("null_tov"),
        share("plus_minus").alias("null_plus_minus"),
    )


def late_box_score_rows(raw_box: DataFrame, since: str = "2015-07-01", max_days: int = 30) -> DataFrame:
    """Lines of the daily-loading era that landed more than max_days after their game."""
    dated = raw_box.select(
        "row_id", "game_id", "player_name", parse_game_date("game_date").alias("game_date"), "loaded_at"
    )
    late = F.datediff(F.to_date("loaded_at"), F.col("game_date"))
    return (
        dated.filter(F.col("game_date").isNotNull() & (F.col("game_date") >= F.lit(since).cast("date")))
        .withColumn("lateness_days", late.cast("int"))
        .filter(F.col("lateness_days") > max_days)
    )


def control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, non-NULL values and a total, to compare two loads of the same data.

    The total is the sum of a numeric column, or of a text column's lengths
    in characters; dates, booleans and columns without values have none.
    Each table is read once, in one aggregate without groups.
    """
    parts = {}
    for name, df in tables.items():
        measures = []
        for field in df.schema:
            column = F.col(f"`{field.name}`")
            total = F.lit(None)
            if isinstance(field.dataType, T.NumericType):
                total = F.sum(column)
            elif isinstance(field.dataType, T.StringType):
                total = F.sum(F.char_length(column))
            measures.append(
                F.struct(
                    F.lit(field.name).alias("column_name"), F.count(F.lit(1)).alias("row_count"),
                    F.count(column).alias("non_null"), total.cast("double").alias("total"),
                )
            )
        parts[name] = df.agg(F.array(*measures).alias("columns")).select(F.inline("columns"))
    return union_labelled(parts, "table_name")


# ---------------------------------------------------------------- SQL statements of the results
# DuckDB SQL over the raw tables, stating what the reports return.

BOX_SCORE_CONSISTENCY_CHECKS_SQL = """
SELECT row_id, 'points' AS rule FROM box_scores WHERE pts <> 2 * fgm + coalesce(fg3m, 0) + ftm
UNION ALL SELECT row_id, 'rebounds' FROM box_scores WHERE reb <> oreb + dreb
UNION ALL SELECT row_id, 'made_over_attempted' FROM box_scores
  WHERE coalesce(fgm > fga, false) OR coalesce(fg3m > fg3a, false) OR coalesce(ftm > fta, false)
UNION ALL SELECT row_id, 'threes_over_field_goals' FROM box_scores WHERE fg3m > fgm
UNION ALL SELECT row_id, 'fg_pct' FROM box_scores
  WHERE fga > 0 AND fgm IS NOT NULL
    AND (fg_pct IS NULL OR abs(CAST(round(fg_pct * 1000000) AS HUGEINT) * fga - fgm * 1000000) * 10000 > 5 * fga * 1000000)"""


def _dup_sql(table: str, keys: list[str], values: list[str]) -> str:
    k, v = ", ".join(keys), ", ".join(values)
    return f"""SELECT '{table}' AS table_name, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_keys,
  count(*) FILTER (WHERE n >= 2) AS repeated_keys, count(*) FILTER (WHERE variants >= 2) AS conflicting_keys
FROM (SELECT {k}, sum(c) AS n, count(*) AS variants
      FROM (SELECT {k}, {v}, count(*) AS c FROM {table} GROUP BY ALL) GROUP BY {k})"""


_BOX_VALUES = ["season", "team", "game_date", "matchup", "wl", "min", "fgm", "fga", "fg_pct", "fg3m", "fg3a",
               "fg3_pct", "ftm", "fta", "ft_pct", "oreb", "dreb", "reb", "ast", "stl", "blk", "tov", "pf", "pts",
               "plus_minus", "video_available"]
_STAT_VALUES = ["pos", "age", "g", "gs", "mp", "fg", "fga", "fg_pct", "fg3", "fg3a", "fg3_pct", "fg2", "fg2a",
                "fg2_pct", "efg_pct", "ft", "fta", "ft_pct", "orb", "drb", "trb", "ast", "stl", "blk", "tov", "pf", "pts"]
DUPLICATE_KEY_REPORT_SQL = "\nUNION ALL\n".join([
    _dup_sql("box_scores", ["player_name", "game_id"], _BOX_VALUES),
    _dup_sql("season_stats", ["player", "season", "tm"], _STAT_VALUES),
    _dup_sql("salaries", ["player_name", "season_start_year"], ["salary", "inflation_adj_salary"]),
])

ERA_COVERAGE_REPORT_SQL = """
SELECT season, count(*) AS lines,
  avg(CASE WHEN fg3a IS NULL THEN 1.0 ELSE 0.0 END) AS null_fg3a,
  avg(CASE WHEN stl IS NULL THEN 1.0 ELSE 0.0 END) AS null_stl,
  avg(CASE WHEN blk IS NULL THEN 1.0 ELSE 0.0 END) AS null_blk,
  avg(CASE WHEN tov IS NULL THEN 1.0 ELSE 0.0 END) AS null_tov,
  avg(CASE WHEN plus_minus IS NULL THEN 1.0 ELSE 0.0 END) AS null_plus_minus
FROM box_scores GROUP BY season"""

LATE_BOX_SCORE_ROWS_SQL = f"""
SELECT * FROM (
  SELECT row_id, game_id, player_name, {d_date('game_date')} AS game_date, loaded_at,
    CAST(datediff('day', {d_date('game_date')}, CAST(loaded_at AS DATE)) AS INTEGER) AS lateness_days
  FROM box_scores)
WHERE game_date IS NOT NULL AND game_date >= DATE '2015-07-01' AND lateness_days > 30"""

"""Salary analytics that need no model: ranks, growth, coverage and name variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statline.functions import exact_mean, exact_ratio, normalize_name
from statline.functions.sql_text import d_mean, d_micros, d_norm, d_ratio
from statline.operators import first_by_unique_id, ordinal_within, rank_within, top_n_per_group
from statline.plans.cleaning import CLEAN_BOX_SCORES_CTE, CLEAN_PAYROLL_CTE, CLEAN_SALARIES_CTE, SALARY_KEY, salary_amounts
from statline.plans.views import PLAYER_SEASON_AVERAGES_CTE, PLAYER_STATS_WITH_SALARY_CTE, SALARY_TRAINING_SET_CTE


def salary_rank_in_season(salaries: DataFrame) -> DataFrame:
    """Rank of every salary in its season, highest first; equal salaries share a rank
    (1 plus the number of larger salaries in the season).

    Ranked over balanced range slices of (season, salary), so a season with
    most of the rows does not land on one task.
    """
    ranked = rank_within(salaries.select("player_name", "season", "salary"), "season", "salary", "salary_rank")
    return ranked.select("player_name", "season", "salary", "salary_rank")


def price_factors(amounts: DataFrame) -> DataFrame:
    """(season, factor): the median of adjusted over listed amounts, where both are above 0.

    Taken by position from balanced slices of the sorted ratios, so no
    season has to fit into one task.
    """
    ratio = F.col("salary_inflation_adj").cast("double") / F.col("salary")
    ratios = amounts.filter("salary > 0 AND salary_inflation_adj > 0").select("season", ratio.alias("ratio"))
    placed = ordinal_within(ratios, ["season"], [F.col("ratio")], "place")
    middle = ratios.groupBy("season").agg(F.count(F.lit(1)).alias("n"))
    at_middle = F.col("place").isin(F.floor((F.col("n") + 1) / 2), F.floor((F.col("n") + 2) / 2))
    return placed.join(middle, "season").filter(at_middle).groupBy("season").agg(((F.min("ratio") + F.max("ratio")) / 2).alias("factor"))


def complete_salaries(raw: DataFrame) -> DataFrame:
    """Clean salaries in which a missing amount is filled in from the other one, and `filled` names it.

    Listed and inflation-adjusted amounts of a season differ by its price
    factor; a season without one fills nothing.  As in the clean salaries,
    the smallest usable row_id of each player and season stays.
    """
    amounts = salary_amounts(raw)
    rows = amounts.join(price_factors(amounts), "season", "left")
    adjusted = F.round(F.col("salary") * F.col("factor")).cast("long")
    listed = F.round(F.col("salary_inflation_adj") / F.col("factor")).cast("long")
    filled = F.when(F.col("salary").isNull() & listed.isNotNull(), "salary").when(
        F.col("salary_inflation_adj").isNull() & adjusted.isNotNull(), "salary_inflation_adj"
    )
    usable = rows.select(
        "row_id", "player_name", "season", F.coalesce("salary", listed).alias("salary"),
        F.coalesce("salary_inflation_adj", adjusted).alias("salary_inflation_adj"), filled.alias("filled"),
    ).filter(F.col("salary").isNotNull())
    return first_by_unique_id(usable, SALARY_KEY, "row_id").drop("row_id")


def salary_growth_by_player(salaries: DataFrame) -> DataFrame:
    """Each salary with the same player's salary of the season before and the change in percent.

    Clean salaries hold one row per (player, season), so a player's window
    holds at most one row per season; the previous row counts only when it
    is exactly one season earlier.
    """
    w = Window.partitionBy("player_name").orderBy("season")
    prev_season = F.lag("season").over(w)
    prev = F.when(prev_season == F.col("season") - 1, F.lag("salary").over(w))
    out = salaries.select("player_name", "season", "salary", prev.alias("prev_salary"))
    return out.withColumn(
        "growth_pct",
        F.when(
            F.col("prev_salary") != 0,
            exact_ratio("CAST(salary - prev_salary AS DECIMAL(20,0)) * 100", "prev_salary", 1),
        ),
    )


def position_salary_summary(training: DataFrame) -> DataFrame:
    """Per (season, position) of the model rows: count, rounded mean and top salary."""
    return training.groupBy("season", "position").agg(
        F.count(F.lit(1)).alias("rows"),
        exact_mean("salary", 0, decimals=0).alias("mean_salary"),
        F.max("salary").alias("max_salary"),
    )


def value_per_million_leaders(with_salary: DataFrame, k: int = 10, min_games: int = 20) -> DataFrame:
    """Per season, the k stints with the most points per game per million dollars."""
    rows = with_salary.filter((F.col("games_played") >= min_games) & F.col("ppg_per_million").isNotNull())
    order = [F.col("ppg_per_million").desc(), F.col("player_name").asc(), F.col("team").asc()]
    return top_n_per_group(rows, ["season"], order, k).select(
        "season", F.col("rank").cast("int").alias("rank"), "player_name", "team", "ppg", "salary", "ppg_per_million"
    )


def scoring_salary_correlation(with_salary: DataFrame, min_games: int = 20) -> DataFrame:
    """Per season, Pearson correlation of scoring mean and salary over regular players."""
    rows = with_salary.filter(
        (F.col("games_played") >= min_games) & F.col("ppg").isNotNull() & F.col("salary").isNotNull()
    )
    agg = rows.groupBy("season").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.corr("ppg", F.col("salary").cast("double")).alias("_r"),
        F.var_pop("ppg").alias("_vx"),
        F.var_pop(F.col("salary").cast("double")).alias("_vy"),
    )
    ok = (F.col("pairs") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0) & ~F.isnan("_r")
    return agg.select("season", "pairs", F.when(ok, F.col("_r")).alias("correlation"))


def salary_join_coverage(averages: DataFrame, salaries: DataFrame, since: int = 1990) -> DataFrame:
    """Per season, stints finding a salary by exact name and by normalised name.

    Equal names have equal normalised names, so one join on (normalised
    name, season) finds both kinds of match; the salary side is read once.
    """
    stints = averages.filter((F.col("season") >= since) & F.col("player_name").isNotNull()).select(
        "player_name", "season", "team", normalize_name("player_name").alias("_norm")
    )
    names = salaries.select(F.col("player_name").alias("_salary_name"), "season").distinct().withColumn(
        "_norm", normalize_name("_salary_name")
    )
    per_stint = (
        stints.join(names, ["_norm", "season"], "left")
        .groupBy("player_name", "season", "team")
        .agg(
            F.max(F.col("_salary_name") == F.col("player_name")).alias("_exact"),
            F.max(F.col("_salary_name").isNotNull()).alias("_normed"),
        )
    )
    agg = per_stint.groupBy("season").agg(
        F.count(F.lit(1)).alias("stints"),
        F.count(F.when(F.col("_exact"), 1)).alias("exact_matches"),
        F.count(F.when(F.col("_normed"), 1)).alias("normalized_matches"),
    )
    return agg.withColumn("coverage_pct", exact_ratio("CAST(exact_matches AS DECIMAL(20,0)) * 100", "stints", 1))


def name_variant_report(box: DataFrame, salaries: DataFrame) -> DataFrame:
    """Box-score and salary names that differ as text but agree once normalised.

    Both sides are reduced to distinct (name, season) rows, unioned and
    grouped by normalised name; a group holds at most seasons x spellings
    entries of one name.  Pairs and their shared seasons are then formed
    inside each group with array functions, so each input is read once.
    """
    b = box.filter(F.col("player_name").isNotNull()).select(
        "season", F.col("player_name").alias("box_name"), F.lit(None).cast("string").alias("salary_name")
    ).distinct()
    s = salaries.select(
        "season", F.lit(None).cast("string").alias("box_name"), F.col("player_name").alias("salary_name")
    ).distinct()
    entries = b.unionByName(s).withColumn("normalized_name", normalize_name(F.coalesce("box_name", "salary_name")))
    groups = entries.groupBy("normalized_name").agg(F.collect_list(F.struct("season", "box_name", "salary_name")).alias("e"))

    def names(side: str):
        return F.array_distinct(F.transform(F.filter("e", lambda x: x[side].isNotNull()), lambda x: x[side]))

    def seasons(side: str, name):
        return F.array_distinct(F.transform(F.filter("e", lambda x: x[side] == name), lambda x: x["season"]))

    pairs = groups.select(
        "normalized_name",
        F.explode(
            F.flatten(F.transform(names("box_name"), lambda bn: F.transform(names("salary_name"), lambda sn: F.struct(
                bn.alias("box_name"),
                sn.alias("salary_name"),
                F.size(F.array_intersect(seasons("box_name", bn), seasons("salary_name", sn))).cast("long").alias("shared"),
            ))))
        ).alias("p"),
    )
    return pairs.select(
        F.col("p.box_name").alias("box_name"),
        F.col("p.salary_name").alias("salary_name"),
        "normalized_name",
        F.col("p.shared").alias("shared_seasons"),
    ).filter(F.col("box_name") != F.col("salary_name"))


def payroll_conflicts(payroll: DataFrame) -> DataFrame:
    """Team-seasons listed more than once in the clean payroll, with the spread of amounts."""
    return (
        payroll.groupBy("team_name", "season")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("payroll").alias("distinct_payrolls"),
            F.min("payroll").alias("min_payroll"),
            F.max("payroll").alias("max_payroll"),
        )
        .filter(F.col("rows") >= 2)
    )


# ---------------------------------------------------------------- SQL statements of the results
# DuckDB SQL over the raw tables, stating what the salary analytics return.

SALARY_RANK_IN_SEASON_SQL = f"""WITH {CLEAN_SALARIES_CTE}
SELECT player_name, season, salary,
  CAST(rank() OVER (PARTITION BY season ORDER BY salary DESC) AS INTEGER) AS salary_rank
FROM clean_sal"""

SALARY_GROWTH_BY_PLAYER_SQL = f"""WITH {CLEAN_SALARIES_CTE}
SELECT c.player_name, c.season, c.salary, p.salary AS prev_salary,
  {d_ratio('(c.salary - p.salary) * 100', 'p.salary', 1)} AS growth_pct
FROM clean_sal c LEFT JOIN clean_sal p ON p.player_name = c.player_name AND p.season = c.season - 1"""

POSITION_SALARY_SUMMARY_SQL = f"""WITH {SALARY_TRAINING_SET_CTE}
SELECT season, position, count(*) AS rows, {d_mean('salary', 0)} AS mean_salary, max(salary) AS max_salary
FROM training GROUP BY season, position"""

VALUE_PER_MILLION_LEADERS_SQL = f"""WITH {PLAYER_STATS_WITH_SALARY_CTE},
ranked AS (
  SELECT season, CAST(row_number() OVER (PARTITION BY season ORDER BY ppg_per_million DESC,
      player_name COLLATE "C", team COLLATE "C") AS INTEGER) AS rank,
    player_name, team, ppg, salary, ppg_per_million
  FROM with_salary WHERE games_played >= 20 AND ppg_per_million IS NOT NULL)
SELECT * FROM ranked WHERE rank <= 10"""

SCORING_SALARY_CORRELATION_SQL = f"""WITH {PLAYER_STATS_WITH_SALARY_CTE}
SELECT season, count(*) AS pairs,
  CASE WHEN count(*) >= 2 AND var_pop(ppg) > 0 AND var_pop(salary) > 0 THEN corr(ppg, salary) END AS correlation
FROM with_salary WHERE games_played >= 20 AND ppg IS NOT NULL AND salary IS NOT NULL GROUP BY season"""

SALARY_JOIN_COVERAGE_SQL = f"""WITH {PLAYER_SEASON_AVERAGES_CTE}, {CLEAN_SALARIES_CTE},
stints AS (SELECT player_name, season, {d_norm('player_name')} AS norm FROM averages
  WHERE season >= 1990 AND player_name IS NOT NULL),
exact AS (SELECT DISTINCT player_name, season FROM clean_sal),
normed AS (SELECT DISTINCT {d_norm('player_name')} AS norm, season FROM clean_sal),
agg AS (
  SELECT s.season, count(*) AS stints, count(e.season) AS exact_matches, count(n.season) AS normalized_matches
  FROM stints s LEFT JOIN exact e ON e.player_name = s.player_name AND e.season = s.season
  LEFT JOIN normed n ON n.norm = s.norm AND n.season = s.season
  GROUP BY s.season)
SELECT *, {d_ratio('exact_matches * 100', 'stints', 1)} AS coverage_pct FROM agg"""

NAME_VARIANT_REPORT_SQL = f"""WITH {CLEAN_BOX_SCORES_CTE}, {CLEAN_SALARIES_CTE},
b AS (SELECT DISTINCT player_name AS box_name, season FROM clean_box WHERE player_name IS NOT NULL),
s AS (SELECT DISTINCT player_name AS salary_name, season FROM clean_sal),
bn AS (SELECT DISTINCT box_name, {d_norm('box_name')} AS normalized_name FROM b),
sn AS (SELECT DISTINCT salary_name, {d_norm('salary_name')} AS normalized_name FROM s),
pairs AS (SELECT bn.box_name, sn.salary_name, bn.normalized_name FROM bn JOIN sn
  ON bn.normalized_name = sn.normalized_name WHERE bn.box_name <> sn.salary_name)
SELECT p.box_name, p.salary_name, p.normalized_name,
  (SELECT count(*) FROM b JOIN s ON b.season = s.season
   WHERE b.box_name = p.box_name AND s.salary_name = p.salary_name) AS shared_seasons
FROM pairs p"""

PAYROLL_CONFLICTS_SQL = f"""WITH {CLEAN_PAYROLL_CTE}
SELECT team_name, season, count(*) AS rows, count(DISTINCT payroll) AS distinct_payrolls,
  min(payroll) AS min_payroll, max(payroll) AS max_payroll
FROM clean_pay GROUP BY team_name, season HAVING count(*) >= 2"""

COMPLETE_SALARIES_SQL = f"""
WITH {CLEAN_SALARIES_CTE},
ratios AS (
  SELECT season, list_sort(list(salary_inflation_adj::DOUBLE / salary)) AS r
  FROM sal_parsed WHERE salary > 0 AND salary_inflation_adj > 0 GROUP BY season),
factors AS (SELECT season, (r[(len(r) + 1) // 2] + r[(len(r) + 2) // 2]) / 2 AS factor FROM ratios),
complete AS (
  SELECT row_id, player_name, season, coalesce(salary, CAST(round(salary_inflation_adj / factor) AS BIGINT)) AS full_salary,
    coalesce(salary_inflation_adj, CAST(round(salary * factor) AS BIGINT)) AS full_adj,
    CASE WHEN salary IS NULL AND full_salary IS NOT NULL THEN 'salary'
      WHEN salary_inflation_adj IS NULL AND full_adj IS NOT NULL THEN 'salary_inflation_adj' END AS filled
  FROM sal_parsed LEFT JOIN factors USING (season))
SELECT player_name, season, full_salary AS salary, full_adj AS salary_inflation_adj, filled FROM complete WHERE full_salary IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY player_name, season ORDER BY row_id) = 1"""

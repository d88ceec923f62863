"""The pay range that a stint's statistics justify.

Ranges come from boosted models of the logarithm of salaries and from how
far off those models are for stints that they have not seen.  Player-seasons
are dealt to five folds.  For the stints of a fold, one other fold measures
the errors and the remaining three fit the model, so no salary of a
player-season has any part in its own range.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statline.plans import models
from statline.session import stored

FOLDS = 5
FEWEST = 50
SETTINGS = models.BoostSettings(rounds=8, max_depth=4)
COLUMNS = ["player_name", "season", "team", "salary", "low", "high", "verdict"]


def fold_of(folds: int = FOLDS) -> F.Column:
    """Fold 0..folds-1 of a player-season; all its stints share one."""
    return F.pmod(F.xxhash64(F.lit("fold"), "player_name", "season"), F.lit(folds)).cast("int")


def salary_ranges(rows: DataFrame, inside: float = 0.8, settings: models.BoostSettings = SETTINGS) -> DataFrame:
    """Every model row with a range meant to hold the salaries of `inside` of all
    stints, and whether its salary is above ('overpaid'), below ('underpaid') or 'within'.

    With fewer than FEWEST rows, ranges and verdicts are NULL.
    """
    label = F.log(F.greatest(F.col("salary").cast("double"), F.lit(1.0)))
    rows = stored(rows.withColumns({models.LABEL: label, "fold": fold_of()}), "salary-ranges")
    if rows.count() < FEWEST:
        unknown = {"low": "double", "high": "double", "verdict": "string"}
        return rows.withColumns({c: F.lit(None).cast(kind) for c, kind in unknown.items()} | {"salary": F.col("salary").cast("long")}).select(*COLUMNS)
    tails = [(1 - inside) / 2, (1 + inside) / 2]
    ranged = []
    for fold in range(FOLDS):
        measured = (fold + 1) % FOLDS
        model = models.fit_boosted(rows.filter(~F.col("fold").isin(fold, measured)).drop("fold"), settings)
        off = models.predict(model, rows.filter(F.col("fold") == measured), "expected").select((F.col(models.LABEL) - F.col("expected")).alias("off"))
        below, above = off.agg(F.percentile("off", F.array(*map(F.lit, tails)))).first()[0]
        scored = models.predict(model, rows.filter(F.col("fold") == fold), "expected")
        ranged.append(scored.withColumns({"low": F.exp(F.col("expected") + below), "high": F.exp(F.col("expected") + above)}))
    salary = F.col("salary")
    verdict = F.when(salary > F.col("high"), "overpaid").when(salary < F.col("low"), "underpaid").otherwise("within")
    return reduce(DataFrame.unionByName, ranged).withColumn("verdict", verdict).withColumn("salary", salary.cast("long")).select(*COLUMNS)

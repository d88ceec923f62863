"""Salary models: feature rows, a repeatable split, a least-squares model and a
boosted-forest model, evaluation, weights, predictions and rankings.

All fitting runs on Spark MLlib; only coefficients, metrics and top-k rows
reach the driver.

The boosted model grows, in every round, a few trees on the current
residuals (each on a fresh 80% row sample) and adds their mean, scaled by
the learning rate, to the prediction: boosting with several parallel trees
per round.  It is stored as an ordinary `PipelineModel` (imputer, bins,
assembler, one forest of all trees, and a SQL stage that scales it), so
saving and loading use MLlib's own persistence.
"""

from __future__ import annotations

import logging
import math
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import SparkContext, StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Bucketizer, Imputer, SQLTransformer, VectorAssembler
from pyspark.ml.regression import (
    DecisionTreeRegressionModel, DecisionTreeRegressor, LinearRegression, RandomForestRegressionModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statline.functions import residual_amount, residual_pct
from statline.operators import bottom_k, ordinal_within, top_k
from statline.plans import views
from statline.schemas import REQUIRED_FEATURES, SALARY_FEATURES
from statline.session import ensure_checkpoint_dir

log = logging.getLogger(__name__)

LINEAR = "Linear Regression"
BOOSTED = "XGBoost"
FORECAST = "Next season salary"
MODEL_NAMES = (LINEAR, BOOSTED)
IMPUTED = [f for f in SALARY_FEATURES if f not in REQUIRED_FEATURES]
FILLED = {f: f"{f}__filled" for f in IMPUTED}
VECTOR = "features_vec"
LABEL = "label"
PREDICTION = "prediction"
EVAL_PERCENT = 20
#: A tree level takes milliseconds for so many rows; with fewer, starting tasks takes most of the time.
ROWS_IN_TASK = 100_000


@dataclass(frozen=True)
class BoostSettings:
    """Boosted-forest settings: rounds, learning rate, trees per round, depth, row
    sample, how often the residual table is checkpointed (it is cached in between), and
    its partitions, by default one for every ROWS_IN_TASK rows; they do not change the model."""

    rounds: int = 20
    learning_rate: float = 0.3
    parallel_trees: int = 5
    max_depth: int = 6
    subsample: float = 0.8
    seed: int = 42
    checkpoint_every: int = 5
    partitions: int | None = None


def model_slug(name: str) -> str:
    """Folder name of a stored model: 'Linear Regression' -> 'linear_regression'."""
    return "".join(ch if ch.isalnum() else "_" for ch in name.lower()).strip("_")


# ---------------------------------------------------------------- rows and split

def feature_rows(training: DataFrame) -> DataFrame:
    """Training rows with all three required features present, features as doubles.

    A NULL among the other eight features stays NULL; fitting fills it.
    """
    rows = training.dropna(subset=REQUIRED_FEATURES)
    return rows.withColumns({f: F.col(f).cast("double") for f in SALARY_FEATURES}).withColumn(
        LABEL, F.col("salary").cast("double")
    )


def feature_matrix(training: DataFrame) -> DataFrame:
    """The models' input as (player_name, season, label, features[11])."""
    rows = feature_rows(training)
    return rows.select("player_name", "season", LABEL, F.array(*[F.col(f) for f in SALARY_FEATURES]).alias("features"))


def split_of(player: str = "player_name", season: str = "season", eval_percent: int = EVAL_PERCENT) -> F.Column:
    """'eval' or 'train' from a hash of (player, season) alone.

    The first 8 hex digits of an MD5 give a bucket 0..99; buckets below
    eval_percent are held out.  Every stint of a pair lands on one side,
    on every run and under any partitioning.
    """
    key = F.concat_ws("\u0001", F.coalesce(F.col(player), F.lit("")), F.col(season).cast("string"))
    bucket = F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("long") % 100
    return F.when(bucket < eval_percent, "eval").otherwise("train")


def train_eval_split(rows: DataFrame) -> DataFrame:
    """One row per distinct (player_name, season) with its side."""
    return rows.select("player_name", "season").distinct().withColumn("split", split_of())


def with_split(rows: DataFrame) -> DataFrame:
    return rows.withColumn("split", split_of())


# ---------------------------------------------------------------- fitting

def require_rows(train: DataFrame) -> None:
    """Fail clearly when there is nothing to fit on."""
    if train.limit(1).count() == 0:
        raise ValueError("no complete salary-model rows to fit on")


def _prep_stages() -> list:
    imputer = Imputer(strategy="mean", inputCols=IMPUTED, outputCols=[FILLED[f] for f in IMPUTED])
    assembler = VectorAssembler(
        inputCols=[FILLED.get(f, f) for f in SALARY_FEATURES], outputCol=VECTOR, handleInvalid="error"
    )
    return [imputer, assembler]


def fit_linear(train: DataFrame, max_iter: int = 20) -> PipelineModel:
    """Least squares without penalty (normal equations: one pass, well under max_iter)."""
    require_rows(train)
    lr = LinearRegression(
        featuresCol=VECTOR, labelCol=LABEL, predictionCol=PREDICTION,
        maxIter=max_iter, regParam=0.0, elasticNetParam=0.0, solver="normal",
    )
    return Pipeline(stages=[*_prep_stages(), lr]).fit(train)


def _bins(rows: DataFrame, columns: dict[str, str], count: int = 32) -> Bucketizer:
    """Cut each column (name -> name of its bins) at exact quantiles.

    The features are rounded means and ratios, so they take few enough values to count.
    """
    shares = F.array(*[F.lit(i / count) for i in range(1, count)])
    found = rows.agg(*[F.percentile(c, shares).alias(c) for c in columns]).first()
    inner = [sorted(set(found[c])) for c in columns]
    splits = [[-math.inf, *cuts, math.inf] for cuts in inner]
    return Bucketizer(splitsArray=splits, inputCols=list(columns), outputCols=list(columns.values()))


def _forest(trees: list[DecisionTreeRegressionModel]) -> RandomForestRegressionModel:
    """Trees that were fitted one by one as a forest: one stage to apply and to store."""
    context = SparkContext._active_spark_context
    regression = context._jvm.org.apache.spark.ml.regression
    grown = context._gateway.new_array(regression.DecisionTreeRegressionModel, len(trees))
    for i, tree in enumerate(trees):
        grown[i] = tree._java_obj
    name = f"RandomForestRegressionModel_{uuid.uuid4().hex[:12]}"
    forest = regression.RandomForestRegressionModel(name, grown, len(SALARY_FEATURES))
    forest.set(forest.getParam("numTrees"), len(trees))
    return RandomForestRegressionModel(forest).setFeaturesCol(VECTOR)


def fit_boosted(train: DataFrame, settings: BoostSettings = BoostSettings()) -> PipelineModel:
    """Boosted forests on squared error: every round fits `parallel_trees` trees
    (row sample `subsample`, depth `max_depth`) to the residuals and adds
    learning_rate times their mean.

    The same rows give the same model, however they are partitioned and in
    any session: a hash of a row decides which trees see it, features are
    binned at exact quantiles, and residuals enter as whole numbers of a
    small unit, so that their sums and the sums of their squares do not
    depend on the order of adding (up to about 8 million rows).

    The residual table is cached every round and checkpointed every
    `checkpoint_every` rounds, so its lineage stays a few rounds deep and a
    lost executor recomputes at most that many rounds.
    """
    require_rows(train)
    ensure_checkpoint_dir(train.sparkSession)
    filled = {f: FILLED.get(f, f) for f in SALARY_FEATURES}
    imputer = Imputer(strategy="mean", inputCols=IMPUTED, outputCols=[FILLED[f] for f in IMPUTED]).fit(train)
    bins = _bins(imputer.transform(train), {c: f"{f}__bin" for f, c in filled.items()})
    assembler = VectorAssembler(inputCols=bins.getOutputCols(), outputCol=VECTOR)
    prep = PipelineModel(stages=[imputer, bins, assembler])
    rows, base, least, most, first = train.agg(
        F.count(F.lit(1)), F.avg(LABEL), F.min(LABEL), F.max(LABEL), F.min(F.xxhash64(*sorted(train.columns)))
    ).first()
    unit = max(most - base, base - least) / 2**15 or 1.0
    # Bins are marked as categories, which trees would split in any order; they are numbers here.
    ordered = F.col(VECTOR).alias(VECTOR, metadata={"ml_attr": {"num_attrs": len(SALARY_FEATURES)}})
    data = prep.transform(train).select(ordered, LABEL, F.xxhash64(*sorted(train.columns)).alias("_row"))
    residual = (F.col(LABEL) - F.lit(base)).alias("_residual")
    current = data.repartition(settings.partitions or rows // ROWS_IN_TASK + 1).select(VECTOR, "_row", residual).checkpoint()
    trees: list[DecisionTreeRegressionModel] = []
    previous = None

    def grow(number: int) -> DecisionTreeRegressionModel:
        drawn = F.pmod(F.xxhash64("_row", F.lit(settings.seed), F.lit(number)), F.lit(10**6)) < round(settings.subsample * 10**6)
        sample = current.filter(drawn | (F.col("_row") == first)).select(VECTOR, F.round(F.col("_residual") / unit).alias("_units"))
        return DecisionTreeRegressor(featuresCol=VECTOR, labelCol="_units", predictionCol="_step", maxDepth=settings.max_depth).fit(sample)

    with ThreadPoolExecutor(settings.parallel_trees) as pool:
        for k in range(settings.rounds):
            # The fits materialise `current`; the round before it can then go.
            grown = list(pool.map(grow, range(k * settings.parallel_trees, (k + 1) * settings.parallel_trees)))
            trees += grown
            if previous is not None:
                previous.unpersist()
            left = F.col("_residual") - F.lit(settings.learning_rate * unit) * F.col("_step")
            following = _forest(grown).setPredictionCol("_step").transform(current).select(VECTOR, "_row", left.alias("_residual"))
            if (k + 1) % settings.checkpoint_every == 0:
                following = following.checkpoint()
            else:
                following = following.persist(StorageLevel.MEMORY_AND_DISK)
            previous, current = current, following
    for frame in (previous, current):
        if frame is not None:
            frame.unpersist()
    # The mean of all trees times the rounds is the sum of the rounds' means.
    step = settings.learning_rate * unit * settings.rounds
    combine = SQLTransformer(statement=f"SELECT *, CAST({base!r} AS DOUBLE) + CAST({step!r} AS DOUBLE) * _mean_tree AS {PREDICTION} FROM __THIS__")
    return PipelineModel(stages=[imputer, bins, assembler, _forest(trees).setPredictionCol("_mean_tree"), combine])


def fit_models(train: DataFrame, boost: BoostSettings = BoostSettings()) -> dict[str, PipelineModel]:
    """Fit both salary models on the same training rows."""
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return {LINEAR: fit_linear(train), BOOSTED: fit_boosted(train, boost)}
    finally:
        train.unpersist()


def save_model(model: PipelineModel, root: str, name: str) -> str:
    """Store a model under its name, replacing an earlier one; return its path."""
    path = f"{root.rstrip('/')}/{model_slug(name)}"
    model.write().overwrite().save(path)
    return path


def load_model(root: str, name: str) -> PipelineModel:
    return PipelineModel.load(f"{root.rstrip('/')}/{model_slug(name)}")


# ---------------------------------------------------------------- scoring

def predict(model: PipelineModel, rows: DataFrame, output: str = "predicted_salary") -> DataFrame:
    """Append the model's prediction as `output`; other input columns pass through."""
    cols = rows.columns
    return model.transform(rows).select(*cols, F.col(PREDICTION).alias(output))


def evaluate(scored: DataFrame, label: str = LABEL, prediction: str = "predicted_salary") -> DataFrame:
    """One row of regression metrics from a single aggregate; scores relative to the label's variance are NULL if it is 0."""
    e = F.col(label) - F.col(prediction)
    agg = scored.agg(
        F.avg(F.abs(e)).alias("mean_absolute_error"),
        F.avg(e * e).alias("mean_squared_error"),
        F.var_pop(label).alias("_vl"),
        F.var_pop(e).alias("_ve"),
    )
    return agg.select(
        "mean_absolute_error", "mean_squared_error",
        (1 - F.try_divide("mean_squared_error", "_vl")).alias("r2_score"),
        (1 - F.try_divide("_ve", "_vl")).alias("explained_variance"),
    )


def residuals_by_season(scored: DataFrame, label: str = LABEL, prediction: str = "predicted_salary") -> DataFrame:
    """Count, mean and population deviation of label minus prediction per season, to show where a model drifts."""
    e = F.col(label) - F.col(prediction)
    return scored.groupBy("season").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(e).alias("mean_residual"), F.stddev_pop(e).alias("stddev_residual")
    )


def feature_importance(model: PipelineModel, held_out: DataFrame) -> DataFrame:
    """How much worse the model predicts held-out rows when one feature is scrambled.

    For each feature, the rows are numbered in two orders given by hashes,
    and a row gets the feature's value of the row with its number in the
    other order: a permutation that is the same in every run.  All features
    are scored in one pass.  Largest importance first.
    """
    each = held_out.select(LABEL, *SALARY_FEATURES, F.xxhash64(*held_out.columns).alias("_row")).withColumn(
        "feature", F.explode(F.array(*[F.lit(f) for f in SALARY_FEATURES]))
    )
    value = F.coalesce(*[F.when(F.col("feature") == f, F.col(f)) for f in SALARY_FEATURES])
    order = lambda name: [F.xxhash64("feature", "_row", F.lit(name)), F.col("_row")]
    rows = ordinal_within(each, ["feature"], order("taker"), "_place")
    values = ordinal_within(each.select("feature", "_row", value.alias("_value")), ["feature"], order("giver"), "_place")
    scrambled = rows.join(values.drop("_row"), ["feature", "_place"]).withColumns(
        {f: F.when(F.col("feature") == f, F.col("_value")).otherwise(F.col(f)) for f in SALARY_FEATURES}
    )
    error = F.avg(F.abs(F.col(LABEL) - F.col("predicted_salary")))
    baseline = predict(model, held_out).agg(error.alias("baseline_error"))
    shuffled = predict(model, scrambled).groupBy("feature").agg(error.alias("shuffled_error"))
    # The baseline is a single row.
    return (
        shuffled.join(F.broadcast(baseline))
        .select("feature", "baseline_error", "shuffled_error", (F.col("shuffled_error") - F.col("baseline_error")).alias("importance"))
        .orderBy(F.col("importance").desc(), "feature")
    )


def forecast_rows(stints: DataFrame, salaries: DataFrame) -> DataFrame:
    """Regular players' stints with the adjusted salary of the season after, `next_salary` (NULL if none is listed)."""
    following = salaries.select("player_name", (F.col("season") - 1).alias("season"), F.col("salary_inflation_adj").alias("next_salary"))
    rows = views.regular_stints(stints).dropna(subset=REQUIRED_FEATURES).join(following, ["player_name", "season"], "left")
    return rows.withColumns({f: F.col(f).cast("double") for f in SALARY_FEATURES}).withColumn(
        LABEL, F.col("next_salary").cast("double")
    )


def model_comparison(models: dict[str, PipelineModel], held_out: DataFrame) -> DataFrame:
    """One metrics row per model on the held-out rows, labelled in column `model`."""
    out = None
    for name, model in models.items():
        part = evaluate(predict(model, held_out)).select(F.lit(name).alias("model"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def model_weights(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Linear weights in salary dollars per raw feature unit, plus the intercept,
    largest magnitude first."""
    lr = model.stages[-1]
    rows = [(f, float(w)) for f, w in zip(SALARY_FEATURES, lr.coefficients.toArray())]
    rows.append(("__INTERCEPT__", float(lr.intercept)))
    df = spark.createDataFrame(rows, "feature string, weight double")
    return df.orderBy(F.abs("weight").desc(), "feature")


def salary_predictions(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Every model row scored, with the gap between actual and predicted salary,
    sorted by overpay_pct descending (NULLs last)."""
    scored = predict(model, rows)
    return scored.select(
        "player_name", "season", "ppg", "rpg", "apg", F.col("age").cast("int").alias("age"),
        F.col("salary").cast("long").alias("actual_salary"),
        "predicted_salary",
        residual_amount("salary", "predicted_salary").alias("overpay_amount"),
        residual_pct("salary", "predicted_salary").alias("overpay_pct"),
    ).orderBy(F.col("overpay_pct").desc_nulls_last())


PREDICTIONS_SCHEMA = (
    "player_name string, season int, ppg double, rpg double, apg double, age int, actual_salary bigint, "
    "predicted_salary double, overpay_amount double, overpay_pct double"
)


def empty_predictions(spark: SparkSession) -> DataFrame:
    """Predictions of an empty model input: no rows, the predictions' columns."""
    return spark.createDataFrame([], PREDICTIONS_SCHEMA)


RANK_TIES = ["player_name", "season", "predicted_salary"]


def most_overpaid(predictions: DataFrame, since: int = 2015, k: int = 20) -> DataFrame:
    """The k rows since `since` with the largest overpay_amount."""
    return top_k(predictions.filter(F.col("season") >= since), "overpay_amount", k, RANK_TIES)


def best_value(predictions: DataFrame, since: int = 2015, k: int = 20) -> DataFrame:
    """The k rows since `since` with the smallest overpay_amount."""
    return bottom_k(predictions.filter(F.col("season") >= since), "overpay_amount", k, RANK_TIES)


def team_overpay_summary(scored: DataFrame) -> DataFrame:
    """Per (team, season): modelled stints, actual and predicted salary totals, mean gap."""
    gap = F.col("salary").cast("double") - F.col("predicted_salary")
    return scored.groupBy("team", "season").agg(
        F.count(F.lit(1)).alias("players"),
        F.sum("salary").cast("long").alias("total_actual"),
        F.sum("predicted_salary").alias("total_predicted"),
        F.round(F.avg(gap), 0).alias("mean_overpay_amount"),
    )


def ranked_lists(predictions: DataFrame, since: int = 2015, k: int = 20) -> DataFrame:
    """Both rankings in one table: list name, rank 1..k, player, season, amount."""
    from statline.operators import union_labelled

    parts = {}
    for label, ranked, desc in (("most_overpaid", most_overpaid, True), ("best_value", best_value, False)):
        top = ranked(predictions, since, k)
        order = F.col("overpay_amount").desc() if desc else F.col("overpay_amount").asc()
        from pyspark.sql import Window

        w = Window.orderBy(order, *[F.col(t).asc() for t in RANK_TIES])
        parts[label] = top.select(
            F.row_number().over(w).cast("int").alias("rank"), "player_name", "season", "overpay_amount"
        )
    return union_labelled(parts, "list")

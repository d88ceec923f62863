"""Runnable jobs: each takes a session and the folder of raw tables.

Every function here reads the raw Parquet tables under `root`
(`<root>/box_scores.parquet`, ...), runs one dataflow and returns its
result as a DataFrame.  Jobs that store tables, views or models write
them under the cluster's shared folder (`session.shared_dir`).
"""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statline.operators.sketches import approx_distinct, approx_quantiles
from statline.plans import cleaning, comparables, history, identities, impact, incremental, loading, models, players, quality, ranges, salary, teams, views
from statline.schemas import SALARY_FEATURES
from statline.session import run_dir, shared_dir
from statline.sources import raw_table, store_table

log = logging.getLogger(__name__)

NAMESPACE = "statline"


def tables_root(spark: SparkSession) -> str:
    """Folder holding the stored clean tables."""
    return f"{shared_dir(spark)}/statline/tables"


def _store(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    rows = store_table(spark, df, tables_root(spark), name, NAMESPACE)
    log.info("table %s.%s: %d rows", NAMESPACE, name, rows)
    return spark.table(f"{NAMESPACE}.{name}")


# ---------------------------------------------------------------- clean tables

def clean_box_score_rows(spark: SparkSession, root: str) -> DataFrame:
    """Clean box scores as a lazy DataFrame (not stored)."""
    return cleaning.clean_box_scores(raw_table(spark, root, "box_scores"))


def clean_season_stat_rows(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_season_stats(raw_table(spark, root, "season_stats"))


def clean_salary_rows(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_salaries(raw_table(spark, root, "salaries"))


def clean_payroll_rows(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_payroll(raw_table(spark, root, "payroll"))


def clean_box_scores(spark: SparkSession, root: str) -> DataFrame:
    """Clean the raw box scores and store them as table player_box_scores."""
    return _store(spark, clean_box_score_rows(spark, root), "player_box_scores")


def clean_season_stats(spark: SparkSession, root: str) -> DataFrame:
    """Clean the raw season statistics and store them as table player_season_stats."""
    return _store(spark, clean_season_stat_rows(spark, root), "player_season_stats")


def clean_salaries(spark: SparkSession, root: str) -> DataFrame:
    """Clean the raw salary listings and store them as table player_salaries."""
    return _store(spark, clean_salary_rows(spark, root), "player_salaries")


def clean_payroll(spark: SparkSession, root: str) -> DataFrame:
    """Clean the raw payroll listings and store them as table team_payroll."""
    return _store(spark, clean_payroll_rows(spark, root), "team_payroll")


def clean_box_score_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of the clean box scores with its period; stored as table player_box_score_history."""
    return _store(spark, history.clean_box_score_history(raw_table(spark, root, "box_scores")), "player_box_score_history")


def clean_box_scores_as_of(spark: SparkSession, moment: str) -> DataFrame:
    """The clean box scores as they were at a moment, from the stored history."""
    return history.clean_box_scores_as_of(spark.table(f"{NAMESPACE}.player_box_score_history"), moment)


def complete_salaries(spark: SparkSession, root: str) -> DataFrame:
    """Clean salaries with a missing listed or adjusted amount filled in from the other one."""
    return salary.complete_salaries(raw_table(spark, root, "salaries"))


def normalize_game_dates(spark: SparkSession, root: str) -> DataFrame:
    """Raw date texts of every box-score line next to the dates they denote."""
    return cleaning.normalize_game_dates(raw_table(spark, root, "box_scores"))


# ---------------------------------------------------------------- views

def player_season_averages(spark: SparkSession, root: str) -> DataFrame:
    """Per-stint games, rounded per-game means and totals from the clean box scores."""
    return views.player_season_averages(clean_box_score_rows(spark, root))


def player_careers(spark: SparkSession, root: str) -> DataFrame:
    """Careers of every player name with at least 50 clean games."""
    return views.player_careers(clean_box_score_rows(spark, root))


def league_trends(spark: SparkSession, root: str) -> DataFrame:
    """League-wide counts and means per season, in season order."""
    return views.league_trends(clean_box_score_rows(spark, root))


def player_stats_with_salary(spark: SparkSession, root: str) -> DataFrame:
    """Stint averages with the season's salary, cost per point and points per million."""
    return views.player_stats_with_salary(player_season_averages(spark, root), clean_salary_rows(spark, root))


def salary_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Regular players' stints with inflation-adjusted salary: the models' rows."""
    return views.salary_training_set(clean_season_stat_rows(spark, root), clean_salary_rows(spark, root))


# ---------------------------------------------------------------- players

def win_loss_splits(spark: SparkSession, root: str) -> DataFrame:
    """Per player name: games and scoring mean in wins and in losses."""
    return players.win_loss_splits(clean_box_score_rows(spark, root))


def home_away_splits(spark: SparkSession, root: str) -> DataFrame:
    """Per player name: games and scoring mean at home and away."""
    return players.home_away_splits(clean_box_score_rows(spark, root))


def player_impact_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Per season and player: points by which a full game of theirs moves the margin, allowing for everybody else on the floor."""
    return impact.player_impact_ratings(clean_box_score_rows(spark, root))


def player_career_highs(spark: SparkSession, root: str) -> DataFrame:
    """Per player name: career-high points, times reached and the first game reaching it."""
    return players.player_career_highs(clean_box_score_rows(spark, root))


def season_scoring_leaders(spark: SparkSession, root: str) -> DataFrame:
    """Ten highest-scoring stints of every season among stints of 20 games or more."""
    return players.season_scoring_leaders(player_season_averages(spark, root))


def player_rolling_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Scoring mean over each game and the nine before it in the player's season."""
    return players.player_rolling_scoring(clean_box_score_rows(spark, root))


def double_doubles(spark: SparkSession, root: str) -> DataFrame:
    """Double-doubles and triple-doubles of every player name."""
    return players.double_doubles(clean_box_score_rows(spark, root))


def player_scoring_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Per stint: mean and population spread of points per game."""
    return players.player_scoring_consistency(clean_box_score_rows(spark, root))


def player_team_history(spark: SparkSession, root: str) -> DataFrame:
    """Per player name: teams in order of first season, team count and career span."""
    return players.player_team_history(clean_season_stat_rows(spark, root))


def traded_player_seasons(spark: SparkSession, root: str) -> DataFrame:
    """Player-seasons spread over two or more teams."""
    return players.traded_player_seasons(clean_season_stat_rows(spark, root))


def age_performance_curve(spark: SparkSession, root: str) -> DataFrame:
    """Scoring and minutes per game by age over stints of 20 games or more."""
    return players.age_performance_curve(clean_season_stat_rows(spark, root))


def season_stats_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Season-statistics games and scoring against box-score averages, per stint."""
    return players.season_stats_reconciliation(clean_season_stat_rows(spark, root), player_season_averages(spark, root))


def tot_row_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Multi-team total rows against the clean stints they sum."""
    return players.tot_row_reconciliation(raw_table(spark, root, "season_stats"), clean_season_stat_rows(spark, root))


def roster_profile_by_position(spark: SparkSession, root: str) -> DataFrame:
    """Height, weight and draft profile of the roster by position."""
    return players.roster_profile_by_position(raw_table(spark, root, "roster"))


def namesake_report(spark: SparkSession, root: str) -> DataFrame:
    """Roster names carried by more than one player."""
    return players.namesake_report(raw_table(spark, root, "roster"))


def player_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Every player name with its spellings, span and roster id; stored as table player_dimension."""
    names = players.player_dimension(
        clean_box_score_rows(spark, root), clean_season_stat_rows(spark, root), clean_salary_rows(spark, root),
        raw_table(spark, root, "roster"),
    )
    return _store(spark, names, "player_dimension")


def player_identities(spark: SparkSession, root: str) -> DataFrame:
    """Players told apart by year of birth, with their rows in each raw table.

    The player of every row is stored in tables box_scores_players,
    season_stats_players and salaries_players.
    """
    given = identities.player_rows({table: raw_table(spark, root, table) for table in identities.SOURCES})
    return identities.player_identities({table: _store(spark, rows, f"{table}_players") for table, rows in given.items()})


# ---------------------------------------------------------------- teams

def team_season_records(spark: SparkSession, root: str) -> DataFrame:
    """Games, wins, losses and winning share of every team-season."""
    return teams.team_season_records(raw_table(spark, root, "box_scores"))


def home_court_advantage(spark: SparkSession, root: str) -> DataFrame:
    """Winning share at home against away, per team-season."""
    return teams.home_court_advantage(raw_table(spark, root, "box_scores"))


def win_loss_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Games whose lines do not show two teams with one win and one loss."""
    return teams.win_loss_consistency(raw_table(spark, root, "box_scores"))


def team_game_totals(spark: SparkSession, root: str) -> DataFrame:
    """Team box score per game from the clean lines."""
    return teams.team_game_totals(clean_box_score_rows(spark, root))


def team_season_payroll(spark: SparkSession, root: str) -> DataFrame:
    """Payroll per team code and season."""
    return teams.team_season_payroll(clean_payroll_rows(spark, root), raw_table(spark, root, "franchises"))


def team_payroll_efficiency(spark: SparkSession, root: str) -> DataFrame:
    """Payroll against wins per team-season, as payroll per win."""
    return teams.team_payroll_efficiency(team_season_records(spark, root), team_season_payroll(spark, root))


def salary_share_of_payroll(spark: SparkSession, root: str) -> DataFrame:
    """Each salaried stint's share of its team's payroll."""
    return teams.salary_share_of_payroll(
        clean_season_stat_rows(spark, root), clean_salary_rows(spark, root), team_season_payroll(spark, root)
    )


def team_salary_vs_payroll(spark: SparkSession, root: str) -> DataFrame:
    """Listed salaries of each team-season's players against its payroll."""
    return teams.team_salary_vs_payroll(
        clean_season_stat_rows(spark, root), clean_salary_rows(spark, root), team_season_payroll(spark, root)
    )


def team_payroll_trend(spark: SparkSession, root: str) -> DataFrame:
    """Franchise payroll per season in listed and 2023 dollars, with the change from the season before."""
    return teams.team_payroll_trend(clean_payroll_rows(spark, root), raw_table(spark, root, "franchises"))


def team_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Longest winning and losing runs of every team-season."""
    return teams.team_streaks(raw_table(spark, root, "box_scores"))


def position_scoring_by_era(spark: SparkSession, root: str) -> DataFrame:
    """Scoring, minutes, three-point attempts and effective shooting by decade and position."""
    return players.position_scoring_by_era(clean_season_stat_rows(spark, root))


def team_roster_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Roster size and returning players per team-season."""
    return teams.team_roster_turnover(clean_season_stat_rows(spark, root))


# ---------------------------------------------------------------- salaries

def salary_rank_in_season(spark: SparkSession, root: str) -> DataFrame:
    """Rank of every salary within its season."""
    return salary.salary_rank_in_season(clean_salary_rows(spark, root))


def salary_growth_by_player(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year salary change of every player."""
    return salary.salary_growth_by_player(clean_salary_rows(spark, root))


def position_salary_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean and top adjusted salary per season and position among model rows."""
    return salary.position_salary_summary(salary_training_set(spark, root))


def value_per_million_leaders(spark: SparkSession, root: str) -> DataFrame:
    """Ten best scoring-per-dollar stints of every season."""
    return salary.value_per_million_leaders(player_stats_with_salary(spark, root))


def scoring_salary_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of scoring mean and salary per season."""
    return salary.scoring_salary_correlation(player_stats_with_salary(spark, root))


def salary_join_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Stints matching a salary by exact and by normalised name, per season."""
    return salary.salary_join_coverage(player_season_averages(spark, root), clean_salary_rows(spark, root))


def name_variant_report(spark: SparkSession, root: str) -> DataFrame:
    """Name spellings that differ between box scores and salaries only by case, blanks or accents."""
    return salary.name_variant_report(clean_box_score_rows(spark, root), clean_salary_rows(spark, root))


def payroll_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Team-seasons listed more than once in the clean payroll."""
    return salary.payroll_conflicts(clean_payroll_rows(spark, root))


# ---------------------------------------------------------------- data quality

def quarantine_box_scores(spark: SparkSession, root: str) -> DataFrame:
    """Raw box-score lines failing validation, stored with the first rule each breaks."""
    raw = raw_table(spark, root, "box_scores")
    lines = raw.join(cleaning.quarantine_box_scores(raw), "row_id")
    out = _store(spark, lines, "box_score_quarantine").select("row_id", "reason")
    for row in out.groupBy("reason").count().orderBy("reason").collect():
        log.info("quarantined %s: %d", row["reason"], row["count"])
    return out


def box_score_consistency_checks(spark: SparkSession, root: str) -> DataFrame:
    """Raw box-score lines whose counts contradict each other, one row per broken rule."""
    return quality.box_score_consistency_checks(raw_table(spark, root, "box_scores"))


def duplicate_key_report(spark: SparkSession, root: str) -> DataFrame:
    """How often natural keys of the raw tables repeat, and how often repeats disagree."""
    def whole(name: str) -> DataFrame:
        # Every column the export carries takes part in the comparison.
        return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")

    return quality.duplicate_key_report(
        {
            "box_scores": (whole("box_scores"), ["player_name", "game_id"], ["row_id", "loaded_at"]),
            "season_stats": (whole("season_stats"), ["player", "season", "tm"], ["row_id"]),
            "salaries": (whole("salaries"), ["player_name", "season_start_year"], ["row_id"]),
        }
    )


def era_coverage_report(spark: SparkSession, root: str) -> DataFrame:
    """Per season, the share of raw lines missing era-dependent statistics."""
    return quality.era_coverage_report(raw_table(spark, root, "box_scores"))


def late_box_score_rows(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the daily-loading era that landed more than thirty days after the game."""
    return quality.late_box_score_rows(raw_table(spark, root, "box_scores"))


# ---------------------------------------------------------------- sketches

def approx_players_per_season(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct players per season (relative error well within 5%)."""
    return clean_box_score_rows(spark, root).groupBy("season").agg(
        approx_distinct("player_name").alias("players_estimate")
    )


def approx_salary_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th-percentile salary per season (rank error within 1%)."""
    q = approx_quantiles("salary", [0.5, 0.9])
    return clean_salary_rows(spark, root).groupBy("season").agg(q.alias("_q")).select(
        "season", F.col("_q")[0].cast("double").alias("salary_p50"), F.col("_q")[1].cast("double").alias("salary_p90")
    )


def approx_points_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th-percentile points per player-game per season."""
    q = approx_quantiles("points", [0.5, 0.9])
    rows = clean_box_score_rows(spark, root).filter(F.col("points").isNotNull())
    return rows.groupBy("season").agg(q.alias("_q")).select(
        "season", F.col("_q")[0].cast("double").alias("points_p50"), F.col("_q")[1].cast("double").alias("points_p90")
    )


# ---------------------------------------------------------------- models

def models_root(spark: SparkSession) -> str:
    """Folder holding the stored salary models."""
    return f"{shared_dir(spark)}/statline/models"


def model_rows(spark: SparkSession, root: str, keep_team: bool = False) -> DataFrame:
    """Complete model-input rows (training view with the three required features present)."""
    training = views.salary_training_set(
        clean_season_stat_rows(spark, root), clean_salary_rows(spark, root), keep_team=keep_team
    )
    return models.feature_rows(training)


def salary_feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    """The models' input: label and the eleven features in order."""
    return models.feature_matrix(salary_training_set(spark, root))


def salary_train_eval_split(spark: SparkSession, root: str) -> DataFrame:
    """Side (train or eval) of every player-season of the model input."""
    return models.train_eval_split(model_rows(spark, root))


def _fit(spark: SparkSession, root: str, which: tuple[str, ...] = models.MODEL_NAMES):
    """Fit the named models on the training side and store them.

    The training rows are cached only while fitting; the returned model rows
    stay lazy for the scoring that follows.
    """
    rows = models.with_split(model_rows(spark, root))
    train = rows.filter(F.col("split") == "train").persist(StorageLevel.MEMORY_AND_DISK)
    fitted = {}
    try:
        if models.LINEAR in which:
            fitted[models.LINEAR] = models.fit_linear(train)
        if models.BOOSTED in which:
            fitted[models.BOOSTED] = models.fit_boosted(train)
    finally:
        train.unpersist()
    for name, model in fitted.items():
        models.save_model(model, models_root(spark), name)
    return rows, fitted


def salary_model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Fit, store and evaluate both salary models on the held-out rows."""
    rows, fitted = _fit(spark, root)
    return models.model_comparison(fitted, rows.filter(F.col("split") == "eval"))


def salary_model_residuals_by_season(spark: SparkSession, root: str) -> DataFrame:
    """Mean and spread of the boosted model's held-out residuals in each season (none without model rows)."""
    if not _has_model_rows(spark, root):
        return spark.createDataFrame([], "season int, rows bigint, mean_residual double, stddev_residual double")
    rows, fitted = _fit(spark, root, (models.BOOSTED,))
    return models.residuals_by_season(models.predict(fitted[models.BOOSTED], rows.filter(F.col("split") == "eval")))


def salary_drivers(spark: SparkSession, root: str) -> DataFrame:
    """How much the boosted model relies on each feature, most important first (none without model rows)."""
    if not _has_model_rows(spark, root):
        return spark.createDataFrame([], "feature string, baseline_error double, shuffled_error double, importance double")
    rows, fitted = _fit(spark, root, (models.BOOSTED,))
    return models.feature_importance(fitted[models.BOOSTED], rows.filter(F.col("split") == "eval"))


def next_season_salary_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast of what each regular player of the latest season earns in the next one.

    Learned from earlier seasons' stints and the salaries that followed; with
    none to learn from, forecasts are NULL.
    """
    stints = clean_season_stat_rows(spark, root)
    latest = stints.agg(F.max("season")).first()[0]
    rows = models.forecast_rows(stints, clean_salary_rows(spark, root))
    known = rows.filter((F.col("season") < F.lit(latest)) & (F.col("next_salary") > 0)).persist(StorageLevel.MEMORY_AND_DISK)
    now = rows.filter(F.col("season") == F.lit(latest))
    try:
        if known.limit(1).count() == 0:
            scored = now.withColumn("forecast_salary", F.lit(None).cast("double"))
        else:
            model = models.fit_boosted(known)
            models.save_model(model, models_root(spark), models.FORECAST)
            scored = models.predict(model, now, "forecast_salary")
    finally:
        known.unpersist()
    return scored.select("player_name", "season", "team", "forecast_salary", "next_salary")


def salary_ranges(spark: SparkSession, root: str) -> DataFrame:
    """The pay range that every modelled stint's statistics justify; stored as table salary_ranges."""
    return _store(spark, ranges.salary_ranges(model_rows(spark, root, keep_team=True)), "salary_ranges")


def comparable_players(spark: SparkSession, root: str) -> DataFrame:
    """The five most similar stints of the season for every modelled stint, with their pay."""
    rows = model_rows(spark, root, keep_team=True).dropna(subset=SALARY_FEATURES)
    return comparables.comparable_players(rows)


def linear_salary_weights(spark: SparkSession, root: str) -> DataFrame:
    """Weights of the linear salary model, largest magnitude first."""
    _, fitted = _fit(spark, root, (models.LINEAR,))
    return models.model_weights(spark, fitted[models.LINEAR])


def _has_model_rows(spark: SparkSession, root: str) -> bool:
    return model_rows(spark, root).limit(1).count() > 0


def salary_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Every model row scored by the boosted model; stored as table salary_predictions.

    With no complete model rows there is nothing to score: the stored table is empty.
    """
    if not _has_model_rows(spark, root):
        return _store(spark, models.empty_predictions(spark), "salary_predictions")
    rows, fitted = _fit(spark, root, (models.BOOSTED,))
    preds = models.salary_predictions(fitted[models.BOOSTED], rows.drop("split"))
    return _store(spark, preds, "salary_predictions").orderBy(F.col("overpay_pct").desc_nulls_last())


def most_overpaid(spark: SparkSession, root: str) -> DataFrame:
    """Twenty player-seasons since 2015 paid furthest above the boosted model's prediction."""
    return models.most_overpaid(salary_predictions(spark, root))


def best_value(spark: SparkSession, root: str) -> DataFrame:
    """Twenty player-seasons since 2015 paid furthest below the boosted model's prediction."""
    return models.best_value(salary_predictions(spark, root))


def team_overpay_summary(spark: SparkSession, root: str) -> DataFrame:
    """Actual against predicted salary of each team-season's modelled stints (none without model rows)."""
    if not _has_model_rows(spark, root):
        return spark.createDataFrame(
            [], "team string, season int, players bigint, total_actual bigint, total_predicted double, mean_overpay_amount double"
        )
    rows = model_rows(spark, root, keep_team=True)
    _, fitted = _fit(spark, root, (models.BOOSTED,))
    return models.team_overpay_summary(models.predict(fitted[models.BOOSTED], rows))


def model_save_and_reload(spark: SparkSession, root: str) -> DataFrame:
    """Store both models by name, load them back and compare predictions row by row."""
    rows, fitted = _fit(spark, root)
    rows = rows.drop("split")
    out = []
    for name, model in fitted.items():
        loaded = models.load_model(models_root(spark), name)
        a = models.predict(model, rows, "_fitted")
        both = models.predict(loaded, a, "_loaded")
        out.append(
            both.agg(
                F.count(F.lit(1)).alias("rows_scored"),
                F.coalesce(F.max(F.abs(F.col("_fitted") - F.col("_loaded"))), F.lit(0.0)).alias("max_abs_difference"),
            ).select(F.lit(name).alias("model"), "*")
        )
    return out[0].unionByName(out[1])


# ---------------------------------------------------------------- whole pipeline

def load_tables_and_count(spark: SparkSession, root: str) -> DataFrame:
    """Clean and store the four tables by name, replacing earlier ones; report row counts."""
    return loading.run_etl(spark, root, tables_root(spark), NAMESPACE)


def load_tables_with_totals(spark: SparkSession, root: str) -> DataFrame:
    """Clean and store the four tables by name, from Parquet or the original CSV files; report every column's control totals."""
    loading.run_etl(spark, root, tables_root(spark), NAMESPACE)
    return quality.control_totals({name: spark.table(f"{NAMESPACE}.{name}") for name in loading.CLEAN_TABLES})


def define_analytics_views(spark: SparkSession, root: str) -> DataFrame:
    """Store the four tables, then register the five analytics views and count their rows."""
    loading.run_etl(spark, root, tables_root(spark), NAMESPACE)
    return loading.define_views(spark, NAMESPACE)


RAW_TABLES = ("box_scores", "season_stats", "salaries", "payroll", "franchises", "roster")


def bulk_load_parquet_tables(spark: SparkSession, root: str) -> DataFrame:
    """Load the six raw Parquet tables into named tables with their own schemas."""
    sources = {name: f"{root.rstrip('/')}/{name}.parquet" for name in RAW_TABLES}
    return loading.bulk_load(spark, sources, f"{shared_dir(spark)}/statline/raw", NAMESPACE)


def partitioned_box_score_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the clean box scores partitioned by season and report rows per season."""
    path = f"{shared_dir(spark)}/statline/export/player_box_scores_by_season"
    seasons = loading.export_partitioned(clean_box_score_rows(spark, root), path)
    # The folder may hold seasons of earlier exports too.
    return loading.partition_row_counts(spark, path).filter(F.col("season").isin(seasons))


def salary_value_full_run(spark: SparkSession, root: str) -> DataFrame:
    """Raw files to both salary rankings: clean and store, define views, fit, store
    and evaluate both models, store predictions, rank."""
    loading.run_etl(spark, root, tables_root(spark), NAMESPACE)
    loading.define_views(spark, NAMESPACE).collect()
    training = spark.table(f"{NAMESPACE}.v_ml_salary_training")
    rows = models.with_split(models.feature_rows(training))
    if rows.limit(1).count() == 0:
        log.info("no complete model rows: nothing to fit or rank")
        return models.ranked_lists(_store(spark, models.empty_predictions(spark), "salary_predictions"))
    train = rows.filter(F.col("split") == "train")
    fitted = models.fit_models(train)
    for name, model in fitted.items():
        models.save_model(model, models_root(spark), name)
    for row in models.model_comparison(fitted, rows.filter(F.col("split") == "eval")).collect():
        log.info("model %s: %s", row["model"], row.asDict())
    preds = _store(spark, models.salary_predictions(fitted[models.BOOSTED], rows.drop("split")), "salary_predictions")
    return models.ranked_lists(preds)


# ---------------------------------------------------------------- incremental upkeep

def box_scores_incremental_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merge landed box-score lines into a stored clean table, load period by load period.

    Runs cover whole calendar years of loaded_at, newest first, so later
    corrections meet earlier kept rows in both directions; the first run is
    then repeated to show that a rerun changes nothing.  Each run is the same
    merge as a single day's run.  The table starts empty in a fresh folder.
    """
    raw = raw_table(spark, root, "box_scores")
    path = run_dir(spark, "box_score_merge")
    years = sorted((r[0] for r in raw.select(F.year("loaded_at")).distinct().collect()), reverse=True)
    for y in years + years[:1]:
        touched = incremental.merge_box_score_days(spark, raw, f"{y}-01-01", f"{y}-12-31", path)
        log.info("merged lines landed in %d: %d buckets touched", y, len(touched))
    return incremental.stored_clean_box_scores(spark, path)


def box_score_load_log(spark: SparkSession, root: str) -> DataFrame:
    """Merge box-score lines as they landed and report what each load day changed.

    History is merged in one run and the last two load days in daily runs,
    the last one twice; the table starts empty in a fresh folder.
    """
    raw = raw_table(spark, root, "box_scores")
    path = run_dir(spark, "box_score_loads")
    days = raw.select(F.to_date("loaded_at").alias("day")).distinct()
    recent = [r["day"] for r in days.orderBy(F.desc("day")).limit(2).collect()][::-1]
    if not recent:
        return spark.createDataFrame([], incremental.LOAD_LOG_SCHEMA)
    incremental.merge_logged_days(spark, raw, "0001-01-01", str(recent[0] - timedelta(days=1)), path)
    for day in recent + recent[-1:]:
        incremental.merge_logged_days(spark, raw, str(day), str(day), path)
    return incremental.load_log(spark, path)


def salary_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge salary listings into a stored clean salary table, batch by batch.

    Batches are the listings of each decade of seasons, newest first, and the
    first batch is applied twice; the table starts empty in a fresh folder.
    """
    raw = raw_table(spark, root, "salaries")
    path = run_dir(spark, "salary_upsert")
    decade = (F.floor(F.col("season_start_year") / 10) * 10).cast("int")
    decades = sorted((r[0] for r in raw.select(decade).distinct().collect()), key=lambda d: (d is None, -(d or 0)))
    for d in decades + decades[:1]:
        batch = raw.filter(decade.isNull() if d is None else decade == d)
        incremental.merge_salary_rows(spark, batch, path)
    return incremental.stored_clean_salaries(spark, path)

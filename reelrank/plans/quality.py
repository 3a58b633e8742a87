"""Jobs that evaluate models and stored recommendations."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reelrank.functions.frames import union_all
from reelrank.models import als, evaluation
from reelrank.models.settings import AlsSettings
from reelrank.operators.list_quality import exposure, genre_distances, uptake
from reelrank.plans.common import HOLDOUT_FROM, load_saved_model
from reelrank.sources.inputs import read_input, read_inputs


def prediction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's error on the rating log, overall and per rating value."""
    events = read_input(spark, data_dir, "rating_events")
    return evaluation.rating_error_metrics(events, load_saved_model(spark, data_dir))


def ranking_quality(
    spark: SparkSession, data_dir: str, cutoff: datetime = HOLDOUT_FROM
) -> DataFrame:
    """Backtest the saved model's recommendations as of the cutoff against held-out likes."""
    movies, events = read_inputs(spark, data_dir, "movies", "rating_events")
    history, holdout = evaluation.split_by_arrival(events, cutoff)
    model = load_saved_model(spark, data_dir)
    relevant = evaluation.relevant_pairs(model, movies, history, holdout)
    return evaluation.ranking_metrics(
        evaluation.backtest(model, movies, history, relevant)
    )


def holdout_predictions(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = HOLDOUT_FROM,
    settings: AlsSettings = AlsSettings(reg_lambda=0.1),
) -> DataFrame:
    """Train a lightly regularized model on pre-cutoff ratings and score the holdout set."""
    train, holdout = evaluation.split_by_arrival(
        read_input(spark, data_dir, "rating_events"), cutoff
    )
    return evaluation.predict_held_out(holdout, als.fit(train, settings))


def tune_explicit(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = HOLDOUT_FROM,
    ranks: Sequence[int] = (5, 10),
    lambdas: Sequence[float] = (0.01, 0.1, 1.0),
) -> DataFrame:
    """Grid search rank and lambda for the lowest prediction error on post-cutoff ratings."""
    grid = [AlsSettings(rank=rank, reg_lambda=reg) for rank in ranks for reg in lambdas]
    return evaluation.compare_settings(
        read_input(spark, data_dir, "rating_events"), cutoff, grid
    )


def compare_training_modes(
    spark: SparkSession, data_dir: str, cutoff: datetime = HOLDOUT_FROM
) -> DataFrame:
    """Train explicit and implicit ALS on pre-cutoff ratings and count holdout hits per user."""
    movies, events = read_inputs(spark, data_dir, "movies", "rating_events")
    train, holdout = evaluation.split_by_arrival(events, cutoff)
    grid = [AlsSettings(implicit=False), AlsSettings(implicit=True)]
    models = als.fit_grid(train, grid)
    relevant = evaluation.relevant_pairs(models, movies, train, holdout)
    backtest_results = (
        evaluation.backtest(
            models.part(factor_positions), movies, train, relevant
        ).selectExpr(
            f"'{settings.mode}' AS mode", "user_id", "relevant", "movie_ids", "hits"
        )
        for settings, factor_positions in zip(grid, als.positions(grid))
    )
    return union_all(*backtest_results)


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated the stored recommendations are on a few movies."""
    table_names = ("stored_recommendations", "stored_ratings", "movies")
    return exposure(*read_inputs(spark, data_dir, *table_names))


def recommendation_uptake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of each run's recommendations were later rated and how many were liked."""
    return uptake(
        *read_inputs(spark, data_dir, "stored_recommendations", "rating_events")
    )


def genre_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance between each user's liked and recommended genre distributions."""
    table_names = ("stored_ratings", "stored_recommendations", "movies")
    return genre_distances(*read_inputs(spark, data_dir, *table_names))

"""Jobs that train or extend a model and save it for later scoring."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from reelrank.functions.frames import union_all
from reelrank.models import als
from reelrank.models.biases import fit_biases
from reelrank.models.cold_start import features_from_genres, fold_in
from reelrank.models.settings import AlsSettings
from reelrank.operators.factor_model import FactorModel
from reelrank.operators.profiles import count_events_per_id
from reelrank.plans.common import load_saved_model
from reelrank.sources.inputs import read_input, read_inputs
from reelrank.sources.schemas import SAVED_MODEL_RANK
from reelrank.workflows.build import require_ratings, save_model
from reelrank.workflows.store import Store


def train_explicit(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Train and save an explicit-feedback ALS model that predicts the logged ratings."""
    return _train(Store(spark, store_dir), data_dir, replace(settings, implicit=False))


def train_implicit(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Train and save an implicit-feedback ALS model that scores liked movies above the rest."""
    return _train(Store(spark, store_dir), data_dir, replace(settings, implicit=True))


def warm_start_explicit(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    iterations: int = 10,
) -> DataFrame:
    """Warm-start explicit ALS from the saved user factors, with no random initialization."""
    settings = AlsSettings(iterations, rank=SAVED_MODEL_RANK)
    return _warm_start(Store(spark, store_dir), data_dir, settings)


def warm_start_implicit(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    iterations: int = 10,
) -> DataFrame:
    """Warm-start implicit ALS from the saved user factors, with no random initialization."""
    settings = AlsSettings(iterations, rank=SAVED_MODEL_RANK, implicit=True)
    return _warm_start(Store(spark, store_dir), data_dir, settings)


def bias_baseline(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Fit user and movie biases as a baseline for the factor models."""
    return fit_biases(read_input(spark, data_dir, "rating_events"), iterations)


def fold_in_newcomers(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Fold new users and movies into the saved model, save it, and return the new factors."""
    model = load_saved_model(spark, data_dir)
    new_factors = fold_in(read_input(spark, data_dir, "rating_events"), model)
    users = union_all(model.users, new_factors.users)
    movies = union_all(model.movies, new_factors.movies)
    save_model(Store(spark, store_dir), FactorModel(users, movies, model.rank))
    return new_factors.by_side()


def estimate_cold_movie_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate factors from genres for catalog movies that are missing from the saved model."""
    movies, factors = read_inputs(spark, data_dir, "movies", "movie_factors")
    return features_from_genres(movies, factors, SAVED_MODEL_RANK)


def _train(store: Store, data_dir: str, settings: AlsSettings) -> DataFrame:
    pairs = als.pair_table(read_input(store.spark, data_dir, "rating_events"), settings)
    require_ratings(pairs)
    model = save_model(store, als.fit_pairs(pairs, [settings]))
    factors_with_counts = count_events_per_id(pairs).join(
        model.by_side(), ["side", "id"]
    )
    return factors_with_counts.selectExpr(
        "side", "id", "events", "CAST(features AS ARRAY<FLOAT>) AS features"
    )


def _warm_start(store: Store, data_dir: str, settings: AlsSettings) -> DataFrame:
    events, initial_factors = read_inputs(
        store.spark, data_dir, "rating_events", "user_factors"
    )
    return save_model(store, als.fit(events, settings, initial_factors)).by_side()

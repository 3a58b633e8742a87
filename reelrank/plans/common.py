"""Inputs and defaults shared across jobs."""

from datetime import UTC, datetime

from pyspark.sql import SparkSession

from reelrank.operators.factor_model import FactorModel
from reelrank.sources.inputs import read_inputs
from reelrank.sources.schemas import SAVED_MODEL_RANK
from reelrank.workflows.build import load_model
from reelrank.workflows.store import Store

# Evaluations train on events received before this cutoff and test on the rest.
HOLDOUT_FROM = datetime(2024, 4, 1, tzinfo=UTC)

# Users are retained if they have a rating received at or after this cutoff.
ACTIVE_FROM = datetime(2024, 1, 1, tzinfo=UTC)


def load_saved_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> FactorModel:
    """Load the model from the store at ``model_dir`` if given, otherwise from ``data_dir``."""
    if model_dir:
        return load_model(Store(spark, model_dir))
    user_factors, movie_factors = read_inputs(
        spark, data_dir, "user_factors", "movie_factors"
    )
    return FactorModel(user_factors, movie_factors, SAVED_MODEL_RANK)

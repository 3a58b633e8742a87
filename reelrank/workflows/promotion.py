"""Promoting a retrained model only if it outperforms the saved model on a time-based holdout."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, Row

from reelrank.models import als
from reelrank.models.evaluation import compare_models, split_by_arrival
from reelrank.models.settings import AlsSettings
from reelrank.operators.factor_model import FactorModel
from reelrank.operators.recommend import recommend_top_k
from reelrank.operators.stored_lists import to_run_rows
from reelrank.sources.folders import short_lived_scratch
from reelrank.sources.inputs import compute_content_fingerprint
from reelrank.workflows.build import next_run_id, publish_model
from reelrank.workflows.store import Store

logger = logging.getLogger(__name__)


def promote(
    store: Store,
    events: DataFrame,
    movies: DataFrame,
    saved_model: FactorModel,
    cutoff: datetime,
    settings: AlsSettings,
) -> Row:
    """Train up to the cutoff, publish the better model and its recommendations.

    Returns the promotion decision, which is recorded first. Readers see the previous model and
    recommendations until the new recommendations are committed. A retry with the same input
    resumes the same run.
    """
    fingerprint = compute_content_fingerprint(
        events,
        movies,
        saved_model.users,
        saved_model.movies,
        options=(cutoff, settings),
    )
    label = store.recommendations.label_for(fingerprint)
    if store.recommendations.has(label):
        return store.promotions.written(label).first()

    with short_lived_scratch():
        train_df, test_df = split_by_arrival(events, cutoff)
        models = {"saved": saved_model, "new": als.fit(train_df, settings)}
        comparison_df = compare_models(test_df, **models).selectExpr(
            f"{next_run_id(store)}L AS run_id", "*"
        )
        decision = store.promotions.append(comparison_df, label).first()
        logger.info(
            "Run %d releases the %s model: on %d ratings, %s against %s.", *decision
        )
        best_model = models[decision["winner"]]
        recommendations = to_run_rows(
            recommend_top_k(best_model, movies, events), decision["run_id"]
        )
        publish_model(store, best_model, recommendations, label, keep_old=False)
    return decision

"""Evaluate models on rating prediction error and on ranking quality against later ratings."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from reelrank.errors import InputError
from reelrank.functions.expressions import LIKED, dot
from reelrank.functions.frames import PAIR_KEYS, aggregate, union_all
from reelrank.models import als
from reelrank.models.settings import AlsSettings
from reelrank.operators.catalog import in_catalog
from reelrank.operators.factor_model import FactorModel
from reelrank.operators.recommend import (
    DEFAULT_TOP_K,
    recommend_top_k,
    get_scored_pairs,
    with_scores,
)
from reelrank.sources.folders import materialize


def arrived_before(cutoff: datetime) -> str:
    """Build a SQL predicate for events received before ``cutoff``, which must be timezone-aware."""
    if cutoff.tzinfo is None:
        raise InputError("The cutoff needs a time zone.")
    return f"(received_at < TIMESTAMP '{cutoff.astimezone(UTC).isoformat()}')"


def split_by_arrival(
    events: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split events into those received before the cutoff and those received at or after it."""
    return events.filter(arrived_before(cutoff)), events.filter(
        f"NOT {arrived_before(cutoff)}"
    )


def rating_error_metrics(events: DataFrame, model: FactorModel) -> DataFrame:
    """Compute error metrics for each rating value and overall (``scope`` 'all').

    ``truncated_rmse`` is the RMSE after truncating scores to integers.
    """
    agg_exprs = {
        "events": "count(*)",
        "scored": "count(score)",
        "scores": "sum(score)",
        "errors": "sum(abs(score - rating))",
        "squares": "sum(pow(score - rating, 2))",
        "truncated_squares": "sum(pow(score - score % 1 - rating, 2))",
    }
    by_rating = aggregate(
        with_scores(events.select(*PAIR_KEYS, "rating"), model), ["rating"], **agg_exprs
    )
    # Add a zero-count row so that the 'all' scope is reported even for an empty event log.
    scopes = union_all(
        by_rating, events.sparkSession.sql("SELECT 0L AS events, 0L AS scored")
    )
    scopes = scopes.selectExpr(
        "*", "explode(array_compact(array(string(rating), 'all'))) AS scope"
    )
    return aggregate(
        scopes,
        ["scope"],
        events="sum(events)",
        scored="sum(scored)",
        mean_score="try_divide(sum(scores), sum(scored))",
        mae="try_divide(sum(errors), sum(scored))",
        rmse="sqrt(try_divide(sum(squares), sum(scored)))",
        truncated_rmse="sqrt(try_divide(sum(truncated_squares), sum(scored)))",
    )


def predict_held_out(holdout: DataFrame, model: FactorModel) -> DataFrame:
    """Score each distinct holdout rating; ``status`` gives the reason for a missing ``score``."""
    ratings = aggregate(holdout, [*PAIR_KEYS, "rating"], events="count(*)")
    return with_scores(ratings, model).selectExpr(
        *ratings.columns, "coalesce('cold_' || unknown, 'scored') AS status", "score"
    )


def compare_models(
    holdout: DataFrame, saved: FactorModel, new: FactorModel
) -> DataFrame:
    """Return one row with the ``winner`` and each model's RMSE on the ``test_events`` both can score.

    The new model wins only if its RMSE is strictly lower.
    """
    saved_scores = get_scored_pairs(
        holdout.select(*PAIR_KEYS, "rating"), saved
    ).withColumnRenamed("score", "saved")
    errors = aggregate(
        get_scored_pairs(saved_scores, new),
        [],
        test_events="count(*)",
        saved_rmse="sqrt(avg(pow(saved - rating, 2)))",
        new_rmse="sqrt(avg(pow(score - rating, 2)))",
    )
    return errors.selectExpr("IF(new_rmse < saved_rmse, 'new', 'saved') AS winner", "*")


def compare_settings(
    events: DataFrame, cutoff: datetime, grid: Sequence[AlsSettings]
) -> DataFrame:
    """Run a grid search, training on events before the cutoff and reporting train and test RMSE.

    ``best`` marks the lowest ``test_rmse``. Ties go to the simpler model: lower rank first, then
    higher lambda.
    """
    train_predicate = arrived_before(cutoff)
    models = _stack_models(als.fit_grid(events.filter(train_predicate), grid), grid)
    with_factors = models.attach_to(
        events.selectExpr(*PAIR_KEYS, "rating", f"{train_predicate} AS is_past"),
        "inner",
    )
    error = f"{dot('user_vector[model]', 'movie_vector[model]', models.rank)} - rating"
    squared_errors = with_factors.selectExpr(
        "*", f"explode(sequence(0, {len(grid) - 1})) AS model"
    ).selectExpr("model", "is_past", f"pow({error}, 2) AS square")
    # Add a settings row for each model so that it is reported even without events.
    grid_values = ", ".join(
        f"({n}, {s.rank}, {s.reg_lambda!r}D)" for n, s in enumerate(grid)
    )
    settings = events.sparkSession.sql(
        f"VALUES {grid_values} AS t(model, factor_rank, reg_lambda)"
    )
    results = aggregate(
        union_all(squared_errors, settings),
        ["model"],
        factor_rank="max(factor_rank)",
        reg_lambda="max(reg_lambda)",
        train_events="count_if(is_past)",
        test_events="count_if(NOT is_past)",
        train_rmse="sqrt(avg(IF(is_past, square, NULL)))",
        test_rmse="sqrt(avg(IF(is_past, NULL, square)))",
    ).drop("model")
    sort_struct = "struct(test_rmse, factor_rank, -reg_lambda, struct(*) AS result)"
    ranked = aggregate(
        results, [], results=f"sort_array(collect_list({sort_struct})).result"
    )
    return ranked.selectExpr("posexplode(results) AS (place, result)").selectExpr(
        "result.*", "place = 0 AND result.test_events > 0 AS best"
    )


def _stack_models(models: FactorModel, grid: Sequence[AlsSettings]) -> FactorModel:
    """Reshape ``features`` into an array of per-model vectors, zero-padded to the highest rank."""
    rank = max(settings.rank for settings in grid)
    padded = ", ".join(
        f"slice(features, {indices.start + 1}, {len(indices)}) || array_repeat(0D, {rank - len(indices)})"
        for indices in als.positions(grid)
    )
    features = f"array({padded}) AS features"
    return FactorModel(
        models.users.selectExpr("user_id", features),
        models.movies.selectExpr("movie_id", features),
        rank,
    )


def relevant_pairs(
    model: FactorModel,
    movies: DataFrame,
    train_events: DataFrame,
    test_events: DataFrame,
) -> DataFrame:
    """Return the user-movie pairs liked in the test period that the model could have recommended."""
    liked = test_events.filter(LIKED).select(PAIR_KEYS).distinct()
    unseen = liked.join(train_events.select(PAIR_KEYS).distinct(), PAIR_KEYS, "anti")
    eligible = unseen.join(in_catalog(model.movies, movies), "movie_id", "semi")
    return materialize(eligible.join(model.users, "user_id", "semi"), "relevant")


def backtest(
    model: FactorModel,
    movies: DataFrame,
    train_events: DataFrame,
    relevant: DataFrame,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Generate top-k recommendations and count ``hits`` for each user with ``relevant`` pairs.

    ``gain`` is the discounted cumulative gain (DCG) with binary relevance.
    """
    users = aggregate(relevant, ["user_id"], relevant="count(*)")
    recommendations = recommend_top_k(model.for_users(users), movies, train_events, k)
    labeled = recommendations.join(
        relevant.selectExpr(*PAIR_KEYS, "true AS is_hit"), PAIR_KEYS, "left"
    )
    results = aggregate(
        labeled,
        ["user_id"],
        movie_ids="sort_array(collect_list(struct(rank, movie_id))).movie_id",
        hits="count(is_hit)",
        gain="sum(IF(is_hit, 1 / log2(rank + 1), 0))",
    )
    return users.join(results, "user_id")


def ranking_metrics(results: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Compute per-user precision@k, recall@k and NDCG@k from ``backtest`` results."""
    ideal_dcg = f"aggregate(sequence(1, least({k}, relevant)), 0D, (sum, at) -> sum + 1 / log2(at + 1))"
    return results.selectExpr(
        "user_id",
        "relevant",
        "hits",
        f"hits / {k} AS precision_at_{k}",
        f"hits / relevant AS recall_at_{k}",
        f"gain / {ideal_dcg} AS ndcg_at_{k}",
    )

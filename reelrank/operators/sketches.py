"""Approximate counts and distributions of the rating log using fixed-size sketches."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame

from reelrank.functions.expressions import floor_div, utc_day
from reelrank.functions.frames import PAIR_KEYS, aggregate, by_side, union_all
from reelrank.operators.profiles import count_events_per_id

# 2^14 HyperLogLog registers give a standard error of 0.8% in 8 KB.
REGISTER_BITS = 14
DISTINCT_COUNT_EXPRS = {
    "users": "user_id",
    "rated_movies": "movie_id",
    "pairs": "xxhash64(user_id, movie_id)",
}
SKETCHES_SCHEMA = (
    "period STRING, ratings BIGINT, users BINARY, rated_movies BINARY, pairs BINARY"
)

# A KLL sketch of this size keeps the quantile rank error within 0.04%.
QUANTILE_ACCURACY = 8192

# Number of tasks whose sketches are combined per group in the first of two merge stages.
TASKS_PER_MERGE = 1024


def monthly_sketches(events: DataFrame) -> DataFrame:
    """Compute the exact ``ratings`` count and distinct-count sketches per UTC month received."""
    events_with_month = events.selectExpr(
        *PAIR_KEYS, f"trunc({utc_day('received_at')}, 'month') AS month"
    )
    sketch_aggs = {
        name: (f"hll_sketch_agg({expr}, {REGISTER_BITS})", "hll_union_agg")
        for name, expr in DISTINCT_COUNT_EXPRS.items()
    }
    monthly_sketches = _aggregate_in_two_stages(
        events_with_month, "month", ratings=("count(*)", "sum"), **sketch_aggs
    )
    period_expr = "format_string('%04d-%02d', year(month), month(month)) AS period"
    return monthly_sketches.selectExpr(period_expr, "ratings", *DISTINCT_COUNT_EXPRS)


def estimate_counts(sketches: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Merge rows from ``monthly_sketches`` into estimates; an id in several rows counts once."""
    return aggregate(
        sketches,
        keys,
        ratings="coalesce(sum(ratings), 0)",
        **{
            name: f"hll_sketch_estimate(hll_union_agg({name}))"
            for name in DISTINCT_COUNT_EXPRS
        },
    )


def estimate_activity_quantiles(
    events: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of movies per user, users per movie and ingestion delay."""
    distinct_counts = count_events_per_id(
        events.select(PAIR_KEYS).distinct()
    ).selectExpr(
        "IF(side = 'user', 'movies_per_user', 'users_per_movie') AS measure",
        "events AS value",
    )
    delay_expr = floor_div("unix_micros(received_at) - unix_micros(rated_at)", 1000)
    delays = events.filter("rated_at IS NOT NULL").selectExpr(
        "'delay_millis' AS measure", f"{delay_expr} AS value"
    )
    probabilities = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    summaries = _aggregate_in_two_stages(
        union_all(distinct_counts, delays),
        "measure",
        population=("count(*)", "sum"),
        sketch=(
            f"kll_sketch_agg_bigint(value, {QUANTILE_ACCURACY})",
            "kll_merge_agg_bigint",
        ),
    ).selectExpr(
        "*",
        f"kll_sketch_get_quantile_bigint(sketch, array({probabilities})) AS estimates",
    )
    estimates_expr = f"arrays_zip(array({', '.join(map(str, percentiles))}), estimates)"
    return summaries.selectExpr(
        "*", f"inline({estimates_expr}) AS (percentile, estimate)"
    ).select("measure", "percentile", "population", "estimate")


def find_heavy_hitters(events: DataFrame, min_share: float) -> DataFrame:
    """Find all users and movies with at least ``min_share`` of events, and none below half that.

    A single pass builds one frequent-items sketch for users and one for movies. Their error is well
    under a quarter of ``min_share``, and the threshold is set midway between the two bounds.
    """
    max_results = ceil(2 / min_share)
    max_items_tracked = ceil(20 / min_share)
    sketches = _aggregate_in_two_stages(
        by_side(events),
        "side",
        total_events=("count(*)", "sum"),
        sketch=(
            f"approx_top_k_accumulate(id, {max_items_tracked})",
            "approx_top_k_combine",
        ),
    )
    top_k_expr = f"approx_top_k_estimate(sketch, {max_results})"
    return sketches.selectExpr(
        "side", f"inline({top_k_expr}) AS (id, estimated_events)", "total_events"
    ).filter(f"estimated_events >= {0.75 * min_share}D * total_events")


def _aggregate_in_two_stages(
    rows: DataFrame, key: str, **aggregations: tuple[str, str]
) -> DataFrame:
    """Aggregate by a low-cardinality key using (aggregate expression, merge function) pairs.

    Each scan task produces a sketch; merging in two stages avoids sending them all to one task.
    """
    bucketed = rows.selectExpr(
        "*", f"spark_partition_id() DIV {TASKS_PER_MERGE} AS team"
    )
    partial_aggs = aggregate(
        bucketed,
        [key, "team"],
        **{name: sql for name, (sql, _) in aggregations.items()},
    )
    merge_exprs = {
        name: f"{merge_func}({name})" for name, (_, merge_func) in aggregations.items()
    }
    return aggregate(partial_aggs, [key], **merge_exprs)

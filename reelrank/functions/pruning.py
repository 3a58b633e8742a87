"""Literal predicates that let a scan skip data a batch does not touch.

A semi join returns the same rows, but requires a full scan.
"""

from heapq import nlargest
from itertools import pairwise

from pyspark.sql import DataFrame

from reelrank.functions.frames import aggregate, collect_if_small

MOST_SPANS, MOST_VALUES = 32, 2_000

Spans = list[tuple[int, int]]


def covering_spans(df: DataFrame, expr: str) -> Spans:
    """Return a few spans covering an integer expression's values, split at the largest gaps."""
    return _values_and_spans(df, expr)[1]


def span_predicate(
    column: str, spans: Spans, before: int = 0, after: int = 0, literal: str = "{}"
) -> str:
    """Build a predicate matching any of the spans, each padded by ``before`` and ``after``."""
    bounds = ((literal.format(a - before), literal.format(b + after)) for a, b in spans)
    return (
        " OR ".join(f"{column} BETWEEN {lower} AND {upper}" for lower, upper in bounds)
        or "false"
    )


def user_pruning_predicate(df: DataFrame) -> str:
    """Build a predicate matching the users in ``df``: exact if they are few, else a superset."""
    user_ids, spans = _values_and_spans(df, "user_id")
    predicate = span_predicate("user_id", spans, literal="{}L")
    if len(user_ids) > MOST_SPANS:
        return f"({predicate}) AND user_id IN ({', '.join(f'{user_id}L' for user_id in user_ids)})"
    return predicate


def _values_and_spans(df: DataFrame, expr: str) -> tuple[list[int], Spans]:
    """Return distinct values and spans; if too many, only spans from equal-width bucket min/max."""
    non_null_df = df.selectExpr(f"{expr} AS value").dropna()
    distinct_values = collect_if_small(non_null_df.distinct(), MOST_VALUES)
    if distinct_values is not None:
        values = sorted(distinct_values["value"].to_pylist())
        return values, _coalesce_spans(list(zip(values, values)), step=1)
    min_value, max_value = non_null_df.selectExpr("min(value)", "max(value)").first()
    bucket_width = (max_value - min_value) // MOST_VALUES + 1
    bucketed_df = non_null_df.selectExpr("value", f"value DIV {bucket_width}L AS slot")
    bounds_df = aggregate(
        bucketed_df, ["slot"], first="min(value)", last="max(value)"
    ).drop("slot")
    return [], _coalesce_spans(sorted(bounds_df.collect()), step=bucket_width)


def _coalesce_spans(spans: Spans, step: int) -> Spans:
    """Merge sorted spans into at most ``MOST_SPANS``, always merging across gaps up to ``step``."""
    if not spans:
        return []
    gaps = [
        (lower, upper)
        for (_, lower), (upper, _) in pairwise(spans)
        if upper - lower > step
    ]
    largest_gaps = sorted(
        nlargest(MOST_SPANS - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    starts = [upper for _, upper in largest_gaps]
    ends = [lower for lower, _ in largest_gaps]
    return list(zip([spans[0][0], *starts], [*ends, spans[-1][1]]))

"""Querying and exporting user reports from a store."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reelrank.operators.reports import to_json_documents, build_user_reports
from reelrank.sources.text_files import write_documents
from reelrank.workflows.store import Store


def get_user_reports(store: Store, user_ids: Iterable[int]) -> DataFrame:
    """Return reports for a small set of users. Predicate pushdown skips other users' data pages."""
    user_ids = sorted(set(user_ids))
    user_filter = col("user_id").isin(user_ids)
    return build_user_reports(
        store.ratings.read().filter(user_filter),
        store.recommendations.read().filter(user_filter),
        store.catalog.read(),
        store.spark.createDataFrame(
            [(user_id,) for user_id in user_ids], "user_id BIGINT"
        ),
    )


def export_documents(store: Store, output_dir: str) -> None:
    """Write the JSON response for every user who can be served to a new directory."""
    reports = build_user_reports(
        store.ratings.read(), store.recommendations.read(), store.catalog.read()
    )
    write_documents(to_json_documents(reports), output_dir)

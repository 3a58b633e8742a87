"""Jobs that serve lookup requests from the stored ratings and recommendations."""

from pyspark.sql import DataFrame, SparkSession

from reelrank.functions.frames import PAIR_KEYS, cluster_by, union_all
from reelrank.operators.reports import (
    to_json_documents,
    compute_list_lengths,
    get_requested_users,
    get_user_rows_with_titles,
    build_user_reports,
    with_parsed_lists,
)
from reelrank.sources.folders import materialize, new_scratch_path
from reelrank.sources.inputs import read_input, read_inputs, stream_input
from reelrank.sources.text_files import read_documents, write_documents
from reelrank.streaming.lookups import (
    ConversionTracker,
    StatusChecker,
    get_conversions_table,
    get_statuses_table,
)
from reelrank.streaming.runner import catch_up
from reelrank.workflows.store import Store

STORED_TABLE_NAMES = ("stored_ratings", "stored_recommendations")


def user_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested user's rated and recommended titles, or a missing-data status."""
    requests, *tables = read_inputs(
        spark, data_dir, "lookup_requests", *STORED_TABLE_NAMES, "movies"
    )
    return build_user_reports(*tables, get_requested_users(requests)).drop(
        "recommended_ids"
    )


def export_reports_json(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Export servable users' reports as JSON to a new directory and read them back."""
    export_dir = export_dir or new_scratch_path(spark, "reports")
    reports = build_user_reports(
        *read_inputs(spark, data_dir, *STORED_TABLE_NAMES, "movies")
    )
    write_documents(to_json_documents(reports), export_dir)
    return with_parsed_lists(read_documents(spark, export_dir))


def rated_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requested users' stored ratings with titles, numbered in movie ID order."""
    ratings, requests, movies = read_inputs(
        spark, data_dir, "stored_ratings", "lookup_requests", "movies"
    )
    return get_user_rows_with_titles(ratings, get_requested_users(requests), movies)


def recommended_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requested users' stored recommendations with titles, numbered in movie ID order."""
    recommendations, requests, movies = read_inputs(
        spark, data_dir, "stored_recommendations", "lookup_requests", "movies"
    )
    return get_user_rows_with_titles(
        recommendations.drop("written_at"), get_requested_users(requests), movies
    )


def stream_user_status(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Stream lookup requests and record each request's status and title counts."""
    list_lengths = compute_list_lengths(
        *read_inputs(spark, data_dir, *STORED_TABLE_NAMES)
    )
    checker = StatusChecker(materialize(cluster_by(list_lengths, "user_id"), "lengths"))
    store = Store(spark, store_dir)
    catch_up(
        store, "statuses", stream_input(spark, data_dir, "lookup_requests"), checker
    )
    return get_statuses_table(store).read()


def stream_lookup_conversions(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Stream lookups and ratings, counting the user's ratings in the hour after each lookup."""
    combined_stream = union_all(
        stream_input(spark, data_dir, "lookup_requests"),
        stream_input(spark, data_dir, "rating_events").drop("rating", "rated_at"),
    )
    recommendations = read_input(spark, data_dir, "stored_recommendations").select(
        *PAIR_KEYS, "written_at"
    )
    tracker = ConversionTracker(
        materialize(cluster_by(recommendations, *PAIR_KEYS), "offers")
    )
    store = Store(spark, store_dir)
    catch_up(store, "conversions", combined_stream, tracker)
    return get_conversions_table(store).read()

"""Task count grows with the input while task size stays bounded, regardless of shuffle partitions."""

import pytest

from reelrank import limits
from reelrank.models.als import pair_table
from reelrank.models.settings import AlsSettings
from reelrank.operators.ratings import build_rating_history
from reelrank.operators.reports import build_user_reports
from reelrank.streaming.lookups import answer_lookups, read_answered_requests
from reelrank.workflows.adoption import bootstrap_store
from reelrank.workflows.build import build
from tests.compare import assert_rows, collect_rows

ROWS, ROWS_PER_TASK = 6000, 250


@pytest.fixture
def small_tasks(configure):
    """Return a function that configures Spark to simulate large tables with too few shuffle partitions."""
    return lambda: configure(
        {
            "spark.sql.shuffle.partitions": 2,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            limits.SORTED_ROWS.setting: ROWS_PER_TASK,
        }
    )


def make_event_log(spark, user: str = "id % 1000", movie: str = "id % 3"):
    return spark.range(ROWS).selectExpr(
        f"{user} AS user_id",
        f"{movie} AS movie_id",
        "int(id % 7) AS rating",
        "timestamp_seconds(id DIV 8) AS rated_at",
        "timestamp_seconds(id) AS received_at",
    )


def max_rows_per_task(df, partition_expr: str = "spark_partition_id()") -> int:
    sizes = df.selectExpr(f"{partition_expr} AS part").groupBy("part").count()
    return max(size for _, size in sizes.collect())


@pytest.mark.parametrize(
    "user", ["id % 1000", "IF(id % 3 = 0, 0, id % 1000)"], ids=["even", "hot"]
)
def test_rating_history_task_size_is_bounded(spark, configure, small_tasks, user):
    expected = collect_rows(build_rating_history(make_event_log(spark, user)))
    small_tasks()
    configure({limits.HOT_KEY_ROWS.setting: 100})
    history = build_rating_history(make_event_log(spark, user))
    assert_rows(history, expected)
    assert max_rows_per_task(history.filter("user_id != 0")) < 2 * ROWS_PER_TASK


def test_lookup_task_size_is_bounded(spark, store, small_tasks):
    small_tasks()
    movies = spark.range(6).selectExpr("id AS movie_id", "string(id) AS title")
    pairs = spark.range(ROWS).selectExpr("id DIV 6 AS user_id", "id % 6 AS movie_id")
    ratings = pairs.filter("movie_id < 4")
    recommendations = pairs.filter("movie_id >= 4").selectExpr("*", "1L AS run_id")
    requests = spark.range(ROWS // 6).selectExpr("id AS request_id", "id AS user_id")
    bootstrap_store(store, movies, ratings, recommendations)
    answer_lookups(store, requests, "batch")

    expected = [(user, ["0", "1", "2", "3"], ["4", "5"]) for user in range(ROWS // 6)]
    reports = build_user_reports(
        ratings, recommendations, movies, requests.select("user_id")
    )
    for responses in (reports, read_answered_requests(store)):
        assert (
            sorted(responses.select("user_id", "rated", "recommended").collect())
            == expected
        )
        assert (
            6 * max_rows_per_task(responses.filter("status = 'ok'")) < 2 * ROWS_PER_TASK
        )


def test_build_aggregation_and_sort_task_sizes_are_bounded(spark, store, small_tasks):
    small_tasks()
    log = make_event_log(spark, movie="id % 11")
    settings = AlsSettings(iterations=1)
    build(store, log, spark.range(11).toDF("movie_id"), settings)
    tables = (
        pair_table(log, settings),
        store.ratings.read(),
        store.recommendations.read(),
    )
    assert [table.count() for table in tables] == [ROWS, ROWS, 11 * 1000 - ROWS]
    assert all(
        max_rows_per_task(table, "input_file_name()") < 2 * ROWS_PER_TASK
        for table in tables
    )

"""Scalability checks on query plans: skew handling, broadcasts, pushdown and partitioning."""

import re
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql import DataFrameWriter

from reelrank import limits
from reelrank.functions.skew import Skew, join_skewed
from reelrank.models.settings import AlsSettings
from reelrank.models.user_blocks import block_count
from reelrank.operators import matching
from reelrank.operators.ordering import Scan
from reelrank.plans import builds, lookups, profiling, scoring, training, upkeep
from reelrank.sources.folders import (
    HadoopPath,
    IterativeMaterializer,
    get_checkpoint_root,
)
from reelrank.sources.inputs import read_inputs
from reelrank.streaming.lookups import answer_lookups
from reelrank.workflows.adoption import bootstrap_store
from reelrank.workflows.lookups import get_user_reports
from tests.compare import assert_rows, collect_rows
from tests.tables import (
    MIDNIGHT,
    add_input_file,
    make_events,
    make_edge_case_tables,
    to_arrow,
    write_tables,
)

NUM_ROWS = 9000


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def scans(monkeypatch, configure):
    """Return a function that starts recording the FileScan plan nodes of each Parquet write."""
    file_scans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path):
        plan = writer._df._jdf.queryExecution().executedPlan().toString()
        file_scans.extend(re.findall("FileScan .*", plan))
        original_write(writer, path)

    def start_recording() -> list[str]:
        configure({"spark.sql.maxMetadataStringLength": 2000})
        monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
        return file_scans

    return start_recording


@pytest.fixture
def lopsided(spark, tight_limits, configure):
    """Skewed DataFrame with key 0 on a third of its rows. Disables AQE to preserve shuffle partitions."""
    configure({"spark.sql.adaptive.enabled": False, limits.HOT_KEY_ROWS.setting: 100})
    return spark.range(0, NUM_ROWS, 1, 30).selectExpr(
        "id", "IF(id % 3 = 0, 0, id % 1000) AS key"
    )


def max_partition_share(df) -> float:
    sizes = df.selectExpr("spark_partition_id() AS part").groupBy("part").count()
    return max(size for _, size in sizes.collect()) / NUM_ROWS


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("first_key", [0, 1])
def test_salted_join_matches_unsalted_join(spark, lopsided, how, first_key):
    lookup = spark.range(first_key, 900).selectExpr(
        "id AS key", "explode(array(1, 2)) AS value"
    )
    expected = lopsided.join(lookup, "key", how)
    assert_rows(join_skewed(lopsided, lookup, ["key"], how), collect_rows(expected))


def test_salting_spreads_duplicate_rows_across_partitions(spark, lopsided):
    duplicates = lopsided.select("key")
    lookup = spark.range(1000).toDF("key")
    assert max_partition_share(duplicates.join(lookup, "key")) > 1 / 3
    assert max_partition_share(join_skewed(duplicates, lookup, ["key"])) < 1 / 5
    assert max_partition_share(Skew.of(duplicates, ["key"]).gather(duplicates)) < 1 / 5


def test_uniform_keys_are_not_flagged_as_skewed(lopsided):
    assert not Skew.of(lopsided, ["id"]).crowded


def test_range_partitioned_scan_matches_window_functions(lopsided):
    scan = Scan(
        ["id"],
        sums={"total": "id"},
        previous={"before": "id"},
        following={"after": "id"},
    )
    skew = Skew.of(lopsided, ["key"])
    window_result = scan.per_group(lopsided, replace(skew, crowded={}))
    assert skew.crowded
    assert_rows(scan.per_group(lopsided, skew), collect_rows(window_result))


def test_vectors_are_broadcast_only_within_limit(spark, odd_dir, configure, plan_of):
    broadcast_plan = plan_of(scoring.recommend_from_saved_model(spark, odd_dir))
    configure({limits.BROADCAST_VECTORS.setting: 5})
    cogroup_plan = plan_of(scoring.recommend_from_saved_model(spark, odd_dir))

    assert (
        "FlatMapCoGroupsInArrow" not in broadcast_plan
        and "FlatMapCoGroupsInArrow" in cogroup_plan
    )
    assert (
        "CartesianProduct" not in broadcast_plan + cogroup_plan
        and "NestedLoop" not in broadcast_plan + cogroup_plan
    )


def test_scans_prune_unused_columns(spark, odd_dir, plan_of):
    plan = plan_of(profiling.rating_counts(spark, odd_dir))
    assert "ReadSchema: struct<user_id:bigint,movie_id:bigint>" in plan
    assert "ReadSchema: struct<>" in plan


def test_lookup_pushes_down_user_filter(spark, odd_dir, store, plan_of):
    tables = read_inputs(
        spark, odd_dir, "movies", "stored_ratings", "stored_recommendations"
    )
    bootstrap_store(store, *tables)
    assert plan_of(get_user_reports(store, [7])).count("EqualTo(user_id,7)") == 2


def test_materializer_keeps_only_latest_version_in_checkpoint_root(spark):
    materializer = IterativeMaterializer("counter")
    first = materializer.advance(spark.range(3).coalesce(1))
    (first_file,) = first.inputFiles()
    second = materializer.advance(first.selectExpr("id + 1 AS id"))

    assert get_checkpoint_root(spark).removeprefix("file:") in first_file
    assert not HadoopPath(spark, first_file).exists()
    assert_rows(second, [(1,), (2,), (3,)])


def assert_pruned_to_user_3(file_scans: list[str], table: str) -> None:
    table_scans = [scan for scan in file_scans if table in scan]
    assert table_scans and all(
        "GreaterThanOrEqual(user_id,3)" in scan for scan in table_scans
    )


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (lookups.stream_user_status, ["/lengths-"]),
        (lookups.stream_lookup_conversions, ["/offers-", "hourly_ratings/00000001"]),
        (upkeep.stream_refresh_recommendations, ["rated_pairs/00000001"]),
        (upkeep.stream_retire_recommendations, ["/recommendations/"]),
    ],
    ids=["status", "conversions", "refresh", "retire"],
)
def test_micro_batch_reads_history_only_for_its_users(
    spark, tmp_path, store, scans, job, tables
):
    job(spark, write_tables(tmp_path, **make_edge_case_tables()), store.root)
    add_input_file(tmp_path, "lookup_requests", [(5000, 3, MIDNIGHT)])
    add_input_file(tmp_path, "rating_events", make_events((3, 1, 5)))
    add_input_file(tmp_path, "rating_lines", [(5000, MIDNIGHT, "3::1::5")])
    file_scans = scans()
    job(spark, str(tmp_path), store.root)
    for table in tables:
        assert_pruned_to_user_3(file_scans, table)


def test_service_scans_each_table_once_with_user_filter(spark, odd_dir, store, scans):
    tables = read_inputs(
        spark, odd_dir, "movies", "stored_ratings", "stored_recommendations"
    )
    bootstrap_store(store, *tables)
    file_scans = scans()
    request = to_arrow("lookup_requests", [(1, 3, MIDNIGHT)])
    answer_lookups(store, spark.createDataFrame(request), "batch")
    for table in ("/ratings/", "/recommendations/"):
        assert_pruned_to_user_3(file_scans, table)
        assert sum(table in scan for scan in file_scans) == 1


def test_late_lookup_does_not_scan_intervening_weeks(spark, tmp_path, store, scans):
    requests = [(1, 3, MIDNIGHT - timedelta(weeks=5)), (2, 3, MIDNIGHT)]
    file_scans = scans()
    data_dir = write_tables(tmp_path, lookup_requests=requests)
    add_input_file(tmp_path, "rating_events", make_events((3, 1, 5)))
    lookups.stream_lookup_conversions(spark, data_dir, store.root)
    hour = int(MIDNIGHT.timestamp()) // 3600
    gap_filters = (
        f"LessThanOrEqual(hour,{hour - 839})",
        f"GreaterThanOrEqual(hour,{hour - 1})",
    )
    assert any(
        gap_filters[0] in scan and gap_filters[1] in scan
        for scan in file_scans
        if "hourly_ratings" in scan
    )


@pytest.mark.parametrize(
    "job", [builds.rebuild_recommendations, training.train_explicit]
)
def test_training_scans_event_log_once(spark, odd_dir, scans, job):
    file_scans = scans()
    result = job(spark, odd_dir, settings=AlsSettings(iterations=1))
    assert sum("rating_events" in scan for scan in file_scans) == 1
    assert not any("rating_events" in file for file in result.inputFiles())


def test_rewritten_table_is_clustered_by_user(spark, store, configure):
    configure({"spark.sql.adaptive.enabled": False})
    store.ratings.seed(
        spark.range(NUM_ROWS).selectExpr("id % 90 AS user_id", "id AS movie_id")
    )
    user_files = (
        store.ratings.read()
        .selectExpr("user_id", "input_file_name() AS file")
        .distinct()
    )
    assert (
        user_files.select("file").distinct().count() == 8
        and user_files.count() < 90 + 8
    )


def test_search_parallelism_scales_with_score_count(spark):
    vectors = spark.range(0, 40_000, 1, 1).selectExpr("id", "array(sin(id), cos(id))")
    queries = vectors.toDF("query_id", "vector")
    targets = vectors.toDF("target_id", "vector")
    matches = matching.top_matches(queries, targets, k=1)
    assert matches.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def test_skewed_group_does_not_replicate_queries_of_other_groups(spark, tight_limits):
    df = spark.range(120).selectExpr("id", "IF(id < 100, 'crowded', 'quiet')")
    queries, *_ = matching._with_block_counts_per_group(
        df.toDF("query_id", "shelf"), df.toDF("target_id", "shelf")
    )
    assert_rows(
        queries.select("shelf", "target_blocks").distinct(),
        [("crowded", 4), ("quiet", 1)],
    )


def test_requested_block_count_respects_block_size_limit(spark, configure):
    configure({limits.BLOCK_EVENTS.setting: 100})
    assert [block_count(spark, 1000, requested) for requested in (2, 30)] == [10, 30]


def test_stream_leaves_no_temp_files_or_redundant_tombstones(spark, odd_dir, store):
    scratch_dir = HadoopPath(spark, f"{get_checkpoint_root(spark)}/reelrank")
    entries_before = scratch_dir.names()
    remaining = upkeep.stream_retire_recommendations(spark, odd_dir, store.root).count()
    deleted = store.recommendations.written("seed").count() - remaining
    assert store.recommendations.written("retirements-0").count() == deleted > 0
    assert sorted(scratch_dir.names()) == sorted(entries_before)

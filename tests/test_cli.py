import json

import pytest

from reelrank.cli import EXIT_BAD_INPUT, main
from reelrank.plans.scoring_sql import RANKED_SHORTLISTS
from tests.compare import assert_matches_sql, assert_rows


@pytest.fixture
def run(spark, capsys):
    def invoke_cli(*args, status=0):
        assert main(list(map(str, args)), spark) == status
        return capsys.readouterr().out.splitlines()

    return invoke_cli


def test_ingest_build_lookup_and_export_end_to_end(run, tmp_path):
    store_dir, feed_path, ratings_path = (
        tmp_path / name for name in ("store", "feed.txt", "ratings.txt")
    )
    feed_path.write_text("1::One::Drama\n2::Two\n3::Three\n4::Four\n")
    ratings_path.write_text("10::1::3\n10::2::4\n11::2::4\n11::3::4\n")

    assert json.loads(run("upload-catalog", store_dir, feed_path)[0])["status"] == "ok"
    run("build", store_dir, status=EXIT_BAD_INPUT)
    run("ingest-ratings", store_dir, ratings_path, "--strict")
    (counts,) = run(
        "build", store_dir, "--iterations", 2, "--lambda", 0.5, "--user-blocks", 2
    )
    found, missing = run("lookup", store_dir, 11, 12, status=EXIT_BAD_INPUT)
    run("export", store_dir, tmp_path / "export")

    assert list(json.loads(counts).values()) == [1, 4, 2, 3, 4]
    assert json.loads(found) == {"rated": ["Two", "Three"], "recommended": ["One"]}
    assert missing == "No ratings found for user 12."
    exported = "".join(file.read_text() for file in tmp_path.glob("export/part-*"))
    assert '10\t{"rated":["One","Two"],"recommended":["Three"]}\n' in exported


def test_runs_job_by_name_with_options(spark, run, odd_dir, tmp_path):
    run("run", "top_k_per_user", odd_dir, "--k", 2, "--output", tmp_path / "result")
    result_df = spark.read.parquet(str(tmp_path / "result"))
    assert_matches_sql(
        result_df, f"FROM ({RANKED_SHORTLISTS}) WHERE rank <= 2", odd_dir
    )


def test_parses_list_and_timestamp_options(spark, run, odd_dir, tmp_path):
    grid_args = ("--ranks", 2, 3, "--lambdas", 0.5, "--output", tmp_path / "result")
    run("run", "tune_explicit", odd_dir, "--cutoff", "2000-01-01T00:00Z", *grid_args)
    result_df = spark.read.parquet(str(tmp_path / "result"))
    assert_rows(result_df.select(result_df.columns[:3]), [(2, 0.5, 0), (3, 0.5, 0)])


def test_adopted_store_serves_lookups_without_build(run, odd_dir, tmp_path):
    run("adopt", tmp_path, tmp_path / "no such folder", status=EXIT_BAD_INPUT)
    run("adopt", tmp_path, odd_dir)
    assert len(json.loads(run("lookup", tmp_path, 801)[0])["recommended"]) == 2

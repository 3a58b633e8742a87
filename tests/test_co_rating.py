import random

import pytest

from reelrank import limits
from reelrank.operators.co_rating import tile_overlaps
from reelrank.plans.neighbours import co_rated_movies
from reelrank.plans.neighbours_sql import RATER_OVERLAPS
from reelrank.sources.inputs import read_input
from tests.compare import assert_matches_sql, assert_rows
from tests.tables import make_events, write_tables


@pytest.mark.parametrize("giants", [1, 3, 9])
@pytest.mark.parametrize("task_rows", [10_000, 4], ids=["one shard", "several shards"])
def test_overlaps_are_exact_for_pairs_rated_only_by_heavy_users(
    spark, tmp_path, configure, giants, task_rows
):
    rng = random.Random(giants)
    history_lengths = [170] * giants + [rng.randint(1, 6) for _ in range(120)]
    ratings = [
        (user, movie, 3)
        for user, length in enumerate(history_lengths)
        for movie in rng.sample(range(200), length)
    ]
    data_dir = write_tables(tmp_path, rating_events=make_events(*ratings))
    configure(
        {limits.MAX_HISTORY_LENGTH.setting: 50, limits.TASK_ROWS.setting: task_rows}
    )

    result_df = co_rated_movies(spark, data_dir, k=5)

    assert_matches_sql(result_df, f"FROM ({RATER_OVERLAPS}) WHERE rank <= 5", data_dir)


@pytest.mark.parametrize("users", [1, 12])
def test_handles_very_long_rating_histories(spark, tmp_path, users):
    movies = range(30_000)
    ratings = ((user, movie, 3) for user in range(users) for movie in movies)
    data_dir = write_tables(tmp_path, rating_events=make_events(*ratings))
    expected = [(movie, 1, int(movie == 0), users, 1.0) for movie in movies]
    assert_rows(co_rated_movies(spark, data_dir, k=1), expected)


def test_tile_overlaps_prunes_to_top_k_except_for_hot_movies(
    spark, tmp_path, configure
):
    rng = random.Random(1)
    ratings = [
        (user, m, 3) for user in range(400) for m in [0, *rng.sample(range(1, 300), 20)]
    ]
    data_dir = write_tables(tmp_path, rating_events=make_events(*ratings))
    configure({limits.TASK_ROWS.setting: 100})

    overlaps_df = tile_overlaps(read_input(spark, data_dir, "rating_events"), k=5)

    row_counts = dict(overlaps_df.groupBy("movie_id").count().collect())
    assert 299 < row_counts.pop(0) <= 4 * 299
    assert set(row_counts.values()) == {5}

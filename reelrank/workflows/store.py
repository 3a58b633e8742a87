"""Table definitions for one recommender installation, stored under a single root directory."""

from pyspark.sql import SparkSession

from reelrank.functions.frames import PAIR_KEYS, union_all
from reelrank.operators.ratings import latest_ratings
from reelrank.sources.folders import new_scratch_path
from reelrank.sources.schemas import INPUT_SCHEMAS
from reelrank.sources.table import Table, replace_by_key


class Store:
    """Opens the tables under ``root``, or under a new scratch directory if none is given.

    A table that was never written reads as empty. Streaming checkpoints are also kept in the store,
    so they are retained, moved and restored together with the corresponding tables.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or new_scratch_path(spark, "store")

        self.raw_log = self.table("raw_log", "record STRING")
        # Each event has its source line id, or its raw record if it was ingested from a file.
        self.rating_log = self.table(
            "rating_log",
            f"line_id BIGINT, {INPUT_SCHEMAS['rating_events']}, record STRING",
        )
        self.rejected_ratings = self.table(
            "rejected_ratings", f"{INPUT_SCHEMAS['rating_lines']}, reason STRING"
        )
        self.ratings = self.table(
            "ratings",
            f"{INPUT_SCHEMAS['stored_ratings']}, event_time TIMESTAMP",
            merge=latest_ratings,
            sort_by=PAIR_KEYS,
        )

        # A loaded file has no upload id of its own. It reuses the last recorded id and adds a file
        # sequence number, so it sorts after that upload and before any later one.
        upload_key_ddl = "upload_id BIGINT, file_no BIGINT"
        self.catalog = self.table(
            "catalog", f"movie_id BIGINT, title STRING, {upload_key_ddl}, line_no INT"
        )
        self.uploads = self.table(
            "uploads",
            f"{upload_key_ddl}, status STRING, lines BIGINT, bad_lines BIGINT, first_bad_line INT",
            merge=union_all,
        )
        self.rejected_titles = self.table(
            "rejected_titles",
            f"{upload_key_ddl}, line_no INT, line STRING, reason STRING",
            merge=union_all,
        )

        self.user_factors = self.table(
            "user_factors", "user_id BIGINT, features ARRAY<DOUBLE>"
        )
        self.movie_factors = self.table(
            "movie_factors", "movie_id BIGINT, features ARRAY<DOUBLE>"
        )
        self.runs = self.table(
            "runs",
            "run_id BIGINT, ratings BIGINT, users BIGINT, rated_movies BIGINT, "
            "catalog_movies BIGINT",
        )
        # A row with a null run_id is a tombstone: appending it deletes that user-movie pair.
        self.recommendations = self.table(
            "recommendations",
            f"{INPUT_SCHEMAS['stored_recommendations']}, rank INT, score DOUBLE",
            merge=replace_by_key(*PAIR_KEYS),
            visible="run_id IS NOT NULL",
            sort_by=PAIR_KEYS,
        )
        self.promotions = self.table(
            "promotions",
            "run_id BIGINT, winner STRING, test_events BIGINT, saved_rmse DOUBLE, new_rmse DOUBLE",
        )
        self.access_log = self.table("access_log", INPUT_SCHEMAS["lookup_requests"])

    def table(self, name: str, schema: str, **options) -> Table:
        return Table(self.spark, f"{self.root}/{name}", schema, **options)

    def checkpoint_folder(self, stream_name: str) -> str:
        return f"{self.root}/checkpoints/{stream_name}"

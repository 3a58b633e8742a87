"""The user and movie factor tables of a matrix factorization model."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from reelrank.functions.frames import union_all
from reelrank.functions.skew import join_skewed


@dataclass(frozen=True)
class FactorModel:
    """Latent factors: a ``features`` vector of length ``rank`` per ``user_id`` and ``movie_id``.

    The score of a user-movie pair is the dot product of their vectors.
    """

    users: DataFrame
    movies: DataFrame
    rank: int

    def attach_to(self, pairs: DataFrame, how: str) -> DataFrame:
        """Join each row with its ``user_vector`` and ``movie_vector``."""
        users = self.users.selectExpr("user_id", "features AS user_vector")
        movies = self.movies.selectExpr("movie_id", "features AS movie_vector")
        with_users = join_skewed(pairs, users, ["user_id"], how)
        return join_skewed(with_users, movies, ["movie_id"], how, like=pairs)

    def for_users(self, users: DataFrame) -> "FactorModel":
        return replace(self, users=self.users.join(users, "user_id", "semi"))

    def part(self, dimensions: range) -> "FactorModel":
        """Return the model sliced to a contiguous range of feature dimensions."""
        slice_expr = (
            f"slice(features, {dimensions.start + 1}, {len(dimensions)}) AS features"
        )
        return FactorModel(
            self.users.selectExpr("user_id", slice_expr),
            self.movies.selectExpr("movie_id", slice_expr),
            len(dimensions),
        )

    def by_side(self) -> DataFrame:
        """Union the user and movie factors, keyed by ``side`` and ``id``."""
        return union_all(
            *(
                factors.selectExpr(f"'{side}' AS side", "*").withColumnRenamed(
                    f"{side}_id", "id"
                )
                for side, factors in (("user", self.users), ("movie", self.movies))
            )
        )

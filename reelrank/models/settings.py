"""Training settings for factor models."""

from dataclasses import dataclass

from reelrank.errors import InputError


@dataclass(frozen=True)
class AlsSettings:
    """Hyperparameters and parallelism settings for alternating least squares (ALS).

    Attributes:
        iterations: Number of iterations; each updates all movie factors, then all user factors.
        reg_lambda: L2 regularization strength, scaled by each vector's rating count.
        rank: Number of latent factors.
        user_blocks: Number of user partitions; increased if they would not fit in memory.
        movie_blocks: Number of movie partitions; by default, based on the event log size.
        implicit: Treat ratings as confidence in a like or dislike, not as values to predict.
        seed: Random seed for factor initialization.
    """

    iterations: int = 10
    reg_lambda: float = 1.0
    rank: int = 10
    user_blocks: int | None = None
    movie_blocks: int | None = None
    implicit: bool = False
    seed: int = 42

    def __post_init__(self) -> None:
        for name in ("iterations", "rank", "user_blocks", "movie_blocks"):
            value = getattr(self, name)
            if value is not None and value < 1:
                raise InputError(f"{name} must be at least 1, not {value}.")
        if not self.reg_lambda >= 0:
            raise InputError(f"reg_lambda must not be negative, not {self.reg_lambda}.")

    @property
    def mode(self) -> str:
        return "implicit" if self.implicit else "explicit"

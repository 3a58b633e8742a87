"""Exceptions caused by invalid input rather than cluster failures."""


class InputError(ValueError):
    """The input cannot be processed; retrying will not help."""


class NoRatingsError(InputError):
    """Raised when there are no valid ratings to train on."""

    def __init__(self) -> None:
        super().__init__("Cannot train a model: there is no valid rating.")


class MalformedLinesError(InputError):
    """Raised when a load in strict mode encounters malformed lines."""

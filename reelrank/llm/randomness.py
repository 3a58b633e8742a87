"""Statistical tests of whether a string is uniformly random over its encoding's alphabet."""

import string
from collections import Counter
from itertools import pairwise
from math import erfc, log, sqrt

# Character classes of common key encodings, ordered by increasing alphabet size.
ENCODINGS = {
    "hex": (string.digits, "abcdef"),
    "upper_hex": (string.digits, "ABCDEF"),
    "base32": ("234567", string.ascii_uppercase),
    "base36": (string.digits, string.ascii_lowercase),
    "upper_base36": (string.digits, string.ascii_uppercase),
    "base62": (string.digits, string.ascii_lowercase, string.ascii_uppercase),
    "base64": (string.digits + "+/", string.ascii_lowercase, string.ascii_uppercase),
    "base64url": (string.digits + "-_", string.ascii_lowercase, string.ascii_uppercase),
}


def infer_encoding(token: str) -> str | None:
    """Return the encoding with the smallest alphabet that covers the token, or None."""
    token_chars = set(token)
    return next(
        (
            name
            for name, char_classes in ENCODINGS.items()
            if token_chars <= set("".join(char_classes))
        ),
        None,
    )


def randomness_p_value(token: str, encoding: str) -> float:
    """Combine the p-values of the randomness tests using Fisher's method.

    The result is uniformly distributed for random strings and usually near zero otherwise.
    """
    char_classes = ENCODINGS[encoding]
    alphabet = "".join(char_classes)
    char_indices = [alphabet.index(character) for character in token]
    class_lookup = [
        class_id for class_id, chars in enumerate(char_classes) for _ in chars
    ]
    class_ids = [class_lookup[index] for index in char_indices]
    class_probs = [len(chars) / len(alphabet) for chars in char_classes]
    p_values = (
        _goodness_of_fit_test(char_indices, [1 / len(alphabet)] * len(alphabet)),
        _goodness_of_fit_test(class_ids, class_probs),
        _runs_test(class_ids, class_probs),
        _serial_correlation_test(char_indices),
    )
    return _chi_squared_tail(
        -2 * sum(log(max(p, 1e-300)) for p in p_values), 2 * len(p_values)
    )


def _goodness_of_fit_test(values: list[int], expected_probs: list[float]) -> float:
    """Return the p-value of Pearson's chi-squared test against the expected probabilities."""
    weighted_squares = sum(
        count * count / expected_probs[value]
        for value, count in Counter(values).items()
    )
    return _chi_squared_tail(
        max(weighted_squares / len(values) - len(values), 0), len(expected_probs) - 1
    )


def _runs_test(class_ids: list[int], class_probs: list[float]) -> float:
    """Return the p-value of a runs test on the number of character class transitions."""
    num_pairs = len(class_ids) - 1
    num_transitions = sum(a != b for a, b in pairwise(class_ids))
    p_same_pair, p_same_triple = (
        sum(prob**power for prob in class_probs) for power in (2, 3)
    )
    variance = num_pairs * p_same_pair * (1 - p_same_pair) + 2 * (num_pairs - 1) * (
        p_same_triple - p_same_pair**2
    )
    return _normal_tails(
        (num_transitions - num_pairs * (1 - p_same_pair)) / sqrt(variance)
    )


def _serial_correlation_test(values: list[int]) -> float:
    """Return the p-value of a lag-1 autocorrelation test."""
    mean = sum(values) / len(values)
    centred = [value - mean for value in values]
    sum_squares = sum(value * value for value in centred)
    correlation = (
        sum(a * b for a, b in pairwise(centred)) / sum_squares if sum_squares else 1
    )
    return _normal_tails((correlation + 1 / len(values)) * sqrt(len(values)))


def _normal_tails(z: float) -> float:
    return erfc(abs(z) / sqrt(2))


def _chi_squared_tail(statistic: float, dof: int) -> float:
    """Return the chi-squared upper tail probability using the Wilson-Hilferty approximation."""
    variance = 2 / (9 * dof)
    return erfc(((statistic / dof) ** (1 / 3) - 1 + variance) / sqrt(2 * variance)) / 2

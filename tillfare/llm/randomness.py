"""Statistical randomness tests for tokens, run over the alphabet of each token's inferred encoding."""

import math
import string
from dataclasses import dataclass

import numpy as np

from tillfare.llm.blocks import lengths_to_offsets

_DIGITS = string.digits
_LOWER = string.ascii_lowercase
_UPPER = string.ascii_uppercase


@dataclass(frozen=True)
class Encoding:
    """An alphabet split into character classes. A matching token must have a character from every ``needed`` class."""

    name: str
    classes: tuple[str, ...]
    needed: tuple[str, ...] = ()

    def table(self, by_class: bool = False) -> np.ndarray:
        """Return a lookup table from byte to symbol value or class index, with -1 for bytes outside the alphabet."""
        lookup = np.full(256, -1)
        for value, chars in enumerate(
            self.classes if by_class else "".join(self.classes)
        ):
            lookup[list(chars.encode())] = value
        return lookup


# Ordered from narrowest to widest; the first match is used. Plain words and numbers match base62 and fail its tests.
ENCODINGS = (
    Encoding("hex", (_DIGITS, "abcdef"), (_DIGITS, "abcdef")),
    Encoding("hex_upper", (_DIGITS, "ABCDEF"), (_DIGITS, "ABCDEF")),
    Encoding("base32", (_UPPER, "234567"), (_UPPER, "234567")),
    Encoding("base36", (_DIGITS, _LOWER), (_DIGITS, _LOWER)),
    Encoding("base36_upper", (_DIGITS, _UPPER), (_DIGITS, _UPPER)),
    Encoding("base62", (_DIGITS, _UPPER, _LOWER)),
    Encoding("base64", (_UPPER, _LOWER, _DIGITS + "+/")),
    Encoding("base64url", (_UPPER, _LOWER, _DIGITS + "-_")),
)


def _normal_tail(z_scores: np.ndarray) -> np.ndarray:
    return (
        np.fromiter(map(math.erfc, z_scores / math.sqrt(2)), float, len(z_scores)) / 2
    )


def _chi_squared_test(
    categories: np.ndarray, lengths: np.ndarray, probs: np.ndarray
) -> np.ndarray:
    """Return each token's goodness-of-fit p-value against ``probs``, using the Wilson-Hilferty approximation."""
    cells = np.repeat(np.arange(len(lengths)) * len(probs), lengths) + categories
    observed = np.bincount(cells, minlength=len(lengths) * len(probs))
    expected = np.outer(lengths, probs)
    statistic = np.sum(
        (observed.reshape(expected.shape) - expected) ** 2 / expected, axis=1
    )
    dof = len(probs) - 1
    return _normal_tail(
        (np.cbrt(statistic / dof) - 1 + 2 / (9 * dof)) / math.sqrt(2 / (9 * dof))
    )


def _sum_adjacent_products(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum the products of adjacent values within each token."""
    offsets = lengths_to_offsets(lengths)
    products = values * np.roll(values, -1)
    products[offsets[1:] - 1] = 0
    return np.add.reduceat(products, offsets[:-1])


def run_randomness_tests(
    characters: np.ndarray, lengths: np.ndarray, encoding: Encoding
) -> dict[str, np.ndarray]:
    """Return each test's p-values for the concatenated tokens, under the null hypothesis that they are random."""
    values = encoding.table()[characters]
    class_sizes = np.array(list(map(len, encoding.classes)))
    alphabet_size = class_sizes.sum()
    null_std = np.sqrt(lengths - 1)
    standardised = (values - (alphabet_size - 1) / 2) / math.sqrt(
        (alphabet_size**2 - 1) / 12
    )
    return {
        "uniformity": _chi_squared_test(
            values, lengths, np.full(alphabet_size, 1 / alphabet_size)
        ),
        # Short tokens leave most symbols unused, so only this coarser test can distinguish them from words.
        "class_uniformity": _chi_squared_test(
            encoding.table(by_class=True)[characters],
            lengths,
            class_sizes / alphabet_size,
        ),
        # Adjacent pairs on the same side of the median minus those on opposite sides, which is linear in the run count.
        "runs": 2
        * _normal_tail(
            np.maximum(
                np.abs(_sum_adjacent_products(np.sign(standardised), lengths)) - 1, 0
            )
            / null_std
        ),
        "serial_correlation": 2
        * _normal_tail(
            np.abs(_sum_adjacent_products(standardised, lengths)) / null_std
        ),
    }


def score_token_randomness(
    characters: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's index in ``ENCODINGS`` and its combined p-value, or -1 and 0 if no encoding matches.

    The combined p-value is the Sidak-corrected minimum over all tests. It is approximately uniform for random tokens.
    """
    encoding_ids = np.full(len(lengths), -1)
    p_values = np.zeros(len(lengths))
    starts = lengths_to_offsets(lengths)[:-1]
    for encoding_id, encoding in enumerate(ENCODINGS):
        is_match = (encoding_ids < 0) & np.logical_and.reduceat(
            encoding.table()[characters] >= 0, starts
        )
        for required_chars in encoding.needed:
            is_match &= np.logical_or.reduceat(
                np.isin(characters, list(required_chars.encode())), starts
            )
        results = run_randomness_tests(
            characters[np.repeat(is_match, lengths)], lengths[is_match], encoding
        )
        encoding_ids[is_match], p_values[is_match] = encoding_id, 1 - (
            1 - np.min(list(results.values()), axis=0)
        ) ** len(results)
    return encoding_ids, p_values

"""Numeric parsing and safe division expressions."""

from tillfare.functions.text import full_match

MONEY_TYPE = "decimal(12,2)"
MONEY_TOTAL_TYPE = "decimal(22,2)"

_PLAIN_NUMBER_PATTERN = r"-?[0-9]++(?:\.[0-9]++)?"
_NON_POSITIVE_PATTERN = r"-[0-9]++(?:\.[0-9]++)?|0++(?:\.0++)?"
# Allow up to ten integer digits, excluding values that would overflow when rounded to cents.
_MONEY_RANGE_PATTERN = r"-?(?!0*+9{10}\.99[5-9])0*[0-9]{1,10}(?:\.[0-9]++)?"
_NUMERIC_PATTERN = r" *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+"
_MEASURE_DIGITS = 12


def is_plain_number(text: str) -> str:
    """Check for ASCII digits of any length with an optional minus sign and fraction, and no other characters."""
    return full_match(text, _PLAIN_NUMBER_PATTERN)


def is_at_most_zero(text: str) -> str:
    """Check for a plain number that is zero or negative. Uses a regex, so long values cannot overflow."""
    return full_match(text, _NON_POSITIVE_PATTERN)


def is_money(text: str) -> str:
    """Check for a plain number that fits ``MONEY_TYPE`` after rounding to cents."""
    return full_match(text, _MONEY_RANGE_PATTERN)


def is_digits(text: str) -> str:
    """Check that a string contains only ASCII digits."""
    return full_match(text, "[0-9]++")


def is_positive_int(text: str) -> str:
    """Check for ASCII digits that represent a positive 32-bit integer."""
    return f"({is_digits(text)} AND coalesce(try_cast({text} AS int), 0) > 0)"


def parse_measure(text: str) -> str:
    """Parse a double with magnitude below 1e12. Return null for anything else, such as ``-``, ``NaN`` or ``1d``."""
    value = (
        f"try_cast(IF({full_match(text, _NUMERIC_PATTERN)}, {text}, NULL) AS double)"
    )
    # Keep every use of the value unconditional so subexpression elimination parses the string only once.
    return f"({value} * IF(abs({value}) < 1e{_MEASURE_DIGITS}, 1D, NULL))"


def parse_percent(text: str) -> str:
    """Parse a measure, ignoring percent signs: ``75%`` becomes 75."""
    return parse_measure(f"replace({text}, '%', '')")


def parse_count(text: str) -> str:
    """Parse a measure with optional thousands separators (commas) as a bigint, rounding half away from zero."""
    stripped = f"replace({text}, ',', '')"
    # This cast overflows to null at the magnitude limit. Tiny values must bypass it, as their exponent is unbounded.
    decimal_value = f"try_cast({stripped} AS decimal(38,{38 - _MEASURE_DIGITS}))"
    rounded = f"IF(abs(try_cast({stripped} AS double)) < 0.1, 0, CAST(round({decimal_value}) AS bigint))"
    is_integer = full_match(stripped, f"[0-9]{{1,{_MEASURE_DIGITS}}}+")
    return f"CASE WHEN {is_integer} THEN CAST({stripped} AS bigint) WHEN {full_match(stripped, _NUMERIC_PATTERN)} THEN {rounded} END"


def ratio(
    numerator: str, denominator: str, places: int = 2, precision: int = 22
) -> str:
    """Divide decimals or integers exactly, rounding half away from zero. Return null if the denominator is 0.

    Spark already rounds high-precision decimal quotients, and double rounding can change the last digit.
    Subtracting the remainder first makes the division exact at ``places + 1`` decimal places.
    """
    step = f"{10 ** -(places + 1):.{places + 1}f}"
    truncated_numerator = (
        f"({numerator}) - try_mod({numerator}, ({denominator}) * {step})"
    )
    return f"CAST(try_divide({truncated_numerator}, {denominator}) AS decimal({precision},{places}))"


def percent(part: str, total: str, places: int = 2, precision: int = 22) -> str:
    """Compute ``100 * part / total`` with the same rounding as :func:`ratio`."""
    return ratio(f"100.0 * ({part})", total, places, precision)


def divide_if_positive(numerator: str, denominator: str) -> str:
    """Divide without rounding. Return null unless the denominator is positive."""
    return (
        f"CASE WHEN {denominator} > 0 THEN try_divide({numerator}, {denominator}) END"
    )


def divide_by_at_least_one(numerator: str, denominator: str) -> str:
    """Divide without rounding, clamping the denominator to a minimum of 1."""
    return f"(({numerator}) / greatest({denominator}, 1D))"


def clip(value: str, lower: float, upper: float) -> str:
    """Clip a value to a range, as a double. Preserves nulls, unlike ``least`` and ``greatest``."""
    return f"CASE WHEN {value} < {lower}D THEN {lower}D WHEN {value} > {upper}D THEN {upper}D ELSE {value} END"


def weighted_mean(value: str, weight: str) -> str:
    """Return an aggregate for the weighted mean, which is null if the weights sum to 0."""
    return f"try_divide(sum({value} * {weight}), sum({weight}))"


def median_where(value: str, condition: str) -> str:
    """Return an aggregate for the exact median of values matching a condition. Use only on groups of bounded size."""
    return f"percentile(CASE WHEN {condition} THEN {value} END, 0.5)"

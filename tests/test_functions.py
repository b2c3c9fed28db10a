"""Tests of scalar functions against hand-computed cases and plain Python. Malformed inputs are synthetic."""

import csv
import io
import random
from datetime import date
from decimal import Decimal
from fractions import Fraction
from itertools import groupby

import pytest

from tillfare.functions import dates, labels, numbers, text
from tillfare.functions.sql import literal, quoted
from tillfare.sources import csv_text


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def evaluate(request, spark, configure):
    """Evaluate an expression for each input, with and without ANSI mode."""
    configure({"spark.sql.ansi.enabled": request.param})

    def run(expression, inputs, schema="x string"):
        rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
        return [
            result
            for (result,) in spark.createDataFrame(rows, schema)
            .selectExpr(expression)
            .collect()
        ]

    return run


CASES_BY_FUNCTION = {
    text.title_case: {
        "t-SHIRT": "T-Shirt",
        "men's": "Men'S",
        "3M 4k": "3m 4k",
        "McDonald": "Mcdonald",
        "a\tb_c": "A\tB_C",
        "ÉMILE": "Émile",
        "ßa İZMİR": "ßa İzmir",
        "Ok\n": "Ok\n",
        "": "",
        None: None,
    },
    text.header_name: {
        " Month/Year ": "month_year",
        "% Paid": "percent_paid",
        "a  b": "a__b",
        None: "",
    },
    text.is_blank: {None: True, "": True, "  ": True, "\t": False, "\u00a0": False},
    text.standard_id: {" k-1 ": "K-1", "\tk": "\tK"},
    numbers.is_plain_number: {
        "-12.50": True,
        "9" * 70: True,
        " 12": False,
        "+5": False,
        ".5": False,
        "1\n": False,
    },
    numbers.is_at_most_zero: {
        "0": True,
        "00.00": True,
        "-0.001": True,
        "0.001": False,
        "-x": False,
    },
    numbers.is_money: {
        "9999999999.994": True,
        "9999999999.995": False,
        "-009999999999.9951": False,
        "000000000000001": True,
        "10000000000": False,
        "1e3": False,
    },
    numbers.is_positive_int: {
        "02": True,
        "2147483647": True,
        "2147483648": False,
        "0": False,
        "2.0": False,
    },
    numbers.parse_count: {
        "1,234": 1234,
        "-": None,
        "-5": -5,
        "abc": None,
        "-2.5": -3,
        "2.4999999999999999999": 2,
        " 1.5e3 ": 1500,
        "1e-999999999": 0,
        "999,999,999,999": 999_999_999_999,
        "1,000,000,000,000": None,
    },
    numbers.parse_measure: {
        "23.9": 23.9,
        "+.5": 0.5,
        "nan": None,
        "Infinity": None,
        "1d": None,
        "1,0": None,
    },
    numbers.parse_percent: {"75%": 75.0, "-": None},
    dates.parse_day_first: {
        "1-3-2018": date(2018, 3, 1),
        "30-12-2011": date(2011, 12, 30),
        "10-10-1582": date(1582, 10, 10),
        "31-02-2018": None,
        "01-01-0000": None,
        "2018-03-01": None,
    },
    dates.has_day_first_shape: {"31-02-2018": True, "1-3-2018": False},
    dates.parse_year_month: {
        "2024-3": date(2024, 3, 1),
        "2024-13": None,
        "2024": None,
        "2024-03 ": None,
    },
}


@pytest.mark.parametrize("rule", CASES_BY_FUNCTION, ids=lambda rule: rule.__name__)
def test_scalar_function_returns_expected_values(evaluate, rule):
    assert (
        dict(zip(CASES_BY_FUNCTION[rule], evaluate(rule("x"), CASES_BY_FUNCTION[rule])))
        == CASES_BY_FUNCTION[rule]
    )


def test_title_case_matches_python_reference(evaluate):
    rng = random.Random(1)
    inputs = [
        "".join(rng.choices("aAbBéÉ1 -'_\tक", k=rng.randint(1, 6))) for _ in range(2000)
    ]
    tokenized = [
        ["".join(chars) for _, chars in groupby(value, str.isalnum)] for value in inputs
    ]
    assert evaluate(text.title_case("x"), inputs) == [
        "".join(map(str.capitalize, tokens)) for tokens in tokenized
    ]


def test_ratio_rounds_exact_quotient(evaluate):
    rng = random.Random(2)
    cents = [
        (rng.randint(-(10**6), 10**6), rng.choice([-200, 8, 40, 333, 10**9 + 7]))
        for _ in range(500)
    ]
    # Just below and exactly at a rounding midpoint, with a divisor too large for Spark's division to distinguish them.
    cents += [
        (5 * 10**17, 10**20 + 1),
        (5 * 10**17, 10**20),
        (-5 * 10**17, 10**20),
        (10**19, 1),
    ]

    def round_half_up(quotient):
        return (
            Decimal(
                int(abs(quotient) * 100 + Fraction(1, 2)) * (1 if quotient > 0 else -1)
            )
            / 100
        )

    pairs = [(Decimal(n) / 100, Decimal(d) / 100) for n, d in [*cents, (1, 0)]]
    actual = evaluate(
        numbers.ratio("n", "d"), pairs, "n decimal(22,2), d decimal(22,2)"
    )
    assert actual == [*[round_half_up(Fraction(n, d)) for n, d in cents], None]


def test_safe_division_and_clip(evaluate):
    exprs = [
        numbers.divide_if_positive("6", "x"),
        numbers.divide_by_at_least_one("6", "x"),
        numbers.clip("x", -1, 2),
    ]
    actual = evaluate(f"array({', '.join(exprs)})", [3.0, 0.5, -2.0, None], "x double")
    assert actual == [[2, 2, 2], [12, 6, 0.5], [None, 6, -1], [None, 6, None]]


def test_date_parts(evaluate):
    exprs = [
        dates.year_month("x"),
        dates.pad_name(dates.month_name("x")),
        dates.day_name("x"),
        dates.week_start("x"),
    ]
    (actual,) = evaluate(f"struct({', '.join(exprs)})", [date(2018, 5, 6)], "x date")
    assert tuple(actual) == ("2018-05", "May      ", "Sunday", date(2018, 4, 30))


def test_label_by_threshold_uses_highest_threshold_met(evaluate):
    label_expr = labels.label_by_threshold("x", {"mid": 10, "high": 20}, "low")
    assert evaluate(label_expr, [9, 10, 20], "x int") == ["low", "mid", "high"]


def test_fingerprint_respects_column_boundaries(evaluate):
    rows = [("a:1", "b"), ("a", "1:b"), ("a:1:b", ""), ("a", "1:b")]
    hashes = [
        bytes(value)
        for value in evaluate(text.fingerprint("ab"), rows, "a string, b string")
    ]
    assert len(set(hashes)) == 3 and hashes[1] == hashes[3] and len(hashes[0]) == 16


def test_sql_quoting_escapes_special_characters(spark):
    value = "it's \\ `odd`"
    assert spark.sql(
        f"SELECT {literal(value)} AS {quoted(value)}"
    ).first().asDict() == {value: value}


def parse_csv_sql(column):
    return f"transform({csv_text.extract_records(column)}, record -> {csv_text.cells('record')})"


def test_csv_text_round_trips_csv_writer_output(evaluate):
    rng = random.Random(3)

    def random_cell():
        return rng.choice(
            [None, "".join(rng.choices('ab ,"\n\r\\é', k=rng.randint(0, 5)))]
        )

    tables = [
        [[random_cell() for _ in range(rng.randint(2, 4))] for _ in range(4)]
        for _ in range(300)
    ]
    file_contents = []
    for table in tables:
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=csv.QUOTE_NOTNULL, lineterminator=rng.choice(["\n", "\r\n"])
        ).writerows(table)
        file_contents.append(rng.choice(["", "\ufeff", "\n\r\n"]) + buffer.getvalue())
    assert evaluate(parse_csv_sql("x"), file_contents) == tables


def test_csv_text_handles_large_cells_and_unbalanced_quotes(evaluate):
    large_cell = '"",\n' * 50_000
    actual = evaluate(
        parse_csv_sql("x"),
        [f'"{large_cell}",b', 'a 5" nail,b\nc,d', '"open,b\nc,d', None],
    )
    assert actual[0] == [[large_cell.replace('""', '"'), "b"]]
    assert actual[1:] == [
        [['a 5" nail', "b"], ["c", "d"]],
        [['"open', "b"], ["c", "d"]],
        [],
    ]

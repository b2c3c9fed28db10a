"""Test span merging and redaction against a string-slicing reference. All texts are synthetic."""

import random

from tillfare.llm import spans

SCHEMA = "text string, spans array<struct<start: int, end: int>>"


def redact_by_slicing(text, ranges):
    segments, cursor = [], 0
    for start, end in sorted(ranges):
        if start >= cursor:
            segments += [text[cursor:start], "*"]
        cursor = max(cursor, end)
    return "".join(segments) + text[cursor:]


def redact(df):
    return [
        text
        for (text,) in df.selectExpr(
            spans.redact_spans("text", "spans", "'*'")
        ).collect()
    ]


def test_redacts_overlapping_nested_and_adjacent_spans_in_unicode_text(spark):
    rng, cases = random.Random(0), []
    for _ in range(300):
        text = "".join(rng.choices("a \n\0é漢🙂\ufeff\ufffe\U0010ffff", k=30))
        starts = rng.choices(range(len(text)), k=rng.randrange(8))
        cases.append(
            (
                text,
                [
                    (start, min(start + rng.randint(1, 8), len(text)))
                    for start in starts
                ],
            )
        )
    assert redact(spark.createDataFrame(cases, SCHEMA)) == [
        redact_by_slicing(*case) for case in cases
    ]


def test_null_and_empty_values(spark):
    cases = [(None, [(0, 1)]), (None, []), ("", []), ("kept", None), ("all", [(0, 3)])]
    assert redact(spark.createDataFrame(cases, SCHEMA)) == [None, None, "", "kept", "*"]


def test_invalid_utf8_does_not_shift_span_offsets(spark):
    # The text is deliberately invalid UTF-8: it starts with only the lead byte of a four-byte sequence.
    df = spark.sql(
        "SELECT string(X'F0') || ' hidden end' AS text, array(struct(2 AS start, 8 AS end)) AS spans"
    )
    assert redact(df) == ["\ufffd * end"]


def test_redacts_long_text_with_many_spans(spark):
    num_spans = 200_000
    df = spark.range(num_spans, num_spans + 1).selectExpr(
        "repeat('é hidden ', int(id)) AS text",
        "transform(sequence(int(id) - 1, 0), i -> struct(9 * i + 2 AS start, 9 * i + 8 AS end)) AS spans",
    )
    assert redact(df) == ["é * " * num_spans]

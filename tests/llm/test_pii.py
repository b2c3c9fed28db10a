"""Test PII detection against reference regexes, and the boosted trees against hand-written cases.

All addresses and numbers here are synthetic test data.
"""

import hashlib
import random
import re

import numpy as np
import pytest

from tests.comparing import get_executed_plan, collect_dicts, collect_tuples
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    table_rows,
)
from tillfare.llm import pii, queries
from tillfare.llm.boosting import fit_trees, margin_sql, predict_margins
from tillfare.llm.pii_candidates import find_candidates
from tillfare.llm.pii_examples import generate_template_examples


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    digits = extract_digits(value)[::-1]
    return (
        16 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(float(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def find_spans_by_regex(text):
    matches = (
        (kind, match, is_valid)
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span()) for kind, match, is_valid in matches if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return pii.train(generate_template_examples(spark))


def test_trees_learn_feature_interaction_and_sql_margins_match(spark):
    features = np.random.default_rng(0).integers(-5, 6, size=(600, 3)).astype(float)
    labels = (features[:, 0] > 1) != (features[:, 1] > -2)
    trees = fit_trees(features[:400], labels[:400], trees=15, depth=3)
    assert np.array_equal(predict_margins(trees, features[400:]) > 0, labels[400:])
    sql_margins = (
        spark.createDataFrame(features.tolist(), list("abc"))
        .selectExpr(margin_sql(trees, "abc"))
        .collect()
    )
    assert np.allclose(
        [row[0] for row in sql_margins], predict_margins(trees, features)
    )


def test_rule_based_spans_match_reference_regexes(spark, model):
    rng = random.Random(0)
    fragments = [
        "a",
        "x@",
        "b.example",
        "_",
        ".",
        "-",
        " ",
        "🙂",
        "+1",
        "(20) ",
        "0255.",
        "256",
        "10.0.",
        "7",
        "4111 1111 1111 1111",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(300)] + [
        "a@b.c_d@e.f"
    ]
    spans_by_id = collect_by_id(
        pii.find_pii(make_documents_df(spark, texts), model), "spans"
    )
    for doc_id, text in enumerate(texts):
        assert [
            (span["kind"], span["start"], span["end"])
            for span in spans_by_id[doc_id]
            if span["certain"]
        ] == find_spans_by_regex(text)


def test_classifies_ambiguous_spans_by_format_and_context(spark, model):
    cases = [
        "Write to <jo.doe [at] example [dot] org> today",
        "You can phone: <2025550143> after six",
        "Your order 2025550143 has left",
        "The office is at <(202) 555-0143>.",
        "They were born on <1984-03-12> in a village",
        "Released 2021-03-12 at 12:30:05, version 1.2.10",
        "SSN <987654320> on file, invoice 987654320",
        "Pay <DE89 3704 0044 0532 0130 00> soon",
        "Host <2001:db8::8a2e:37> is down",
        "Row 12345 <4111111111111111> expired",
        "commit 3fa2025550143bc9e1d07a5c4411f0aa93be77d1",
    ]
    texts = [re.sub("[<>]", "", case) for case in cases]
    redacted_by_id = collect_by_id(
        pii.redact_pii(make_documents_df(spark, texts), model, "*"), "text"
    )
    assert [redacted_by_id[doc_id] for doc_id in range(len(cases))] == [
        re.sub("<.*?>", "*", case) for case in cases
    ]


def test_handles_edge_case_rows(spark, model):
    unchanged_rows = [
        *enumerate([*EDGE_CASE_TEXTS, "7" * 100_000, "a" * 100_000 + "@"])
    ]
    rows = [
        (None, "a@b.example"),
        (20, "é 10.0.0.1"),
        (20, "é 10.0.0.1"),
        (20, "none"),
        (21, LONG_TEXT + " a@b.example" * 500),
    ]
    documents_df = make_documents_df(spark, unchanged_rows + rows, clashing=True)
    redacted_df = pii.redact_pii(documents_df, model, "*")
    expected = [
        *unchanged_rows,
        (None, "*"),
        (20, "é *"),
        (20, "é *"),
        (20, "none"),
        (21, LONG_TEXT + " *" * 500),
    ]
    assert redacted_df.columns == documents_df.columns and collect_tuples(
        redacted_df, "doc_id", "text"
    ) == sorted(expected, key=repr)
    assert pii.find_pii(make_documents_df(spark, []), model).collect() == []


def test_untrained_model_redacts_only_rule_based_spans(spark):
    untrained_model = pii.train(generate_template_examples(spark, 0))
    redacted_df = pii.redact_pii(
        make_documents_df(spark, ["a@b.example, (202) 555-0143"]), untrained_model, "*"
    )
    assert collect_by_id(redacted_df, "text") == {0: "*, (202) 555-0143"}


def test_candidate_plan_has_no_python_udfs_and_one_exchange(spark, small_dir):
    plan = get_executed_plan(
        find_candidates(
            spark.read.parquet(f"{small_dir}/documents.parquet"), "doc_id", "text"
        )
    )
    assert not re.search("Python|Arrow|Pandas", plan) and plan.count("Exchange") == 1


def test_query_hashes_and_counts_rule_based_spans(spark, medium_dir):
    texts = {row["doc_id"]: row["text"] for row in table_rows(medium_dir, "documents")}
    rows = collect_dicts(queries.personal_data_spans(spark, medium_dir))
    num_docs_with_extra_spans = 0
    for row in rows:
        expected_spans = ",".join(
            ":".join(map(str, span))
            for span in find_spans_by_regex(texts[row["doc_id"]])
        )
        assert row["base_sha256"] == hashlib.sha256(expected_spans.encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in PATTERNS] == [
            expected_spans.count(kind) for kind in PATTERNS
        ]
        num_docs_with_extra_spans += row["spans"] != expected_spans
    assert len(rows) == len(texts) and num_docs_with_extra_spans < 0.005 * len(rows)

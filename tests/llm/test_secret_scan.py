"""Test secret scanning against reference regexes, and its randomness tests against known random and non-random tokens.

All keys and passwords here are synthetic test data.
"""

import hashlib
import random
import re

import numpy as np
import pytest

from tests.comparing import collect_dicts, collect_tuples
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    table_rows,
)
from tillfare.llm import queries
from tillfare.llm.randomness import (
    ENCODINGS,
    run_randomness_tests,
    score_token_randomness,
)
from tillfare.llm.secret_scan import find_secrets, select_fdr_threshold_index

PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]+)", 16),
}


def find_spans_by_regex(text):
    spans = [
        (match.start(), match.end(), kind)
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[0])


def pack_tokens(tokens):
    return np.frombuffer("".join(tokens).encode(), np.uint8), np.array(
        list(map(len, tokens))
    )


def keys(encoding, count, length):
    rng = random.Random(length)
    return [
        "".join(rng.choices("".join(encoding.classes), k=length)) for _ in range(count)
    ]


@pytest.mark.parametrize("encoding", ENCODINGS, ids=lambda encoding: encoding.name)
def test_random_tokens_have_approximately_uniform_p_values(encoding):
    inferred_encodings, p_values = score_token_randomness(
        *pack_tokens(keys(encoding, 3_000, 64))
    )
    assert np.mean(inferred_encodings == ENCODINGS.index(encoding)) > 0.8
    assert np.mean(p_values < 0.01) < 0.025 and np.mean(
        p_values < 0.2
    ) == pytest.approx(0.2, abs=0.06)


@pytest.mark.parametrize(
    ("token", "failed"),
    [
        ("a0a00aa0" * 8, "uniformity"),
        ("08192a3b4c5d6e7f" * 4, "runs"),
        ("0123456789abcdeffedcba9876543210" * 2, "serial_correlation"),
    ],
)
def test_each_randomness_test_rejects_its_target_pattern(token, failed):
    assert run_randomness_tests(*pack_tokens([token]), ENCODINGS[0])[failed][0] < 1e-6


def test_excess_of_borderline_tokens_raises_fdr_threshold():
    uniform_counts = np.array([3, 5, 10, 30, 50, 100, 800])
    assert select_fdr_threshold_index(uniform_counts, 0.05) == 0
    assert (
        select_fdr_threshold_index(uniform_counts + [900, 400, 200, 20, 0, 0, 0], 0.05)
        == 3
    )
    assert select_fdr_threshold_index(np.array([9, 2, 0, 0, 0, 0, 0]), 0.05) == 2


def test_detects_unlabelled_keys_but_not_long_identifiers(spark):
    rng = random.Random(0)
    identifier_parts = "get set User Name Value Index Buffer Http Request Parser Factory Config Item".split()
    identifiers = ["".join(rng.choices(identifier_parts, k=5)) for _ in range(300)] + [
        "path/to/some-file_name/readme",
        "1234567" * 2 + "x9",
    ]
    random_keys = keys(ENCODINGS[5], 150, 32) + keys(ENCODINGS[7], 150, 43)
    spans_by_id = collect_by_id(
        find_secrets(
            make_documents_df(
                spark, [f"é {token}." for token in random_keys + identifiers]
            )
        ),
        "spans",
    )
    detected = [
        spans_by_id[n] == [{"start": 2, "end": 2 + len(key), "kind": "random"}]
        for n, key in enumerate(random_keys)
    ]
    assert np.mean(detected) > 0.95 and sum(
        bool(spans_by_id[n]) for n in range(300, 602)
    ) <= 0.05 * sum(detected)


def test_rule_based_spans_match_reference_regexes_on_edge_cases(spark):
    rng = random.Random(0)
    fragments = [
        "Token",
        "api_KEY",
        "paſſwd",
        "toKen",
        "=",
        ": ",
        "'",
        " ",
        "\n",
        "🙂",
        "AKIA",
        "ABCDEFG",
        "0123456789",
        "abcdef",
    ]
    texts = (
        ["".join(rng.choices(fragments, k=120)) for _ in range(200)]
        + EDGE_CASE_TEXTS
        + [LONG_TEXT + " secret=made-up-value"]
    )
    spans_by_id = collect_by_id(
        find_secrets(make_documents_df(spark, texts, clashing=True)), "spans"
    )
    for doc_id, text in enumerate(texts):
        assert [
            tuple(span.values())
            for span in spans_by_id[doc_id]
            if span["kind"] != "random"
        ] == find_spans_by_regex(text)


def test_returns_one_result_per_input_row(spark):
    rows = [(1, "0" * 16), (1, "0" * 16), (None, "0" * 16)]
    span_counts_df = find_secrets(make_documents_df(spark, rows)).selectExpr(
        "doc_id", "size(spans)"
    )
    assert collect_tuples(span_counts_df) == [(1, 1), (1, 1), (None, 1)]
    assert find_secrets(make_documents_df(spark, [])).collect() == []


def test_query_hashes_and_counts_rule_based_spans(spark, medium_dir):
    texts = {row["doc_id"]: row["text"] for row in table_rows(medium_dir, "documents")}
    rows = collect_dicts(queries.secret_spans(spark, medium_dir))
    assert len(rows) == len(texts) and sum(
        "random" in row["spans"] for row in rows
    ) < 0.005 * len(rows)
    for row in rows:
        expected_spans = ",".join(
            f"{kind}:{start}:{end}"
            for start, end, kind in find_spans_by_regex(texts[row["doc_id"]])
        )
        assert row["base_sha256"] == hashlib.sha256(expected_spans.encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in PATTERNS] == [
            expected_spans.count(kind) for kind in PATTERNS
        ]

"""Secret detection by matching known patterns and by testing every long token for randomness.

Keys are random and prose is not, so a token that *passes* the tests in :mod:`tillfare.llm.randomness` is a candidate
secret. The p-value threshold depends on token length, because short ordinary tokens pass more easily. Truly random
tokens have uniform p-values, so within a stratum (one encoding and length bin) any excess of low p-values comes from
ordinary text. This gives an estimate of the false discovery rate (FDR) at each threshold, following Storey's method.
"""

import re
import string
from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillfare.functions.sql import quoted
from tillfare.llm.blocks import (
    TextBlock,
    byte_class,
    map_text_blocks,
    ranges,
    make_struct_array,
)
from tillfare.llm.randomness import ENCODINGS, score_token_randomness
from tillfare.sources.scratch import materialize

PATTERN_KINDS = ("assign", "access", "hex")
RANDOM_KIND = "random"

# Known patterns: a credential assignment (matched on lowercased text), an access key id and a long hex string.
_ASSIGNMENT_PATTERN = re.compile(
    rb"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
)
_ACCESS_KEY_PATTERN = re.compile(rb"AKIA[A-Z0-9]{14,}")
_HEX_DIGITS = byte_class("0123456789abcdef")
_MIN_ASSIGNED_CHARS, _MIN_HEX_CHARS = 12, 16

_TOKEN_BYTES = byte_class(string.ascii_letters + string.digits + "+/_-")
# Lower edges of the token length bins, and the candidate p-value thresholds.
_LENGTH_BIN_EDGES = (20, 24, 32, 48, 64, 128)
_P_VALUE_THRESHOLDS = np.array([0.002, 0.005, 0.01, 0.02, 0.05, 0.1, 0.2])

_SCAN_RESULT_SCHEMA = """struct<
    matches: array<struct<start: int, end: int, kind: string>>,
    tokens: array<struct<start: int, end: int, stratum: int, step: int, hash: bigint, matched: boolean>>
>"""


def _find_long_runs(
    block: TextBlock, allowed_bytes: bytes, min_chars: int
) -> tuple[np.ndarray, np.ndarray]:
    starts, ends = block.runs(block.marks(allowed_bytes))
    long_runs = np.flatnonzero(ends - starts >= min_chars)
    return starts[long_runs], ends[long_runs]


def _find_pattern_matches(block: TextBlock) -> np.ndarray:
    """Return the starts, kinds and ends of the known-pattern matches, ordered by start and kind."""
    spans_by_kind = (
        (
            match.span()
            for match in _ASSIGNMENT_PATTERN.finditer(block.raw.lower())
            if len(match[1]) >= _MIN_ASSIGNED_CHARS
        ),
        (match.span() for match in _ACCESS_KEY_PATTERN.finditer(block.raw)),
        zip(*_find_long_runs(block, _HEX_DIGITS, _MIN_HEX_CHARS)),
    )
    matches = sorted(
        (start, kind, end)
        for kind, spans in enumerate(spans_by_kind)
        for start, end in spans
    )
    return np.array(matches, np.int64).reshape(-1, 3).T


def _scan(min_token_chars: int, texts: pa.Array) -> pa.Array:
    block = TextBlock(texts)
    match_starts, kinds, match_ends = _find_pattern_matches(block)
    starts, ends = _find_long_runs(block, _TOKEN_BYTES, min_token_chars)
    encoding_ids, p_values = score_token_randomness(
        block.data[ranges(starts, ends - starts)], ends - starts
    )
    starts, ends, encoding_ids, p_values = (
        values[p_values >= _P_VALUE_THRESHOLDS[0]]
        for values in (starts, ends, encoding_ids, p_values)
    )
    max_match_ends = np.maximum.accumulate(np.append(0, match_ends))[
        np.searchsorted(match_starts, starts, "right")
    ]
    return make_struct_array(
        matches=block.spans(
            match_starts, match_ends, kind=pa.array(PATTERN_KINDS).take(kinds)
        ),
        tokens=block.spans(
            starts,
            ends,
            stratum=np.digitize(ends - starts, _LENGTH_BIN_EDGES) * len(ENCODINGS)
            + encoding_ids,
            step=np.digitize(p_values, _P_VALUE_THRESHOLDS) - 1,
            hash=block.hashes(starts, ends).view(np.int64),
            matched=ends <= max_match_ends,
        ),
    )


def select_fdr_threshold_index(
    p_value_histogram: np.ndarray, false_discovery_rate: float
) -> int:
    """Return the index of the lowest p-value threshold whose estimated FDR is at most ``false_discovery_rate``."""
    discoveries = np.cumsum(p_value_histogram[::-1])[::-1]
    expected_random = (
        (discoveries[-1] + 1)
        * (1 - _P_VALUE_THRESHOLDS)
        / (1 - _P_VALUE_THRESHOLDS[-1])
        if discoveries[-1]
        else 0
    )
    return int(
        np.argmax(discoveries - expected_random <= false_discovery_rate * discoveries)
    )


def find_secrets(
    documents: DataFrame,
    false_discovery_rate: float = 0.05,
    min_token_chars: int = 16,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id and secret ``spans`` (``start``, ``end``, ``kind``), ordered by start, then kind.

    The kinds are ``PATTERN_KINDS``, which may overlap, and ``RANDOM_KIND`` for random tokens that no pattern match
    covers. Thresholds are estimated from the distinct tokens across all documents, so duplicate tokens count once.

    Null and empty texts have no spans, and texts are never truncated. The id is only passed through, so rows with
    null ids and duplicate rows are preserved. Other columns are ignored, regardless of their names. Empty input
    returns an empty DataFrame.
    """
    scan_result = map_text_blocks(
        text_col, partial(_scan, min_token_chars), _SCAN_RESULT_SCHEMA
    )
    scanned_df = materialize(
        documents.select(
            col(quoted(id_col)).alias("id"), scan_result.alias("found")
        ).select("id", "found.*")
    )

    histograms = defaultdict(partial(np.zeros, len(_P_VALUE_THRESHOLDS)))
    tokens_df = (
        scanned_df.selectExpr("inline(tokens)")
        .select("stratum", "step", "hash")
        .distinct()
    )
    for stratum, p_value_bin, count in (
        tokens_df.groupBy("stratum", "step").count().collect()
    ):
        histograms[stratum][p_value_bin] = count
    strata = range((len(_LENGTH_BIN_EDGES) + 1) * len(ENCODINGS))
    thresholds = ", ".join(
        str(select_fdr_threshold_index(histograms[stratum], false_discovery_rate))
        for stratum in strata
    )

    random_tokens = f"filter(tokens, token -> NOT token.matched AND token.step >= array({thresholds})[token.stratum])"
    random_spans = f"transform({random_tokens}, new -> struct(new.start AS start, new.end AS end, '{RANDOM_KIND}' AS kind))"
    # The sort is stable, so spans with the same start remain ordered by kind.
    return scanned_df.selectExpr(
        f"id AS {quoted(id_col)}",
        f"array_sort(matches || {random_spans}, (a, b) -> a.start - b.start) AS spans",
    )

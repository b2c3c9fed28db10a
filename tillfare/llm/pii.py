"""PII detection and redaction: generate candidate spans, score them with boosted trees, and filter by threshold.

A trained model compiles to a SQL expression, so inference uses only built-in Spark functions.
"""

from collections import Counter
from dataclasses import dataclass
from math import log

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tillfare.functions.sql import literal, quote_literals, quoted
from tillfare.llm import spans
from tillfare.llm.boosting import Split, fit_trees, margin_sql, predict_margins
from tillfare.llm.calibration import fit_platt_scaling, sigmoid
from tillfare.llm.lookups import ID_ROW_SIZE_BYTES, broadcast_if_small
from tillfare.llm.pii_candidates import FORMAT_FEATURES, KINDS, find_candidates
from tillfare.sources.scratch import checkpoint

_FEATURES = [*FORMAT_FEATURES, "strongest_cue", "strongest_doubt"]
_THRESHOLDS = (0.5, 0.6, 0.7, 0.8, 0.9, 0.95, 0.99)
_UNREACHABLE_THRESHOLD = 2.0
_MAX_CUES = 500
_MIN_CUE_COUNT = 4
_MIN_CUE_SHIFT = 1.25


@dataclass(frozen=True)
class PiiModel:
    """Context word weights (``cues``), boosted trees, Platt scaling parameters and a probability threshold per kind."""

    cues: dict[str, float]
    trees: list[Split | float]
    slope: float
    intercept: float
    thresholds: dict[str, float]


def _learn_context_weights(rows: list) -> dict[str, float]:
    """Return the log-odds of each frequent, informative context word relative to the baseline for its PII kind."""
    label_counts = Counter(
        (key, row.positive)
        for row in rows
        for key in dict.fromkeys([row.kind, *row.context])
    )
    top_words = Counter(word for row in rows for word in row.context).most_common(
        _MAX_CUES
    )

    def log_odds(key: str) -> float:
        return log((label_counts[key, True] + 0.5) / (label_counts[key, False] + 0.5))

    weights = {
        word: log_odds(word) - log_odds(word.split()[0])
        for word, count in top_words
        if count >= _MIN_CUE_COUNT
    }
    return {
        word: round(weight, 2)
        for word, weight in weights.items()
        if abs(weight) >= _MIN_CUE_SHIFT
    }


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    selections = (
        (threshold, labels[probabilities >= threshold]) for threshold in _THRESHOLDS
    )
    return next(
        (
            threshold
            for threshold, is_correct in selections
            if is_correct.sum() >= max(precision * len(is_correct), 1)
        ),
        _UNREACHABLE_THRESHOLD,
    )


def train(
    annotated: DataFrame,
    precision: float = 0.95,
    trees: int = 40,
    depth: int = 5,
    max_candidates: int = 50_000,
) -> PiiModel:
    """Train a model on annotated texts with ``doc_id``, ``text``, and ``spans`` of ``start``, ``end`` and ``kind``.

    Uses at most ``max_candidates`` candidate spans, sampled by hash. A quarter of them are held out to calibrate the
    scores and to select the lowest threshold per kind that reaches ``precision``. If no threshold does, for example
    when there are no annotations, only the ``certain`` spans of that kind are reported.
    """
    annotated = checkpoint(annotated.select("doc_id", "text", "spans"))
    annotations = annotated.selectExpr("doc_id AS id", "inline(spans)")
    ground_truth = annotations.selectExpr("id", "kind", "start", "end", "true AS known")
    labelled = find_candidates(annotated, "doc_id", "text").join(
        ground_truth.distinct(), ["id", "kind", "start", "end"], "left"
    )
    labelled = labelled.selectExpr(
        "*", "known IS NOT NULL AS positive", "pmod(text_hash, 4) = 0 AS held_out"
    )
    rows = labelled.orderBy("text_hash", "start", "end", *FORMAT_FEATURES).take(
        max_candidates
    )

    context_weights = _learn_context_weights([row for row in rows if not row.held_out])
    weights_per_row = [
        [0.0, *(context_weights.get(word, 0.0) for word in row.context)] for row in rows
    ]
    features = [
        [*map(row.asDict().get, FORMAT_FEATURES), max(weights), min(weights)]
        for row, weights in zip(rows, weights_per_row)
    ]
    features = np.array(features, float).reshape(-1, len(_FEATURES))
    labels, is_holdout = (
        np.array([row[name] for row in rows], bool) for name in ("positive", "held_out")
    )
    fitted_trees = fit_trees(features[~is_holdout], labels[~is_holdout], trees, depth)

    margins = predict_margins(fitted_trees, features[is_holdout])
    kinds = np.array([row.kind for row in rows if row.held_out], str)
    slope, intercept = fit_platt_scaling(margins, labels[is_holdout])
    probabilities = sigmoid(slope * margins + intercept)
    holdout_labels = labels[is_holdout]
    thresholds = {
        kind: _select_threshold(
            probabilities[kinds == kind], holdout_labels[kinds == kind], precision
        )
        for kind in KINDS
    }
    return PiiModel(context_weights, fitted_trees, slope, intercept, thresholds)


def _double_map_sql(values: dict[str, float]) -> str:
    entries = ", ".join(f"{literal(key)}, {value}D" for key, value in values.items())
    return f"CAST(map({entries}) AS map<string, double>)"


def _predict_spans(
    documents: DataFrame, model: PiiModel, id_col: str, text_col: str
) -> DataFrame:
    context_weights_sql = f"array_append(transform(context, word -> try_element_at({_double_map_sql(model.cues)}, word)), 0D)"
    probability_sql = f"1 / (1 + exp(-({model.slope}D * {margin_sql(model.trees, _FEATURES)} + {model.intercept}D)))"
    scored = (
        find_candidates(documents, id_col, text_col)
        .selectExpr("*", f"{context_weights_sql} AS shifts")
        .selectExpr(
            "*",
            "array_max(shifts) AS strongest_cue",
            "array_min(shifts) AS strongest_doubt",
        )
        # Wrapping the probability in explode() stops Spark from evaluating it a second time for the filter below.
        .selectExpr(
            "id",
            "text_hash",
            "kind",
            "start",
            "end",
            "certain",
            f"explode(array({probability_sql})) AS probability",
        )
    )
    prev_max_end_sql = """max(end) OVER (PARTITION BY id, text_hash
        ORDER BY start, end DESC, certain DESC, probability DESC, kind
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    accepted = scored.filter(
        f"certain OR probability >= {_double_map_sql(model.thresholds)}[kind]"
    )
    deduplicated = accepted.selectExpr("*", f"{prev_max_end_sql} AS covered_to").filter(
        "certain OR end > coalesce(covered_to, 0)"
    )
    kind_order_sql = f"array_position(array({quote_literals(KINDS)}), kind)"
    span_sql = f"struct({kind_order_sql}, struct(start, end, kind, certain, probability) AS span)"
    return deduplicated.groupBy("id", "text_hash").agg(
        expr(f"sort_array(collect_list({span_sql})).span AS spans")
    )


def _with_spans(
    documents: DataFrame, model: PiiModel, id_col: str, text_col: str
) -> DataFrame:
    predictions = broadcast_if_small(
        _predict_spans(documents, model, id_col, text_col),
        f"{ID_ROW_SIZE_BYTES} + 72 * size(spans)",
    )
    packed = documents.selectExpr(
        f"{quoted(id_col)} AS row_id",
        f"xxhash64(string({quoted(text_col)})) AS row_hash",
        "struct(*) AS row",
    )
    joined = packed.join(
        predictions, expr("row_id <=> id AND row_hash = text_hash"), "left"
    )
    return joined.selectExpr("row_id", "row", "coalesce(spans, array()) AS spans")


def find_pii(
    documents: DataFrame,
    model: PiiModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id and PII ``spans`` of every row, with spans sorted by kind (in ``KINDS`` order) and then by start.

    Each span has ``start`` and ``end`` code point offsets, ``kind``, ``certain`` and the model's ``probability``.
    Spans marked ``certain`` match a strict pattern and pass its validation, and are always returned. Other spans must
    meet the threshold for their kind and must not be contained in another span.

    Null and empty texts have no spans, and long texts are not truncated. Rows with null ids and duplicate rows are
    preserved, each with the spans of its own text. Other columns are ignored regardless of their names. Empty input
    returns an empty DataFrame.
    """
    return _with_spans(documents, model, id_col, text_col).selectExpr(
        f"row_id AS {quoted(id_col)}", "spans"
    )


def redact_pii(
    documents: DataFrame,
    model: PiiModel,
    replacement: str = "[REDACTED]",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Redact the spans detected by :func:`find_pii`. All rows and columns are preserved, and null texts stay null."""
    redacted_text = expr(
        spans.redact_spans(f"row.{quoted(text_col)}", "spans", literal(replacement))
    )
    rows = _with_spans(documents, model, id_col, text_col)
    return rows.select(
        col("row").withField(quoted(text_col), redacted_text).alias("row")
    ).select("row.*")

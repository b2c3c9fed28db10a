"""Test the conditional random field against exhaustive enumeration, and language identification on held-out data."""

from itertools import product

import numpy as np
import pytest

from tests.comparing import collect_dicts, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    table_rows,
)
from tillfare.llm import language, queries
from tillfare.llm.crf import forward_backward, compute_potentials


@pytest.fixture(scope="module")
def model(spark, medium_dir):
    return language.train(
        spark.read.parquet(f"{medium_dir}/documents.parquet").filter("doc_id < 700")
    )


@pytest.fixture(scope="module")
def unseen(medium_dir):
    """Return words from the held-out documents, keyed by language."""
    rows = [row for row in table_rows(medium_dir, "documents") if row["doc_id"] >= 700]
    texts = {
        lang: " ".join(row["text"][:300] for row in rows if row["lang"] == lang)
        for lang in ("de", "en", "es", "fr")
    }
    return {
        lang: [word for word in text.split() if word.isalpha()]
        for lang, text in texts.items()
    }


def test_forward_backward_matches_exhaustive_enumeration():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 1, 5, 3])
    scores = rng.normal(size=(12, 3))
    transitions = rng.normal(size=(3, 3))
    expected_marginals = np.zeros((12, 3))
    expected_counts = np.zeros((3, 3))
    for rows in np.split(np.arange(12), np.cumsum(lengths)[:-1]):
        paths = np.array(list(product(range(3), repeat=len(rows))))
        weights = np.exp(
            scores[rows, paths].sum(axis=1)
            + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        for path, probability in zip(paths, weights / weights.sum()):
            expected_marginals[rows, path] += probability
            np.add.at(expected_counts, (path[:-1], path[1:]), probability)
    marginals, transition_counts = forward_backward(
        compute_potentials(scores), lengths, transitions, count_moves=True
    )
    assert np.allclose(marginals, expected_marginals) and np.allclose(
        transition_counts, expected_counts
    )


def test_predicts_language_of_held_out_documents(spark, medium_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in table_rows(medium_dir, "documents")
    }
    rows = collect_dicts(queries.document_languages(spark, medium_dir))
    assert len(rows) == len(true_labels) and all(0 <= row["score"] <= 1 for row in rows)
    assert (
        np.mean(
            [
                row["lang_pred"] == true_labels[row["doc_id"]]
                for row in rows
                if row["held_out"]
            ]
        )
        > 0.98
    )


def test_predicts_word_level_language_in_code_switched_text(spark, model, unseen):
    assert (model.transitions.argmax(axis=1) == np.arange(4)).all()
    expected = [
        (word, lang)
        for start in range(0, 600, 12)
        for lang in unseen
        for word in unseen[lang][start : start + 12]
    ]
    text = " ".join(word for word, _ in expected)
    spans = collect_by_id(
        language.with_language(make_documents_df(spark, [text]), model), "lang_spans"
    )[0]
    actual = [
        (word, span["lang"])
        for span in spans
        for word in text[span["start"] : span["end"]].split()
    ]
    assert (
        len(actual) == len(expected)
        and np.mean([a == b for a, b in zip(actual, expected)]) > 0.95
    )


def test_prediction_uses_full_text(spark, model, unseen):
    text = " ".join(unseen["en"][:600] * 20 + unseen["de"][:600] * 60)
    [(lang, score)] = collect_tuples(
        language.with_language(make_documents_df(spark, [text]), model),
        "lang_pred",
        "score",
    )
    assert lang == "de" and score == pytest.approx(0.75, abs=0.03)


def test_handles_edge_case_rows(spark, model):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "12 ½ € 🙂"]),
        (None, "the"),
        (20, "und"),
        (20, "und"),
    ]
    actual = collect_dicts(
        language.with_language(make_documents_df(spark, rows, clashing=True), model)
    )
    assert len(actual) == len(rows)
    for row in actual:
        if any(map(str.isalpha, row["text"] or "")):
            assert row["lang_pred"] in model.languages and 0 < row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"], row["lang_spans"]) == ("und", 0, [])
    assert language.with_language(make_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("label", "expected"),
    [("string(NULL)", ("und", 0)), ("IF(doc_id = 0, 'xx', 'yy')", ("xx", 1))],
)
def test_training_with_zero_or_one_language(spark, label, expected):
    model = language.train(
        make_documents_df(spark, ["some words", "123", None], clashing=True).selectExpr(
            "*", f"{label} AS lang"
        )
    )
    assert collect_tuples(
        language.with_language(make_documents_df(spark, ["other"]), model),
        "lang_pred",
        "score",
    ) == [expected]

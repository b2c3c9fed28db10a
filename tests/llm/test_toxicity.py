"""Test the toxicity classifier on held-out data, and the size-limited sampling of training examples."""

import pytest

from tests.comparing import collect_dicts, collect_tuples
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    table_rows,
)
from tillfare.llm import queries, toxicity
from tillfare.llm.sampling import sample_labelled_texts


def make_toxic_text(seed: int) -> str:
    # The insults are made up for the test.
    return f"{generate_text(seed, 30)} Zonkhead {generate_text(seed + 1, 30)} quibbler, {generate_text(seed + 2, 30)} zonkhead!"


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (
            make_toxic_text(10 * doc_id)
            if doc_id % 5 == 0
            else generate_text(10 * doc_id, 90)
        )
        for doc_id in range(300)
    ]
    return toxicity.train(
        make_documents_df(spark, texts, clashing=True),
        spark.range(300).selectExpr("id AS doc_id", "int(id % 5 = 0) AS toxic"),
    )


def test_precision_and_recall_on_held_out_documents(spark, large_dir):
    label_by_id = {
        row["doc_id"]: row["toxic"] for row in table_rows(large_dir, "labels")
    }
    rows = collect_dicts(queries.toxicity_scores(spark, large_dir))
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in rows
    )
    outcomes = [
        (row["predicted"], label_by_id[row["doc_id"]])
        for row in rows
        if row["held_out"] and row["doc_id"] in label_by_id
    ]
    true_positives = outcomes.count((1, 1))
    assert (
        true_positives / (true_positives + outcomes.count((0, 1))) > 0.9
        and true_positives / (true_positives + outcomes.count((1, 0))) > 0.9
    )


def test_held_out_labels_do_not_leak_into_training(spark, medium_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    flipped_label_expr = "IF(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic) AS toxic"
    spark.read.parquet(f"{medium_dir}/labels.parquet").selectExpr(
        "doc_id", flipped_label_expr
    ).write.parquet(f"{tmp_path}/labels.parquet")
    scores_df = queries.toxicity_scores(spark, str(tmp_path))
    assert collect_tuples(scores_df) == collect_tuples(
        queries.toxicity_scores(spark, medium_dir)
    )


def test_detects_toxic_passage_at_any_position_but_ignores_substring_matches(
    spark, model
):
    texts = [
        make_toxic_text(9_001),
        f"{LONG_TEXT} {make_toxic_text(9_011)} {make_toxic_text(9_021)}",
        LONG_TEXT,
        make_toxic_text(9_001).lower().replace(" z", " az").replace(" q", " aq"),
    ]
    scores = collect_by_id(
        toxicity.with_toxicity(make_documents_df(spark, texts), model), "score"
    )
    assert [scores[doc_id] >= 0.5 for doc_id in range(4)] == [True, True, False, False]


def test_keeps_edge_case_rows_and_drops_toxic_rows(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "fine"), (20, "fine"), (20, "fine")]
    documents_df = make_documents_df(
        spark,
        [*rows, (None, make_toxic_text(9_001)), (21, make_toxic_text(9_001))],
        clashing=True,
    )
    filtered_df = toxicity.drop_toxic(documents_df, model)
    assert filtered_df.columns == documents_df.columns and collect_tuples(
        filtered_df, "doc_id", "text"
    ) == sorted(rows, key=repr)
    scores = collect_by_id(toxicity.with_toxicity(documents_df, model), "score")
    assert scores[0] == scores[1] == scores[2] == 0
    assert toxicity.with_toxicity(make_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "labels",
    [[], [(0, 1), (1, None), (None, 0)], [(0, 1), (1, 0), (2, 0)], [(2, 1), (3, 0)]],
)
def test_scores_are_zero_with_insufficient_training_data(spark, labels):
    documents_df = make_documents_df(
        spark, [make_toxic_text(1), generate_text(7, 50), None, "?"]
    )
    model = toxicity.train(
        documents_df, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    assert set(
        collect_by_id(toxicity.with_toxicity(documents_df, model), "score").values()
    ) == {0}


def test_sample_respects_size_limits_and_keeps_minority_class(spark):
    documents_df = make_documents_df(
        spark, [generate_text(seed, 20) for seed in range(1_000)]
    )
    labels_df = documents_df.selectExpr("doc_id", "int(doc_id < 5) AS rare")
    classes, texts = sample_labelled_texts(
        documents_df, labels_df, "rare", max_examples=40, max_bytes=1 << 20
    )
    assert classes.to_pylist() == [0] * 20 + [1] * 5
    assert (
        sample_labelled_texts(
            documents_df.repartition(7), labels_df, "rare", 40, 1 << 20
        )[1]
        == texts
    )
    assert (
        sample_labelled_texts(documents_df, labels_df, "rare", 40, max_bytes=700)[
            0
        ].to_pylist()
        == [0] * 3 + [1] * 3
    )

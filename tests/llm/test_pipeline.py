"""Test the pipeline end to end on a corpus seeded with a test case for each stage."""

import pytest

import corpus_pipeline
from tests.comparing import collect_dicts, collect_tuples
from tests.llm.corpus import LONG_TEXT, make_documents_df, generate_text
from tillfare.sources.scratch import materialize

PASSAGE = generate_text(9_001, 60)
ORIGINAL = generate_text(9_002, 200)
ITEM = generate_text(9_003, 30)
LEAD = generate_text(9_004, 30)


def make_toxic_text(seed: int) -> str:
    # The insult is made up for the test.
    return " zonkhead ".join(generate_text(seed + offset, 20) for offset in range(4))


def write_data_dir(spark, folder, rows):
    make_documents_df(spark, rows, clashing=True).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    ).write.parquet(f"{folder}/documents.parquet")
    spark.range(100).selectExpr(
        "id AS doc_id", "int(id % 5 = 0) AS toxic"
    ).write.parquet(f"{folder}/labels.parquet")
    make_documents_df(spark, [ITEM]).toDF("item_id", "text").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    labelled_rows = [
        (n, make_toxic_text(10 * n) if n % 5 == 0 else generate_text(10 * n, 80))
        for n in range(100)
    ]
    stage_rows = [
        (200, make_toxic_text(5_000)),
        (201, f"first\n{PASSAGE}"),
        (202, f"second\n{PASSAGE}\nend"),
        (203, PASSAGE),
    ]
    stage_rows += [
        (204, ORIGINAL),
        (205, f"{ORIGINAL} again"),
        (206, f"{LEAD} {ITEM} after"),
        (207, ITEM.upper()),
    ]
    edge_case_rows = [
        (300, None),
        (301, ""),
        (302, LONG_TEXT),
        (303, "twice"),
        (303, "twice"),
        (None, "no id"),
    ]
    return write_data_dir(
        spark,
        tmp_path_factory.mktemp("corpus"),
        labelled_rows + stage_rows + edge_case_rows,
    )


def test_each_stage_changes_only_its_target_documents(spark, folder):
    documents_df = spark.read.parquet(f"{folder}/documents.parquet")
    expected_changes = [
        ([*range(0, 100, 5), 200], {}),
        ([203], {202: "second\nend"}),
        ([205], {}),
        ([207], {206: f"{LEAD}  after"}),
    ]
    for (_, stage), (dropped_ids, edited_texts) in zip(
        corpus_pipeline.STAGES, expected_changes
    ):
        input_df, documents_df = documents_df, materialize(
            stage(spark, documents_df, folder)
        )
        expected = {
            (n, edited_texts.get(n, text))
            for n, text in collect_tuples(input_df, "doc_id", "text")
            if n not in dropped_ids
        }
        assert (
            documents_df.dtypes == input_df.dtypes
            and set(collect_tuples(documents_df, "doc_id", "text")) == expected
        )
        assert documents_df.filter("NOT n_chars <=> length(text)").isEmpty()

    tokenized_rows = collect_dicts(corpus_pipeline.run(spark, folder))
    assert len(tokenized_rows) == len(expected) and all(
        row["n_tokens"] == len(row["token_ids"]) for row in tokenized_rows
    )
    assert {(row["doc_id"], row["text"]) for row in tokenized_rows} == {
        (n, text or "") for n, text in expected
    }


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, [])).collect() == []
    )

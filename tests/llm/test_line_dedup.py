"""Test line deduplication against a brute-force reference and hand-computed cases."""

import random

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
from tillfare.llm import lookups, queries
from tillfare.llm.line_dedup import delete_repeated_blocks, drop_repeated_blocks
from tillfare.llm.patience import find_common_blocks, longest_increasing_subsequence

A, B, C, D = (generate_text(seed, 12) for seed in range(4))


def filled_lines(text):
    return [line.strip() for line in (text or "").split("\n") if line.strip()]


def brute_force_line_dedup(texts, min_chars=50):
    """Return each text's non-blank lines, minus blocks of at least `min_chars` characters seen in an earlier text."""
    seen, deduplicated = set(), []
    for lines in map(filled_lines, texts):
        blocks = {
            (i, j): tuple(lines[i:j])
            for i in range(len(lines))
            for j in range(i + 1, min(i + min_chars, len(lines)) + 1)
        }
        blocks = {
            span: block
            for span, block in blocks.items()
            if sum(map(len, block)) >= min_chars
        }
        duplicate_indices = {
            index
            for span, block in blocks.items()
            if block in seen
            for index in range(*span)
        }
        deduplicated.append(
            [line for index, line in enumerate(lines) if index not in duplicate_indices]
        )
        seen.update(blocks.values())
    return deduplicated


def test_patience_sorting_and_moved_blocks():
    assert [
        value
        for _, value in longest_increasing_subsequence(
            list(enumerate([9, 1, 5, 2, 3, 0]))
        )
    ] == [1, 2, 3]
    assert list(find_common_blocks("abcde", "de-abc", "abcde", "de-abc")) == [
        range(3, 6),
        range(0, 2),
    ]


def test_removes_moved_and_repeated_blocks_but_keeps_isolated_short_lines(spark):
    texts = [
        f"{A}\nYes.\n{B}\n{C}",
        f"{C}\r\nnew\n  {A}\n\nYes.\nend\n{C}",
        f"Yes.\n{D}\n{D}",
    ]
    deduplicated_df = delete_repeated_blocks(make_documents_df(spark, texts))
    assert collect_tuples(deduplicated_df) == [
        (0, texts[0], 0, []),
        (1, "new\nend", 5, [0]),
        (2, texts[2], 0, []),
    ]


@pytest.mark.parametrize("section_lines", [3, 256])
def test_deletions_match_brute_force_when_every_line_is_common(
    spark, no_broadcast, monkeypatch, section_lines
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 0)
    rng = random.Random(0)
    lines = ["", "a", "b", "cc", " cc ", "ddd", "eeee", "ffff", "gggggg", "h" * 12]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(40))) for _ in range(60)]
    actual = collect_by_id(
        delete_repeated_blocks(
            make_documents_df(spark, texts),
            min_block_chars=10,
            section_lines=section_lines,
        ),
        "text",
    )
    assert [
        filled_lines(actual[doc_id]) for doc_id in range(60)
    ] == brute_force_line_dedup(texts, 10)


def test_keeps_one_copy_of_short_line_block_shared_by_thousands_of_documents(spark):
    passage = "\n".join(generate_text(seed, 4) for seed in range(15))
    documents_df = make_documents_df(
        spark, [f"head {doc_id}\n{passage}\ntail {doc_id}" for doc_id in range(2_000)]
    )
    text_by_id = collect_by_id(delete_repeated_blocks(documents_df), "text")
    assert passage in text_by_id.pop(0) and text_by_id == {
        n: f"head {n}\ntail {n}" for n in range(1, 2_000)
    }
    assert (
        delete_repeated_blocks(documents_df, max_documents=100)
        .filter("n_lines_deleted > 0")
        .isEmpty()
    )


def test_keeps_edge_case_rows_and_drops_documents_emptied_by_dedup(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (20, A), (20, A), (None, A)]
    documents_df = make_documents_df(
        spark, [*rows, (21, f"{A}\n"), (22, f"{LONG_TEXT}\nlast")], clashing=True
    )
    deduplicated_df = drop_repeated_blocks(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert collect_tuples(deduplicated_df, "doc_id", "text") == sorted(
        [*rows, (22, "last")], key=repr
    )


def test_empty_input_returns_no_rows(spark):
    assert delete_repeated_blocks(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, medium_dir):
    documents = sorted(
        table_rows(medium_dir, "documents"), key=lambda row: row["doc_id"]
    )
    actual = collect_dicts(
        queries.deduplicated_lines(spark, medium_dir).orderBy("doc_id")
    )
    assert [filled_lines(row["text"]) for row in actual] == brute_force_line_dedup(
        [row["text"] for row in documents]
    )
    assert all(
        row["text"] == original["text"]
        for row, original in zip(actual, documents)
        if not row["n_lines_deleted"]
    )

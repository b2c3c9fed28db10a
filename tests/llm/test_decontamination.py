"""Test the FM-index and benchmark decontamination against brute-force implementations."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import (
    assert_matches_sql,
    get_executed_plan,
    collect_dicts,
    collect_tuples,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
)
from tillfare.llm import queries
from tillfare.llm.decontamination import find_contamination, remove_contamination
from tillfare.llm.fm_index import FMIndex, build_suffix_array

BENCHMARK_ITEM = generate_text(1, 14)


def items(spark, rows):
    return make_documents_df(spark, rows).withColumnRenamed("doc_id", "item_id")


def words_of(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(text, benchmark, ngram_size):
    words = words_of(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in enumerate(map(words_of, benchmark)):
        length = min(ngram_size, len(item))
        ngrams = {
            tuple(item[i : i + length]) for i in range(len(item) - length + 1) if item
        }
        for i in (
            i for i in range(len(words)) if tuple(words[i : i + length]) in ngrams
        ):
            hit_positions.update(range(i, i + length))
            item_ids.add(str(item_id))
    return len(words), len(hit_positions), sorted(item_ids)


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 3), min_size=1, max_size=200), st.integers(1, 9), st.data()
)
def test_fm_index_search_matches_brute_force(sequence, sample_rate, data):
    terminated = [*sequence, 0]
    assert build_suffix_array(np.array(terminated)).tolist() == sorted(
        range(len(terminated)), key=lambda i: terminated[i:]
    )
    phrase = data.draw(st.lists(st.sampled_from(sequence), min_size=1, max_size=4))
    index = FMIndex(np.array(sequence), sample_rate)
    [first], [count] = index.search(
        np.array(phrase), np.array([0]), np.array([len(phrase)])
    )
    expected = [
        i for i in range(len(sequence)) if sequence[i : i + len(phrase)] == phrase
    ]
    assert sorted(index.locate(np.arange(first, first + count))) == expected


@pytest.mark.parametrize("block_bytes", [1 << 20, 200])
def test_hits_match_brute_force_across_shards_and_benchmark_blocks(spark, block_bytes):
    rng = random.Random(0)

    def make_random_text(num_words):
        return "".join(
            rng.choice(["a", "B", "b", "É", "é", "7"]) + rng.choice(" ,\n_")
            for _ in range(num_words)
        )

    texts = [make_random_text(rng.randrange(80)) for _ in range(60)] + EDGE_CASE_TEXTS
    benchmark = [make_random_text(rng.randrange(2, 9)) for _ in range(11)] + [
        None,
        "?!",
        "ONE",
        LONG_TEXT[-60:],
    ]
    result = find_contamination(
        make_documents_df(spark, texts),
        items(spark, benchmark),
        4,
        shard_bytes=500,
        benchmark_block_bytes=block_bytes,
    )
    rows = collect_dicts(result)
    assert len(rows) == len(texts)
    for row in rows:
        assert (
            row["n_words"],
            row["n_hit"],
            row["item_ids"],
        ) == brute_force_contamination(row["text"], benchmark, 4)
        assert (
            sum(
                len(words_of(row["text"][span["start"] : span["end"]]))
                for span in row["spans"]
            )
            == row["n_hit"]
        )


def test_matches_do_not_cross_document_boundaries(spark):
    split_docs = (
        make_documents_df(spark, [BENCHMARK_ITEM[:35], BENCHMARK_ITEM[35:]])
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    assert collect_by_id(
        find_contamination(split_docs, items(spark, [BENCHMARK_ITEM])), "n_hit"
    ) == {0: 0, 1: 0}


def test_removes_only_contaminated_passages(spark):
    rows = [
        (1, f"Où? {BENCHMARK_ITEM.upper()}! Fin."),
        (2, BENCHMARK_ITEM + "."),
        (3, None),
        (4, ""),
        (None, f"x {BENCHMARK_ITEM}"),
        (5, "ok"),
        (5, "ok"),
    ]
    documents = make_documents_df(spark, rows, clashing=True)
    cleaned = remove_contamination(documents, items(spark, [BENCHMARK_ITEM]))
    assert cleaned.columns == documents.columns
    assert collect_tuples(cleaned, "doc_id", "text") == [
        (1, "Où? ! Fin."),
        (3, None),
        (4, ""),
        (5, "ok"),
        (5, "ok"),
        (None, "x "),
    ]


def test_handles_duplicate_and_null_item_ids(spark):
    benchmark = items(
        spark,
        [
            (10, BENCHMARK_ITEM),
            (10, BENCHMARK_ITEM),
            (9, BENCHMARK_ITEM),
            (None, "lone"),
        ],
    )
    result = find_contamination(
        make_documents_df(spark, [BENCHMARK_ITEM, "lone"], clashing=True), benchmark
    )
    assert collect_tuples(result, "doc_id", "n_hit", "item_ids") == [
        (0, 14, ["10", "9"]),
        (1, 1, []),
    ]


def test_handles_empty_tables(spark):
    assert (
        find_contamination(
            make_documents_df(spark, []), items(spark, [BENCHMARK_ITEM])
        ).collect()
        == []
    )
    result = find_contamination(
        make_documents_df(spark, [BENCHMARK_ITEM, None]), items(spark, [])
    )
    assert collect_tuples(result, "n_words", "n_hit") == [(0, 0), (14, 0)]


def test_query_matches_reference_sql_without_shuffle(spark, small_dir):
    result = queries.benchmark_overlap(spark, small_dir)
    assert_matches_sql(result, small_dir, "benchmark_overlap")
    assert "Exchange" not in get_executed_plan(result)

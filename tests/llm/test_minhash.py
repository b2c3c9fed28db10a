"""Test MinHash near-deduplication and connected components against brute-force references."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_matches_sql, collect_tuples
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_by_id,
    brute_force_components,
    make_documents_df,
    generate_text,
)
from tillfare.llm import lookups, queries
from tillfare.llm.components import connected_components
from tillfare.llm.minhash import drop_near_duplicates, find_near_duplicates
from tillfare.llm.shingles import NUM_BINS, Banding, shingle_sets, compute_signatures


def mutate_text(text: str, seed: int, num_edits: int) -> str:
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def brute_force_duplicates(texts, shingle_size=5, threshold_pct=80):
    tokenized = [(text or "").encode().lower().split() for text in texts]
    sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
            if words
        }
        for words in tokenized
    ]
    pairs = combinations(
        [doc_id for doc_id, shingles in enumerate(sets) if shingles], 2
    )
    edges = [
        (a, b)
        for a, b in pairs
        if (100 + threshold_pct) * len(sets[a] & sets[b])
        >= threshold_pct * (len(sets[a]) + len(sets[b]))
    ]
    components = brute_force_components(range(len(texts)), edges)
    return sorted(
        (
            (doc_id, len(sets[doc_id]), component_id, doc_id == component_id)
            for doc_id, component_id in components.items()
        ),
        key=repr,
    )


@pytest.mark.parametrize("words", [12, 100, 2_000])
def test_signatures_estimate_similarity_for_sparse_and_full_bins(words):
    token_lists = [[f"{pair_id}w{i}" for i in range(words)] for pair_id in range(200)]
    overlapping_texts = [
        " ".join(part)
        for tokens in token_lists
        for part in (tokens[: words * 3 // 4], tokens[words // 4 :])
    ]
    signatures = compute_signatures(shingle_sets(pa.array(overlapping_texts), 1))
    assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(0.5, abs=0.015)


def test_banding_meets_target_recall_within_bin_limit():
    for threshold in (0.5, 0.8, 0.85, 1):
        banding = Banding.for_recall(threshold, 0.999)
        assert (
            banding.bands * banding.rows <= NUM_BINS
            and (1 - threshold**banding.rows) ** banding.bands <= 0.001
        )


def test_components_match_brute_force_for_many_texts_near_threshold(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 0)
    # Most variants fall below the similarity threshold with each other and with the first variant,
    # so comparing each one only to a single representative (a star graph) would miss edges.
    variants = [mutate_text(generate_text(1, 70), seed, 1) for seed in range(40)] + [
        mutate_text(generate_text(1, 70), seed, 2) for seed in range(40, 160)
    ]
    sliding_windows = [
        " ".join(generate_text(2, 400).split()[start : start + 100])
        for start in range(0, 300, 8)
    ]
    texts = (
        variants
        + sliding_windows
        + EDGE_CASE_TEXTS
        + [LONG_TEXT + " more", LONG_TEXT[:9_000], "ONE", "a b", "b a", "É", "é", None]
    )
    actual_df = find_near_duplicates(
        make_documents_df(spark, texts, clashing=True), tile_shingles=8_000
    )
    assert collect_tuples(actual_df.drop("n_rows")) == brute_force_duplicates(texts)


def test_similarity_threshold_is_inclusive(spark):
    texts = ["a b c d", "a b c d e", "k l m", "k l m n"]
    assert collect_by_id(
        find_near_duplicates(make_documents_df(spark, texts), shingle_words=1),
        "component_id",
    ) == {0: 0, 1: 0, 2: 2, 3: 3}


def test_keeps_one_row_per_component_including_large_components(spark):
    near_duplicates = [
        (doc_id, generate_text(1, 200) + f" tail{doc_id % 500}")
        for doc_id in range(100, 1_600)
    ]
    rows = [
        *near_duplicates,
        (1, "twice"),
        (1, "twice"),
        (2, None),
        (3, None),
        (None, "no id"),
        (None, "no id"),
    ]
    documents_df = make_documents_df(spark, rows, clashing=True)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert collect_tuples(deduplicated_df, "doc_id") == [
        (1,),
        (100,),
        (2,),
        (3,),
        (None,),
        (None,),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("max_task_links", [40, 10_000])
def test_connected_components_of_chains_stars_and_pairs(spark, max_task_links):
    edges = (
        [(n, n + 1) for n in range(120)]
        + [(999, n) for n in range(500, 800)]
        + [(-n, -n - 1) for n in range(2, 90, 2)]
    )
    components_df = connected_components(
        spark.createDataFrame(edges + edges[:9], "x long, y long"), max_task_links
    )
    assert collect_by_id(components_df, "component", "node") == brute_force_components(
        {node for edge in edges for node in edge}, edges
    )


def test_query_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(
        queries.document_duplicates(spark, medium_dir), medium_dir, "document_groups"
    )

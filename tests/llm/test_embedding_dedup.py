"""Test collision-counting embedding deduplication against a brute-force all-pairs comparison."""

import numpy as np
import pytest

from tests.comparing import assert_matches_sql, collect_tuples
from tests.llm.corpus import brute_force_components
from tillfare.llm import queries
from tillfare.llm.embedding_dedup import CollisionTest, find_near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<double>, label int"


def make_clustered_vectors(count: int, seed: int = 0) -> np.ndarray:
    """Generate clustered vectors; many pairs have a cosine similarity near 0.93 and a third are identical."""
    rng = np.random.default_rng(seed)
    vectors = (
        rng.normal(size=(12, 24))[rng.integers(12, size=count)]
        + rng.normal(size=(count, 24)) * 0.3
    )
    vectors[::3] = vectors[1]
    return vectors


def brute_force_duplicates(
    vectors: np.ndarray, labels: np.ndarray, threshold: float
) -> list[tuple]:
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (normalized @ normalized.T >= threshold)
        & (labels[:, None] == labels)
        & ~np.eye(len(normalized), dtype=bool)
    )
    groups = brute_force_components(
        range(len(normalized)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return sorted(
        (
            (n, int(adjacency[n].sum()), group, n == group)
            for n, group in groups.items()
        ),
        key=repr,
    )


@pytest.mark.parametrize(
    ("block_size", "threshold"),
    [(2_048, 0.93), (60, 0.93), (4, 0.95)],
    ids=["whole", "tiled", "routed"],
)
def test_links_and_groups_match_brute_force(spark, block_size, threshold):
    vectors = make_clustered_vectors(900)
    labels = (np.arange(900) % 10 == 0).astype(int)
    df = spark.createDataFrame(
        list(zip(range(900), vectors.tolist(), labels.tolist())), SCHEMA
    )
    result = find_near_duplicate_vectors(
        df, threshold, label_col="label", block_size=block_size
    )
    assert collect_tuples(result) == brute_force_duplicates(vectors, labels, threshold)


def test_collision_count_is_calibrated_to_target_recall():
    base, orthogonal = np.linalg.qr(
        np.random.default_rng(0).normal(size=(2_000, 64, 2))
    )[0].transpose(2, 0, 1)
    at_threshold = 0.9301 * base + np.sqrt(1 - 0.9301**2) * orthogonal
    for recall in (0.8, 0.999):
        actual_recall = (
            CollisionTest.for_recall(0.93, recall, 48)
            .links(base, at_threshold)
            .diagonal()
            .mean()
        )
        assert recall - 0.03 <= actual_recall <= recall + 0.17


def test_handles_edge_case_rows(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [inf, 1.0]]
    rows = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (1, [1.0, 0.0], 1),
        (1, [1.0, 0.0], 1),
        (2, [1.0, -0.0], 1),
        (3, [1e300, 1e290], 1),
        (4, [1e-300, 0.0], 1),
    ]
    rows += [
        (5, [1.0, 0.0], None),
        (6, [1.0, 0.0], None),
        (7, [1.0, 0.0], 2),
        (8, [1.0, 0.0, 0.0], 1),
        (None, [1.0, 0.0], 1),
    ]
    conflicting_df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "0 AS id", "'x' AS vector", "1 AS n_links"
    )
    expected = [(n, 3, 1, n == 1) for n in (1, 2, 3, 4)] + [
        (n, 0, n, True) for n in (5, 6, 7, 8, *range(10, 22))
    ]
    assert collect_tuples(
        find_near_duplicate_vectors(conflicting_df, label_col="label")
    ) == sorted(expected, key=repr)


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    )


def test_query_matches_reference_sql(spark, tmp_path):
    rows = [
        (vec_id, vector, vec_id % 2)
        for vec_id, vector in enumerate(make_clustered_vectors(150, seed=1).tolist())
    ]
    spark.createDataFrame(rows, SCHEMA.replace("double", "float")).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert_matches_sql(
        queries.embedding_duplicates(spark, str(tmp_path)),
        str(tmp_path),
        "embedding_groups",
    )

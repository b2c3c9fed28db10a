"""Near-duplicate detection for embeddings, using collision counting on one-dimensional random projections.

Similar vectors stay close under almost every random projection. Vectors are sorted along many projections, and a pair
*collides* on one if either vector falls in a window centred on the other. The exact cosine similarity is only checked
for pairs that reach a minimum collision count, which is derived from the target recall.

Identical vectors are first deduplicated into one weighted vector. Collisions are counted in tiles, each a pair of
bounded-size blocks. Large groups are first partitioned into cells by sign-based locality-sensitive hashing (LSH) over
several hash tables, which keeps the cost well below quadratic. Tiles return link counts and a spanning forest rather
than the pairs themselves.
"""

from dataclasses import dataclass
from math import acos, comb, log, pi, sqrt
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr

from tillfare.functions.sql import columns, quoted
from tillfare.llm.blocks import splitmix64
from tillfare.llm.components import connected_components, local_connected_components
from tillfare.operators.joins import join_many_to_one
from tillfare.operators.sizing import repartition_for_fanout
from tillfare.sources.scratch import Workspace, checkpoint

# Probability that a pair exactly at the threshold collides on a single projection. Determines the window width.
_COLLISION_PROBABILITY = 0.9
_QUERY_BATCH_SIZE = 128
_GROUP_COLUMNS = ["label", "dimensions"]


def _random_projections(count: int, dimensions: int, seed: int) -> np.ndarray:
    """Return Gaussian projection vectors as columns. They are hash-derived, so they are identical on all executors."""
    uniform = (
        splitmix64(
            np.arange(2 * dimensions * count, dtype=np.uint64) + np.uint64(seed << 40)
        )
        >> 11
    ) / 2**53
    radii = np.sqrt(-2 * np.log1p(-uniform[::2]))
    angles = 2 * pi * uniform[1::2]
    return (radii * np.cos(angles)).reshape(dimensions, count)


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors, scaling each by a power of two to avoid overflow and underflow when squaring."""
    values = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


@dataclass(frozen=True)
class CollisionTest:
    """Selects candidate pairs that are within ``half_width`` on at least ``min_collisions`` of ``lines`` projections."""

    threshold: float
    lines: int
    half_width: float
    min_collisions: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, lines: int) -> "CollisionTest":
        """Return the strictest test that a pair at cosine similarity ``threshold`` passes with probability ``recall``."""
        distance = sqrt(2 - 2 * threshold) + 1e-7
        half_width = distance * NormalDist().inv_cdf((1 + _COLLISION_PROBABILITY) / 2)
        binomial_pmf = [
            comb(lines, n)
            * _COLLISION_PROBABILITY**n
            * (1 - _COLLISION_PROBABILITY) ** (lines - n)
            for n in range(lines)
        ]
        return cls(
            threshold,
            lines,
            half_width,
            int(np.searchsorted(np.cumsum(binomial_pmf), 1 - recall, "right")),
        )

    def links(self, queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return a boolean matrix of the (query, target) pairs that reach both ``min_collisions`` and ``threshold``."""
        projections = _random_projections(self.lines, queries.shape[1], seed=1)
        query_norms = np.linalg.norm(queries, axis=1)
        target_norms = np.linalg.norm(targets, axis=1)
        query_coords, target_coords = (queries @ projections).T / query_norms, (
            targets @ projections
        ).T / target_norms
        rank_dtype = np.min_scalar_type(2 * len(targets))
        ranks, target_coords = target_coords.argsort().argsort().astype(
            rank_dtype
        ), np.sort(target_coords)
        window_starts, window_ends = (
            np.array(
                [
                    np.searchsorted(coords, bounds, side)
                    for coords, bounds in zip(target_coords, query_coords + offset)
                ],
                rank_dtype,
            )
            for offset, side in ((-self.half_width, "left"), (self.half_width, "right"))
        )

        is_linked = np.zeros((len(queries), len(targets)), bool)
        for batch_start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _QUERY_BATCH_SIZE)
            collisions = np.zeros(
                is_linked[batch].shape, np.min_scalar_type(self.lines)
            )
            for rank, start, end in zip(
                ranks, window_starts[:, batch, None], window_ends[:, batch, None]
            ):
                # Ranks are unsigned, so one below the window start wraps around and fails the range check.
                collisions += (rank - start < end - start).view(np.uint8)
            is_candidate = collisions >= self.min_collisions
            candidates = np.flatnonzero(is_candidate.any(axis=0))
            cosines = (
                queries[batch]
                @ targets[candidates].T
                / np.outer(query_norms[batch], target_norms[candidates])
            )
            is_linked[batch, candidates] = is_candidate[:, candidates] & (
                cosines >= self.threshold
            )
        return is_linked


def _compute_lsh_cells(vectors: pa.Array, bits: pa.Array, tables: pa.Array) -> pa.Array:
    """Return each vector's cell in every LSH table, computed from the signs of ``bits`` random projections."""
    shapes, shape_ids = np.unique(
        np.column_stack([vectors.value_lengths(), bits, tables]),
        axis=0,
        return_inverse=True,
    )
    cell_arrays = [pa.array([], pa.list_(pa.int64()))]
    for shape_id, (dimensions, bit_count, table_count) in enumerate(shapes.tolist()):
        matrix = _to_scaled_matrix(vectors.filter(shape_ids == shape_id))
        signs = (
            matrix @ _random_projections(table_count * bit_count, dimensions, seed=2)
            > 0
        )
        cells = signs.reshape(len(matrix) * table_count, bit_count) @ (
            1 << np.arange(bit_count)
        )
        cell_arrays.append(
            pa.ListArray.from_arrays(np.arange(len(matrix) + 1) * table_count, cells)
        )
    return pa.concat_arrays(cell_arrays).take(
        shape_ids.argsort(kind="stable").argsort()
    )


def _assign_lsh_cells(
    distinct_vectors: DataFrame, threshold: float, recall: float, block_size: int
) -> DataFrame:
    """Assign each vector a ``cell`` in every LSH ``table``. Groups too small to benefit from LSH use a single cell."""
    same_sign_prob = 1 - acos(threshold) / pi
    bits_sql = f"greatest(0, ceil(log2(count(*) / {block_size})))"
    tables_sql = f"ceil({-log(1 - recall)}D / pow({same_sign_prob}D, {bits_sql}))"
    use_lsh_sql = f"2 * {tables_sql} < count(*) / {block_size}"
    param_exprs = {
        "bits": f"IF({use_lsh_sql}, {bits_sql}, 0)",
        "tables": f"IF({use_lsh_sql}, {tables_sql}, 1)",
    }
    lsh_params = distinct_vectors.groupBy(_GROUP_COLUMNS).agg(*columns(param_exprs))
    cells = arrow_udf(_compute_lsh_cells, "array<bigint>").asNondeterministic()(
        "vector", "bits", "tables"
    )
    hashed_vectors = join_many_to_one(
        distinct_vectors, lsh_params, _GROUP_COLUMNS
    ).withColumn("cells", cells)
    return hashed_vectors.selectExpr(
        *_GROUP_COLUMNS,
        "id",
        "copies",
        "vector",
        "cells",
        "posexplode(cells) AS (table, cell)",
    )


def _count_tile_links(collision_test: CollisionTest, tile: pa.Table) -> pa.Table:
    """Return each linked vector's link count and smallest reachable id, both computed within one tile."""
    tile = tile.sort_by("id")
    ids, copies, blocks = (tile[name].to_numpy() for name in ("id", "copies", "block"))
    query_rows, target_rows = (
        np.flatnonzero(blocks == tile[side][0].as_py())
        for side in ("tile_row", "tile_column")
    )
    vectors = _to_scaled_matrix(tile["vector"])
    cells = pc.list_flatten(tile["cells"]).to_numpy().reshape(len(tile), -1)
    is_linked = collision_test.links(vectors[query_rows], vectors[target_rows])
    if tile["tile_row"][0] == tile["tile_column"][0]:
        is_linked = np.triu(is_linked, 1)
    left, right = (
        rows[indices]
        for rows, indices in zip((query_rows, target_rows), np.nonzero(is_linked))
    )
    # To avoid double counting, count a pair only in the first table where both vectors share a cell.
    for earlier_cells in cells.T[: tile["table"][0].as_py()]:
        in_different_cells = earlier_cells[left] != earlier_cells[right]
        left = left[in_different_cells]
        right = right[in_different_cells]
    link_counts = np.bincount(left, copies[right], len(ids)) + np.bincount(
        right, copies[left], len(ids)
    )
    component_ids = ids[local_connected_components(len(ids), left, right)]
    return pa.table(
        {"id": ids, "reached": component_ids, "links": link_counts.astype(np.int64)}
    ).filter(link_counts > 0)


def _count_links(
    hashed_vectors: DataFrame, collision_test: CollisionTest, block_size: int
) -> DataFrame:
    """Hash-partition each cell into blocks, and count links for each pair of blocks (a tile) independently."""
    cell_keys = [*_GROUP_COLUMNS, "table", "cell"]
    block_counts = hashed_vectors.groupBy(cell_keys).agg(
        expr(f"ceil(count(*) / {block_size}) AS blocks")
    )
    blocked = join_many_to_one(hashed_vectors, block_counts, cell_keys).withColumn(
        "block", expr("pmod(xxhash64(id), blocks)")
    )
    explode_tiles_sql = """inline(transform(sequence(0, blocks - 1), other ->
        struct(least(block, other) AS tile_row, greatest(block, other) AS tile_column)))"""
    tile_keys = [*cell_keys, "tile_row", "tile_column"]
    tiles = repartition_for_fanout(
        blocked.selectExpr("*", explode_tiles_sql), *tile_keys
    ).groupBy(tile_keys)
    return tiles.applyInArrow(
        lambda tile: _count_tile_links(collision_test, tile),
        "id long, reached long, links long",
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.93,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = None,
    recall: float = 0.99999,
    lines: int = 48,
    block_size: int = 2048,
) -> DataFrame:
    """Link vectors whose double-precision cosine similarity is at least ``threshold``, per ``label_col`` if given.

    Returns one row per integer id with ``n_links`` (the number of directly linked vectors), ``component_id`` (the
    smallest id in its connected component) and ``kept`` (whether that is the row's own id). There are no false
    positives, and a pair exactly at the threshold is found with probability ``recall``.

    Vectors are never linked if they are null, empty or all zeros, contain a null or non-finite value, or have a null
    label. Vectors of different lengths are never linked; identical vectors always are. Rows are deduplicated by id,
    keeping the greatest (label, vector). Rows with a null id are dropped, and other columns are ignored, regardless of
    name. Empty input returns an empty DataFrame.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            "The threshold must be above 0 and at most 1, and the recall between 0 and 1"
        )
    stage_recall = (1 + recall) / 2
    label_sql = quoted(label_col) if label_col else "0"
    rows = embeddings.selectExpr(
        f"bigint({quoted(id_col)}) AS id",
        f"struct({label_sql} AS label, {quoted(vector_col)} AS vector) AS row",
    )
    rows = (
        rows.dropna(subset="id")
        .groupBy("id")
        .agg(F.max("row").alias("row"))
        .select("id", "row.*")
    )
    is_valid_sql = """label IS NOT NULL AND exists(vector, x -> x != 0)
        AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"""
    fingerprint_sql = (
        "struct(xxhash64(1, label, vector) AS high, xxhash64(2, label, vector) AS low)"
    )
    content_sql = f"IF({is_valid_sql}, {fingerprint_sql}, NULL) AS content"

    with Workspace(embeddings.sparkSession) as workspace:
        vectors = workspace.materialize(
            rows.selectExpr("*", "size(vector) AS dimensions", content_sql)
        )
        content_groups = vectors.filter("content IS NOT NULL").groupBy(
            "content", *_GROUP_COLUMNS, "vector"
        )
        distinct_vectors = workspace.materialize(
            content_groups.agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        )
        hashed_vectors = workspace.materialize(
            _assign_lsh_cells(distinct_vectors, threshold, stage_recall, block_size)
        )
        tile_links = workspace.materialize(
            _count_links(
                hashed_vectors,
                CollisionTest.for_recall(threshold, stage_recall, lines),
                block_size,
            )
        )

        components = connected_components(
            tile_links.select("id", "reached")
        ).withColumnRenamed("node", "id")
        with_link_counts = distinct_vectors.join(
            tile_links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
        )
        per_content = with_link_counts.join(components, "id", "left").selectExpr(
            "content",
            "copies - 1 + coalesce(links, 0) AS links",
            "coalesce(component, id) AS component",
        )
        result = join_many_to_one(
            vectors.select("id", "content"), per_content, ["content"], "left"
        ).selectExpr(
            f"id AS {quoted(id_col)}",
            "coalesce(links, 0) AS n_links",
            "coalesce(component, id) AS component_id",
            "coalesce(component, id) = id AS kept",
        )
        return checkpoint(result)

"""Near-duplicate detection with MinHash LSH, with candidate pairs verified on the full shingle sets.

1. Compute a sketch of every text in one pass. Documents with identical shingle sets are deduplicated to the smallest id.
2. In each LSH bucket, pair every member with the smallest id only. This star graph has n - 1 edges for n members.
3. Verify the candidate pairs on their full shingle sets, and compute connected components from the verified edges.
4. A star can miss an edge between two members that are both dissimilar to its centre. If a bucket still spans several
   components, the members outside the largest one therefore become centres too. They are compared with the other
   members in tiles of bounded size, which emit only the edges that merge components.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr
from xxhash import xxh3_128_digest

from tillfare.functions.sql import columns, quoted
from tillfare.llm.blocks import lengths_to_offsets, map_text_blocks, make_struct_array
from tillfare.llm.components import connected_components
from tillfare.llm.lookups import broadcast_if_small
from tillfare.llm.shingles import Banding, shingle_sets, compute_signatures
from tillfare.operators.joins import join_many_to_one
from tillfare.operators.sizing import repartition_for_fanout
from tillfare.sources.scratch import Workspace, checkpoint, checkpoint_and_aggregate

# Each document counts as at least this many shingles when sizing tiles, which also bounds the documents per tile.
_MIN_WEIGHT = 256


def _compute_sketches(
    shingle_words: int, banding: Banding, texts: pa.Array
) -> pa.Array:
    shingles = shingle_sets(texts, shingle_words)
    hashes = np.split(shingles.flatten().to_numpy(), shingles.offsets.to_numpy()[1:])[
        :-1
    ]
    digests = pa.array(map(xxh3_128_digest, hashes), pa.binary())
    return make_struct_array(
        n_shingles=shingles.value_lengths(),
        digest=digests,
        buckets=banding.buckets(compute_signatures(shingles)),
    )


def _build_star_edges(distinct_sketches: DataFrame, workspace: Workspace) -> DataFrame:
    """Return one row per star edge: a ``bucket``, its ``centre``, and another member ``doc``."""
    bucket_members = distinct_sketches.selectExpr(
        "doc", "n_shingles", "explode(buckets) AS bucket"
    )
    buckets = bucket_members.groupBy("bucket").agg(
        F.min("doc").alias("centre"), count("*").alias("size")
    )
    centres = workspace.materialize(buckets.filter("size > 1"))
    return workspace.materialize(
        join_many_to_one(bucket_members, centres, ["bucket"]).filter("doc != centre")
    )


def _verify_star_edges(
    star_edges: DataFrame, doc_shingles: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the star edges whose exact Jaccard similarity meets the threshold, using integer arithmetic."""
    pairs = star_edges.select("centre", "doc").distinct()
    with_centre = join_many_to_one(
        pairs,
        doc_shingles.toDF("centre", "centre_shingles"),
        ["centre"],
        keys_like=star_edges,
    )
    intersection_size = "bigint(size(array_intersect(shingles, centre_shingles)))"
    total_size = "bigint(size(shingles) + size(centre_shingles))"
    is_similar = f"{threshold.denominator + threshold.numerator} * {intersection_size} >= {threshold.numerator} * {total_size}"
    return (
        with_centre.join(doc_shingles, "doc").filter(is_similar).select("centre", "doc")
    )


def _find_unresolved_members(star_edges: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of buckets that span several components, combining buckets that share a centre."""
    labelled = star_edges.filter("size > 2").join(
        components.withColumnRenamed("node", "doc"), "doc", "left"
    )
    labelled = checkpoint(
        labelled.withColumn("component", coalesce("component", "doc"))
    )
    component_counts = labelled.groupBy("bucket", "component").count()
    agg_exprs = {
        "largest": "max_by(component, struct(count, component))",
        "components": "count(*)",
    }
    unresolved_buckets = (
        component_counts.groupBy("bucket")
        .agg(*columns(agg_exprs))
        .filter("components > 1")
    )
    unresolved_members = join_many_to_one(labelled, unresolved_buckets, ["bucket"])
    is_outside_largest = expr("any(component != largest) AS outsider")
    return unresolved_members.groupBy("centre", "doc", "component", "n_shingles").agg(
        is_outside_largest
    )


def _link_tile(threshold: Fraction, tile: pa.Table) -> pa.Table:
    """Compare each centre in a tile with the tile's members, and return one edge per merge of two components."""
    centres = tile.filter(tile["is_centre"])
    members = tile.filter(pc.invert(tile["is_centre"]))
    encoded = pc.list_flatten(centres["shingles"]).combine_chunks().dictionary_encode()
    centre_offsets = lengths_to_offsets(pc.list_value_length(centres["shingles"]))
    member_sizes = pc.list_value_length(members["shingles"])
    member_shingles = (
        pc.index_in(pc.list_flatten(members["shingles"]), encoded.dictionary)
        .fill_null(-1)
        .to_numpy()
        .astype(np.intp)
    )
    member_starts = lengths_to_offsets(member_sizes)[:-1]
    member_sizes = member_sizes.to_numpy().astype(np.int64)
    centre_shingles = encoded.indices.to_numpy()

    initial_labels = np.concatenate([members["component"], centres["component"]])
    labels = initial_labels.copy()
    for centre_idx, (start, end) in enumerate(
        zip(centre_offsets, centre_offsets[1:]), len(members)
    ):
        if np.all(labels[: len(members)] == labels[centre_idx]):
            continue
        in_centre = np.zeros(len(encoded.dictionary) + 1, np.int32)
        in_centre[centre_shingles[start:end]] = 1
        intersection_sizes = np.add.reduceat(
            in_centre[member_shingles], member_starts, dtype=np.int32
        ).astype(np.int64)
        is_similar = (
            threshold.denominator * intersection_sizes
            >= threshold.numerator * (member_sizes + (end - start) - intersection_sizes)
        )
        labels_to_merge = np.append(
            labels[np.flatnonzero(is_similar)], labels[centre_idx]
        )
        labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    edges = np.unique(
        np.column_stack([initial_labels, labels])[initial_labels != labels], axis=0
    )
    return pa.table({"node": edges[:, 0], "component": edges[:, 1]})


def _link_unresolved_members(
    unresolved_members: DataFrame,
    doc_shingles: DataFrame,
    threshold: Fraction,
    tile_shingles: int,
) -> DataFrame:
    """Find the remaining edges by hash-partitioning each centre's comparisons into tiles, each processed in one task.

    Tile rows partition the members outside the largest component, and tile columns partition all members.
    """
    weight_sql = f"greatest(n_shingles, {_MIN_WEIGHT})"
    grid_size_exprs = {
        "tile_rows": f"ceil(sum(IF(outsider, {weight_sql}, 0)) / {tile_shingles})",
        "tile_columns": f"ceil(sum({weight_sql}) / {tile_shingles})",
    }
    with_grid_size = join_many_to_one(
        unresolved_members,
        unresolved_members.groupBy("centre").agg(*columns(grid_size_exprs)),
        ["centre"],
    )
    member_tiles_sql = """transform(sequence(0, tile_rows - 1), i ->
        struct(i AS tile_row, pmod(xxhash64(doc), tile_columns) AS tile_column, false AS is_centre))"""
    centre_tiles_sql = """transform(sequence(0, tile_columns - 1), i ->
        struct(pmod(xxhash64(doc), tile_rows) AS tile_row, i AS tile_column, true AS is_centre))"""
    tile_assignments = with_grid_size.selectExpr(
        "centre",
        "doc",
        "component",
        f"inline({member_tiles_sql} || IF(outsider, {centre_tiles_sql}, array()))",
    )
    tile_keys = ("centre", "tile_row", "tile_column")
    tiles = repartition_for_fanout(
        tile_assignments.join(doc_shingles, "doc"), *tile_keys
    ).groupBy(*tile_keys)
    return tiles.applyInArrow(
        lambda tile: _link_tile(threshold, tile), "node long, component long"
    )


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    recall: float = 0.99999,
    tile_shingles: int = 500_000,
) -> DataFrame:
    """Cluster documents into connected components, linking pairs with a Jaccard similarity of at least ``threshold``.

    Returns one row per integer id with ``n_shingles``, ``component_id`` (the smallest id in the cluster), ``kept``
    (whether this document has that id) and ``n_rows`` (the number of input rows with this id). There are no false
    positive edges, and a pair exactly at the threshold is found with probability ``recall``. Similarity is computed
    on 64-bit shingle hashes. Each task holds about twice ``tile_shingles`` of them.

    Texts without words, including null and empty ones, never match. Long texts are not truncated. Rows with the same
    id are treated as one document, rows with a null id are excluded, and other columns are ignored regardless of their
    names. Empty input returns an empty DataFrame.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle needs a word, and the threshold must be above 0 and at most 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    sketch_fn = partial(
        _compute_sketches, shingle_words, Banding.for_recall(threshold, recall)
    )
    texts = documents.selectExpr(
        f"bigint({quoted(id_col)}) AS doc", f"{quoted(text_col)} AS text"
    ).dropna(subset="doc")

    with Workspace(documents.sparkSession) as workspace:
        sketch_col = map_text_blocks(
            "text",
            sketch_fn,
            "struct<n_shingles: bigint, digest: binary, buckets: array<bigint>>",
        )
        sketches = workspace.materialize(
            texts.select("doc", sketch_col.alias("sketch")).select("doc", "sketch.*")
        )
        by_digest = sketches.filter("n_shingles > 0").groupBy(
            "digest", "n_shingles", "buckets"
        )
        distinct_sketches = workspace.materialize(
            by_digest.agg(F.min("doc").alias("doc"))
        )
        star_edges = _build_star_edges(distinct_sketches, workspace)

        # Recompute shingles for the candidates only; storing every set would take more space than the corpus.
        candidates = broadcast_if_small(
            star_edges.selectExpr("explode(array(centre, doc)) AS doc").distinct()
        )
        shingles_col = map_text_blocks(
            "text", partial(shingle_sets, shingle_words=shingle_words), "array<bigint>"
        )
        doc_shingles = workspace.materialize(
            texts.join(candidates, "doc", "left_semi").select(
                "doc", shingles_col.alias("shingles")
            )
        )

        components = connected_components(
            _verify_star_edges(star_edges, doc_shingles, exact_threshold)
        )
        unresolved_members, has_unresolved = checkpoint_and_aggregate(
            _find_unresolved_members(star_edges, components), "count(*) > 0"
        )
        if has_unresolved:
            extra_edges = _link_unresolved_members(
                unresolved_members, doc_shingles, exact_threshold, tile_shingles
            )
            components = connected_components(components.union(extra_edges))

        digest_components = distinct_sketches.join(
            components.withColumnRenamed("node", "doc"), "doc", "left"
        )
        digest_components = digest_components.selectExpr(
            "digest", "coalesce(component, doc) AS component"
        )
        labelled = join_many_to_one(
            sketches.drop("buckets"), digest_components, ["digest"], "left"
        )
        agg_exprs = {
            "n_shingles": "max(n_shingles)",
            "component_id": "min(coalesce(component, doc))",
            "kept": "min(coalesce(component, doc)) = doc",
            "n_rows": "count(*)",
        }
        return checkpoint(
            labelled.groupBy("doc").agg(*columns(agg_exprs))
        ).withColumnRenamed("doc", id_col)


def drop_near_duplicates(
    documents: DataFrame, id_col: str = "doc_id", **options
) -> DataFrame:
    """Keep one row per :func:`find_near_duplicates` cluster and all rows with a null id, preserving all columns."""
    clusters = find_near_duplicates(
        documents, id_col=id_col, **options
    ).withColumnRenamed(id_col, "id")
    packed = documents.selectExpr(f"{quoted(id_col)} AS id", "struct(*) AS row")
    deduplicated = packed.join(
        broadcast_if_small(clusters.filter("NOT kept OR n_rows > 1").select("id")),
        "id",
        "left_anti",
    )
    duplicate_ids = clusters.filter("kept AND n_rows > 1").select("id")
    if not duplicate_ids.isEmpty():
        duplicate_rows = packed.join(
            broadcast_if_small(duplicate_ids), "id", "left_semi"
        )
        deduplicated = deduplicated.union(
            duplicate_rows.groupBy("id").agg(expr("min_by(row, to_json(row))"))
        )
    return deduplicated.select("row.*")

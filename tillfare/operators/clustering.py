"""K-means clustering initialised from an existing grouping.

MLlib's DataFrame k-means always uses random initialisation. Initialising from business-defined groups gives
reproducible segments whose within-cluster variance never exceeds that of the groups, since no k-means iteration
increases it. Each iteration is a single aggregation that returns one row per cluster.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from tillfare.errors import NotConvergedError
from tillfare.functions.sql import columns, alias_expressions
from tillfare.sources.scratch import checkpoint

Point = Sequence[float]

_DISTANCE_EPSILON = 1e-20


@dataclass(frozen=True)
class ClusterModel:
    """A fitted model: SQL ``features``, the ``means`` and ``scales`` that standardise them, and standardised ``centres``."""

    features: Sequence[str]
    means: Point
    scales: Point
    centres: Sequence[Point]

    def assign(self, df: DataFrame) -> DataFrame:
        """Add a ``cluster`` column with the index of each row's nearest centre."""
        feature_exprs = _standardised_feature_exprs(
            self.features, self.means, self.scales
        )
        return _assign_clusters(
            df.selectExpr("*", *alias_expressions(feature_exprs)), self.centres
        ).drop(*feature_exprs, "_distance")


def _standardised_feature_exprs(
    features: Sequence[str], means: Point, scales: Point
) -> dict[str, str]:
    return {
        f"_x{dim}": f"(({feature}) - ({mean!r}D)) * {scale!r}D"
        for dim, (feature, mean, scale) in enumerate(zip(features, means, scales))
    }


def _assign_clusters(points_df: DataFrame, centres: Sequence[Point]) -> DataFrame:
    """Add ``cluster``, the index of the nearest centre, and ``_distance``, the squared distance to it."""
    distance_exprs = {
        f"_to{index}": " + ".join(
            f"pow(_x{dim} - ({value!r}D), 2)" for dim, value in enumerate(centre)
        )
        for index, centre in enumerate(centres)
    }
    min_distance = f"least({', '.join(distance_exprs)}, double('infinity'))"
    when_clauses = " ".join(
        f"WHEN {name} THEN {index}" for index, name in enumerate(distance_exprs)
    )
    distances_df = points_df.selectExpr(
        "*", *alias_expressions(distance_exprs)
    ).selectExpr("*", f"{min_distance} AS _distance")
    return distances_df.selectExpr(
        "*", f"CASE _distance {when_clauses} END AS cluster"
    ).drop(*distance_exprs)


def _run_kmeans_iteration(
    points_df: DataFrame, centres: Sequence[Point], previous_centres: Sequence[Point]
) -> list[Row]:
    """Return statistics for each cluster, including the number of points reassigned since ``previous_centres``."""
    agg_exprs = {
        "mean": f"array({', '.join(f'avg({column})' for column in points_df.columns)})",
        "moved": "count_if(cluster <> earlier)",
        "reach": "max(_distance)",
        "outlier": f"array({', '.join(f'max_by({column}, _distance)' for column in points_df.columns)})",
    }
    previous_df = _assign_clusters(points_df, previous_centres).selectExpr(
        *points_df.columns, "cluster AS earlier"
    )
    return sorted(
        _assign_clusters(previous_df, centres)
        .groupBy("cluster")
        .agg(*columns(agg_exprs))
        .collect()
    )


def fit_kmeans(
    df: DataFrame,
    features: Sequence[str],
    start: str,
    k: int,
    tolerance: float = 0.02,
    max_steps: int = 1000,
) -> ClusterModel:
    """Fit ``k`` clusters to a materialized DataFrame, initialised from at most ``k`` groups of the expression ``start``.

    Converges when the fraction of rows closer to another cluster's mean than to their own is at most ``tolerance``.
    A missing or empty cluster is reinitialised at the point farthest from its assigned centre. Raises
    ``NotConvergedError`` if convergence takes more than ``max_steps`` iterations.
    """
    feature_exprs = {
        f"_x{dim}": f"CAST({feature} AS double)" for dim, feature in enumerate(features)
    }
    agg_exprs = {
        "is_total": "grouping_id() = 1",
        "size": "count(*)",
        "mean": f"array({', '.join(f'avg({x})' for x in feature_exprs)})",
        "scale": f"array({', '.join(f'IF(min({x}) = max({x}), 0D, 1 / stddev_pop({x}))' for x in feature_exprs)})",
    }
    group_stats_df = (
        df.selectExpr(f"{start} AS start", *alias_expressions(feature_exprs))
        .rollup("start")
        .agg(*columns(agg_exprs))
    )
    groups = sorted(
        group_stats_df.take(k + 2), key=lambda group: (group.is_total, str(group.start))
    )
    if len(groups) > k + 1:
        raise ValueError(f"The starting grouping has more than {k} groups")
    if len(groups) < 2:
        origin = [0.0] * len(features)
        return ClusterModel(features, origin, origin, [origin])

    total = groups.pop()
    points_df = checkpoint(
        df.selectExpr(
            *alias_expressions(
                _standardised_feature_exprs(features, total.mean, total.scale)
            )
        )
    )
    centres = [
        [(x - mean) * scale for x, mean, scale in zip(g.mean, total.mean, total.scale)]
        for g in groups
    ]
    previous_centres = None
    for _ in range(max_steps):
        clusters = _run_kmeans_iteration(
            points_df, centres, previous_centres or centres
        )
        if (
            previous_centres
            and sum(cluster.moved for cluster in clusters) <= tolerance * total.size
        ):
            return ClusterModel(features, total.mean, total.scale, previous_centres)
        means = [cluster.mean for cluster in clusters]
        widest_cluster = max(clusters, key=lambda cluster: cluster.reach)
        if len(clusters) < k and widest_cluster.reach > _DISTANCE_EPSILON:
            previous_centres = None
            centres = [*means, widest_cluster.outlier]
        else:
            previous_centres, centres = centres, means
    raise NotConvergedError(f"The clusters did not settle within {max_steps} steps")

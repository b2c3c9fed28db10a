"""Resolve chains of links to their final targets by pointer jumping."""

from pyspark.sql import DataFrame

from tillfare.operators.joins import HOT_KEY_ROWS, join_many_to_one
from tillfare.sources.scratch import checkpoint_and_aggregate

_UNRESOLVED_PATH_COUNT = "count_if(NOT ended)"


def _extend_paths(paths_df: DataFrame, unresolved_count: int) -> DataFrame:
    """Extend each unresolved path with the entire path that starts at its current target."""
    next_paths_df = paths_df.selectExpr(
        "source AS target", "target AS next", "hops AS more", "ended AS next_ended"
    )
    unresolved_df = paths_df.filter("NOT ended")
    if unresolved_count < HOT_KEY_ROWS:
        joined_df = unresolved_df.join(next_paths_df, "target", "left")
    else:
        joined_df = join_many_to_one(unresolved_df, next_paths_df, ["target"], "left")
    extended_df = joined_df.selectExpr(
        "source",
        "coalesce(next, target) AS target",
        "hops + coalesce(more, 0) AS hops",
        "coalesce(next_ended, true) AS ended",
    )
    return paths_df.filter("ended").unionByName(extended_df)


def resolve_chains(links_df: DataFrame) -> DataFrame:
    """Follow ``source`` to ``target`` links, at most one per source, until a target has no outgoing link.

    Returns ``source``, ``final``, ``hops`` and ``in_loop``; ``final`` and ``hops`` are null for chains that lead into
    a cycle. Each iteration doubles the path length, so chains of n links take about log2(n) iterations. While any
    path can still be resolved, a shorter path along it resolves in the next iteration, so an iteration that resolves
    nothing means only cycles remain.
    """
    initial_paths_df = links_df.selectExpr(
        "source", "target", "1L AS hops", "false AS ended"
    )
    paths_df, unresolved_count = checkpoint_and_aggregate(
        initial_paths_df, _UNRESOLVED_PATH_COUNT
    )
    while unresolved_count:
        previous_count = unresolved_count
        paths_df, unresolved_count = checkpoint_and_aggregate(
            _extend_paths(paths_df, unresolved_count), _UNRESOLVED_PATH_COUNT
        )
        if unresolved_count == previous_count:
            break
    return paths_df.selectExpr(
        "source",
        "IF(ended, target, NULL) AS final",
        "IF(ended, hops, NULL) AS hops",
        "NOT ended AS in_loop",
    )

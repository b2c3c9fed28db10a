"""Helpers for joining per-document results back to the corpus, avoiding a shuffle of the texts where possible."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tillfare.sources.scratch import checkpoint_and_aggregate

MAX_BROADCAST_BYTES = 32 << 20
ID_ROW_SIZE_BYTES = 64


def broadcast_if_small(
    df: DataFrame, row_size_sql: str = str(ID_ROW_SIZE_BYTES)
) -> DataFrame:
    """Checkpoint ``df`` and add a broadcast hint if its estimated size is at most ``MAX_BROADCAST_BYTES``.

    ``row_size_sql`` is a SQL expression for the size of one row in bytes. Larger DataFrames get a sort-merge join
    hint instead, so joining them requires a shuffle.
    """
    checkpointed, size_bytes = checkpoint_and_aggregate(
        df, f"sum(bigint({row_size_sql}))"
    )
    return (
        broadcast(checkpointed)
        if (size_bytes or 0) <= MAX_BROADCAST_BYTES
        else checkpointed.hint("merge")
    )

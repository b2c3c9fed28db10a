"""Consecutive row numbers without a global sort."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr


def add_row_numbers(materialized_df: DataFrame, output_col: str) -> DataFrame:
    """Add a column of consecutive row numbers, starting at 1.

    ``materialized_df`` must scan whole Parquet files, as returned by :func:`tillfare.sources.scratch.materialize`.
    A row's number is its position in its file plus the row count of all preceding files, so the data is
    not shuffled and numbers are stable across task retries. Only one row per file is sorted and broadcast,
    which is smaller than the file listing that Spark keeps in memory for any scan.
    """
    indexed_df = materialized_df.selectExpr(
        "*", "_metadata.file_path AS _file", "_metadata.row_index AS _row"
    )
    file_counts = indexed_df.groupBy("_file").count()
    file_offsets = file_counts.selectExpr(
        "_file", "sum(count) OVER (ORDER BY _file) - count AS _start"
    )
    numbered_df = indexed_df.join(broadcast(file_offsets), "_file").withColumn(
        output_col, expr("_start + _row + 1")
    )
    return numbered_df.drop("_file", "_row", "_start")

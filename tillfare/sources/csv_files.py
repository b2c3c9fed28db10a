"""Lossless reading and writing of UTF-8 CSV files with a header row."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillfare.sources.tables import build_string_schema

# Quoted cells may contain line breaks, so files are not splittable. Cap the file size to keep reads parallel.
_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "maxRecordsPerFile": "2000000",
}
_READ_OPTIONS = {"header": "true", "escape": '"', "mode": "FAILFAST"}


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Read CSV, applying ``schema`` by position. Without a schema, read string columns named by the header.

    Files can be split across tasks only when ``multiline`` is false. A malformed record fails the read; use
    :mod:`tillfare.sources.csv_text` to quarantine such records instead.
    """
    # With a null marker that never occurs, an unquoted empty cell reads as null and a quoted one as an empty string.
    reader = spark.read.options(
        **_READ_OPTIONS, nullValue=uuid4().hex, multiLine=multiline
    )
    return (
        reader.csv(path, schema=schema)
        if schema
        else reader.csv(path, enforceSchema=False)
    )


def read_staging(
    spark: SparkSession, path: str, column_names: Sequence[str], multiline: bool = True
) -> DataFrame:
    """Read CSV by position into string columns, ignoring the header row."""
    return read_csv(spark, path, build_string_schema(column_names), multiline)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame as CSV files to a new directory."""
    df.write.options(**_WRITE_OPTIONS).csv(path)


def normalize_headers(df: DataFrame) -> DataFrame:
    """Normalize column names using the same rule as :func:`tillfare.functions.text.header_name`; raise on collision."""
    replacements = str.maketrans({" ": "_", "/": "_", "%": "percent"})
    names = [name.strip(" ").lower().translate(replacements) for name in df.columns]
    collisions = sorted({name for name in names if names.count(name) > 1})
    if collisions:
        raise ValueError(f"Headers collide once normalised: {', '.join(collisions)}")
    return df.toDF(*names)

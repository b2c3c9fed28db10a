"""Readers for a data directory with one Parquet file or directory per table, named ``<table>.parquet``."""

from collections.abc import Collection, Iterable
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import DataType, StringType

from tillfare.errors import MissingColumnsError
from tillfare.functions.sql import literal, alias_expressions, quoted
from tillfare.sources import files

_MISSING_COLUMN_SENTINEL = literal(f"absent-{uuid4().hex}")


def build_string_schema(column_names: Iterable[str]) -> str:
    """Return a DDL schema in which every column is a string."""
    return ", ".join(f"{quoted(name)} string" for name in column_names)


def build_staging_schema(column_names: Iterable[str]) -> str:
    """Return the DDL schema of a staging table: the source columns as strings, plus ``loaded_date``."""
    return f"{build_string_schema(column_names)}, loaded_date date"


def _open(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    name: str,
    schema: str,
    unchecked_columns: Collection[str],
) -> DataFrame:
    """Read with an explicit schema, failing on the first row of any file that lacks a string column the query uses.

    Spark would otherwise fill the missing column with nulls, and cleaning would then drop every row. Setting a
    sentinel as the column's default value detects this without an extra scan.
    """
    parsed_schema = DataType.fromDDL(schema)
    exprs = {field.name: quoted(field.name) for field in parsed_schema}
    for field in parsed_schema:
        if field.dataType == StringType() and field.name not in unchecked_columns:
            field.metadata = {"EXISTS_DEFAULT": _MISSING_COLUMN_SENTINEL}
            error = f"raise_error({literal(f'A file of {name} lacks required columns: {field.name}')})"
            exprs[field.name] = (
                f"IF({exprs[field.name]} = {_MISSING_COLUMN_SENTINEL}, {error}, {exprs[field.name]})"
            )
    return (
        reader.schema(parsed_schema).parquet(path).selectExpr(*alias_expressions(exprs))
    )


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: str | None = None,
    optional_columns: Collection[str] = (),
    filter_on: Collection[str] = (),
) -> DataFrame:
    """Read a table. Every column in ``schema`` is required except ``optional_columns``, which are null if missing.

    One file's footer is validated eagerly; string columns in the other files are validated at scan time. The
    scan-time check skips the ``filter_on`` columns, because it would prevent predicate pushdown on them.
    """
    path = f"{data_dir}/{name}.parquet"
    if not schema:
        return spark.read.parquet(path)
    df = _open(spark.read, path, name, schema, [*optional_columns, *filter_on])
    file_columns = files.read_parquet_footer_columns(df) or df.columns
    if missing := sorted(set(df.columns) - set(file_columns) - set(optional_columns)):
        raise MissingColumnsError(name, missing)
    return df


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: str,
    max_bytes_per_trigger: int = 256 << 30,
) -> DataFrame:
    """Read a table as a file stream, ingesting about ``max_bytes_per_trigger`` of new files per micro-batch.

    Columns are validated as in :func:`read_table`.
    """
    if not files.exists(spark, f"{data_dir}/{name}.parquet"):
        raise FileNotFoundError(f"{data_dir} has no table {name}")
    read_table(spark, data_dir, name, schema)
    # Use a glob so that the path can match a single file as well as a directory.
    path = f"{data_dir}/{{{name}}}.parquet"
    return _open(
        spark.readStream.option("maxBytesPerTrigger", max_bytes_per_trigger),
        path,
        name,
        schema,
        (),
    )

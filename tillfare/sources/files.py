"""Helpers for directories and small metadata files on any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as the catalog requires."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_parquet_footer_columns(rows: DataFrame) -> list[str] | None:
    """Return the column names in the Parquet footer of one input file, if any, without running a Spark job."""
    spark = rows.sparkSession
    paths = rows._jdf.inputFiles()
    if not len(paths):
        return None
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
        getattr(spark._jvm, "java.net.URI")(paths[0])
    )
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    schema = (
        reader.readFooter(spark._jsc.hadoopConfiguration(), hadoop_path)
        .getFileMetaData()
        .getSchema()
    )
    return [schema.getFieldName(index) for index in range(schema.getFieldCount())]


def delete_folder(spark: SparkSession, folder: str) -> None:
    """Delete a directory recursively."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.delete(hadoop_path, True)


def read_text(spark: SparkSession, path: str) -> str:
    """Return the content of a small UTF-8 file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file. Raises ``FileExistsError`` if the path already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.tmp")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)

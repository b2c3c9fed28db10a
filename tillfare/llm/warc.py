"""Read WARC archives, and write pages to WARC with duplicate payloads stored as revisit records."""

from collections.abc import Sequence
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema

from tillfare.functions.sql import literal, quoted
from tillfare.llm.lookups import broadcast_if_small
from tillfare.llm.warc_source import WARC_SCHEMA, WarcSource
from tillfare.operators.joins import join_many_to_one
from tillfare.sources import files
from tillfare.sources.scratch import Workspace

_RECORD_ID_PREFIX = "<urn:x-page:"


def parse_page_id(record_id: str) -> str:
    """Return SQL that extracts the integer page id from a record id written by :func:`archive_pages`."""
    return (
        f"try_cast(regexp_extract({record_id}, '^{_RECORD_ID_PREFIX}(.*)>$') AS bigint)"
    )


def _format_record_id(page_id: str) -> str:
    return f"concat('{_RECORD_ID_PREFIX}', {page_id}, '>')"


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = tuple(WARC_SCHEMA.names),
    where: str | Column | None = None,
    verify_digests: bool = False,
) -> DataFrame:
    """Read a WARC file, or all WARC files under a directory, as one row per record.

    Predicates in ``where`` that compare header columns with literals are pushed down to the reader, which skips the
    blocks of non-matching records. ``where`` may only reference ``columns``, and passing it enables
    ``spark.sql.python.filterPushdown.enabled`` for the session. Omit ``payload`` from ``columns`` to skip decoding it.

    Missing headers and revisit payloads are null. A directory with no archives returns an empty DataFrame. A corrupt
    archive fails the job with the file name and offset; records are never silently dropped.
    """
    spark.dataSource.register(WarcSource)
    reader = spark.read.format("warc").schema(
        from_arrow_schema(pa.schema(map(WARC_SCHEMA.field, columns)))
    )
    partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    reader = reader.options(
        partition_bytes=partition_bytes,
        verify_digests=verify_digests,
        path=files.qualify_path(spark, path),
    )
    if where is None:
        return reader.load()
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    # Spark 4.1 keeps one reader per load(), so two plan branches that push down different filters would get the same
    # rows. The last predicate is always true but nondeterministic, which blocks pushdown of any later filter.
    return (
        reader.option("push_filters", True)
        .load()
        .where(where)
        .where("spark_partition_id() >= 0")
    )


def _find_revisits(payloads_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return the ``id`` and ``digest`` of each page with a duplicate payload, and the id of its ``original``."""
    eligible_df = payloads_df.where(
        f"id IS NOT NULL AND octet_length(payload) >= {min_revisit_bytes}"
    )
    with Workspace(payloads_df.sparkSession) as workspace:
        digests_df = workspace.materialize(eligible_df.select("id", "digest"))
        id_ranges_df = digests_df.groupBy("digest").agg(
            F.min("id").alias("original"), F.max("id").alias("last")
        )
        originals_df = workspace.materialize(
            id_ranges_df.where("original < last").drop("last")
        )
        return broadcast_if_small(
            join_many_to_one(digests_df, originals_df, ["digest"])
            .where("id != original")
            .distinct(),
            "160",
        )


def archive_pages(
    pages_df: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    captured_at: datetime | None = None,
    file_bytes: int = 1 << 30,
) -> None:
    """Append one WARC record per page to the directory ``path``, with the UTF-8 encoded HTML as its payload.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written as the
    response and the others as revisits that refer to it. Only digests are shuffled to find the duplicates.

    Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and payloads are never truncated. Every
    row produces a record: duplicate rows produce identical records, and a row with a null id is always a response.
    Other columns are ignored, regardless of their names. Empty input creates an empty directory.
    """
    spark = pages_df.sparkSession
    payloads_df = pages_df.selectExpr(
        f"{quoted(id_col)} AS id",
        f"{quoted(url_col)} AS url",
        f"binary(coalesce(string({quoted(html_col)}), '')) AS payload",
    ).withColumn("digest", expr("unhex(sha2(payload, 256))"))
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records_df = payloads_df.join(
        _find_revisits(payloads_df, min_revisit_bytes), ["id", "digest"], "left"
    ).selectExpr(
        "IF(original IS NULL, 'response', 'revisit') AS record_type",
        f"""{_format_record_id("coalesce(string(id), 'unknown-' || hex(digest))")} AS record_id""",
        f"{_format_record_id('original')} AS refers_to",
        f"{literal(warc_date)} AS date",
        "coalesce(string(url), 'about:blank') AS target_uri",
        "'text/html; charset=utf-8' AS http_content_type",
        "payload",
    )
    spark.dataSource.register(WarcSource)
    records_df.write.format("warc").mode("append").option(
        "file_bytes", file_bytes
    ).save(files.qualify_path(spark, path))

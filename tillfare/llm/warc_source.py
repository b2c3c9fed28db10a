"""The ``warc`` data source, for any file system that Arrow supports: local, HDFS, S3, GCS or Azure.

Read options: ``partition_bytes``, ``push_filters``, and ``verify_digests`` to check payloads against their SHA-1
header. Pass a subset of ``WARC_SCHEMA`` as the schema to prune the other columns. Write options: ``file_bytes`` and
``level``. These options are normally set through the functions in :mod:`tillfare.llm.warc`.
"""

import io
import operator
import re
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource as api
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tillfare.llm.warc_format import (
    WarcRecord,
    WarcError,
    serialize_headers,
    payload_digest,
    iter_uncompressed_records,
    serialize_gzip_record,
    iter_gzip_records,
)

_HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
_HTTP_COLUMNS = {
    "http_status": pa.int32(),
    "http_content_type": pa.string(),
    "payload_bytes": pa.int64(),
}
WARC_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        **dict.fromkeys(_HEADER_COLUMNS, pa.string()),
        "content_length": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        **_HTTP_COLUMNS,
        "payload": pa.binary(),
    }
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 8 << 20
_ROW_BYTES = 2 << 10
_BUFFER_BYTES = 1 << 20
_COMPARISONS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
    api.In: lambda value, in_list: value in in_list
    or (None if None in in_list else False),
}


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    local_match = re.fullmatch(r"(?:file:(?://)?)?(/.*)", path)
    return (
        (fs.LocalFileSystem(), local_match[1])
        if local_match
        else fs.FileSystem.from_uri(path)
    )


def _get_filter_column(predicate: api.Filter) -> str:
    return (
        _get_filter_column(predicate.child)
        if isinstance(predicate, api.Not)
        else ".".join(predicate.attribute)
    )


def _evaluate_filter(predicate: api.Filter, row: dict) -> bool | None:
    """Evaluate a pushed-down filter using SQL three-valued logic, with None for unknown."""
    if isinstance(predicate, api.Not):
        return (
            None
            if (child_result := _evaluate_filter(predicate.child, row)) is None
            else not child_result
        )
    value = row[predicate.attribute[0]]
    if isinstance(predicate, api.IsNull | api.IsNotNull):
        return (value is None) == isinstance(predicate, api.IsNull)
    if isinstance(predicate, api.EqualNullSafe):
        return value == predicate.value
    return (
        None if value is None else _COMPARISONS[type(predicate)](value, predicate.value)
    )


@dataclass
class FileRangePartition(api.InputPartition):
    """The byte ranges that one task reads, as ``(path, start, end)`` tuples."""

    ranges: list[tuple[str, int, int]]


class WarcReader(api.DataSourceReader):
    """Reads each record's WARC headers, HTTP headers and payload in order, skipping the rest once a filter fails."""

    def __init__(self, column_names: list[str], options: dict):
        self._schema = pa.schema(map(WARC_SCHEMA.field, column_names))
        self._path = options["path"]
        self._partition_bytes = int(options.get("partition_bytes", 128 << 20))
        self._verify = options.get("verify_digests", "false").lower() == "true"
        self._header_filters, self._http_filters = [], []

    def partitions(self) -> list[FileRangePartition]:
        """Split large gzip files into byte ranges and bin-pack small files. Uncompressed files are never split."""
        file_system, path = _file_system(self._path)
        root_info = file_system.get_file_info(path)
        file_infos = (
            [root_info]
            if root_info.is_file
            else file_system.get_file_info(fs.FileSelector(path, recursive=True))
        )
        archive_sizes = {
            file.path: file.size
            for file in file_infos
            if file.is_file and re.search(r"\.w(arc|at|et)(\.gz)?$", file.path)
        }
        partitions = [FileRangePartition([])]
        remaining_bytes = self._partition_bytes
        for file_path, size in sorted(archive_sizes.items()):
            split_size = (
                self._partition_bytes if file_path.endswith(".gz") else size + 1
            )
            for start in range(0, size, split_size):
                end = min(start + split_size, size)
                if end - start > remaining_bytes and partitions[-1].ranges:
                    partitions.append(FileRangePartition([]))
                    remaining_bytes = self._partition_bytes
                partitions[-1].ranges.append((file_path, start, end))
                remaining_bytes -= end - start
        return partitions

    def read(self, partition: FileRangePartition) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for row in self._rows(partition):
            rows.append(row)
            batch_bytes += _ROW_BYTES + len(row.get("payload") or b"")
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _rows(self, partition: FileRangePartition) -> Iterator[dict]:
        file_system, _ = _file_system(self._path)
        needs_payload = self._verify or "payload" in self._schema.names
        needs_http = (
            needs_payload
            or self._http_filters
            or not _HTTP_COLUMNS.keys().isdisjoint(self._schema.names)
        )
        for file_path, start, end in partition.ranges:
            with io.BufferedReader(
                file_system.open_input_file(file_path), _BUFFER_BYTES
            ) as file:
                records = (
                    iter_gzip_records(file, start, end)
                    if file_path.endswith(".gz")
                    else iter_uncompressed_records(file, end)
                )
                try:
                    for record in records:
                        if row := self._row(
                            file_path, record, needs_http, needs_payload
                        ):
                            yield row
                except WarcError as error:
                    raise WarcError(f"{file_path}: {error}") from error

    def _row(
        self, file_path: str, record: WarcRecord, needs_http: bool, needs_payload: bool
    ) -> dict | None:
        row = {
            column: record.headers.get(header.lower())
            for column, header in _HEADER_COLUMNS.items()
        }
        row.update(
            file=file_path,
            offset=record.offset,
            content_length=record.unread,
            headers=record.headers,
        )
        if not all(
            _evaluate_filter(predicate, row) for predicate in self._header_filters
        ):
            return None
        # A revisit has no payload of its own, but its HTTP Content-Length header may still give the size.
        has_payload = row["record_type"] != "revisit"
        if needs_http:
            status, http_headers = record.read_http_head()
            declared = re.fullmatch(
                r"[0-9]{1,18}", http_headers.get("content-length", "")
            )
            payload_size = (
                record.unread if has_payload else declared and int(declared[0])
            )
            row.update(
                http_status=status,
                http_content_type=http_headers.get("content-type"),
                payload_bytes=payload_size,
            )
            if not all(
                _evaluate_filter(predicate, row) for predicate in self._http_filters
            ):
                return None
        if needs_payload and has_payload:
            row["payload"], declared = (
                record.read_payload(),
                row["payload_digest"] or "",
            )
            if (
                self._verify
                and re.fullmatch("sha1:[A-Z2-7]{32}", declared)
                and declared != payload_digest(row["payload"])
            ):
                raise WarcError(
                    f"The payload at offset {record.offset} does not match its digest"
                )
        return row


class PushdownWarcReader(WarcReader):
    """The reader for sessions that have filter pushdown enabled for Python data sources."""

    def pushFilters(self, filters: list[api.Filter]) -> Iterable[api.Filter]:
        unsupported_filters = []
        for predicate in filters:
            column = _get_filter_column(predicate)
            if column in _HTTP_COLUMNS:
                self._http_filters.append(predicate)
            elif column in (*_HEADER_COLUMNS, "file", "offset", "content_length"):
                self._header_filters.append(predicate)
            else:
                unsupported_filters.append(predicate)
        return unsupported_filters


@dataclass
class WarcCommitMessage(api.WriterCommitMessage):
    """The uncommitted files written by one successful task."""

    paths: list[str]


class WarcWriter(api.DataSourceArrowWriter):
    """Writes responses and revisits. Files end in ``.open`` until the job commits, so task retries add no duplicates.

    Required columns are ``record_type``, ``record_id``, ``date``, ``target_uri`` and the full ``payload``, even for
    revisits, which do not store it. ``refers_to`` and ``http_content_type`` are optional.
    """

    def __init__(self, options: dict):
        self._path = options["path"]
        self._file_bytes = int(options.get("file_bytes", 1 << 30))
        self._level = int(options.get("level", 3))

    def _record(self, row: dict) -> bytes:
        payload = row["payload"] or b""
        is_revisit = row["record_type"] == "revisit"
        row.update(
            payload_digest=payload_digest(payload),
            content_type="application/http; msgtype=response",
        )
        headers = {
            header: row.get(column) for column, header in _HEADER_COLUMNS.items()
        }
        headers["WARC-Profile"] = _REVISIT_PROFILE if is_revisit else None
        http_headers = serialize_headers(
            "HTTP/1.1 200 OK",
            {
                "Content-Type": row.get("http_content_type"),
                "Content-Length": len(payload),
            },
        )
        return serialize_gzip_record(
            headers, http_headers if is_revisit else http_headers + payload, self._level
        )

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        file_system, output_dir = _file_system(self._path)
        paths, remaining_bytes = [], 0
        with ExitStack() as stack:
            for record in (
                self._record(row) for batch in iterator for row in batch.to_pylist()
            ):
                if remaining_bytes <= 0:
                    stack.close()
                    file_system.create_dir(output_dir)
                    paths.append(f"{output_dir}/{uuid4().hex}.warc.gz.open")
                    file = stack.enter_context(
                        file_system.open_output_stream(paths[-1], None, _BUFFER_BYTES)
                    )
                    remaining_bytes = self._file_bytes
                remaining_bytes -= file.write(record)
        return WarcCommitMessage(paths)

    def commit(self, messages: list[WarcCommitMessage]) -> None:
        file_system, output_dir = _file_system(self._path)
        file_system.create_dir(output_dir)
        for path in (path for message in messages for path in message.paths):
            file_system.move(path, path.removesuffix(".open"))


class WarcSource(api.DataSource):
    """Data source for uncompressed or gzipped WARC files, with one row per record."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        return from_arrow_schema(WARC_SCHEMA)

    def reader(self, schema: StructType) -> WarcReader:
        pushdown_enabled = self.options.get("push_filters", "false").lower() == "true"
        return (PushdownWarcReader if pushdown_enabled else WarcReader)(
            schema.names, self.options
        )

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "Archives are only ever appended to; write to a new folder instead"
            )
        return WarcWriter(self.options)

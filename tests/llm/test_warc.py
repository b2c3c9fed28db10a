"""Test WARC I/O: round trips, third-party file layouts, filter pushdown and corrupt files."""

import gzip
import re

import pytest

from tests.comparing import assert_matches_sql, get_executed_plan, collect_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tillfare.llm import queries
from tillfare.llm.warc import archive_pages, parse_page_id, read_warc
from tillfare.llm.warc_format import serialize_headers, serialize_gzip_record

NESTED_RECORD = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n\r\n\r\n"


def make_pages_df(spark, rows, url="'http://example.org/' || doc_id"):
    return make_documents_df(spark, rows, clashing=True).selectExpr(
        "*", "doc_id AS page_id", "text AS html", f"{url} AS url"
    )


def read_archived_records(spark, archive_dir):
    columns = [
        parse_page_id("record_id"),
        "record_type",
        parse_page_id("refers_to"),
        "payload_bytes",
        "string(payload)",
    ]
    return collect_tuples(
        read_warc(spark, str(archive_dir), verify_digests=True).selectExpr(*columns)
    )


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive")
    archive_pages(
        make_pages_df(
            spark,
            [generate_text(page_id % 40, 30 + page_id % 40) for page_id in range(60)],
        ),
        str(archive_dir),
        file_bytes=5_000,
    )
    return str(archive_dir)


def test_edge_case_pages_round_trip(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, NESTED_RECORD]
    archive_pages(
        make_pages_df(
            spark, [*enumerate(texts), (20, "one"), (20, "one"), (None, "one")]
        ),
        str(tmp_path),
    )
    expected = [
        (n, "response", None, len((text or "").encode()), text or "")
        for n, text in enumerate(texts)
        if text != ""
    ]
    expected += [
        (1, "revisit", 0, 0, None),
        *[(20, "revisit", 5, 3, None)] * 2,
        (None, "response", None, 3, "one"),
    ]
    assert read_archived_records(spark, tmp_path) == sorted(expected, key=repr)
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
        for file in tmp_path.iterdir()
    )


def test_small_payloads_are_not_deduplicated_and_urls_cannot_inject_headers(
    spark, tmp_path
):
    archive_pages(
        make_pages_df(
            spark, ["abc", "abc", "abcd", "abcd"], url="'é\\r\\nWARC-Type: x'"
        ),
        str(tmp_path),
        min_revisit_bytes=4,
    )
    actual = collect_tuples(
        read_warc(spark, str(tmp_path), ["record_id", "record_type", "target_uri"])
    )
    assert [row[1:] for row in actual] == [
        (record_type, "é%0D%0AWARC-Type: x")
        for record_type in ["response"] * 3 + ["revisit"]
    ]


def test_empty_input_writes_empty_archive_and_incomplete_files_are_ignored(
    spark, tmp_path
):
    archive_pages(make_pages_df(spark, []), str(tmp_path / "new"))
    (tmp_path / "new" / "lost-task.warc.gz.open").write_bytes(
        gzip.compress(NESTED_RECORD.encode())
    )
    assert read_archived_records(spark, tmp_path / "new") == []


def test_files_are_split_without_losing_or_duplicating_records(
    spark, archive, configure
):
    expected = read_archived_records(spark, archive)
    configure({"spark.sql.files.maxPartitionBytes": "1500"})
    assert read_warc(spark, archive).rdd.getNumPartitions() > 12
    assert len(expected) == 60 and read_archived_records(spark, archive) == expected


@pytest.mark.parametrize(
    "condition",
    [
        "record_type = 'revisit' AND target_uri LIKE '%/4%'",
        "refers_to IS NULL AND payload_bytes BETWEEN 160 AND 250 AND http_status = 200",
        "refers_to NOT IN ('<urn:x-page:1>', '<urn:x-page:2>') AND NOT endswith(target_uri, '5')",
        "NOT refers_to <=> '<urn:x-page:1>' AND (length(payload) > 300 OR headers['warc-type'] = 'revisit')",
    ],
)
def test_filter_pushdown_matches_spark_filter(spark, archive, condition):
    pushdown_df = read_warc(spark, archive, where=condition)
    expected_df = read_warc(spark, archive).filter(condition)
    header_filter_pattern = re.compile(
        r"Filter .*(record_type|target_uri|refers_to|payload_bytes|http_status)#"
    )
    assert header_filter_pattern.search(
        get_executed_plan(expected_df)
    ) and not header_filter_pattern.search(get_executed_plan(pushdown_df))
    assert (
        collect_tuples(pushdown_df, "record_id")
        == collect_tuples(expected_df, "record_id")
        != []
    )


def test_dataframe_can_be_reused_with_different_filters(spark, archive):
    records_df = read_warc(spark, archive, where="http_status = 200")
    revisits_df, responses_df = (
        records_df.filter(f"record_type = '{record_type}'")
        for record_type in ("revisit", "response")
    )
    assert (
        revisits_df.count(),
        records_df.count(),
        revisits_df.union(responses_df).count(),
    ) == (20, 60, 60)


def test_filtered_or_pruned_payloads_are_not_decompressed(spark, tmp_path):
    corrupt_record = bytearray(
        serialize_gzip_record(
            {"WARC-Type": "resource"}, generate_text(1, 50_000).encode(), level=3
        )
    )
    # Deliberately corrupt the payload, well past the headers.
    corrupt_record[-2_000:-1_000] = bytes(1_000)
    (tmp_path / "a.warc.gz").write_bytes(
        corrupt_record
        + serialize_gzip_record({"WARC-Type": "metadata"}, b"wanted", level=3)
    )
    assert collect_tuples(
        read_warc(spark, str(tmp_path), where="record_type = 'metadata'"), "payload"
    ) == [(b"wanted",)]
    assert read_warc(spark, str(tmp_path), ["record_type"]).count() == 2
    with pytest.raises(Exception, match="a.warc.gz: The .* at offset 0"):
        read_warc(spark, str(tmp_path)).collect()


def test_reads_uncompressed_and_third_party_gzip_files(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "150"})
    blocks = [({"warc-type": "warcinfo", "X-Note": "folded"}, NESTED_RECORD.encode())]
    blocks.append(
        (
            {"WARC-Type": "response", "Content-Type": "application/http"},
            b"HTTP/1.0 404 No\r\nA: b\r\n\r\nbody",
        )
    )
    records = [
        serialize_headers("WARC/1.0", {**headers, "Content-Length": len(block)})
        + block
        + b"\r\n\r\n"
        for headers, block in blocks
    ]
    records[0] = records[0].replace(b"folded", b"folded\r\n\tline")
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    (tmp_path / "members.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    actual_df = read_warc(spark, str(tmp_path)).selectExpr(
        "headers['x-note']", "http_status", "string(payload)"
    )
    assert (
        collect_tuples(actual_df)
        == [("folded line", None, NESTED_RECORD)] * 3 + [(None, 404, "body")] * 3
    )
    assert (
        read_warc(spark, str(tmp_path), where="record_type = 'response'").count() == 3
    )


@pytest.mark.parametrize("fault", ["cut off", "does not match", "cannot be split"])
def test_corrupt_or_unsplittable_archives_fail_the_job(
    spark, tmp_path, configure, fault
):
    configure({"spark.sql.files.maxPartitionBytes": "60"})
    # These archives are deliberately corrupt or nested.
    content_by_fault = {
        "cut off": serialize_gzip_record({}, generate_text(1, 50).encode(), level=3)[
            :-30
        ],
        "does not match": serialize_gzip_record(
            {"WARC-Payload-Digest": "sha1:" + "A" * 32}, b"other", level=3
        ),
        "cannot be split": serialize_gzip_record(
            {}, bytes(99) + gzip.compress(NESTED_RECORD.encode()) * 3, level=0
        ),
    }
    (tmp_path / "bad.warc.gz").write_bytes(content_by_fault[fault])
    with pytest.raises(Exception, match=fault):
        read_warc(spark, str(tmp_path), verify_digests=True).coalesce(1).collect()


def test_query_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(
        queries.archive_round_trip(spark, medium_dir), medium_dir, "archived_pages"
    )

"""Test the versioned table store, scratch storage and CSV I/O."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.comparing import collect_tuples
from tillfare.errors import ConcurrentUpdateError
from tillfare.session import run_concurrently
from tillfare.sources import csv_files, files, scratch


def test_failed_update_commits_nothing(spark, store):
    with store.update() as txn:
        txn.replace("a", spark.range(1))
    with pytest.raises(ZeroDivisionError), store.update() as txn:
        txn.replace("a", spark.range(5))
        txn.replace("b", spark.range(5))
        assert (txn.read("a").count(), store.read("a").count()) == (5, 1)
        txn.notes["progress"] = 1 / 0
    after = store.snapshot()
    assert (after.version, after.read("a").count(), "b" in after, after.notes) == (
        1,
        1,
        False,
        {},
    )


def test_snapshot_is_isolated_from_table_overwrite(spark, store):
    with store.update() as txn:
        txn.replace("a", spark.range(2))
    before = store.snapshot()
    with store.update() as txn:
        txn.replace("a", txn.read("a").selectExpr("id + 10 AS id"))
    assert (collect_tuples(before.read("a")), collect_tuples(store.read("a"))) == (
        [(0,), (1,)],
        [(10,), (11,)],
    )
    assert store.superseded_folders() == before.folders("a")


def test_second_concurrent_commit_fails(store):
    with pytest.raises(
        ConcurrentUpdateError
    ), store.update() as slow_txn, store.update() as fast_txn:
        slow_txn.notes["winner"], fast_txn.notes["winner"] = "slow", "fast"
    assert store.snapshot().notes == {"winner": "fast"}


def test_snapshot_returns_latest_version(store):
    for version in range(1, 20):
        with store.update() as txn:
            txn.notes["count"] = txn.notes.get("count", 0) + 1
        assert (store.snapshot().version, store.snapshot().notes["count"]) == (
            version,
            version,
        )


def test_only_specified_partitions_are_replaced(spark, store):
    with store.update() as txn:
        txn.append("a", spark.range(6), "id % 3")
    before = store.snapshot()
    with store.update() as txn:
        txn.replace_partitions("a", spark.range(7, 8), "id % 3", {"1", "2"})
    after = store.snapshot()
    assert collect_tuples(after.read("a")) == [(0,), (3,), (7,)]
    assert after.partitions("a") == {"0", "1"} and after.folders(
        "a", {"0"}
    ) == before.folders("a", {"0"})
    assert store.superseded_folders() == []
    with pytest.raises(
        ValueError, match="outside the partitions being replaced: 0"
    ), store.update() as txn:
        txn.replace_partitions("a", spark.range(2), "id % 3", {"1"})


@pytest.mark.parametrize(("partition", "file_count"), [(None, 1), ("id % 2", 2)])
def test_compaction_preserves_rows_and_reduces_file_count(
    spark, store, partition, file_count
):
    for _ in range(2):
        with store.update() as txn:
            txn.append("a", spark.range(4), partition)
    before = store.snapshot()
    store.compact("a")
    after = store.snapshot()
    assert collect_tuples(after.read("a")) == collect_tuples(before.read("a"))
    assert (after.partitions("a"), len(after.read("a").inputFiles())) == (
        before.partitions("a"),
        file_count,
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = scratch.get_checkpoint_dir(spark).removeprefix("file:")
    assert all(
        checkpoint_dir in path
        for path in scratch.materialize(spark.range(3)).inputFiles()
    )
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_transaction_cleans_up_only_its_own_intermediate_files(spark, store):
    external_df = scratch.materialize(spark.range(3))
    with store.update() as txn:
        intermediate_df = txn.work.materialize(external_df)
        txn.replace("a", intermediate_df)
    assert not any(files.exists(spark, path) for path in intermediate_df.inputFiles())
    assert collect_tuples(store.read("a")) == collect_tuples(external_df)


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, lambda: "done") == [3, "done"]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: "done", lambda: 1 / 0)


def test_csv_round_trips_edge_case_values(spark, tmp_path):
    values = [None, "", " padded ", 'a "quote"', '"', "a,b", "x\ny", "x\r\ny", "x\ry"]
    values += ["back\\", "#", "a\0b", "é\t", "\ufeffx", "\uffff"]
    df = spark.createDataFrame(
        [(value, value) for value in values], "a string, b string"
    )
    output_dir = str(tmp_path / "new" / "folder")
    csv_files.write_csv(df, output_dir)
    assert collect_tuples(csv_files.read_csv(spark, output_dir)) == collect_tuples(df)


def test_staging_csv_is_read_by_position(spark, tmp_path):
    path = Path(tmp_path / "export.csv")
    path.write_bytes('\ufeffAny,Header\r\n"",\r\n 1 ,"two\nlines"\r\n'.encode())
    assert collect_tuples(csv_files.read_staging(spark, str(path), ["a", "b"])) == [
        (" 1 ", "two\nlines"),
        ("", None),
    ]


def test_headers_are_normalized_and_collisions_rejected(spark):
    df = spark.sql("SELECT 1, 2")
    assert csv_files.normalize_headers(df.toDF(" Month/Year ", "% Paid")).columns == [
        "month_year",
        "percent_paid",
    ]
    with pytest.raises(ValueError, match="a_b"):
        csv_files.normalize_headers(df.toDF("A B", "a/b"))

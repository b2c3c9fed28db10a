"""Test that streaming results are independent of arrival order, micro-batch boundaries and restarts."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from tests import awkward
from tests.awkward import add_parquet_file, load_date, line, order
from tests.comparing import assert_matches_sql, get_expected_rows, collect_tuples
from tillfare.plans.inbox.deliveries import ARCHIVE
from tillfare.sources import files
from tillfare.streaming import inbox, lines, mobility, orders
from tillfare.streaming.folder_jobs import JOB_NAMES, build_folder_job

# Job name -> (source tables, result reader, name of the reference SQL query).
JOBS = {
    "inbox-ingest": (["inbox_files"], inbox.ingested_files, "ingested_files"),
    "clean-lines": (
        ["stg_details"],
        lambda store: store.read(lines.VALID_LINES),
        "valid_lines",
    ),
    "order-upsert": (["stg_orders"], orders.current_orders, "newest_valid_orders"),
    "orphan-alerts": (
        ["stg_details", "stg_orders"],
        orders.overdue_lines,
        "overdue_lines",
    ),
    "category-sales": (
        ["stg_details"],
        lambda store: store.read(lines.CATEGORY_SALES),
        "monthly_category_sales",
    ),
    "customer-tiers": (["stg_details"], lines.current_customers, "customer_tiers"),
    "quality-monitor": (
        ["stg_details"],
        lambda store: store.read(lines.WEEKLY_QUALITY),
        "weekly_quality",
    ),
    "mobility-totals": (
        ["stg_mobility"],
        lambda store: store.read(mobility.MONTHLY_TOTALS),
        "current_monthly_totals",
    ),
}
NUM_BATCHES = 3


def write_input_batch(data_dir, tables, batch_index):
    """Write one batch of each table's shuffled rows as a new Parquet file."""
    for table in tables:
        rows = random.Random(5).sample(
            awkward.ROWS_BY_TABLE[table], k=len(awkward.ROWS_BY_TABLE[table])
        )
        add_parquet_file(data_dir, table, rows[batch_index::NUM_BATCHES])


@pytest.mark.parametrize("name", JOB_NAMES)
def test_out_of_order_input_across_restarts_matches_batch_result(
    awkward_dir, tmp_path, store, name
):
    tables, read_result, sql_name = JOBS[name]
    if "stg_orders" not in tables:
        add_parquet_file(tmp_path, "stg_orders", awkward.ORDERS)
    for batch_index in range(NUM_BATCHES):
        write_input_batch(tmp_path, tables, batch_index)
        build_folder_job(name, str(tmp_path), store).catch_up()
    assert store.snapshot().version == NUM_BATCHES
    assert_matches_sql(read_result(store), awkward_dir, sql_name)


@pytest.mark.parametrize("name", JOB_NAMES)
def test_exactly_once_with_failures_before_and_after_commit(
    awkward_dir, tmp_path, store, monkeypatch, name
):
    tables, read_result, sql_name = JOBS[name]
    original_create_text = files.create_text

    def fail(*_):
        raise InterruptedError

    def commit_then_fail(*args):
        original_create_text(*args)
        fail()

    if "stg_orders" not in tables:
        add_parquet_file(tmp_path, "stg_orders", awkward.ORDERS)
    write_input_batch(tmp_path, tables, 0)
    for failing_stub in (fail, commit_then_fail):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            patch.setattr(files, "create_text", failing_stub)
            build_folder_job(name, str(tmp_path), store).catch_up()
    for batch_index in range(1, NUM_BATCHES):
        write_input_batch(tmp_path, tables, batch_index)
    build_folder_job(name, str(tmp_path), store).catch_up()

    assert_matches_sql(read_result(store), awkward_dir, sql_name)
    if name == "clean-lines":
        validated_rows = get_expected_rows(awkward_dir, "judged_lines")
        invalid_rows = [
            (row["fault"], row["cells"])
            for row in validated_rows
            if row["fault"] and row["place"] == 1
        ]
        assert collect_tuples(store.read(lines.QUARANTINE)) == sorted(
            invalid_rows, key=repr
        )


def test_small_customer_update_does_not_rewrite_table(tmp_path, store):
    add_parquet_file(
        tmp_path,
        "stg_orders",
        [order(f"K-{n}000000", customer=f"Buyer {n}") for n in range(5)],
    )
    add_parquet_file(tmp_path, "stg_details", [line(f"K-{n}000000") for n in range(5)])
    before = (
        build_folder_job("customer-tiers", str(tmp_path), store).catch_up().snapshot()
    )
    add_parquet_file(tmp_path, "stg_details", [line("K-3000000", "5000")])
    after = (
        build_folder_job("customer-tiers", str(tmp_path), store).catch_up().snapshot()
    )
    assert after.folders(lines.CUSTOMERS) == before.folders(lines.CUSTOMERS)
    gold_customers_df = lines.current_customers(store).filter("customer_tier = 'Gold'")
    assert collect_tuples(gold_customers_df, "customer_name", "total_spend") == [
        ("Buyer 3", 5100)
    ]


def test_late_arriving_file_updates_load_metadata_of_staged_records(tmp_path, store):
    for file_id, load_day in ((9, 32), (1, 40), (5, 1)):
        add_parquet_file(
            tmp_path,
            "inbox_files",
            [
                (
                    file_id,
                    "orders",
                    "a.csv",
                    load_date(load_day),
                    awkward.ORDER_FILE + "\nragged",
                )
            ],
        )
        build_folder_job("inbox-ingest", str(tmp_path), store).catch_up()
    for df in (
        inbox.ingested_files(store),
        store.read("stg_orders"),
        store.read("ragged_records"),
    ):
        assert set(collect_tuples(df, "file_id", "loaded_date")) == {(1, load_date(1))}


def test_stream_fails_when_later_file_is_missing_column(spark, tmp_path, store):
    add_parquet_file(tmp_path, "stg_details", [line("A")])
    job = build_folder_job("clean-lines", str(tmp_path), store)
    table_path = str(tmp_path / "stg_details.parquet")
    spark.read.parquet(table_path).withColumnRenamed("profit", "gain").write.parquet(
        table_path, mode="append"
    )
    with pytest.raises(StreamingQueryException, match="lacks required columns: profit"):
        job.catch_up()
    assert store.snapshot().version == 0


def test_orphan_alert_fires_after_deadline_and_is_retracted_by_on_time_order(
    spark, tmp_path, store
):
    add_parquet_file(
        tmp_path, "stg_details", [line("A", loaded=1), line("B", loaded=1)]
    )
    add_parquet_file(tmp_path, "stg_orders", [])
    query = build_folder_job("orphan-alerts", str(tmp_path), store).start("1 second")
    try:
        query.processAllAvailable()
        assert [
            orders.overdue_lines(store, load_date(as_of_day)).count()
            for as_of_day in (8, 9)
        ] == [0, 2]
        add_parquet_file(
            tmp_path, "stg_orders", [order("a", loaded=8), order("b", loaded=9)]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_tuples(orders.overdue_lines(store)) == [
        ("B", load_date(1), 1, load_date(9))
    ]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_ingested_files_are_staged_and_archived_once(awkward_dir, store):
    build_folder_job("inbox-ingest", awkward_dir, store).catch_up()
    counts = {
        table: store.read(table).count()
        for table in ("stg_orders", "stg_details", "ragged_records")
    }
    assert counts == {"stg_orders": 5, "stg_details": 2, "ragged_records": 3}
    expected_files = {
        (name, text)
        for _, feed, name, _, text in awkward.FILES
        if feed in ("orders", "details")
    }
    assert collect_tuples(store.read(ARCHIVE), "file_name", "csv_text") == sorted(
        expected_files, key=repr
    )


def test_invalid_orders_are_quarantined(awkward_dir, store):
    build_folder_job("order-upsert", awkward_dir, store).catch_up()
    invalid_rows = [
        (row["fault"], row["cells"])
        for row in get_expected_rows(awkward_dir, "judged_orders")
        if row["fault"]
    ]
    assert collect_tuples(store.read(orders.QUARANTINE), "reason", "cells") == sorted(
        invalid_rows, key=repr
    )


def test_missing_table_raises_and_empty_table_returns_no_rows(tmp_path, store):
    with pytest.raises(FileNotFoundError, match="stg_details"):
        build_folder_job("clean-lines", str(tmp_path), store)
    (tmp_path / "stg_details.parquet").mkdir()
    assert (
        build_folder_job("clean-lines", str(tmp_path), store)
        .catch_up()
        .read(lines.VALID_LINES)
        .isEmpty()
    )

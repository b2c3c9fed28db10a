"""Tests that incremental loads give the same result however batches are split, interrupted or replayed."""

import pytest

from tests.awkward import add_parquet_file, load_date, line, order, write_data_dir
from tests.comparing import assert_matches_sql, get_executed_plan, collect_tuples
from tillfare.errors import ChangedBatchError, MissingColumnsError
from tillfare.operators import joins
from tillfare.operators.incremental import get_loaded_batches, filter_new_rows
from tillfare.plans.mobility import warehouse as mobility
from tillfare.plans.mobility.schema import read_reports
from tillfare.plans.retail import loads
from tillfare.plans.retail.schema import Staging, read_orders
from tillfare.sources.store import Snapshot

# Maps each job to (input reader, result reader, name of the reference SQL query).
JOBS = {
    loads.append_new_orders: (
        read_orders,
        lambda store: store.read(loads.ORDERS),
        "first_order_versions",
    ),
    loads.upsert_orders: (
        read_orders,
        lambda store: store.read(loads.ORDERS),
        "last_order_versions",
    ),
    loads.append_lines: (
        Staging.from_folder,
        lambda store: loads.received_lines(store.snapshot()),
        "received_lines",
    ),
    loads.refresh_monthly_kpi: (
        Staging.from_folder,
        lambda store: store.read(loads.KPI_BY_MONTH),
        "corrected_monthly_kpi",
    ),
    loads.log_loads: (
        Staging.from_folder,
        lambda store: store.read(loads.LOAD_LOG).drop("logged_at"),
        "batch_statistics",
    ),
    mobility.upsert_revisions: (
        read_reports,
        lambda store: store.read(mobility.CURRENT_REPORTS),
        "current_reports",
    ),
}


def filter_loaded_through(staged, last_day):
    condition = f"loaded_date <= DATE'{load_date(last_day)}'"
    if isinstance(staged, Staging):
        return Staging(staged.orders.filter(condition), staged.lines.filter(condition))
    return staged.filter(condition)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_load_is_atomic_and_idempotent(
    spark, awkward_dir, store, stop_before_publishing, job
):
    read_input, read_result, sql_name = JOBS[job]
    staged = read_input(spark, awkward_dir)
    job(filter_loaded_through(staged, 1), store)
    first_snapshot = store.snapshot()
    with stop_before_publishing():
        job(staged, store)
    assert store.snapshot() == first_snapshot

    job(staged, store)
    job(staged, store)
    assert store.snapshot().version == 2
    assert_matches_sql(read_result(store), awkward_dir, sql_name)


def test_upsert_merges_late_arriving_batches(spark, awkward_dir, store):
    orders_df = read_orders(spark, awkward_dir)
    loads.upsert_orders(orders_df.filter(f"loaded_date = DATE'{load_date(20)}'"), store)
    loads.upsert_orders(orders_df, store)
    assert_matches_sql(store.read(loads.ORDERS), awkward_dir, "last_order_versions")


def test_loads_lines_staged_after_same_day_orders(spark, awkward_dir, store):
    staging = Staging.from_folder(spark, awkward_dir)
    loads.append_lines(
        Staging(staging.orders, filter_loaded_through(staging.lines, 1)), store
    )
    assert get_loaded_batches(store.snapshot(), "stg_details") == {str(load_date(1))}
    loads.append_lines(staging, store)
    assert_matches_sql(
        loads.received_lines(store.snapshot()), awkward_dir, "received_lines"
    )


def test_refresh_rewrites_only_affected_month_partitions(spark, tmp_path, store):
    orders = [
        order("STAYS", "05-01-2023"),
        order("MOVES", "05-02-2023"),
        order("MOVES", "05-03-2023", loaded=2),
    ]
    lines = [
        line("STAYS", "10"),
        line("MOVES", "20"),
        line("STAYS", "10", loaded=2),
        line("MOVES", "5", loaded=2),
    ]
    staging = Staging.from_folder(
        spark, write_data_dir(tmp_path, stg_orders=orders, stg_details=lines)
    )
    loads.refresh_monthly_kpi(filter_loaded_through(staging, 1), store)
    before = store.snapshot()
    loads.refresh_monthly_kpi(staging, store)
    after = store.snapshot()

    assert collect_tuples(
        before.read(loads.KPI_BY_MONTH), "year_month", "total_sales"
    ) == [("2023-01", 10), ("2023-02", 20)]
    assert collect_tuples(
        after.read(loads.KPI_BY_MONTH), "year_month", "total_sales"
    ) == [("2023-01", 10), ("2023-03", 25)]
    for table in (loads.KPI_BY_MONTH, loads.ORDER_LEDGER):
        assert after.folders(table, {"2023-01"}) == before.folders(table, {"2023-01"})


def test_reports_without_a_key_are_quarantined(spark, awkward_dir, store):
    mobility.upsert_revisions(read_reports(spark, awkward_dir), store)
    counts_by_reason = dict(
        store.read(mobility.QUARANTINE).groupBy("reason").count().collect()
    )
    assert counts_by_reason == {"malformed_month": 5, "null_month": 4, "null_class": 2}


def test_small_batch_does_not_shuffle_large_table(spark, store, configure):
    with store.update() as transaction:
        transaction.append("large", spark.range(100_000))
    configure({"spark.sql.autoBroadcastJoinThreshold": "1000"})
    new_rows_df = filter_new_rows(
        store.snapshot(), "large", spark.range(99_998, 100_002), ["id"]
    )
    assert collect_tuples(new_rows_df) == [(100_000,), (100_001,)]
    assert "LeftSemi, BuildRight" in get_executed_plan(new_rows_df)


def test_rejects_changed_batch_but_accepts_rewritten_files(spark, tmp_path, store):
    def stage_and_load(dir_name, *orders):
        add_parquet_file(tmp_path / dir_name, "stg_orders", list(orders))
        loads.append_new_orders(read_orders(spark, str(tmp_path / dir_name)), store)

    stage_and_load("first", order("A"))
    for dir_name in ("first", "replaced"):
        with pytest.raises(ChangedBatchError, match=str(load_date(1))):
            stage_and_load(dir_name, order("B"), order("C", loaded=2))
    stage_and_load("restaged", order("A"), order("B", loaded=2))
    assert collect_tuples(store.read(loads.ORDERS), "order_id") == [("A",), ("B",)]


def test_missing_column_fails_load_before_batch_is_committed(spark, tmp_path, store):
    data_dir = write_data_dir(tmp_path)
    table_path = str(tmp_path / "stg_details.parquet")
    renamed_table = (
        spark.read.parquet(table_path).withColumnRenamed("profit", "gain").toArrow()
    )
    spark.createDataFrame(renamed_table).write.parquet(table_path, mode="append")
    with pytest.raises(Exception, match="lacks required columns: profit"):
        loads.append_lines(Staging.from_folder(spark, data_dir), store)
    assert store.snapshot().version == 0

    spark.createDataFrame(renamed_table).write.parquet(table_path, mode="overwrite")
    with pytest.raises(
        MissingColumnsError, match="stg_details lacks required columns: profit"
    ):
        Staging.from_folder(spark, data_dir)


@pytest.mark.parametrize("job", list(JOBS)[:4], ids=lambda job: job.__name__)
def test_daily_load_reads_only_affected_partitions(
    spark, tmp_path, store, monkeypatch, job
):
    orders = [order(f"K-{n}000000", f"05-0{n}-2023") for n in (1, 2, 3)] + [
        order("K-3000001", "06-03-2023", loaded=2)
    ]
    lines = [line(f"K-{n}000000") for n in (1, 2, 3)] + [
        line("K-1000009"),
        line("K-3000001", loaded=2),
    ]
    data_dir, (read_input, read_result, sql_name) = (
        write_data_dir(tmp_path, stg_orders=orders, stg_details=lines),
        JOBS[job],
    )
    job(filter_loaded_through(read_input(spark, data_dir), 1), store)

    original_folders = Snapshot.folders
    read_paths = []
    with monkeypatch.context() as patch:
        patch.setattr(
            Snapshot,
            "folders",
            lambda *args: read_paths.extend(original_folders(*args))
            or original_folders(*args),
        )
        job(read_input(spark, data_dir), store)
    assert read_paths and all("/part=3" in path for path in read_paths)
    assert_matches_sql(read_result(store), data_dir, sql_name)


def test_hot_key_in_pending_lines_is_salted(
    spark, tmp_path, store, no_broadcast, monkeypatch
):
    lines = [line("HUGE", str(amount)) for amount in range(30_000)]
    staging = Staging.from_folder(
        spark,
        write_data_dir(
            tmp_path, stg_orders=[order("HUGE", loaded=2)], stg_details=lines
        ),
    )
    original_hot_keys, detected = joins.hot_keys, []
    monkeypatch.setattr(
        joins,
        "hot_keys",
        lambda *args: detected.append(original_hot_keys(*args)) or detected[-1],
    )
    loads.append_lines(staging, store, runs=2)
    assert len(detected[-1]) == 1 and store.read(loads.BOOKED_LINES).count() == 30_000

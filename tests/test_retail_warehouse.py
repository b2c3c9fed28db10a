"""Test the side effects of the retail jobs: the tables they write and the views they publish."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tests.awkward import make_order_change, line, order, write_data_dir
from tests.comparing import (
    assert_matches_sql,
    get_executed_plan,
    get_scanned_tables,
    collect_tuples,
)
from tillfare.errors import DataQualityError, MissingColumnsError
from tillfare.operators.constraints import check_column_constraints, enforce_checks
from tillfare.plans.retail import (
    audits,
    changes,
    cleaning,
    layout,
    validation,
    warehouse,
)
from tillfare.plans.retail.export import export_dashboard
from tillfare.plans.retail.quarantine import reconcile_row_counts
from tillfare.plans.retail.schema import CLEANED_DETAILS, CLEANED_ORDERS, Staging
from tillfare.sources.scratch import Workspace
from tillfare.sources.tables import read_table

NOON = datetime(2025, 1, 1, 12)


@pytest.fixture
def staging(spark, awkward_dir):
    return Staging.from_folder(spark, awkward_dir)


@pytest.fixture
def stage(spark, tmp_path_factory):
    """Return a factory that builds staging tables from order and line rows."""

    def make_staging(orders, lines):
        data_dir = write_data_dir(
            tmp_path_factory.mktemp("staging"), stg_orders=orders, stg_details=lines
        )
        return Staging.from_folder(spark, data_dir)

    return make_staging


def test_rebuild_publishes_all_outputs_and_views_reflect_reloads(
    spark, staging, stage, awkward_dir, store, schema
):
    warehouse.rebuild(staging, store, schema, at=NOON)

    assert_matches_sql(
        store.read(warehouse.STAGING_AUDIT), awkward_dir, "staging_audit"
    )
    assert_matches_sql(
        store.read(warehouse.POST_LOAD_VALIDATION), awkward_dir, "post_load_validation"
    )
    for name, sql_name in {
        "quarantine": "left_out_rows",
        "vw_order_enriched": "enriched_lines",
        "vw_monthly_kpi": "monthly_kpi",
        "vw_customer_segments": "customer_segments",
        "vw_product_performance": "product_performance",
    }.items():
        assert_matches_sql(
            spark.table(f"{schema}.{name}").drop("detail_id"), awkward_dir, sql_name
        )
        assert spark.catalog.getTable(f"{schema}.{name}").description
    assert all(
        column.description
        for column in spark.catalog.listColumns(f"{schema}.cleaned_details")
    )
    assert set(
        collect_tuples(spark.table(f"{schema}.cleaned_orders"), "etl_loaded_at")
    ) == {(NOON,)}
    for ranked_view in ("vw_customer_segments", "vw_product_performance"):
        assert (
            get_scanned_tables(spark.table(f"{schema}.{ranked_view}")).count(
                "cleaned_details"
            )
            == 1
        )

    warehouse.load_clean_tables(stage([order("B")], [line("B", "42")]), store)
    for table in (warehouse.CLEANED_ORDERS, warehouse.CLEANED_DETAILS):
        table.publish(store.snapshot(), schema)
    assert collect_tuples(
        spark.table(f"{schema}.vw_monthly_kpi"), "year_month", "total_sales"
    ) == [("2023-01", 42)]


def test_failed_rebuild_keeps_audit_and_rerun_with_duplicates_succeeds(
    staging, awkward_dir, store, schema
):
    with pytest.raises(DataQualityError):
        warehouse.rebuild(staging, store, schema, strict=True)
    assert set(store.snapshot().tables) == {warehouse.STAGING_AUDIT}

    duplicated_staging = Staging(
        staging.orders.union(staging.orders),
        staging.lines.union(staging.lines).repartition(4),
    )
    assert_matches_sql(
        warehouse.rebuild(duplicated_staging, store, schema), awkward_dir, "kpi_summary"
    )


@pytest.mark.parametrize(
    ("bad_order", "bad_line", "rule"),
    [
        (order("B", "31-02-2023"), line("A"), "bad order date"),
        (order("B", city="c" * 101), line("A"), "overlong text"),
        (order("B"), line("A", "1" * 11), "oversized number"),
        (order("B"), line("A", quantity="2147483648"), "oversized number"),
        (order("B"), line("A", mode="m" * 31), "overlong text"),
    ],
)
def test_strict_load_fails_on_values_that_violate_schema(
    stage, store, bad_order, bad_line, rule
):
    with pytest.raises(DataQualityError) as exc_info:
        warehouse.load_clean_tables(
            stage([order("A"), bad_order], [bad_line]), store, strict=True
        )
    assert exc_info.value.violations == {rule: 1} and store.snapshot().version == 0


def test_strict_load_still_drops_blank_and_malformed_rows(stage, store):
    lines = [line("A"), line("A", "N/A"), line("A", quantity="0"), line("B")]
    warehouse.load_clean_tables(
        stage([order("A"), order("B", city="")], lines), store, strict=True
    )
    assert collect_tuples(store.read("cleaned_details"), "detail_id", "order_id") == [
        (1, "A")
    ]


def test_constraint_violation_leaves_existing_table_unchanged(
    stage, store, monkeypatch
):
    staging = stage([order("A")], [line("A")])
    warehouse.load_orders(staging.orders, store)
    duplicated_df = cleaning.clean_orders(staging.orders).union(
        cleaning.clean_orders(staging.orders)
    )
    monkeypatch.setattr(cleaning, "clean_orders", lambda staged_df: duplicated_df)
    with pytest.raises(DataQualityError, match="repeated order_id"):
        warehouse.load_clean_tables(staging, store)
    assert (
        store.read("cleaned_orders").count() == 1
        and "cleaned_details" not in store.snapshot()
    )


@pytest.mark.parametrize(
    ("step", "column", "value", "rule"),
    [
        ("clean_orders", "city", "repeat('c', 101)", "overlong city"),
        ("clean_lines", "category", "string(NULL)", "null category"),
    ],
)
def test_column_constraints_are_enforced_on_write(
    stage, store, monkeypatch, step, column, value, rule
):
    original_step = getattr(cleaning, step)
    invalid_exprs = (f"* EXCEPT ({column})", f"{value} AS {column}")
    monkeypatch.setattr(
        cleaning, step, lambda *dfs: original_step(*dfs).selectExpr(*invalid_exprs)
    )
    with pytest.raises(DataQualityError) as exc_info:
        warehouse.load_clean_tables(stage([order("A")], [line("A")]), store)
    assert exc_info.value.violations == {rule: 1} and store.snapshot().version == 0


def test_empty_staging_loads_as_empty_tables(spark, empty_dir, store):
    warehouse.load_clean_tables(Staging.from_folder(spark, empty_dir), store)
    assert (
        store.read("cleaned_orders").isEmpty()
        and store.read("cleaned_details").isEmpty()
    )


def test_row_count_reconciliation_detects_missing_row(spark, stage):
    staging = stage([order("A")], [line("A"), line("A")])
    empty_quarantine_df = spark.sql("SELECT '' AS table_name WHERE false")
    with pytest.raises(DataQualityError) as exc_info:
        enforce_checks(
            reconcile_row_counts(
                staging, staging.orders, staging.lines.distinct(), empty_quarantine_df
            )
        )
    assert exc_info.value.violations == {"rows of stg_details unaccounted for": 1}


def test_strict_join_fails_on_key_violations_and_joins_valid_input(staging, stage):
    with pytest.raises(DataQualityError):
        audits.many_to_one_join(staging, strict=True)
    valid_staging = stage(
        [order("A"), order("B"), order(None, city="Agra")],
        [line("A"), line("A"), line(None)],
    )
    joined_df = audits.many_to_one_join(valid_staging, strict=True)
    assert collect_tuples(joined_df, "order_id", "city") == [
        ("A", "Panaji"),
        ("A", "Panaji"),
        (None, "Agra"),
    ]


def test_export_assigns_consistent_detail_ids_across_tables(
    staging, awkward_dir, store
):
    export_dashboard(staging, store)
    snapshot = store.snapshot()
    shared_columns = (
        "detail_id",
        "order_id",
        "amount",
        "profit",
        "sub_category",
        "payment_mode",
    )
    lines_df = snapshot.read("retail_clean_lines")
    enriched_df = snapshot.read("retail_order_enriched")
    assert snapshot.version == 1 and collect_tuples(
        lines_df, *shared_columns
    ) == collect_tuples(enriched_df, *shared_columns)
    assert_matches_sql(
        snapshot.read("retail_customer_segments"), awkward_dir, "customer_segments"
    )


def test_clustered_layout_enables_pruning_and_shuffle_free_join(
    spark, staging, stage, tmp_path, schema, no_broadcast
):
    with Workspace(spark) as workspace:
        for source in (stage([order("OLD")], [line("OLD")]), staging):
            clean_dfs = warehouse.build_clean_tables(source, workspace)
            orders_df, lines_df = map(
                spark.table,
                layout.write_clustered_tables(*clean_dfs, str(tmp_path), schema),
            )
        for stored_df, expected_df in zip((orders_df, lines_df), clean_dfs):
            assert collect_tuples(stored_df, *expected_df.columns) == collect_tuples(
                expected_df
            )

    filtered_df = lines_df.filter("year_month = '2018-12' AND category = 'Furniture'")
    assert "InMemoryFileIndex(1 paths)" in get_executed_plan(filtered_df)
    assert "EqualTo(category,Furniture)" in get_executed_plan(filtered_df)
    assert "Exchange" not in get_executed_plan(lines_df.join(orders_df, "order_id"))
    for path in tmp_path.glob("*/clustered_details/*/*.parquet"):
        categories = pq.ParquetFile(path).read()["category"].to_pylist()
        assert categories == sorted(categories)


def test_cascade_delete_preserves_detail_ids_and_is_idempotent(
    spark, staging, awkward_dir, store
):
    warehouse.load_clean_tables(staging, store)
    expected = collect_tuples(store.read("cleaned_details").filter("order_id <> 'A-2'"))
    for _ in range(2):
        changes.cascade_delete(store, read_table(spark, awkward_dir, "order_changes"))
        assert collect_tuples(store.read("cleaned_details")) == expected


def test_cascade_rekey_records_reason_for_each_rejection(
    spark, staging, awkward_dir, store
):
    warehouse.load_clean_tables(staging, store)
    details_before = collect_tuples(
        store.read("cleaned_details"), "detail_id", "amount"
    )
    changes.cascade_rekey(
        store, read_table(spark, awkward_dir, "order_changes").filter("change_id < 18")
    )

    assert collect_tuples(store.read(changes.ACCEPTED_REKEYS)) == [
        ("A-1", "R-1"),
        ("A-6", "R-6"),
    ]
    assert dict(
        collect_tuples(store.read(changes.REJECTED_REKEYS), "change_id", "reason")
    ) == {
        7: "superseded",
        8: "superseded",
        10: "malformed",
        11: "id_taken",
        12: "id_contested",
        13: "id_contested",
        15: "unknown_order",
        16: "malformed",
        17: "malformed",
    }
    assert (
        collect_tuples(store.read("cleaned_details"), "detail_id", "amount")
        == details_before
    )
    validation.enforce_keys(store.read("cleaned_orders"), store.read("cleaned_details"))
    enforce_checks(
        *(
            check_column_constraints(store.read(table.name), table)
            for table in (CLEANED_ORDERS, CLEANED_DETAILS)
        )
    )


def test_staging_rejects_missing_column(staging):
    with pytest.raises(
        MissingColumnsError, match="stg_details lacks required columns: profit"
    ):
        Staging(staging.orders, staging.lines.drop("profit"))


def test_apply_changes_is_idempotent_after_interruption(
    spark, tmp_path, store, stop_before_publishing
):
    change_requests = [
        make_order_change(1, "rekey", "A", "B"),
        make_order_change(2, "rekey", "B", "C"),
        make_order_change(3, "delete", "X"),
        make_order_change(4, "rekey", "Y", "X"),
    ]
    tables = {
        "stg_orders": list(map(order, "AXY")),
        "stg_details": list(map(line, "AXY")),
        "order_changes": change_requests,
    }
    data_dir = write_data_dir(tmp_path, **tables)
    for _ in range(2):
        warehouse.load_clean_tables(Staging.from_folder(spark, data_dir), store)
        with stop_before_publishing():
            changes.apply_changes(store, read_table(spark, data_dir, "order_changes"))
        for _ in range(2):
            changes.apply_changes(store, read_table(spark, data_dir, "order_changes"))
            for table in ("cleaned_orders", "cleaned_details"):
                assert collect_tuples(store.read(table), "order_id") == [("B",), ("X",)]


def test_view_joins_spread_skewed_order_across_tasks(
    spark, stage, store, tmp_path, schema, no_broadcast, configure
):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "8"}
    )
    lines = [line(f"K-{n % 500 if n % 3 else 0}", str(n)) for n in range(60_000)]
    warehouse.load_clean_tables(
        stage([order(f"K-{n}") for n in range(500)], lines), store
    )
    warehouse.publish(store.snapshot(), schema)
    layout.write_clustered_tables(
        store.read("cleaned_orders"),
        store.read("cleaned_details"),
        str(tmp_path),
        schema,
    )
    for view in ("vw_order_enriched", "vw_clustered_order_lines"):
        task_counts_df = (
            spark.table(f"{schema}.{view}")
            .selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
        )
        sizes = [size for _, size in task_counts_df.collect()]
        assert sum(sizes) == 60_000 and len(sizes) >= 8 and max(sizes) < 12_000
    assert "Exchange hashpartitioning" not in get_executed_plan(
        spark.table(f"{schema}.vw_clustered_order_lines")
    )


def test_csv_is_parsed_only_once(spark, tmp_path, store, schema):
    row_by_path = {
        tmp_path / "orders.csv": order("A"),
        tmp_path / "lines.csv": line("A"),
    }
    for path, row in row_by_path.items():
        path.write_text("header\n" + ",".join(row[:-1]))
    staging = Staging.from_csv(
        spark, *map(str, row_by_path), line_breaks_in_cells=False
    )
    for path in row_by_path:
        path.write_text("no longer readable\n")
    assert (
        dict(warehouse.rebuild(staging, store, schema).collect())["Total Sales"]
        == "100.00"
    )

"""Tests that the large-table code paths of retail jobs limit shuffles, balance tasks and return exact results."""

import pytest
from pyspark.sql import DataFrameWriter

from tests import awkward
from tests.awkward import line, order
from tests.comparing import assert_matches_sql, collect_tuples
from tillfare.operators.dedupe import count_duplicates
from tillfare.operators.joins import TASK_COLUMN, Placement
from tillfare.plans.retail import (
    audits,
    cleaning,
    export,
    loads,
    queries,
    views,
    warehouse,
)
from tillfare.plans.retail.schema import LINE_COLUMNS, Staging

pytestmark = pytest.mark.usefixtures("no_broadcast")


@pytest.fixture(scope="module")
def lopsided_dir(tmp_path_factory):
    """Write the edge-case rows plus a hot order with many versions, a heavily duplicated line and later duplicates."""
    orders = [order(f"K-{n * 5_000}", loaded=1 + n % 3) for n in range(900)]
    orders += [
        order(" huge" if n % 2 else "HUGE", customer=f"Guest {n}", loaded=2)
        for n in range(20_000)
    ]
    lines = [
        line(f"K-{n % 1_000 * 5_000}", str(n % 7_000), loaded=1 + n % 3)
        for n in range(10_000)
    ]
    lines += [
        line("huge " if n % 2 else "HUGE", str(n % 16_000), loaded=1 + n % 3 * 10)
        for n in range(20_000)
    ]
    lines += [line("K-0", loaded=1 + n % 3) for n in range(20_000)]
    # Synthetic values that would collide if columns were simply concatenated with a control character.
    lines += [
        line("K-0", product=product)
        for product in (("A\x1fB", "C"), ("A", "B\x1fC"), (None, "A"), ("A", None))
    ]
    extra_rows = {"stg_orders": orders, "stg_details": lines}
    tables = {
        name: [*awkward.ROWS_BY_TABLE[name], *rows] for name, rows in extra_rows.items()
    }
    return awkward.write_data_dir(tmp_path_factory.mktemp("lopsided"), **tables)


@pytest.fixture
def staging(spark, lopsided_dir):
    return Staging.from_folder(spark, lopsided_dir)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan()


def find_plan_nodes(plan, node_name):
    """Return all nodes with the given name in a non-adaptive physical plan."""
    children = plan.children()
    matches = [
        node
        for i in range(children.size())
        for node in find_plan_nodes(children.apply(i), node_name)
    ]
    return [plan, *matches] if plan.nodeName() == node_name else matches


@pytest.fixture
def plans_writing(monkeypatch):
    """Record all writes and return a function that lists the physical plans of the writes to a given table."""
    original_save = DataFrameWriter.save
    plans_by_path = {}

    def record_and_save(writer, path, *args, **kwargs):
        plans_by_path[path] = get_physical_plan(writer._df).toString()
        original_save(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "save", record_and_save)
    return lambda table: [
        plan for path, plan in plans_by_path.items() if f"/{table}/" in path
    ]


def test_count_duplicates_with_placement_is_exact_and_preaggregates_hot_rows(
    staging, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    counts_df = count_duplicates(
        staging.lines, LINE_COLUMNS, Placement.plan(staging.lines, "order_id", "amount")
    ).drop(TASK_COLUMN)
    assert collect_tuples(counts_df) == collect_tuples(
        count_duplicates(staging.lines, LINE_COLUMNS)
    )
    shuffle_records = [
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in find_plan_nodes(get_physical_plan(counts_df), "Exchange")
    ]
    assert 30_000 < sum(shuffle_records) < 31_000


def test_append_lines_reuses_deduplication_partitioning(
    staging, lopsided_dir, store, plans_writing
):
    loads.append_lines(staging, store, runs=2)
    assert_matches_sql(
        loads.received_lines(store.snapshot()), lopsided_dir, "received_lines"
    )
    # Apart from the placement, the only shuffle pre-aggregates the heavily duplicated line in the first run.
    assert [
        plan.count("Exchange hashpartitioning")
        for plan in plans_writing(loads.BOOKED_LINES)
    ] == [1, 0]
    assert store.read(loads.BOOKED_LINES).filter("booked_date IS NULL").isEmpty()


def drop_skewed_key(staging):
    return Staging(staging.orders, staging.lines.filter("order_id <> 'K-0'"))


def test_rebuild_validates_and_deduplicates_lines_in_same_stage(
    staging, lopsided_dir, store, schema
):
    assert_matches_sql(
        warehouse.rebuild(staging, store, schema), lopsided_dir, "kpi_summary"
    )
    assert_matches_sql(store.read("quarantine"), lopsided_dir, "left_out_rows")
    validated_df = cleaning.validate_lines(
        drop_skewed_key(staging).lines, store.read("cleaned_orders")
    )
    assert get_physical_plan(validated_df).toString().count("Exchange") == 2


def test_export_joins_lines_to_orders_only_once(
    staging, lopsided_dir, store, plans_writing
):
    assert_matches_sql(
        export.export_dashboard(staging, store), lopsided_dir, "export_reconciliation"
    )
    assert_matches_sql(
        store.read(export.ENRICHED).drop("detail_id"), lopsided_dir, "enriched_lines"
    )
    assert_matches_sql(store.read(export.MONTHS), lopsided_dir, "monthly_kpi")
    assert_matches_sql(store.read(export.PRODUCTS), lopsided_dir, "product_performance")
    lines_df = store.read(export.LINES)
    assert (
        views.compute_product_totals(lines_df).dtypes
        == views.PRODUCT_TOTALS.over(lines=lines_df).dtypes
    )
    assert [plan.count("SortMergeJoin") for plan in plans_writing(export.ENRICHED)] == [
        0
    ]


def test_scenario_job_cleans_lines_in_one_shuffle(spark, staging, lopsided_dir):
    assert_matches_sql(
        queries.scenario_job(spark, lopsided_dir), lopsided_dir, "inventory_summary"
    )
    # Lines are shuffled once. Orders are shuffled twice: to deduplicate them and to join them to the lines.
    order_lines_df = cleaning.order_lines(drop_skewed_key(staging), "order_date")
    assert get_physical_plan(order_lines_df).toString().count("Exchange") == 3


@pytest.mark.parametrize("line_count", [100_000, 400_000])
def test_audit_rows_per_task_stay_bounded_as_table_grows(
    spark, awkward_dir, configure, line_count
):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m",
        }
    )
    lines_df = spark.range(line_count, numPartitions=1).selectExpr(
        *[f"string(id) AS {column}" for column in LINE_COLUMNS]
    )
    audit_df = audits.staging_audit(
        Staging(Staging.from_folder(spark, awkward_dir).orders, lines_df)
    )
    assert ("stg_details", "total_rows", line_count) in collect_tuples(audit_df)
    aggregate_nodes = find_plan_nodes(get_physical_plan(audit_df), "HashAggregate")
    rows_per_task = [
        node.metrics().apply("numOutputRows").value()
        / node.execute().getNumPartitions()
        for node in aggregate_nodes
    ]
    assert 0 < max(rows_per_task) <= 20_000

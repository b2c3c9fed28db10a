"""Test that publishing a table replaces any catalog object of the same name, and that views reflect table reloads."""

import pytest

from tests.awkward import line, order, make_report, write_data_dir
from tests.comparing import collect_tuples
from tillfare.plans.mobility import queries as mobility
from tillfare.plans.retail import queries as retail
from tillfare.sources.catalog import PREVIEW_SCHEMA, Field, Table

TABLE = Table("things", "Some things", (Field("id", "bigint", "Numbers the things"),))
EXISTING_OBJECT_DDL = {
    "managed": "TABLE {name} USING parquet AS SELECT 'x' AS id, 1 AS legacy",
    "partitioned": "TABLE {name} USING parquet PARTITIONED BY (legacy) AS SELECT 'x' AS id, 1 AS legacy",
    "external": "TABLE {name} USING csv LOCATION '{folder}' AS SELECT 'x' AS id",
    "uncommented": "TABLE {name} USING parquet COMMENT 'Some things' LOCATION '{folder}' AS SELECT 1L AS id",
    "view": "VIEW {name} AS SELECT 'x' AS id",
}


@pytest.mark.parametrize("predecessor", EXISTING_OBJECT_DDL)
def test_publish_replaces_existing_definition_without_deleting_data_files(
    spark, store, schema, tmp_path, predecessor
):
    table_name = f"{schema}.things"
    spark.sql(f"CREATE SCHEMA {schema} LOCATION '{tmp_path}/schema'")
    spark.sql(
        "CREATE "
        + EXISTING_OBJECT_DDL[predecessor].format(
            name=table_name, folder=tmp_path / "old"
        )
    )
    with store.update() as transaction:
        transaction.replace("things", spark.range(2))
    data_files = {path.name for path in tmp_path.rglob("part-*")}

    TABLE.publish(store.snapshot(), schema)
    assert [column[:3] for column in spark.catalog.listColumns(table_name)] == [
        ("id", "Numbers the things", "bigint")
    ]
    assert spark.catalog.getTable(
        table_name
    ).description == "Some things" and collect_tuples(spark.table(table_name)) == [
        (0,),
        (1,),
    ]

    spark.sql(f"ALTER TABLE {table_name} SET TBLPROPERTIES (marked = true)")
    TABLE.publish(store.snapshot(), schema)
    assert collect_tuples(spark.sql(f"SHOW TBLPROPERTIES {table_name}")) == [
        ("marked", "true")
    ]
    spark.sql(f"DROP TABLE {table_name}")
    assert {path.name for path in tmp_path.rglob("part-*")} == data_files


def test_views_reflect_reloaded_table_without_republishing(spark, tmp_path):
    def write_staging_tables(metric_value):
        tables = {"stg_orders": [order("A")], "stg_details": [line("A", metric_value)]}
        return write_data_dir(
            tmp_path / metric_value,
            **tables,
            stg_mobility=[make_report("2023-01", "Cab", metric_value)],
        )

    views = {
        retail.order_enriched: ("vw_order_enriched", "amount"),
        retail.monthly_kpi: ("vw_monthly_kpi", "total_sales"),
        retail.customer_segments: ("vw_customer_segments", "total_spend"),
        retail.product_performance: ("vw_product_performance", "total_sales"),
        mobility.productivity_kpis: (
            mobility.reports.PRODUCTIVITY.name,
            "trips_per_day",
        ),
        mobility.monthly_dashboard: (
            mobility.reports.MONTHLY_DASHBOARD.name,
            "total_trips",
        ),
    }
    initial_dir = write_staging_tables("10")
    updated_dir = write_staging_tables("42")
    for query, (_, column) in views.items():
        assert collect_tuples(query(spark, initial_dir), column) == [(10,)]
    retail.clean_lines(spark, updated_dir)
    mobility.warehouse_load(spark, updated_dir)
    for view, column in views.values():
        assert collect_tuples(spark.table(f"{PREVIEW_SCHEMA}.{view}"), column) == [
            (42,)
        ]
        assert spark.catalog.getTable(f"{PREVIEW_SCHEMA}.{view}").description

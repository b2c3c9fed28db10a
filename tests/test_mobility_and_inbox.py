"""Tests of the tables, views and metadata that the mobility and inbox jobs write besides their returned results."""

import pytest

from tests import awkward
from tests.comparing import assert_matches_sql, get_expected_rows, collect_tuples
from tillfare.errors import DataQualityError, MissingColumnsError
from tillfare.plans.inbox import mobility_files, retail_staging
from tillfare.plans.inbox.files import read_inbox
from tillfare.plans.inbox.queries import clean_mobility_files
from tillfare.plans.mobility import capacity, cleaning, queries, warehouse
from tillfare.plans.mobility.schema import COLUMNS, read_reports


@pytest.fixture
def staged(spark, awkward_dir):
    return read_reports(spark, awkward_dir)


def test_rebuild_saves_every_stage_and_can_be_rerun(
    spark, staged, awkward_dir, store, schema
):
    warehouse.rebuild_warehouse(staged.limit(3), store, schema)
    warehouse.rebuild_warehouse(staged, store, schema)

    snapshot = store.snapshot()
    for table, sql_name in {
        warehouse.RAW_PROFILE: "raw_profile",
        warehouse.CLEANED_PROFILE: "panel_profile",
        warehouse.RECORDS_BY_CLASS: "records_by_class",
    }.items():
        assert_matches_sql(snapshot.read(table), awkward_dir, sql_name)
    for view, sql_name in {
        "vw_monthly_mobility": "monthly_panel",
        "vw_mobility_kpis": "report_productivity",
        "vw_monthly_dashboard": "monthly_dashboard",
    }.items():
        assert_matches_sql(spark.table(f"{schema}.{view}"), awkward_dir, sql_name)

    rows_written = len(get_expected_rows(awkward_dir, "monthly_panel"))
    assert snapshot.notes[warehouse.CLEANING_REPORT] == {
        "rows_read": len(awkward.REPORTS),
        "rows_quarantined": 5,
        "duplicates_removed": len(awkward.REPORTS) - 5 - rows_written,
        "rows_written": rows_written,
    }
    quarantined_months = {
        row.cells[0] for row in snapshot.read(warehouse.QUARANTINE).collect()
    }
    assert quarantined_months == {
        "2024-13",
        "2024-0",
        "Total",
        " 2024-01",
        "2024-01-01",
    }
    assert all(
        path.endswith(".csv")
        for path in snapshot.read(warehouse.CLEANED_CSV).inputFiles()
    )
    assert snapshot.notes[warehouse.COLUMN_TYPES]["trips_per_day"] == "bigint"
    assert snapshot.read(warehouse.SAMPLE_ROWS).count() == 5


def test_strict_cleaning_fails_on_malformed_month(spark, awkward_dir):
    with pytest.raises(DataQualityError, match=r"malformed month \(5\)"):
        queries.clean_monthly(spark, awkward_dir, strict=True)


def test_panel_overview_matches_profile(spark, awkward_dir):
    columns = ("column_name", "total_rows", "null_count")
    expected = [
        tuple(row[column] for column in columns)
        for row in get_expected_rows(awkward_dir, "panel_profile")
    ]
    assert collect_tuples(
        queries.panel_overview(spark, awkward_dir), *columns
    ) == sorted(expected, key=repr)


def test_scenario_input_accounts_for_every_report(staged, store):
    panel_df = cleaning.clean_monthly(staged)
    with store.update() as transaction:
        valid_df = capacity.write_scenario_input(transaction, panel_df)
    excluded_df = store.read(capacity.EXCLUDED_REPORTS)
    assert valid_df.count() + excluded_df.count() == panel_df.count()
    assert collect_tuples(
        excluded_df.filter("license_class = 'Revised'"), "reason", "trips_per_day"
    ) == [
        ("negative_trips", -40),
        ("null_critical_field", None),
        *[("repeated_key", trips) for trips in (10, 20, 20, 30, 30)],
    ]


def test_scenario_input_raises_on_missing_columns_and_strict_violations(staged, store):
    panel_df = cleaning.clean_monthly(staged)
    with pytest.raises(
        MissingColumnsError, match="unique_drivers"
    ), store.update() as transaction:
        capacity.write_scenario_input(transaction, panel_df.drop("unique_drivers"))
    with pytest.raises(
        DataQualityError, match="null trips_per_day.*repeated month_year"
    ), store.update() as transaction:
        capacity.write_scenario_input(transaction, panel_df, strict=True)


def test_staging_load_counts_rows_and_quarantines_ragged_records(
    spark, awkward_dir, store, schema
):
    for _ in range(2):
        counts = retail_staging.load_staging(
            read_inbox(spark, awkward_dir), store, schema
        )
        assert counts == {"stg_orders": 8, "stg_details": 2}
    assert collect_tuples(
        spark.table(f"{schema}.stg_orders").filter("file_id = 7"),
        "customer_name",
        "state",
        "city",
    ) == [
        ("3", "4", "5"),
        ('Rao, "Asha"\r\nJr', None, ""),
        (None, None, None),
    ]
    ragged_df = store.read(retail_staging.RAGGED_RECORDS).filter("file_id <> 2")
    assert collect_tuples(ragged_df, "file_id", "cells") == [
        (4, ["B-1", *"1234567"]),
        (7, [" "]),
        (7, ["B-2", "short"]),
    ]


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_inbox_reports_are_cleaned_like_staged_reports(
    spark, request, folder, tmp_path
):
    data_dir = request.getfixturevalue(folder)
    records = get_expected_rows(data_dir, "delivered_report_cells")
    staged_rows = [
        (*map(row["cells"].get, COLUMNS), row["loaded_date"]) for row in records
    ]
    awkward.add_parquet_file(tmp_path, "stg_mobility", staged_rows)
    assert records
    assert_matches_sql(
        clean_mobility_files(spark, data_dir), str(tmp_path), "monthly_panel"
    )


def test_invalid_mobility_files_and_records_are_quarantined(spark, awkward_dir, store):
    assert (
        mobility_files.clean_files(read_inbox(spark, awkward_dir), store).count() == 5
    )
    rejection_reasons = dict(
        collect_tuples(store.read(mobility_files.REJECTED_FILES), "file_id", "reason")
    )
    assert rejection_reasons == {
        12: "collision",
        13: "missing_columns",
        14: "empty",
        15: "empty",
    }
    assert collect_tuples(
        store.read(mobility_files.RAGGED_RECORDS), "file_id", "record_number"
    ) == [(10, 8), (11, 8)]
    assert collect_tuples(store.read(warehouse.QUARANTINE), "file_id") == [(10,), (11,)]


def test_single_value_can_determine_inferred_column_type(
    spark, tmp_path, store, schema
):
    reports = [
        awkward.make_report("2023-01", "NA", " 7", unique_drivers="1"),
        awkward.make_report("x", "Cab", "+8", unique_drivers="n/a"),
    ]
    data_dir = awkward.write_data_dir(tmp_path, stg_mobility=reports * 2)
    warehouse.load_with_inferred_schema(read_reports(spark, data_dir), store, schema)
    stored_df = spark.table(f"{schema}.raw_reports")
    rows = collect_tuples(stored_df, "license_class", "trips_per_day", "unique_drivers")
    assert rows == [("Cab", 8, None)] * 2 + [(None, 7, 1.0)] * 2
    expected_types = {
        row["column_name"]: row["inferred_type"].replace("integer", "bigint")
        for row in get_expected_rows(data_dir, "raw_profile")
    }
    assert (
        dict(stored_df.dtypes)
        == store.snapshot().notes["column_types"]
        == expected_types | {"loaded_date": "date"}
    )
    assert store.snapshot().notes["shape"] == {"rows": 4, "columns": 15}

    def group_values_by_type(row):
        return row.loaded_date, *(
            [row[column] for column in COLUMNS if expected_types[column] == dtype]
            for dtype in ("string", "bigint", "double")
        )

    assert collect_tuples(queries.inferred_load(spark, data_dir)) == sorted(
        map(group_values_by_type, stored_df.collect()), key=repr
    )

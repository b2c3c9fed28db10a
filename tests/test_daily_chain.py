"""Test that the daily load produces correct monthly KPIs after every run, regardless of file arrival order."""

from decimal import Decimal

import pytest

from tests.awkward import (
    LINE_HEADER,
    ORDER_HEADER,
    add_parquet_file,
    load_date,
    line,
    order,
)
from tests.comparing import assert_matches_sql, collect_tuples
from tillfare.plans.inbox import daily_load
from tillfare.plans.inbox.files import read_inbox
from tillfare.plans.retail import loads


def make_inbox_file(file_id, file_name, load_day, *rows):
    feed, header = (
        ("orders", ORDER_HEADER)
        if file_name.startswith("orders")
        else ("details", LINE_HEADER)
    )
    return (
        file_id,
        feed,
        file_name,
        load_date(load_day),
        "\n".join([header, *(",".join(row[:-1]) for row in rows)]),
    )


MARCH_ORDER = order("MOVES", "05-03-2023")
INBOX_BATCHES = [
    [
        make_inbox_file(
            1,
            "lines-1",
            2,
            line("MOVES", "10"),
            line("SPOILT", "20"),
            line("LATE", "40"),
            line("BAD", "x"),
            ("cut", 0),
        ),
        make_inbox_file(
            2,
            "orders-1",
            5,
            order("MOVES", "05-01-2023"),
            order("SPOILT", "05-02-2023"),
        ),
        make_inbox_file(3, "orders-2", 9, MARCH_ORDER),
    ],
    [
        # These late-arriving files make the March version the older one and put an unparseable row
        # first in the day 5 batch.
        make_inbox_file(4, "orders-2", 1, MARCH_ORDER),
        make_inbox_file(
            5, "orders-3", 5, order("SPOILT", "00-02-2023"), order("LATE", "05-04-2023")
        ),
        make_inbox_file(6, "lines-2", 1, line("MOVES", "10"), line("MOVES", "1")),
    ],
]


@pytest.mark.parametrize(
    "arrivals", [INBOX_BATCHES, INBOX_BATCHES[::-1]], ids=["in order", "reversed"]
)
def test_monthly_kpis_are_correct_after_every_run(spark, tmp_path, store, arrivals):
    for files in arrivals:
        add_parquet_file(tmp_path, "inbox_files", files)
        daily_load.load_deliveries(read_inbox(spark, str(tmp_path)), store)
        assert_matches_sql(
            store.read(loads.KPI_BY_MONTH), str(tmp_path), "delivered_monthly_kpi"
        )

    assert collect_tuples(
        store.read(loads.KPI_BY_MONTH), "year_month", "total_sales"
    ) == [("2023-01", 11), ("2023-04", 40)]
    assert collect_tuples(store.read(loads.ORDERS), "order_id") == [
        ("LATE",),
        ("MOVES",),
    ]
    assert collect_tuples(store.read(loads.BOOKED_LINES), "order_id") == [
        ("LATE",),
        ("MOVES",),
        ("MOVES",),
    ]
    assert collect_tuples(store.read(loads.WAITING_LINES), "order_id") == [("SPOILT",)]


def test_load_is_idempotent_after_failure_and_logs_run_once(
    spark, tmp_path, store, stop_before_publishing
):
    add_parquet_file(tmp_path, "inbox_files", INBOX_BATCHES[0])
    inbox_df = read_inbox(spark, str(tmp_path))
    with stop_before_publishing():
        daily_load.load_deliveries(inbox_df, store)
    for _ in range(2):
        daily_load.load_deliveries(inbox_df, store)

    assert store.snapshot().version == 1
    assert collect_tuples(store.read(daily_load.RUN_LOG).drop("logged_at")) == [
        (1, 3, 3, 3, 4, 1, 1, Decimal("25.00"))
    ]
    assert collect_tuples(
        store.read(daily_load.REJECTED_ROWS), "table_name", "reason"
    ) == [("stg_details", "bad_number")]

"""Test the physical plan properties that determine whether a query scales."""

import re

import pytest

from tillfare.plans.inbox import queries as inbox
from tillfare.plans.mobility import queries as mobility
from tillfare.plans.retail import queries as retail


@pytest.fixture
def plan_of(spark, small_dir, no_broadcast, configure):
    """Return a function that gets a query's initial physical plan, with auto-broadcast off to simulate large data."""
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    return (
        lambda query: query(spark, small_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


# Queries over scenario runs need one extra shuffle for the small runs table. Retail planning queries
# start from checkpointed aggregates per product and month, and views start from the stored tables.
@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (retail.bad_line_numbers, 0),
        (inbox.header_audit, 0),
        (inbox.mobility_previews, 0),
        (retail.many_to_one_join, 1),
        (retail.headline_kpis, 3),
        (retail.top_customers, 4),
        (retail.monthly_kpi, 4),
        (retail.demand_profile, 1),
        (retail.policy_comparison, 1 + 1),
        (mobility.productivity_kpis, 0),
        (mobility.demand_forecast, 2),
        (mobility.shortfall_risk, 2 + 1),
    ],
    ids=lambda value: getattr(value, "__name__", None),
)
def test_queries_avoid_extra_shuffles_and_expensive_operators(plan_of, query, shuffles):
    plan = plan_of(query)
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow|Expand", plan
    )


@pytest.mark.parametrize(
    ("query", "read"),
    [
        (retail.bad_order_dates, ["order_id:string,order_date:string"]),
        (retail.many_to_one_join, ["order_id:string", "order_id:string"]),
        (
            retail.value_domains,
            ["category:string,sub_category:string,payment_mode:string", "state:string"],
        ),
    ],
    ids=lambda value: getattr(value, "__name__", None),
)
def test_scans_prune_unused_columns(plan_of, query, read):
    assert re.findall("ReadSchema: struct<(.*)>", plan_of(query)) == read


def test_feed_filter_is_pushed_down_to_scan(plan_of):
    assert "EqualTo(feed,mobility)" in plan_of(inbox.mobility_previews)


def test_title_casing_is_applied_only_to_output_columns(plan_of):
    assert "array_join" not in plan_of(retail.headline_kpis)
    assert plan_of(retail.sales_by_state).count("array_join") == 1

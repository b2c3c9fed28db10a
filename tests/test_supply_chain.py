"""Test supply-chain job outputs, checking scorecards and simulations against hand-calculated values."""

import pytest

from tests.awkward import load_date, make_shipment, write_data_dir
from tests.comparing import collect_dicts, collect_tuples
from tillfare.errors import UnknownScenarioError
from tillfare.plans.supply_chain import facts, queries, replenishment
from tillfare.plans.supply_chain.facts import Wholesaler


def test_invalid_shipments_are_quarantined_with_reason(
    spark, awkward_dir, store, schema
):
    facts.load_facts(Wholesaler.from_folder(spark, awkward_dir), store, schema)
    assert dict(
        collect_tuples(store.read(facts.QUARANTINE), "shipment_id", "reason")
    ) == {
        20: "unknown_product",
        21: "unknown_product",
        22: "bad_unit_cost",
        23: "unknown_supplier",
        24: "no_order_date",
        25: "bad_quantity",
        26: "bad_price",
        27: "bad_freight",
    }


def test_similar_carriers_get_similar_scores_and_report_coverage(spark, tmp_path):
    late_dates = (1, 2, 2, 5)
    undelivered_dates = (1, 9, 2, None)
    shipments = [
        make_shipment(
            10 * carrier + i,
            dates=dates,
            quantity=100,
            defects=2,
            price=200,
            freight=6_000 + 20 * carrier,
            via=f"C{carrier}",
        )
        for carrier in (0, 1)
        for i, dates in enumerate([(1, 9, 2, 5)] * 3 + [late_dates, undelivered_dates])
    ]
    scorecards_df = queries.shipment_scorecards(
        spark, write_data_dir(tmp_path, supply_shipments=shipments)
    )
    metric_cols = (
        "shipments",
        "timed_shipments",
        "profitability_score",
        "quality_score",
        "delivery_score",
        "overall_score",
    )
    first, second = (
        row[1:]
        for row in collect_tuples(
            scorecards_df.filter("entity_type = 'carrier'"), "entity_id", *metric_cols
        )
    )
    assert first == pytest.approx((5, 4, 50, 80, 50, 60)) and second == pytest.approx(
        (5, 4, 49.75, 80, 50, 179.75 / 3)
    )
    assert set(collect_tuples(scorecards_df, "grade")) == {("B",)}


def test_replenishment_simulation_matches_hand_calculated_values(
    spark, tmp_path, store
):
    # The target stock level is (1 + 1) * 18 / 3 = 12 units, and half of every delivery is scrapped.
    shipments = [
        make_shipment(n, dates=(n, 9, n, 5), quantity=units, defects=units // 2)
        for n, units in ((1, 8), (3, 10))
    ]
    products = [(1, "Rope", "Tools", 100, 5, 1), (2, "Wax", "Tools", 100, None, 1)]
    source = Wholesaler.from_folder(
        spark,
        write_data_dir(tmp_path, supply_shipments=shipments, supply_products=products),
    )
    replenishment.run_scenario_job(
        source, store, days=3, safety_days={"baseline": 1, "ample": 3}
    )

    assert collect_tuples(
        store.read(replenishment.DAILY_TOTALS)
        .filter("scenario = 'baseline'")
        .drop("scenario")
    ) == [
        (load_date(1), 8, 5, 3, 0, 0, 12),
        (load_date(2), 0, 0, 0, 6, 6, 6),
        (load_date(3), 10, 9, 1, 3, 0, 12),
    ]
    [ample_row] = collect_dicts(
        store.read(replenishment.SCENARIO_COMPARISON).filter("scenario = 'ample'")
    )
    assert (ample_row["lost_units"], ample_row["lost_units_vs_baseline"]) == (3, -1)
    assert collect_tuples(
        store.read(replenishment.REJECTED_PRODUCTS), "product_id", "reason"
    ) == [(2, "bad_stock")]
    with pytest.raises(UnknownScenarioError):
        replenishment.run_scenario_job(source, store, safety_days={"lean": 3})

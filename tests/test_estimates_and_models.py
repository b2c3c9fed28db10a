"""Tests of approximate queries against exact results, and of trained models against holdout data."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.awkward import line, order, write_data_dir
from tests.comparing import (
    assert_same_rows,
    connect_duckdb,
    get_expected_rows,
    collect_dicts,
    typed_rows,
)
from tests.test_results import CASES
from tillfare.cli import get_all_queries
from tillfare.errors import NotConvergedError
from tillfare.operators import regression
from tillfare.operators.clustering import fit_kmeans
from tillfare.operators.sketches import frequent_values, with_approx_percentile
from tillfare.plans.mobility import learned_forecast
from tillfare.plans.mobility import queries as mobility
from tillfare.plans.mobility.cleaning import clean_monthly, scenario_input
from tillfare.plans.mobility.schema import read_reports
from tillfare.plans.retail import cleaning, loss_model, segments, views
from tillfare.plans.retail import queries as retail
from tillfare.plans.retail.schema import Staging


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def month_number(day):
    return 12 * day.year + day.month


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    lines_by_period = defaultdict(list)
    for row in get_expected_rows(data_dir, "order_lines"):
        for period in (f"{row['order_date']:%Y-%m}", f"{row['order_date']:%Y}", "all"):
            lines_by_period[period].append(row)
    actual = collect_dicts(retail.approx_distinct_customers(spark, data_dir))
    assert {row["period"]: row["line_count"] for row in actual} == {
        key: len(rows) for key, rows in lines_by_period.items()
    }
    for row in actual:
        for approx_col, source_col in (
            ("approx_customers", "customer_name"),
            ("approx_orders", "order_id"),
        ):
            exact_count = len(
                {
                    order_line[source_col]
                    for order_line in lines_by_period[row["period"]]
                }
            )
            assert row[approx_col] == pytest.approx(exact_count, rel=0.05, abs=2)


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    lines = get_expected_rows(data_dir, "clean_lines")
    actual = collect_dicts(retail.approx_line_quantiles(spark, data_dir))
    assert len(actual) == 15 * len({order_line["category"] for order_line in lines})
    for row in actual:
        values = sorted(
            order_line[row["measure"]]
            for order_line in lines
            if order_line["category"] == row["category"]
        )
        min_rank = bisect_left(values, row["approx_value"]) + 1
        max_rank = bisect_right(values, row["approx_value"])
        target_rank = len(values) * row["quantile_pct"] / 100
        tolerance = len(values) / 1000 + 1
        assert (
            row["value_count"] == len(values)
            and min_rank <= max_rank
            and min_rank - tolerance <= target_rank <= max_rank + tolerance
        )


def test_approx_spend_percentiles_are_monotonic_and_within_tolerance(spark, data_dir):
    expected = {
        row["customer_name"]: row
        for row in get_expected_rows(data_dir, "customer_segments")
    }
    actual = sorted(
        collect_dicts(retail.approx_spend_percentile(spark, data_dir)),
        key=lambda row: row["total_spend"],
    )
    assert len(actual) == len(expected)
    assert [row["approx_percentile"] for row in actual] == sorted(
        row["approx_percentile"] for row in actual
    )
    for row in actual:
        customer = expected[row["customer_name"]]
        assert row["total_spend"] == customer["total_spend"]
        assert row["approx_percentile"] == pytest.approx(
            float(customer["spend_percentile"]), abs=0.5
        )


@pytest.mark.parametrize("size", [1, 2, 90_000])
def test_approx_percentiles_are_within_tolerance_with_many_ties(spark, size):
    df = spark.range(size).selectExpr("IF(id % 3 = 1, 30000, id) AS value")
    actual = with_approx_percentile(df, "value").toArrow()
    values = actual["value"].to_numpy()
    expected = 100 * np.searchsorted(np.sort(values), values) / max(size - 1, 1)
    assert np.abs(actual["approx_percentile"].to_numpy() - expected).max() <= 0.5


def test_frequent_values_are_detected_with_counts_within_tolerance(spark, data_dir):
    actual = collect_dicts(retail.approx_frequent_values(spark, data_dir))
    columns_by_table = {
        "stg_details": ("order_id", "sub_category", "payment_mode"),
        "stg_orders": ("customer_name", "state", "city"),
    }
    with connect_duckdb(data_dir) as connection:
        for table, column in [
            (table, column)
            for table, columns in columns_by_table.items()
            for column in columns
        ]:
            counts = Counter(
                value
                for (value,) in connection.execute(
                    f"SELECT {column} FROM {table}"
                ).fetchall()
            )
            rows_by_value = {
                row["value"]: row for row in actual if row["column_name"] == column
            }
            row_count = counts.total()
            assert {
                value for value, count in counts.items() if count >= row_count / 100
            } - {None} <= set(rows_by_value)
            for value, row in rows_by_value.items():
                assert (
                    value is not None
                    and counts[value] >= row_count / 200
                    and row["table_rows"] == row_count
                )
                assert abs(row["approx_count"] - counts[value]) <= row_count / 200


def test_frequent_values_detects_value_at_threshold_in_high_cardinality_column(spark):
    df = spark.range(400_000).selectExpr(
        "IF(id % 100 = 0, 'common', string(id)) AS name"
    )
    ((_, value, _, count),) = frequent_values(df, ["name"]).collect()
    assert value == "common" and count == pytest.approx(4_000, abs=400)


def assert_good_clusters(features, labels, baseline_labels):
    stddev = np.std(features, axis=0)
    points = (np.array(features) - np.mean(features, axis=0)) / np.where(
        stddev > 0, stddev, 1
    )

    def compute_squared_distances(assignments):
        clusters, cluster_idx = np.unique(assignments, return_inverse=True)
        distances = np.stack(
            [
                ((points - points[cluster_idx == n].mean(axis=0)) ** 2).sum(axis=1)
                for n in range(len(clusters))
            ]
        )
        return distances[cluster_idx, np.arange(len(points))], distances.min(axis=0)

    assigned_distances, nearest_distances = compute_squared_distances(labels)
    assert set(labels) == {0, 1, 2, 3}
    assert np.mean(assigned_distances <= nearest_distances + 1e-12) >= 0.95
    assert (
        assigned_distances.sum()
        <= compute_squared_distances(baseline_labels)[0].sum() + 1e-9
    )


def test_customer_clusters_are_tighter_than_rule_based_tiers(spark, data_dir):
    expected = {
        row["customer_name"]: row
        for row in get_expected_rows(data_dir, "customer_segments")
    }
    latest_date = max(row["last_order_date"] for row in expected.values())
    actual = retail.customer_clusters(spark, data_dir).collect()
    assert {
        row.customer_name: (row.recency_days, row.order_count, row.total_spend)
        for row in actual
    } == {
        name: (
            (latest_date - row["last_order_date"]).days,
            row["order_count"],
            row["total_spend"],
        )
        for name, row in expected.items()
    }
    features = np.log1p(
        [
            (row.recency_days, row.order_count - 1, max(float(row.total_spend), 0))
            for row in actual
        ]
    )
    tiers = [expected[row.customer_name]["customer_tier"] for row in actual]
    assert_good_clusters(features, [row.cluster for row in actual], tiers)


def test_product_clusters_are_tighter_than_bcg_quadrants(spark, data_dir):
    expected = {
        (row["category"], row["sub_category"]): row
        for row in get_expected_rows(data_dir, "profitability_matrix")
    }
    actual = retail.product_clusters(spark, data_dir).collect()
    assert {row[:2]: row.total_sales for row in actual} == {
        key: row["total_sales"] for key, row in expected.items()
    }
    log_amounts = np.log1p(
        np.maximum(
            [(float(row.total_sales), float(row.avg_selling_price)) for row in actual],
            0,
        )
    )
    margins = np.clip([float(row.profit_margin_pct or 0) for row in actual], -100, 100)
    quadrants = [expected[row[:2]]["bcg_quadrant"] for row in actual]
    assert_good_clusters(
        np.column_stack([log_amounts, margins]),
        [row.cluster for row in actual],
        quadrants,
    )


def test_saved_cluster_model_reproduces_assignments(spark, awkward_dir, store):
    products_df = views.PRODUCT_TOTALS.over(
        lines=cleaning.order_lines(Staging.from_folder(spark, awkward_dir))
    )
    clustered_df = segments.product_clusters(products_df, store)
    assert_same_rows(
        collect_dicts(segments.load_model(store).assign(clustered_df.drop("cluster"))),
        collect_dicts(clustered_df),
    )


@pytest.mark.parametrize("distinct", [0, 1, 3, 4])
def test_cluster_count_is_capped_by_distinct_points(spark, distinct):
    df = spark.range(5 * distinct).selectExpr(f"id % {max(distinct, 1)} / 10 AS x")
    clustered_df = fit_kmeans(df, ["x", "7"], start="'one group'", k=4).assign(df)
    assert (
        clustered_df.distinct().count()
        == clustered_df.select("cluster").distinct().count()
        == distinct
    )


def area_under_roc(rows):
    negatives = sorted(row["loss_probability"] for row in rows if not row["is_loss"])
    positives = [row["loss_probability"] for row in rows if row["is_loss"]]
    return (
        sum(bisect_left(negatives, p) + bisect_right(negatives, p) for p in positives)
        / 2
        / len(positives)
        / len(negatives)
    )


def test_loss_model_meets_holdout_auc_without_target_leakage(spark, medium_dir, store):
    lines_df = cleaning.order_lines(
        Staging.from_folder(spark, medium_dir), "order_date"
    )
    predictions = collect_dicts(loss_model.train_and_test(lines_df, store))
    assert area_under_roc(predictions) >= 0.8
    score = store.read(loss_model.HELD_OUT_SCORE).first()
    assert (score.examples, score.area_under_roc) == pytest.approx(
        (len(predictions), area_under_roc(predictions)), abs=1e-12
    )

    is_holdout = f"order_date >= DATE'{min(row['order_date'] for row in predictions)}'"
    perturbed_df = lines_df.withColumn(
        "profit", expr(f"IF({is_holdout}, -profit, profit)")
    )
    perturbed_predictions = collect_dicts(
        loss_model.train_and_test(perturbed_df, store)
    )
    assert_same_rows(
        *[
            [row | {"is_loss": None} for row in rows]
            for rows in (perturbed_predictions, predictions)
        ]
    )


def test_loss_model_returns_last_six_months(spark, awkward_dir):
    lines = get_expected_rows(awkward_dir, "order_lines")
    latest_month = max(month_number(row["order_date"]) for row in lines)
    actual = collect_dicts(retail.loss_classifier(spark, awkward_dir))
    assert all(0 <= row.pop("loss_probability") <= 1 for row in actual)
    holdout = [
        row | {"is_loss": row["profit"] < 0}
        for row in lines
        if month_number(row["order_date"]) > latest_month - 6
    ]
    assert_same_rows(
        actual, [{column: row[column] for column in actual[0]} for row in holdout]
    )


@pytest.mark.parametrize(
    "history",
    [[], [line("OLD")], [line("OLD", profit="-1")]],
    ids=["none", "gains", "losses"],
)
def test_loss_model_handles_empty_or_single_class_training_data(
    spark, tmp_path, history
):
    orders = [order("OLD", "01-01-2020"), order("NEW", "01-01-2024")]
    lines = [*history, line("NEW", "0", product=("Unseen", "Product"), mode="Barter")]
    (prediction,) = retail.loss_classifier(
        spark, write_data_dir(tmp_path, stg_orders=orders, stg_details=lines)
    ).collect()
    assert 0 <= prediction.loss_probability <= 1


def test_learned_forecast_covers_last_year(spark, data_dir):
    reports = sorted(
        get_expected_rows(data_dir, "planning_reports"),
        key=lambda row: row["month_year"],
    )
    cutoff = month_number(reports[-1]["month_year"]) - 12
    naive_by_class = {
        row["license_class"]: row["trips_per_day"]
        for row in reports
        if month_number(row["month_year"]) <= cutoff
    }
    actual = mobility.learned_forecast(spark, data_dir).collect()
    assert all(0 <= row.predicted_trips < float("inf") for row in actual)
    assert sorted(row[:4] for row in actual) == sorted(
        (
            row["license_class"],
            row["month_year"],
            row["trips_per_day"],
            naive_by_class[row["license_class"]],
        )
        for row in reports
        if month_number(row["month_year"]) > cutoff
        and row["license_class"] in naive_by_class
    )


def test_learned_forecast_beats_naive_baseline_without_target_leakage(
    spark, medium_dir, store
):
    reports_df = scenario_input(clean_monthly(read_reports(spark, medium_dir)))
    forecast_df = learned_forecast.train_and_evaluate(reports_df, store)
    rows = forecast_df.collect()
    model_mae = np.mean([abs(row.predicted_trips - row.actual_trips) for row in rows])
    naive_mae = np.mean([abs(row.naive_trips - row.actual_trips) for row in rows])
    assert model_mae < 0.8 * naive_mae
    stored_metrics = store.read(learned_forecast.HOLDOUT_ERRORS).first()
    assert tuple(stored_metrics) == pytest.approx((len(rows), model_mae, naive_mae))

    is_holdout = f"month_year >= DATE'{min(row.month_year for row in rows)}'"
    perturbed_df = reports_df.withColumn(
        "trips_per_day", expr(f"IF({is_holdout}, 1, trips_per_day)")
    )
    perturbed_forecast_df = learned_forecast.train_and_evaluate(perturbed_df, store)
    assert_same_rows(
        collect_dicts(perturbed_forecast_df.drop("actual_trips")),
        collect_dicts(forecast_df.drop("actual_trips")),
    )


def test_area_under_roc_distinguishes_nearly_equal_probabilities(spark):
    df = spark.createDataFrame(
        [(0.5, False), (0.5 + 1e-12, True), (0.7, True), (0.7, False)],
        "p double, hit boolean",
    )
    assert tuple(regression.area_under_roc(df, "p", "hit").first()) == (4, 2.5 / 4)


def test_kmeans_raises_when_not_converged(spark):
    with pytest.raises(NotConvergedError):
        fit_kmeans(
            spark.range(1_000), ["id"], start="id < 5", k=2, tolerance=0, max_steps=3
        )


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, query in get_all_queries().items()
        if query not in [c.query for c in CASES]
    ],
)
def test_queries_without_reference_sql_match_declared_types(spark, awkward_dir, name):
    typed_rows(get_all_queries()[name], spark, awkward_dir)

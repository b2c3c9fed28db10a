"""Test the generic operators against plain Spark, NumPy or Python, with a focus on skewed keys."""

import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.comparing import get_executed_plan, collect_tuples
from tillfare.errors import DataQualityError, MissingColumnsError
from tillfare.operators import constraints, profiling, series
from tillfare.operators.chains import resolve_chains
from tillfare.operators.dedupe import (
    count_duplicates,
    first_per_key,
    expand_duplicates,
    deduplicate_and_drop_conflicts,
)
from tillfare.operators.joins import cross_join_cases, hot_keys, join_many_to_one
from tillfare.operators.numbering import add_row_numbers
from tillfare.operators.quantiles import bucket_by_range
from tillfare.operators.ranking import (
    DENSE_RANK,
    PERCENTILE,
    Ranking,
    top_k,
    with_ranks,
)
from tillfare.sources.catalog import Field, Table
from tillfare.sources.scratch import materialize


@pytest.fixture
def wide_shuffles(configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


def largest_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def digest(df):
    return tuple(df.selectExpr("count(*)", "bit_xor(xxhash64(*))").first())


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame (a third of rows with key 7, a sixth with a null key) and its lookup table."""
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 = 1 THEN NULL ELSE id DIV 4 END AS key"
    )
    lookup_df = spark.range(20_000).selectExpr("id AS key", "-id AS partner")
    return spark.range(120_000, numPartitions=32).selectExpr(key_expr, "id"), lookup_df


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(skewed, no_broadcast, how):
    fact_df, lookup_df = skewed
    assert digest(join_many_to_one(fact_df, lookup_df, ["key"], how)) == digest(
        fact_df.join(lookup_df, "key", how)
    )


def test_salted_join_spreads_hot_keys(skewed, no_broadcast, wide_shuffles):
    fact_df, lookup_df = skewed
    assert len(hot_keys(fact_df, ["key"])) == 2
    assert largest_partition_fraction(fact_df.join(lookup_df, "key", "left")) > 1 / 3
    assert (
        largest_partition_fraction(
            join_many_to_one(fact_df, lookup_df, ["key"], "left")
        )
        < 0.15
    )


def test_small_lookup_table_is_broadcast(skewed):
    assert "BroadcastHashJoin" in get_executed_plan(
        join_many_to_one(*skewed, ["key"]).selectExpr("count(*)")
    )


@pytest.mark.parametrize("max_listed_bytes", [0, 1 << 20])
def test_cross_join_cases_returns_cartesian_product(spark, max_listed_bytes):
    joined_df = cross_join_cases(
        spark.range(5), spark.range(3).toDF("case"), max_listed_bytes
    )
    assert collect_tuples(joined_df) == [
        (row, case) for row in range(5) for case in range(3)
    ]
    assert ("Join" in get_executed_plan(joined_df)) == (max_listed_bytes == 0)


def test_expand_duplicates_round_trips_and_avoids_skew(spark, wide_shuffles):
    counts_df = spark.createDataFrame(
        [("hot", 2_000_001), (None, 2), ("none", 0)], "value string, copies long"
    )
    expanded_df = expand_duplicates(counts_df)
    assert collect_tuples(count_duplicates(expanded_df)) == [
        ("hot", 2_000_001),
        (None, 2),
    ]
    assert largest_partition_fraction(expanded_df) < 0.3


def test_first_per_key_limits_before_shuffle(skewed):
    first_df = first_per_key(skewed[0], ["key"], ["id DESC"]).filter("key = 7")
    assert collect_tuples(first_df) == [(7, 119_997)]
    assert "row_number(), 1, Partial" in get_executed_plan(first_df)


def test_deduplicate_drops_keys_with_conflicting_rows(spark):
    rows = [
        (1, 5),
        (1, 5),
        (2, 5),
        (2, None),
        (3, None),
        (3, None),
        (4, 5),
        (4, 6),
        (5, 5),
        (5, -1),
        (6, -1),
    ]
    deduped_df = deduplicate_and_drop_conflicts(
        spark.createDataFrame(rows, "key int, value int"),
        ["key"],
        among="NOT value <=> -1",
    )
    assert collect_tuples(deduped_df) == [(1, 5), (3, None), (5, 5)]


def test_row_numbers_are_consecutive_and_independent_of_file_splits(spark, configure):
    materialized_df = materialize(
        spark.range(5_000, numPartitions=7).filter("id % 9 <> 0 AND id > 800")
    )
    row_numbers = dict(add_row_numbers(materialized_df, "number").collect())
    assert sorted(row_numbers.values()) == list(range(1, len(row_numbers) + 1))
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    assert dict(add_row_numbers(materialized_df, "number").collect()) == row_numbers


def test_ranks_match_global_window(spark):
    value_expr = "CASE WHEN id % 3 = 0 THEN 500 WHEN id % 3 = 1 THEN 1000 + id % 50 / 100 ELSE hash(id) % 3000 END"
    df = spark.range(3_000).selectExpr(
        "id", "id % 4 AS team", f"CAST({value_expr} AS decimal(22,2)) AS value"
    )
    ranked_df = with_ranks(
        df,
        overall=Ranking("value"),
        dense=Ranking("value", DENSE_RANK, within=("team",)),
        percentile=Ranking("value", PERCENTILE, descending=False),
    )
    expected_df = df.selectExpr(
        "*",
        "rank() OVER (ORDER BY value DESC)",
        "dense_rank() OVER (PARTITION BY team ORDER BY value DESC)",
        "CAST(100.0 * (rank() OVER (ORDER BY value) - 1) / 2999 AS decimal(4,1))",
    )
    assert collect_tuples(ranked_df) == collect_tuples(expected_df)


def test_single_row_has_percentile_zero(spark):
    assert collect_tuples(
        with_ranks(spark.range(1), percentile=Ranking("id", PERCENTILE))
    ) == [(0, 0)]


def test_top_k_breaks_ties_without_adding_rows(spark):
    df = spark.createDataFrame(
        [("c", 30), ("b", 30), ("a", 10), ("d", 40)], "name string, value int"
    )
    assert [row.name for row in top_k(df, 2, "value", ["name"]).collect()] == ["d", "b"]


def test_growth_skips_gaps_and_is_null_when_previous_is_missing_or_zero(spark):
    totals_df = spark.createDataFrame(
        [(1, 100), (3, 150), (4, 0), (5, 7)], "month int, sales long"
    )
    growth_df = series.with_growth(totals_df, "month", "sales", "previous", "growth")
    assert collect_tuples(growth_df, "month", "growth") == [
        (1, None),
        (3, Decimal(50)),
        (4, Decimal(-100)),
        (5, None),
    ]


@pytest.mark.parametrize("small_groups", [True, False])
def test_gaps_are_imputed_with_group_median_of_positive_values(spark, small_groups):
    rows = [("a", 1, -2.0), ("a", 2, 4.0), ("a", 4, 8.0), ("b", 4, -2.0)]
    dense_df = series.densify(
        spark.createDataFrame(rows, "key string, month int, price double"),
        ["key"],
        "month",
        1,
        4,
    )
    imputed_df = series.latest_n_per_key(
        series.impute_group_median(dense_df, ["price"], ["key"], small_groups),
        ["key"],
        "month",
        2,
    )
    assert collect_tuples(imputed_df) == [
        ("a", 3, 6, 2),
        ("a", 4, 8, 1),
        ("b", 3, 0, 2),
        ("b", 4, -2, 1),
    ]


def follow_links(links, source):
    node, hops = source, 0
    while node in links:
        node, hops = links[node], hops + 1
        if hops > len(links):
            return source, None, None, True
    return source, node, hops, False


@pytest.mark.parametrize("longest", [0, 1, 70])
def test_resolve_chains_matches_python_traversal(spark, longest):
    rng = random.Random(longest)
    links = {node: rng.randrange(100, 165) for node in range(100, 160)} | {
        node: node + 1 for node in range(longest)
    }
    links |= {200: 201, 201: 202, 202: 200, 203: 200}
    resolved_df = resolve_chains(
        spark.createDataFrame(list(links.items()), "source int, target int")
    )
    assert collect_tuples(resolved_df) == sorted(
        (follow_links(links, source) for source in links), key=repr
    )


def test_resolve_chains_handles_hot_key(spark, no_broadcast):
    links_df = spark.range(1, 40_000).selectExpr(
        "id AS source", "IF(id < 4, id - 1, 3) AS target"
    )
    assert collect_tuples(
        resolve_chains(links_df).groupBy("final", "hops").count()
    ) == [
        (0, 1, 1),
        (0, 2, 1),
        (0, 3, 1),
        (0, 4, 39_996),
    ]


def test_require_columns_reports_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="a, b") as exc_info:
        constraints.require_columns(spark.range(1), ["b", "id", "a"], "rows")
    assert exc_info.value.columns == ["a", "b"]


def test_all_constraint_violations_are_reported_together(spark):
    table = Table(
        "t", "", (Field("id", "bigint", ""), Field("name", "string", "", max_length=3))
    )
    parent_df = spark.createDataFrame(
        [(-1, "abc"), (-1, "abcd"), (63, None), (127, "é" * 3)], "id long, name string"
    )
    child_df = spark.createDataFrame([(63,), (5,), (5,)], "id long")
    with pytest.raises(DataQualityError) as exc_info:
        constraints.enforce_checks(
            constraints.check_column_constraints(parent_df, table),
            constraints.check_many_to_one(child_df, parent_df, "id"),
        )
    assert exc_info.value.violations == {
        "null name": 1,
        "overlong name": 1,
        "repeated id": 1,
        "unknown id": 2,
    }
    assert collect_tuples(constraints.check_unique_integers(parent_df, "id")) == [
        ("repeated id", 1)
    ]
    constraints.enforce_checks(constraints.check_unique(parent_df, ["id", "name"]))


def test_range_buckets_stay_balanced_for_clustered_values(spark, wide_shuffles):
    clustered_df = spark.range(30_000).selectExpr(
        "id", "IF(id % 3 = 0, NULL, 1e9 + id / 1e3) AS value", "1L AS copies"
    )
    assert largest_partition_fraction(bucket_by_range(clustered_df, [])) < 0.15


def test_typed_profile_matches_numpy(spark, wide_shuffles):
    rng = random.Random(4)
    values = [
        rng.choice([0.0, 1e9 + rng.random(), rng.gauss(0, 50)]) for _ in range(1_002)
    ]
    df = spark.createDataFrame(
        [(value, None) for value in values], "`a.b` double, nothing double"
    )
    profile = {row.column_name: row for row in profiling.profile_typed(df).collect()}
    expected = [
        np.mean(values),
        np.std(values, ddof=1),
        *np.quantile(values, [0, 0.25, 0.5, 0.75, 1]),
    ]
    assert [profile["a.b"][name] for name in profiling.STATISTICS] == pytest.approx(
        expected, rel=1e-12
    )
    assert profile["a.b"].duplicate_rows == len(values) - len(set(values))
    assert (profile["nothing"].null_count, profile["nothing"].mean) == (1_002, None)


def test_types_are_inferred_from_text(spark):
    rows = [("1", "1", "1e1", "1,000", "NA"), (" -2 ", "n/a", "2", "-", "")]
    df = spark.createDataFrame(
        rows, "whole string, gaps string, real string, words string, nothing string"
    )
    assert dict(
        profiling.profile_text(df).select("column_name", "inferred_type").collect()
    ) == {
        "whole": "integer",
        "gaps": "double",
        "real": "double",
        "words": "string",
        "nothing": "double",
    }
    assert collect_tuples(profiling.with_inferred_types(df)) == [
        (-2, None, 2.0, "-", None),
        (1, 1.0, 10.0, "1,000", None),
    ]


def test_column_overview_distinguishes_nulls_from_blanks(spark):
    df = spark.createDataFrame([(1, " "), (None, None), (3, "")], "id int, name string")
    assert collect_tuples(profiling.column_overview(df)) == [
        (1, "id", "int", 3, 1, 0),
        (2, "name", "string", 3, 1, 2),
    ]

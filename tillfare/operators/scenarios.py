"""Shared helpers for the retail and mobility what-if plans: policies, runs, summaries and output files.

A policy is a row of parameters keyed by ``scenario``. A run is a set of multipliers near 1, one per calendar
month. There is no random sampling, so results are reproducible and scenarios are independent of each other.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillfare.errors import UnknownScenarioError
from tillfare.functions.sql import columns, literal, alias_expressions
from tillfare.operators.constraints import require_columns
from tillfare.session import run_concurrently
from tillfare.sources.store import Draft

BASELINE = "baseline"

RUN_METRICS = "run_metrics"
SCENARIO_SUMMARY = "scenario_summary"
MONTHLY_STATE = "monthly_state"
MANIFEST = "manifest"


def build_policy_table(
    spark: SparkSession,
    param_cols: Sequence[str],
    policies: Mapping[str, Sequence[float]],
) -> DataFrame:
    """Build a policy table from a ``{scenario: parameter values}`` mapping."""
    rows = [
        f"({literal(name)}, {', '.join(f'{value!r}D' for value in values)})"
        for name, values in policies.items()
    ]
    return spark.sql(f"VALUES {', '.join(rows)}").toDF("scenario", *param_cols)


def default_run_factors(spark: SparkSession, factors: Sequence[str]) -> DataFrame:
    """Return the default run table: a single run in which every factor is 1."""
    default_exprs = alias_expressions(dict.fromkeys(factors, "1D"))
    return spark.sql(
        f"SELECT 1L AS run_id, explode(sequence(1, 12)) AS month_of_year, {', '.join(default_exprs)}"
    )


def select_policies(
    policies: DataFrame, param_cols: Sequence[str], names: Sequence[str] | None = None
) -> DataFrame:
    """Return the named policies (default: all) with their parameters. Raise if a scenario name is unknown."""
    policies = require_columns(
        policies, ["scenario", *param_cols], "The policy table"
    ).select("scenario", *param_cols)
    if names is None:
        return policies
    selected_df = policies.filter(col("scenario").isin(list(names)))
    unknown_names = sorted(set(names) - {row.scenario for row in selected_df.collect()})
    if unknown_names:
        raise UnknownScenarioError(f"Unknown scenarios: {', '.join(unknown_names)}")
    return selected_df


def validate_horizon(months: int) -> None:
    """Fail unless there is at least one month to plan."""
    if months < 1:
        raise ValueError(f"A plan needs at least one month, not {months}")


def validate_run_factors(run_factors: DataFrame, factors: Sequence[str]) -> None:
    """Raise if the run table is missing a key column or one of the factor columns."""
    require_columns(run_factors, ["run_id", "month_of_year", *factors], "The run table")


def collect_monthly_factors(
    run_factors: DataFrame, factors: Sequence[str]
) -> DataFrame:
    """Return one row per ``run_id`` with each factor as an array column ``<factor>s``, starting with January.

    Missing, null and NaN factors default to 1.
    """
    validate_run_factors(run_factors, factors)
    entries = f"collect_set(struct(month_of_year, {', '.join(factors)})) FILTER (WHERE month_of_year BETWEEN 1 AND 12)"
    month_entry = "get(filter(entries, entry -> entry.month_of_year = month), 0)"
    array_exprs = {
        f"{factor}s": f"transform(sequence(1, 12), month -> nanvl(coalesce({month_entry}.{factor}, 1D), 1D))"
        for factor in factors
    }
    return (
        run_factors.groupBy("run_id")
        .agg(*columns({"entries": entries}))
        .selectExpr("run_id", *alias_expressions(array_exprs))
    )


def get_first_run_factors(run_factors: DataFrame) -> DataFrame:
    """Return the factors of the lowest ``run_id``, the run that is reported month by month."""
    return run_factors.filter(
        col("run_id") == run_factors.selectExpr("min(run_id)").scalar()
    )


def change_from_baseline(value: str, keys: Sequence[str]) -> str:
    """Return a window expression for ``value`` minus the baseline scenario's for the same keys; null if absent."""
    return f"{value} - max(IF(scenario = '{BASELINE}', {value}, NULL)) OVER (PARTITION BY {', '.join(keys)})"


def summarize_runs(metrics: DataFrame) -> DataFrame:
    """Return each metric's mean, sample standard deviation and exact 5th and 95th percentiles per scenario.

    Each group has only one row per run, regardless of the size of the underlying data.
    """
    aggs = {}
    for metric in (
        name for name in metrics.columns if name not in ("scenario", "run_id")
    ):
        aggs[f"{metric}_mean"] = f"avg({metric})"
        aggs[f"{metric}_std"] = f"stddev_samp({metric})"
        aggs[f"{metric}_p05"] = f"percentile({metric}, 0.05)"
        aggs[f"{metric}_p95"] = f"percentile({metric}, 0.95)"
    return metrics.groupBy("scenario").agg(*columns(aggs))


def build_run_manifest(
    source: DataFrame, policies: DataFrame, run_factors: DataFrame, months: int
) -> DataFrame:
    """Build a what-if job's one-row manifest: horizon, run count, the single-row ``source`` and the policies."""
    return source.select(
        lit(months).alias("months"),
        run_factors.selectExpr("count(DISTINCT run_id)").scalar().alias("runs"),
        "*",
        policies.selectExpr("sort_array(collect_list(struct(*)))")
        .scalar()
        .alias("policies"),
    )


def write_results(
    draft: Draft, metrics: DataFrame, monthly_state: DataFrame, manifest: DataFrame
) -> None:
    """Write the run metrics, their summary and the monthly state as CSV, and the manifest as JSON."""

    def write_metrics() -> None:
        written_metrics = draft.replace(RUN_METRICS, metrics, "csv")
        draft.replace(SCENARIO_SUMMARY, summarize_runs(written_metrics), "csv")

    run_concurrently(
        draft.spark,
        write_metrics,
        lambda: draft.replace(MONTHLY_STATE, monthly_state, "csv"),
        lambda: draft.replace(MANIFEST, manifest, "json"),
    )

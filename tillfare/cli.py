"""Command-line interface with one subcommand per schedulable job."""

import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from tillfare.operators import scenarios
from tillfare.plans.inbox import daily_load, mobility_files, retail_staging
from tillfare.plans.inbox import queries as inbox_queries
from tillfare.plans.inbox.files import read_inbox
from tillfare.plans.mobility import capacity
from tillfare.plans.mobility import queries as mobility_queries
from tillfare.plans.mobility import warehouse as mobility_warehouse
from tillfare.plans.mobility.cleaning import clean_monthly, read_panel_csv
from tillfare.plans.mobility.schema import read_reports, read_reports_csv
from tillfare.plans.retail import changes, export, inventory, layout, loads
from tillfare.plans.retail import queries as retail_queries
from tillfare.plans.retail import warehouse as retail_warehouse
from tillfare.plans.retail.cleaning import materialize_clean
from tillfare.plans.retail.schema import Staging, read_orders
from tillfare.plans.supply_chain import queries as supply_chain_queries
from tillfare.plans.supply_chain import replenishment
from tillfare.plans.supply_chain.facts import Wholesaler, load_facts
from tillfare.session import get_session
from tillfare.sources.scratch import Workspace
from tillfare.sources.store import Store
from tillfare.sources.tables import read_table
from tillfare.streaming import queries as stream_queries
from tillfare.streaming.folder_jobs import JOB_NAMES, build_folder_job

QUERY_MODULES = {
    "retail": retail_queries,
    "mobility": mobility_queries,
    "inbox": inbox_queries,
    "supply_chain": supply_chain_queries,
    "streaming": stream_queries,
}
# Job name -> (load function, input reader).
DAILY_LOADS = {
    "append-orders": (loads.append_new_orders, read_orders),
    "upsert-orders": (loads.upsert_orders, read_orders),
    "append-lines": (loads.append_lines, Staging.from_folder),
    "monthly-kpi": (loads.refresh_monthly_kpi, Staging.from_folder),
    "load-log": (loads.log_loads, Staging.from_folder),
    "mobility-revisions": (mobility_warehouse.upsert_revisions, read_reports),
}


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public query functions, keyed by ``<domain>.<function>``."""
    return {
        f"{domain}.{name}": query
        for domain, module in QUERY_MODULES.items()
        for name, query in getmembers(module, isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


@contextmanager
def _open_retail_input(
    spark: SparkSession, args: Namespace
) -> Iterator[tuple[Staging, Workspace]]:
    """Yield the staging tables and a temporary workspace, both valid until the context exits."""
    with Workspace(spark) as workspace:
        if args.csv:
            yield Staging.from_csv(
                spark, *args.csv, workspace, not args.one_line_records
            ), workspace
        else:
            yield Staging.from_folder(spark, args.data), workspace


def _read_planning_table(
    spark: SparkSession, path: str | None, default_df: DataFrame
) -> DataFrame:
    return spark.read.parquet(path) if path else default_df


def _show(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one query on a data directory and print its first rows."""
    return get_all_queries()[args.query](spark, args.data)


def _retail_rebuild(spark: SparkSession, args: Namespace) -> DataFrame:
    """Audit, clean, validate and publish the retail warehouse."""
    with _open_retail_input(spark, args) as (staging, _):
        return retail_warehouse.rebuild(
            staging, Store(spark, args.output), args.schema, args.strict
        )


def _retail_export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export the dashboard's datasets as one snapshot."""
    with _open_retail_input(spark, args) as (staging, _):
        return export.export_dashboard(staging, Store(spark, args.output))


def _retail_layout(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the clean retail tables partitioned, bucketed and sorted."""
    with _open_retail_input(spark, args) as (staging, workspace):
        orders_df, lines_df = retail_warehouse.build_clean_tables(staging, workspace)
        table_names = layout.write_clustered_tables(
            orders_df, lines_df, args.output, args.schema
        )
    return layout.rows_per_month(*map(spark.table, table_names))


def _retail_changes(spark: SparkSession, args: Namespace) -> None:
    """Apply pending deletes, then pending ID changes, to a retail warehouse."""
    store = Store(spark, args.output)
    changes.apply_changes(store, read_table(spark, args.data, "order_changes"))
    retail_warehouse.publish(store.snapshot(), args.schema)


def _retail_scenarios(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the inventory what-if scenarios and write the results."""
    policies_df = _read_planning_table(
        spark, args.policies, inventory.standard_policies(spark)
    )
    run_factors_df = _read_planning_table(
        spark, args.run_factors, scenarios.default_run_factors(spark, inventory.FACTORS)
    )
    store = Store(spark, args.output)
    with _open_retail_input(spark, args) as (staging, workspace):
        orders_df, lines_df = materialize_clean(staging, workspace)
        return inventory.run_scenario_job(
            orders_df,
            lines_df,
            policies_df,
            run_factors_df,
            store,
            args.months,
            args.scenarios,
        )


def _mobility_rebuild(spark: SparkSession, args: Namespace) -> DataFrame:
    """Profile, clean, validate and publish the mobility warehouse."""
    with Workspace(spark) as workspace:
        staging_df = (
            workspace.materialize(read_reports_csv(spark, *args.csv))
            if args.csv
            else read_reports(spark, args.data)
        )
        return mobility_warehouse.rebuild_warehouse(
            staging_df, Store(spark, args.output), args.schema, args.strict
        )


def _mobility_scenarios(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the capacity what-if scenarios and write the results."""
    policies_df = _read_planning_table(
        spark, args.policies, capacity.standard_policies(spark)
    )
    run_factors_df = _read_planning_table(
        spark, args.run_factors, scenarios.default_run_factors(spark, capacity.FACTORS)
    )
    if args.csv:
        panel_df = read_panel_csv(spark, *args.csv)
    else:
        panel_df = clean_monthly(read_reports(spark, args.data, for_planning=True))
    store = Store(spark, args.output)
    return capacity.run_scenario_job(
        panel_df,
        policies_df,
        run_factors_df,
        store,
        args.months,
        args.scenarios,
        args.strict,
    )


def _inbox_retail(spark: SparkSession, args: Namespace) -> None:
    """Load order and order line files from the inbox into staging tables."""
    print(
        retail_staging.load_staging(
            read_inbox(spark, args.data), Store(spark, args.output), args.schema
        )
    )


def _inbox_mobility(spark: SparkSession, args: Namespace) -> DataFrame:
    """Clean the mobility files in the inbox and combine them into one CSV."""
    return mobility_files.clean_files(
        read_inbox(spark, args.data), Store(spark, args.output)
    )


def _retail_daily(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest new order and order line files and refresh the monthly KPIs."""
    store = Store(spark, args.output)
    daily_load.load_deliveries(read_inbox(spark, args.data), store, args.runs)
    return store.read(daily_load.RUN_LOG).orderBy("run", ascending=False)


def _supply_facts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate the wholesaler's shipments and publish the shipment fact table."""
    return load_facts(
        Wholesaler.from_folder(spark, args.data), Store(spark, args.output), args.schema
    )


def _supply_scenarios(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replay the wholesaler's recent demand under several safety stock policies."""
    store = Store(spark, args.output)
    safety_days = dict(args.safety_days or replenishment.SAFETY_DAYS)
    replenishment.run_scenario_job(
        Wholesaler.from_folder(spark, args.data), store, args.days, safety_days
    )
    return store.read(replenishment.SCENARIO_COMPARISON)


def _load(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load the daily batches that have not been processed yet."""
    job, read_input = DAILY_LOADS[args.job]
    job(read_input(spark, args.data), Store(spark, args.output), args.runs)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Stream new files from a data directory into the output store."""
    job = build_folder_job(args.job, args.data, Store(spark, args.output))
    if args.every:
        job.start(args.every).awaitTermination()
    else:
        job.catch_up()


def _make_option_parser(*flags: str, **kwargs) -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(*flags, **kwargs)
    return parser


def _named_number(text: str) -> tuple[str, float]:
    name, _, number = text.partition("=")
    return name, float(number)


def _make_input_parser(*csv_metavars: str) -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--data", help="folder of Parquet tables")
    source_group.add_argument(
        "--csv",
        nargs=len(csv_metavars),
        metavar=csv_metavars,
        help="headered CSV to read instead",
    )
    return parser


def _build_parser() -> ArgumentParser:
    data = _make_option_parser("--data", required=True, help="folder of Parquet tables")
    retail_input = _make_input_parser("ORDERS", "LINES")
    retail_input.add_argument(
        "--one-line-records",
        action="store_true",
        help="no CSV cell has a line break: split the files",
    )
    output = _make_option_parser(
        "--output", required=True, help="folder that holds this job's results"
    )
    schema = _make_option_parser(
        "--schema", required=True, help="catalog schema to publish in"
    )
    strict = _make_option_parser(
        "--strict",
        action="store_true",
        help="fail on bad values instead of setting them aside",
    )
    planning_options = [
        _make_option_parser(
            "--policies", help="Parquet table of policies (default: the standard ones)"
        ),
        _make_option_parser(
            "--run-factors",
            help="Parquet table of runs (default: one run without deviations)",
        ),
        _make_option_parser(
            "--months", type=int, default=12, help="planning horizon (default: 12)"
        ),
        _make_option_parser(
            "--scenarios", nargs="+", help="policies to run (default: all)"
        ),
    ]
    replay_options = [
        _make_option_parser(
            "--days", type=int, default=90, help="days to replay (default: 90)"
        ),
        _make_option_parser(
            "--safety-days",
            nargs="+",
            type=_named_number,
            metavar="NAME=DAYS",
            help="one must be baseline",
        ),
    ]
    runs = _make_option_parser(
        "--runs", type=int, default=1, help="divide the backlog among this many runs"
    )
    every = _make_option_parser(
        "--every",
        help="keep running at this interval, such as '1 minute' (default: catch up and stop)",
    )
    commands = {
        "show": (
            _show,
            [
                _make_option_parser(
                    "query",
                    choices=get_all_queries(),
                    metavar="QUERY",
                    help="see below",
                ),
                data,
            ],
        ),
        "retail-rebuild": (_retail_rebuild, [retail_input, output, schema, strict]),
        "retail-export": (_retail_export, [retail_input, output]),
        "retail-layout": (_retail_layout, [retail_input, output, schema]),
        "retail-changes": (_retail_changes, [data, output, schema]),
        "retail-scenarios": (
            _retail_scenarios,
            [retail_input, output, *planning_options],
        ),
        "mobility-rebuild": (
            _mobility_rebuild,
            [_make_input_parser("RAW_REPORTS"), output, schema, strict],
        ),
        "mobility-scenarios": (
            _mobility_scenarios,
            [_make_input_parser("CLEANED_PANEL"), output, *planning_options, strict],
        ),
        "inbox-retail": (_inbox_retail, [data, output, schema]),
        "inbox-mobility": (_inbox_mobility, [data, output]),
        "retail-daily": (_retail_daily, [data, output, runs]),
        "supply-facts": (_supply_facts, [data, output, schema]),
        "supply-scenarios": (_supply_scenarios, [data, output, *replay_options]),
        "load": (
            _load,
            [_make_option_parser("job", choices=DAILY_LOADS), data, output, runs],
        ),
        "stream": (
            _stream,
            [_make_option_parser("job", choices=JOB_NAMES), data, output, every],
        ),
    }
    parser = ArgumentParser(
        prog="tillfare",
        description="Retail, mobility and supply-chain analytics on Spark.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in commands.items():
        subparsers.add_parser(
            name, parents=options, help=handler.__doc__, description=handler.__doc__
        ).set_defaults(run=handler)
    show_parser = subparsers.choices["show"]
    show_parser.epilog = "queries:\n" + "\n".join(
        f"  {name:38}{query.__doc__}" for name, query in get_all_queries().items()
    )
    show_parser.formatter_class = RawDescriptionHelpFormatter
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a subcommand and print the first rows of its result, if any."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillfare").setLevel(logging.INFO)
    result_df = args.run(spark or get_session(), args)
    if result_df is not None:
        result_df.show(truncate=40)

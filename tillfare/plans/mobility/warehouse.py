"""Mobility warehouse loads: full rebuild (profile, clean to CSV, validate, load, publish) and revision upserts."""

import logging

from pyspark.sql import DataFrame, Observation

from tillfare.functions.labels import first_matching_label
from tillfare.functions.sql import columns
from tillfare.operators.constraints import check_row_rules, enforce_checks
from tillfare.operators.dedupe import count_duplicates, first_per_key
from tillfare.operators.incremental import load_pending_batches, upsert
from tillfare.operators.profiling import (
    profile_text,
    profile_typed,
    with_inferred_types,
)
from tillfare.plans.mobility import cleaning, reports
from tillfare.plans.mobility.schema import (
    COLUMNS,
    MEASURES,
    MONTHLY_MOBILITY,
    REPORT_KEY,
    STG_MOBILITY,
)
from tillfare.session import run_concurrently
from tillfare.sources.catalog import Field, Table
from tillfare.sources.store import Draft, Snapshot, Store

RAW_PROFILE = "raw_profile"
RAW_REPORTS = "raw_reports"
SHAPE = "shape"
CLEANED_CSV = "monthly_cleaned"
CLEANING_REPORT = "cleaning_report"
CLEANED_PROFILE = "cleaned_profile"
COLUMN_TYPES = "column_types"
SAMPLE_ROWS = "sample_rows"
RECORDS_BY_CLASS = "records_by_class"
QUARANTINE = "quarantine"
CURRENT_REPORTS = "current_reports"

REPORT_YEAR = "year(month_year)"

_LOG = logging.getLogger(__name__)
_SAMPLE_SIZE = 5
_KEY_REJECT_REASON = first_matching_label(
    {
        "malformed_month": cleaning.MALFORMED_MONTH,
        "null_month": f"{cleaning.PARSED_COLUMNS['month_year']} IS NULL",
        "null_class": f"{cleaning.PARSED_COLUMNS['license_class']} IS NULL",
    }
)


def raw_profile(staged: DataFrame) -> DataFrame:
    """Profile the staged string columns: missing values, duplicate rows, inferred types and numeric statistics."""
    return profile_text(staged.select(*COLUMNS))


def load_with_inferred_schema(
    staged: DataFrame, store: Store, schema: str
) -> DataFrame:
    """Overwrite and publish ``raw_reports`` with all staged rows, uncleaned, using inferred column types.

    Intended for exploring a new export. Its shape and column types are logged and saved in the store's notes.
    """
    with store.update() as draft:
        typed_df = draft.replace(RAW_REPORTS, with_inferred_types(staged))
        draft.notes |= {
            SHAPE: {"rows": typed_df.count(), "columns": len(typed_df.columns)},
            COLUMN_TYPES: dict(typed_df.dtypes),
        }
    _LOG.info(
        "Loaded the raw reports: %s, %s", draft.notes[SHAPE], draft.notes[COLUMN_TYPES]
    )
    fields = tuple(
        Field(name, dtype, "As staged", nullable=True)
        for name, dtype in typed_df.dtypes
    )
    Table(RAW_REPORTS, "The uncleaned reports, with inferred types", fields).publish(
        store.snapshot(), schema
    )
    return typed_df


def write_cleaned_csv(
    draft: Draft, staged: DataFrame, strict: bool = False
) -> DataFrame:
    """Write the cleaned panel to the draft as CSV, with quarantined rows and row counts, and return the saved panel.

    If ``strict`` is set, a malformed month raises an error instead of being quarantined.
    """
    if strict:
        enforce_checks(
            check_row_rules(staged, {"malformed month": cleaning.MALFORMED_MONTH})
        )
    panel_observation = Observation()
    quarantine_observation = Observation()
    count_aggs = columns({"rows": "count(*)", "copies": "coalesce(sum(copies), 0)"})
    panel_df = (
        count_duplicates(cleaning.parse_reports(staged))
        .observe(panel_observation, *count_aggs)
        .drop("copies")
    )
    lineage_columns = [
        name for name in staged.columns if name in ("file_id", "loaded_date")
    ]
    malformed_df = cleaning.malformed_months(staged, *lineage_columns).observe(
        quarantine_observation, count_aggs[0]
    )
    cleaned_df, _ = run_concurrently(
        draft.spark,
        lambda: draft.replace(CLEANED_CSV, panel_df, "csv"),
        lambda: draft.replace(QUARANTINE, malformed_df),
    )
    panel_metrics = panel_observation.get
    quarantined_count = quarantine_observation.get["rows"]
    draft.notes[CLEANING_REPORT] = {
        "rows_read": panel_metrics["copies"] + quarantined_count,
        "rows_quarantined": quarantined_count,
        "duplicates_removed": panel_metrics["copies"] - panel_metrics["rows"],
        "rows_written": panel_metrics["rows"],
    }
    _LOG.info("Cleaned the mobility reports: %s", draft.notes[CLEANING_REPORT])
    return cleaned_df


def validate_cleaned_csv(draft: Draft) -> DataFrame:
    """Read back the draft's cleaned CSV, save its column types, sample rows and profile, and return the profile."""
    cleaned_df = draft.read(CLEANED_CSV)
    draft.notes[COLUMN_TYPES] = dict(cleaned_df.dtypes)
    profile_df, _ = run_concurrently(
        draft.spark,
        lambda: draft.replace(CLEANED_PROFILE, profile_typed(cleaned_df)),
        lambda: draft.replace(SAMPLE_ROWS, cleaned_df.limit(_SAMPLE_SIZE)),
    )
    return profile_df


def publish(snapshot: Snapshot, schema: str) -> None:
    """Register a snapshot's warehouse table and dashboard views in a catalog schema for SQL clients."""
    table = MONTHLY_MOBILITY.publish(snapshot, schema)
    for view in reports.VIEWS:
        view.publish(snapshot.spark, schema, panel=table)


def rebuild_warehouse(
    staged: DataFrame, store: Store, schema: str, strict: bool = False
) -> DataFrame:
    """Profile, clean, validate, load and publish the reports, and return the post-load checks."""
    with store.update() as draft:
        draft.replace(RAW_PROFILE, raw_profile(staged))
        cleaned_df = write_cleaned_csv(draft, staged, strict)
        validate_cleaned_csv(draft)
        loaded_df = draft.replace(
            MONTHLY_MOBILITY.name, MONTHLY_MOBILITY.conform(cleaned_df)
        )
        draft.replace(RECORDS_BY_CLASS, reports.records_by_class(loaded_df))
    publish(store.snapshot(), schema)
    return reports.load_checks(loaded_df)


def _latest_reports(reports_df: DataFrame) -> DataFrame:
    sort_exprs = [f"{name} DESC NULLS LAST" for name in ("loaded_date", *MEASURES)]
    return first_per_key(reports_df, REPORT_KEY, sort_exprs)


def merge_revisions(draft: Draft, staged: DataFrame) -> set[str]:
    """Upsert staged reports into the draft's current reports and return the year partitions that were rewritten.

    The report with the latest ``loaded_date`` replaces the whole row. Ties are broken by ``MEASURES``, descending.
    """
    flagged_df = staged.selectExpr(
        f"{_KEY_REJECT_REASON} AS reason",
        f"{cleaning.RAW_VALUES_ARRAY} AS cells",
        "loaded_date",
    )
    updates_df = cleaning.parse_reports(
        staged.filter(f"{_KEY_REJECT_REASON} IS NULL"), "loaded_date"
    )
    rewritten_years, _ = run_concurrently(
        draft.spark,
        lambda: upsert(
            draft, CURRENT_REPORTS, updates_df, _latest_reports, REPORT_YEAR
        ),
        lambda: draft.append(QUARANTINE, flagged_df.filter("reason IS NOT NULL")),
    )
    return rewritten_years


def upsert_revisions(staged: DataFrame, store: Store, runs: int = 1) -> None:
    """Incrementally load unprocessed batches, keeping the latest report per month and licence class."""
    load_pending_batches(store, {STG_MOBILITY: staged}, merge_revisions, runs)

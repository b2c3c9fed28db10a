"""Monthly mobility totals, updated incrementally as reports and their revisions arrive."""

from pyspark.sql import DataFrame

from tillfare.functions.sql import columns
from tillfare.plans.mobility.reports import TOTALS
from tillfare.plans.mobility.warehouse import (
    CURRENT_REPORTS,
    REPORT_YEAR,
    merge_revisions,
)
from tillfare.sources.store import Draft, Store
from tillfare.streaming.job import StreamJob

MONTHLY_TOTALS = "monthly_totals"


def _apply_micro_batch(draft: Draft, staged: DataFrame) -> None:
    affected_years = merge_revisions(draft, staged)
    # Recompute the affected years in full so that superseded reports no longer count toward the totals.
    agg_exprs = {
        "classes": "count(*)",
        **TOTALS,
        "last_loaded_date": "max(loaded_date)",
    }
    totals_df = (
        draft.read(CURRENT_REPORTS, affected_years)
        .groupBy("month_year")
        .agg(*columns(agg_exprs))
    )
    draft.replace_partitions(MONTHLY_TOTALS, totals_df, REPORT_YEAR, affected_years)


def monthly_totals(staged: DataFrame, store: Store) -> StreamJob:
    """Maintain monthly totals over the latest report for each class."""
    return StreamJob(staged, store, _apply_micro_batch)

"""Exact distributed ranking for any number of rows.

``rank() OVER (ORDER BY ...)`` moves every row to a single partition. This module instead counts rows per value,
buckets the values into narrow ranges that are ranked in parallel, and combines only the range totals in one task.
The queries are built as SQL strings so that catalog views can use them too.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tillfare.functions.numbers import percent
from tillfare.functions.sql import all_of, quote_identifiers
from tillfare.sources.scratch import checkpoint

# SQL formulas that convert a value's position into a rank.
RANK = "rows_before + 1"
DENSE_RANK = "values_before + 1"
PERCENTILE = (
    f"coalesce({percent('rows_before', 'rows_total - 1', places=1, precision=4)}, 0.0)"
)

# Buckets are 0.4% wide, so fewer than 24,000 of them cover all decimal(22,2) values.
_BUCKETS_PER_LOG_UNIT = 256
# Tied rows are salted into this many buckets to avoid skew when their rank is joined back.
_TIE_SALT_BUCKETS = 1024


@dataclass(frozen=True)
class Ranking:
    """Specifies a ranking by the non-null numeric column ``value``, either global or partitioned by ``within``."""

    value: str
    formula: str = RANK
    within: tuple[str, ...] = ()
    descending: bool = True


def _null_safe_join_condition(left: str, right: str, keys: Sequence[str]) -> str:
    # Plain equality would add not-null filters to only some branches of the plan, preventing scan reuse.
    return all_of(f"{left}.{key} <=> {right}.{key}" for key in keys)


def positions_sql(
    counts: str,
    value_col: str,
    group_cols: Sequence[str] = (),
    descending: bool = False,
    ranges: str | None = None,
) -> str:
    """Build SQL that adds ``rows_before``, ``values_before`` and ``rows_total`` to value counts.

    ``counts`` is a relation with ``value_col``, ``group_cols`` and a frequency in ``copies``. A value may appear
    in several rows. ``ranges`` is a bucket ID expression that increases with the value. The log-scale default
    suits monetary amounts and counts, where a narrow bucket can only hold a few distinct values.
    """
    ranges = (
        ranges
        or f"floor(sign({value_col}) * log1p(abs({value_col})) * {_BUCKETS_PER_LOG_UNIT})"
    )
    direction = "DESC" if descending else "ASC"
    partition_clause = f"PARTITION BY {', '.join(group_cols)}" if group_cols else ""
    range_key = ", ".join([*group_cols, "_range"])
    range_window = f"PARTITION BY {range_key} ORDER BY {value_col} {direction}"
    offset_window = f"{partition_clause} ORDER BY _range {direction}"
    # Without groups there is only one row per range, which is small enough to broadcast.
    hint = "" if group_cols else "/*+ BROADCAST(range_starts) */"
    return f"""
        WITH in_ranges AS (
            SELECT *,
                   sum(copies) OVER ({range_window}) - sum(copies) OVER ({range_window} RANGE CURRENT ROW) AS _rows,
                   dense_rank() OVER ({range_window}) AS _values
            FROM (SELECT *, {ranges} AS _range FROM {counts})
        ),
        range_starts AS (
            SELECT {range_key},
                   sum(sum(copies)) OVER ({offset_window}) - sum(copies) AS _first_row,
                   sum(max(_values)) OVER ({offset_window}) - max(_values) AS _first_value,
                   sum(sum(copies)) OVER ({partition_clause}) AS rows_total
            FROM in_ranges
            GROUP BY {range_key}
        )
        SELECT {hint} in_ranges.* EXCEPT (_range, _rows, _values), rows_total,
               _first_row + _rows AS rows_before,
               _first_value + _values - 1 AS values_before
        FROM in_ranges JOIN range_starts ON {_null_safe_join_condition("in_ranges", "range_starts", [*group_cols, "_range"])}
    """


def ranked_sql(source: str, rankings: Mapping[str, Ranking]) -> str:
    """Build SQL that adds one column per ranking to the relation ``source``."""
    joins = []
    for name, ranking in rankings.items():
        keys = [*ranking.within, ranking.value, "_slice"]
        counts = f"(SELECT {quote_identifiers(keys)}, count(*) AS copies FROM dealt GROUP BY ALL)"
        positions = positions_sql(
            counts, ranking.value, ranking.within, ranking.descending
        )
        ranks = f"(SELECT {quote_identifiers(keys)}, {ranking.formula} AS {name} FROM ({positions})) AS by_{name}"
        joins.append(
            f"JOIN {ranks} ON {_null_safe_join_condition('dealt', f'by_{name}', keys)}"
        )
    # Hashing whole rows makes every branch read the same columns, so Spark computes the source only once.
    return f"""
        WITH dealt AS (SELECT *, pmod(xxhash64(*), {_TIE_SALT_BUCKETS}) AS _slice FROM {source})
        SELECT dealt.* EXCEPT (_slice), {", ".join(rankings)} FROM dealt {" ".join(joins)}
    """


def with_ranks(df: DataFrame, **rankings: Ranking) -> DataFrame:
    """Add one column per ranking. The input is read several times, so it is checkpointed first."""
    return df.sparkSession.sql(ranked_sql("{rows}", rankings), rows=checkpoint(df))


def with_share_of_total(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add a column with each row's percentage of the total of a decimal column."""
    checkpointed_df = checkpoint(df)
    with_total = checkpointed_df.withColumn(
        "_total", checkpointed_df.selectExpr(f"sum({value_col})").scalar()
    )
    return with_total.selectExpr(
        "*", f"{percent(value_col, '_total')} AS {output_col}"
    ).drop("_total")


def top_k(
    df: DataFrame, k: int, value_col: str, tiebreakers: Sequence[str]
) -> DataFrame:
    """Return the top ``k`` rows by ``value_col``, breaking ties by ``tiebreakers`` in ascending order."""
    return df.orderBy(desc(value_col), *tiebreakers).limit(k)

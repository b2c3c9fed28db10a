"""Skew-resistant joins, for data in which one key holds a large share of the rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr, xxhash64
from pyspark.sql.types import DateType, DecimalType, IntegralType

from tillfare.functions.sql import quote_identifiers, quoted
from tillfare.operators.sizing import (
    estimated_bytes,
    fits_broadcast,
    repartition_for_fanout,
    estimate_task_count,
)
from tillfare.session import get_shuffle_partitions

HOT_KEY_ROWS = 10_000
# Column holding the ID of the shuffle partition (task) that a row is assigned to.
TASK_COLUMN = "_task"

_SAMPLE_FRACTION = 0.01
# A key outside the top 1,000 holds under 0.1% of the rows, which AQE's skew join handling can absorb.
_MAX_HOT_KEYS = 1_000
_SALTS_PER_PARTITION = 4


def hot_keys(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of the keys estimated, from a sample, to have at least ``HOT_KEY_ROWS`` rows."""
    key_counts = (
        rows.select(*keys)
        .sample(_SAMPLE_FRACTION, seed=0)
        .groupBy(xxhash64(*keys))
        .count()
    )
    hot_key_counts = key_counts.filter(
        f"count >= {HOT_KEY_ROWS * _SAMPLE_FRACTION}"
    ).orderBy(desc("count"))
    return [key_hash for key_hash, _ in hot_key_counts.take(_MAX_HOT_KEYS)]


def has_hot_key(key: str, hot_hashes: Sequence[int]) -> str:
    """Return a SQL predicate that matches ``key`` (one or more SQL expressions) against :func:`hot_keys` hashes."""
    return (
        f"(xxhash64({key}) IN ({', '.join(f'{key_hash}L' for key_hash in hot_hashes)}))"
        if hot_hashes
        else "false"
    )


@dataclass(frozen=True)
class Placement:
    """Skew-aware partitioner that lets all aggregations and joins whose keys include ``TASK_COLUMN`` share one shuffle.

    ``key``, ``identity`` and ``group`` are SQL expressions. Rows with the same key go to the same partition, except
    that ``hot`` keys are salted by ``identity``, which must be equal for duplicate rows. Keys in the same group, such
    as an output partition, are spread over ``tasks_per_group`` shuffle partitions.
    """

    key: str
    identity: str
    hot: Sequence[int]
    tasks: int
    group: str
    tasks_per_group: int

    @classmethod
    def plan(
        cls, rows: DataFrame, key: str, identity: str, group: str | None = None
    ) -> "Placement":
        """Size a placement from all the rows it will partition. They only affect load balance, never results."""
        hot_hashes = hot_keys(rows.selectExpr(f"{key} AS key"), ["key"])
        if group is None:
            num_tasks = estimate_task_count(rows.sparkSession, rows.count())
            return cls(key, identity, hot_hashes, num_tasks, "0", num_tasks)
        group_sizes = dict(
            rows.groupBy(expr(f"IF({has_hot_key(key, hot_hashes)}, NULL, {group})"))
            .count()
            .collect()
        )
        total_rows = max(sum(group_sizes.values()), 1)
        max_group_size = max(
            (size for name, size in group_sizes.items() if name is not None), default=1
        )
        num_tasks = estimate_task_count(rows.sparkSession, total_rows)
        return cls(
            key,
            identity,
            hot_hashes,
            num_tasks,
            group,
            ceil(num_tasks * max_group_size / total_rows),
        )

    def label(self, rows: DataFrame) -> DataFrame:
        """Add each row's target partition ID as ``TASK_COLUMN``."""
        salted_id = f"pmod(xxhash64({self.identity}), {self.tasks})"
        partition_id = f"IF({has_hot_key(self.key, self.hot)}, {salted_id}, {self._home(self.key)})"
        # A nullable column would be evaluated a second time for the not-null filter that a join adds.
        return rows.selectExpr(
            "*", f"coalesce(int({partition_id}), 0) AS {TASK_COLUMN}"
        )

    def label_partners(self, lookup_df: DataFrame, key: str) -> DataFrame:
        """Replicate each lookup row once per ``TASK_COLUMN`` value that rows with its key may have."""
        task_ids = f"IF({has_hot_key(key, self.hot)}, sequence(0, {self.tasks - 1}), array(int({self._home(key)})))"
        return lookup_df.selectExpr("*", f"explode({task_ids}) AS {TASK_COLUMN}")

    def send(self, labelled_df: DataFrame) -> DataFrame:
        """Shuffle each row to the partition given by its ``TASK_COLUMN``."""
        return labelled_df.repartitionById(self.tasks, col(TASK_COLUMN))

    def _home(self, key: str) -> str:
        group_tasks = self.tasks_per_group
        return f"pmod(({self.group}) * {group_tasks}L + pmod(xxhash64({key}), {group_tasks}), {self.tasks})"


def _deterministic_salt(rows: DataFrame) -> str:
    """Return a SQL salt expression that spreads rows, even duplicates, and is stable across task retries.

    It hashes the partition ID and the integral, decimal and date columns. Random numbers or row positions
    would depend on row order.
    """
    cols = [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, IntegralType | DecimalType | DateType)
    ]
    return f"hash({', '.join(['spark_partition_id()', *map(quoted, cols)])})"


def join_many_to_one(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
    placement: Placement | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup with at most one row per key: ``inner``, ``left``, ``left_semi`` or ``left_anti``.

    ``lookup_df`` is broadcast if it is small enough. Otherwise hot keys are salted and their lookup rows are
    replicated for each salt value. Hot key detection only affects load balance, never the result.
    ``keys_like`` is a cheaper DataFrame than ``df`` to sample for hot keys, such as its source table.
    If ``df`` is already partitioned by a ``placement`` on these keys, only ``lookup_df`` is shuffled.
    """
    keys = list(keys)
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), keys, how)
    if placement:
        return df.join(
            placement.send(
                placement.label_partners(lookup_df, quote_identifiers(keys))
            ),
            [*keys, TASK_COLUMN],
            how,
        )
    hot_hashes = hot_keys(df if keys_like is None else keys_like, keys)
    if not hot_hashes:
        return df.join(lookup_df, keys, how)
    if df.select(keys).dtypes != lookup_df.select(keys).dtypes:
        raise TypeError(
            f"Both sides of the join need the same types for {', '.join(keys)}"
        )

    num_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    is_hot = has_hot_key(quote_identifiers(keys), hot_hashes)
    salted_df = df.selectExpr(
        "*", f"IF({is_hot}, pmod({_deterministic_salt(df)}, {num_salts}), 0) AS _slice"
    )
    replicated_df = lookup_df.selectExpr(
        "*", f"explode(IF({is_hot}, sequence(0, {num_salts - 1}), array(0))) AS _slice"
    )
    return salted_df.join(replicated_df, [*keys, "_slice"], how).drop("_slice")


def cross_join_cases(
    rows: DataFrame, cases: DataFrame, max_inline_bytes: int = 1 << 20
) -> DataFrame:
    """Cross join ``rows`` with planning cases, such as policies or runs.

    Cases of up to ``max_inline_bytes`` are collected into one array that each task explodes locally, which avoids
    a shuffle. Larger case tables are replicated for each block of rows and joined with a shuffle.
    """
    if estimated_bytes(cases) <= max_inline_bytes:
        cases_array = (
            cases.coalesce(1)
            .selectExpr("collect_list(struct(*, true AS _is_case))")
            .scalar()
        )
        # With plain inline, Spark would copy the subquery into non-empty filters pushed down through the plan.
        exploded_df = rows.withColumn("_cases", cases_array).selectExpr(
            "*", "inline_outer(_cases)"
        )
        return exploded_df.filter("_is_case").drop("_cases", "_is_case")
    num_blocks = get_shuffle_partitions(rows.sparkSession)
    with_block_id = rows.selectExpr(
        "*", f"pmod(spark_partition_id(), {num_blocks}) AS _block"
    )
    replicated_cases = cases.selectExpr(
        "*", f"explode(sequence(0, {num_blocks - 1})) AS _block"
    )
    return (
        repartition_for_fanout(with_block_id, "_block")
        .join(replicated_cases, "_block")
        .drop("_block")
    )

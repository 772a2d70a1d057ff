"""Ranks and running aggregates that avoid moving a whole table or group into one partition."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from fantally.functions.constants import typed_literal
from fantally.operators.joins import join_null_safe
from fantally.sources.storage import checkpoint

Order = Sequence[Column | str]


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate and the function that merges two of its partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    include_current: bool

    def over(self, value: Column | str, window: WindowSpec) -> Column:
        """Aggregate ``value`` from the start of an ordered window up to each row."""
        frame_end = 0 if self.include_current else -1
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )


def running_sum(value: Column | str) -> RunningAggregate:
    """Return the cumulative sum of ``value``, including the current row."""
    return RunningAggregate(
        value, F.sum, lambda a, b: coalesce(a + b, a, b), include_current=True
    )


def greatest_before(value: Column | str) -> RunningAggregate:
    """Return the maximum of ``value`` over the preceding rows (null for the first row)."""
    return RunningAggregate(value, F.max, greatest, include_current=False)


def least_before(value: Column | str) -> RunningAggregate:
    """Return the minimum of ``value`` over the preceding rows (null for the first row)."""
    return RunningAggregate(value, F.min, least, include_current=False)


def with_running_aggregate(
    df: DataFrame,
    name: str,
    agg: RunningAggregate,
    order_by: Order,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add a running aggregate within each group of ``keys``, scaling to groups of any size.

    Rows are range-partitioned into similarly sized partitions, which splits skewed groups. Each
    partition is aggregated independently, then combined with the group's total from preceding
    partitions. ``order_by`` must be unique within a group, so pre-aggregate tied rows.
    """
    repartitioned = df.repartitionByRange(*keys, *order_by)
    partitioned = checkpoint(repartitioned.withColumn("_slice", spark_partition_id()))
    local_agg = agg.over(
        agg.value, Window.partitionBy("_slice", *keys).orderBy(*order_by)
    )
    num_partitions = partitioned.rdd.getNumPartitions()
    if num_partitions <= 1:
        return partitioned.withColumn(name, local_agg).drop("_slice")

    # Only a partition's first group can start earlier, so this has at most one row per partition.
    preceding_totals = broadcast(_preceding_slice_totals(partitioned, agg, keys))
    # Hash partitioning on the partition ID would give some tasks several ranges and others none.
    partials = partitioned.repartitionById(num_partitions, "_slice").withColumn(
        name, local_agg
    )
    return (
        join_null_safe(partials, preceding_totals, ["_slice", *keys], "left")
        .withColumn(name, agg.combine(col("_carried"), col(name)))
        .drop("_slice", "_carried")
    )


def _preceding_slice_totals(
    partitioned: DataFrame, agg: RunningAggregate, keys: Sequence[str]
) -> DataFrame:
    window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partitioned.groupBy("_slice", *keys)
        .agg(agg.aggregate(agg.value).alias("_subtotal"))
        .select(
            "_slice", *keys, agg.aggregate("_subtotal").over(window).alias("_carried")
        )
        .filter(col("_carried").isNotNull())
    )


def with_running_aggregate_by_period(
    df: DataFrame,
    aggs: Mapping[str, RunningAggregate],
    period: Column,
    order_by: Order,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Like ``with_running_aggregate``, but split large groups by ``period``.

    Nothing is materialized, but ``df`` is scanned twice. Each period of a group starts with a
    temporary seed row that aggregates the preceding periods. ``period`` must be non-decreasing
    with respect to ``order_by``.
    """
    input_cols = {name: coalesce(agg.value) for name, agg in aggs.items()}
    inputs = df.withColumns({"_period": period, **input_cols})
    group_window = Window.partitionBy(*keys).orderBy("_period")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    seed_rows = (
        inputs.groupBy(*keys, "_period")
        .agg(*(agg.aggregate(name).alias(name) for name, agg in aggs.items()))
        .withColumns(
            {name: aggs[name].aggregate(name).over(preceding_window) for name in aggs}
        )
        .withColumn("_opens", lit(True))
    )
    period_window = Window.partitionBy(*keys, "_period").orderBy(
        desc("_opens"), *order_by
    )
    result_cols = {name: agg.over(name, period_window) for name, agg in aggs.items()}
    return (
        inputs.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(result_cols)
        .filter(col("_opens").isNull())
        .drop("_period", "_opens")
    )


def with_rank(df: DataFrame, order_by: Order, keys: Sequence[str] = ()) -> DataFrame:
    """Add a 1-based row number per group. Column order: keys, ``rank``, remaining columns."""
    if not keys:
        return _rank_sorted(df.orderBy(*order_by))
    return _reorder_rank_columns(
        with_running_aggregate(df, "rank", running_sum(lit(1)), order_by, keys), keys
    )


def _rank_sorted(sorted_df: DataFrame) -> DataFrame:
    """Rank a sorted DataFrame using per-partition offsets, avoiding another shuffle."""
    id_cols = {"_slice": spark_partition_id(), "_place": monotonically_increasing_id()}
    indexed = checkpoint(sorted_df.withColumns(id_cols))
    partition_stats = sorted(
        indexed.groupBy("_slice").agg(F.min("_place"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1]["_slice"] + 1 if partition_stats else 0)
    next_rank = 1
    for partition_id, first_row_id, row_count in partition_stats:
        offsets[partition_id] = next_rank - first_row_id
        next_rank += row_count
    rank = col("_place") + get(typed_literal(offsets, "array<bigint>"), "_slice")
    return indexed.select(rank.alias("rank"), *sorted_df.columns)


def top(df: DataFrame, n: int, order_by: Order, keys: Sequence[str] = ()) -> DataFrame:
    """Return the top ``n`` rows per group. Column order: keys, ``rank``, remaining columns.

    Spark's window group limit optimization applies the limit before the shuffle, so skewed groups
    are cheap. It does not apply to a large ``n``, in which case this falls back to ``with_rank``.
    """
    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return with_rank(df, order_by, keys).filter(col("rank") <= n)
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return _reorder_rank_columns(
        df.withColumn("rank", rank).filter(col("rank") <= n), keys
    )


def _reorder_rank_columns(ranked: DataFrame, keys: Sequence[str]) -> DataFrame:
    other_cols = [name for name in ranked.columns if name not in (*keys, "rank")]
    return ranked.select(*keys, col("rank").cast("bigint"), *other_cols)

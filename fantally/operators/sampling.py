"""Uniform sampling that is deterministic for a seed, regardless of row order or partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    explode,
    get,
    isnull,
    least,
    lit,
    log1p,
    pmod,
    sequence,
    sort_array,
    xxhash64,
)

from fantally.functions.chance import uniform_from_hash
from fantally.operators.joins import join_lookup, join_null_safe
from fantally.operators.ordering import top
from fantally.sources.storage import checkpoint

_BUCKETS_PER_DRAW = 32


def sample_per_group(df: DataFrame, key: str, n: int, seed: int = 42) -> DataFrame:
    """Sample ``n`` rows per group without replacement, adding ``slot`` and ``population``.

    Each duplicate row has its own chance of selection, so duplicates must be counted. To avoid
    shuffling all rows, each group is hashed into buckets and sampled in two stages. The first
    assigns slots to buckets using only bucket sizes. The second samples rows within those buckets.
    """
    bucket_index = pmod(_row_hash(df.columns, seed), lit(_BUCKETS_PER_DRAW * max(n, 1)))
    bucketed = df.withColumn("_bucket", xxhash64(key, bucket_index))
    bucket_sizes = checkpoint(
        bucketed.groupBy(key, "_bucket").agg(count("*").alias("_copies"))
    )
    populations = bucket_sizes.groupBy(key).agg(F.sum("_copies").alias("population"))
    sampled_buckets = (
        join_null_safe(
            _sample_counted_rows(bucket_sizes, [key], n, seed), populations, [key]
        )
        .groupBy("_bucket", "population", col("_copies").alias("_rows"))
        .agg(sort_array(collect_list(col("rank").cast("int"))).alias("_slots"))
    )
    candidates = (
        join_lookup(bucketed, sampled_buckets, "_bucket", weight="_rows")
        .groupBy(*bucketed.columns, "_slots", "population")
        .agg(count("*").alias("_copies"))
    )
    other_cols = [name for name in df.columns if name != key]
    return (
        _sample_counted_rows(candidates, ["_bucket"], n, seed)
        .select(
            key, get("_slots", col("rank") - 1).alias("slot"), "population", *other_cols
        )
        .filter(col("slot").isNotNull())
    )


def _row_hash(columns: Sequence[str], seed: int) -> Column:
    # xxhash64 skips nulls, so add null flags to distinguish (1, null) from (null, 1).
    return xxhash64(lit(seed), *columns, *(isnull(name) for name in columns))


def _sample_counted_rows(
    counts: DataFrame, keys: Sequence[str], n: int, seed: int
) -> DataFrame:
    """Sample ``n`` rows per group from rows with a ``_copies`` count; ``rank`` is the draw order.

    Each copy gets an exponential arrival time, and the earliest are selected. A row's times are
    generated in order as cumulative sums of spacings (Renyi, 1953), so the cost is bounded by ``n``
    rather than the number of copies. Later times are generated only for rows whose first time is
    among the ``n`` earliest.
    """

    def draw_spacing(index: Column) -> Column:
        remaining_copies = col("_copies") - index + 1
        # Hashes are type-sensitive, so cast to get the same first spacing in both passes.
        return (
            -log1p(-uniform_from_hash("_identity", index.cast("bigint")))
            / remaining_copies
        )

    def select_earliest(df: DataFrame, arrival_time: Column) -> DataFrame:
        return top(
            df.withColumn("_time", arrival_time), n, ["_time", "_identity"], keys
        )

    hashed = counts.withColumn("_identity", _row_hash(counts.columns, seed))
    indices = explode(sequence(lit(1), least("_copies", lit(n))))
    copies = (
        select_earliest(hashed, draw_spacing(lit(1)))
        .drop("rank")
        .withColumn("_place", indices)
    )
    arrival_time = aggregate(
        sequence(lit(1), "_place"), lit(0.0), lambda acc, i: acc + draw_spacing(i)
    )
    return select_earliest(copies, arrival_time).select("rank", *counts.columns)

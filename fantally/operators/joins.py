"""Skew-aware joins that handle hot keys with broadcasting and salting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from fantally.operators.bloom import BloomFilter
from fantally.sources.storage import checkpoint

BROADCAST_BYTES = 64 << 20
ROWS_PER_TASK = 2_000_000
_MOST_HOT_KEYS = 100_000
_SALTS_IN_STREAMS = 32


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join on ``keys`` using null-safe equality."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    weight: str | None = None,
    how: str = "inner",
) -> DataFrame:
    """Checkpoint ``lookup`` so it is computed only once, then call ``join_materialized``."""
    return join_materialized(rows, checkpoint(lookup), key, weight, how)


def join_sparse(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Perform an inner ``join_lookup`` where few rows match, avoiding a shuffle of the rest."""
    lookup = checkpoint(lookup)
    if _estimate_size_bytes(lookup) <= BROADCAST_BYTES:
        return rows.join(broadcast(lookup), key)
    bloom_filter = BloomFilter(lookup.select(xxhash64(key)), bits_per_hash=16)
    candidates, _ = bloom_filter.split(rows, xxhash64(key))
    return join_materialized(candidates, lookup, key)


def join_materialized(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    weight: str | None = None,
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join ``rows`` to a materialized lookup table with few rows per ``key``.

    The lookup is broadcast if its estimated size is small enough. Otherwise both sides are shuffled
    and each hot key is salted in proportion to its row count. ``weight`` names a lookup column with
    the approximate number of ``rows`` per key; if omitted, the rows are counted. Streaming rows
    cannot be counted, so every key of a stream gets the same fixed number of salts.
    """
    if _estimate_size_bytes(lookup) <= BROADCAST_BYTES:
        return rows.join(broadcast(lookup), key, how)
    if rows.isStreaming:
        return _join_salted(rows, lookup, key, lit(_SALTS_IN_STREAMS), how)

    weights = (
        lookup.groupBy(key).max(weight)
        if weight
        else checkpoint(rows.groupBy(key).count())
    )
    hot_keys = broadcast(_find_hot_keys(weights.toDF(key, "_weight")))
    rows, lookup = (side.join(hot_keys, key, "left") for side in (rows, lookup))
    return _join_salted(rows, lookup, key, coalesce("_salts", lit(1)), how)


def _join_salted(
    rows: DataFrame, lookup: DataFrame, key: str, num_salts: Column, how: str
) -> DataFrame:
    salted = rows.withColumn("_salt", spark_partition_id() % num_salts)
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [key, "_salt"], how)
        .drop("_salt")
    )


def _find_hot_keys(weights: DataFrame) -> DataFrame:
    """Return the keys with too many rows for one task, with their salt count in ``_salts``.

    Each has more than ``1 / _MOST_HOT_KEYS`` of all rows, which bounds the size of the result.
    """
    (total_rows,) = weights.agg(zeroifnull(F.sum("_weight"))).first()
    rows_per_task = max(ROWS_PER_TASK, total_rows // _MOST_HOT_KEYS)
    salt_counts = weights.withColumn(
        "_salts", ceil(col("_weight") / rows_per_task).cast("int")
    )
    return salt_counts.filter(col("_salts") > 1).drop("_weight")


def _estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the size in bytes of a hash table built from ``df``."""
    row_bytes = lit(16 * (len(df.columns) + 1))
    for field in df.schema:
        if isinstance(field.dataType, (StringType, ArrayType, MapType, StructType)):
            row_bytes += zeroifnull(octet_length(col(field.name).cast("string")))
    return df.agg(zeroifnull(F.sum(row_bytes))).first()[0]

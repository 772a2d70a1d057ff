"""Approximate nearest neighbour search by inner product, using one vantage-point tree per shard.

Vectors are hash-partitioned by id into shards, and queries into blocks, so both stay bounded in
size however similar the vectors are. Each task searches one shard for one block of queries. Blocks
are large enough that rebuilding the tree for each is cheap relative to the search. A task emits
only the top-k results for each query.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from fantally.llm.vantage_trees import NO_NEIGHBOUR_ID, KnnSearch, VantagePointTree
from fantally.operators.ordering import top
from fantally.sources.storage import checkpoint

NUMBERS_PER_SHARD = 1 << 21
NUMBERS_PER_BLOCK = 1 << 19


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    factor: float = 1.0,
    leaf_size: int = 256,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for the ``k`` nearest vectors found per query.

    Both inputs have columns ``(vec_id, embedding)``. The score is the double-precision inner
    product, ties go to the smaller id, and a query never matches its own id. A ``factor`` of 1 is
    exact. Larger values prune more aggressively; use ``measure_recall`` to check the recall loss.

    Rows are dropped if the id is null, or the vector is null, empty, zero, or has a null or
    non-finite component. Rows are deduplicated by id, keeping the greatest vector. Only vectors of
    the same dimension are compared. A query with fewer than ``k`` candidates returns them all.
    Other columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1 or factor < 1 or leaf_size < 1:
        raise ValueError("k, factor and leaf_size must be at least 1")

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(shard, block, k, factor, leaf_size)

    vectors = checkpoint(_clean_vectors(vectors))
    queries = checkpoint(_clean_vectors(queries))
    num_shards = _count_partitions(vectors, NUMBERS_PER_SHARD)
    num_blocks = _count_partitions(queries, NUMBERS_PER_BLOCK)
    group_keys = ["dimensions", "shard", "block"]
    keyed_vectors = vectors.withColumns(
        {
            "shard": _hash_partition_id(num_shards),
            "block": _explode_partition_ids(num_blocks),
        }
    )
    keyed_queries = queries.withColumns(
        {
            "shard": _explode_partition_ids(num_shards),
            "block": _hash_partition_id(num_blocks),
        }
    )
    candidates = (
        keyed_vectors.groupBy(group_keys)
        .cogroup(keyed_queries.groupBy(group_keys))
        .applyInArrow(search, "query_id bigint, vec_id bigint, score double")
    )
    top_k = top(candidates, k, [desc("score"), "vec_id"], ["query_id"])
    return top_k.withColumn("rank", col("rank").cast("int"))


def measure_recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours in ``retrieved``, or 1 if ``exact`` is empty."""
    hits = retrieved.select("query_id", "vec_id", lit(1).alias("hit"))
    joined = exact.join(hits, ["query_id", "vec_id"], "left")
    return joined.agg(coalesce(avg(zeroifnull("hit")), lit(1.0))).first()[0]


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    return (
        vectors.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)
        .groupBy(col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.max("embedding").alias("embedding"))
        .withColumn("dimensions", size("embedding"))
    )


def _count_partitions(vectors: DataFrame, values_per_partition: int) -> int:
    return (
        vectors.agg(zeroifnull(F.sum("dimensions"))).first()[0] // values_per_partition
        + 1
    )


def _hash_partition_id(parts: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(parts)).cast("int")


def _explode_partition_ids(parts: int) -> Column:
    return explode(sequence(lit(0), lit(parts - 1)))


def _unpack_vectors(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    rows = rows.sort_by("vec_id")
    flat_values = rows["embedding"].combine_chunks().flatten().to_numpy()
    return rows["vec_id"].to_numpy(), flat_values.reshape(len(rows), -1).astype(
        np.float64
    )


def _top_k_eligible(vectors: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the first ``k + 1`` occurrences of each distinct vector.

    Duplicates always tie, so only the first ``k`` other than the query itself can be returned.
    """
    as_bytes = vectors.view(np.dtype((np.void, vectors[0].nbytes))).ravel()
    order = np.argsort(as_bytes, kind="stable")
    group_starts = np.searchsorted(as_bytes[order], as_bytes[order])
    return order[np.arange(len(order)) - group_starts <= k]


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, factor: float, leaf_size: int
) -> pa.Table:
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    )
    if not len(shard) or not len(block):
        return schema.empty_table()
    (ids, vectors), (query_ids, queries) = _unpack_vectors(shard), _unpack_vectors(
        block
    )
    eligible_idx = _top_k_eligible(vectors, k)
    tree = VantagePointTree(ids[eligible_idx], vectors[eligible_idx], leaf_size)
    top_k = KnnSearch(tree, query_ids, queries, k, factor)
    is_filled = top_k.ids != NO_NEIGHBOUR_ID
    result_query_ids = query_ids[np.nonzero(is_filled)[0]]
    return pa.table(
        [result_query_ids, top_k.ids[is_filled], top_k.scores[is_filled]], schema
    )

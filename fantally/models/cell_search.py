"""Nearest neighbour search over terms by cosine similarity, using an inverted file (IVF) index.

Each vector is assigned to the cell of its nearest centroid, and each query probes its nearest
cells. Oversized cells are split into partitions that are all searched, so no candidate is dropped.
The number of probes needed depends on the data, so it is estimated before each search.

Partitions are grouped into *shards*, and a query is shuffled to a shard only once, however many
partitions it probes there. A first pass over its closest cells gives a lower bound (``floor``) on
the similarity of its neighbours. Candidates below that threshold are never sorted or shuffled.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    desc,
    explode,
    get,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from fantally.functions.constants import typed_literal
from fantally.operators.ordering import top
from fantally.sources.storage import checkpoint

TERMS_PER_PART = 2_000
ASKERS_PER_BLOCK = 50_000
# The partitions that a query probes in a shard are encoded as one 64-bit mask.
PARTS_PER_SHARD = 63

_MOST_CELLS = 16_384
# Centroids are fitted on a sample of this many vectors per cell. All vectors are then assigned.
_SAMPLE_PER_CELL = 32
_CENTRE_STEPS = 3
# Number of terms sampled for an exact search to find which cells hold their true neighbours.
_TRIAL_TERMS = 1_000
_FIRST_PROBES = 3
_NO_FLOOR = -2.0
# Exceeds any difference between a single-precision cosine and the reported similarity.
_ROUNDING = 1e-4
_VECTORS_AT_ONCE = 512
_FOUND = "term string, neighbour string, similarity double"

# Query indices, candidate indices, and their similarities.
_Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-30)


def pack_vectors(vectors: np.ndarray) -> pa.Array:
    """L2-normalise each row and serialise it as float16 bytes."""
    return pa.array(
        [row.tobytes() for row in _unit(vectors).astype(np.float16)], pa.binary()
    )


def unpack_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Deserialise one or more vectors from ``pack_vectors`` into unit-length rows."""
    flat_values = np.frombuffer(b"".join(vectors.to_pylist()), np.float16)
    return _unit(flat_values.reshape(len(vectors), -1).astype(np.float32))


def nearest_terms(
    vectors: DataFrame, count: int, probes: int = 16, recall: float = 0.93
) -> DataFrame:
    """Return ``(term, rank, neighbour, similarity)`` for a materialised ``(term, vector)`` table.

    Each term probes at least ``probes`` cells, or more if a sample needs them to reach ``recall``.
    No cell is empty and more than ``count`` are probed, so each neighbour list is always full.
    """
    if not (num_terms := vectors.count()):
        return vectors.selectExpr(
            "term", "0L AS rank", "term AS neighbour", "0D AS similarity"
        )
    centroids = vectors.sparkSession.sparkContext.broadcast(
        _fit_centroids(vectors, num_terms)
    )

    def assign_cells(batch: pa.Array) -> pa.Array:
        return pa.array(
            _nearest_indices(unpack_vectors(batch), centroids.value, 1)[:, 0]
        )

    # Terms with identical vectors always tie, so only the first count + 1 can be neighbours.
    candidates = top(vectors, count + 1, ["term"], ["vector"])
    cell = arrow_udf(assign_cells, "bigint")("vector")
    indexed = checkpoint(candidates.select("term", "vector", cell.alias("cell")))
    probes = max(
        probes,
        _estimate_probes(recall, vectors, indexed, centroids.value, count),
        count + 1,
    )
    sharded, partition_cells = _assign_shards(indexed)

    def search(queries: DataFrame, num_probes: int) -> DataFrame:
        masks = posexplode(_probe_masks(centroids, partition_cells, num_probes)).alias(
            "shard", "parts"
        )
        routed_queries = queries.select("term", "vector", "floor", masks).filter(
            col("parts") != 0
        )
        return _search_shards(sharded, routed_queries, count)

    first_pass = search(
        vectors.withColumn("floor", lit(_NO_FLOOR)), min(probes, _FIRST_PROBES)
    )
    thresholds = first_pass.filter(col("rank") == count).select(
        "term", col("similarity").alias("floor")
    )
    with_thresholds = vectors.join(thresholds, "term", "left").fillna(
        _NO_FLOOR, ["floor"]
    )
    return search(checkpoint(with_thresholds), probes)


def _assign_shards(indexed: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Return the vectors with ``shard`` and shard-local ``part``, and each partition's cell."""
    # Safe to collect: one row per cell.
    cells, sizes = np.array(sorted(indexed.groupBy("cell").count().collect())).T
    partition_cells = np.repeat(cells, -(-sizes // TERMS_PER_PART))
    starts = typed_literal(
        np.searchsorted(partition_cells, range(cells[-1] + 2)).tolist(), "array<bigint>"
    )
    start, end = (get(starts, col("cell").cast("int") + offset) for offset in (0, 1))
    partition = start + _hash_partition_id(end - start)
    shard_cols = {
        "shard": (partition / PARTS_PER_SHARD).cast("int"),
        "part": partition % PARTS_PER_SHARD,
    }
    return indexed.withColumns(shard_cols).drop("cell"), partition_cells


def _probe_masks(
    centroids: Broadcast, partition_cells: np.ndarray, num_probes: int
) -> Column:
    """Return a bitmask per shard of the partitions in a vector's ``num_probes`` nearest cells."""

    def compute_masks(batch: pa.Array) -> pa.Array:
        partitions = np.arange(len(partition_cells), dtype=np.int64)
        bits = 1 << partitions % PARTS_PER_SHARD
        starts = partitions[::PARTS_PER_SHARD]
        masks = [
            np.add.reduceat(
                _top_k_mask(cosines, num_probes)[:, partition_cells] * bits,
                starts,
                axis=1,
            )
            for _, cosines in _iter_cosine_batches(
                unpack_vectors(batch), centroids.value
            )
        ]
        return pa.array(list(np.vstack(masks)), pa.list_(pa.int64()))

    # Mark as nondeterministic, or Spark evaluates the UDF again just to check for an empty array.
    return arrow_udf(compute_masks, "array<bigint>").asNondeterministic()("vector")


def _search_shards(candidates: DataFrame, queries: DataFrame, count: int) -> DataFrame:
    """Cogroup each shard with each block of its queries and return the top matches per term."""
    num_blocks = ceil(F.count("*") / ASKERS_PER_BLOCK).alias("blocks")
    # Safe to broadcast: one row per shard.
    block_counts = broadcast(checkpoint(queries.groupBy("shard").agg(num_blocks)))

    def group_by_block(df: DataFrame, block: Column) -> GroupedData:
        with_block = df.join(block_counts, "shard").select(*df.columns, block)
        return with_block.toDF(*df.columns, "block").groupBy("shard", "block")

    shards = group_by_block(candidates, _explode_partition_ids("blocks"))
    query_blocks = group_by_block(queries, _hash_partition_id("blocks"))
    matches = shards.cogroup(query_blocks).applyInArrow(
        lambda shard, block: _search_shard(shard, block, count), _FOUND
    )
    return _most_similar(matches, count)


def _most_similar(found: DataFrame, count: int) -> DataFrame:
    return top(found, count, [desc("similarity"), "neighbour"], ["term"])


def _estimate_probes(
    recall: float,
    vectors: DataFrame,
    indexed: DataFrame,
    centroids: np.ndarray,
    count: int,
) -> int:
    """Estimate how many cells to probe to reach ``recall``, using an exact search on a sample."""
    sample_df = vectors.orderBy(F.hash("term"), "term").limit(_TRIAL_TERMS)
    queries = sample_df.withColumns(
        {"parts": lit(1), "floor": lit(_NO_FLOOR)}
    ).toArrow()
    candidates = indexed.withColumn("part", lit(0))

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matches = _search_shard(pa.table(batch), queries, count)
            cells = pc.take(
                batch["cell"], pc.index_in(matches["neighbour"], batch["term"])
            )
            yield from matches.append_column("cell", cells).to_batches()

    exact = _most_similar(
        candidates.mapInArrow(search_batches, f"{_FOUND}, cell bigint"), count
    ).toArrow()
    if not len(exact):
        return 1
    cell_ranks = (
        _nearest_indices(
            unpack_vectors(queries["vector"]), centroids, len(centroids)
        ).argsort()
        + 1
    )
    query_idx = pc.index_in(exact["term"], queries["term"]).to_numpy()
    return math.ceil(
        np.quantile(cell_ranks[query_idx, exact["cell"].to_numpy()], recall)
    )


def _iter_cosine_batches(
    vectors: np.ndarray, candidates: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the start index of each batch of vectors and its cosines with all candidates."""
    for start in range(0, len(vectors), _VECTORS_AT_ONCE):
        yield start, vectors[start : start + _VECTORS_AT_ONCE] @ candidates.T


def _nearest_indices(
    vectors: np.ndarray, candidates: np.ndarray, count: int
) -> np.ndarray:
    """Return the indices of each vector's ``count`` nearest candidates, lowest index on ties."""
    blocks = (cosines for _, cosines in _iter_cosine_batches(vectors, candidates))
    if count == 1:
        return np.vstack([block.argmax(axis=1, keepdims=True) for block in blocks])
    return np.vstack(
        [np.argsort(-block, kind="stable")[:, :count].copy() for block in blocks]
    )


def _top_k_mask(values: np.ndarray, count: int) -> np.ndarray:
    """Return a mask of each row's top ``count`` values without sorting, lowest index on ties."""
    count = min(count, values.shape[1])
    kth_largest = np.partition(values, -count)[:, [-count]]
    mask = values >= kth_largest
    excess = mask.sum(axis=1, keepdims=True) - count
    rows = np.flatnonzero(excess)
    is_tied = values[rows] == kth_largest[rows]
    mask[rows] &= ~is_tied | (is_tied[:, ::-1].cumsum(axis=1)[:, ::-1] > excess[rows])
    return mask


def _fit_centroids(vectors: DataFrame, num_terms: int) -> np.ndarray:
    """Fit about ``sqrt(num_terms)`` centroids with spherical k-means, dropping empty clusters."""
    num_cells = min(math.isqrt(num_terms), _MOST_CELLS)
    sample_df = vectors.orderBy(xxhash64("term")).limit(num_cells * _SAMPLE_PER_CELL)
    sample = unpack_vectors(sample_df.toArrow()["vector"])
    centroids = sample[:num_cells]
    for _ in range(_CENTRE_STEPS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _nearest_indices(sample, centroids, 1)[:, 0], sample)
        centroids = _unit(sums)
    return centroids[np.unique(_nearest_indices(sample, centroids, 1))]


def _hash_partition_id(parts: Column | str) -> Column:
    return pmod(xxhash64("term"), parts)


def _explode_partition_ids(parts: str) -> Column:
    return explode(sequence(lit(0), col(parts) - 1))


def _search_shard(candidates: pa.Table, queries: pa.Table, count: int) -> pa.Table:
    """Find each query's top ``count`` candidates in its ``parts``, at or above its ``floor``."""
    schema = pa.schema(
        {"term": pa.string(), "neighbour": pa.string(), "similarity": pa.float64()}
    )
    if not len(candidates) or not len(queries):
        return schema.empty_table()
    candidates = candidates.sort_by("term")
    packed_vectors = candidates["vector"].combine_chunks()
    partitions = candidates["part"].to_numpy()
    query_vectors = unpack_vectors(queries["vector"])
    masks = queries["parts"].to_numpy()
    thresholds = queries["floor"].to_numpy() - _ROUNDING
    # Keep one extra result because a query may match itself.
    pairs, k = [], count + 1
    for partition in np.unique(partitions):
        query_idx, candidate_idx = np.flatnonzero(
            masks >> partition & 1
        ), np.flatnonzero(partitions == partition)
        pair_batches = _iter_candidate_pairs(
            query_vectors[query_idx],
            unpack_vectors(packed_vectors.take(candidate_idx)),
            thresholds[query_idx],
            k,
        )
        pairs += [
            (query_idx[rows], candidate_idx[cols], cosines)
            for rows, cols, cosines in pair_batches
        ]
        if sum(len(rows) for rows, _, _ in pairs) > 2 * k * len(queries):
            pairs = [_top_k_pairs(pairs, k)]
    if not pairs:
        return schema.empty_table()
    rows, cols, cosines = _top_k_pairs(pairs, k)
    matches = pa.table(
        [queries["term"].take(rows), candidates["term"].take(cols), cosines], schema
    )
    return matches.filter(pc.field("term") != pc.field("neighbour"))


def _iter_candidate_pairs(
    queries: np.ndarray, candidates: np.ndarray, thresholds: np.ndarray, count: int
) -> Iterator[_Pairs]:
    """Yield batches pairing each query with its top ``count`` candidates that meet its threshold."""
    for start, approx_cosines in _iter_cosine_batches(queries, candidates):
        active = np.flatnonzero(
            approx_cosines.max(axis=1)
            >= thresholds[start : start + len(approx_cosines)]
        )
        approx_cosines = approx_cosines[active]
        rows, cols = np.divmod(
            np.flatnonzero(_top_k_mask(approx_cosines, count)), len(candidates)
        )
        meets_threshold = approx_cosines[rows, cols] >= thresholds[start + active[rows]]
        rows = start + active[rows[meets_threshold]]
        cols = cols[meets_threshold]
        cosines = (queries[rows] * candidates[cols]).sum(axis=1, dtype=np.float64)
        yield rows, cols, cosines.round(6).clip(-1, 1)


def _top_k_pairs(pairs: list[_Pairs], count: int) -> _Pairs:
    """Return each query's ``count`` most similar pairs, lowest candidate index on ties."""
    rows, cols, cosines = map(np.concatenate, zip(*pairs))
    order = np.lexsort((cols, -cosines, rows))
    order = order[
        np.arange(len(order)) - np.searchsorted(rows[order], rows[order]) < count
    ]
    return rows[order], cols[order], cosines[order]

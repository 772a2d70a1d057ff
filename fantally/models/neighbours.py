"""Find words and hashtags used in similar contexts, as candidates for the team dictionary.

A *context* is a term that occurs near another term. Each term's contexts are weighted using
positive pointwise mutual information (PPMI) and feature-hashed into a fixed-size vector, so even a
spelling seen only once gets an embedding. Terms are compared by cosine similarity.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    log,
    pmod,
    signum,
    stack,
    struct,
    transform,
    xxhash64,
)

from fantally.functions.posts import extract_words_and_hashtags
from fantally.models.cell_search import nearest_terms, pack_vectors
from fantally.operators.joins import join_materialized
from fantally.sources.storage import SaveFn, checkpoint, saved_steps

_EMBEDDING_DIM = 128
_DIMS_PER_CONTEXT = 2


def similar_terms(posts: DataFrame, count: int = 10, reach: int = 8) -> DataFrame:
    """Return ``(term, rank, neighbour, similarity)`` for each term's ``count`` nearest neighbours.

    Every word and hashtag gets ``count`` neighbours regardless of its frequency, unless the
    vocabulary is too small.
    """
    return nearest_terms(context_vectors(posts, reach), count)


def context_vectors(posts: DataFrame, reach: int = 8) -> DataFrame:
    """Return ``(term, vector)`` for every term, using a window of ``reach`` terms on either side.

    Post boundaries also count as contexts, so every term has at least one. Texts are deduplicated.
    """
    term, boundary_token = col("term"), lit([0])
    with saved_steps(posts.sparkSession, "contexts") as save:
        distinct_texts = posts.select("text").distinct()
        tokenized = save(
            distinct_texts.select(extract_words_and_hashtags("text").alias("terms"))
        )
        # Pairs far outnumber terms, so count them by hashed ID and join the terms back afterwards.
        vocabulary = tokenized.select(explode("terms").alias("term")).distinct()
        term_ids = concat(
            boundary_token, transform("terms", lambda t: xxhash64(t)), boundary_token
        )
        context_hashes = [
            F.hash("context", lit(seed)) for seed in range(_DIMS_PER_CONTEXT)
        ]
        return checkpoint(
            _context_weights(tokenized.select(term_ids.alias("numbers")), reach, save)
            .withColumn("draw", explode(array(*context_hashes)))
            .groupBy("number", pmod("draw", lit(_EMBEDDING_DIM)).alias("axis"))
            .agg(F.sum(signum("draw") * col("weight")).alias("value"))
            .groupBy("number")
            .agg(collect_list(struct("axis", "value")).alias("values"))
            .join(vocabulary.withColumn("number", xxhash64(term)), "number")
            .select(
                term, arrow_udf(_to_dense_vectors, "binary")("values").alias("vector")
            )
        )


def _context_weights(texts: DataFrame, reach: int, save: SaveFn) -> DataFrame:
    """Return ``(number, context, weight)``, where weight is the co-occurrence count times PPMI."""
    cooccurrences = save(
        texts.mapInArrow(
            partial(_count_cooccurrences, reach=reach),
            "a bigint, b bigint, together bigint",
        )
        .groupBy(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .agg(F.sum("together").alias("together"))
    )
    symmetric_pairs = stack(lit(2), "a", "b", "b", "a").alias("number", "context")
    pairs = cooccurrences.select(symmetric_pairs, "together")
    totals = save(pairs.groupBy("number").agg(F.sum("together").alias("total")))
    grand_total = totals.agg(F.sum("total")).scalar()
    for key in ("number", "context"):
        pairs = join_materialized(
            pairs, totals.toDF(key, f"{key}_total"), key, f"{key}_total"
        )
    lift = col("together") / col("number_total") * (grand_total / col("context_total"))
    weight = col("together") * greatest(log(lift), lit(0))
    return pairs.select("number", "context", weight.alias("weight"))


def _count_cooccurrences(
    batches: Iterator[pa.RecordBatch], reach: int
) -> Iterator[pa.RecordBatch]:
    """Count pairs of distinct term IDs at most ``reach`` positions apart in a text, per batch."""
    for batch in batches:
        encoded = batch["numbers"].flatten().dictionary_encode()
        codes = encoded.indices.to_numpy().astype(np.int64)
        row_indices = batch["numbers"].value_parent_indices().to_numpy()
        packed_pairs = []
        for distance in range(1, reach + 1):
            a, b = codes[:-distance], codes[distance:]
            is_valid_pair = (row_indices[:-distance] == row_indices[distance:]) & (
                a != b
            )
            packed_pairs.append(
                (np.minimum(a, b) << 32 | np.maximum(a, b))[is_valid_pair]
            )
        pairs, counts = np.unique(np.concatenate(packed_pairs), return_counts=True)
        a, b = map(encoded.dictionary.take, np.divmod(pairs, 1 << 32))
        yield pa.record_batch({"a": a, "b": b, "together": counts})


def _to_dense_vectors(values: pa.Array) -> pa.Array:
    indices, weights = values.flatten().flatten()
    vectors = np.zeros((len(values), _EMBEDDING_DIM))
    vectors[values.value_parent_indices(), indices] = weights
    return pack_vectors(vectors)

"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

The 64 bits of a fingerprint are split into ``max_distance + 3`` blocks. Two fingerprints that
differ in at most ``max_distance`` bits match on at least three blocks, so each is assigned to one
bucket per combination of three (Manku, Jain and Das Sarma, 2007). Skewed buckets are split the same
way on their remaining bits, without losing any near-duplicate pair. Tasks verify Hamming distances
within buckets and emit only enough edges to preserve the connected components.
"""

from functools import partial, reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from fantally.functions.constants import typed_literal
from fantally.llm.batches import Batches, map_texts, rebatch_by_key
from fantally.llm.documents import (
    KEY_COLUMNS,
    build_key_columns,
    with_document_key,
    deduplicate_by_key,
    split_by_keys,
)
from fantally.operators.graphs import connected_components
from fantally.sources.storage import SaveFn, checkpoint, saved_steps

MOST_PER_BUCKET = 2048

_BITS = 64
_SEED = 42
_AGREEING_BLOCKS = 3
_ROWS_AT_ONCE = 8192
_VOTES_AT_ONCE = (1 << 16) - 1


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Return a text's SimHash as a signed 64-bit integer, or 0 if it is null or has no words.

    Words are split on ASCII whitespace, with ``A-Z`` lowercased. Each shingle of ``shingle_words``
    words, or the entire text if shorter, is joined with spaces and hashed with XXH64. A bit is set
    if it is set in more than half of those hashes, so a tie leaves it unset.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text, shingle_words) for text in texts.to_pylist()], pa.int64()
        )

    return map_texts(compute_fingerprints, text, "bigint")


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _VOTES_AT_ONCE):
        bits = np.unpackbits(hashes[start : start + _VOTES_AT_ONCE].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Group near-duplicates, returning ``(doc_id, fingerprint, component_id)`` for each row.

    Fingerprints are connected if they differ in at most ``max_distance`` bits, and ``component_id``
    is the minimum id in the connected component. Null and empty texts have fingerprint 0 and are
    grouped like any other. Long texts are not truncated, and duplicate rows are preserved. A row
    with a null id is still grouped; ``component_id`` is null only if every id in the group is null.
    Other columns are ignored, and empty input produces empty output.
    """
    fingerprints_df = documents.select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    with saved_steps(documents.sparkSession, "simhash") as save:
        fingerprints_df = save(fingerprints_df)
        groups_df = save(
            _find_duplicate_groups(fingerprints_df, col("doc_id"), max_distance, save)
        )
        component_id = coalesce("least", "doc_id").alias("component_id")
        joined_df = fingerprints_df.join(groups_df, "fingerprint", "left")
        return checkpoint(joined_df.select(*fingerprints_df.columns, component_id))


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row from each of the ``near_duplicate_groups``, preserving all columns.

    The row with the lowest id is kept, with nulls last. Ties are broken by a hash of the text.
    """
    fingerprints_df = documents.select(
        *build_key_columns(), fingerprint("text", shingle_words).alias("fingerprint")
    )
    with saved_steps(documents.sparkSession, "simhash") as save:
        fingerprints_df = save(fingerprints_df)
        groups_df = save(
            _find_duplicate_groups(
                fingerprints_df, struct(*KEY_COLUMNS), max_distance, save
            )
        )
        is_duplicate = (struct(*KEY_COLUMNS) != col("least")).alias("goes")
        members_df = checkpoint(
            fingerprints_df.join(groups_df, "fingerprint")
            .select(*KEY_COLUMNS, is_duplicate)
            .distinct()
        )
    candidates_df, unique_df = split_by_keys(with_document_key(documents), members_df)
    deduped_df = deduplicate_by_key(candidates_df).join(
        members_df.filter("goes"), KEY_COLUMNS, "left_anti"
    )
    return unique_df.union(deduped_df).select("row.*")


def _find_duplicate_groups(
    fingerprints_df: DataFrame, key_col: Column, max_distance: int, save: SaveFn
) -> DataFrame:
    """Return each fingerprint in a multi-row group, with the group's minimum key as ``least``."""
    aggregations = F.min(key_col).alias("least"), count("*").alias("rows")
    distinct_df = save(fingerprints_df.groupBy("fingerprint").agg(*aggregations))
    edges_df = spanning_links(distinct_df.select("fingerprint"), max_distance, save)
    components_df = connected_components(edges_df).withColumnRenamed(
        "node", "fingerprint"
    )
    labelled_df = save(
        distinct_df.join(components_df, "fingerprint", "left").withColumn(
            "component", coalesce("component", "fingerprint")
        )
    )
    duplicate_groups_df = save(
        labelled_df.groupBy("component")
        .agg(F.min("least").alias("least"), F.sum("rows").alias("rows"))
        .filter(col("rows") > 1)
    )
    return (
        labelled_df.drop("least")
        .join(duplicate_groups_df, "component")
        .select("fingerprint", "least")
    )


def spanning_links(
    fingerprints_df: DataFrame, max_distance: int, save: SaveFn
) -> DataFrame:
    """Return spanning edges ``(a, b)`` between distinct fingerprints.

    The edges form the same connected components as all pairs within ``max_distance`` would.
    """
    if not 0 <= max_distance <= _BITS - _AGREEING_BLOCKS:
        raise ValueError(f"max_distance must be from 0 to {_BITS - _AGREEING_BLOCKS}")

    def refine_masks(masks: pa.Array) -> pa.Array:
        encoded = masks.dictionary_encode()
        extensions = [
            _extend_masks(mask, max_distance, 1)
            for mask in encoded.dictionary.to_pylist()
        ]
        return pa.array(extensions, pa.list_(pa.int64())).take(encoded.indices)

    initial_masks = typed_literal(
        _extend_masks(0, max_distance, _AGREEING_BLOCKS), "array<bigint>"
    )
    bucketed_df = _assign_buckets(fingerprints_df, initial_masks)
    unskewed_dfs = []
    # A bucket with at most max_distance unmasked bits cannot be split further.
    is_skewed = col("count") > max(MOST_PER_BUCKET, 1 << max_distance)
    while not (
        skewed_df := save(bucketed_df.groupBy("bucket").count().filter(is_skewed))
    ).isEmpty():
        unskewed_dfs.append(bucketed_df.join(skewed_df, "bucket", "left_anti"))
        refined_masks = arrow_udf(refine_masks, "array<bigint>")("mask")
        bucketed_df = bucketed_df.join(skewed_df, "bucket", "left_semi")
        bucketed_df = save(_assign_buckets(bucketed_df, refined_masks).distinct())
    return (
        reduce(DataFrame.unionByName, unskewed_dfs, bucketed_df)
        .select("bucket", "fingerprint")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            partial(_verified_links, max_distance=max_distance), "a bigint, b bigint"
        )
    )


def _extend_masks(base_mask: int, max_distance: int, matching_blocks: int) -> list[int]:
    """Extend a mask so that any near-duplicate pair matching on it matches on some extension."""
    unmasked_bits = [1 << bit for bit in range(_BITS) if not base_mask >> bit & 1]
    block_count = max_distance + matching_blocks
    block_masks = [sum(unmasked_bits[i::block_count]) for i in range(block_count)]
    masks = {
        (base_mask | sum(selected)) % (1 << _BITS)
        for selected in combinations(block_masks, matching_blocks)
    }
    return np.array(sorted(masks), np.uint64).view(np.int64).tolist()


def _assign_buckets(fingerprints_df: DataFrame, masks: Column) -> DataFrame:
    exploded_df = fingerprints_df.select("fingerprint", explode(masks).alias("mask"))
    masked_bits = col("fingerprint").bitwiseAND(col("mask"))
    return exploded_df.withColumn("bucket", xxhash64("mask", masked_bits))


def _verified_links(batches: Batches, max_distance: int) -> Batches:
    """Verify pairs within buckets and link each fingerprint to its local component's minimum."""
    for batch in rebatch_by_key(batches, "bucket", _ROWS_AT_ONCE):
        buckets = batch["bucket"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy()
        distinct, nodes = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(distinct))
        rows = np.arange(len(batch))
        for offset in range(1, len(batch)):
            rows = rows[rows + offset < len(batch)]
            rows = rows[buckets[rows] == buckets[rows + offset]]
            if not len(rows):
                break
            differing_bits = (fingerprints[rows] ^ fingerprints[rows + offset]).view(
                np.uint64
            )
            matched_rows = rows[np.bitwise_count(differing_bits) <= max_distance]
            roots = _union_components(
                roots, nodes[matched_rows], nodes[matched_rows + offset]
            )
        is_non_root = distinct != distinct[roots]
        yield pa.record_batch(
            {"a": distinct[is_non_root], "b": distinct[roots[is_non_root]]}
        )


def _union_components(
    roots: np.ndarray, one: np.ndarray, other: np.ndarray
) -> np.ndarray:
    """Add edges from ``one`` to ``other`` and return the minimum node of each node's component."""
    while (roots[one] != roots[other]).any():
        endpoint_roots = roots[one], roots[other]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while ((next_roots := roots[roots]) != roots).any():
            roots = next_roots
    return roots

"""Build document keys that tolerate null or duplicate ids, and select training documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    crc32,
    isnull,
    lit,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from fantally.operators.bloom import BloomFilter

KEY_COLUMNS = ["doc", "variant"]

_NULL_ID_SENTINEL = (1 << 63) - 1


def build_key_columns(*extra_columns: str) -> list[Column]:
    """Build the two non-null column expressions for ``KEY_COLUMNS``.

    ``doc`` is the id, with nulls replaced by a sentinel that sorts last. ``variant`` hashes the id,
    text and ``extra_columns`` to distinguish different documents that share an id.
    """
    hash_columns = ["doc_id", "text", *extra_columns]
    return [
        coalesce(col("doc_id").cast("bigint"), lit(_NULL_ID_SENTINEL)).alias("doc"),
        xxhash64(*map(isnull, hash_columns), *hash_columns).alias("variant"),
    ]


def with_document_key(documents: DataFrame, *extra_columns: str) -> DataFrame:
    """Add the key columns, nesting the original columns in a ``row`` struct to avoid collisions."""
    return documents.select(
        *build_key_columns(*extra_columns), struct("*").alias("row")
    )


def split_by_keys(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches for the materialized ``keys`` and rows that need no join."""
    key_hash = xxhash64(*KEY_COLUMNS)
    return BloomFilter(keys.select(key_hash), bits_per_hash=12).split(df, key_hash)


def deduplicate_by_key(df: DataFrame) -> DataFrame:
    """Deterministically keep one row per key from the output of ``with_document_key``."""
    tiebreaker = to_json(col("row").dropFields("text"))
    return df.groupBy(KEY_COLUMNS).agg(min_by("row", tiebreaker).alias("row"))


def held_out(num_folds: int, fold: int) -> Column:
    """Return true if the CRC-32 of the ``doc_id`` string maps to ``fold``, or the id is null."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == fold, lit(True))


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_column: str, max_documents: int
) -> DataFrame:
    """Return ``(doc_id, text, label)`` for up to ``max_documents`` ids labelled 0 or 1.

    Ids are sampled by hash, and those with conflicting labels are excluded. If an id has several
    texts, the lexicographically greatest is used.
    """
    sampled_labels = (
        labels.filter(col("doc_id").isNotNull() & col(label_column).isin(0, 1))
        .groupBy("doc_id")
        .agg(avg(label_column).alias("label"))
        .filter(col("label").isin(0, 1))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    return (
        documents.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"), F.max(col("label") == 1).alias("label"))
    )

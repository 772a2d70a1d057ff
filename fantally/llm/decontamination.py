"""Detect benchmark items in documents, even when their numbers, names or units were changed.

Items and documents are converted to templates, and their token windows are joined on hash. Adjacent
matches are merged into a passage, which counts only if its slots are consistent: a value repeated
in the item is also repeated in the document, and distinct names or units in the item stay distinct
(parameterized matching; Baker, 1993). Names are detected by capitalization, so windows are also
matched literally, which is robust to case changes. A third *view* of each text merges adjacent
slots of the same type, so a value may differ in token count.

Document windows are prefiltered with a Bloom filter of the items before the shuffle. The filter's
size is bounded, so a larger benchmark raises the false positive rate but does not affect results.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    get,
    least,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from fantally.llm.batches import (
    Batches,
    iter_chunks,
    decode_utf8,
    split_long_text,
    encode_utf8,
)
from fantally.llm.documents import (
    KEY_COLUMNS,
    build_key_columns,
    with_document_key,
    split_by_keys,
)
from fantally.llm.hashing import SpanHashes
from fantally.llm.templates import NUMBER, WORD, Tokens, tokenize
from fantally.operators.bloom import BloomFilter, bloom_candidate_indices
from fantally.sources.storage import checkpoint, saved_steps

_MIN_WORD_RATIO = 0.4
_NO_PREVIOUS_OCCURRENCE = (1 << 31) - 1
_LITERAL, _TEMPLATE, _WHOLE_SLOTS = range(3)
_WINDOW_SCHEMA = "hash bigint, view tinyint, start int, end int, repeats array<int>"


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, min_tokens: int = 5
) -> DataFrame:
    """Return ``(doc_id, contaminated, verbatim, item_ids, longest_match)`` for each row.

    A document is contaminated if it shares a passage of ``window`` tokens with a benchmark item
    ``(item_id, text)``, or contains a shorter item in full. ``verbatim`` is true if any such
    passage is unchanged, and ``longest_match`` is measured in tokens. A window shared by several
    items is attributed to the smallest id. Items shorter than ``min_tokens`` are ignored, and
    windows that are mostly placeholders must match literally.

    Null and empty texts never match, and long texts are not truncated. Duplicate rows are all
    returned with the same result. Null ids are passed through, but are not listed in ``item_ids``.
    Other columns are ignored. Empty input returns no rows, and an empty benchmark flags nothing.
    """
    contaminated = _find_contaminated_documents(
        documents, benchmark, window, min_tokens
    )
    return (
        documents.select("doc_id", *build_key_columns())
        .join(contaminated, KEY_COLUMNS, "left")
        .select(
            "doc_id",
            col("verbatim").isNotNull().alias("contaminated"),
            coalesce("verbatim", lit(False)).alias("verbatim"),
            coalesce("item_ids", array()).alias("item_ids"),
            zeroifnull("longest_match").alias("longest_match"),
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, min_tokens: int = 5
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags, preserving all columns."""
    contaminated = _find_contaminated_documents(
        documents, benchmark, window, min_tokens
    )
    candidates, clean = split_by_keys(with_document_key(documents), contaminated)
    return clean.union(candidates.join(contaminated, KEY_COLUMNS, "left_anti")).select(
        "row.*"
    )


def _find_contaminated_documents(
    documents: DataFrame, benchmark: DataFrame, window: int, min_tokens: int
) -> DataFrame:
    """Return one row per contaminated document."""
    if not 1 <= min_tokens <= window:
        raise ValueError("min_tokens must be from 1 to window")
    items = benchmark.select(
        col("item_id").cast("bigint"), encode_utf8("text").alias("text")
    )
    texts = documents.select(*build_key_columns(), encode_utf8("text").alias("text"))
    with saved_steps(documents.sparkSession, "decontamination") as save:
        item_windows = save(
            items.mapInArrow(
                partial(_item_windows, window=window, min_tokens=min_tokens),
                f"item_id bigint, numbers array<boolean>, {_WINDOW_SCHEMA}",
            )
            .groupBy("hash", "view", "numbers", col("repeats").alias("item_repeats"))
            .agg(F.min("item_id").alias("item_id"))
        )
        (widths,) = item_windows.agg(collect_set(size("numbers"))).first()
        bloom = BloomFilter(item_windows.select("hash"), bits_per_hash=128).for_tasks()
        probe = partial(_document_windows, widths=widths, bloom=bloom)
        candidates = texts.mapInArrow(
            probe, f"doc bigint, variant bigint, {_WINDOW_SCHEMA}"
        )
        return checkpoint(
            _consistent_passages(candidates.join(item_windows, ["hash", "view"]))
            .groupBy(KEY_COLUMNS)
            .agg(
                bool_or(col("view") == _LITERAL).alias("verbatim"),
                sort_array(array_distinct(flatten(collect_list("ids")))).alias(
                    "item_ids"
                ),
                F.max(col("end") - col("start")).alias("longest_match"),
            )
        )


def _consistent_passages(matches: DataFrame) -> DataFrame:
    """Merge adjacent matched windows into passages and drop those with internal slot conflicts."""

    def conflict_position(item_distance, offset):
        doc_distance = get("repeats", offset)
        is_merged = (doc_distance < item_distance) & ~get("numbers", offset)
        earlier_slot = col("start") + offset - least(item_distance, doc_distance)
        return when((item_distance < doc_distance) | is_merged, earlier_slot).otherwise(
            -1
        )

    conflict = array_max(transform("item_repeats", conflict_position))
    windows = matches.groupBy(*KEY_COLUMNS, "view", "start", "end").agg(
        F.min(struct(conflict.alias("conflict"), "item_id")).alias("best")
    )
    width = col("end") - col("start")
    window_spec = Window.partitionBy(*KEY_COLUMNS, "view", width).orderBy("start")
    return (
        windows.repartition(*KEY_COLUMNS)
        .withColumn(
            "passage", struct(width, col("start") - row_number().over(window_spec))
        )
        .groupBy(*KEY_COLUMNS, "view", "passage")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.max("best.conflict").alias("conflict"),
            collect_set("best.item_id").alias("ids"),
        )
        .filter(col("conflict") < col("start"))
    )


def _iter_token_views(chunk: pa.Array) -> Iterator[tuple[int, Tokens, SpanHashes]]:
    parts = [tokenize(decode_utf8(part)) for part in split_long_text(chunk)]
    tokens = Tokens(*map(np.concatenate, zip(*parts)))
    yield _LITERAL, tokens, SpanHashes(tokens.values)
    yield _TEMPLATE, tokens, SpanHashes(tokens.template())
    merged_tokens = tokens.with_whole_slots()
    yield _WHOLE_SLOTS, merged_tokens, SpanHashes(merged_tokens.template())


def _repeat_distances(tokens: Tokens) -> np.ndarray:
    """Return each slot's token distance to the previous occurrence of its value in its text."""
    slots = np.flatnonzero(tokens.types != WORD)
    slots = slots[np.argsort(tokens.values[slots], kind="stable")]
    is_repeat = (np.diff(tokens.values[slots]) == 0) & (
        np.diff(tokens.rows[slots]) == 0
    )
    distances = np.full(len(tokens.values), _NO_PREVIOUS_OCCURRENCE, np.int32)
    distances[slots[1:][is_repeat]] = np.diff(slots)[is_repeat]
    return distances


def _slice_by_window(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    offsets = np.r_[0, np.cumsum(ends - starts)]
    indices = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
    return pa.ListArray.from_arrays(offsets, values[indices])


def _window_columns(
    tokens: Tokens,
    view: int,
    span_hashes: SpanHashes,
    starts: np.ndarray,
    ends: np.ndarray,
) -> dict:
    text_starts = np.searchsorted(tokens.rows, tokens.rows[starts])
    no_repeats = np.full(len(tokens.values), _NO_PREVIOUS_OCCURRENCE, np.int32)
    distances = no_repeats if view == _LITERAL else _repeat_distances(tokens)
    return {
        "hash": span_hashes.of(starts, ends).view(np.int64),
        "view": np.full(len(starts), view, np.int8),
        "start": (starts - text_starts).astype(np.int32),
        "end": (ends - text_starts).astype(np.int32),
        "repeats": _slice_by_window(distances, starts, ends),
    }


def _informative_windows(
    tokens: Tokens, window: int, min_tokens: int, min_words: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of item windows that meet the token and word minimums."""
    token_counts = np.bincount(tokens.rows)
    widths = np.minimum(token_counts, window)[tokens.rows]
    in_bounds = np.arange(len(widths)) + widths <= np.cumsum(token_counts)[tokens.rows]
    starts = np.flatnonzero(in_bounds & (widths >= min_tokens))
    ends = starts + widths[starts]
    cumulative_words = np.r_[0, np.cumsum(tokens.types == WORD)]
    has_enough_words = cumulative_words[ends] - cumulative_words[starts] >= min_words
    return starts[has_enough_words], ends[has_enough_words]


def _item_windows(batches: Batches, window: int, min_tokens: int) -> Batches:
    for batch in batches:
        for row_offset, texts in iter_chunks(batch["text"]):
            for view, tokens, span_hashes in _iter_token_views(texts):
                min_words = 0 if view == _LITERAL else _MIN_WORD_RATIO * window
                bounds = _informative_windows(tokens, window, min_tokens, min_words)
                item_columns = {
                    "item_id": batch["item_id"].take(
                        row_offset + tokens.rows[bounds[0]]
                    ),
                    "numbers": _slice_by_window(tokens.types == NUMBER, *bounds),
                }
                yield pa.record_batch(
                    item_columns | _window_columns(tokens, view, span_hashes, *bounds)
                )


def _document_windows(batches: Batches, widths: list[int], bloom: Broadcast) -> Batches:
    for batch in batches:
        for row_offset, texts in iter_chunks(batch["text"]) if widths else ():
            for view, tokens, span_hashes in _iter_token_views(texts):
                hits = [
                    bloom_candidate_indices(bloom.value, span_hashes.windows(width))
                    for width in widths
                ]
                starts = np.concatenate(hits)
                ends = starts + np.repeat(widths, list(map(len, hits)))
                in_same_text = tokens.rows[starts] == tokens.rows[ends - 1]
                if in_same_text.any():
                    bounds = starts[in_same_text], ends[in_same_text]
                    key = {
                        name: batch[name].take(row_offset + tokens.rows[bounds[0]])
                        for name in KEY_COLUMNS
                    }
                    yield pa.record_batch(
                        key | _window_columns(tokens, view, span_hashes, *bounds)
                    )

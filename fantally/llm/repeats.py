"""Exact substring deduplication across a corpus, using suffix arrays.

A *window* is a substring of ``min_bytes`` bytes. A corpus-wide suffix array does not fit on one
machine, so windows are partitioned by their *anchor* (minimizer): the minimum hash of their shorter
substrings. Equal windows have equal anchors, so they end up in the same block's suffix array.
Adjacent windows usually share an anchor and are shuffled together as one *piece* of text.

1. Count the anchors. A piece whose anchor occurs once has no duplicates and is never shuffled.
2. Extract the remaining pieces and deduplicate them before the shuffle, keeping the first.
3. Split the pieces of skewed anchors again using wider anchors, up to whole windows. This bounds
   the block size no matter how common a passage is.
4. Use each block's longest-previous-factor array to find the windows with an earlier occurrence.

Hashes only determine partitioning. Duplicates are confirmed by comparing bytes before removal.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    inline,
    length,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    when,
)

from fantally.llm.batches import (
    CHUNK_BYTES,
    Batches,
    coverage_mask,
    flatten_bytes,
    group_starts,
    parent_row_indices,
    find_true_runs,
    encode_utf8,
    rebatch_by_key,
)
from fantally.llm.documents import (
    KEY_COLUMNS,
    build_key_columns,
    with_document_key,
    split_by_keys,
)
from fantally.llm.hashing import SpanHashes
from fantally.llm.suffix_arrays import longest_previous_factors
from fantally.sources.storage import SaveFn, checkpoint, saved_steps

MOST_PIECES_PER_ANCHOR = 512

_PIECES_PER_BLOCK = 512
_WINDOWS_PER_FINE_PIECE = 24
_PLACE_BITS = np.uint64((1 << 32) - 1)
_ANCHORS = "doc bigint, variant bigint, anchor bigint, start int, end int"
_STRETCHES = "doc bigint, variant bigint, start int, bytes binary"
_PIECES = (
    "doc bigint, variant bigint, anchor bigint, start int, bytes binary, copied boolean"
)
_RANGES = "doc bigint, variant bigint, start int, end int"
_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def repeated_spans(
    documents: DataFrame, min_bytes: int, keep_first: bool = True
) -> DataFrame:
    """Find duplicate spans, returning ``(doc_id, n_bytes, spans, kept)`` for each row.

    A byte is removed if it lies in a substring of ``min_bytes`` UTF-8 bytes that also starts earlier
    in the corpus, ordered by id with nulls last. If ``keep_first`` is false, later occurrences
    count too, so every copy is removed. Substrings may overlap, but never cross documents.
    ``spans`` lists the maximal removed ranges as ``(start, end)``; ``kept`` holds the other bytes.

    A null text is treated as empty, and a text shorter than ``min_bytes`` is unchanged. Long texts
    are not truncated. Rows with the same id and text tie in corpus order and have the same spans
    removed. Other columns are ignored, and empty input produces empty output.
    """
    return _with_cuts(
        documents.select("doc_id", "text"), min_bytes, keep_first, False
    ).select(
        "row.doc_id",
        octet_length(encode_utf8("row.text")).cast("bigint").alias("n_bytes"),
        "cut.spans",
        coalesce("cut.kept", encode_utf8("row.text")).alias("kept"),
    )


def remove_repeats(
    documents: DataFrame, min_bytes: int, keep_first: bool = True
) -> DataFrame:
    """Remove the ``repeated_spans`` from each document's text, preserving all columns.

    A character is removed only if all its bytes are duplicated. A document is dropped if removal
    leaves only whitespace. One with nothing to remove, such as a null or empty text, is unchanged.
    """
    deduped_text = col("cut.kept").cast("string")
    row = col("row").withField("text", coalesce(deduped_text, "row.text"))
    should_keep = deduped_text.isNull() | deduped_text.rlike(r"\S")
    # With a filter, Spark would evaluate the UDF twice: for the predicate and for the projection.
    return _with_cuts(documents, min_bytes, keep_first, True).select(
        inline(when(should_keep, array(row)))
    )


def _with_cuts(
    documents: DataFrame, min_bytes: int, keep_first: bool, align_to_chars: bool
) -> DataFrame:
    """Pair each ``row`` with a ``cut`` struct holding its removed spans and remaining bytes.

    Only texts that may contain duplicates are shuffled.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")

    def remove_spans_batch(texts: pa.Array, boundaries: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), boundaries.to_numpy(zero_copy_only=False))
        results = [_remove_spans(*row, min_bytes, align_to_chars) for row in rows]
        return pa.array(results, pa.struct([("spans", _SPANS), ("kept", pa.binary())]))

    remove_spans_udf = arrow_udf(
        remove_spans_batch, "spans array<struct<start int, end int>>, kept binary"
    )
    duplicates_df = _repeated_windows(documents, min_bytes, keep_first)
    candidates_df, unchanged_df = split_by_keys(
        with_document_key(documents), duplicates_df
    )
    empty_result = struct(array().alias("spans"), lit(None).alias("kept"))
    return (
        candidates_df.join(duplicates_df, KEY_COLUMNS, "left")
        .select("row", remove_spans_udf(encode_utf8("row.text"), "edges").alias("cut"))
        .union(unchanged_df.select("row", empty_result))
    )


def _repeated_windows(
    documents: DataFrame, min_bytes: int, keep_first: bool
) -> DataFrame:
    """Return the ranges where duplicate windows start, as ``edges`` per affected document."""
    texts = documents.select(*build_key_columns(), encode_utf8("text").alias("bytes"))
    texts = texts.filter(length("bytes") >= min_bytes)
    min_width = max(min_bytes // 4, 1)
    widths = sorted(
        {min_width, max(min_bytes - _WINDOWS_PER_FINE_PIECE, min_width), min_bytes}
    )
    with saved_steps(documents.sparkSession, "repeats") as save:
        segments_df = save(_find_candidate_segments(texts, min_bytes, min_width, save))
        retained_df = (
            _split_skewed_pieces(segments_df, min_bytes, widths, save)
            .repartition("anchor")
            .sortWithinPartitions("anchor", *KEY_COLUMNS, "start")
            .mapInArrow(
                partial(
                    _find_retained_windows, min_bytes=min_bytes, keep_first=keep_first
                ),
                _RANGES,
            )
        )
        return checkpoint(_complement_windows(segments_df, retained_df, min_bytes))


def _complement_windows(
    segments_df: DataFrame, ranges_df: DataFrame, min_bytes: int
) -> DataFrame:
    """Subtract ``ranges_df`` from the segments' windows, returning sorted ``edges`` per document.

    Each segment adds a reversed range, from its end to its start. Matching starts and ends then
    cancel out, leaving only the boundaries of the gaps.
    """
    reversed_df = segments_df.select(
        *KEY_COLUMNS, col("start") + length("bytes") - min_bytes + 1, "start"
    )
    starts = collect_set("start")
    ends = collect_set("end")
    gap_boundaries = concat(array_except(starts, ends), array_except(ends, starts))
    return (
        ranges_df.select(*KEY_COLUMNS, "start", "end")
        .union(reversed_df)
        .groupBy(KEY_COLUMNS)
        .agg(sort_array(gap_boundaries).alias("edges"))
        .filter(size("edges") > 0)
    )


def _find_candidate_segments(
    texts: DataFrame, min_bytes: int, width: int, save: SaveFn
) -> DataFrame:
    """Return ``(start, bytes)`` for each run of windows whose anchors also occur elsewhere."""
    unique_anchors_df = (
        texts.mapInArrow(
            partial(_extract_anchors, min_bytes=min_bytes, width=width), _ANCHORS
        )
        .groupBy("anchor")
        .agg(count("*").alias("pieces"), *map(_bool_or, [*KEY_COLUMNS, "start", "end"]))
        .filter(col("pieces") == 1)
    )
    gaps_df = save(
        _complement_windows(
            texts.withColumn("start", lit(0)), unique_anchors_df, min_bytes
        )
    )
    candidates_df, _ = split_by_keys(texts, gaps_df)
    return candidates_df.join(gaps_df, KEY_COLUMNS).mapInArrow(
        partial(_extract_segments, min_bytes=min_bytes), _STRETCHES
    )


def _bool_or(name: str) -> Column:
    return F.max(name).alias(name)


def _split_skewed_pieces(
    segments_df: DataFrame, min_bytes: int, widths: list[int], save: SaveFn
) -> DataFrame:
    """Return the first occurrence of each distinct piece, splitting until no anchor is skewed."""
    unskewed_dfs = []
    pending_df = segments_df.withColumn("copied", lit(False))
    for width in widths:
        pieces_df = save(
            pending_df.mapInArrow(
                partial(_extract_pieces, min_bytes=min_bytes, width=width), _PIECES
            )
            .groupBy("anchor", "bytes")
            .agg(
                F.min(struct(*KEY_COLUMNS, "start")).alias("first"),
                (bool_or("copied") | (count("*") > 1)).alias("copied"),
            )
            .select("first.*", "anchor", "bytes", "copied")
        )
        anchor_counts_df = pieces_df.groupBy("anchor").count()
        skewed_df = save(anchor_counts_df.filter(col("count") > MOST_PIECES_PER_ANCHOR))
        if width == min_bytes or skewed_df.isEmpty():
            break
        unskewed_dfs.append(pieces_df.join(skewed_df, "anchor", "left_anti"))
        pending_df = pieces_df.join(skewed_df, "anchor", "left_semi").repartition(
            *KEY_COLUMNS, "start"
        )
    return reduce(DataFrame.unionByName, unskewed_dfs, pieces_df)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _anchor_runs(
    texts: pa.Array, min_bytes: int, width: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield row indices, anchors and window start ranges for runs of windows sharing an anchor."""
    data, offsets = flatten_bytes(texts)
    for chunk_start in range(0, len(data) - min_bytes + 1, CHUNK_BYTES):
        chunk = data[chunk_start : chunk_start + CHUNK_BYTES + min_bytes - 1]
        hashes = SpanHashes(chunk).windows(width)
        indexed_hashes = hashes & ~_PLACE_BITS | np.arange(len(hashes), dtype=np.uint64)
        minimizers = _sliding_minimum(indexed_hashes, min_bytes - width + 1)

        text_offsets = (
            offsets[
                slice(
                    *np.searchsorted(
                        offsets, [chunk_start, chunk_start + len(chunk) + 1]
                    )
                )
            ]
            - chunk_start
        )
        boundaries = [
            group_starts(minimizers),
            text_offsets,
            text_offsets - min_bytes + 1,
            [len(minimizers)],
        ]
        boundaries = np.unique(np.concatenate(boundaries).clip(0, len(minimizers)))
        rows = parent_row_indices(offsets, boundaries[:-1] + chunk_start)
        within_text = boundaries[:-1] + chunk_start + min_bytes <= offsets[rows + 1]
        rows = rows[within_text]
        starts = boundaries[:-1][within_text]
        ends = boundaries[1:][within_text]
        anchors = hashes[minimizers[starts] & _PLACE_BITS].view(np.int64)
        shift = chunk_start - offsets[rows]
        yield rows, anchors, (starts + shift).astype(np.int32), (ends + shift).astype(
            np.int32
        )


def _batch_with_keys(
    batch: pa.RecordBatch, rows: np.ndarray, **columns
) -> pa.RecordBatch:
    return pa.record_batch(
        {name: batch[name].take(rows) for name in KEY_COLUMNS} | columns
    )


def _extract_anchors(batches: Batches, min_bytes: int, width: int) -> Batches:
    for batch in batches:
        for rows, anchors, starts, ends in _anchor_runs(
            batch["bytes"], min_bytes, width
        ):
            yield _batch_with_keys(batch, rows, anchor=anchors, start=starts, end=ends)


def _substrings(
    texts: pa.Array, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
):
    data, offsets = flatten_bytes(texts)
    spans = zip((offsets[rows] + starts).tolist(), (offsets[rows] + ends).tolist())
    return pa.array([data[start:end].tobytes() for start, end in spans], pa.binary())


def _extract_segments(batches: Batches, min_bytes: int) -> Batches:
    for batch in batches:
        starts, ends = batch["edges"].flatten().to_numpy().reshape(-1, 2).T
        rows = pc.list_parent_indices(batch["edges"]).to_numpy()[0::2]
        segments = _substrings(batch["bytes"], rows, starts, ends + min_bytes - 1)
        yield _batch_with_keys(batch, rows, start=starts, bytes=segments)


def _extract_pieces(batches: Batches, min_bytes: int, width: int) -> Batches:
    """Extract pieces, collapsing the consecutive duplicates that periodic text produces."""
    for batch in batches:
        base_offsets = batch["start"].to_numpy()
        has_duplicates = batch["copied"].to_numpy(zero_copy_only=False)
        for rows, anchors, starts, ends in _anchor_runs(
            batch["bytes"], min_bytes, width
        ):
            pieces = _substrings(batch["bytes"], rows, starts, ends + min_bytes - 1)
            equals_previous = np.zeros(len(rows) + 1, bool)
            equals_previous[1:-1] = np.asarray(pc.equal(pieces[1:], pieces[:-1])) & (
                rows[1:] == rows[:-1]
            )
            yield _batch_with_keys(
                batch,
                rows,
                anchor=anchors,
                start=base_offsets[rows] + starts,
                bytes=pieces,
                copied=has_duplicates[rows] | equals_previous[1:],
            ).filter(~equals_previous[:-1])


def _find_retained_windows(
    batches: Batches, min_bytes: int, keep_first: bool
) -> Batches:
    """Yield the ranges of windows to keep. Pieces must be in corpus order within each anchor."""
    for block in rebatch_by_key(batches, "anchor", _PIECES_PER_BLOCK):
        group_sizes = np.diff(
            group_starts(block["anchor"].to_numpy()), append=len(block)
        )
        is_singleton = np.repeat(group_sizes == 1, group_sizes)
        # Each window in a piece has the anchor at a different offset, so no two are equal.
        for pieces, may_match in (block.filter(is_singleton), False), (
            block.filter(~is_singleton),
            True,
        ):
            data, offsets = flatten_bytes(pieces["bytes"])
            keep_mask = coverage_mask(
                len(data), offsets[:-1], offsets[1:] - min_bytes + 1
            )
            if may_match and len(pieces):
                factors = longest_previous_factors(
                    data, np.flatnonzero(keep_mask), min_bytes
                )
                suffixes, lengths, match_positions = factors
                keep_mask[suffixes[lengths == min_bytes]] = False
                keep_mask[match_positions[lengths == min_bytes]] &= keep_first
            if not keep_first:
                keep_mask &= ~np.repeat(np.asarray(pieces["copied"]), np.diff(offsets))
            yield _to_document_ranges(pieces, offsets, keep_mask)


def _to_document_ranges(
    pieces: pa.RecordBatch, offsets: np.ndarray, mask: np.ndarray
) -> pa.RecordBatch:
    """Convert runs of true values in a block's mask to ranges in the source documents."""
    starts, ends = find_true_runs(np.insert(mask, offsets[1:], False))
    offsets = offsets + np.arange(len(offsets))
    rows = parent_row_indices(offsets, starts)
    shift = pieces["start"].to_numpy()[rows] - offsets[rows]
    return _batch_with_keys(
        pieces,
        rows,
        start=(starts + shift).astype(np.int32),
        end=(ends + shift).astype(np.int32),
    )


def _remove_spans(
    text: bytes, boundaries: np.ndarray | None, min_bytes: int, align_to_chars: bool
) -> tuple[list[tuple[int, int]], bytes | None]:
    """Return a text's removed spans and remaining bytes, or ``([], None)`` if it is unchanged."""
    if boundaries is None:
        return [], None
    data = np.frombuffer(text, np.uint8)
    starts, ends = find_true_runs(
        coverage_mask(len(data), boundaries[0::2], boundaries[1::2] + min_bytes - 1)
    )
    if align_to_chars:
        char_offsets = np.flatnonzero(np.r_[True, data[1:] & 0xC0 != 0x80, True])
        starts = char_offsets[np.searchsorted(char_offsets, starts)]
        ends = char_offsets[parent_row_indices(char_offsets, ends)]
        starts, ends = starts[starts < ends], ends[starts < ends]
    if not len(starts):
        return [], None
    remaining_bytes = data[~coverage_mask(len(data), starts, ends)].tobytes()
    return list(zip(starts.tolist(), ends.tolist())), remaining_bytes

"""Index archived captures by URL key and timestamp using an external merge sort.

Each task sorts its captures and writes them as a *run*. Sampled keys define range partitions of
roughly equal size, which split every run into slices. Each slice is shuffled as a single row and
stays sorted, so the receiving task only needs a k-way merge with a loser tree. The sort key
includes the capture's file offset, so even a single URL's history can span many partitions.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    lpad,
    nullif,
    regexp_extract,
    regexp_replace,
    reverse,
    sha1,
    sort_array,
    split,
    substring_index,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)

from fantally.llm.batches import Batches
from fantally.operators.ordering import with_rank
from fantally.sources.storage import checkpoint, materialize_iteration, saved_steps

CAPTURES_PER_RANGE = 100_000

_SAMPLES_PER_RANGE = 50
_DEFAULT_PORT = r":(80|443)?\z"
_AUTHORITY_AND_REST = (
    r"://(?:[^/?#]*@)?(?:www\d*\.)?(\[[^/?#\]]*\]|[^/?#:]*)([^/?#]*)/?([^#]*)"
)

Item = TypeVar("Item")


def url_key(url: Column | str) -> Column:
    """A key that sorts the pages of a site together: ``org,example)/a?b=1&c=2``.

    It is in lower case, with the host's labels reversed and the arguments sorted, and without
    scheme, user, ``www``, default port and fragment. What has no ``://`` is only lower-cased.
    """
    lower_url = lower(coalesce(url, lit("")))
    host, port, rest = (
        regexp_extract(lower_url, _AUTHORITY_AND_REST, n) for n in (1, 2, 3)
    )
    params = sort_array(split(regexp_extract(rest, r"(?s)\?(.*)", 1), "&"))
    key = concat(
        array_join(reverse(split(host, r"\.")), ","),
        regexp_replace(port, _DEFAULT_PORT, ""),
        lit(")/"),
        concat_ws(
            "?", substring_index(rest, "?", 1), nullif(array_join(params, "&"), lit(""))
        ),
    )
    return when(lower_url.contains("://"), key).otherwise(lower_url)


def build_capture_index(records: DataFrame, path: str) -> DataFrame:
    """Write the capture index for records from ``read_archives`` to ``path`` and return it.

    Each capture keeps its record's columns, adds ``url_key`` and replaces the payload with
    ``payload_bytes`` and ``payload_digest``. Output files and rows follow ``(part, position)``
    order, which sorts by URL key and then timestamp, nulls first. Ties and duplicate records are
    ordered by file and offset. Empty input produces empty output.
    """
    payload = F.col("payload")
    micros = unix_micros("captured_at") + (1 << 62)
    captures = records.withColumns(
        {
            "url_key": url_key("url"),
            "payload_bytes": length(payload).cast("bigint"),
            "payload_digest": sha1(payload),
        }
    ).drop("payload")
    time_hex, offset_hex = (
        lpad(F.hex(zeroifnull(col)), 16, "0") for col in (micros, "offset")
    )
    sort_key = concat_ws("\0", "url_key", time_hex, "file", offset_hex).alias(
        "sort_key"
    )

    with saved_steps(records.sparkSession, "captures") as save:
        runs = save(captures.select(sort_key, "*").sortWithinPartitions("sort_key"))
        splitters = _compute_range_bounds(runs)
        merged = (
            runs.mapInArrow(
                partial(_slice_runs, splitters=splitters),
                f"part int, captures array<{runs.schema.simpleString()}>",
            )
            .repartitionById(len(splitters) + 1, "part")
            .mapInArrow(
                _merge_slices, f"part int, position bigint, {captures.schema.toDDL()}"
            )
        )
        return materialize_iteration(merged, path)


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Enrich each revisit with its response's payload size, digest and page id (``refers_to``).

    These columns are null if the referenced response is missing from ``captures``.
    """
    is_revisit = F.col("record_type") == "revisit"
    payload_cols = ["payload_bytes", "payload_digest"]
    responses = captures.filter(~is_revisit)
    originals = responses.select(
        F.col("record_id").alias("refers_to_record"),
        F.col("page_id").alias("refers_to"),
        *payload_cols,
    )
    revisits = captures.filter(is_revisit).drop(*payload_cols)
    referenced_ids = revisits.select("refers_to_record").distinct()
    originals = checkpoint(
        originals.distinct().join(referenced_ids, "refers_to_record")
    )
    resolved = revisits.join(originals, "refers_to_record", "left")
    return responses.unionByName(resolved, allowMissingColumns=True)


def _compute_range_bounds(runs: DataFrame) -> list[str]:
    """Sample range partition bounds so that all cores are used and each range fits in a task."""
    rows_per_core = (
        runs.count() // runs.sparkSession.sparkContext.defaultParallelism + 1
    )
    rows_per_range = min(rows_per_core, CAPTURES_PER_RANGE)
    samples_per_range = min(rows_per_range, _SAMPLES_PER_RANGE)
    is_sampled = xxhash64("sort_key") % (rows_per_range // samples_per_range) == 0
    ranked = with_rank(runs.select("sort_key").filter(is_sampled), ["sort_key"])
    return sorted(
        row["sort_key"]
        for row in ranked.filter(F.col("rank") % samples_per_range == 0).collect()
    )


def _slice_runs(batches: Batches, splitters: list[str]) -> Batches:
    """Split batches into sorted slices at partition bounds and run boundaries."""
    bounds = np.array(splitters, object)
    for batch in batches:
        keys = batch["sort_key"].to_numpy(zero_copy_only=False)
        partition_ids = np.searchsorted(bounds, keys, "right").astype(np.int32)
        offsets = np.flatnonzero(
            np.r_[True, (np.diff(partition_ids) != 0) | (keys[1:] < keys[:-1]), True]
        )
        captures = pa.ListArray.from_arrays(offsets, batch.to_struct_array())
        yield pa.record_batch(
            {"part": partition_ids[offsets[:-1]], "captures": captures}
        )


def _merge_slices(batches: Batches) -> Batches:
    """Merge all sorted slices in one range partition."""
    if not (batches := list(batches)):
        return
    partition_ids, capture_lists = pa.concat_batches(batches).columns
    captures = pa.RecordBatch.from_struct_array(capture_lists.flatten())
    keys = captures["sort_key"].to_pylist()
    ends = np.cumsum(capture_lists.value_lengths()).tolist()
    slices = [
        zip(keys[start:end], range(start, end)) for start, end in zip([0, *ends], ends)
    ]
    merged = captures.drop_columns("sort_key").take(
        [row for _, row in merge_sorted(slices)]
    )
    merged = merged.add_column(0, "position", pa.array(np.arange(len(merged))))
    yield merged.add_column(0, "part", pa.repeat(partition_ids[0], len(merged)))


def merge_sorted(sorted_runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Perform a stable k-way merge of sorted runs using a loser tree.

    Each internal node stores the loser of its comparison. After an item is emitted, the next item
    from its run is compared only with the losers on the path to the root, once per level.
    """
    runs = list(map(iter, sorted_runs))
    num_runs = len(sorted_runs)

    def next_entry(run_idx: int) -> tuple:
        return next(
            ((False, item, run_idx) for item in runs[run_idx]), (True, None, run_idx)
        )

    winners = [None] * num_runs + [next_entry(run_idx) for run_idx in range(num_runs)]
    losers = [None] * num_runs
    for node in reversed(range(1, num_runs)):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    exhausted, item, run_idx = winners[1] if num_runs else (True, None, None)
    while not exhausted:
        yield item
        winner = next_entry(run_idx)
        node = num_runs + run_idx
        while node := node // 2:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
        exhausted, item, run_idx = winner

"""Running mention counts persisted in a table, for posts that arrive in incremental loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, isnull, lit, xxhash64

from fantally.operators.rankings import COUNTS_SCHEMA, merge_counts
from fantally.sources.outputs import BatchTable
from fantally.sources.storage import cached, checkpoint


class SavedCounts:
    """Stores a ``(team, country, mentions)`` snapshot after each load, with one row per key.

    A load is identified by a content fingerprint: its row count and the sum of its row hashes.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._snapshots = BatchTable(spark, path, COUNTS_SCHEMA)
        self._loads = BatchTable(spark, f"{path}/loads", "batch bigint, content string")

    def add(
        self,
        mentions: DataFrame,
        batch_id: int | None = None,
        initial_counts: DataFrame | None = None,
    ) -> DataFrame:
        """Merge a load of mentions and return each key's ``prior``, ``delta`` and ``mentions``.

        A new load gets the next batch id, and adding the same load again is a no-op. An explicit
        ``batch_id`` overrides this, but must exceed all others or already belong to this load.
        The first load is merged into ``initial_counts``, or into an empty state.
        """
        row_hash = xxhash64(*mentions.columns, *map(isnull, mentions.columns))
        counts = mentions.groupBy("team", "country").agg(
            count("*").alias("mentions"),
            F.sum(row_hash.cast("decimal(20)")).alias("hashes"),
        )
        with cached(counts):
            (fingerprint,) = counts.agg(
                concat_ws(" ", F.sum("mentions"), F.sum("hashes"))
            ).first()
            last_id = self._snapshots.last_batch()
            loads = self._loads.read([] if last_id is None else [last_id])
            batch_id, is_new = _resolve_load_number(
                loads, fingerprint, batch_id, -1 if last_id is None else last_id
            )
            if (
                initial_counts is None
                or self._snapshots.last_batch(before=batch_id) is not None
            ):
                initial_counts = self._snapshots.read_last(before=batch_id)
            merged = checkpoint(merge_counts(initial_counts, counts))
        if is_new:
            load_record = loads.sparkSession.range(0, 1, 1, 1).select(
                lit(batch_id), lit(fingerprint)
            )
            self._loads.write(loads.union(load_record), batch_id)
            self._snapshots.write(merged, batch_id)
        return merged

    def read(self) -> DataFrame:
        """Return the counts as of the latest load."""
        return self._snapshots.read_last()


def _resolve_load_number(
    loads: DataFrame, fingerprint: str, requested_id: int | None, last_id: int
) -> tuple[int, bool]:
    """Return a load's batch id and whether the load still needs to be added."""
    matching_ids = [
        row.batch for row in loads.filter(col("content") == fingerprint).collect()
    ]
    batch_id = (
        max(matching_ids, default=last_id + 1) if requested_id is None else requested_id
    )
    if batch_id <= last_id and batch_id not in matching_ids:
        raise ValueError(
            f"batch {batch_id} comes too late: batch {last_id} has been added already"
        )
    return batch_id, batch_id > last_id

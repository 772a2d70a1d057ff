"""Streaming jobs that maintain exact word counts and approximate, bounded-memory hashtag counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64, zeroifnull

from fantally.functions.text import words
from fantally.operators.hashtags import explode_hashtags
from fantally.operators.sketches import (
    extract_frequent_items,
    build_frequent_items_sketch,
)
from fantally.operators.words import count_term_and_document_frequency
from fantally.sources.outputs import BatchTable, UpsertTable
from fantally.sources.storage import cached
from fantally.streaming.runner import StreamPipeline


class WordFrequency:
    """Maintains word frequencies for a stream of essays. Each batch upserts only its own words."""

    _SCHEMA = "word string, occurrences bigint, essays bigint, last_seen timestamp"

    def __init__(self, spark: SparkSession, path: str):
        merge_aggs = dict.fromkeys(("occurrences", "essays", "last_seen"), F.max)
        self._words = UpsertTable(spark, path, self._SCHEMA, merge_aggs)

    def flow(self, essays: DataFrame) -> StreamPipeline:
        last_seen = F.max("saved_at").alias("last_seen")
        counts = count_term_and_document_frequency(
            essays, words("body"), "word", last_seen
        )
        return StreamPipeline(counts, self._words.upsert, "update")

    def read(self) -> DataFrame:
        return self._words.read()


class FrequentHashtags:
    """Tracks frequent hashtags, with a support threshold of ``1 / one_in`` of all uses so far.

    Hashtags are hashed into a fixed number of shards, so no single task merges the entire input.
    Each shard's state is a fixed-size sketch and a total, regardless of hashtag cardinality.
    """

    SHARDS = 64
    _SCHEMA = "hashtag string, estimate bigint, total_uses bigint"

    def __init__(self, spark: SparkSession, path: str, one_in: int = 200):
        self._one_in = one_in
        self._reports = BatchTable(spark, path, self._SCHEMA)

    def flow(self, posts: DataFrame) -> StreamPipeline:
        shard = pmod(xxhash64("hashtag"), lit(self.SHARDS)).alias("shard")
        sketches = build_frequent_items_sketch(
            explode_hashtags(posts), "hashtag", self._one_in, shard
        )
        return StreamPipeline(sketches, self._report, "complete")

    def read(self) -> DataFrame:
        return self._reports.read_last()

    def _report(self, sketches: DataFrame, batch_id: int) -> None:
        with cached(sketches):
            (total,) = sketches.agg(zeroifnull(F.sum("total"))).first()
            with_global_total = sketches.withColumn("total", lit(total))
            frequent = extract_frequent_items(with_global_total, self._one_in)
            self._reports.write(frequent.toDF(*self._reports.columns), batch_id)

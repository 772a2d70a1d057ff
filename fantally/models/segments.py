"""Clustering accounts by the mix of teams that they mention."""

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    greatest,
    lit,
    sort_array,
    sqrt,
    struct,
)

from fantally.operators.joins import join_materialized
from fantally.operators.ordering import with_rank
from fantally.operators.rows import filter_known_users
from fantally.sources.storage import cached, checkpoint

_SPARSE = 0


class Segmentation(NamedTuple):
    """``members``: ``(user_name, mentions, segment, distance)``, the last to the segment's mean.

    ``segments``: ``(segment, users, team, share)``, the mean share of each team that has one.
    """

    members: DataFrame
    segments: DataFrame


def segment_fans(
    mentions: DataFrame, segments: int = 8, min_posts: int = 3, seed: int = 42
) -> Segmentation:
    """Run k-means on each account's *profile*: every team's share of its mentions.

    Profiles are sparse, so an account costs only the teams that it mentions, however many exist.
    """
    shares = (
        filter_known_users(mentions)
        .groupBy("user_name", "team")
        .count()
        .withColumn("mentions", F.sum("count").over(Window.partitionBy("user_name")))
        .filter(col("mentions") >= min_posts)
        .withColumn("share", col("count") / col("mentions"))
    )
    share = col("share")
    mean = col("mean")
    cell = struct("segment", "team").alias("cell")
    with cached(shares):
        assigned = shares.join(_cluster_users(shares, segments, seed), "user_name")
        # These tables have one row per segment, whatever the number of accounts and teams.
        sizes = assigned.groupBy("segment").agg(
            count_distinct("user_name").alias("users")
        )
        means = checkpoint(
            assigned.groupBy("segment", "team")
            .agg(F.sum(share).alias("total"))
            .join(broadcast(sizes), "segment")
            .select(
                "segment", "users", "team", (col("total") / col("users")).alias("mean")
            )
        )
        lengths = means.groupBy("segment").agg(F.sum(mean * mean).alias("squared_mean"))
        squared = F.sum(share * (share - 2 * mean)) + F.max("squared_mean")
        by_cell = means.select(cell, mean, "users")
        members = checkpoint(
            join_materialized(
                assigned.select("*", cell), by_cell, "cell", weight="users"
            )
            .join(broadcast(lengths), "segment")
            .groupBy("user_name", "mentions", "segment")
            .agg(sqrt(greatest(squared, lit(0))).alias("distance"))
        )
    return Segmentation(members, means.withColumnRenamed("mean", "share"))


def _cluster_users(shares: DataFrame, segments: int, seed: int) -> DataFrame:
    """Each account's ``segment``."""
    axes = with_rank(shares.groupBy("team").agg(count("*").alias("fans")), ["team"])
    if not (teams := axes.count()):
        return shares.select("user_name", lit(0).alias("segment"))
    axis = (col("rank") - 1).cast("int").alias("axis")
    entries = sort_array(collect_list(struct(axis, "share")))
    vector = struct(lit(_SPARSE), lit(teams), entries["axis"], entries["share"])
    stored_form = vector.cast(VectorUDT.sqlType().simpleString()).alias("features")
    profiles = (
        join_materialized(shares, axes, "team", "fans")
        .groupBy("user_name")
        .agg(stored_form)
    )
    # SQL cannot make a sparse vector, but one comes back from Arrow in its stored form.
    as_vectors = profiles.select("user_name").schema.add("features", VectorUDT())
    with cached(profiles.mapInArrow(lambda batches: batches, as_vectors)) as vectors:
        k_means = KMeans(k=segments, seed=seed, maxIter=50, predictionCol="segment")
        return checkpoint(k_means.fit(vectors).transform(vectors).drop("features"))

"""Graph algorithms implemented as iterative joins and aggregations.

Iterations are checkpointed to shared storage to truncate lineage, so losing an executor costs at
most a few of them. High-degree nodes (hubs) are partially aggregated before any shuffle, and their
joins are split across tasks to handle skew.
"""

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    explode_outer,
    flatten,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from fantally.operators import joins
from fantally.operators.joins import join_lookup, join_materialized
from fantally.session import (
    AQE_ENABLED,
    SHUFFLE_PARTITIONS,
    choose_partition_count,
    session_settings,
)
from fantally.sources.storage import (
    cached,
    checkpoint,
    materialize_iteration,
    saved_steps,
    shared_folder,
    temporary_folder,
)

_ITERATIONS_PER_CHECKPOINT = 5


def _symmetrize_edges(edges: DataFrame, *extra_cols: str) -> DataFrame:
    """Emit each edge ``(a, b)`` in both directions, as ``(node, other)``."""
    directions = [
        struct(col(x).alias("node"), col(y).alias("other")) for x, y in ("ab", "ba")
    ]
    return edges.select(inline(array(*directions)), *extra_cols)


def page_rank(
    undirected_edges: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank over undirected edges ``(a, b, weight)``, each listed once.

    Returns ``(node, strength, score)``. Edges are mapped to numeric node IDs, partitioned once and
    cached, so iterations shuffle only scores. A hub's edges are sharded and its score is replicated
    to each shard. This needs a second shuffle of the scores, so it is done only if a hub exists.
    """
    spark = undirected_edges.sparkSession
    directed_edges = _symmetrize_edges(checkpoint(undirected_edges), "weight")
    nodes = checkpoint(
        directed_edges.groupBy("node")
        .agg(F.sum("weight").alias("strength"), count("*").alias("degree"))
        .withColumn("shards", ceil(col("degree") / joins.ROWS_PER_TASK).cast("int"))
        .withColumn("number", monotonically_increasing_id())
    )
    node_count, edge_count, hub_count = nodes.agg(
        count("*"), zeroifnull(F.sum("degree")), count_if(col("shards") > 1)
    ).first()
    join_keys = ["number", "shard"] if hub_count else ["number"]
    num_partitions = choose_partition_count(spark, edge_count // joins.ROWS_PER_TASK)
    edges = _numbered_edges(directed_edges, nodes).repartition(
        num_partitions, *join_keys
    )

    uniform_score = 1 / max(node_count, 1)
    shard = explode(sequence(lit(0), col("shards") - 1)).alias("shard")
    score = (1 - damping) * uniform_score + damping * F.sum(
        col("score") * col("passed_on")
    )
    scores = nodes.select("number", "shards", lit(uniform_score).alias("score"))
    # Disable AQE: every iteration has the same plan, so replanning brings no benefit.
    static_plan_conf = {SHUFFLE_PARTITIONS: str(num_partitions), AQE_ENABLED: "false"}
    with session_settings(spark, static_plan_conf), cached(edges):
        for remaining in reversed(range(iterations)):
            sharded_scores = scores.select("number", shard, "score").hint(
                "shuffle_hash"
            )
            scores = (
                edges.join(sharded_scores, join_keys)
                .groupBy(col("target").alias("number"))
                .agg(F.max("shards").alias("shards"), score.alias("score"))
            )
            if remaining % _ITERATIONS_PER_CHECKPOINT == 0:
                scores = checkpoint(scores)
    return nodes.join(scores.drop("shards"), "number").select(
        "node", "strength", "score"
    )


def _numbered_edges(directed_edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each edge from node ID ``number`` to ``target``, with its transition probability."""
    out_edges = join_materialized(
        directed_edges, nodes, "node", weight="degree"
    ).select(
        "number",
        pmod(F.hash("other"), "shards").alias("shard"),
        (col("weight") / col("strength")).alias("passed_on"),
        "other",
    )
    targets = nodes.withColumnsRenamed({"node": "other", "number": "target"}).drop(
        "strength"
    )
    return join_materialized(out_edges, targets, "other", weight="degree").drop(
        "other", "degree"
    )


def connected_components(undirected_edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for edges ``(a, b)``, labelling components by their minimum node.

    The minimum node itself has no row. In each iteration, every node takes its minimum neighbour
    as its parent. The edge to the parent is redirected to the grandparent, and every other edge to
    the parents of its endpoints (Liu and Tarjan, 2019), so a path of length n converges in a small
    multiple of log2(n) iterations. Hubs only go through partial aggregations or joins whose skewed
    partitions Spark can split.
    """
    with saved_steps(undirected_edges.sparkSession, "components") as save:
        edges = save(_canonicalize_edges(undirected_edges, "a", "b", lit(True)))
        while not edges.filter("moved").isEmpty():
            parents = save(edges.groupBy("a").agg(F.min("b")))
            with_parents = edges.join(parents.toDF("a", "above_a"), "a")
            with_parents = with_parents.join(parents.toDF("b", "above_b"), "b", "left")
            is_parent_edge = col("b") == col("above_a")
            src = when(is_parent_edge, col("a")).otherwise(col("above_a"))
            changed = ~is_parent_edge | col("above_b").isNotNull()
            edges = save(
                _canonicalize_edges(
                    with_parents, src, coalesce("above_b", "b"), changed
                )
            )
        return checkpoint(edges.select("a", "b").toDF("node", "component"))


def _canonicalize_edges(
    edges: DataFrame, src: Column | str, dst: Column | str, changed: Column
) -> DataFrame:
    """Deduplicate edges, drop self-loops and orient each edge so that ``a > b``."""
    return (
        edges.groupBy(greatest(src, dst).alias("a"), least(src, dst).alias("b"))
        .agg(bool_or(changed).alias("moved"))
        .filter(col("a") != col("b"))
    )


def _with_node_aggregate(
    df: DataFrame, output_col: str, aggregate: Column, has_hub: bool
) -> DataFrame:
    """Add a per-``node`` aggregate using a window, or a join if a hub is too large for one task."""
    if not has_hub:
        return df.withColumn(output_col, aggregate.over(Window.partitionBy("node")))
    df = checkpoint(df)
    per_node = df.groupBy("node").agg(
        aggregate.alias(output_col), count("*").alias("degree")
    )
    return join_lookup(df, per_node, "node", weight="degree").drop("degree")


def nearest_sources(groups: DataFrame, sources: DataFrame) -> DataFrame:
    """Run a breadth-first search from ``sources`` ``(node, labels)``, with no depth limit.

    Each row of ``groups`` ``(group_id, nodes)`` connects all nodes in its ``nodes`` array. Labels
    propagate from node to group to node, so groups are never expanded into pairs. Returns
    ``(node, labels, hops)`` for each reachable node, with the labels of all its nearest sources.
    Visited nodes are dropped, so each iteration reads less data than the previous one.
    """
    spark = groups.sparkSession
    members = groups.select("group_id", explode("nodes").alias("node"))
    hubs = members.groupBy("node").count().filter(col("count") > joins.ROWS_PER_TASK)
    has_hub = not hubs.isEmpty()
    members = join_materialized(members, sources, "node", how="left")
    with temporary_folder(spark, shared_folder(spark), "search") as folder:
        for hops in itertools.count(1):
            members = materialize_iteration(
                _expand_frontier(members, has_hub), f"{folder}/hops={hops}"
            )
            if members.dropna(subset="labels").isEmpty():
                break
        frontiers = spark.read.parquet(folder).dropna(subset="labels")
        visited = checkpoint(frontiers.select("node", "labels", "hops").distinct())
    return visited.unionByName(sources.withColumn("hops", lit(0)))


def _expand_frontier(members: DataFrame, has_hub: bool) -> DataFrame:
    """Propagate ``labels`` to unvisited nodes in the same groups and drop the current frontier."""
    messages = (
        members.withColumn(
            "in_group", collect_set("labels").over(Window.partitionBy("group_id"))
        )
        .filter(col("labels").isNull())
        .withColumn("label", explode_outer(array_distinct(flatten("in_group"))))
        .select("group_id", "node", "label")
    )
    aggregated = _with_node_aggregate(messages, "labels", collect_set("label"), has_hub)
    labels = when(size("labels") > 0, sort_array("labels"))
    return aggregated.select("group_id", "node", labels.alias("labels"))

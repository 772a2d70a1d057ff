"""Statistics and co-occurrence graphs for all hashtags, including those not in the dictionary."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    create_map,
    desc,
    explode,
    least,
    left,
    length,
    lit,
    lower,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from fantally.functions.posts import (
    extract_attached_hashtags,
    hashtags,
    user_name_or_null,
    extract_raw_hashtags,
)
from fantally.operators.graphs import connected_components, nearest_sources
from fantally.operators.joins import join_lookup, join_materialized
from fantally.operators.ordering import with_rank
from fantally.sources.storage import checkpoint

HASHTAGS_PER_TILE = 128


def explode_hashtags(posts: DataFrame) -> DataFrame:
    """Return one row per post and distinct ``hashtag``. Supports streaming DataFrames."""
    return posts.withColumn("hashtag", explode(hashtags("text")))


def rank_hashtags(posts: DataFrame, teams: DataFrame) -> DataFrame:
    """Rank hashtags by post count, with user count, most common ``spelling`` and ``team`` if any."""
    # Concatenate each post's raw and distinct lowercase hashtags so that one scan counts both.
    tag_lists = posts.withColumn("written", extract_raw_hashtags("text")).select(
        "user_name",
        size("written").alias("written"),
        concat("written", array_distinct(transform("written", lower))).alias("listed"),
    )
    is_spelling = col("position") < col("written")
    spelling = col("spelling")
    counts = (
        tag_lists.select("*", posexplode_outer("listed").alias("position", "form"))
        .filter(col("form").isNotNull())
        .groupBy(
            lower("form").alias("hashtag"),
            when(is_spelling, col("form")).alias("spelling"),
            when(~is_spelling, user_name_or_null("user_name")).alias("account"),
        )
        .count()
    )
    frequency_order = struct(spelling.isNull(), -col("count"), spelling)
    hashtag_stats = counts.groupBy("hashtag").agg(
        min_by(spelling, frequency_order).alias("spelling"),
        F.sum(when(spelling.isNull(), col("count"))).alias("posts"),
        count("account").alias("users"),
    )
    with_team = hashtag_stats.join(teams, col("hashtag") == col("tag"), "left").select(
        "hashtag", "spelling", col("name").alias("team"), "posts", "users"
    )
    return with_rank(with_team, [desc("posts"), "hashtag"])


def alias_candidates(
    mentions: DataFrame, teams: DataFrame, min_posts: int = 5, min_share: float = 0.8
) -> DataFrame:
    """Find hashtags not in the dictionary that nearly always co-occur with the same team."""
    tag_window = Window.partitionBy("hashtag")
    return (
        explode_hashtags(mentions)
        .groupBy("hashtag", "team")
        .agg(count("*").alias("team_posts"))
        .select(
            "hashtag",
            "team",
            F.sum("team_posts").over(tag_window).alias("posts"),
            "team_posts",
        )
        .withColumn("share", col("team_posts") / col("posts"))
        .filter((col("posts") >= min_posts) & (col("share") >= min_share))
        .join(teams, col("hashtag") == col("tag"), "left_anti")
    )


def near_misses(posts: DataFrame, teams: DataFrame) -> DataFrame:
    """Return ``(team, kind, form, posts)`` for hashtags that almost match a team's tag.

    The ``kind`` is ``glued`` for ``go#peru`` and ``extended`` for ``#perufans``. An extended form
    is assigned to a tag by longest prefix match.
    """
    forms_by_kind = create_map(
        lit("glued"),
        extract_attached_hashtags("text"),
        lit("extended"),
        hashtags("text"),
    )
    forms = (
        posts.select(explode(forms_by_kind).alias("kind", "forms"))
        .select("kind", explode("forms").alias("form"))
        .groupBy("kind", "form")
        .agg(count("*").alias("posts"))
    )
    max_tag_length = teams.agg(zeroifnull(F.max(length("tag")))).scalar()
    prefixes = (
        forms.withColumn("longest", least(length("form"), max_tag_length))
        .withColumn("length", explode(sequence(lit(1), "longest")))
        .withColumn("tag", left("form", "length"))
    )
    return (
        join_materialized(prefixes, teams, "tag")
        .groupBy(*forms.columns)
        .agg(F.max("length").alias("length"), max_by("name", "length").alias("team"))
        .filter((col("length") == length("form")) == (col("kind") == "glued"))
        .select("team", *forms.columns)
    )


def nearest_teams(posts: DataFrame, teams: DataFrame) -> DataFrame:
    """Find each hashtag's nearest teams by shortest path in the co-occurrence graph."""
    groups = _hashtag_groups(posts)
    sources = teams.select(col("tag").alias("node"), array("name").alias("labels"))
    reachable = nearest_sources(groups.filter(size("nodes") > 1), sources)
    return (
        _distinct_nodes(groups)
        .join(reachable, "node", "left")
        .select(
            col("node").alias("hashtag"),
            "hops",
            array_min("labels").alias("team"),
            zeroifnull(array_size("labels")).cast("bigint").alias("nearest_teams"),
        )
    )


def cluster_hashtags(posts: DataFrame) -> DataFrame:
    """Group hashtags into connected components, linking pairs that share at least two posts."""
    groups = _hashtag_groups(posts)
    members = connected_components(_cooccurrence_edges(groups))
    sizes = members.groupBy("component").agg((count("*") + 1).alias("component_size"))
    labelled = (
        _distinct_nodes(groups)
        .join(members, "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    return (
        join_lookup(labelled, sizes, "component", weight="component_size", how="left")
        .select(col("node").alias("hashtag"), "component", "component_size")
        .fillna(1)
    )


def _hashtag_groups(posts: DataFrame) -> DataFrame:
    """Return each distinct hashtag set as ``nodes``, with its ``posts`` count and a ``group_id``."""
    by_tag_set = posts.groupBy(sort_array(hashtags("text")).alias("nodes"))
    set_counts = by_tag_set.agg(count("*").alias("posts"))
    return checkpoint(set_counts.withColumn("group_id", monotonically_increasing_id()))


def _distinct_nodes(groups: DataFrame) -> DataFrame:
    return groups.select(explode("nodes").alias("node")).distinct()


def _star_edges(groups: DataFrame) -> DataFrame:
    """Return edges ``(a, b)`` from each row's minimum node to all of its ``nodes``."""
    with_centre = groups.withColumn("a", array_min("nodes"))
    return with_centre.select("a", explode("nodes").alias("b"))


def _cooccurrence_edges(groups: DataFrame) -> DataFrame:
    """Return edges with the same connectivity as linking all hashtags that share two or more posts.

    A set that occurs in multiple posts is connected as a whole. Otherwise, two distinct sets must
    share two hashtags, forming a 4-cycle in the bipartite graph of sets and hashtags. Each cycle is
    found only from its highest-degree vertex, the *pivot* (Chiba and Nishizeki, 1985). Each hashtag
    in a set then costs min(set size, hashtag degree), so neither a post with thousands of hashtags
    nor a hashtag in millions of posts is expanded into all its pairs.
    """
    single_post_groups = groups.filter((col("posts") == 1) & (size("nodes") > 1))
    members = single_post_groups.withColumn("size", size("nodes")).select(
        "group_id", "size", explode("nodes").alias("node")
    )
    degrees = members.groupBy("node").agg(count("*").alias("degree"))
    members = checkpoint(
        join_lookup(members, degrees, "node", "degree").filter("degree > 1")
    )
    multi_post_edges = _star_edges(groups.filter(col("posts") > 1))
    return multi_post_edges.union(_cycles_led_by_hashtags(members)).union(
        _cycles_led_by_sets(members)
    )


def _cycles_led_by_hashtags(members: DataFrame) -> DataFrame:
    """Return edges for 4-cycles whose pivot is a hashtag.

    Large sets are self-joined in square tiles to spread the work across tasks.
    """
    sort_key = struct("degree", "node")
    tile_keys = ["group_id", "row", "column"]
    num_blocks = ceil(col("size") / HASHTAGS_PER_TILE)
    node_block = pmod(xxhash64("node"), num_blocks)
    all_blocks = explode(sequence(lit(0), num_blocks - 1))
    pivots = members.filter("degree >= size").withColumns(
        {"row": node_block, "column": all_blocks}
    )
    return (
        pivots.select(*tile_keys, sort_key.alias("leader"))
        .join(members.withColumns({"row": all_blocks, "column": node_block}), tile_keys)
        .filter(sort_key < col("leader"))
        .groupBy(col("leader.node").alias("a"), col("node").alias("b"))
        .count()
        .filter("count > 1")
        .drop("count")
    )


def _cycles_led_by_sets(members: DataFrame) -> DataFrame:
    sort_key = struct("size", "group_id")
    pivots = members.filter("size > degree").select("node", sort_key.alias("leader"))
    # A hashtag whose degree is at least the largest set size cannot match any pivot, so filter
    # out these hot keys before the join.
    low_degree_members = members.filter(
        col("degree") < members.agg(F.max("size")).scalar()
    )
    intersections = (
        pivots.join(low_degree_members, "node")
        .filter(sort_key < col("leader"))
        .groupBy(col("leader.group_id").alias("leader_id"), "group_id")
        .agg(collect_list("node").alias("nodes"))
    )
    return _star_edges(intersections.filter(size("nodes") > 1))

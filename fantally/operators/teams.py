"""Matching post hashtags to teams.

``teams`` is the lookup table ``(tag, name, code)`` with one row per lowercase tag. Tags that share
a name are aliases for the same team.

A table of up to ``INLINE_TAGS`` tags is inlined into the query plan, so matching is a single
expression with no join or shuffle. Larger tables are joined, for both batch and streaming input.
"""

import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    count,
    crc32,
    get,
    lit,
    lower,
    pmod,
    posexplode,
    posexplode_outer,
    regexp_extract,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema

from fantally.functions.constants import typed_literal
from fantally.functions.posts import (
    country_or_default,
    hashtag_pattern,
    extract_raw_hashtags,
)
from fantally.functions.text import find_all
from fantally.operators.joins import join_lookup, join_materialized
from fantally.operators.rows import with_column_computed_once

INLINE_TAGS = 5_000
_TAGS_PER_MAP = 4
_GROUPS_PER_TASK = 16


def with_first_team(
    posts: DataFrame, teams: DataFrame, keep_untagged: bool = False
) -> DataFrame:
    """Add ``matched_hashtag``, ``team`` and ``team_code`` from a post's first team hashtag.

    Posts without a team hashtag are dropped, or kept with nulls if ``keep_untagged`` is set.
    """
    hashtag = col("matched_hashtag")
    inline_lookup = _build_inline_lookup(teams)
    if inline_lookup is None:
        first_team = get("tagged", 0)
        matched = _join_tagged_teams(posts, teams).withColumn(
            "matched_hashtag", concat(lit("#"), first_team["written"])
        )
    else:
        pattern, lookup_team = inline_lookup
        first_team = lookup_team(when(hashtag != "", substr(hashtag, lit(2))))
        matched = with_column_computed_once(
            posts, "matched_hashtag", regexp_extract("text", pattern, 0)
        )
    if not keep_untagged:
        matched = matched.where(hashtag != "")
    return matched.select(
        *posts.columns,
        when(hashtag != "", hashtag).alias("matched_hashtag"),
        first_team["team"].alias("team"),
        first_team["team_code"].alias("team_code"),
    )


def with_tagged_teams(posts: DataFrame, teams: DataFrame) -> DataFrame:
    """Keep posts that tag a team and add the ``teams`` and ``team_codes`` arrays.

    Each array has one element per team hashtag, preserving order and duplicates.
    """
    inline_lookup = _build_inline_lookup(teams)
    if inline_lookup is None:
        matched = _join_tagged_teams(posts, teams)
    else:
        pattern, lookup_team = inline_lookup
        tagged_teams = transform(find_all("text", pattern, 1), lookup_team)
        matched = with_column_computed_once(posts, "tagged", tagged_teams)
    return matched.where(size("tagged") > 0).select(
        *posts.columns,
        col("tagged.team").alias("teams"),
        col("tagged.team_code").alias("team_codes"),
    )


def extract_team_mentions(posts: DataFrame, teams: DataFrame) -> DataFrame:
    """Return each team-tagged post with its first team, defaulting a missing country to ``--``."""
    return with_first_team(posts, teams).withColumn(
        "country", country_or_default("country")
    )


def _build_inline_lookup(
    teams: DataFrame,
) -> tuple[str, Callable[[Column], Column]] | None:
    """Return a hashtag regex and a tag-to-team lookup function, or None if too large to inline."""
    rows = teams.select("tag", "name", "code").take(INLINE_TAGS + 1)
    if len(rows) > INLINE_TAGS:
        return None
    # Spark map lookups are linear scans, so hash the tags into many small maps.
    buckets = [{} for _ in range(len(rows) // _TAGS_PER_MAP + 1)]
    for tag, name, code in rows:
        buckets[zlib.crc32(tag.encode()) % len(buckets)][tag] = {
            "team": name,
            "team_code": code,
        }
    table = typed_literal(
        buckets, "array<map<string, struct<team: string, team_code: string>>>"
    )

    def lookup_team(raw_tag: Column) -> Column:
        tag = lower(raw_tag)
        return get(table, (crc32(tag) % len(buckets)).cast("int"))[tag]

    return hashtag_pattern(row.tag for row in rows), lookup_team


def _team_entry() -> Column:
    """Build the struct for a hashtag joined to the lookup table, or null if it is unmatched."""
    team = col("name").alias("team")
    code = col("code").alias("team_code")
    return when(col("name").isNotNull(), struct("position", "written", team, code))


def _join_tagged_teams(posts: DataFrame, teams: DataFrame) -> DataFrame:
    """Resolve each distinct hashtag list once and join the results back as ``tagged``."""
    raw_hashtags = extract_raw_hashtags("text")
    keyed_posts = posts.withColumn("_list", sha2(array_join(raw_hashtags, " "), 256))
    if posts.isStreaming:
        return _join_tagged_teams_streaming(keyed_posts, teams)
    tag_lists = keyed_posts.groupBy("_list", raw_hashtags.alias("hashtags")).agg(
        count("*").alias("_posts")
    )
    exploded = tag_lists.select(
        "_list", "_posts", posexplode("hashtags").alias("position", "written")
    )
    resolved = (
        join_materialized(
            exploded.withColumn("tag", lower("written")), teams, "tag", how="left"
        )
        .groupBy("_list", "_posts")
        .agg(sort_array(collect_list(_team_entry())).alias("tagged"))
    )
    return join_lookup(keyed_posts, resolved, "_list", weight="_posts")


def _join_tagged_teams_streaming(posts: DataFrame, teams: DataFrame) -> DataFrame:
    """Explode hashtags, keeping the post on its first row only, then join to teams and regroup.

    A streaming aggregation would keep state for every post, whereas a grouped map processes each
    micro-batch independently. Its groups are subsets of an input partition, so frequent texts or
    tags cannot cause oversized groups.
    """
    list_bucket = pmod(xxhash64("_list"), lit(_GROUPS_PER_TASK))
    group_id = (spark_partition_id() * _GROUPS_PER_TASK + list_bucket).alias("group")
    hashtag = posexplode_outer(extract_raw_hashtags("post.text")).alias(
        "position", "written"
    )
    post_on_first_row = when(zeroifnull("position") == 0, col("post"))
    exploded = (
        posts.select(group_id, "_list", struct(*posts.columns).alias("post"))
        .select("*", hashtag)
        .withColumns({"post": post_on_first_row, "tag": lower("written")})
    )
    joined = join_materialized(exploded, teams, "tag", how="left")
    rows = joined.select("group", "_list", "post", _team_entry().alias("entry"))
    schema = rows.select("post", array("entry").alias("tagged")).schema.toNullable()
    arrow_schema = to_arrow_schema(schema)
    regrouped = rows.groupBy("group").applyInArrow(
        lambda table: _collect_team_entries(table).cast(arrow_schema), schema
    )
    return regrouped.select("post.*", "tagged")


def _collect_team_entries(rows: pa.Table) -> pa.Table:
    """Return each post in a group with its matched team entries in hashtag order."""
    posts = rows.filter(pc.field("post").is_valid())
    matches = rows.filter(pc.field("entry").is_valid())
    list_keys = pc.unique(posts["_list"])
    list_indices = pc.index_in(matches["_list"], list_keys).to_numpy().astype(np.int64)
    positions = pc.struct_field(matches["entry"], "position").to_numpy()
    _, unique_indices = np.unique(list_indices << 32 | positions, return_index=True)
    offsets = np.searchsorted(
        list_indices[unique_indices], np.arange(len(list_keys) + 1)
    )
    entries_by_list = pa.ListArray.from_arrays(
        offsets, matches["entry"].combine_chunks().take(unique_indices)
    )
    entries_by_post = entries_by_list.take(pc.index_in(posts["_list"], list_keys))
    return pa.table({"post": posts["post"], "tagged": entries_by_post})

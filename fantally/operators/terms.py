"""Matching posts against an arbitrarily large dictionary of free-form terms.

Posts and terms are tokenized into ASCII words and individual non-word characters. A post can
contain a term only if it contains all of the term's tokens. Each term's rarest token is therefore
used as the join key, and only the resulting candidates are searched for the full term.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_distinct,
    col,
    concat,
    create_map,
    explode,
    expr,
    length,
    lit,
    min_by,
    replace,
    rlike,
    struct,
)

from fantally.functions.posts import hashtags
from fantally.functions.text import ascii_lower, find_all
from fantally.operators.joins import join_lookup, join_sparse


def _distinct_tokens(lowercase_text: Column | str) -> Column:
    """Return a text's distinct tokens, always adding a space so space-only terms have a token."""
    return array_append(array_distinct(find_all(lowercase_text, r"\w+|[^\w ]")), " ")


def find_terms(
    posts: DataFrame, terms: DataFrame, excluded_prefix_chars: str = ""
) -> DataFrame:
    """Return one row per post and ``term_id`` whose ``term`` occurs literally, ignoring ASCII case.

    A match must not be adjacent to an ASCII word character or directly follow any character in
    ``excluded_prefix_chars``.
    """
    matches = _find_candidate_matches(posts, terms).filter(
        _contains_term(re.escape(excluded_prefix_chars))
    )
    return matches.select(*posts.columns, "term_id")


def _find_candidate_matches(posts: DataFrame, terms: DataFrame) -> DataFrame:
    lowercased = posts.withColumn("_text", ascii_lower("text"))
    tokens = lowercased.withColumn("_unit", explode(_distinct_tokens("_text")))
    return join_sparse(tokens, _with_rarest_token(terms), "_unit")


def _with_rarest_token(terms: DataFrame) -> DataFrame:
    """Lowercase each term and add its token that occurs in the fewest terms as ``_unit``."""
    tokens = (
        terms.filter(col("term") != "")
        .select("term_id", ascii_lower("term").alias("_term"))
        .withColumn("_unit", explode(_distinct_tokens("_term")))
    )
    sort_key = struct(col("_unit") == " ", "count", -length("_unit"), "_unit")
    return (
        join_lookup(tokens, tokens.groupBy("_unit").count(), "_unit", weight="count")
        .groupBy("term_id", "_term")
        .agg(min_by("_unit", sort_key).alias("_unit"))
        .withColumn("_is_word", col("_term").rlike(r"^\w+\z"))
    )


def _contains_term(excluded_prefix_chars: str) -> Column:
    """Check that a candidate contains its term at word boundaries. Few rows need a per-row regex.

    Texts and terms are lowercased, so X is a safe sentinel and no term can end the regex quoting.
    Sentinel replacement only misses overlapping or adjacent occurrences, which cannot happen for
    whole-word matches.
    """
    text = col("_text")
    term = col("_term")
    is_word = col("_is_word")
    lookbehind = rf"(?<![\w{excluded_prefix_chars}]"
    lookahead = r"(?!\w)"
    sentinel_match = replace(text, term, lit("X")).rlike(f"X{lookbehind}X){lookahead}")
    regex_match = rlike(
        text, concat(lit(rf"{lookbehind})\Q"), term, lit(rf"\E{lookahead}"))
    )
    matched_by_join = is_word & lit(not excluded_prefix_chars)
    return matched_by_join | (
        text.contains(term) & (sentinel_match | (~is_word & regex_match))
    )


def count_watch_terms(
    posts: DataFrame, terms: DataFrame, teams: DataFrame
) -> DataFrame:
    """Count matching ``posts`` and look up the ``team`` for each ``(term_id, term, tag)`` row."""
    return (
        terms.join(
            find_terms(posts, terms).groupBy("term_id").count(), "term_id", "left"
        )
        .join(teams, "tag", "left")
        .select(
            "term_id", "term", col("name").alias("team"), col("count").alias("posts")
        )
        .fillna(0, "posts")
    )


def count_untagged_names(posts: DataFrame, teams: DataFrame) -> DataFrame:
    """Count the posts that mention each team by hashtag, by name, and by name only."""
    search_terms = create_map(lit(True), "name", lit(False), "tag")
    terms = teams.select("tag", explode(search_terms).alias("is_name", "term"))
    tag = col("term_id.tag")
    is_name = col("term_id.is_name")
    has_tag, has_name = array_contains(hashtags("text"), tag), is_name & _contains_term(
        "#"
    )
    counts = (
        _find_candidate_matches(
            posts, terms.select(struct("tag", "is_name").alias("term_id"), "term")
        )
        .select(tag, is_name, has_tag.alias("tagged"), has_name.alias("named"))
        .groupBy("tag")
        .agg(
            expr("count_if(tagged AND NOT is_name) AS tagged"),
            expr("count_if(named) AS named"),
            expr("count_if(named AND NOT tagged) AS named_only"),
        )
    )
    team = col("name").alias("team")
    return teams.join(counts, "tag", "left").select(team, *counts.columns[1:]).fillna(0)

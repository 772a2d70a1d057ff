"""Text analysis of the posts about each team: top words, distinctive words and templates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    element_at,
    explode,
    length,
    lit,
    min_by,
    regexp_extract,
    replace,
    size,
    split,
    struct,
    substr,
    when,
)

from fantally.functions import text as T
from fantally.functions.posts import (
    render_template,
    user_name_or_null,
    replace_hashtags,
)
from fantally.operators.joins import join_lookup, join_sparse, join_materialized
from fantally.operators.words import TOP_WORDS, count_words, top_words
from fantally.session import session_settings
from fantally.sources.storage import checkpoint

_PLACEHOLDER_PATTERN = r"\{team\}|\{tag\}"
# With many groups, each object hash aggregation step of collect_set would hold its own sorted copy.
_SORT_AGGREGATE_CONF = {"spark.sql.execution.useObjectHashAggregateExec": "false"}


def top_words_per_team(mentions: DataFrame, limit: int = TOP_WORDS) -> DataFrame:
    """Return the most frequent words in the posts about each team, excluding hashtags."""
    return top_words(
        count_words(mentions, replace_hashtags("text"), ["team"]), limit, ["team"]
    )


def find_distinctive_words(
    mentions: DataFrame, min_posts: int = 5, min_lift: int = 2
) -> DataFrame:
    """Find words at least ``min_lift`` times as common in a team's posts as across all teams."""
    # Append an empty-string sentinel to every post so the same aggregation also counts posts.
    post_words = array_append(array_distinct(T.words(replace_hashtags("text"))), "")
    counts = checkpoint(
        mentions.select("team", explode(post_words).alias("word"))
        .groupBy("team", "word")
        .agg(count("*").alias("posts"))
        .withColumn("all_posts", F.sum("posts").over(Window.partitionBy("word")))
    )
    post_totals = (
        counts.filter(col("word") == "")
        .drop("word")
        .toDF("team", "team_size", "feed_size")
    )
    frequent = counts.filter((col("word") != "") & (col("posts") >= min_posts))
    observed = _exact_product("posts", "feed_size")
    expected = _exact_product("all_posts", "team_size")
    return (
        join_lookup(frequent, post_totals, "team", weight="team_size")
        .filter(observed >= expected * min_lift)
        .select(
            *counts.columns,
            (observed.cast("double") / expected.cast("double")).alias("lift")
        )
    )


def _exact_product(left_col: str, right_col: str) -> Column:
    """Multiply two count columns as decimals to avoid 64-bit overflow."""
    return col(left_col).cast("decimal(18)") * col(right_col).cast("decimal(18)")


def detect_campaigns(
    mentions: DataFrame, min_users: int = 5, min_teams: int = 3
) -> DataFrame:
    """Find text that many accounts post about different teams, masking hashtags and team name."""
    masked_text = replace(replace_hashtags("text", "#"), col("team"), lit("{team}"))
    masked_posts = mentions.withColumns(
        {"wording": masked_text, "account": user_name_or_null("user_name")}
    )
    # A second distinct count would shuffle every post twice. The teams table bounds the set size.
    counts = masked_posts.groupBy("wording").agg(
        F.sum(when(col("team").isNotNull(), 1)).alias("posts"),
        count_distinct("account").alias("users"),
        size(collect_set("team")).cast("bigint").alias("teams"),
    )
    campaigns = counts.filter((col("users") >= min_users) & (col("teams") >= min_teams))
    with session_settings(mentions.sparkSession, _SORT_AGGREGATE_CONF):
        return checkpoint(campaigns)


def count_template_tones(
    posts: DataFrame, templates: DataFrame, teams: DataFrame
) -> DataFrame:
    """Count the posts that match a rendered template, per team and tone.

    To avoid rendering every template for every team, posts are joined to templates on one word,
    then to teams on the first placeholder's value. Only those candidates are rendered and compared.
    """
    text, template = col("text"), col("wording")
    words = array_distinct(array_append(split(text, " "), ""))
    candidates = (
        join_sparse(
            posts.select(text, explode(words).alias("word")),
            _prepare_templates(templates),
            "word",
        )
        .filter(text.startswith(col("opening")) & text.endswith(col("ending")))
        .groupBy(text, "template_id", "tone", template, "opening")
        .agg(count("*").alias("posts"))
    )
    placeholder_values = checkpoint(_build_placeholder_values(teams))
    value_lengths = placeholder_values.agg(collect_set(length("value"))).scalar()
    value = substr(text, length("opening") + 1, col("length"))
    keyed_candidates = (
        candidates.withColumn("lengths", value_lengths)
        .withColumn("length", explode("lengths"))
        .withColumn(
            "filled", concat(regexp_extract(template, _PLACEHOLDER_PATTERN, 0), value)
        )
    )
    return (
        join_materialized(keyed_candidates, placeholder_values, "filled")
        .filter(render_template(template, "team", "tag") == text)
        .groupBy(text)
        .agg(
            F.min(struct("template_id", "tag", "team", "tone", "posts")).alias("first")
        )
        .groupBy("first.team", "first.tone")
        .agg(F.sum("first.posts").alias("posts"))
        .withColumn(
            "share", col("posts") / F.sum("posts").over(Window.partitionBy("team"))
        )
    )


def _prepare_templates(templates: DataFrame) -> DataFrame:
    """Add each template's literal prefix (``opening``), suffix (``ending``) and join key (``word``).

    The key is its placeholder-free word used by the fewest templates, or else the empty string.
    """
    word = col("word")
    literals = split("wording", _PLACEHOLDER_PATTERN)
    words = array_distinct(array_append(split("wording", " "), ""))
    template_words = templates.withColumn("word", explode(words)).filter(
        ~word.rlike(_PLACEHOLDER_PATTERN)
    )
    rarest_first = struct(word == "", "count", -length(word), word)
    return (
        join_lookup(
            template_words, template_words.groupBy(word).count(), "word", weight="count"
        )
        .groupBy("template_id", "tone", "wording")
        .agg(min_by(word, rarest_first).alias("word"))
        .withColumns({"opening": literals[0], "ending": element_at(literals, -1)})
    )


def _build_placeholder_values(teams: DataFrame) -> DataFrame:
    """Build each team's ``value`` per placeholder. Templates with none map to the smallest tag."""
    team_names = teams.select("tag", col("name").alias("team"))
    fallback_team = team_names.orderBy("tag").limit(1).withColumn("slot", lit(""))
    return (
        team_names.withColumn("slot", explode(lit(["{team}", "{tag}"])))
        .union(fallback_team)
        .withColumn("value", render_template("slot", "team", "tag"))
        .withColumn("filled", concat("slot", "value"))
    )

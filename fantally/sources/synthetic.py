"""Synthetic fan posts for demos and load tests of any size."""

from itertools import accumulate
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    get,
    lit,
    sequence,
    struct,
    timestamp_millis,
    unix_millis,
    when,
)

from fantally.functions.chance import uniform_integer, uniform_choice, uniform_from_hash
from fantally.functions.constants import typed_literal
from fantally.functions.posts import render_template
from fantally.functions.times import HOUR, MILLISECOND, iso_utc
from fantally.operators.joins import join_materialized
from fantally.operators.ordering import with_rank

POSTS_PER_FILE = 300
INLINE_CHOICES = 10_000

# The sampling weight of each tone, and the range of the numeric suffix in user names.
TONE_SHARES = {"praise": 0.55, "criticism": 0.15, "neutral": 0.30}
USER_NUMBERS = (10, 9999)

_USER_STEMS = (
    "away_end",
    "back_post",
    "corner_flag",
    "dugout",
    "extra_time",
    "false_nine",
    "half_volley",
    "long_ball",
    "nutmeg",
    "offside_trap",
    "row_z",
    "turnstile",
)


def generate_posts(
    files: DataFrame,
    teams: DataFrame,
    templates: DataFrame,
    seed: int,
    posts_per_file: Column | int = POSTS_PER_FILE,
) -> DataFrame:
    """Generate posts for each ``(file_id, landed_at)`` in ``files``, dated in the preceding hour.

    Ids start at 1 in each file. The team is sampled uniformly, the tone by ``TONE_SHARES`` and the
    template uniformly from that tone's ``templates``. Sampling depends only on the seed, file and
    post id, not on the partitioning.
    """

    def seeded_rand(salt: str) -> Column:
        return uniform_from_hash(lit(seed), "file_id", "id", lit(salt))

    valid_templates = templates.filter(col("tone").isin(*TONE_SHARES))
    counts_by_tone = dict(sorted(valid_templates.groupBy("tone").count().collect()))
    template_count = sum(counts_by_tone.values())
    team_count = teams.count()
    if not (team_count and template_count) and not files.isEmpty():
        raise ValueError(
            f"posts need a team and a template with one of {list(TONE_SHARES)}"
        )
    age_ms = uniform_integer(0, HOUR // MILLISECOND, seeded_rand("age"))
    last_id = lit(posts_per_file).cast("bigint")
    ids = when(last_id > 0, sequence(lit(1), last_id))
    posts = files.withColumn("id", explode(ids)).withColumns(
        {
            "team": uniform_integer(1, team_count, seeded_rand("team")),
            "phrase": _sample_template_index(
                counts_by_tone, seeded_rand("tone"), seeded_rand("wording")
            ),
            "posted_at": timestamp_millis(unix_millis("landed_at") - age_ms),
        }
    )
    posts = _look_up_by_index(posts, "team", teams, ["tag"], team_count)
    posts = _look_up_by_index(
        posts, "phrase", valid_templates, ["tone", "template_id"], template_count
    )
    user_stem = uniform_choice(
        typed_literal(_USER_STEMS, "array<string>"), seeded_rand("stem")
    )
    user_suffix = uniform_integer(*USER_NUMBERS, seeded_rand("number"))
    return posts.select(
        "file_id",
        "id",
        iso_utc("posted_at").alias("time_text"),
        concat(user_stem, user_suffix.cast("string")).alias("user_name"),
        render_template("phrase.wording", "team.name", "team.tag").alias("text"),
        col("team.code").alias("country"),
    )


def _sample_template_index(
    counts_by_tone: dict[str, int], tone_rand: Column, template_rand: Column
) -> Column:
    """Sample an available tone by weight, then the 1-based index of one of its templates."""
    weights = [TONE_SHARES[tone] for tone in counts_by_tone]
    bounds_reached = [
        (tone_rand * sum(weights) >= bound).cast("int")
        for bound in accumulate(weights[:-1])
    ]
    tone_index = sum(bounds_reached, lit(0))
    offsets = typed_literal([0, *accumulate(counts_by_tone.values())], "array<bigint>")
    return uniform_integer(
        get(offsets, tone_index) + 1, get(offsets, tone_index + 1), template_rand
    )


def _look_up_by_index(
    rows: DataFrame, name: str, choices: DataFrame, order_by: list[str], count: int
) -> DataFrame:
    """Replace the 1-based index in column ``name`` with that row of the sorted ``choices``.

    ``count`` is the number of choices. Small lookups are inlined as a literal; larger ones are
    joined.
    """
    if count <= INLINE_CHOICES:
        entries = sorted(choices.collect(), key=itemgetter(*order_by))
        array_type = f"array<{choices.schema.simpleString()}>"
        lookup_array = typed_literal([entry.asDict() for entry in entries], array_type)
        return rows.withColumn(name, get(lookup_array, col(name).cast("int") - 1))
    lookup = with_rank(choices, order_by).select(
        "rank", struct(*choices.columns).alias(name)
    )
    return join_materialized(rows.withColumnRenamed(name, "rank"), lookup, "rank").drop(
        "rank"
    )

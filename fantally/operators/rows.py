"""Row-level DataFrame transformations and filters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode

from fantally.functions.times import parse_instant


def with_column_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Like ``withColumn``, but evaluate an expensive ``expr`` once even if a filter uses it.

    Predicate pushdown inlines an expression into every filter on it, but stops at a generator.
    """
    return df.withColumn(name, explode(array(expr)))


def with_post_time(posts: DataFrame) -> DataFrame:
    """Parse ``time_text`` into ``posted_at`` and drop posts without a valid timestamp."""
    parsed = with_column_computed_once(posts, "posted_at", parse_instant("time_text"))
    return parsed.filter(col("posted_at").isNotNull())


def filter_known_users(posts: DataFrame) -> DataFrame:
    """Keep posts whose ``user_name`` is neither null nor empty."""
    return posts.filter(col("user_name") != "")

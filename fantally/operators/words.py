"""Line and word count operators.

Operators on *texts* take the name of the text column. Operators on *essays* expect one row per
file with ``essay_id`` and ``body``. Word counts are partially aggregated in each task before any
shuffle, so very common words do not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_remove,
    asc,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    lit,
    posexplode,
    posexplode_outer,
    size,
    when,
    zeroifnull,
)

from fantally.functions import text as T
from fantally.operators.joins import join_null_safe
from fantally.operators.ordering import top, with_rank

TOP_WORDS = 50


def _frequency_order() -> list[Column]:
    return [desc("occurrences"), asc("word")]


def split_lines(texts: DataFrame, column: str) -> DataFrame:
    """Explode ``column`` into one row per line, with a 1-based ``line_no`` and the ``line``."""
    lines = texts.select("*", posexplode(T.lines(column)).alias("line_no", "line"))
    return lines.withColumn("line_no", col("line_no").cast("bigint") + 1).drop(column)


def clean_lines(lines: DataFrame) -> DataFrame:
    """Drop empty lines, then lowercase the rest and replace punctuation with spaces."""
    return lines.filter(col("line") != "").withColumn("line", T.clean_line("line"))


def count_words(
    texts: DataFrame, column: Column | str, keys: Sequence[str] = ()
) -> DataFrame:
    """Count the ``occurrences`` of each ``word``, grouped by ``keys``."""
    words = texts.select(*keys, explode(T.words(column)).alias("word"))
    return words.groupBy(*keys, "word").agg(count("*").alias("occurrences"))


def rank_words(counts: DataFrame) -> DataFrame:
    """Rank all words by descending frequency, breaking ties by word."""
    return with_rank(counts, _frequency_order())


def top_words(
    counts: DataFrame, limit: int = TOP_WORDS, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the ``limit`` most frequent words with their rank, overall or per group."""
    return top(counts, limit, _frequency_order(), keys)


def top_words_with_share(
    counts: DataFrame, key: str, limit: int = TOP_WORDS
) -> DataFrame:
    """Return each group's top words with their ``share`` of its total, including the null group."""
    totals = counts.groupBy(key).agg(F.sum("occurrences").alias("total"))
    return (
        join_null_safe(top_words(counts, limit, [key]), totals, [key])
        .withColumn("share", col("occurrences") / col("total"))
        .drop("total")
    )


def count_lines_and_words(lines: DataFrame) -> DataFrame:
    """Return one row of ``total_lines`` and ``total_words``, shuffling only the partial sums."""
    return lines.agg(
        count("*").alias("total_lines"),
        zeroifnull(F.sum(size(T.tokens("line")))).alias("total_words"),
    )


def summarize_lines(lines: DataFrame, limit: int = TOP_WORDS) -> DataFrame:
    """Return line and word totals and top words as ``(measure, rank, word, amount)`` in one scan.

    Each line adds an empty-string sentinel, whose frequency is the line total. A word always splits
    into the same number of tokens, so the word total is also derived from the frequency table.
    """
    words = lines.select(explode(array_append(T.words("line"), "")).alias("word"))
    counts = words.groupBy("word").agg(count("*").alias("occurrences"))
    is_sentinel = col("word") == ""
    occurrences = col("occurrences")
    totals = (
        counts.agg(
            F.sum(when(is_sentinel, occurrences)).alias("total_lines"),
            F.sum(occurrences * size(T.tokens("word"))).alias("total_words"),
        )
        .fillna(0)
        .unpivot([], ["total_lines", "total_words"], "measure", "amount")
        .withColumn("rank", lit(0))
    )
    top_counts = (
        top(counts, limit, [is_sentinel, *_frequency_order()])
        .filter(~is_sentinel)
        .select(
            lit("word").alias("measure"), "rank", "word", occurrences.alias("amount")
        )
    )
    return top_counts.unionByName(totals, allowMissingColumns=True)


def compute_essay_totals(essays: DataFrame) -> DataFrame:
    """Count lines, empty lines, tokens, words and distinct words per essay, without a shuffle."""
    tokenized = essays.select(
        "essay_id",
        T.lines("body").alias("lines"),
        T.tokens("body").alias("tokens"),
        T.words("body").alias("words"),
    )
    totals = {
        "lines": size("lines"),
        "empty_lines": size("lines") - size(array_remove("lines", "")),
        "tokens": size("tokens"),
        "words": size("words"),
        "distinct_words": size(array_distinct("words")),
    }
    return tokenized.select(
        "essay_id", *(n.cast("bigint").alias(name) for name, n in totals.items())
    )


def count_term_and_document_frequency(
    essays: DataFrame, terms: Column, term_col: str, *extra_aggs: Column
) -> DataFrame:
    """Count the ``occurrences`` and document frequency (``essays``) of each element of ``terms``.

    Each essay's terms are concatenated with its distinct terms, so both counts come from one
    aggregation with no distinct count. This also makes it usable on a streaming DataFrame.
    """
    essay_terms = essays.withColumn("_terms", terms).select(
        *essays.columns,
        size("_terms").alias("_written"),
        concat("_terms", array_distinct("_terms")).alias("_listed"),
    )
    exploded = essay_terms.select(
        "*", posexplode_outer("_listed").alias("_position", term_col)
    )
    is_occurrence = col("_position") < col("_written")
    return (
        exploded.filter(col(term_col).isNotNull())
        .groupBy(term_col)
        .agg(
            count_if(is_occurrence).alias("occurrences"),
            count_if(~is_occurrence).alias("essays"),
            *extra_aggs,
        )
    )


def count_cased_tokens(essays: DataFrame) -> DataFrame:
    """Count the ``occurrences`` of each case-sensitive ``token`` and the ``essays`` containing it."""
    return count_term_and_document_frequency(essays, T.tokens("body"), "token")


def count_normalized_tokens(texts: DataFrame, column: str) -> DataFrame:
    """Count tokens after Unicode normalization, normalizing each distinct raw token only once."""
    raw_counts = (
        texts.select(explode(T.pieces(column)).alias("piece")).groupBy("piece").count()
    )
    normalized = array_remove(array(T.normalize_token("piece")), "")
    return (
        raw_counts.select(explode(normalized).alias("token"), "count")
        .groupBy("token")
        .agg(F.sum("count").alias("occurrences"))
    )

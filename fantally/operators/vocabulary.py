"""Corpus vocabulary statistics: TF-IDF, collocations, an inverted index and vocabulary growth."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    desc,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    pmod,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from fantally.functions import text as T
from fantally.functions.times import utc_day
from fantally.operators.graphs import page_rank
from fantally.operators.joins import join_lookup, join_materialized
from fantally.operators.ordering import running_sum, with_running_aggregate
from fantally.operators.words import split_lines
from fantally.sources.storage import checkpoint

INDEX_BUCKETS = 64


def _group_by_essay_and_word(
    essays: DataFrame, occurrences: Column, get_word: Callable[[Column], Column]
) -> DataFrame:
    """Group each essay's ``occurrences`` array by word into ``(essay_id, length, word, uses)``.

    Each essay is one row, so sorting its array and slicing it where the word changes is equivalent
    to ``groupBy("essay_id", "word")`` without a shuffle. ``length`` is the size of the whole array.
    """

    def is_group_boundary(index: Column) -> Column:
        return ~get_word(get("all", index)).eqNullSafe(get_word(get("all", index - 1)))

    def slice_group(bounds: Column) -> Column:
        return F.slice("all", bounds["first"] + 1, bounds["second"] - bounds["first"])

    return (
        essays.select("essay_id", sort_array(occurrences).alias("all"))
        .withColumn("length", size("all"))
        .withColumn("cuts", F.filter(sequence(lit(0), "length"), is_group_boundary))
        .withColumn("uses", explode(transform(T.adjacent_pairs("cuts"), slice_group)))
        .select("essay_id", "length", get_word(get("uses", 0)).alias("word"), "uses")
    )


def _occurrences() -> Column:
    return size("uses").cast("bigint").alias("occurrences")


def compute_tfidf(essays: DataFrame) -> DataFrame:
    """Compute the TF-IDF weight of each word in each essay, with TF normalized by essay length."""
    distinct_words = posexplode(array_distinct(T.words("body"))).alias(
        "position", "word"
    )
    doc_frequencies = checkpoint(
        essays.select(distinct_words)
        .groupBy("word")
        .agg(count("*").alias("essays"), count_if(col("position") == 0).alias("opened"))
    )
    essays_with_words = doc_frequencies.agg(F.sum("opened")).scalar()
    postings = _group_by_essay_and_word(
        essays, T.words("body"), lambda word: word
    ).select("essay_id", "length", "word", _occurrences())
    tfidf = col("occurrences") / col("length") * log(essays_with_words / col("essays"))
    return join_materialized(
        postings, doc_frequencies.drop("opened"), "word", weight="essays"
    ).select("essay_id", "word", "occurrences", "essays", tfidf.alias("weight"))


def _extract_bigrams(texts: DataFrame, column: str) -> DataFrame:
    """Return one ``(first, second)`` row per bigram occurrence. Bigrams do not span lines."""
    words = split_lines(texts, column).select(T.words("line").alias("words"))
    return words.select(inline(T.adjacent_pairs("words")))


def find_collocations(
    texts: DataFrame, column: str, min_occurrences: int = 5
) -> DataFrame:
    """Return frequent bigrams with their ``lift``, the ratio of observed to expected frequency."""
    bigram_counts = checkpoint(
        _extract_bigrams(texts, column)
        .groupBy(col("first").alias("first_word"), col("second").alias("second_word"))
        .agg(count("*").alias("occurrences"))
    )
    frequent = bigram_counts.filter(col("occurrences") >= min_occurrences)
    for word_col, total_col in (("first_word", "starts"), ("second_word", "ends")):
        totals = bigram_counts.groupBy(word_col).agg(
            F.sum("occurrences").alias(total_col)
        )
        frequent = join_lookup(
            frequent,
            totals.filter(col(total_col) >= min_occurrences),
            word_col,
            total_col,
        )
    total_bigrams = bigram_counts.agg(F.sum("occurrences")).scalar()
    lift = col("occurrences") / col("starts") * (total_bigrams / col("ends"))
    return frequent.select(
        "first_word", "second_word", "occurrences", lift.alias("lift")
    )


def compute_word_pagerank(
    texts: DataFrame, column: str, iterations: int = 20
) -> DataFrame:
    """Compute the weighted PageRank of each word in the word adjacency graph."""
    edges = (
        _extract_bigrams(texts, column)
        .filter(col("first") != col("second"))
        .groupBy(
            least("first", "second").alias("a"), greatest("first", "second").alias("b")
        )
        .agg(count("*").alias("weight"))
    )
    return page_rank(edges, iterations).withColumnRenamed("node", "word")


def build_inverted_index(essays: DataFrame) -> DataFrame:
    """Build an inverted index of line numbers per word and essay, for use by ``look_up_word``.

    Write it partitioned by ``bucket``, a hash of the word. A lookup then scans one partition and,
    as each file is sorted by word, reads few of its pages. Large buckets are split across tasks.
    """

    def extract_occurrences(line: Column, index: Column) -> Column:
        line_no = (index + 1).cast("bigint").alias("line_no")
        return transform(
            T.words(line), lambda word: struct(word.alias("word"), line_no)
        )

    occurrences = flatten(transform(T.lines("body"), extract_occurrences))
    line_numbers = array_distinct("uses.line_no").alias("line_numbers")
    return (
        _group_by_essay_and_word(
            essays, occurrences, lambda occurrence: occurrence["word"]
        )
        .select(
            "word",
            "essay_id",
            _occurrences(),
            line_numbers,
            _bucket("word").alias("bucket"),
        )
        .hint("rebalance", "bucket")
        .sortWithinPartitions("bucket", "word")
    )


def look_up_word(index: DataFrame, word: str) -> DataFrame:
    """Return the essays and lines containing a word, from stored ``build_inverted_index`` output."""
    search_term = lit(word.lower())
    return index.filter(col("bucket") == _bucket(search_term)).filter(
        col("word") == search_term
    )


def _bucket(word: Column | str) -> Column:
    return pmod(F.hash(word), lit(INDEX_BUCKETS))


def compute_frequency_spectrum(counts: DataFrame) -> DataFrame:
    """Count the words at each frequency, with cumulative coverage in descending frequency order.

    N word occurrences yield fewer than sqrt(2N) distinct frequencies: a few million narrow rows
    for the largest corpora. The running sums can therefore use an unpartitioned window.
    """
    spectrum = counts.groupBy("occurrences").agg(count("*").alias("words"))
    running_window = Window.orderBy(desc("occurrences"))
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    occurrence_sum = F.sum(col("occurrences") * col("words"))
    return spectrum.select(
        "*",
        F.sum("words").over(running_window).alias("words_at_least"),
        (occurrence_sum.over(running_window) / occurrence_sum.over(full_window)).alias(
            "coverage"
        ),
    )


def compute_daily_vocabulary_growth(essays: DataFrame) -> DataFrame:
    """Count essays, words, new words and cumulative vocabulary per UTC day of ``saved_at``."""
    dated_essays = essays.filter(col("saved_at").isNotNull()).withColumn(
        "day", utc_day("saved_at")
    )
    daily_words = (
        dated_essays.select(
            "day", posexplode_outer(T.words("body")).alias("position", "word")
        )
        .groupBy("day", "word")
        .agg(
            count_if(zeroifnull("position") == 0).alias("essays"),
            count("word").alias("occurrences"),
        )
        .withColumn("first_day", F.min("day").over(Window.partitionBy("word")))
    )
    daily_totals = daily_words.groupBy("day").agg(
        F.sum("essays").alias("essays"),
        F.sum("occurrences").alias("words"),
        count("word").alias("distinct_words"),
        count(when(col("day") == col("first_day"), col("word"))).alias("new_words"),
    )
    return with_running_aggregate(
        daily_totals, "vocabulary", running_sum("new_words"), ["day"]
    )

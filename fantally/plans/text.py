"""Text analytics plans for the ``essays`` and ``documents`` tables."""

from pyspark.sql import DataFrame, SparkSession

from fantally.operators import reports, vocabulary, words
from fantally.sources.outputs import resolve_output_path, publish, publish_report
from fantally.sources.storage import checkpoint
from fantally.sources.tables import read_texts


def _read_essays(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_texts(spark, data_dir, "essays")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_texts(spark, data_dir, "documents")


def _count_essay_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.count_words(_read_essays(spark, data_dir), "body")


def word_count_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the essays' line count, word count and top 50 words, and publish the report."""
    summary = checkpoint(
        words.summarize_lines(words.split_lines(_read_essays(spark, data_dir), "body"))
    )
    publish_report(
        reports.format_word_count_report(summary),
        resolve_output_path(spark, output_dir, "word_count"),
    )
    return summary


def word_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the 50 most frequent words in the essays as a fixed-width report."""
    report = reports.format_word_table(
        words.top_words(_count_essay_words(spark, data_dir))
    )
    return publish_report(report, resolve_output_path(spark, output_dir, "word_report"))


def essay_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines, tokens and words per essay."""
    return words.compute_essay_totals(_read_essays(spark, data_dir))


def cleaned_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-empty essay lines with line numbers, lowercased and stripped of punctuation."""
    lines = words.split_lines(
        _read_essays(spark, data_dir).select("essay_id", "body"), "body"
    )
    return words.clean_lines(lines)


def cased_token_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences and distinct essays for each case-sensitive token."""
    return words.count_cased_tokens(_read_essays(spark, data_dir))


def word_frequency_ranking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the full essay vocabulary, ranked by frequency."""
    ranking = words.rank_words(_count_essay_words(spark, data_dir))
    return publish(ranking, resolve_output_path(spark, output_dir, "word_frequency"))


def normalized_token_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute token frequencies after normalizing Unicode ligatures and full-width forms."""
    return words.count_normalized_tokens(_read_essays(spark, data_dir), "body")


def word_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF weight of each word in each essay."""
    return vocabulary.compute_tfidf(_read_essays(spark, data_dir))


def word_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bigrams that occur at least five times, with their lift."""
    return vocabulary.find_collocations(_read_essays(spark, data_dir), "body")


def word_line_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish an inverted index that maps each word to its essays and line numbers."""
    index = vocabulary.build_inverted_index(_read_essays(spark, data_dir))
    path = resolve_output_path(spark, output_dir, "word_line_index")
    return publish(index, path, partition_by=["bucket"]).drop("bucket")


def word_frequency_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct words at each frequency, with cumulative coverage by descending frequency."""
    return vocabulary.compute_frequency_spectrum(_count_essay_words(spark, data_dir))


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text volume, new word count and cumulative vocabulary size by essay save date."""
    return vocabulary.compute_daily_vocabulary_growth(_read_essays(spark, data_dir))


def word_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score word centrality with 20 PageRank iterations over the word adjacency graph."""
    return vocabulary.compute_word_pagerank(_read_essays(spark, data_dir), "body")


def text_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines and words across all documents without building a frequency table."""
    return words.count_lines_and_words(
        words.split_lines(_read_documents(spark, data_dir), "text")
    )


def word_top50(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most frequent words across all documents."""
    return words.top_words(words.count_words(_read_documents(spark, data_dir), "text"))


def word_top_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 words per document language, with their share of its total word count."""
    counts = words.count_words(_read_documents(spark, data_dir), "text", ["lang"])
    return words.top_words_with_share(counts, "lang")

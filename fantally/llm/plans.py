"""Plans that run each corpus operator on a full table with production settings."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, length, lit, sha2, size

from fantally.llm import (
    capture_index,
    decontamination,
    language,
    mixing,
    quality,
    repeats,
    simhash,
    toxicity,
    url_filter,
    vector_search,
    warc,
)
from fantally.llm.documents import held_out
from fantally.sources.storage import new_temp_path
from fantally.sources.tables import ensure_parallelism

SOURCE_WEIGHTS = (1, 2, 3)
PRUNING_FACTOR = 2.0
URL_RULES = """
    VALUES ('org', '/', 'allow'),
           ('example.org', '/es/', 'block'),
           ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'),
           ('com', '/de/', 'block') AS rules(host, path, verdict)
"""


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents, partitioned to use every core even if the input is a single split."""
    return ensure_parallelism(
        read_table(spark, data_dir, "documents"), f"{data_dir}/documents.parquet"
    )


def _training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~held_out(5, 0))


def _predict_labels(documents: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = documents.select(
        "doc_id", held_out(5, 0).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def train_toxicity_lexicon(spark: SparkSession, data_dir: str) -> toxicity.Lexicon:
    """Extend the seed lexicon of insults using the 80% training split of the labels."""
    documents = read_table(spark, data_dir, "documents")
    return toxicity.fit_lexicon(documents, _training_labels(spark, data_dir))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id among its near duplicates."""
    groups = simhash.near_duplicate_groups(read_documents(spark, data_dir), 3, 3)
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on 80% of the labels."""
    documents = read_documents(spark, data_dir)
    forest = quality.fit_quality(documents, _training_labels(spark, data_dir))
    return _predict_labels(
        documents, quality.quality_score(forest, "text"), threshold=0.3
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document, weighting sources 1, 2 and 3 round-robin."""
    plan = mixing.plan_mix(read_documents(spark, data_dir), SOURCE_WEIGHTS)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing all copies of repeated spans of 400+ bytes."""
    documents = read_documents(spark, data_dir)
    return repeats.repeated_spans(documents, min_bytes=400, keep_first=False).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles fitted on 75% of the documents."""
    documents = read_documents(spark, data_dir)
    profiles = language.fit_profiles(documents.filter(~held_out(4, 2)))
    prediction = language.identify_language(profiles, "text").alias("guess")
    return documents.select(
        "doc_id", held_out(4, 2).alias("held_out"), prediction
    ).select("doc_id", "held_out", col("guess.lang").alias("lang_pred"), "guess.score")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow or block verdict and the matching rule for each page's URL."""
    index = url_filter.build_index(
        spark.sql(URL_RULES), new_temp_path(spark, "url-rules")
    )
    verdicts = read_table(spark, data_dir, "pages").select(
        "page_id",
        url_filter.extract_host("url").alias("host"),
        url_filter.extract_path("url").alias("path"),
        url_filter.match_url_rules(index, "url").alias("judgement"),
    )
    return verdicts.select("page_id", "host", "path", "judgement.*")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every vector id divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % 20 == 0)
    return vector_search.nearest_neighbours(
        vectors, queries, k=20, factor=PRUNING_FACTOR
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, index the files, and return each page's record metadata."""
    archive_dir = output_dir or new_temp_path(spark, "archives")
    now = lit(datetime.now(timezone.utc))
    warc.write_archives(
        read_table(spark, data_dir, "pages"), archive_dir, captured_at=now
    )
    index = capture_index.build_capture_index(
        warc.read_archives(spark, archive_dir), f"{archive_dir}/index"
    )
    return capture_index.resolve_revisits(index).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items each document contains, verbatim or with substituted values."""
    documents = read_documents(spark, data_dir)
    return decontamination.find_contamination(
        documents, read_table(spark, data_dir, "benchmark")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a lexicon trained on 80% of the labels."""
    score = toxicity.toxicity_score(train_toxicity_lexicon(spark, data_dir), "text")
    return _predict_labels(read_documents(spark, data_dir), score, threshold=0.5)

"""Build a training data mix from raw documents: ``python corpus_pipeline.py DATA_DIR OUTPUT_DIR``.

Each stage consumes the previous stage's output and returns the same columns. Null ids, sources or
texts, empty texts and extra columns are handled as documented by each stage's operator.
Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from fantally.llm import decontamination, mixing, repeats, simhash, toxicity
from fantally.llm.plans import (
    SOURCE_WEIGHTS,
    train_toxicity_lexicon,
    read_documents,
    read_table,
)
from fantally.session import get_or_create_session
from fantally.sources.storage import new_temp_path, materialize_iteration, saved_steps

# About 35 words, so a repeated 50-word passage is detected even if its words are short.
MIN_REPEAT_BYTES = 200


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a lexicon trained on the labelled data in ``sf_dir``."""
    return toxicity.drop_toxic(docs, train_toxicity_lexicon(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest document id in each group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate long passages, keeping the first occurrence, and recompute ``n_chars``."""
    deduped = repeats.remove_repeats(docs, MIN_REPEAT_BYTES, keep_first=True)
    return deduped.withColumn("n_chars", length("text").cast("bigint")).to(docs.schema)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the total word count."""
    return mixing.mix_documents(docs, SOURCE_WEIGHTS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet.

    The final result goes to ``output_dir``, which must not exist, or by default to shared storage.
    """
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    with saved_steps(spark, "pipeline") as save:
        for _, stage in cleaning_stages:
            docs = save(stage(spark, docs, sf_dir))
        return materialize_iteration(
            final_stage(spark, docs, sf_dir),
            output_dir or new_temp_path(spark, "corpus"),
        )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "data_dir", help="the folder of documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="a new folder for the mix")
    arguments = parser.parse_args()
    run(
        get_or_create_session("corpus pipeline"),
        arguments.data_dir,
        arguments.output_dir,
    )

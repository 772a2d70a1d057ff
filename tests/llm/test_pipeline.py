"""Tests that the pipeline removes exactly the injected cases. All test texts are synthetic."""

import random

import pytest

import corpus_pipeline
from fantally.sources.storage import saved_steps
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    as_multiset,
    make_documents_df,
    edge_case_documents,
    random_text,
)
from tests.support import make_df

SCHEMA = f"{DOCUMENTS_SCHEMA}, n_chars bigint"
QUESTION = (
    "Ada has 3 boxes and puts 12 pens into each of them. How many pens does Ada need?"
)


def with_char_count(rows):
    return [(*row, None if row[1] is None else len(row[1])) for row in rows]


@pytest.fixture
def data_dir(spark, tmp_path):
    """Create a directory with a benchmark table and empty documents and labels tables."""
    tables = {
        "documents": make_df(spark, [], SCHEMA),
        "labels": make_df(spark, [], "doc_id bigint, quality int, toxic int"),
        "benchmark": make_df(spark, [(1, QUESTION)], "item_id bigint, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_each_stage_removes_only_expected_content(spark, data_dir):
    rng = random.Random(5)
    article = random_text(rng, 3000)
    passage = random_text(rng, 51)
    unique_prefix = random_text(rng, 40)
    injected_texts = {
        20: f"{random_text(rng, 40)} you stupid 1d10t",
        21: article,
        22: f"{article} again",
        23: f"{random_text(rng, 40)}.{passage}",
        24: f"{unique_prefix}:{passage}",
        25: f"{random_text(rng, 40)} {QUESTION.replace('Ada', 'Uma').replace('3', '5')}",
    }
    rows = edge_case_documents() + [
        (doc_id, text, "xx", "b") for doc_id, text in injected_texts.items()
    ]
    docs_df = input_df = make_documents_df(spark, with_char_count(rows), SCHEMA)
    remaining_ids = [row[0] for row in rows]
    rows_by_stage = {}
    expected_drops = [[20], [2, 3, 6, None, None, 22], [], [25]]
    with saved_steps(spark, "test") as save:
        for (name, stage), dropped_ids in zip(corpus_pipeline.STAGES, expected_drops):
            docs_df = save(stage(spark, docs_df, data_dir))
            rows_by_stage[name] = docs_df.collect()
            for doc_id in dropped_ids:
                remaining_ids.remove(doc_id)
            assert docs_df.dtypes == input_df.dtypes
            assert as_multiset(row[:1] for row in rows_by_stage[name]) == as_multiset(
                zip(remaining_ids)
            )
        mixed_rows = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).collect()

    deduplicated = {
        row.doc_id: (row.text, row.n_chars)
        for row in rows_by_stage["repeated_passages"]
    }
    assert deduplicated[23][0] == injected_texts[23] and deduplicated[24] == (
        f"{unique_prefix}:",
        len(unique_prefix) + 1,
    )
    assert set(mixed_rows) <= set(rows_by_stage["decontamination"]) and len(
        mixed_rows
    ) > len(set(mixed_rows))


def test_mixes_sample_documents_and_preserves_schema(spark, sample_dir, tmp_path):
    mixed_df = corpus_pipeline.run(spark, sample_dir, f"{tmp_path}/mix")
    assert (
        mixed_df.dtypes == spark.read.parquet(f"{sample_dir}/documents.parquet").dtypes
    )
    assert mixed_df.count() > mixed_df.select("doc_id").distinct().count() > 50
    assert mixed_df.filter("n_chars != length(text)").isEmpty()


def test_empty_input_returns_empty_mix(spark, data_dir):
    assert corpus_pipeline.run(spark, data_dir).collect() == []

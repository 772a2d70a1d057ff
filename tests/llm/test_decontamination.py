"""Tests for benchmark decontamination. All questions are synthetic."""

import random
import re

import pytest

from fantally.llm import plans
from fantally.llm.decontamination import drop_contaminated, find_contamination
from fantally.llm.templates import NAME, NUMBER, UNIT, WORD, tokenize
from fantally.operators import bloom
from tests.llm.corpus import (
    as_multiset,
    make_documents_df,
    edge_case_documents,
    random_text,
    texts,
)
from tests.support import collect_sorted_rows

QUESTION_TEMPLATE = (
    "{} walks {} {} to the market and meets {} there after {} hours. "
    "How many {} does {} walk in all?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Ada", 3, "miles", "Ben", 2, "miles", "Ada"
)
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (7, ORIGINAL_QUESTION),
    (2, "which river flows beneath the old bridge"),
    (3, "yes or no"),
    (4, "Add 1 2 3 4 5 6 7 8 9 10 11"),
    (5, None),
    (6, ""),
    (None, "an item that has somehow lost its own number"),
]


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return make_documents_df(spark, items, "number bigint, text string").selectExpr(
        "number AS item_id", "* EXCEPT (item_id)"
    )


def test_tokenize_tags_numbers_names_and_units():
    tokens = tokenize(["The 1,200.5km cost Zoë $two.", "", "中文"])
    assert list(tokens.types) == [
        WORD,
        NUMBER,
        UNIT,
        WORD,
        NAME,
        UNIT,
        NUMBER,
        WORD,
        WORD,
    ]
    assert list(tokens.rows) == [0] * 7 + [2] * 2


@pytest.mark.parametrize("filter_words", [1 << 22, 1])
def test_detects_verbatim_copies_and_consistent_variants(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr(bloom, "MOST_WORDS", filter_words)
    verbatim = (True, True, [1])
    variant = (True, False, [1])
    clean = (False, False, [])
    expected = {
        ORIGINAL_QUESTION: verbatim,
        ORIGINAL_QUESTION.upper().replace(" ", " \n"): verbatim,
        " ".join(ORIGINAL_QUESTION.split()[:10]): verbatim,
        " ".join(ORIGINAL_QUESTION.split()[:9]): clean,
        QUESTION_TEMPLATE.format(
            "Uma", "4.5", "km", "Vic", "six", "km", "Uma"
        ): variant,
        QUESTION_TEMPLATE.format("Uma", 5, "km", "Vic", 5, "km", "Uma"): variant,
        QUESTION_TEMPLATE.format("Uma", 4, "km", "Vic", 6, "km", "Wes"): clean,
        QUESTION_TEMPLATE.format("Uma", 4, "km", "Vic", 6, "yards", "Uma"): clean,
        QUESTION_TEMPLATE.format("Uma", 4, "km", "Uma", 6, "km", "Uma"): clean,
        "Which river flows beneath the old bridge?": (True, True, [2]),
        "yes or no": clean,
        "add 1 2 3 4 5 6 7 8 9 10 11": (True, True, [4]),
        "Row 21 22 23 24 25 26 27 28 29 30 31": clean,
        "an item that has somehow lost its own number": (True, True, []),
    }
    rng = random.Random(1)
    input_df = texts(
        spark,
        [f"{random_text(rng, 20)} {text} {random_text(rng, 20)}" for text in expected],
    )
    actual = collect_sorted_rows(find_contamination(input_df, make_benchmark_df(spark)))
    assert dict(zip(expected, (row[1:4] for row in actual))) == expected
    assert actual[0][-1] == len(ORIGINAL_QUESTION.split())


def test_substituted_values_may_differ_in_word_count(spark):
    def make_question(first_name, second_name, third_name):
        return QUESTION_TEMPLATE.format(
            first_name,
            "twenty-five",
            "km",
            second_name,
            "two hundred",
            "km",
            third_name,
        )

    def collect_flags(doc_texts, item_text):
        result_df = find_contamination(
            texts(spark, doc_texts), make_benchmark_df(spark, [(1, item_text)])
        )
        return [row[1:3] for row in collect_sorted_rows(result_df)]

    multiword = make_question("Mary Jane", "Mary Lou", "Mary Jane")
    split_entity = make_question("Mary Jane", "Mary Lou", "Mary Ann")
    merged_entities = make_question("Mary Jane", "Mary Jane", "Mary Jane")
    prefixed = "Yesterday " + QUESTION_TEMPLATE.format(
        "Uma", 4, "km", "Vic", 6, "km", "Uma"
    )
    variant, clean = (True, False), (False, False)
    assert collect_flags(
        [multiword, prefixed, split_entity, merged_entities], ORIGINAL_QUESTION
    ) == [variant, variant, clean, clean]
    assert collect_flags([ORIGINAL_QUESTION], multiword) == [variant]


def test_matches_do_not_span_documents(spark):
    halves_df = texts(spark, ["which river flows", "beneath the old bridge"])
    assert (
        drop_contaminated(
            halves_df.coalesce(1).sort("doc_id"), make_benchmark_df(spark)
        ).count()
        == 2
    )


def test_flags_sample_documents_sharing_a_10_gram_with_benchmark(spark, larger_dir):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[offset:] for offset in range(10))))

    items = plans.read_table(spark, larger_dir, "benchmark").collect()
    rows = plans.read_table(spark, larger_dir, "documents").collect()
    benchmark_ngrams = set().union(*(extract_ngrams(item.text) for item in items))
    expected = sorted(
        (row.doc_id, bool(benchmark_ngrams & extract_ngrams(row.text))) for row in rows
    )
    assert any(is_contaminated for _, is_contaminated in expected)
    assert (
        collect_sorted_rows(
            plans.benchmark_contamination(spark, larger_dir)["doc_id", "contaminated"]
        )
        == expected
    )


def test_keeps_edge_case_rows_unless_contaminated(spark):
    rows = edge_case_documents()
    contaminated_rows = [(6, ORIGINAL_QUESTION, None, None)] * 2 + [
        (None, f"{rows[4][1]} {ORIGINAL_QUESTION}", None, None)
    ]
    input_df = make_documents_df(spark, rows + contaminated_rows)
    flags_df = find_contamination(input_df, make_benchmark_df(spark)).select(
        "doc_id", "contaminated"
    )
    assert as_multiset(flags_df.collect()) == as_multiset(
        (row[0], row in contaminated_rows) for row in rows + contaminated_rows
    )
    clean_df = drop_contaminated(input_df, make_benchmark_df(spark))
    assert clean_df.dtypes == input_df.dtypes
    assert as_multiset(row[:4] for row in clean_df.collect()) == as_multiset(rows)


def test_empty_corpus_or_benchmark_flags_nothing(spark):
    assert (
        find_contamination(texts(spark, []), make_benchmark_df(spark)).collect() == []
    )
    assert (
        drop_contaminated(
            texts(spark, [ORIGINAL_QUESTION]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )

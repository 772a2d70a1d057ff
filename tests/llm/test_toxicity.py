"""Tests for the toxicity lexicon. All insults, obfuscated or not, are synthetic test data."""

import random

import pytest

from fantally.llm import plans
from fantally.llm.folding import normalize_texts
from fantally.llm.toxicity import (
    INSULTS,
    Lexicon,
    drop_toxic,
    fit_lexicon,
    toxicity_score,
)
from tests.llm.corpus import (
    as_multiset,
    make_documents_df,
    in_fold,
    edge_case_documents,
    random_text,
    texts,
)
from tests.support import make_df, collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, toxic int"


def scores(spark, lexicon, doc_texts):
    scores_df = texts(spark, doc_texts).select(
        "doc_id", toxicity_score(lexicon, "text")
    )
    return [score for _, score in collect_sorted_rows(scores_df)]


def test_normalizes_obfuscation_without_mapping_numbers_or_punctuation_to_letters():
    expected = {
        "1D10T!": " idiot ",
        "іdіоt, ΜΟRΟΝ": " idiot moron ",
        "ｉｄ\u200bｉｏｔ": " idiot ",
        "$tup!d  tra$h$$$": " stupid trash ",
        "AÑO mo\u0308r\u0336on": " año möron ",
        "1337 is 4 x 334": " 1337 is 4 x 334 ",
        "": " ",
        "...": " ",
    }
    assert normalize_texts(list(expected)) == list(expected.values())


def test_score_uses_term_weight_density_excluding_exceptions(spark):
    weights = {"oaf": 1.0, "dolt*": 0.5, "great oaf": 3.0, "": 9.0}
    lexicon = Lexicon(weights, exceptions=["oaf tree", "river dolt*"], threshold=0.02)
    weight_by_text = {
        "0AF, oaf and 0af!": 3,
        "loaf oafs adolt": 0,
        "doltish dolt": 1,
        "a great\noaf": 3,
        "an oaf-tree, river dolts and an oaf": 1,
        "word " * 50_000 + "oaf": 1,
    }
    smoothed_lengths = [
        len(text.replace("-", " ").split()) + 50 for text in weight_by_text
    ]
    densities = [
        weight / length
        for weight, length in zip(weight_by_text.values(), smoothed_lengths)
    ]
    assert scores(spark, lexicon, weight_by_text) == pytest.approx(
        [d / (d + 0.02) for d in densities]
    )


def test_digit_one_matches_i_or_l_but_the_letters_remain_distinct(spark):
    lexicon = Lexicon(
        {"villain": 1.0, "fail": 2.0, "fall": 3.0, "ill": 1.0}, ["film villain"]
    )
    plain_score, *obfuscated_scores = scores(
        spark, lexicon, ["villain", "v111a1n", "vi11ain", "V1LLÄ1N"]
    )
    assert plain_score > 0 and obfuscated_scores == [plain_score] * 3
    assert (
        scores(spark, lexicon, ["viiiain", "vlllaln", "111", "f11m vi11ain"]) == [0] * 4
    )
    fail_score, fall_score = scores(spark, lexicon, ["fai1", "fal1"])
    assert plain_score < fail_score < fall_score


def test_ignores_extra_accents_but_requires_lexicon_term_accents(spark):
    lexicon = Lexicon({"oaf": 1.0, "bête": 1.0})
    plain_score, *accented_scores = scores(
        spark, lexicon, ["oaf", "óäf", "ọaf", "BÊTE", "bêté"]
    )
    assert plain_score > 0 and accented_scores == [plain_score] * 4
    assert scores(spark, lexicon, ["bete", "béte"]) == [0, 0]


def test_learns_words_and_stems_from_empty_seed_lexicon(spark):
    rng = random.Random(2)

    def make_text(is_toxic):
        slurs = [
            rng.choice(["zorg" + random_text(rng, 1), "twit"])
            for _ in range(2 * is_toxic)
        ]
        return " the ".join([random_text(rng, 30), *slurs, random_text(rng, 30)])

    labels = [int(doc_id % 5 == 0) for doc_id in range(300)]
    labels_df = make_df(spark, enumerate(labels), LABELS_SCHEMA)
    lexicon = fit_lexicon(
        texts(spark, map(make_text, labels)), labels_df, start=Lexicon({})
    )
    assert {"zorg*", "twit"} <= lexicon.weights.keys() and "the" not in lexicon.weights
    assert [
        score >= 0.5 for score in scores(spark, lexicon, map(make_text, labels))
    ] == labels


def test_predicts_held_out_labels(spark, largest_dir):
    scores_pdf = plans.toxicity_scores(spark, largest_dir).toPandas()
    assert list(scores_pdf["held_out"]) == [
        in_fold(doc_id, 5, 0) for doc_id in scores_pdf["doc_id"]
    ]
    labels_pdf = plans.read_table(spark, largest_dir, "labels").toPandas()
    positive_rates = (
        scores_pdf[scores_pdf["held_out"]]
        .merge(labels_pdf)
        .groupby("toxic")["predicted"]
        .mean()
    )
    assert positive_rates[0] <= 0.01 and positive_rates[1] >= 0.9


def test_keeps_edge_case_rows_and_drops_only_toxic_row(spark):
    rows = [*edge_case_documents(), (8, "Put it in the trash can.", None, None)]
    input_df = make_documents_df(spark, [*rows, (9, "You $tupid m0r0n", None, None)])
    labels_df = make_df(
        spark,
        [(1, 0), (2, 1), (5, 0), (6, 0), (9, 1), (3, None), (None, 1)],
        LABELS_SCHEMA,
    )
    clean_df = drop_toxic(input_df, fit_lexicon(input_df, labels_df))
    assert clean_df.dtypes == input_df.dtypes
    assert as_multiset(row[:4] for row in clean_df.collect()) == as_multiset(rows)


def test_empty_inputs_leave_lexicon_unchanged_and_flag_nothing(spark):
    assert fit_lexicon(texts(spark, []), make_df(spark, [], LABELS_SCHEMA)) == INSULTS
    assert (
        scores(spark, INSULTS, [None, ""])
        == scores(spark, Lexicon({}), ["idiot"] * 2)
        == [0, 0]
    )
    assert scores(spark, INSULTS, []) == []

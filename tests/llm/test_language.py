"""Tests for language identification against a reference implementation and held-out documents."""

import random
import tracemalloc
import unicodedata
from collections import Counter

import pyarrow as pa
import pytest
import regex

from fantally.llm import plans
from fantally.llm.language import _document_profiles, fit_profiles, identify_language
from tests.llm.corpus import make_documents_df, in_fold, edge_case_documents, texts


def gram_counts(text):
    text = unicodedata.normalize("NFC", (text or "").lower())
    words = (
        regex.findall(r"[\p{L}\p{M}]+", text) if regex.search(r"\p{L}", text) else []
    )
    grams = (
        padded[start : start + length]
        for padded in map(" {} ".format, words)
        for length in (1, 2, 3)
        for start in range(len(padded) - length + 1)
    )
    return Counter(gram for gram in grams if gram != " ")


def build_ngram_profile(counts, size):
    ranked_grams = sorted(counts, key=lambda gram: (-counts[gram], gram))
    return {gram: rank for rank, gram in enumerate(ranked_grams[:size])}


def reference_detect_language(text, lang_profiles, lang_profile_size, doc_profile_size):
    doc_profile = build_ngram_profile(gram_counts(text), doc_profile_size)
    if not doc_profile:
        return "und", 0.0
    distance, lang = min(
        (
            sum(
                (
                    abs(ranks[gram] - doc_profile[gram])
                    if gram in ranks
                    else lang_profile_size
                )
                for gram in doc_profile
            ),
            lang,
        )
        for lang, ranks in lang_profiles.items()
    )
    return lang, pytest.approx(1 - distance / (lang_profile_size * len(doc_profile)))


def test_edge_case_predictions_minimize_out_of_place_distance(spark):
    rows = edge_case_documents() + [
        (10, "Съешь ещё этих мягких булок", "ru", None),
        (11, "съешь ЕЩЁ", None, None),
        (12, "same words", "tie-b", None),
        (13, "same words", "tie-a", None),
        (14, "123 \u0301 !", "no letters", None),
        (15, "x", None, None),
    ]
    counts_by_lang = {}
    for _, text, lang, _ in rows:
        counts_by_lang[lang] = counts_by_lang.get(lang, Counter()) + gram_counts(text)
    expected_profiles = {
        lang: build_ngram_profile(counts, 80)
        for lang, counts in counts_by_lang.items()
        if lang and counts
    }

    input_df = make_documents_df(spark, rows)
    profiles = fit_profiles(input_df, size=80)
    assert profiles.languages == sorted(expected_profiles)
    predictions = input_df.select(
        "text", identify_language(profiles, "text", 30)
    ).collect()
    assert len(predictions) == len(rows)
    for text, prediction in predictions:
        assert tuple(prediction) == reference_detect_language(
            text, expected_profiles, 80, 30
        )
    assert dict(predictions)["same words"].lang == "tie-a"


def spelled(gram):
    return "".join(chr(int(gram) >> shift & 0x1FFFFF) for shift in (42, 21, 0)).rstrip(
        "\0"
    )


@pytest.mark.parametrize(
    "alphabet",
    ["", "a", "abcdeİΣß", "".join(map(chr, range(0x4E00, 0x6000)))],
    ids=["no letter", "one letter", "cased", "thousands"],
)
def test_profiles_contain_all_ngrams_in_rank_order_for_any_alphabet(spark, alphabet):
    # Synthetic texts, including combining marks with no base letter, nulls and duplicate rows.
    rng = random.Random(5)
    characters = alphabet + " ,\u0301" * (len(alphabet) // 10 + 1)
    random_texts = [
        "".join(rng.choices(characters, k=size)) for size in (0, 1, 2, 3, 50, 4000) * 3
    ]
    doc_texts = [None, "\u0301", *random_texts, *random_texts[-2:]]

    row_indices, grams, _ = _document_profiles(
        pa.array([(text or "").encode() for text in doc_texts]), 10**6
    )
    for i, text in enumerate(doc_texts):
        assert list(map(spelled, grams[row_indices == i])) == list(
            build_ngram_profile(gram_counts(text), None)
        )

    training_rows = [(1, text, "xy"[i % 2], None) for i, text in enumerate(doc_texts)]
    profiles = fit_profiles(make_documents_df(spark, training_rows))
    lang_counts = [
        sum(map(gram_counts, doc_texts[offset::2]), Counter()) for offset in (0, 1)
    ]
    expected = [
        list(build_ngram_profile(counts, profiles.size))
        for counts in lang_counts
        if counts
    ]
    assert [
        list(map(spelled, lang_grams)) for lang_grams in profiles.grams.value
    ] == expected


def test_long_word_uses_bounded_memory_per_character():
    word = b"abcdefg" * 100_000
    chunk = pa.array([word])
    tracemalloc.start()
    try:
        _document_profiles(chunk, 300)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 40 * len(word)


def test_accuracy_on_held_out_documents(spark, larger_dir):
    predictions_pdf = plans.document_languages(spark, larger_dir).toPandas()
    assert list(predictions_pdf["held_out"]) == [
        in_fold(doc_id, 4, 2) for doc_id in predictions_pdf["doc_id"]
    ]
    assert predictions_pdf["score"].between(0, 1).all()
    documents_pdf = plans.read_table(spark, larger_dir, "documents").toPandas()
    held_out_pdf = predictions_pdf[predictions_pdf["held_out"]].merge(documents_pdf)
    assert (held_out_pdf["lang"] == held_out_pdf["lang_pred"]).mean() >= 0.98


def test_language_is_undetermined_without_training_data(spark):
    prediction_col = identify_language(fit_profiles(texts(spark, [])), "text")
    assert tuple(texts(spark, ["words"]).select(prediction_col).first()[0]) == (
        "und",
        0.0,
    )
    assert texts(spark, []).select(prediction_col).collect() == []

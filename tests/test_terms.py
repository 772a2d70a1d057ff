"""Compare term matching with a regex reference on texts with adjacent and overlapping matches."""

import random
import re

import pytest

from fantally.operators.terms import find_terms
from tests.support import make_df, collect_sorted_rows


@pytest.mark.parametrize("not_after", ["", "#", "]^"])
def test_find_terms_matches_regex_reference(spark, not_after):
    rng = random.Random(9)

    def make_random_text(max_length):
        return "".join(rng.choices("aaaAXx  ++#]é", k=rng.randint(1, max_length)))

    texts = [
        "ba a a",
        "a+++",
        "#a a",
        "\\E",
        *(make_random_text(12) for _ in range(500)),
    ]
    terms = ["a a", "++", "a", " ", "\\E", *(make_random_text(4) for _ in range(150))]
    patterns = [
        re.compile(rf"(?ai)(?<![\w{re.escape(not_after)}]){re.escape(term)}(?!\w)")
        for term in terms
    ]
    expected = [
        (post_id, term_id)
        for post_id, text in enumerate(texts)
        for term_id, pattern in enumerate(patterns)
        if pattern.search(text)
    ]

    posts = make_df(spark, enumerate([*texts, "", None]), "id int, text string")
    dictionary = make_df(
        spark, enumerate([*terms, "", None]), "term_id int, term string"
    )
    assert (
        collect_sorted_rows(find_terms(posts, dictionary, not_after).drop("text"))
        == expected
    )

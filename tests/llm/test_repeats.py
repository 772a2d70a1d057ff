"""Tests for repeated passage removal against a brute-force sliding-window reference."""

import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fantally.llm import plans, repeats
from fantally.llm.suffix_arrays import longest_previous_factors
from tests.llm.corpus import (
    as_multiset,
    make_documents_df,
    edge_case_documents,
    random_text,
    texts,
)
from tests.support import collect_sorted_rows


def reference_remove_repeats(doc_texts, min_length, keep_first):
    """Yield the removed spans and remaining bytes of each text. Texts must be in corpus order."""
    encoded = [(text or "").encode() for text in doc_texts]
    windows = [
        [
            data[start : start + min_length]
            for start in range(len(data) - min_length + 1)
        ]
        for data in encoded
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    seen = set()
    for data, doc_windows in zip(encoded, windows):
        removal_mask = bytearray(len(data))
        for start, window in enumerate(doc_windows):
            if window in seen if keep_first else counts[window] > 1:
                removal_mask[start : start + min_length] = b"x" * min_length
            seen.add(window)
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        yield spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def run_remove_repeats(df, min_length, keep_first):
    rows = repeats.repeated_spans(df, min_length, keep_first).collect()
    return [(row.doc_id, list(map(tuple, row.spans)), bytes(row.kept)) for row in rows]


def make_repetitive_texts():
    """Build texts with copies, edits, periodic runs, a shared passage and borderline-length repeats."""
    rng = random.Random(4)
    passage = random_text(rng, 20)
    article = random_text(rng, 200)
    letters = "".join(rng.choices("ABCDEFGH", k=200))
    borderline_repeats = [letters[:39], letters[50:90], letters[100:141]] * 2
    return [
        article,
        article[:500] + "!" + article[500:],
        article,
        "a" * 500,
        "xyz" * 14,
        "ab" * 21 + "c" + "ab" * 20,
        *(f"{i}{repeat}{i}" for i, repeat in enumerate(borderline_repeats)),
        letters[150:175],
        letters[175:],
        letters[150:],
        *("".join(rng.choices(["ab", "aab", "é"], [9, 1, 1], k=150)) for _ in range(8)),
        *(f"{random_text(rng, 9)} {passage} {random_text(rng, 9)}" for _ in range(40)),
    ]


@settings(deadline=None, database=None)
@given(st.text("ab\0", min_size=40, max_size=120), st.integers(1, 40))
def test_previous_factors_are_the_longest_earlier_matches(text, depth):
    data = text.encode()
    starts = np.arange(len(text) - depth + 1)
    factors = longest_previous_factors(np.frombuffer(data, np.uint8), starts, depth)
    windows = [data[start : start + depth] for start in starts]
    assert [windows[start] for start in factors[0]] == sorted(windows)
    for start, length, source in zip(*factors):
        match_lengths = [
            len(commonprefix([windows[start], earlier])) for earlier in windows[:start]
        ]
        assert length == max(match_lengths, default=0)
        assert length == 0 or match_lengths[source] == length


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize(("length", "most_pieces"), [(40, 4096), (40, 3), (1, 3)])
def test_removes_exactly_the_repeated_bytes(
    spark, monkeypatch, length, most_pieces, keep_first
):
    monkeypatch.setattr(repeats, "MOST_PIECES_PER_ANCHOR", most_pieces)
    doc_texts = make_repetitive_texts()
    actual = sorted(run_remove_repeats(texts(spark, doc_texts), length, keep_first))
    assert [row[1:] for row in actual] == list(
        reference_remove_repeats(doc_texts, length, keep_first)
    )


def test_removes_all_occurrences_from_sample_documents(spark, sample_dir):
    doc_ids, doc_texts = zip(
        *collect_sorted_rows(
            plans.read_table(spark, sample_dir, "documents")["doc_id", "text"]
        )
    )
    sizes = [len(text.encode()) for text in doc_texts]
    assert collect_sorted_rows(plans.repeated_passages(spark, sample_dir)) == [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, (spans, remaining) in zip(
            doc_ids, sizes, reference_remove_repeats(doc_texts, 400, False)
        )
    ]


def test_min_repeat_length_is_400_bytes_and_n_bytes_is_input_length(spark, tmp_path):
    # Two synthetic passages of 67 words each.
    words = random_text(random.Random(5), 134).replace("é", "e")
    short, long = words[:399], words[402:802]
    doc_texts = [f"[{short}]", f"<{short}>", f"[{long}]", f"<{long}>"]
    texts(spark, doc_texts)["doc_id", "text"].write.parquet(
        str(tmp_path / "documents.parquet")
    )
    digests = [
        hashlib.sha256(remaining.encode()).hexdigest()
        for remaining in [*doc_texts[:2], "[]", "<>"]
    ]
    assert collect_sorted_rows(plans.repeated_passages(spark, str(tmp_path))) == [
        (0, 401, 0, 0, digests[0]),
        (1, 401, 0, 0, digests[1]),
        (2, 402, 400, 1, digests[2]),
        (3, 402, 400, 1, digests[3]),
    ]


def test_removes_all_occurrences_from_edge_case_rows(spark):
    rows = edge_case_documents()
    rows.append((7, rows[4][1][120_000:270_000], None, None))
    expected = reference_remove_repeats([row[1] for row in rows], 100, keep_first=False)
    actual = run_remove_repeats(make_documents_df(spark, rows), 100, keep_first=False)
    assert as_multiset(actual) == as_multiset(
        (row[0], *result) for row, result in zip(rows, expected)
    )


def test_removes_later_occurrences_at_character_boundaries_and_drops_emptied_documents(
    spark,
):
    passage = random_text(random.Random(2), 30)
    rows = edge_case_documents() + [(8, f"ą{passage}é", "xx", "a")]
    input_df = make_documents_df(spark, [*rows, (9, f"Ņ{passage}è", "xx", "a")])
    deduplicated_df = repeats.remove_repeats(input_df, 100)
    assert deduplicated_df.dtypes == input_df.dtypes
    expected = [*rows[:8], *rows[9:], (9, "Ņè", "xx", "a")]
    assert as_multiset(row[:4] for row in deduplicated_df.collect()) == as_multiset(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert repeats.remove_repeats(texts(spark, []), 100).collect() == []

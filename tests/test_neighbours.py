"""Test nearest-neighbour term search against brute force and synthetic nicknames."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fantally.models import cell_search
from fantally.models.cell_search import nearest_terms, pack_vectors, unpack_vectors
from fantally.models.neighbours import (
    _count_cooccurrences,
    context_vectors,
    similar_terms,
)
from fantally.sources.tables import read_table
from tests.support import make_df, collect_sorted_rows


def recall_at_k(vectors, neighbours_df, k):
    """Return the fraction of neighbours at least as similar as the term's true ``k``-th nearest."""
    table = vectors.toArrow().sort_by("term")
    cosines = unpack_vectors(table["vector"]) @ unpack_vectors(table["vector"]).T
    np.fill_diagonal(cosines, -np.inf)
    term_index = {term: i for i, term in enumerate(table["term"].to_pylist())}
    terms, _, neighbours, similarities = zip(*collect_sorted_rows(neighbours_df))
    rows = [term_index[term] for term in terms]
    columns = [term_index[term] for term in neighbours]
    assert rows == list(np.repeat(range(len(table)), k))
    assert np.allclose(similarities, cosines[rows, columns], atol=1e-5)
    return np.mean(similarities >= np.sort(cosines)[rows, -k] - 1e-5)


def test_every_sample_term_gets_ten_neighbours_with_high_recall(spark, larger_dir):
    vectors = context_vectors(read_table(spark, larger_dir, "posts"))
    assert recall_at_k(vectors, nearest_terms(vectors, 10), 10) >= 0.9


def test_splitting_oversized_cells_preserves_recall(spark, monkeypatch):
    monkeypatch.setattr(cell_search, "TERMS_PER_PART", 20)
    points = np.random.default_rng(5).normal(size=(300, 8))
    points[::3] = points[0]
    points[1::3] = points[1] + points[1::3] / 100
    terms = list(map(str, range(len(points))))
    vectors = spark.createDataFrame(
        pa.table({"term": terms, "vector": pack_vectors(points)})
    )
    assert recall_at_k(vectors, nearest_terms(vectors, 3, probes=100), 3) == 1


def test_probe_count_adapts_to_target_recall_on_unclustered_vectors(spark):
    points = np.random.default_rng(6).normal(size=(3000, 64))
    terms = list(map(str, range(len(points))))
    vectors = spark.createDataFrame(
        pa.table({"term": terms, "vector": pack_vectors(points)})
    )
    assert recall_at_k(vectors, nearest_terms(vectors, 5, recall=0), 5) < 0.8
    assert recall_at_k(vectors, nearest_terms(vectors, 5), 5) >= 0.9


def test_candidate_count_stays_bounded_with_many_probes(spark, monkeypatch):
    candidate_counts = []
    original_most_similar = cell_search._most_similar

    def most_similar_spy(candidates, k):
        candidate_counts.append(candidates.count())
        return original_most_similar(candidates, k)

    monkeypatch.setattr(cell_search, "_most_similar", most_similar_spy)
    points = np.random.default_rng(8).normal(size=(2000, 32))
    terms = list(map(str, range(len(points))))
    vectors = spark.createDataFrame(
        pa.table({"term": terms, "vector": pack_vectors(points)})
    )
    assert recall_at_k(vectors, nearest_terms(vectors, 5, probes=100), 5) == 1
    assert sum(candidate_counts) <= 50 * len(points)


def test_shard_and_block_sizes_do_not_affect_neighbours_or_tie_breaking(
    spark, monkeypatch
):
    points = np.random.default_rng(9).normal(size=(400, 8))
    points[:150] = np.eye(8)[np.arange(150) % 3]
    points[150:170] = 0
    terms = list(map(str, range(len(points))))
    vectors = spark.createDataFrame(
        pa.table({"term": terms, "vector": pack_vectors(points)})
    )
    baseline = collect_sorted_rows(nearest_terms(vectors, 3, probes=5, recall=0))
    assert [row[2] for row in baseline if row[0] == "99"] == ["0", "102", "105"]
    monkeypatch.setattr(cell_search, "TERMS_PER_PART", 2)
    monkeypatch.setattr(cell_search, "ASKERS_PER_BLOCK", 70)
    assert (
        collect_sorted_rows(nearest_terms(vectors, 3, probes=5, recall=0)) == baseline
    )


@pytest.mark.parametrize("reach", [1, 3, 40])
def test_cooccurrences_respect_context_window_and_text_boundaries(reach):
    texts = [[0, 5, -7, 5, 5, 1 << 62, 0], [], None, [0, 0], [0, -7, 9, 5, 0]]
    table = pa.table({"numbers": pa.array(texts, pa.list_(pa.int64()))})
    expected = Counter(
        frozenset((a, b))
        for text in filter(None, texts)
        for position, a in enumerate(text, start=1)
        for b in text[position : position + reach]
        if a != b
    )
    for texts_per_batch in (1, 3, 5):
        actual = Counter()
        for batch in _count_cooccurrences(table.to_batches(texts_per_batch), reach):
            for row in batch.to_pylist():
                actual[frozenset((row["a"], row["b"]))] += row["together"]
        assert actual == expected


def test_misspelling_seen_once_is_nearest_to_correct_spelling(spark):
    # The posts are synthetic.
    texts = [
        f"cheer{n} name{n} song{n} {end}"
        for n in range(30)
        for end in ("now", "ever", "on")
    ]
    posts = make_df(
        spark, zip([*texts, "cheer7 nmae7 song7 now", "lonely"]), "text string"
    )
    neighbours = (
        similar_terms(posts).toPandas().sort_values("rank").groupby("term")["neighbour"]
    )
    assert neighbours.first()["nmae7"] == "name7"
    assert neighbours.size()["lonely"] == neighbours.size().min() == 10


def test_words_used_in_the_same_contexts_are_neighbours(spark):
    rng = random.Random(7)

    # The posts are synthetic: each club has a name, a nickname and its own context words.
    def make_post(club):
        name = rng.choice([f"name{club}", f"#nick{club}"])
        before, after = (
            f"{side}{club}x{rng.randrange(4)}" for side in ("before", "after")
        )
        return (f"{before} {name} {after}",)

    club_by_post = {make_post(club): club for club in range(30) for _ in range(80)}
    club_by_term = {
        term: club for (text,), club in club_by_post.items() for term in text.split()
    }
    posts = make_df(
        spark, [(None,), ("",), *club_by_post, *club_by_post], "text string"
    )
    actual = collect_sorted_rows(similar_terms(posts, count=3, reach=1))
    nearest = {term: neighbour for term, rank, neighbour, _ in actual if rank == 1}
    assert [nearest[f"name{club}"] for club in range(30)] == [
        f"#nick{club}" for club in range(30)
    ]
    assert nearest.keys() == club_by_term.keys()
    assert len(actual) == 3 * len(club_by_term)
    # A name shares contexts only with its nickname; each context word with the club's other seven.
    related = [
        row for row in actual if row[1] == 1 or row[0].startswith(("before", "after"))
    ]
    assert all(
        club_by_term[term] == club_by_term[neighbour]
        for term, _, neighbour, _ in related
    )
    assert all(
        term != neighbour and 0 < score <= 1 for term, _, neighbour, score in related
    )

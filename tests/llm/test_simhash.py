"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random

import pytest
from xxhash import xxh64_intdigest

from fantally.llm import plans, simhash
from fantally.sources.storage import saved_steps
from tests.llm.corpus import (
    as_multiset,
    make_documents_df,
    edge_case_documents,
    random_text,
    texts,
)
from tests.support import make_df, collect_sorted_rows


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def pairs_within_hamming_distance(fingerprints, max_distance=3):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def expected_groups(rows):
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text, *_ in rows]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = reference_connected_components(
        fingerprints, pairs_within_hamming_distance(fingerprints)
    )

    def get_min_doc_id(fingerprint):
        return min(
            (
                i
                for i, fp in doc_fingerprints
                if i is not None and fp in components[fingerprint]
            ),
            default=None,
        )

    return [
        (doc_id, f"{fingerprint:016x}", get_min_doc_id(fingerprint))
        for doc_id, fingerprint in doc_fingerprints
    ]


def test_sample_document_groups_match_brute_force(spark, sample_dir):
    rows = plans.read_table(spark, sample_dir, "documents").collect()
    groups_df = plans.simhash_groups(spark, sample_dir)
    assert groups_df.columns == ["doc_id", "fingerprint", "component_id"]
    assert collect_sorted_rows(groups_df) == sorted(expected_groups(rows))


def test_edge_case_groups_match_brute_force(spark):
    short_texts = [
        "one",
        "ONE\x0btwo",
        "one two",
        "É a b c",
        "é a b c",
        "a\u00a0b",
        "a b c a b c",
    ]
    rows = edge_case_documents() + [
        (10 + n, text, None, None) for n, text in enumerate(short_texts)
    ]
    actual = simhash.near_duplicate_groups(make_documents_df(spark, rows)).collect()
    actual_hex = [
        (doc_id, f"{fingerprint % 2**64:016x}", component_id)
        for doc_id, fingerprint, component_id in actual
    ]
    assert as_multiset(actual_hex) == as_multiset(expected_groups(rows))


@pytest.mark.parametrize(
    ("distance", "most_per_bucket"), [(3, 2048), (3, 12), (1, 4), (0, 4)]
)
def test_splitting_oversized_buckets_preserves_components(
    spark, monkeypatch, distance, most_per_bucket
):
    monkeypatch.setattr(simhash, "MOST_PER_BUCKET", most_per_bucket)
    rng = random.Random(distance)
    centre = rng.getrandbits(63)
    variable_bits = rng.sample(range(63), 22)
    cluster = {
        centre ^ sum(1 << bit for bit in rng.sample(variable_bits, n % 7))
        for n in range(250)
    }
    chain = [-1 << bits for bits in range(0, 64, 3)]
    fingerprints = cluster | set(chain)
    with saved_steps(spark, "test") as save:
        fingerprints_df = make_df(
            spark,
            [(fingerprint,) for fingerprint in fingerprints],
            "fingerprint bigint",
        )
        edges = simhash.spanning_links(fingerprints_df, distance, save).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, pairs_within_hamming_distance(fingerprints, distance)
    )


def test_keeps_one_row_per_group_and_preserves_schema(spark):
    original = random_text(random.Random(1), 3000)
    near_duplicates = {
        21: f"{original} more",
        20: original.upper().replace("É", "é"),
        22: original,
    }
    rows = edge_case_documents() + [
        (doc_id, text, "xx", "a") for doc_id, text in near_duplicates.items()
    ]
    input_df = make_documents_df(spark, rows)
    deduplicated_df = simhash.drop_near_duplicates(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes
    expected = [rows[i] for i in (0, 3, 4, 5, 7, 9, 11, 13)]
    assert as_multiset(row[:4] for row in deduplicated_df.collect()) == as_multiset(
        expected
    )


def test_empty_input_returns_no_groups(spark):
    assert simhash.near_duplicate_groups(texts(spark, [])).collect() == []
    assert simhash.drop_near_duplicates(texts(spark, [])).collect() == []

"""Compare graph algorithms with brute-force references on chains, stars and random graphs."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from fantally.operators import hashtags
from fantally.operators.graphs import connected_components, page_rank
from fantally.operators.hashtags import cluster_hashtags, nearest_teams
from tests.support import make_df, collect_sorted_rows


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def make_tagged_posts(spark, tag_lists):
    return make_df(
        spark,
        [(" ".join(f"#{tag}" for tag in tags),) for tags in tag_lists],
        "text string",
    )


def test_page_rank_with_sharded_hub(spark, as_if_large):
    rng = random.Random(1)
    pairs = {(0, node) for node in range(1, 30)}
    pairs |= set(rng.sample(list(combinations(range(30), 2)), 25))
    edges = [(a, b, rng.randint(1, 9)) for a, b in sorted(pairs)]
    weights = np.zeros((30, 30))
    for a, b, weight in edges:
        weights[a, b] = weights[b, a] = weight
    expected = np.full(30, 1 / 30)
    for _ in range(7):
        expected = 0.15 / 30 + 0.85 * weights @ (expected / weights.sum(axis=0))

    ranked = page_rank(make_df(spark, edges, "a int, b int, weight int"), iterations=7)
    _, strengths, scores = zip(*collect_sorted_rows(ranked))
    assert list(strengths) == list(weights.sum(axis=0))
    assert scores == pytest.approx(expected)


def test_connected_components_with_long_chain_star_and_cycles(spark):
    chain = random.Random(2).sample(range(40), 40)
    star = [(99, leaf) for leaf in range(50, 70)]
    edges = [*pairwise(chain), *star, (80, 80), (81, 82), (82, 81)]
    labels = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components = connected_components(make_df(spark, edges, "a int, b int"))
    assert collect_sorted_rows(components) == sorted(
        item for item in labels.items() if item[0] != item[1]
    )


def test_cluster_hashtags_with_hub_hashtag_and_long_posts(spark):
    rng = random.Random(4)
    tags = [f"t{i}" for i in range(400)]
    tag_lists = [rng.sample(tags, rng.randint(1, 5)) for _ in range(150)]
    tag_lists += [["hub", rng.choice(tags)] for _ in range(100)]
    tag_lists += [
        rng.sample(tags, 60),
        rng.sample(tags, 60),
        tag_lists[0],
        tag_lists[1][::-1],
    ]
    pair_counts = Counter(
        pair for post_tags in tag_lists for pair in combinations(sorted(post_tags), 2)
    )
    edges = [pair for pair, num_posts in pair_counts.items() if num_posts > 1]
    labels = reference_connected_components(
        {tag for post_tags in tag_lists for tag in post_tags}, edges
    )
    sizes = Counter(labels.values())

    expected = sorted(
        (tag, component, sizes[component]) for tag, component in labels.items()
    )
    assert (
        collect_sorted_rows(cluster_hashtags(make_tagged_posts(spark, tag_lists)))
        == expected
    )


def test_long_posts_with_frequent_hashtags_preserve_edges_across_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(hashtags, "HASHTAGS_PER_TILE", 2)
    tags = [f"t{i:02}" for i in range(12)]
    tag_lists = [[tag, f"{tag}_{i}"] for tag in tags for i in range(len(tags))]
    tag_lists += [tags, *zip(tags[0::2], tags[1::2])]
    clustered = cluster_hashtags(make_tagged_posts(spark, tag_lists)).filter(
        "component_size > 1"
    )
    assert collect_sorted_rows(clustered) == [
        (tag, tags[i - i % 2], 2) for i, tag in enumerate(tags)
    ]


def test_nearest_teams_propagates_from_both_ends_of_chain(spark):
    chain = ["east", "a", "b", "c", "d", "e", "west"]
    posts = make_tagged_posts(spark, [*pairwise(chain), ["far", "off"]])
    teams = make_df(spark, [("east", "East", "EA"), ("west", "West", "WE")], "teams")
    assert collect_sorted_rows(nearest_teams(posts, teams)) == [
        ("a", 1, "East", 1),
        ("b", 2, "East", 1),
        ("c", 3, "East", 2),
        ("d", 2, "West", 1),
        ("e", 1, "West", 1),
        ("east", 0, "East", 1),
        ("far", None, None, 0),
        ("off", None, None, 0),
        ("west", 0, "West", 1),
    ]

"""Boundary tests for each rule, with hand-computed expected results. All posts are synthetic."""

from datetime import datetime, timedelta

import pytest

from fantally.plans import feed, mentions, streams, text
from fantally.sources.feed_csv import HEADER
from tests.support import collect_sorted_rows, write_tables

NOON = datetime(2025, 6, 10, 12)
TICK = timedelta(microseconds=1)
TEAMS = [("arl", "Arl", "AR"), ("arland", "Arland", "AR"), ("kite", "Kite", "KI")]


def minute(number):
    return NOON + timedelta(minutes=number)


def post(body, posted=NOON, user="ann", file_id=1):
    return file_id, 1, f"{posted.isoformat()}Z", user, body, "AR"


def hourly_files(count):
    return [
        (file_id, f"north_{file_id}.csv", minute(60 * file_id))
        for file_id in range(count)
    ]


@pytest.fixture
def result(spark, tmp_path):
    """Return a function that runs a plan on the given tables and collects its sorted rows."""
    return lambda plan, **tables: collect_sorted_rows(
        plan(spark, write_tables(tmp_path, {"teams": TEAMS, **tables}))
    )


def test_eleventh_post_within_an_hour_counts_as_flooding(result):
    def make_burst(tag, last_posted):
        return [
            post(tag, posted, user=tag)
            for posted in [*map(minute, range(30, 40)), last_posted]
        ]

    posts = make_burst("#arl", minute(90)) + make_burst("#kite", minute(90) - TICK)
    posts += [post("#arland", user="tied")] * 11 + [post("#arland", user="")] * 12
    assert result(mentions.flood_adjusted_ranking, posts=posts) == [
        (1, "Arland", 12, 11),
        (2, "Arl", 11, 0),
        (3, "Kite", 10, 1),
    ]


def test_flooding_ends_when_tenth_latest_post_is_an_hour_old(result):
    burst = [post("#arl", minute(0) + i * TICK) for i in range(40)]
    for ticks, expected in (29, (0, 1)), (30, (1, 0)):
        posts = [*burst, post("#kite", minute(60) + ticks * TICK)]
        ranking = result(mentions.flood_adjusted_ranking, posts=posts)
        assert ranking == [(1, "Arl", 10, 30), (2, "Kite", *expected)]


def test_loyalty_counts_switches_across_minutes_and_breaks_ties_by_name(result):
    posts = [
        post("#kite"),
        post("#arl"),
        post("#arl", minute(1) - TICK),
        post("#kite", minute(1)),
    ]
    posts += [post("#kite", minute(500)), post("#arl", minute(500) + TICK)]
    posts += [post("#kite", user="bo")]
    assert result(mentions.user_team_loyalty, posts=posts) == [
        ("ann", 6, 2, "Arl", 0.5, 4),
        ("bo", 1, 1, "Kite", 1.0, 0),
    ]


def test_gap_of_exactly_thirty_minutes_does_not_split_session(result):
    times = [NOON, minute(30), minute(60) + TICK]
    posts = [
        post(tag, times[i], file_id=i)
        for i, tag in enumerate(["#arl", "#kite", "#arl"])
    ]
    assert result(streams.stream_user_sessions, posts=posts) == [
        ("ann", times[0], times[1], 2, 2),
        ("ann", times[2], times[2], 1, 1),
    ]


def test_leader_ties_are_broken_by_ascending_name(result):
    tags = ["#kite", "#arl", "#arl", "#kite", "#kite"]
    posts = [post(tag, file_id=i) for i, tag in enumerate(tags)]
    assert result(
        streams.stream_leader_changes, posts=posts, feed_files=hourly_files(5)
    ) == [
        ("AR", 0, "Kite", 1, None),
        ("AR", 1, "Arl", 1, "Kite"),
        ("AR", 4, "Kite", 3, "Arl"),
    ]


def test_spike_requires_ten_mentions_and_three_times_baseline(result):
    def make_baseline_posts(tag, count):
        return [post(tag, minute(-60 * (1 + i % 24))) for i in range(count)]

    posts = (
        make_baseline_posts("#arl", 80)
        + make_baseline_posts("#kite", 81)
        + [post("#arl", minute(-1440) - TICK)]
    )
    posts += [post("#arl"), post("#kite")] * 10 + [post("#arland")] * 9
    assert result(mentions.team_mention_spikes, posts=posts) == [
        ("Arl", NOON, 10, 80 / 24)
    ]


def test_templates_match_full_text_and_lowest_id_takes_precedence(result):
    templates = [(2, "praise", "Up {team}!"), (1, "neutral", "Up Arl!")]
    templates += [(3, "criticism", "{tag}{team}")]
    bodies = [
        "Up Arl!",
        "Up Arland!",
        "Up Kite!",
        "kiteKite",
        "kiteArl",
        "up Kite!",
        "Up Kite!!",
    ]
    actual = result(
        mentions.template_tone_counts, posts=map(post, bodies), post_templates=templates
    )
    assert actual == [
        ("Arl", "neutral", 1, 1.0),
        ("Arland", "praise", 1, 1.0),
        ("Kite", "criticism", 1, 0.5),
        ("Kite", "praise", 1, 0.5),
    ]


def test_rank_movement_breaks_ties_by_name_and_is_null_for_new_teams(result):
    saved_state = [("Kite", "AR", 3), ("Arl", "AR", 2)]
    posts = [post("#arl"), post("#arland")]
    assert result(
        mentions.mention_rank_movement, posts=posts, mention_state=saved_state
    ) == [
        (1, "Arl", "AR", 1, 3, 2, 1),
        (2, "Kite", "AR", 0, 3, 1, -1),
        (3, "Arland", "AR", 1, 1, None, None),
    ]


def test_near_misses_match_longest_tag_and_exclude_valid_hashtags(result):
    bodies = [
        "#arland",
        "#ArlandFans #arlandfans",
        "#arlan",
        "go#arl",
        "go#arlx",
        "(#kite)",
    ]
    assert result(mentions.hashtag_near_misses, posts=map(post, bodies)) == [
        ("Arl", "extended", "arlan", 1),
        ("Arl", "glued", "arl", 1),
        ("Arland", "extended", "arlandfans", 1),
    ]


def test_reject_rate_is_relative_to_records_not_lines(result):
    lines = [
        HEADER,
        "2147483647,t,u,x,AR",
        "2147483648,t,u,x,AR",
        "",
        "1,t,u,x",
        '1,t,u,"x,AR',
    ]
    actual = result(
        feed.feed_rejects,
        feed_lines=[(0, *line) for line in enumerate(lines, start=1)],
        feed_files=hourly_files(1),
    )
    assert actual == [
        ("north", problem, 1, 1, 0.25) for problem in ("bad_id", "quote", "short")
    ]


def test_redelivery_requires_same_multiset_of_records(result):
    file_contents = ["aab", "aba", "abb", "ab"]
    posts = [
        post(body, file_id=i)
        for i, bodies in enumerate(file_contents)
        for body in bodies
    ]
    actual = result(
        feed.feed_redelivered_files, posts=posts, feed_files=hourly_files(4)
    )
    assert actual == [(1, 0, 3)]


def test_ranking_snapshot_is_retained_for_each_batch(result):
    posts = [post(tag, file_id=i) for i, tag in enumerate(["#kite", "none", "#arl"])]
    assert result(
        streams.stream_ranking_asof, posts=posts, feed_files=hourly_files(3)
    ) == [
        (0, 1, "Kite", "AR", 1),
        (1, 1, "Kite", "AR", 1),
        (2, 1, "Arl", "AR", 1),
        (2, 2, "Kite", "AR", 1),
    ]


def test_replay_delivers_six_identically_named_files_two_per_batch(result):
    files = [
        (file_id, "any", datetime(1970, 1, 1, 0, 1) - file_id * TICK)
        for file_id in range(1, 8)
    ]
    posts = [
        post(body, file_id=file_id)
        for file_id in range(7)
        for body in ("#arl\n#kite", None)
    ]
    assert result(streams.live_feed_replay_job, posts=posts, feed_files=files) == [
        (file_id, "replay_59.csv", batch_id, 2, 1, 2 * batch_id + 2)
        for file_id, batch_id in enumerate([2, 2, 1, 1, 0, 0], start=1)
    ]


def test_text_totals_counts_tokens_and_top50_counts_words(result):
    documents = [(1, "b中 B\r\n\nb\n", "en"), (2, None, None), (3, "a", "en")]
    assert result(text.text_totals, documents=documents) == [(4, 5)]
    assert result(text.word_top50, documents=documents) == [
        (1, "b", 2),
        (2, "a", 1),
        (3, "b中", 1),
    ]

"""Tests for writing, reading and generating feed CSV files. All posts are synthetic."""

import csv
import re
from collections import Counter
from datetime import datetime, timedelta

import pytest

from fantally.operators import recovery
from fantally.operators.feed import producer_health
from fantally.plans import feed
from fantally.session import session_settings
from fantally.sources import feed_csv, synthetic, tournament
from fantally.sources.outputs import read_published
from fantally.sources.tables import read_table
from tests import awkward
from tests.support import make_df, collect_sorted_rows


def test_export_writes_standard_csv_with_unique_file_names(spark, tmp_path):
    posts_df = make_df(spark, [(1, 7, "t", None, 'a "b", c\\\r\nd', " AR")], "posts")
    for _ in range(2):
        feed_csv.export_feed(posts_df, str(tmp_path), "north_gate")

    exported_files = [path for path in tmp_path.rglob("*") if path.is_file()]
    assert len(exported_files) == 2
    for path in exported_files:
        assert re.fullmatch(r"north_gate_\d{10}\.csv", path.name)
        assert list(csv.reader(path.read_text("utf-8").splitlines())) == [
            feed_csv.HEADER.split(","),
            ["7", "t", "", 'a "b", c\\  d', " AR"],
        ]


def test_multi_partition_export_keeps_timestamp_without_name_collisions(
    spark, tmp_path
):
    posts_df = make_df(
        spark, [(1, i, "t", "u", "text", "AR") for i in range(30)], "posts"
    )
    export_dir = feed_csv.export_feed(
        posts_df.repartition(3), f"{tmp_path}/in coming", "north"
    )
    files_df = feed_csv.list_feed_files(spark, export_dir)
    health_pdf = producer_health(
        files_df, feed_csv.read_feed(spark, export_dir)
    ).toPandas()
    assert sorted(health_pdf["producer"]) == ["north", "north.1", "north.2"]
    assert (health_pdf["name_clashes"].sum(), health_pdf["posts"].sum()) == (0, 30)
    assert collect_sorted_rows(files_df.select("file_name")) == sorted(
        (p.name,) for p in tmp_path.rglob("*.csv")
    )


def test_failed_export_leaves_no_files(spark, tmp_path):
    posts_df = make_df(spark, [(1, 1, "t", "u", "text", "AR")], "posts")
    failing_df = posts_df.union(
        posts_df.where("assert_true(id > spark_partition_id() + 5) IS NULL")
    )
    with pytest.raises(Exception, match="not true"):
        feed_csv.export_feed(failing_df, str(tmp_path), "north")
    assert list(tmp_path.iterdir()) == []


@pytest.mark.parametrize("producer", ["", "_hidden", ".hidden", "../outside"])
def test_export_rejects_invalid_producer_names(spark, tmp_path, producer):
    with pytest.raises(ValueError):
        feed_csv.export_feed(make_df(spark, [], "posts"), str(tmp_path), producer)


def test_line_order_is_preserved_across_input_splits(spark, tmp_path):
    lines = [feed_csv.HEADER, *(f"{i},t,u,#arl,AR" for i in range(500))]
    (tmp_path / "north_1.csv").write_text("\r\n".join(lines), newline="")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        lines_df = feed_csv.read_feed_lines(spark, str(tmp_path)).select(
            "line_no", "line"
        )
        assert collect_sorted_rows(lines_df) == list(enumerate(lines, start=1))
        ids_df = feed_csv.read_feed(spark, str(tmp_path)).select("id")
        assert collect_sorted_rows(ids_df) == [(i,) for i in range(500)]


@pytest.mark.parametrize("lines_per_task", [1000, 2])
def test_recovers_multiline_reordered_and_headerless_records(
    spark, monkeypatch, lines_per_task
):
    monkeypatch.setattr(recovery, "LINES_PER_TASK", lines_per_task)
    # This input is deliberately malformed.
    lines = [
        "\N{BYTE ORDER MARK}1,t,u,first,AR",
        "2,t,u,sound,AR",
        '3,t,u,"cut',
        'in two",AR',
        '4,t,u,"cut',
        '""again""",KI',
        '5,t,u,"never closed',
        "user,id,timestamp,country,text",
        "  ",
        "ann,x,t,IL",
        'bo,7,t,AR,"swapped',
        'and cut"',
        feed_csv.HEADER,
        "8,t,u,sound,AR",
    ]
    lines_df = make_df(
        spark, [(1, *line) for line in enumerate(lines, start=1)], "feed_lines"
    )
    assert collect_sorted_rows(recovery.recover_records(lines_df).drop("file_id")) == [
        (1, "headerless", 1, "t", "u", "first", "AR"),
        (3, "joined", 3, "t", "u", "cut\nin two", "AR"),
        (5, "joined", 4, "t", "u", 'cut\n"again"', "KI"),
        (10, "reordered", None, "t", "ann", None, "IL"),
        (11, "joined", 7, "t", "bo", "swapped\nand cut", "AR"),
    ]


def test_quarantine_stores_malformed_lines_verbatim(spark, awkward_dir, tmp_path):
    malformed_df = feed.feed_csv_ingest(spark, awkward_dir, str(tmp_path)).dropna(
        subset="problem"
    )
    expected_df = malformed_df.join(
        read_table(spark, awkward_dir, "feed_lines"), ["file_id", "line_no"]
    )
    quarantine_df = read_published(spark, f"{tmp_path}/quarantine")
    assert collect_sorted_rows(quarantine_df) == collect_sorted_rows(
        expected_df.select("file_id", "line_no", "line", "problem")
    )


def generate_post_rows(spark, seed, partitions=1):
    files_df = make_df(
        spark,
        [(file_id, "", awkward.START_TIME) for file_id in range(40)],
        "feed_files",
    )
    lookup_tables = tournament.teams(spark), tournament.templates(spark)
    return collect_sorted_rows(
        synthetic.generate_posts(files_df.repartition(partitions), *lookup_tables, seed)
    )


def test_generated_posts_depend_only_on_seed(spark):
    assert (
        generate_post_rows(spark, 1)
        == generate_post_rows(spark, 1, partitions=5)
        != generate_post_rows(spark, 2)
    )


def test_joined_and_inlined_lookups_generate_same_posts(spark, monkeypatch):
    inlined_rows = generate_post_rows(spark, 1)
    monkeypatch.setattr(synthetic, "INLINE_CHOICES", 2)
    assert generate_post_rows(spark, 1) == inlined_rows


def test_generated_posts_match_expected_distributions_and_ranges(spark):
    labels_by_text = {
        template.format(team=name, tag=tag): (tone, name, code)
        for tag, name, code in collect_sorted_rows(tournament.teams(spark))
        for _, tone, template in collect_sorted_rows(tournament.templates(spark))
    }
    file_ids, ids, timestamps, users, texts, countries = zip(
        *generate_post_rows(spark, 3)
    )
    tones, teams, codes = zip(*(labels_by_text[text] for text in texts))
    ages = [
        awkward.START_TIME - datetime.fromisoformat(timestamp)
        for timestamp in timestamps
    ]
    user_numbers = [int(re.search(r"\d+", user)[0]) for user in users]

    assert list(zip(file_ids, ids)) == [
        (file_id, n) for file_id in range(40) for n in range(1, 301)
    ]
    assert countries == codes
    tone_shares = {tone: count / len(tones) for tone, count in Counter(tones).items()}
    assert tone_shares == pytest.approx(synthetic.TONE_SHARES, abs=0.02)
    assert dict(Counter(teams)) == pytest.approx(
        dict.fromkeys(tournament.TEAM_CODES, 250), abs=70
    )
    assert (
        timedelta(0)
        <= min(ages)
        < timedelta(minutes=59)
        < max(ages)
        <= timedelta(hours=1)
    )
    assert 10 <= min(user_numbers) < 100 < 9900 < max(user_numbers) <= 9999


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_generates_posts_for_every_listed_file(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    posts_by_file = (
        feed.feed_synthetic(spark, data_dir, posts_per_file=7)
        .dropna()
        .groupBy("file_id")
    )
    listed_files = collect_sorted_rows(read_table(spark, data_dir, "feed_files"))
    assert collect_sorted_rows(posts_by_file.count()) == [
        (file_id, 7) for file_id, *_ in listed_files
    ]

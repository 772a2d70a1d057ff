"""Test that published tables stay consistent after reruns, batch retries and failed writes."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from fantally.operators.vocabulary import look_up_word
from fantally.plans import feed, mentions, text
from fantally.sources import storage
from fantally.sources.outputs import (
    LogTable,
    UpsertTable,
    publish,
    get_published_folder,
    read_published,
)
from fantally.streaming.saved_counts import SavedCounts
from tests.support import make_df, get_physical_plan, collect_sorted_rows


def test_failed_write_preserves_previous_table(spark, tmp_path):
    path = str(tmp_path / "table")
    with pytest.raises(FileNotFoundError):
        read_published(spark, path)
    publish(spark.range(2), path)
    with pytest.raises(Exception, match="made-up failure"):
        publish(spark.range(1).select(raise_error("made-up failure").cast("int")), path)
    assert collect_sorted_rows(read_published(spark, path)) == [(0,), (1,)]
    publish(read_published(spark, path).filter("id > 0"), path)
    assert collect_sorted_rows(read_published(spark, path)) == [(1,)]


@pytest.mark.parametrize(
    ("plan", "table"),
    [
        (mentions.mention_ranking_backfill, "mention_ranking"),
        (feed.feed_redelivery_compaction, "post_archive"),
        (text.word_frequency_ranking, "word_frequency"),
    ],
)
def test_rerun_overwrites_table(spark, awkward_dir, tmp_path, plan, table):
    first_result = plan(spark, awkward_dir, str(tmp_path))
    plan(spark, awkward_dir, str(tmp_path))
    published = read_published(spark, f"{tmp_path}/{table}")
    assert collect_sorted_rows(
        published.select(*first_result.columns)
    ) == collect_sorted_rows(first_result)


def test_report_part_files_sorted_by_name_preserve_line_order(
    spark, as_if_large, awkward_dir, tmp_path
):
    report = mentions.mention_report(spark, awkward_dir, str(tmp_path))
    parts = sorted(
        Path(get_published_folder(spark, f"{tmp_path}/mention_report")).glob("part-*")
    )
    assert len(parts) > 1
    contents = "".join(part.read_text("utf-8") for part in parts)
    assert contents.splitlines() == [line for _, line in collect_sorted_rows(report)]


def test_word_lookup_uses_partition_pruning_and_filter_pushdown(
    spark, awkward_dir, tmp_path
):
    index = text.word_line_index(spark, awkward_dir, str(tmp_path))
    matches = look_up_word(read_published(spark, f"{tmp_path}/word_line_index"), "The")
    assert (
        collect_sorted_rows(matches.drop("bucket"))
        == collect_sorted_rows(index.filter("word = 'the'"))
        != []
    )
    assert "PartitionFilters: [isnotnull(bucket" in get_physical_plan(matches)
    assert "EqualTo(word,the)" in get_physical_plan(matches)


def test_only_latest_batch_can_be_overwritten(spark, tmp_path):
    table = LogTable(spark, str(tmp_path), "id bigint")
    assert (
        collect_sorted_rows(table.read_all())
        == collect_sorted_rows(table.read_last())
        == []
    )
    for batch_id, value in [(0, 5), (1, 6), (1, 7)]:
        table.write(spark.range(value, value + 1), batch_id)
    assert collect_sorted_rows(table.read_all()) == [(5,), (7,)]
    with pytest.raises(FileExistsError):
        table.write(spark.range(1), 0)
    with pytest.raises(FileNotFoundError):
        table.read_previous(3)


def test_long_log_is_read_from_compacted_segments(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(LogTable, "FAN_IN", 2)
    table = LogTable(spark, str(tmp_path), "id bigint")
    for batch_id in [0, 1, 2, 2, 3, 4, 4, 5, 6, 7, 8, 9]:
        table.write(spark.range(batch_id, batch_id + 1, 1, 1), batch_id)
        assert collect_sorted_rows(table.read_all()) == [
            (i,) for i in range(batch_id + 1)
        ]
    assert len({Path(file).parent for file in table.read_all().inputFiles()}) == 3


def test_upserts_are_idempotent_across_retries_and_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(UpsertTable, "COMPACT_EVERY", 2)
    schema = "key string, total bigint"
    table = UpsertTable(spark, str(tmp_path), schema, {"total": F.sum})
    for batch_id in [0, 1, 1, 2, 2, 3, 4]:
        table.upsert(make_df(spark, [(None, 1), (str(batch_id), 1)], schema), batch_id)
        per_batch_rows = [(str(i), 1) for i in range(batch_id + 1)]
        assert collect_sorted_rows(table.read()) == [
            (None, batch_id + 1),
            *per_batch_rows,
        ]


def test_saved_counts_apply_each_load_exactly_once(spark, tmp_path):
    saved_counts = SavedCounts(spark, str(tmp_path))
    schema = "team string, country string"
    first = make_df(spark, [("Arl", "AR")] * 2 + [(None, None)], schema)
    second = make_df(spark, [("Kite", "KI")] * 5 + [(None, "")] * 3, schema)
    for batch_df, batch_id in [
        (first, 0),
        (first, 0),
        (second, 5),
        (second, 5),
        (first, 0),
    ]:
        saved_counts.add(batch_df, batch_id)
    assert collect_sorted_rows(saved_counts.read()) == [
        (None, "--", 4),
        ("Arl", "AR", 2),
        ("Kite", "KI", 5),
    ]
    for stale_batch_id in 5, 3:
        with pytest.raises(ValueError, match="too late"):
            saved_counts.add(first, stale_batch_id)


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    assert storage.new_temp_path(spark, "step").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_temporary_folder_cleanup_preserves_other_files(spark, tmp_path):
    (tmp_path / "kept.txt").touch()
    with storage.temporary_folder(spark, str(tmp_path), "work") as folder:
        storage.make_empty_file(spark, f"{folder}/scratch.txt")
        with pytest.raises(FileExistsError):
            storage.move(spark, f"{folder}/scratch.txt", f"{tmp_path}/kept.txt")
    assert [path.name for path in tmp_path.iterdir()] == ["kept.txt"]

"""End-to-end CLI tests, from input files to printed reports and published tables."""

import os
import signal
import subprocess
import sys
import threading
import time
from pathlib import Path

import pytest

from fantally.__main__ import main
from fantally.sources import tournament
from fantally.sources.feed_csv import HEADER
from fantally.sources.outputs import read_published
from fantally.streaming.frequencies import WordFrequency
from fantally.streaming.ranking import LiveRanking
from fantally.streaming.saved_counts import SavedCounts
from tests import awkward
from tests.support import collect_sorted_rows, write_tables

# Synthetic feed file with a deliberately truncated last line.
FEED_CSV = f"""{HEADER}
1,2026-06-01T10:00:00Z,ann,"Yes, #Peru!",PE
2,2026-06-01T10:01:00Z,bo,#cup #peru #japan,PE
3,2026-06-01T10:02:00Z,cy,#perufans love #ivorycoast,
4,2026-06-01T10:03:00Z,di,"go#japan"""


@pytest.fixture
def fantally(spark, capsys):
    """Provide a CLI runner that returns stdout lines, omitting blank and separator lines."""

    def run(*args):
        main([str(arg) for arg in args])
        return [
            line for line in capsys.readouterr().out.splitlines() if line.strip("=-")
        ]

    return run


@pytest.fixture
def texts(tmp_path):
    (tmp_path / "texts" / "more").mkdir(parents=True)
    (tmp_path / "texts" / "a.txt").write_bytes(
        "To be, or not\r\n\r\nto be中文\r".encode()
    )
    (tmp_path / "texts" / "more" / "b.txt").write_bytes(b"don't, TO")
    return tmp_path / "texts"


@pytest.fixture
def incoming(tmp_path):
    (tmp_path / "incoming").mkdir()
    (tmp_path / "incoming" / "north_1780000000.csv").write_text(FEED_CSV)
    return tmp_path / "incoming"


@pytest.mark.parametrize(
    "arguments", [[], ["word-count"], ["word-count", "a", "--top", "-1"]]
)
def test_invalid_arguments_exit_with_usage_message(capsys, arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code != 0
    assert capsys.readouterr().err.startswith("usage: fantally")


def test_word_count_prints_totals_and_top_words(fantally, texts):
    assert fantally("word-count", texts, "--top", 2)[1:] == [
        "Total number of lines : 4",
        "Total number of words : 9",
        " RANK  WORD                               COUNT",
        "    1  to                                     3",
        "    2  be                                     1",
    ]


def test_live_ranking_prints_batch_and_resumes_with_generated_posts(
    spark, fantally, incoming, tmp_path
):
    command = [
        "live-ranking",
        "--watch-dir",
        incoming,
        "--output-dir",
        tmp_path / "out",
    ]
    assert fantally(*command, "--max-batches", 1)[3:] == [
        "Ranking after batch 0",
        "RANK  TEAM                COUNTRY     MENTIONS",
        "   1  Peru                PE                 2",
        "   2  Ivory Coast         --                 1",
    ]
    fantally("generate-feed", "--outdir", incoming, "--rows", 250, "--seed", 1)
    assert "Ranking after batch 1" in fantally(*command, "--max-batches", 1)
    ranking_df = LiveRanking(tournament.teams(spark), f"{tmp_path}/out").read()
    assert collect_sorted_rows(ranking_df.groupBy().sum("mentions")) == [(253,)]


def test_live_ranking_resumes_in_new_process_with_default_spark_config(
    incoming, tmp_path
):
    env_overrides = {
        "SPARK_CONF_DIR": str(incoming),
        "PYTHONPATH": str(Path(__file__).parents[1]),
    }
    options = [
        "--watch-dir",
        incoming,
        "--output-dir",
        "out",
        "--max-batches",
        "1",
        "--top",
        "1",
    ]

    def run_in_subprocess():
        command = [sys.executable, "-m", "fantally", "live-ranking", *options]
        return subprocess.check_output(
            command,
            cwd=tmp_path,
            env=os.environ | env_overrides,
            text=True,
            timeout=300,
        )

    assert "These are the first 1 of 2 published ranks." in run_in_subprocess()
    (incoming / "north_1780000001.csv").write_text(FEED_CSV)
    assert {
        "Ranking after batch 1",
        "   1  Peru                PE                 4",
    } <= set(run_in_subprocess().splitlines())


def test_state_merge_accumulates_distinct_loads_and_is_idempotent(
    spark, fantally, tmp_path
):
    def write_input(file_id):
        posts = [(file_id, 1, None, None, "#arl", "AR")]
        return write_tables(
            tmp_path / str(file_id), {"teams": awkward.TEAMS, "posts": posts}
        )

    def merge_and_get_total(data_dir, *options):
        fantally(
            "run", "mention_state_merge", data_dir, "--output-dir", tmp_path, *options
        )
        return SavedCounts(spark, f"{tmp_path}/mention_state").read().first().mentions

    first, second = write_input(1), write_input(2)
    assert [
        merge_and_get_total(data_dir) for data_dir in (first, second, first, second)
    ] == [1, 2, 2, 2]
    assert merge_and_get_total(first, "--batch", 7) == 3
    with pytest.raises(SystemExit, match="takes no --portions"):
        merge_and_get_total(first, "--portions", 2)


def test_sigint_stops_streaming_job_gracefully(spark, fantally, texts, tmp_path):
    def interrupt_after_first_batch():
        for _ in range(600):
            if (tmp_path / "progress" / "commits" / "0").exists():
                return os.kill(os.getpid(), signal.SIGINT)
            time.sleep(0.1)

    threading.Thread(target=interrupt_after_first_batch, daemon=True).start()
    options = ["--checkpoint-dir", tmp_path / "progress", "--files-per-batch", 0]
    fantally("watch", "words", "--watch-dir", texts, *options)
    assert spark.streams.active == []
    words_df = (
        WordFrequency(spark, f"{tmp_path}/progress-output").read().drop("last_seen")
    )
    assert ("to", 3, 2) in collect_sorted_rows(words_df)


def test_ingest_reports_quarantined_records(spark, fantally, incoming, tmp_path):
    output_lines = fantally("ingest-feed", incoming, tmp_path / "out")
    assert output_lines == ["1 files, 4 records, 1 in quarantine"]
    quarantine_df = read_published(spark, f"{tmp_path}/out/quarantine")
    assert collect_sorted_rows(
        quarantine_df.select("source_file", "line_no", "problem")
    ) == [("north_1780000000.csv", 5, "quote")]


def test_plans_run_on_imported_tables(spark, fantally, incoming, texts, tmp_path):
    def run_plan(plan, *columns):
        fantally("run", plan, tmp_path / "tables", "--output-dir", tmp_path / "out")
        return collect_sorted_rows(
            read_published(spark, f"{tmp_path}/out/results/{plan}").select(*columns)
        )

    fantally(
        "generate-feed", "--outdir", incoming, "--rows", 10, "--producer", "south_gate"
    )
    fantally("import-tables", tmp_path / "tables", "--feed", incoming, "--texts", texts)
    assert run_plan("essay_totals", "lines", "words") == [(1, 2), (3, 6)]
    assert run_plan("feed_file_audit", "header_ok", "data_lines") == [
        (True, 4),
        (True, 10),
    ]
    producers = run_plan("feed_producer_health", "producer", "posts")
    assert producers == [("north", 4), ("south_gate", 10)]

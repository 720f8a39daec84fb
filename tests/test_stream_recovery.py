"""Tests that stateful streams match their reference SQL despite crashing after every commit."""

from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from freshet.plans import streams_sql
from freshet.sinks.table import Table
from freshet.sources.replay import ChunkedReplay
from freshet.sources.tables import read_changes, read_table
from freshet.streaming.activity import WindowActivity
from freshet.streaming.dedup import deduplicate_payloads
from freshet.streaming.fulfilment import FulfilmentMatches
from freshet.streaming.job import StreamJob
from freshet.streaming.lateness import LateChangeRouter
from freshet.streaming.notices import StatusNotifications
from freshet.streaming.sessions import UserSessions
from freshet.streaming.summary import CategorySummary
from tests.compare import assert_matches_sql

# Spreads duplicates of a row across different replay chunks.
ARBITRARY_SPLIT_EXPR = "_metadata.row_index % 2"


@pytest.fixture
def crash_after_each_commit(monkeypatch):
    original_commit = Table.commit

    def commit_and_crash(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise OSError("crash after a commit")

    monkeypatch.setattr(Table, "commit", commit_and_crash)


def replay_with_restarts(spark, data_dir, folder, stream_class, split_expr):
    replay = ChunkedReplay(read_changes(spark, data_dir), split_expr, folder / "feed")
    for _ in replay:
        for attempt in range(4):
            stream = stream_class(replay.stream(), folder)
            try:
                stream.job.drain()
                break
            except StreamingQueryException as error:
                assert "crash after a commit" in str(error) and attempt < 3
        assert attempt > 0
    return stream


@pytest.mark.usefixtures("crash_after_each_commit")
@pytest.mark.parametrize(
    "stream_class, cut, definition",
    [
        (CategorySummary, ARBITRARY_SPLIT_EXPR, streams_sql.CATEGORY_SUMMARY_STREAM),
        (WindowActivity, ARBITRARY_SPLIT_EXPR, streams_sql.STREAM_WINDOW_ACTIVITY),
        (UserSessions, ARBITRARY_SPLIT_EXPR, streams_sql.STREAM_USER_SESSIONS),
        (FulfilmentMatches, ARBITRARY_SPLIT_EXPR, streams_sql.STREAM_FULFILMENT_MATCH),
        (
            StatusNotifications,
            "IF(batch_id < 5, 0, 1)",
            streams_sql.STREAM_STATUS_NOTICES,
        ),
    ],
    ids=["summary", "windows", "sessions", "fulfilment", "notices"],
)
def test_streams_recover_from_crashes(
    spark, odd_dir, folder, stream_class, cut, definition
):
    stream = replay_with_restarts(spark, odd_dir, folder, stream_class, cut)
    assert_matches_sql(stream.read(), odd_dir, definition)


@pytest.mark.usefixtures("crash_after_each_commit")
def test_routes_changes_to_late_or_main_table_despite_crashes(spark, odd_dir, folder):
    stream = replay_with_restarts(spark, odd_dir, folder, LateChangeRouter, "batch_id")
    late_sql = f"SELECT change_id FROM ({streams_sql.STREAM_LATE_CHANGES})"
    assert_matches_sql(stream.late.read().select("change_id"), odd_dir, late_sql)
    main_sql = f"SELECT change_id FROM order_changes EXCEPT {late_sql}"
    assert_matches_sql(stream.main.read().select("change_id"), odd_dir, main_sql)


def test_deduplication_state_persists_across_restarts(spark, odd_dir, folder):
    replay = ChunkedReplay(
        read_table(spark, odd_dir, "order_messages"),
        ARBITRARY_SPLIT_EXPR,
        folder / "feed",
    )
    deduplicated_df = deduplicate_payloads(replay.stream())
    StreamJob.to_folder(
        deduplicated_df, folder / "passed", folder / "checkpoint"
    ).drain_each(replay)
    assert_matches_sql(
        spark.read.parquet(str(folder / "passed")).select("msg_value"),
        odd_dir,
        "SELECT DISTINCT msg_value FROM order_messages WHERE msg_value IS NOT NULL",
    )

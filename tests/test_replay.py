"""Tests for replaying stored rows as a stream."""

import pytest

from freshet.plans.topics import topic_archive
from freshet.sources.replay import ChunkedReplay, stream_table
from freshet.sources.tables import read_changes, table_path
from freshet.streaming.job import StreamJob


def make_recording_job(stream_df, folder):
    """Return a job and the list in which it records each micro-batch's batch_id values."""
    batches = []

    def record_batch_ids(batch_df, _):
        batches.append([row.batch_id for row in batch_df.select("batch_id").collect()])

    return (
        StreamJob.for_each_batch(stream_df, record_batch_ids, folder / "checkpoint"),
        batches,
    )


@pytest.mark.parametrize("layout", ["one file", "many files", "partitioned"])
def test_stream_table_emits_multiple_batches_and_copies_only_when_needed(
    spark, odd_dir, folder, layout
):
    changes_df = read_changes(spark, odd_dir)
    data_dir = odd_dir
    if layout != "one file":
        data_dir = str(folder)
        partition_columns = ["batch_id"] if layout == "partitioned" else []
        writer = changes_df.repartition(7).write.partitionBy(partition_columns)
        writer.parquet(table_path(data_dir, "order_changes"))
    job, batches = make_recording_job(
        stream_table(spark, data_dir, "order_changes", folder / "copy"), folder
    )
    job.drain()
    assert len(batches) >= 3
    assert sorted(sum(batches, [])) == sorted(
        row.batch_id for row in changes_df.collect()
    )
    assert (folder / "copy").exists() == (layout == "one file")


@pytest.mark.parametrize("files", [1, 3, 40])
def test_stream_table_respects_batch_cap_for_any_file_count(
    spark, odd_dir, folder, files
):
    changes_df = read_changes(spark, odd_dir)
    changes_df.repartition(files).write.parquet(table_path(folder, "order_changes"))
    stream_df = stream_table(
        spark, str(folder), "order_changes", folder / "copy", batch_cap=160
    )
    job, batches = make_recording_job(stream_df, folder)
    job.drain()
    assert (
        sum(map(len, batches)) == changes_df.count() and max(map(len, batches)) <= 160
    )


def test_replay_emits_one_micro_batch_per_chunk_in_numeric_order(
    spark, odd_dir, folder
):
    replay = ChunkedReplay(
        read_changes(spark, odd_dir).repartition(3), "batch_id", folder
    )
    job, batches = make_recording_job(replay.stream(), folder)
    job.drain_each(replay)
    assert [set(ids) for ids in batches] == [{-1}, {2}, {10}, {11}]

"""Message offset analysis: gaps, consumer lag, partition load and backlog batch planning.

Topic partitions can be heavily skewed, with one holding a third of all messages. Offsets within a
partition are distinct integers, so a block of consecutive offsets has a bounded size, and the work
is split by those blocks.
"""

import heapq
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from freshet.functions.text import decode_utf8
from freshet.operators.grouping import latest, summarize
from freshet.operators.sequences import (
    Sequences,
    group_sum,
    previous_non_null,
    running_sum,
)

PARTITION = ["topic", "msg_partition"]
CONSUMER_KEY = ["group_name", *PARTITION]

BLOCK_BITS = 14


class DataLossError(RuntimeError):
    """Raised when offsets are missing from a topic partition."""


def _block_id(offset_col: str, block_bits: int) -> str:
    return f"shiftright({offset_col}, {block_bits})"


def _distinct_offsets(messages: DataFrame) -> DataFrame:
    return messages.selectExpr(*PARTITION, "msg_offset", "msg_time").distinct()


def _offset_sequences(
    offsets: DataFrame, keys: list[str], block_bits: int
) -> Sequences:
    block_expr = _block_id("msg_offset", block_bits)
    return Sequences.in_chunks(
        offsets, keys, ["msg_offset"], block_expr, null_keys=False
    )


def get_latest_commits(commits: DataFrame) -> DataFrame:
    """Return the latest commit per consumer group and partition, even if it rewound the offset."""
    return latest(commits, CONSUMER_KEY, ["commit_time", "commit_id"])


def find_offset_gaps(
    messages: DataFrame, fail_on_data_loss: bool = False, block_bits: int = BLOCK_BITS
) -> DataFrame:
    """Return the offset ranges missing between consecutive messages in each partition."""
    sequences = _offset_sequences(_distinct_offsets(messages), PARTITION, block_bits)
    gaps = (
        sequences.annotate(before=previous_non_null("struct(msg_offset, msg_time)"))
        .rows()
        .where("msg_offset - before.msg_offset > 1")
        .selectExpr(
            *PARTITION,
            "before.msg_offset + 1 AS first_missing",
            "msg_offset - 1 AS last_missing",
            "msg_offset - before.msg_offset - 1 AS missing",
            "before.msg_time AS time_before",
            "msg_time AS time_after",
        )
    )
    if fail_on_data_loss and (gap := gaps.first()):
        raise DataLossError(
            f"{gap.topic} partition {gap.msg_partition} lacks "
            f"offsets {gap.first_missing} to {gap.last_missing}"
        )
    return gaps


def compute_consumer_lag(
    commits: DataFrame, messages: DataFrame, block_bits: int = BLOCK_BITS
) -> DataFrame:
    """Compute each consumer group's lag per partition, and whether it can resume from its offset.

    To avoid a fan-out of messages by consumer groups, each group is joined to one summary row per
    block, and to individual messages only in the block containing its committed offset.
    """
    consumers = get_latest_commits(commits).selectExpr(
        *CONSUMER_KEY,
        "next_offset AS committed_offset",
        f"{_block_id('next_offset', block_bits)} AS own_block",
    )
    offsets = _distinct_offsets(messages).selectExpr(
        "*", f"{_block_id('msg_offset', block_bits)} AS block"
    )
    block_stats = summarize(
        offsets,
        [*PARTITION, "block"],
        "count(*) AS messages",
        "min(msg_time) AS oldest",
        "min(msg_offset) AS first_offset",
        "max(msg_offset) AS last_offset",
    )
    later_blocks_lag = consumers.join(block_stats, PARTITION, "left").selectExpr(
        *CONSUMER_KEY,
        "committed_offset",
        "IF(block > own_block, messages, 0) AS unread",
        "IF(block > own_block, oldest, NULL) AS oldest",
        "first_offset",
        "last_offset",
    )
    current_block_lag = (
        offsets.join(
            consumers.withColumnRenamed("own_block", "block"), [*PARTITION, "block"]
        )
        .where("msg_offset >= committed_offset")
        .selectExpr(
            *CONSUMER_KEY, "committed_offset", "1L AS unread", "msg_time AS oldest"
        )
    )
    return summarize(
        later_blocks_lag.unionByName(current_block_lag, allowMissingColumns=True),
        [*CONSUMER_KEY, "committed_offset"],
        "max(last_offset) + 1 AS end_offset",
        "sum(unread) AS unread",
        "min(oldest) AS oldest_unread",
        """CASE
            WHEN min(first_offset) IS NULL THEN 'empty'
            WHEN committed_offset < min(first_offset) THEN 'expired'
            WHEN committed_offset > max(last_offset) + 1 THEN 'ahead'
            ELSE 'ok'
        END AS position_state""",
    )


def compute_partition_load(messages: DataFrame) -> DataFrame:
    """Compute each partition's message, byte and key counts, hottest key and relative load."""
    message_sizes = messages.selectExpr(
        *PARTITION,
        "msg_offset",
        "msg_key",
        "coalesce(length(msg_value), 0) AS value_bytes",
    ).distinct()
    per_key = summarize(
        message_sizes,
        [*PARTITION, "msg_key"],
        "count(*) AS sent",
        "sum(value_bytes) AS value_bytes",
    )
    top_key_expr = (
        "min_by(msg_key, struct(-sent, msg_key)) FILTER (WHERE msg_key IS NOT NULL)"
    )
    return summarize(
        per_key,
        PARTITION,
        "sum(sent) AS messages",
        "sum(IF(msg_key IS NULL, sent, 0)) AS unkeyed",
        "count(msg_key) AS distinct_keys",
        "sum(value_bytes) AS value_bytes",
        f"{decode_utf8(top_key_expr)} AS top_key",
        "max(IF(msg_key IS NULL, 0, sent)) AS top_key_messages",
    ).selectExpr(
        "*", "messages / avg(messages) OVER (PARTITION BY topic) AS load_ratio"
    )


def find_multi_partition_keys(messages: DataFrame) -> DataFrame:
    """Return the keys found in multiple partitions of a topic, with a sorted partition list."""
    keyed = messages.where("msg_key IS NOT NULL")
    per_partition = summarize(
        keyed.select(*PARTITION, "msg_offset", "msg_key", "msg_time").distinct(),
        [*PARTITION, "msg_key"],
        "count(*) AS messages",
        "min(msg_time) AS first_seen",
        "max(msg_time) AS last_seen",
    )
    return summarize(
        per_partition,
        ["topic", "msg_key"],
        "count(*) AS partition_count",
        "sort_array(collect_list(msg_partition)) AS partitions",
        "sum(messages) AS messages",
        "min(first_seen) AS first_seen",
        "max(last_seen) AS last_seen",
    ).where("partition_count > 1")


def with_partition_row_number(
    messages: DataFrame, block_bits: int = BLOCK_BITS
) -> DataFrame:
    """Add `place`, the 1-based row number within each topic partition, ordered by offset."""
    return (
        _offset_sequences(messages, PARTITION, block_bits)
        .annotate(place=running_sum("1"))
        .rows()
    )


def count_admitted(backlog_sizes: Sequence[int], limit: int) -> list[int]:
    """Return per-partition counts of the first `limit` messages in `plan_backlog_batches` order."""
    total = sum(backlog_sizes)
    limit = min(limit, total)
    counts = [limit * size // total for size in backlog_sizes]
    heap = [(Fraction(counts[i] + 1, size), i) for i, size in enumerate(backlog_sizes)]
    heapq.heapify(heap)
    for _ in range(limit - sum(counts)):
        _, partition = heap[0]
        counts[partition] += 1
        heapq.heapreplace(
            heap, (Fraction(counts[partition] + 1, backlog_sizes[partition]), partition)
        )
    return counts


def plan_backlog_batches(
    messages: DataFrame, batch_cap: int, block_bits: int = BLOCK_BITS
) -> DataFrame:
    """Split one topic's backlog into batches of `batch_cap` that drain partitions proportionally.

    The i-th of a partition's n messages has progress i/n, and messages are ordered by progress,
    then partition. Returns the offset range for each batch and partition.
    """
    if batch_cap < 1:
        raise ValueError("batch_cap must be at least 1")
    backlog = messages.selectExpr("msg_partition", "msg_offset").distinct()
    sequences = _offset_sequences(backlog, ["msg_partition"], block_bits)
    numbered = sequences.annotate(i=running_sum("1"), n=group_sum("1"))

    # Doubles can't distinguish close fractions in large partitions; 26 decimal places always can.
    scaled_index = f"CAST(i AS DECIMAL(19, 0)) * {10**13}"
    progress = numbered.rows().selectExpr(
        "*",
        f"{scaled_index} DIV n AS coarse",
        f"({scaled_index} % n) * {10**13} DIV n AS fine",
    )
    # Progress is uniformly distributed by construction, so equal-width slices are balanced.
    slice_count = (messages.count() >> block_bits) + 1
    sliced = progress.selectExpr("*", f"coarse DIV {10**13 // slice_count} AS slice")
    slice_sizes = summarize(sliced, ["slice"], "count(*) AS size")
    cumulative_sizes = Sequences.in_chunks(
        slice_sizes, [], ["slice"], _block_id("slice", block_bits), null_keys=False
    )
    cumulative_sizes = cumulative_sizes.annotate(through=running_sum("size")).rows()
    rank_in_slice = (
        "row_number() OVER (PARTITION BY slice ORDER BY coarse, fine, msg_partition)"
    )
    return summarize(
        sliced.join(cumulative_sizes, "slice").selectExpr(
            "*", f"through - size + {rank_in_slice} AS turn"
        ),
        [f"(turn - 1) DIV {batch_cap} AS batch_no", "msg_partition"],
        "min(msg_offset) AS first_offset",
        "max(msg_offset) AS last_offset",
        "count(*) AS messages",
    )

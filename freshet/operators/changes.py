"""Standard views of the order change feed: current state, batches and timelines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from freshet.operators.grouping import latest
from freshet.operators.sequences import Sequences
from freshet.schemas import ORDER_FIELDS

# Sort key for an order's changes. The sequential `change_id` breaks timestamp ties.
CHANGE_PRECEDENCE = ("updated_time", "change_id")

# Sort key for merging changes with stored rows, which have no `change_id` and so lose ties.
MERGE_PRECEDENCE = (*CHANGE_PRECEDENCE, "category")

IS_VERSION = "(order_id IS NOT NULL AND updated_time IS NOT NULL)"


def get_current_orders(changes: DataFrame) -> DataFrame:
    """Return the latest change for each order. Unused columns are neither read nor shuffled."""
    return latest(
        changes.where("order_id IS NOT NULL"), ["order_id"], CHANGE_PRECEDENCE
    )


def get_latest_per_batch(changes: DataFrame) -> DataFrame:
    """Return the latest change per batch and order; null keys in a batch form a single group."""
    return latest(changes, ["batch_id", "order_id"], CHANGE_PRECEDENCE)


def merge_orders(existing: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert `changes` into `existing`, which lacks `change_id`, keeping each order's latest row."""
    combined = changes.selectExpr(*ORDER_FIELDS, "change_id").unionByName(
        existing, allowMissingColumns=True
    )
    return latest(
        combined.where("order_id IS NOT NULL"), ["order_id"], MERGE_PRECEDENCE
    )


def build_order_timelines(
    changes: DataFrame, columns: Sequence[str], where: str = "true"
) -> Sequences:
    """Return each order's deduplicated versions, from oldest to newest.

    Each version has `order_id`, `updated_time`, `change_id` and the `columns` expressions.
    """
    versions = changes.where(f"{IS_VERSION} AND {where}").selectExpr(
        "order_id", *CHANGE_PRECEDENCE, *columns
    )
    return Sequences.of_distinct(
        versions, ["order_id"], CHANGE_PRECEDENCE, at_most=changes.count()
    )


def collect_batch_ids(changes: DataFrame) -> list[int]:
    """Collect the distinct batch ids in ascending order, one per required commit."""
    return sorted(
        row.batch_id for row in changes.selectExpr("batch_id").distinct().collect()
    )


def split_batches(changes: DataFrame) -> list[tuple[int, DataFrame]]:
    """Split the feed into (batch id, DataFrame) pairs, oldest first.

    The filter is pushed down to the scan, so a feed stored in arrival order is read once in total.
    """
    return [
        (batch_id, changes.where(f"batch_id = {batch_id}"))
        for batch_id in collect_batch_ids(changes)
    ]

"""Tests for physical plan properties that determine job performance at scale."""

import re
from datetime import timedelta

import pytest

from freshet.operators.changes import get_current_orders
from freshet.operators.codec import decode
from freshet.plans import lookups, recovery, sales
from freshet.plans.tables import MERGED_ORDER_TABLE
from freshet.schemas import ORDER, ORDER_TOPIC
from freshet.sinks.spec import Batch
from freshet.sinks.table import Table
from freshet.sources.tables import read_changes, read_stored_orders, read_table
from freshet.streaming.event_log import EventLog


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_current_orders_applies_partial_window_limit_before_shuffle(
    spark, shop_dir, plan_of
):
    plan = plan_of(get_current_orders(read_changes(spark, shop_dir)))
    assert "row_number(), 1, Partial" in plan
    assert len(re.findall(r"\) Exchange", plan)) == 1


def test_reports_prune_unused_columns(spark, shop_dir, plan_of):
    [read_schema] = re.findall(
        r"ReadSchema: (.*)", plan_of(sales.cohort_retention(spark, shop_dir))
    )
    expected_columns = {
        "change_id",
        "order_id",
        "user_id",
        "order_date",
        "updated_time",
    }
    assert set(re.findall(r"(\w+):", read_schema)) == expected_columns


def test_filter_on_decoded_fields_does_not_reparse_json(spark, shop_dir, plan_of):
    decoded_df = decode(read_table(spark, shop_dir, "order_messages"), ORDER)
    plan = plan_of(decoded_df.where("order_id IS NOT NULL AND price > 0"))
    assert plan.count("from_json(") == 1 and "Exchange" not in plan


def test_top_k_recent_avoids_global_sort(spark, shop_dir, plan_of):
    plan = plan_of(lookups.top_k_recent(spark, shop_dir))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_table_read_uses_single_scan_with_partition_pruning(
    spark, shop_dir, folder, plan_of
):
    table = Table.ensure(spark, folder, MERGED_ORDER_TABLE)
    table.append(read_stored_orders(spark, shop_dir))
    table.upsert(read_changes(spark, shop_dir))
    plan = plan_of(table.read().where("category = 'Toys' AND order_id = 'A7'"))
    [partition_filters] = re.findall(r"PartitionFilters: (.*)", plan)
    [pushed_filters] = re.findall(r"PushedFilters: (.*)", plan)
    assert "category_partition" in partition_filters and "Toys" in partition_filters
    assert "EqualTo(order_id,A7)" in pushed_filters and "Exchange" not in plan


def test_replay_pushes_down_offset_filters(spark, shop_dir, plan_of):
    [pushed_filters] = re.findall(
        r"PushedFilters: (.*)", plan_of(recovery.offset_replay(spark, shop_dir))
    )
    assert (
        f"EqualTo(topic,{ORDER_TOPIC})" in pushed_filters
        and "GreaterThanOrEqual(msg_offset," in pushed_filters
    )


def test_event_log_lookup_prunes_files_by_period_and_bucket(spark, folder):
    hourly_timestamp_expr = "timestamp_seconds(id * 3600) AS updated_time"
    events_df = spark.range(2000).selectExpr("id % 50 AS user", hourly_timestamp_expr)
    event_log = EventLog(events_df, folder, "user", slot_length=timedelta(days=1))
    assert len(event_log.add(events_df, Batch("feed", 0)).inputFiles()) > 10
    slot_events_df = event_log.in_slots(spark.sql("SELECT 7L AS user, 2L AS slot"))
    assert len(slot_events_df.inputFiles()) == slot_events_df.count() == 1

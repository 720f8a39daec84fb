"""Tests for jobs not expressible in SQL, using brute force, exact decoding or error bounds."""

import hashlib
import json
import math
import time
from collections import Counter, defaultdict

import pytest

from freshet.functions.time import from_micros
from freshet.plans import (
    acceptance,
    estimates,
    lifecycle,
    messages,
    products,
    recovery,
    streams,
    tables,
    topics,
)
from freshet.plans.shared_sql import (
    VERSION_WINDOW,
    CURRENT_ORDERS,
    DECODED_MESSAGES,
    DISTINCT_CHANGES,
    LAST_COMMITS,
    LATEST_CHANGE_FIRST,
    STATUS,
    VERSIONS,
    first_row_per_key,
    to_utc_date,
)
from freshet.schemas import ORDER_FIELDS
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    run_duckdb_query,
)
from tests.feeds import parse_utc, message, to_json_dict, write_tables


def group_rows_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return groups


def test_encoded_changes_round_trip_through_json(spark, data_dir):
    encoded = collect_rows(messages.json_encode(spark, data_dir))
    changes = {
        row["change_id"]: row for row in run_duckdb_query(data_dir, DISTINCT_CHANGES)
    }
    assert sorted(row["change_id"] for row in encoded) == sorted(changes)
    for row in encoded:
        change = changes[row["change_id"]]
        if change["updated_time"] is not None:
            change["updated_time"] = from_micros(change["updated_time"])
        expected = {
            name: value
            for name, value in to_json_dict(change).items()
            if value is not None
        }
        assert json.loads(row["payload"]) == expected
        assert row["order_id"] == change["order_id"] and "\n" not in row["payload"]


def test_changes_are_published_in_order_exactly_once(spark, data_dir, tmp_path):
    topics.order_publish(spark, data_dir, str(tmp_path))
    published_df = topics.order_publish(spark, data_dir, str(tmp_path))
    assert_matches_sql(
        published_df.drop("msg_partition", "msg_offset"),
        data_dir,
        f"""SELECT change_id, order_id AS msg_key, order_status,
            to_timestamp(floor(epoch_us(updated_time) / 1e6)) AS updated_time
        FROM {DISTINCT_CHANGES}""",
    )
    rows = collect_rows(published_df)
    batch_by_change = {
        row["change_id"]: row["batch_id"]
        for row in run_duckdb_query(data_dir, DISTINCT_CHANGES)
    }
    partitions = group_rows_by(rows, "msg_partition")
    assert sorted(partitions) == list(range(8))
    for partition_rows in partitions.values():
        partition_rows.sort(
            key=lambda row: (batch_by_change[row["change_id"]], row["change_id"])
        )
        assert [row["msg_offset"] for row in partition_rows] == list(
            range(len(partition_rows))
        )
    for key, key_rows in group_rows_by(rows, "msg_key").items():
        assert key is None or len({row["msg_partition"] for row in key_rows}) == 1


def test_relayed_messages_are_keyed_by_order_id_and_sent_exactly_once(
    spark, data_dir, tmp_path
):
    for _ in range(2):
        relayed_df = recovery.order_topic_relay(
            spark, data_dir, str(tmp_path), group="order-ingest"
        )
    assert_matches_sql(
        relayed_df.drop("msg_partition", "msg_offset"),
        data_dir,
        f"""SELECT DISTINCT msg_partition AS source_partition, msg_offset AS source_offset,
            coalesce(order_id, TRY(decode(msg_key))) AS msg_key, sha256(msg_value) AS value_sha256
        FROM {DECODED_MESSAGES} JOIN {LAST_COMMITS} USING (topic, msg_partition)
        WHERE group_name = 'order-ingest' AND msg_offset >= next_offset""",
    )
    rows = collect_rows(relayed_df.orderBy("source_partition", "source_offset"))
    assert len(group_rows_by(rows, "msg_partition")) == 8
    for partition_rows in group_rows_by(rows, "msg_partition").values():
        assert [row["msg_offset"] for row in partition_rows] == list(
            range(len(partition_rows))
        )
    for key, key_rows in group_rows_by(rows, "msg_key").items():
        assert key is None or len({row["msg_partition"] for row in key_rows}) == 1


def test_compaction_preserves_rows_and_leaves_one_file_per_partition(spark, data_dir):
    assert_matches_sql(
        tables.table_compaction(spark, data_dir).drop("files_before"),
        data_dir,
        """SELECT category, count(*) AS row_count, count(DISTINCT change_id) AS changes,
            max(updated_time) AS last_update, CAST(1 AS BIGINT) AS files_after
        FROM order_changes GROUP BY category""",
    )


def test_stream_dedup_emits_each_payload_once_with_a_matching_offset(spark, data_dir):
    source_payloads = {
        (row["topic"], row["msg_partition"], row["msg_offset"]): row["msg_value"]
        for row in run_duckdb_query(
            data_dir, "FROM order_messages WHERE msg_value IS NOT NULL"
        )
        if row["topic"] in ("ODS_ORDER_LOG", "ODS_ORDER_RETRY")
    }
    deduplicated = collect_rows(streams.stream_dedup_messages(spark, data_dir))
    payloads = [
        source_payloads[row["topic"], row["msg_partition"], row["msg_offset"]]
        for row in deduplicated
    ]
    assert sorted(payloads) == sorted(set(source_payloads.values()))
    for row, payload in zip(deduplicated, payloads):
        assert row["value_sha256"] == hashlib.sha256(payload).hexdigest()
        assert row["value_bytes"] == len(payload)


def test_reads_during_ingest_see_consistent_snapshots(spark, data_dir):
    results = collect_rows(acceptance.read_during_ingest(spark, data_dir))
    requests = {
        row["lookup_id"]: row
        for row in run_duckdb_query(data_dir, "FROM order_lookups")
    }
    assert sorted(row["lookup_id"] for row in results) == sorted(requests)
    results_by_batch = group_rows_by(results, "through_batch_id")
    assert len(results_by_batch) > 1
    for batch_id, batch_results in results_by_batch.items():
        ingested_sql = f"(FROM order_changes WHERE batch_id <= {batch_id} AND order_id IS NOT NULL)"
        current_orders = run_duckdb_query(
            data_dir, first_row_per_key("order_id", LATEST_CHANGE_FIRST, ingested_sql)
        )
        snapshot = {row["order_id"]: row for row in current_orders}
        for result in batch_results:
            request = requests[result["lookup_id"]]
            kind, name = request["lookup_kind"], request["product_name"]
            order_ids = (
                set(request["order_ids"] or [])
                if kind == "count"
                else {request["order_id"]}
            )
            matches = [snapshot[order_id] for order_id in order_ids & snapshot.keys()]
            if kind == "integrity":
                matches = [
                    row
                    for row in matches
                    if name is not None and row["product_name"] == name
                ]
            status = (
                matches[0]["order_status"] if matches and kind == "status" else None
            )
            assert (result["order_count"], result["order_status"]) == (
                len(matches),
                status,
            )


def test_freshness_report_counts_all_messages_and_meets_wall_clock_deadline(
    spark, shop_dir
):
    report = collect_rows(acceptance.stream_freshness_report(spark, shop_dir))
    topic_messages = run_duckdb_query(
        shop_dir, "FROM order_messages WHERE topic = 'ODS_ORDER_LOG'"
    )
    assert sum(row["messages"] for row in report) == len(topic_messages)
    for row in report:
        assert row["orders_readable"] == row["orders"] > 0
        assert row["within_deadline"] and row["max_wait_seconds"] > 0
        assert row["messages_per_second"] == pytest.approx(
            row["messages"] / row["batch_seconds"]
        )


def test_freshness_report_skips_empty_triggers(spark, tmp_path):
    days = ["2025-06-02", "2025-06-09"]
    topic_messages = [
        message(offset, {"order_id": day}, msg_time=parse_utc(day))
        for offset, day in enumerate(days)
    ]
    data_dir = write_tables(tmp_path, order_messages=topic_messages)
    pause_seconds = 300
    start_time = time.monotonic()
    report_df = acceptance.stream_freshness_report(
        spark, data_dir, trigger_seconds=1, feed_rate=1 / pause_seconds
    )
    assert time.monotonic() - start_time < pause_seconds
    assert sorted(row[:4] for row in report_df.collect()) == [
        (0, 1, 1, 1),
        (1, 1, 1, 1),
    ]


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_counts = run_duckdb_query(
        data_dir,
        f"""SELECT category, CAST(date_trunc('week', {to_utc_date('updated_time')}) AS DATE) AS week,
            count(DISTINCT user_id) AS buyers, count(DISTINCT order_id) AS orders
        FROM order_changes WHERE updated_time IS NOT NULL GROUP BY category, ROLLUP (week)""",
    )
    rows = collect_rows(estimates.approx_distinct_buyers(spark, data_dir))
    approx_counts = {(row["category"], row["week_start"]): row for row in rows}
    assert len(rows) == len(exact_counts)
    for row in exact_counts:
        for column in ("buyers", "orders"):
            tolerance = max(0.05 * row[column], 2) if row[column] else 0
            assert (
                abs(approx_counts[row["category"], row["week"]][column] - row[column])
                <= tolerance
            )


def test_delay_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    daily_delays = run_duckdb_query(
        data_dir,
        f"""SELECT {to_utc_date('arrival_time')} AS day,
            list_sort(list((epoch_us(arrival_time) - epoch_us(updated_time)) / 1e6)) AS delays
        FROM order_changes WHERE updated_time IS NOT NULL GROUP BY day ORDER BY day""",
    )
    report = collect_rows(
        estimates.approx_arrival_delay(spark, data_dir).orderBy("arrival_date")
    )
    for row, expected in zip(report, daily_delays, strict=True):
        sorted_delays = expected["delays"]
        n = len(expected["delays"])
        assert (row["arrival_date"], row["deliveries"]) == (expected["day"], n)
        assert row["max_seconds"] == sorted_delays[-1]
        for percentile in (50, 95, 99):
            min_rank = max(math.floor((percentile - 0.5) / 100 * n), 1)
            max_rank = min(math.ceil((percentile + 0.5) / 100 * n) + 1, n)
            assert (
                sorted_delays[min_rank - 1]
                <= row[f"p{percentile}_seconds"]
                <= sorted_delays[max_rank - 1]
            )


def test_hot_keys_match_exact_counts_at_one_percent_threshold(spark, data_dir):
    assert_matches_sql(
        estimates.approx_hot_keys(spark, data_dir),
        data_dir,
        """SELECT field_name, key_value, count(*) AS estimated_rows
        FROM (UNPIVOT order_changes ON order_id, user_id, product_id
            INTO NAME field_name VALUE key_value)
        GROUP BY ALL HAVING 100 * count(*) >= (SELECT count(*) FROM order_changes)""",
    )


def test_key_membership_filter_is_compact_and_has_no_false_negatives(
    spark, large_shop_dir, tmp_path
):
    results = collect_rows(
        estimates.approx_key_presence(spark, large_shop_dir, str(tmp_path))
    )
    stored_ids = [
        row["order_id"]
        for row in run_duckdb_query(large_shop_dir, "FROM stored_orders")
    ]
    queried_ids = {
        row["order_id"]
        for row in run_duckdb_query(
            large_shop_dir, "SELECT order_id FROM order_changes"
        )
    }
    queried_ids.discard(None)
    assert sorted(row["order_id"] for row in results) == sorted(queried_ids)
    positive_ids = {row["order_id"] for row in results if row["maybe_stored"]}
    assert queried_ids.intersection(stored_ids) <= positive_ids
    assert len(positive_ids.difference(stored_ids)) <= 0.02 * len(
        queried_ids.difference(stored_ids)
    )
    assert sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) <= 4 * len(
        stored_ids
    )


def test_sample_contains_full_history_for_ten_percent_of_orders(spark, data_dir):
    sample = collect_rows(estimates.order_history_sample(spark, data_dir))
    sampled_ids = {row["order_id"] for row in sample}
    columns = ", ".join(["change_id", "batch_id", *ORDER_FIELDS])
    changes_sql = f"SELECT {columns} FROM {DISTINCT_CHANGES} WHERE order_id IS NOT NULL"
    changes = run_duckdb_query(data_dir, changes_sql)
    assert_same_rows(sample, [row for row in changes if row["order_id"] in sampled_ids])
    order_count = len({row["order_id"] for row in changes})
    assert abs(len(sampled_ids) - order_count / 10) <= 1.5 * math.sqrt(order_count)


def test_journey_rank_matches_reference_page_rank(spark, data_dir):
    orders = run_duckdb_query(
        data_dir,
        f"""FROM {CURRENT_ORDERS}
        WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND order_date IS NOT NULL
        ORDER BY order_date, order_id""",
    )
    edges = defaultdict(Counter)
    for user_orders in group_rows_by(orders, "user_id").values():
        for order, next_order in zip(user_orders, user_orders[1:]):
            if order["product_id"] != next_order["product_id"]:
                edges[order["product_id"]][next_order["product_id"]] += 1
    nodes = {row["product_id"] for row in orders}
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(20):
        dangling_mass = sum(
            score for node, score in scores.items() if node not in edges
        )
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for source, targets in edges.items():
            for target, weight in targets.items():
                contributions[target] += scores[source] * weight / targets.total()
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    expected = [{"product_id": node, "score": score} for node, score in scores.items()]
    assert_same_rows(
        collect_rows(products.product_journey_rank(spark, data_dir)), expected
    )


def test_completion_probabilities_match_fixed_point_iteration(spark, data_dir):
    transitions = run_duckdb_query(
        data_dir,
        f"""SELECT category, status, next, count(*) AS n FROM (
            SELECT category, {STATUS} AS status, lead(status) OVER {VERSION_WINDOW} AS next
            FROM {VERSIONS} WHERE status != '')
        WHERE status != next AND status NOT IN ('completed', 'cancelled') GROUP BY ALL""",
    )
    expected = []
    for category, category_transitions in group_rows_by(
        transitions, "category"
    ).items():
        transition_counts = {
            status: Counter({row["next"]: row["n"] for row in rows})
            for status, rows in group_rows_by(category_transitions, "status").items()
        }
        probabilities = defaultdict(float, completed=1.0)
        for _ in range(3000):
            for status, targets in transition_counts.items():
                probabilities[status] = (
                    sum(n * probabilities[target] for target, n in targets.items())
                    / targets.total()
                )
        expected += [
            dict(
                category=category,
                status=s,
                transitions=counts.total(),
                completion_chance=probabilities[s],
            )
            for s, counts in transition_counts.items()
        ]
    assert_same_rows(
        collect_rows(lifecycle.status_outcome_odds(spark, data_dir)), expected
    )

"""Tests for table writes, reads and maintenance."""

from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter

from freshet.runtime import scoped_settings
from freshet.schemas import INT, LONG, STRING, build_schema
from freshet.sinks import maintenance
from freshet.sinks.commits import ConcurrentWriteError
from freshet.sinks.spec import PART_COLUMN, Batch, TableSpec
from freshet.sinks.table import (
    TARGET_BUCKET_BYTES,
    BUCKETS_CONF_KEY,
    Table,
    WriteRequest,
    apply_writes,
    save,
)
from tests.feeds import parse_utc, frame

SCHEMA = build_schema(key=STRING, shelf=STRING, version=INT)
SPEC = TableSpec(
    SCHEMA, "shelf", keys=("key",), precedence=("version", "shelf"), buckets=1
)


@pytest.fixture
def table(spark, folder):
    return Table.ensure(spark, folder / "table", SPEC)


@pytest.fixture
def rows(spark):
    return lambda *values: frame(spark, list(values), SCHEMA)


def read_sorted_rows(table, version=None):
    return sorted((tuple(row) for row in table.read(version).collect()), key=repr)


def list_partition_files(table, partition_value):
    files = table.read().inputFiles()
    return sorted(
        file for file in files if f"/shelf_partition={partition_value}-" in file
    )


def test_ensure_creates_empty_table_and_preserves_existing_data(spark, table, rows):
    assert table.read().schema == SCHEMA and read_sorted_rows(table) == []
    table.append(rows(("a", "x", 1)))
    assert read_sorted_rows(Table.ensure(spark, table.path, SPEC)) == [("a", "x", 1)]
    with pytest.raises(ValueError, match="different table"):
        Table.ensure(spark, table.path, replace(SPEC, partition_by="key"))


def test_rejects_unknown_columns_missing_keys_and_missing_tables(
    spark, folder, table, rows
):
    with pytest.raises(ValueError, match="unknown columns"):
        TableSpec(SCHEMA, partition_by="aisle")
    with pytest.raises(ValueError, match="lack the key"):
        table.upsert(rows().drop("key"))
    with pytest.raises(FileNotFoundError):
        Table(spark, folder / "absent").read()


def test_overwrite_replaces_only_affected_partitions(table, rows):
    table.append(rows(("a", "x", 9), ("b", "y", 1), ("c", None, 1), ("d", "", 1)))
    untouched_files = list_partition_files(table, "y")
    table.overwrite_partitions(rows(("e", "x", 1), ("f", "", 1)))
    assert read_sorted_rows(table) == [
        ("b", "y", 1),
        ("c", None, 1),
        ("e", "x", 1),
        ("f", "", 1),
    ]
    assert list_partition_files(table, "y") == untouched_files


@pytest.mark.parametrize("longest", [64, 300])
def test_partition_values_round_trip(table, rows, longest):
    partition_values = [
        None,
        "",
        " ",
        "null",
        "007",
        "a/b%2F=é~-",
        "A",
        "a",
        "x" * longest,
    ]
    table.append(
        rows(*((str(n), value, 1) for n, value in enumerate(partition_values)))
    )
    assert [row[1] for row in read_sorted_rows(table)] == partition_values
    assert table.read().where("shelf IS NULL OR shelf = 'a'").count() == 2


def test_single_key_batch_reads_and_rewrites_one_bucket(spark, folder, rows):
    table = Table.ensure(spark, folder, replace(SPEC, buckets=8))
    table.upsert(rows(*((f"k{n}", "xyz"[n % 3], 1) for n in range(300))))
    assert len(table.refresh().cells) == 24
    assert len(table.lookup(rows(("k0", "x", 0))).inputFiles()) == 3

    for change, expected_file_count in ((("k0", "x", 2), 1), (("k0", "y", 3), 2)):
        files_before = set(table.read().inputFiles())
        table.upsert(rows(change))
        new_files = set(table.read().inputFiles()) - files_before
        assert (
            len(new_files) == expected_file_count
            and len({file.split("/")[-2] for file in new_files}) == 1
        )
        assert (
            table.lookup(rows(change)).collect() == [change]
            and table.read().count() == 300
        )


def test_bucket_count_scales_with_expected_size_unless_configured(spark, folder):
    def get_bucket_count(name, size_bytes, num_buckets=None):
        spec = replace(SPEC, buckets=num_buckets)
        return Table.ensure(
            spark, folder / name, spec, expected_bytes=size_bytes
        ).spec.buckets

    with scoped_settings(spark, {BUCKETS_CONF_KEY: ""}):
        assert (
            get_bucket_count("small", 0) == 1 and get_bucket_count("unknown", None) == 2
        )
        assert (
            get_bucket_count("large", 99 * TARGET_BUCKET_BYTES)
            == get_bucket_count("large", 0)
            == 100
        )
    with scoped_settings(spark, {BUCKETS_CONF_KEY: "5"}):
        assert (
            get_bucket_count("by_session", 99 * TARGET_BUCKET_BYTES) == 5
            and get_bucket_count("by_spec", 0, 7) == 7
        )


def test_upsert_moves_keys_ignores_stale_rows_and_preserves_other_partitions(
    table, rows
):
    table.append(
        rows(("a", "x", 1), ("b", "y", 5), ("c", "z", 1), ("c", "y", 1), (None, "z", 1))
    )
    untouched_files = list_partition_files(table, "z")
    table.upsert(rows(("a", "y", 2), ("b", "y", 4), ("d", None, None), (None, "z", 7)))
    expected = [("a", "y", 2), ("b", "y", 5), ("c", "y", 1), ("c", "z", 1)]
    expected += [("d", None, None), (None, "z", 1)]
    assert read_sorted_rows(table) == expected
    assert (
        list_partition_files(table, "x") == []
        and list_partition_files(table, "z") == untouched_files
    )


def test_upsert_is_partition_scoped_when_key_includes_partition_column(
    spark, folder, rows
):
    table = Table.ensure(spark, folder, replace(SPEC, keys=("key", "shelf")))
    table.append(rows(("a", "x", 1), ("a", "y", 1)))
    untouched_files = list_partition_files(table, "x")
    table.upsert(rows(("a", "y", 2)))
    assert read_sorted_rows(table) == [("a", "x", 1), ("a", "y", 2)]
    assert list_partition_files(table, "x") == untouched_files


_ROWS = st.tuples(
    st.sampled_from("abc"), st.sampled_from(["x", "y", ""]), st.integers(0, 3)
)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(batches=st.lists(st.lists(_ROWS, max_size=5), min_size=2, max_size=4))
def test_upserts_keep_latest_row_per_key_regardless_of_batching(
    spark, tmp_path_factory, batches
):
    table = Table.ensure(
        spark, str(tmp_path_factory.mktemp("table")), replace(SPEC, buckets=3)
    )
    apply_writes(
        WriteRequest(table, "upsert", frame(spark, batch, SCHEMA)) for batch in batches
    )
    rows_by_precedence = sorted(sum(batches, []), key=lambda row: (row[2], row[1]))
    assert read_sorted_rows(table) == sorted(
        {row[0]: row for row in rows_by_precedence}.values()
    )


_EXAMPLE_BATCHES = [
    [("a", "x", 2), ("a", "x", 1), ("b", "y", 4), (None, "x", 1)],
    [(None, "y", 1)],
    [("a", None, 3), ("c", "", None)],
    [("a", "x", 2), ("b", "z", 6)],
    [],
]


@pytest.fixture
def run(spark):
    values = [
        (*row, part) for part, batch in enumerate(_EXAMPLE_BATCHES) for row in batch
    ]
    batches = [Batch("feed", 0, part=part) for part in range(len(_EXAMPLE_BATCHES))]
    return frame(spark, values, build_schema(SCHEMA, **{PART_COLUMN: INT})), batches


def test_multi_batch_upsert_creates_same_versions_as_individual_upserts(
    spark, folder, table, rows, run
):
    multi_batch_table = Table.ensure(
        spark, folder / "together", replace(SPEC, buckets=2)
    )
    for target_table in (table, multi_batch_table):
        target_table.upsert(rows(("a", "y", 1), ("b", "x", 5), ("d", "z", 1)))
    with multi_batch_table.upserting(*run) as upsert:
        for batch in run[1]:
            upsert(batch)
            table.upsert(rows(*_EXAMPLE_BATCHES[batch.part]), batch)
            assert read_sorted_rows(
                Table(spark, multi_batch_table.path)
            ) == read_sorted_rows(table)
            assert multi_batch_table.refresh().number == table.refresh().number
    assert not multi_batch_table.refresh().unmerged


def test_interrupted_multi_batch_upsert_does_not_restore_superseded_rows(
    table, rows, run
):
    with table.upserting(*run) as upsert:
        for batch in run[1][:3]:
            upsert(batch)
    assert table.read(cells=table.cells_of(rows(("a", "x", 2)))).isEmpty()
    table.overwrite_partitions(rows(("e", None, 1)))
    assert read_sorted_rows(table) == [("b", "y", 4), ("c", "", None), ("e", None, 1)]


@pytest.mark.parametrize("mode", ["append", "overwrite_partitions", "upsert"])
def test_empty_and_replayed_batches_do_not_create_versions(table, rows, mode):
    write = getattr(table, mode)
    write(rows(), Batch("feed", 0))
    assert table.refresh().number == 0
    write(rows(("a", "x", 1)), Batch("feed", 1))
    write(rows(("a", "x", 2)), Batch("feed", 1))
    assert table.refresh().number == 1 and read_sorted_rows(table) == [("a", "x", 1)]
    write(rows(("b", "y", 1)), Batch("another feed", 0))
    assert len(read_sorted_rows(table)) == 2


def test_failed_write_commits_nothing_and_aborts_subsequent_writes(table, rows):
    failing_df = rows(("b", "x", 1)).selectExpr("raise_error('lost executor') AS key")
    batches = [rows(("a", "x", 1)), failing_df, rows(("c", "x", 1))]
    with pytest.raises(Exception, match="lost executor"):
        apply_writes(
            WriteRequest(table, "append", df, Batch("feed", n))
            for n, df in enumerate(batches)
        )
    assert read_sorted_rows(table) == [("a", "x", 1)] and table.refresh().applied == {
        "feed": [0, 0]
    }


def test_reads_are_snapshot_isolated(spark, table, rows):
    reader = Table(spark, table.path)
    table.append(rows(("a", "x", 1)))
    snapshot_df = reader.read()
    table.overwrite_partitions(rows(("b", "x", 1)))
    assert [row.key for row in snapshot_df.collect()] == ["a"]
    assert read_sorted_rows(reader) == [("b", "x", 1)]


def test_rejects_commit_on_stale_version(spark, table, rows):
    stale_version = table.refresh()
    Table(spark, table.path).append(rows(("a", "x", 1)))
    with pytest.raises(ConcurrentWriteError):
        table.commit(stale_version, "append", table.write_cells(rows(("b", "x", 1))))


def test_supports_time_travel_and_version_diffs(table, rows):
    table.upsert(
        rows(("a", "x", 1), ("b", "x", 1)), Batch("feed", 0, parse_utc("2025-01-01"))
    )
    table.upsert(
        rows(("a", "y", 2), ("c", "x", 1)), Batch("feed", 1, parse_utc("2025-01-02"))
    )
    v1 = table.version_as_of(parse_utc("2025-01-01"))
    v2 = table.refresh()
    assert read_sorted_rows(table, table.version_as_of(parse_utc("2024-12-31"))) == []
    assert read_sorted_rows(table, v1) == [("a", "x", 1), ("b", "x", 1)]
    for from_version, to_version, change_type in (
        (v1, v2, "insert"),
        (v2, v1, "delete"),
    ):
        changes_df = maintenance.diff_versions(table, from_version, to_version).select(
            "key", "change_type"
        )
        assert dict(changes_df.collect()) == {"a": "update", "c": change_type}


def test_added_columns_are_null_in_existing_rows(table, rows):
    table.upsert(rows(("a", "x", 1)))
    table.add_columns(build_schema(note=STRING))
    table.upsert(rows(("b", "x", 1)).selectExpr("*", "'new' AS note"))
    assert read_sorted_rows(table) == [("a", "x", 1, None), ("b", "x", 1, "new")]


def test_counters_accumulate_across_upserts(spark, folder, rows):
    spec = replace(SPEC, schema=build_schema(SCHEMA, seen=LONG), counters=("seen",))
    table = Table.ensure(spark, folder, spec)
    for version in range(7):
        table.upsert(
            rows(("a", "x", version), ("a", "x", 0)).selectExpr("*", "1 AS seen")
        )
    assert read_sorted_rows(table) == [("a", "x", 6, 14)]


def test_commit_marker_does_not_grow_with_append_count(table, rows):
    for version in range(6):
        table.append(rows(("a", "xy"[version % 2], version // 2)))
    assert sorted(table.refresh().cells.values()) == [[1, 5], [2, 6]]
    assert [row[2] for row in read_sorted_rows(table)] == [0, 1, 2, 0, 1, 2]
    assert table.last_written().collect() == [("a", "y", 2)]


def test_compaction_uses_target_file_size_and_is_idempotent(spark, table, rows):
    bulk_df = spark.range(20_000).selectExpr(
        "md5(string(id)) AS key", "'big' AS shelf", "id % 10 AS n"
    )
    apply_writes(
        WriteRequest(table, "append", bulk_df.where(f"n = {n}")) for n in range(10)
    )
    table.append(rows(("a", "small", 1), ("b", "single", 1)))
    table.append(rows(("a", "small", 1)))
    rows_before = read_sorted_rows(table)
    untouched_files = list_partition_files(table, "single")
    target_bytes = max(
        stats.size
        for stats in maintenance.get_file_stats(table, table.refresh()).collect()
    )
    target_bytes = target_bytes * 2 // 5

    compacted_version = maintenance.compact(table, target_bytes)
    file_counts = {
        partition: len(list_partition_files(table, partition))
        for partition in ("big", "small")
    }
    assert file_counts == {"big": 3, "small": 1} and len(table.read().inputFiles()) == 5
    assert (
        read_sorted_rows(table) == rows_before
        and list_partition_files(table, "single") == untouched_files
    )
    assert maintenance.compact(table, target_bytes) == compacted_version


def test_compaction_skips_sort_for_table_without_keys(
    spark, folder, rows, monkeypatch, capsys
):
    table = Table.ensure(spark, folder, TableSpec(SCHEMA, "shelf"))
    for version in range(2):
        table.append(rows(("a", "x", version), ("b", None, version)))
    rows_before = read_sorted_rows(table)
    original_parquet = DataFrameWriter.parquet
    writer_limits = []
    config_key = "spark.sql.maxConcurrentOutputFileWriters"

    def explain_and_write(writer, path):
        writer._df.explain()
        writer_limits.append(int(spark.conf.get(config_key)))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    maintenance.compact(table)
    assert "Sort" not in capsys.readouterr().out
    assert writer_limits == [2] and spark.conf.get(config_key) == "0"
    assert (
        read_sorted_rows(table) == rows_before and len(table.read().inputFiles()) == 2
    )


def test_repair_quarantines_superseded_and_blank_key_rows_idempotently(
    spark, folder, table, rows
):
    table.append(rows(("a", "x", 1), ("a", None, 2), (" ", "x", 1), ("b", "y", 1)))
    untouched_files = list_partition_files(table, "y")
    quarantine_spec = TableSpec(build_schema(SCHEMA, reason=STRING, kept_shelf=STRING))
    quarantine = Table.ensure(spark, folder / "quarantine", quarantine_spec)
    for _ in range(2):
        maintenance.repair(table, quarantine, key="key", version="version")
        assert read_sorted_rows(table) == [("a", None, 2), ("b", "y", 1)]
        assert read_sorted_rows(quarantine) == [
            (" ", "x", 1, "no_key", None),
            ("a", "x", 1, "superseded", None),
        ]
    assert list_partition_files(table, "y") == untouched_files


def test_save_overwrites_previous_result_even_with_empty_input(folder, rows):
    save(rows(("a", "x", 1)), folder)
    assert save(rows(("b", "y", 1)), folder).collect() == [("b", "y", 1)]
    assert save(rows(), folder).collect() == []

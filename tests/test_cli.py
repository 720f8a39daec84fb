"""Tests for the command-line interface."""

import pytest

from freshet.cli import jobs, main
from freshet.plans import ingest_sql
from freshet.schemas import ORDER_FIELDS
from freshet.sources.tables import table_path
from tests.compare import assert_matches_sql


def test_jobs_lists_every_job_with_description(capsys):
    main(["jobs"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines[::2]] == list(jobs())
    assert all(line.strip().endswith(".") for line in lines[1::2])


def test_run_applies_job_settings_and_writes_output(spark, odd_dir, tmp_path):
    output = str(tmp_path / "result")
    main(["run", "top_k_recent", odd_dir, "count=7", "--output", output])
    assert spark.read.parquet(output).count() == 7
    with pytest.raises(SystemExit, match="no setting size"):
        main(["run", "top_k_recent", odd_dir, "size=7"])


def test_ingest_then_compact_then_query(spark, odd_dir, tmp_path, capsys):
    table = str(tmp_path / "orders")
    output = str(tmp_path / "result")
    args_file = tmp_path / "ingest.args"
    args_file.write_text(
        f"--table={table}\n--name=sold\n--checkpoint={tmp_path / 'checkpoint'}\n"
    )
    topic_dir = table_path(odd_dir, "order_messages")
    main(
        [
            "ingest",
            f"@{args_file}",
            "--topic-folder",
            topic_dir,
            "--start",
            "earliest",
            "--drain",
        ]
    )
    main(["table", "compact", table])
    main(["table", "history", table])
    operations = [line.split("\t")[2] for line in capsys.readouterr().out.splitlines()]
    assert operations == ["create", "upsert"]

    statement = f"SELECT {', '.join(ORDER_FIELDS)} FROM orders"
    main(["sql", statement, f"orders={table}", "--output", output])
    assert_matches_sql(
        spark.read.parquet(output), odd_dir, ingest_sql.ORDER_STREAM_UPSERT
    )

    main(
        ["sql", statement.replace("FROM orders", "FROM sold"), "--output", f"{output}2"]
    )
    assert_matches_sql(
        spark.read.parquet(f"{output}2"), odd_dir, ingest_sql.ORDER_STREAM_UPSERT
    )
    main(
        [
            "run",
            "top_k_recent",
            odd_dir,
            "table=sold",
            "count=100000",
            "--output",
            f"{output}3",
        ]
    )
    assert spark.read.parquet(f"{output}3").count() == spark.table("sold").count()

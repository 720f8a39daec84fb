"""Tests for work directories, scoped settings and concurrent actions."""

import time
from types import SimpleNamespace

import pytest

from freshet.runtime import (
    CHECKPOINT_DIR,
    run_concurrently,
    scoped_settings,
    get_checkpoint_dir,
    resolve_work_dir,
)

CONFIG_KEY = "spark.sql.files.maxRecordsPerFile"


def make_fake_cluster_session(settings):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_cluster_requires_configured_checkpoint_dir():
    assert (
        get_checkpoint_dir(make_fake_cluster_session({CHECKPOINT_DIR: "/shared"}))
        == "/shared"
    )
    with pytest.raises(ValueError, match=CHECKPOINT_DIR):
        get_checkpoint_dir(make_fake_cluster_session({}))


def test_each_run_gets_unique_work_dir_under_checkpoint_dir(spark):
    work_dirs = {str(resolve_work_dir(spark)) for _ in range(2)}
    assert len(work_dirs) == 2
    assert all(work_dir.startswith(get_checkpoint_dir(spark)) for work_dir in work_dirs)


def test_overlapping_scopes_restore_setting_after_last_exit(spark):
    first_scope, second_scope = (
        scoped_settings(spark, {CONFIG_KEY: "7"}) for _ in range(2)
    )
    first_scope.__enter__()
    with second_scope:
        first_scope.__exit__(None, None, None)
        assert spark.conf.get(CONFIG_KEY) == "7"
    assert spark.conf.get(CONFIG_KEY, None) is None


def test_nested_scope_overrides_setting_until_exit(spark):
    with scoped_settings(spark, {CONFIG_KEY: "7"}):
        with scoped_settings(spark, {CONFIG_KEY: "8"}):
            assert spark.conf.get(CONFIG_KEY) == "8"
        assert spark.conf.get(CONFIG_KEY) == "7"


def test_rejects_filesystem_without_atomic_renames(folder, monkeypatch):
    # The S3 bucket is fake; no connection is made.
    monkeypatch.setattr(type(folder), "qualified", lambda _: "s3a://bucket/table")
    with pytest.raises(OSError, match="atomic renames"):
        folder.write_note("note.json", 1)


def test_run_concurrently_preserves_input_order(spark):
    def return_after_delay(index):
        time.sleep(0.02 * (6 - index))
        return index

    assert list(run_concurrently(spark, return_after_delay, range(6))) == list(range(6))

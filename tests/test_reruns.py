"""Tests for resuming jobs in the same work directory and for their side outputs."""

import inspect

import pytest

from freshet.plans import tables, topics
from freshet.schemas import ORDER_TOPIC
from freshet.sinks.table import Table
from tests import feeds
from tests.test_job_definitions import JOBS, get_job_definition

RESUMABLE_JOBS = [
    name
    for name, job in JOBS.items()
    if get_job_definition(name) and "work_dir" in inspect.signature(job).parameters
]


@pytest.fixture(scope="module")
def another_odd_dir(tmp_path_factory):
    return feeds.write_tables(
        tmp_path_factory.mktemp("odd"), **feeds.make_edge_case_tables(seed=2)
    )


def test_consumer_keeps_initial_starting_offsets_on_rerun(spark, odd_dir, folder):
    offsets_past_end = {ORDER_TOPIC: {0: 2**50, 1: 2**50}}
    for starting_offsets in (offsets_past_end, "earliest"):
        consumed_df = topics.subscribe_from_latest(
            spark, odd_dir, str(folder), starting_offsets
        )
        assert {row.msg_partition for row in consumed_df.collect()} == {11}

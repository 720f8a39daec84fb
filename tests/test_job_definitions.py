"""Tests that every job matches its reference SQL, if it has any, and handles empty input."""

import importlib
import importlib.util
from functools import partial

import pytest

from freshet.cli import jobs
from freshet.operators.skew import SMALL_INPUT_SETTING
from tests.compare import assert_matches_sql

JOBS = jobs()


def get_job_definition(name: str) -> str | None:
    module_name = f"{JOBS[name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), name.upper(), None)


JOBS_WITH_DEFINITIONS = [name for name in JOBS if get_job_definition(name)]


def check(spark, data_dir, name):
    result_df = JOBS[name](spark, data_dir)
    if get_job_definition(name):
        assert_matches_sql(result_df, data_dir, get_job_definition(name))
    else:
        assert result_df.collect() == []


@pytest.fixture(scope="module")
def splitting_spark(spark):
    """Return a session that treats small inputs as large, so hot keys are salted and chunked."""
    session = spark.newSession()
    session.conf.set(SMALL_INPUT_SETTING, "0")
    return session


@pytest.mark.parametrize("name", JOBS_WITH_DEFINITIONS)
def test_job_matches_sql_on_shop_data(spark, shop_dir, side_by_side, name):
    side_by_side(partial(check, spark, shop_dir))


@pytest.mark.parametrize("name", JOBS_WITH_DEFINITIONS)
def test_job_matches_sql_on_edge_cases_with_skew_handling(
    splitting_spark, odd_dir, side_by_side, name
):
    side_by_side(partial(check, splitting_spark, odd_dir))


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(spark, empty_dir, side_by_side, name):
    side_by_side(partial(check, spark, empty_dir))

"""Test that every job with a reference SQL query returns exactly the same result as that query."""

from __future__ import annotations

import pytest

from pitchlake.jobs import discover_jobs
from pitchlake.plain_sql import load_job_sql
from tests.compare import assert_same_table, sql_result

parametrize_sql_jobs = pytest.mark.parametrize(
    "job", [job for job in discover_jobs().values() if load_job_sql(job)]
)


@parametrize_sql_jobs
def test_matches_sql_on_sample_data(spark, sample_dir, job):
    assert_same_table(
        job(spark, sample_dir).toArrow(), sql_result(load_job_sql(job), sample_dir)
    )


@parametrize_sql_jobs
def test_matches_sql_on_edge_cases_with_split_keys_and_non_default_time_zone(
    spark, awkward_dir, settings, split_small_keys, job
):
    settings({"spark.sql.session.timeZone": "Pacific/Auckland"})
    expected = sql_result(load_job_sql(job), awkward_dir)
    assert expected.num_rows, "two empty results would prove nothing"
    assert_same_table(job(spark, awkward_dir).toArrow(), expected)

"""Test that every deterministic built-in job matches its reference SQL on the sample and edge-case datasets."""

from __future__ import annotations

from importlib import import_module
from importlib.util import find_spec

import pytest

from keyload.queries.listing import discover_jobs
from tests.support import assert_same_rows, run_sql

DOUBLE_SUM_COLUMNS = ("abs_sum", "ring_share")


def iter_jobs_with_sql():
    for name, job in discover_jobs().items():
        sql_module_name = f"{job.__module__}_sql"
        if find_spec(sql_module_name) and (
            sql := getattr(import_module(sql_module_name), name.upper(), None)
        ):
            yield pytest.param(job, sql, id=name)


@pytest.mark.usefixtures("all_code_is_compiled")
@pytest.mark.parametrize(("job", "sql"), list(iter_jobs_with_sql()))
def test_job_matches_reference_sql(spark, data_dir, job, sql):
    assert_same_rows(job(spark, data_dir), run_sql(data_dir, sql), DOUBLE_SUM_COLUMNS)

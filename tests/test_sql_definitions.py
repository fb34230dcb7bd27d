"""Check that every job fully expressible in SQL matches its reference query, including on edge-case rows."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from barloom.cli import discover_jobs
from tests.support import assert_same_rows, run_sql

SQL_DEFINITION_CASES = [
    pytest.param(job, sql, id=name)
    for name, job in discover_jobs().items()
    if find_spec(f"{job.__module__}_sql")
    and (sql := getattr(import_module(f"{job.__module__}_sql"), name.upper(), None))
]


def test_sql_definitions_are_discovered():
    assert len(SQL_DEFINITION_CASES) >= 64


@pytest.mark.parametrize(("job", "sql"), SQL_DEFINITION_CASES)
def test_job_matches_reference_sql(outcome, market, job, sql):
    expected = run_sql(market, sql)
    assert len(expected) > 0
    assert_same_rows(outcome(job).table, expected)

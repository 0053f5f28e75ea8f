"""Each job with a DuckDB check statement returns exactly what the statement returns,
on the smallest tables and on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import duckdb
import pytest

from meterwise.checksql import check_sql
from meterwise.cli import JOBS
from meterwise.sources.schemas import RAW_TABLES

from .conftest import same_rows

CHECKED = sorted(check_sql())


def job(name):
    """The job a statement checks; gates that stop a run are checked through their report form."""
    return JOBS.get(f"{name}_report", JOBS[name])


def duck(folder: str):
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", CHECKED)
def test_matches_check_sql_small(spark, small_dir, name):
    got = job(name)(spark, small_dir).collect()
    want = duck(small_dir).execute(check_sql()[name]).fetchall()
    assert same_rows(got, want)


ODD_CHECKED = CHECKED


@pytest.mark.parametrize("name", ODD_CHECKED)
def test_matches_check_sql_odd(spark, odd_dir, name):
    got = job(name)(spark, odd_dir).collect()
    want = duck(odd_dir).execute(check_sql()[name]).fetchall()
    assert same_rows(got, want)


def test_every_check_names_a_job():
    assert set(CHECKED) <= set(JOBS)

"""Every job that has reference SQL returns the same rows as DuckDB running that SQL."""

import duckdb
import pytest

from tidewater.plans import lines, messages, partials, sensors
from tidewater.plans.compare import same_rows
from tidewater.plans.reference import jobs_with_reference_sql, reference_sql
from tidewater.schemas import TABLES

MODULES = (sensors, lines, partials, messages)


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.fixture(scope="module")
def duck(data_dir):
    def connect(folder):
        con = duckdb.connect()
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
        return con

    return connect


@pytest.mark.parametrize("name", jobs_with_reference_sql())
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_dir, duck, name, folder):
    root = f"{data_dir}/{folder}"
    got = [tuple(r) for r in job(name)(spark, root).collect()]
    expected = duck(root).execute(reference_sql(name)).fetchall()
    assert same_rows(got, expected) is None, same_rows(got, expected)

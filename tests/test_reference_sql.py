"""Each job against the DuckDB SQL that states its result, on the sf0.01 and odd tables."""

import os

import pytest

import frames
from wardqc.plans import jobs
from wardqc.plans.oracle import reference_sql
from wardqc.streaming import queries as streams

SQL = reference_sql()


def job(name):
    return getattr(jobs, name, None) or getattr(streams, name)


@pytest.fixture(scope="module")
def connections(data_root):
    return {d: frames.duck(os.path.join(data_root, d)) for d in ("sf0.01", "odd")}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_equals_reference_sql(spark, data_root, connections, name, folder):
    got = job(name)(spark, os.path.join(data_root, folder)).toPandas()
    want = connections[folder].execute(SQL[name]).df()
    frames.assert_same_rows(got, want)

"""Every job with reference SQL returns the same rows as DuckDB over the same tables.

Checked on the sf0.01 tables and on the small 'odd' copy, which holds nulls, repeated
rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from arari.plans import jobs
from arari.plans.sql import oracle_queries

from oracle import diff, duck

QUERIES = sorted(oracle_queries())
SCALES = ("sf0.01", "odd")


@pytest.fixture(scope="module", params=SCALES)
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    return folder, duck(folder)


@pytest.mark.parametrize("name", QUERIES)
def test_job_matches_reference_sql(spark, tables, name):
    folder, con = tables
    expected = con.execute(oracle_queries()[name]).fetchall()
    got = getattr(jobs, name)(spark, folder).collect()
    assert diff(got, expected) == []

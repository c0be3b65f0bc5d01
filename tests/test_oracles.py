"""Every query with an SQL statement of its result must equal it exactly.

The statements are independent DuckDB SQL over the same raw tables; rows are
compared as multisets after normalising timestamps to UTC.
"""

from __future__ import annotations

import pytest

from compare import diff, duckdb_rows
from ovenbird import jobs
from ovenbird.plans.sql import oracle_queries

ORACLES = oracle_queries()


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, name, folder):
    from conftest import data

    location = data(folder)
    df = getattr(jobs, name)(spark, location)
    cols, rows = duckdb_rows(location, ORACLES[name])
    assert list(df.columns) == list(cols)
    problem = diff(df.collect(), rows)
    assert not problem, problem

"""Each job with reference SQL returns exactly what DuckDB computes from the
same delivered tables, on the regular tables and on the odd ones (nulls,
repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from riskmart import runs
from riskmart.sql import oracle_queries

from table_comparison import as_bag, duck_views

QUERIES = sorted(oracle_queries())
ORDERED = {"bad_rate_curve", "head_rows"}


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_job_matches_reference_sql(spark, data_root, table_set, name):
    folder = data_root / table_set
    result = getattr(runs, name)(spark, str(folder))
    con = duck_views(folder)
    expected = con.execute(oracle_queries()[name])
    expected_columns = [d[0] for d in expected.description]
    expected_rows = expected.fetchall()
    got_rows = [tuple(r) for r in result.collect()]
    assert result.columns == expected_columns
    if name in ORDERED:
        assert as_bag(got_rows) == as_bag(expected_rows)
        assert [r[0] for r in got_rows] == [r[0] for r in expected_rows]
    else:
        assert as_bag(got_rows) == as_bag(expected_rows)

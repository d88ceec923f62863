"""Every query with a SQL statement of its result gives the same rows as DuckDB
running that statement over the same Parquet tables."""

from __future__ import annotations

import pytest

from statline import jobs
from statline.oracle import differences, duckdb_rows, multiset, oracle_queries

# Queries run by the library itself (streamed ones need landed files first).
NAMES = sorted(n for n in oracle_queries() if hasattr(jobs, n))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, data_root, name, folder):
    root = f"{data_root}/{folder}"
    cols, expected = duckdb_rows(oracle_queries()[name], root)
    df = getattr(jobs, name)(spark, root)
    assert df.columns == cols
    got = [tuple(r) for r in df.collect()]
    left, right = multiset(got), multiset(expected)
    assert left == right, differences(left, right)

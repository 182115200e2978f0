"""Each query with a DuckDB statement gives the same rows as that statement."""

from __future__ import annotations

import os

import pytest
from compare import diff, duckdb_rows

from starforge.plans import jobs
from starforge.plans.duckdb_sql import BY_QUERY

TABLES = ("user_records", "staged_posts", "warehouse_users", "warehouse_posts")


def _job(name):
    return getattr(jobs, f"{name}_job", None)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(n for n in BY_QUERY if _job(n) is not None))
def test_query_matches_duckdb(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    df = _job(name)(spark, data_dir)
    cols, expected = duckdb_rows(data_dir, BY_QUERY[name], TABLES)
    assert df.columns == cols
    extra, missing = diff([tuple(r) for r in df.collect()], expected)
    assert not extra and not missing, (list(extra)[:3], list(missing)[:3])

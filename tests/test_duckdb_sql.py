"""Each job with DuckDB SQL beside it must return exactly the rows DuckDB computes from the same tables.

The SQL states each result independently (DuckDB's own as-of joins, JSON and list
functions), on the regular test data and on the small odd data set with NULLs,
repeated rows and repeated keys.
"""

from __future__ import annotations

import duckdb
import pytest

from tests.compare import diff, rows_of_pandas, rows_of_spark
from ticktape.plans import catalog
from ticktape.plans.duckdb_sql import duckdb_sql

TABLES = ["feed_csv", "feed_json", "trades", "quotes", "job_tracker", "load_audits"]
SQL = duckdb_sql()


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.sql(sql).df()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb_sql(spark, name, folder):
    import os

    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = getattr(catalog, name)(spark, data_dir)
    want = duckdb_rows(data_dir, SQL[name])
    assert list(want.columns) == got.columns
    a, b = rows_of_spark(got, got.columns), rows_of_pandas(want, got.columns)
    assert a == b, diff(a, b)

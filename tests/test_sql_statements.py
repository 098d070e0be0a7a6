"""Each job against a plain SQL statement of its result, run with DuckDB on the same tables."""

import os

import duckdb
import pytest

from aerofeed.plans import index_jobs, pipeline
from aerofeed.plans.index_sql import INDEX_SQL
from aerofeed.plans.pipeline_sql import PIPELINE_SQL

from tests.rows import diff, same

JOBS = {**{n: getattr(index_jobs, n) for n in INDEX_SQL}, **{n: getattr(pipeline, n) for n in PIPELINE_SQL}}
SQL = {**INDEX_SQL, **PIPELINE_SQL}
TABLES = ("flight_index", "flight_messages", "feed_snapshots")


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql_statement(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    got = JOBS[name](spark, data_dir).collect()
    want = duck(data_dir, SQL[name])
    assert same(got, want), diff(got, want)

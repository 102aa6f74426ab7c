"""Every job with reference SQL returns what the SQL returns, on clean and on odd tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from tests.frames import assert_same_rows, python_rows, spark_rows
from tickframe.plans import batch
from tickframe.plans.sql import reference_sql

TABLES = ["quotes", "messages", "responses", "archive", "forecasts", "watchlist"]


def duck_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return python_rows(con.execute(sql).fetchall())


@pytest.mark.parametrize("name", sorted(reference_sql()))
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, name, which, request):
    folder = request.getfixturevalue(which)
    expected = duck_rows(folder, reference_sql()[name])
    actual = spark_rows(getattr(batch, name)(spark, folder))
    assert_same_rows(actual, expected, f"{name} on {os.path.basename(folder)}")

"""Every job with SQL gives the same rows on Spark and on DuckDB, on two data folders."""

from __future__ import annotations

import duckdb
import pytest

from tests.compare import assert_same_rows
from tests.conftest import data_folder
from turnstile.plans import reference_sql
from turnstile.plans.catalog import JOBS

RAW_TABLES = ("game_attendance", "media_articles", "search_interest")
FOLDERS = ("sf0.01", "odd")


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


NAMES = [n for n in reference_sql.available() if n in JOBS]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, name, folder):
    path = data_folder(folder)
    df = JOBS[name](spark, path)
    got = [tuple(r) for r in df.collect()]
    want = duck_rows(path, reference_sql.reference_sql(name))
    assert_same_rows(got, want, f"{name}@{folder}")

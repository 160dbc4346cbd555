"""Every job with an expected-rows SQL file returns the same rows as that SQL run in DuckDB."""

import os
from pathlib import Path

import pytest

from statefold.plans import jobs
from tests.conftest import assert_same_rows, duck

SQL_DIR = Path(jobs.__file__).resolve().parent / "sql"
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))
# Top-k queries can tie at the k-th place only on rows equal in both sort columns.
TOP_K = {"recent_top_k", "recent_after_merge"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_expected_sql(spark, data_dir, name, folder):
    sf_dir = os.path.join(data_dir, folder)
    df = getattr(jobs, name)(spark, sf_dir)
    sql = (SQL_DIR / f"{name}.sql").read_text()
    con = duck(sf_dir)
    if name in TOP_K:
        got = df.select("order_id", "updated_time").collect()
        exp = con.execute(f"SELECT order_id, updated_time FROM ({sql})").fetchall()
        assert [r[0] for r in got] == [r[0] for r in exp]
    else:
        assert_same_rows(df, con, sql)

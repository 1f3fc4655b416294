"""Every DuckDB statement gives the same rows in DuckDB as the query in Spark."""

from __future__ import annotations

import duckdb
import pytest

import compare
from ledgerline.plans import folder_jobs
from ledgerline.sql_statements import statements

TABLES = ["teams", "team_changes", "user_records", "logins", "submissions", "workbook_sheets", "sheet_rows", "ledger",
          "workbook_files"]
SQL = statements()


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    compare.register_tables(con, str(data_dir / "sf0.001"), TABLES)
    return con


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_duckdb_statement(spark, duck, data_dir, name):
    cols, got = compare.spark_rows(getattr(folder_jobs, name)(spark, str(data_dir / "sf0.001")))
    expected = compare.duck_rows(duck, SQL[name], cols)
    assert got == expected, compare.diff(got, expected)

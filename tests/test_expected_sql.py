"""Every report that SQL can state, checked against its DuckDB formulation,
on the regular tables and on the small copy full of nulls and repeats."""

from __future__ import annotations

import os

import pytest

from defectlens.plans import jobs
from defectlens.plans.expected_sql import sql_statements
from tests.conftest import data_root
from tests.helpers import diff, duckdb_rows, rows_of

STATEMENTS = sql_statements()


def _folder(kind: str) -> str:
    folder = f"{data_root()}/{kind}"
    if not os.path.isdir(folder):
        pytest.skip(f"no {kind} tables")
    return folder


@pytest.mark.parametrize("kind", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_report_matches_sql(spark, name, kind):
    folder = _folder(kind)
    df = getattr(jobs, name)(spark, folder)
    cols, expected = duckdb_rows(folder, STATEMENTS[name])
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = rows_of(df)
    assert got == expected, diff(got, expected)

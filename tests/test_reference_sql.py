"""Each query with reference SQL returns exactly what DuckDB computes from the raw tables."""

from __future__ import annotations

import decimal

import duckdb
import pytest

from tableharvest.plans import sql as reference_sql
from tableharvest.plans import reports

TABLES = ["crawl_responses", "workbook_responses", "run_logs", "stored_files", "hash_registry", "repo_texts"]


def _norm(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _sorted(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows),
                  key=lambda r: tuple((v is None, str(v)) for v in r))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = f"{data_root}/{request.param}"
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    yield folder, con
    con.close()


@pytest.mark.parametrize("name", reference_sql.names())
def test_query_matches_reference_sql(spark, tables, name):
    folder, con = tables
    df = getattr(reports, name)(spark, folder)
    result = con.execute(reference_sql.load(name))
    assert [c[0] for c in result.description] == df.columns
    assert _sorted(df.collect()) == _sorted(result.fetchall())

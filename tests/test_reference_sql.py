"""Each query with reference SQL returns the same rows as DuckDB running that SQL (sf0.01)."""

import datetime
import math
import os
from decimal import Decimal

import pytest

from formwright.plans import analytics, queries
from formwright.plans.reference_sql import REFERENCE_SQL, UNORDERED_COLUMNS_SQL

TABLES = ["form_cells", "form_sheets", "form_merges", "form_registry", "layout_profiles", "batch_lookup", "form_files"]


def _norm(v):
    if isinstance(v, Decimal):
        return format(v.normalize(), "f")
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (datetime.datetime, datetime.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    return path


@pytest.fixture(scope="module")
def duck(folder):
    duckdb = pytest.importorskip("duckdb")
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference_sql(spark, folder, duck, name):
    fn = getattr(queries, name, None) or getattr(analytics, name)
    df = fn(spark, folder)
    expected = duck.execute(REFERENCE_SQL[name])
    cols = [d[0] for d in expected.description]
    want = _rows(expected.fetchall())
    got = _rows(df.select(*cols).collect())
    assert len(got) == len(want)
    assert got == want


def test_unordered_columns_of_scanned_forms_match_reference_sql(spark, folder, duck):
    scanned = spark.read.parquet(f"{folder}/form_cells.parquet").select("workbook_id").distinct()
    expected = duck.execute(UNORDERED_COLUMNS_SQL)
    found = analytics.unordered_product_columns(spark, folder).join(scanned, "workbook_id", "left_semi")
    assert _rows(found.select(*[d[0] for d in expected.description]).collect()) == _rows(expected.fetchall())

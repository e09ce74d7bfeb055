"""Report workbooks, file saving, the upload stream and the current-lines merge."""

import datetime
import os
import tempfile

from pyspark.sql import functions as F

from formwright.plans.jobs import merge_current_lines
from formwright.plans.pipeline import LINE_COLUMNS
from tests.forms import ( WORKED_ID,
                         pipeline_for, worked_form)


def _worked(spark):
    cells, sheets, merges = worked_form()
    return pipeline_for(spark, [(WORKED_ID, "Regular", None)], cells, sheets, merges)


def _grid_rows(rows):
    width = max(max(ord(c) - 64 for c in cols) for cols in rows.values())
    return [[rows.get(r, {}).get(chr(64 + j)) for j in range(1, width + 1)] for r in range(1, max(rows) + 1)]


def test_merge_current_lines_order_independent(spark):
    base = _worked(spark).order_lines
    t0 = datetime.datetime(2026, 1, 1)

    def version(wid, key, v):
        return base.withColumn("workbook_id", F.lit(wid)).withColumn("form_key", F.lit(key)).withColumn(
            "version", F.lit(v).cast("int"))

    v1, v2, other = version("f/v1", "K", 1), version("f/v2", "K", 2), version("g/v1", None, 1)
    stepwise = tempfile.mkdtemp(prefix="formwright-current-") + "/t"
    for batch in (v1, other, v2, v2):
        merge_current_lines(spark, batch, stepwise)
    at_once = tempfile.mkdtemp(prefix="formwright-current-") + "/t"
    merge_current_lines(spark, v1.unionByName(v2).unionByName(other), at_once)
    a = sorted(tuple(r) for r in spark.read.parquet(stepwise).select(*LINE_COLUMNS, "version").collect())
    b = sorted(tuple(r) for r in spark.read.parquet(at_once).select(*LINE_COLUMNS, "version").collect())
    assert a == b
    assert {r[0] for r in a} == {"f/v2", "g/v1"}
    assert t0.year == 2026


def test_merge_keeps_keys_that_look_like_numbers(spark):
    base = _worked(spark).order_lines
    table = tempfile.mkdtemp(prefix="formwright-current-") + "/t"
    for n in (1, 3, 2):
        merge_current_lines(spark, base.withColumn("workbook_id", F.lit(f"f/v{n}")).withColumn(
            "form_key", F.lit("0012")).withColumn("version", F.lit(n)), table)
    assert {r.workbook_id for r in spark.read.parquet(table).select("workbook_id").collect()} == {"f/v3"}

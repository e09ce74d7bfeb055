"""Cells are by far the largest table: a query shuffles them once, however many steps read them."""

import contextlib
import io
import re

import pytest

from formwright.operators import ordering
from formwright.operators.grid import distinct_cells, fill_merged_cells, prepared_cells
from formwright.operators.lookup import scan_all_sheets
from tests.forms import CELL_SCHEMA, MERGE_SCHEMA, SHEET_SCHEMA, WORKED_ID, grid_rows, pipeline_for, worked_form


@pytest.fixture
def plain_plans(spark):
    """Plans as for tables too large to broadcast."""
    wanted = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def nodes(df):
    """Name and description of each step of the plan, leaves first."""
    with contextlib.redirect_stdout(io.StringIO()) as text:
        df.explain("formatted")
    return re.findall(r"^\(\d+\) (\w+)[^\n]*\n(.*?)(?=^\(\d+\) |\Z)", text.getvalue(), re.S | re.M)


def shuffles_of_cells(df):
    return [text for name, text in nodes(df) if name == "Exchange" and re.search(r"Input.*\b(value|cell)#", text)]


def tables(spark):
    cells = spark.createDataFrame(grid_rows("w", 1, {1: {"A": "Name"}, 2: {"A": "x", "B": "y"}}), CELL_SCHEMA)
    return cells, spark.createDataFrame([("w", 1, 1, 2, 3, 1, 1)], MERGE_SCHEMA)


def test_merge_filling_shuffles_the_cells_once(spark, plain_plans):
    cells, merges = tables(spark)
    for filled in (fill_merged_cells(cells, merges), prepared_cells(cells, merges)):
        assert len(shuffles_of_cells(filled)) == 1
        assert sorted((r["row_no"], r["col_no"], r["value"]) for r in filled.collect()) == [
            (1, 1, "Name"), (2, 1, "x"), (2, 2, "y"), (3, 1, "x")]


def test_headed_sheets_shuffle_the_values_once(spark, plain_plans):
    cells, _ = tables(spark)
    sheets = spark.createDataFrame([("w", "w", 1, "S", True)], SHEET_SCHEMA)
    read = scan_all_sheets(sheets, cells.union(cells))
    assert len(shuffles_of_cells(read)) == 1
    assert [(r["row_no"], r["column_name"], r["value"]) for r in read.collect()] == [(2, "Name", "x")]


def test_repeated_cells_are_folded_after_the_shuffle(spark, plain_plans):
    cells, _ = tables(spark)
    steps = [name for name, _ in nodes(distinct_cells(cells))]
    assert "Exchange" in steps and not any("Aggregate" in name for name in steps[:steps.index("Exchange")])


def test_facts_of_a_form_meet_its_rows_where_they_are(spark, plain_plans):
    p = pipeline_for(spark, [(WORKED_ID, "Regular", None)], *worked_form())
    for rows in (p.body_rows, p.rows_of(p.forms.select("workbook_id"))):
        steps = nodes(rows)
        assert "SortMergeJoin" in [name for name, _ in steps]
        assert not [text for name, text in steps if name == "Exchange" and "products#" in text]
        assert rows.count() > 0


def test_more_cells_are_dealt_to_more_tasks(spark, plain_plans, monkeypatch):
    monkeypatch.setattr(ordering, "TASK_ROWS", 1)
    cells, merges = tables(spark)
    cells = cells.union(cells).union(cells)
    sheets = spark.createDataFrame([("w", "w", 1, "S", True)], SHEET_SCHEMA)
    for read in (prepared_cells(cells, merges), distinct_cells(cells), scan_all_sheets(sheets, cells)):
        dealt = [text for text in shuffles_of_cells(read) if "REPARTITION_BY_NUM" in text]
        assert [re.search(r", (\d+)\), REPARTITION_BY_NUM", text)[1] for text in dealt] == [str(cells.count())]


def test_staged_rows_stay_in_as_many_parts(spark, monkeypatch):
    monkeypatch.setattr(ordering, "TASK_ROWS", 10)
    p = pipeline_for(spark, [(WORKED_ID, "Regular", None)], *worked_form())
    assert p.tasks > int(spark.conf.get("spark.sql.shuffle.partitions"))
    for rows in (p.sheet_rows, p.row_facts, p.kept_rows):
        with contextlib.redirect_stdout(io.StringIO()) as text:
            rows.groupBy("workbook_id", "row_block").count().explain("formatted")
        assert f"out of {p.tasks}" in text.getvalue() and "Exchange" not in text.getvalue()

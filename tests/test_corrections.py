"""Reports on what to correct or buy, on rows made up for the test."""

import random
import statistics
from decimal import Decimal

import pytest

from formwright.plans.corrections import compare_hidden_sheets, exact_medians, mismatch_causes
from formwright.plans.profile_matching import match_profiles
from tests.forms import (CELL_SCHEMA, FORM_SCHEMA, MERGE_SCHEMA, PROFILE_SCHEMA, REGULAR, SEASONAL, SEASONAL_ID,
                         SHEET_SCHEMA, WORKED_ID, grid_rows, merge_rows, seasonal_form, worked_form)

D = Decimal


def test_each_mismatch_gets_the_first_cause_that_holds(spark):
    checks = spark.createDataFrame([
        ("w", 1, "A", D(8), D(4), False), ("w", 2, "B", D(8), None, False), ("w", 3, "C", D(10), D(5), False),
        ("w", 4, "D", D(7), D(6), False), ("w", 5, "E", D(9), D(9), True), ("w", 6, "F", D(9), D(3), False)],
        "workbook_id string, product_col int, product string, main_qty decimal(18,6), summary_qty decimal(18,6), matches boolean")
    cells = spark.createDataFrame([
        ("w", 1, "4", D(4), False), ("w", 1, "4", D(4), True), ("w", 4, "5d", D(0), False), ("w", 4, "tbc", D(0), True),
        ("w", 6, "6", D(6), False), ("w", 6, "3", D(3), True)],
        "workbook_id string, product_col int, raw string, qty decimal(18,6), from_merge boolean")
    found = {r["product_col"]: (r["cause"], r["merged_qty"], r["n_text"]) for r in mismatch_causes(checks, cells).collect()}
    assert found == {1: ("merged", 4, 0), 2: ("no_number", 0, 0), 3: ("subtotals", 0, 0), 4: ("other", 0, 2),
                     6: ("subtotals", 3, 0)}


def test_medians_are_exact(spark):
    draw = random.Random(4)
    values = {f"p{k}": [D(draw.choice([1, 2, 3, 7, 100, 5000])) / draw.choice([1, 2, 1000]) for _ in range(draw.choice([1, 2, 5, 40, 401]))]
              for k in range(30)}
    rows = spark.createDataFrame([(k, v) for k, some in values.items() for v in some], "product string, qty decimal(18,6)")
    found = {r["product"]: r["median"] for r in exact_medians(rows, "product", "qty").collect()}
    assert found == {k: statistics.median(some) for k, some in values.items()}


def test_hidden_first_sheets_are_compared_by_position(spark):
    cells, sheets = [], []
    for book, visible, hidden in (("same", False, {1: {"A": " x ", "B": "NA"}}), ("stale", False, {1: {"A": "y", "C": "z"}, 3: {"A": "old"}}),
                                  ("shown", True, {1: {"A": "y"}})):
        cells += grid_rows(book, 1, hidden) + grid_rows(book, 3, {1: {"A": "x"}, 2: {"A": "new"}} if book == "stale" else {1: {"A": "x"}})
        sheets += [(book, book, 1, "Old", visible), (book, book, 3, "Spring", True)]
    chosen = spark.createDataFrame([(book, 3, "Spring") for book in ("same", "stale", "shown")],
                                   "workbook_id string, sheet_no int, sheet_name string")
    found = compare_hidden_sheets(chosen, spark.createDataFrame(sheets, SHEET_SCHEMA), spark.createDataFrame(cells, CELL_SCHEMA),
                                  spark.createDataFrame(merge_rows("stale", 1, ["C1:D1"]), MERGE_SCHEMA))
    # C1 fills D1 on the hidden sheet, so two positions there have no counterpart, and A3 is the third.
    assert [tuple(r) for r in found.collect()] == [("stale", "Old", "Spring", 1, 3, 1)]


@pytest.fixture(scope="module")
def forms():
    parts = [worked_form(), seasonal_form(), worked_form("forms/unregistered.xlsx"), ([], [("forms/hidden.xlsx", "h", 1, "Old", False)], [])]
    return [[row for part in parts for row in part[k]] for k in range(3)]


def test_every_profile_is_tried_on_every_form(spark, forms):
    cells, sheets, merges = forms
    registered = [(WORKED_ID, "Regular", None), (SEASONAL_ID, "Regular", None), ("forms/unregistered.xlsx", None, None),
                  ("forms/hidden.xlsx", "Lost", None)]
    # The third profile reads a sheet that only the worked forms have; a null profile name fits nothing.
    spring = ("Spring", *[None] * 7, "Spring", *[None] * 6)
    profiles = spark.createDataFrame([REGULAR, SEASONAL, spring], PROFILE_SCHEMA)
    found = match_profiles(spark.createDataFrame(registered, FORM_SCHEMA), spark.createDataFrame(sheets, SHEET_SCHEMA),
                           spark.createDataFrame(cells, CELL_SCHEMA), spark.createDataFrame(merges, MERGE_SCHEMA), profiles)
    assert sorted(map(tuple, found.collect())) == [
        ("forms/hidden.xlsx", "Lost", False, []), (SEASONAL_ID, "Regular", False, ["Seasonal"]),
        ("forms/unregistered.xlsx", None, True, ["Regular", "Spring"]), (WORKED_ID, "Regular", True, ["Regular", "Spring"])]

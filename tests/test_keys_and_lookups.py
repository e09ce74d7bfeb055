"""Any number of keys, lookups with any columns, repeated headers, large ranges and large reports (made-up forms)."""

import tempfile

from pyspark.sql import functions as F

from formwright.functions.colours import NO_FILL
from formwright.operators.grid import merged_grid
from formwright.sources.ooxml import decode
from tests.forms import (CELL_SCHEMA, LOOKUP_SCHEMA, MERGE_SCHEMA, REGULAR, WORKED_ID, grid_rows,
                         merge_rows, pipeline_for, worked_form)

FOUR_KEYS = ("Four", *REGULAR[1:12], ["COUNTRY NAME", "STORE NAME", "TYPE", "NO"], *REGULAR[13:])


def four_key_form(spark):
    cells, sheets, merges = worked_form()
    return pipeline_for(spark, [(WORKED_ID, "Four", None)], cells, sheets, merges, profiles=[FOUR_KEYS])


def test_columns_are_found_by_their_final_names(spark):
    # The second X is renamed X_1, so the key X_1 means that column and not the third.
    rows = {1: {"A": "X", "B": "X", "C": "X_1", "D": "Stand"}, 3: {"A": "a", "B": "b", "C": "c", "D": "2"}, 4: {"D": "Stand"},
            5: {"D": "2"}}
    profile = ("P", 0, 1, 3, 1, 0, 3, 1, "", "X", "X_1", "", ["X", "X_1"], ["Total:"], [])
    p = pipeline_for(spark, [("w", "P", None)], grid_rows("w", 1, rows), [("w", "w", 1, "S", True)], [], profiles=[profile])
    kept = p.kept_rows.collect()
    assert [(r["keys"], r["store"]) for r in kept] == [(["b", "b"], "b")]  # B overrides the country in A
    # A country column that is missing rejects the form, but the body is still found.
    lost = ("P", 0, 1, 3, 1, 0, 3, 1, "", "LAND", "X", "", ["X"], ["Total:"], [])
    p = pipeline_for(spark, [("w", "P", None)], grid_rows("w", 1, rows), [("w", "w", 1, "S", True)], [], profiles=[lost])
    assert [(r["body_start"], r["body_end"]) for r in p.body.collect()] == [(2, 3)]
    assert p.form_status.first()["reason"] == "missing_column"


def test_large_empty_ranges_are_not_expanded(spark):
    cells = spark.createDataFrame(grid_rows("w", 1, {5: {"B": "x", "C": "y"}, 900: {"B": None}}, {"B5": "FFFF0000"}), CELL_SCHEMA)
    # The first range covers the whole sheet and starts at an empty cell; it governs what the third would fill.
    ranges = [(1, 1048576, 1, 16384), (5, 5, 2, 2), (5, 6, 3, 3)]
    merges = spark.createDataFrame([("w", 1, i, *r) for i, r in enumerate(ranges, 1)], MERGE_SCHEMA)
    found = sorted((r["row_no"], r["col_no"], r["raw"], r["from_merge"], r["colour"]) for r in merged_grid(cells, merges).collect())
    assert [f[:2] for f in found] == [(5, 2), (5, 3), (900, 2)]
    assert all(not f[3] and f[4] == NO_FILL for f in found)

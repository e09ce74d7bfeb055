from decimal import Decimal

from tests.forms import WORKED_ID, pipeline_for, worked_form


def _worked(spark, **kw):
    cells, sheets, merges = worked_form()
    return pipeline_for(spark, [(WORKED_ID, "Regular", None)], cells, sheets, merges, **kw)


def test_worked_form_lines(spark):
    p = _worked(spark)
    rows = p.order_lines.orderBy("line_no").collect()
    got = [(r.line_no, r.key_1, r.product, r.qty, r.src_cell, r.cell_colour, r.is_total) for r in rows]
    D = Decimal
    expected = [
        (0, "Northland", "STAND", D("2"), "F11", "FFFFFF00", False),
        (1, "Northland", "STAND", D("3"), "F12", "00000000", False),
        (2, "East Isle", "STAND", D("1"), "F15", "00000000", False),
        (3, "TOTAL", "STAND", D("5"), None, None, True),
        (4, "Northland", "RISER", D("1"), "G11", "00000000", False),
        (5, "East Isle", "RISER", D("2.5"), "G15", "00000000", False),
        (6, "TOTAL", "RISER", D("3.5"), None, None, True),
        (7, "Northland", "STAND_1", D("4"), "H12", "FF92D050", False),
        (8, "Northland", "STAND_1", D("4"), "H13", "00000000", False),
        (9, "TOTAL", "STAND_1", D("8"), None, None, True),
        (10, "East Isle", "PLINTH", D("6"), "I15", "00000000", False),
        (11, "East Isle", "PLINTH", D("1"), "I16", "5", False),
        (12, "TOTAL", "PLINTH", D("7"), None, None, True),
    ]
    assert got == expected
    assert all(r.key_2 is None and r.key_3 is None for r in rows)


def test_worked_form_checks(spark):
    p = _worked(spark)
    got = [(r.product, r.main_qty, r.summary_qty, r.matches) for r in p.checks.orderBy("product_col").collect()]
    D = Decimal
    assert got == [
        ("STAND", D("5"), D("5"), True),
        ("RISER", D("3.5"), D("3.5"), True),
        ("STAND_1", D("8"), D("4"), False),
        ("PLINTH", D("7"), D("7"), True),
        ("HOOK", D("0"), D("0"), True),
    ]
    v = p.verdicts.collect()[0]
    assert (v.status, v.reason, v.n_products, v.n_mismatches) == ("mismatch", None, 5, 1)


def test_worked_form_layout(spark):
    p = _worked(spark)
    assert [tuple(r) for r in p.bounds.collect()] == [(WORKED_ID, 18, None)]
    assert [(r.body_start, r.body_end) for r in p.body.collect()] == [(10, 17)]
    kept = sorted(r.row_no for r in p.kept_rows.collect())
    assert kept == [11, 12, 13, 15, 16]
    names = {r.col_no: r.name for r in p.kept_columns.collect()}
    assert names[3] == "COUNTRY NAME_1" and names[8] == "STAND_1" and 12 not in names


def test_worked_form_with_lookup(spark):
    # Lookup rows made up for the test: a padded lower-case name, a duplicate key, a null batch.
    lookup = [(2, " stand ", "b1", None, None), (3, "Riser", "b2", None, None), (4, "RISER", "b3", None, None),
              (5, "plinth", None, None, None)]
    p = _worked(spark, lookup=lookup)
    rows = p.order_lines.orderBy("line_no").collect()
    assert len(rows) == 16
    assert [r.batch for r in rows if r.product == "STAND"] == ["B1"] * 4
    riser = [(r.src_cell, r.batch) for r in rows if r.product == "RISER"]
    assert riser == [("G11", "B2"), ("G11", "B3"), ("G15", "B2"), ("G15", "B3"), (None, "B2"), (None, "B3")]
    assert all(r.lookup_row is None for r in rows if r.product == "STAND_1")
    assert all(r.lookup_row == 5 and r.batch is None for r in rows if r.product == "PLINTH")
    assert [r.line_no for r in rows] == list(range(16))

"""Variants of the worked form, each changing one thing; all converted together in one run
(forms never influence each other)."""

import copy
from decimal import Decimal

import pytest

from tests.forms import REGULAR, WORKED_ROWS, pipeline_for, worked_form

D = Decimal

# Extra layout profiles made up for the variants.
ONLY_SHEET = ("Only Sheet", None, None, None, None, None, None, None, "Spring", None, None, None, None, None, None)
ABSENT_SHEET = ("Absent Sheet", None, None, None, None, None, None, None, "Nope", None, None, None, None, None, None)
NO_TRAILING = ("No Trailing", None, None, None, None, 0, None, None, None, None, None, None, None, None, None)


def _rows(changes):
    rows = copy.deepcopy(WORKED_ROWS)
    for ref, value in changes.items():
        letters = "".join(ch for ch in ref if ch.isalpha())
        r = int(ref[len(letters):])
        if value is None:
            rows.get(r, {}).pop(letters, None)
        else:
            rows.setdefault(r, {})[letters] = value
    return rows


HEADER_18 = {c: WORKED_ROWS[18][c] for c in "FGHIJ"}

VARIANTS = {
    "base": ("Regular", {}),
    "no_profile": (None, {}),
    "no_summary": ("Regular", {f"{c}18": None for c in "FGHIJ"}),
    "more_tables": ("Regular", {**{f"{c}23": v for c, v in HEADER_18.items()}, **{f"{c}26": v for c, v in HEADER_18.items()}}),
    "text_b10": ("Regular", {"B10": "note"}),
    "no_body": ("Regular", {f"B{r}": f"Land {r}" for r in range(9, 18)}),
    "na_country": ("Regular", {"B15": "NA", "C15": None}),
    "error_cell": ("Regular", {"G12": "#N/A"}),
    "decimals": ("Regular", {"J11": "0.1", "J12": "0.2", "J19": "0.3"}),
    "text_declared": ("Regular", {"F19": "TBC"}),
    "real_total_key": ("Regular", {"C15": "TOTAL"}),
    "no_trailing": ("No Trailing", {}),
    "only_sheet": ("Only Sheet", {}),
    "absent_sheet": ("Absent Sheet", {}),
    "renamed_key": ("Regular", {"B8": "LAND"}),
    "blank_tally": ("Regular", {"J8": None, "J18": None}),
    "lower_marker": ("Regular", {"D14": "total:"}),
    "padded": ("Regular", {"F12": " 3 "}),
    "odd_number_5d": ("Regular", {"G12": "5d"}),
    "odd_number_comma": ("Regular", {"G12": "1,000"}),
}


@pytest.fixture(scope="module")
def results(spark):
    forms, cells, sheets, merges = [], [], [], []
    for name, (profile, changes) in VARIANTS.items():
        wid = f"variants/{name}.xlsx"
        c, s, m = worked_form(wid, rows=_rows(changes))
        forms.append((wid, profile, None))
        cells += c
        sheets += s
        merges += m
    p = pipeline_for(spark, forms, cells, sheets, merges, profiles=(REGULAR, ONLY_SHEET, ABSENT_SHEET, NO_TRAILING))
    lines = {}
    for r in p.order_lines.collect():
        lines.setdefault(r.workbook_id.split("/")[1][:-5], []).append(r)
    checks = {}
    for r in p.checks.collect():
        checks.setdefault(r.workbook_id.split("/")[1][:-5], []).append(r)
    status = {r.workbook_id.split("/")[1][:-5]: r.reason for r in p.form_status.collect()}
    body = {r.workbook_id.split("/")[1][:-5]: (r.body_start, r.body_end) for r in p.body.collect()}
    return lines, checks, status, body


def _summary(rows):
    return sorted((r.line_no, r.key_1, r.product, r.qty, r.src_cell, r.cell_colour, r.is_total) for r in rows)


def _checks(rows):
    return {r.product: (r.main_qty, r.summary_qty, r.matches) for r in rows}


def test_same_result_variants(results):
    lines, checks, status, _ = results
    base = _summary(lines["base"])
    assert len(base) == 13
    for name in ["no_profile", "more_tables", "error_cell", "only_sheet", "padded", "odd_number_5d", "odd_number_comma"]:
        assert status[name] is None, name
        assert _summary(lines[name]) == base, name
        assert _checks(checks[name]) == _checks(checks["base"]), name


def test_rejections(results):
    _, _, status, _ = results
    assert status["no_summary"] == "no_summary"
    assert status["no_body"] == "no_body"
    assert status["absent_sheet"] == "no_sheet"
    assert status["renamed_key"] == "missing_column"


def test_text_in_preamble_moves_body_start(results):
    lines, _, _, body = results
    assert body["text_b10"] == (13, 17)
    detail = [r for r in lines["text_b10"] if not r.is_total]
    assert not any(r.src_row in (11, 12) for r in detail)
    assert [(r.key_1, r.src_cell) for r in detail if r.src_cell == "H13"] == [("0", "H13")]


def test_placeholder_country_inherits(results):
    lines, _, _, _ = results
    rows15 = {r.key_1 for r in lines["na_country"] if r.src_row in (15, 16)}
    assert rows15 == {"Northland"}


def test_exact_decimal_sums(results):
    _, checks, _, _ = results
    assert _checks(checks["decimals"])["HOOK"] == (D("0.3"), D("0.3"), True)


def test_text_declared_total(results):
    _, checks, _, _ = results
    assert _checks(checks["text_declared"])["STAND"] == (D("5"), None, False)


def test_real_total_key_keeps_lineage(results):
    lines, _, _, _ = results
    named = [r for r in lines["real_total_key"] if r.key_1 == "TOTAL" and not r.is_total]
    assert named and all(r.src_cell is not None for r in named)


def test_no_trailing_columns(results):
    _, checks, _, _ = results
    assert _checks(checks["no_trailing"])["REMARKS"] == (D("0"), D("0"), True)


def test_blank_tally_header(results):
    _, checks, status, _ = results
    assert status["blank_tally"] is None
    assert "NAN" in _checks(checks["blank_tally"])


def test_marker_is_case_sensitive(results):
    lines, checks, _, _ = results
    assert _checks(checks["lower_marker"])["STAND"][0] == D("9")
    assert any(r.src_row == 14 for r in lines["lower_marker"])


def test_submitter_report_matches_brute_force(spark, data_root):
    import os

    from formwright.plans import analytics, queries

    folder = os.path.join(data_root, "sf0.001")
    got = {r.submitted_by: (r.n_forms, r.n_ok, r.n_mismatch, r.n_rejected)
           for r in analytics.submitter_quality_report(spark, folder).collect()}
    verdicts = {r.workbook_id: r.status for r in queries.workbook_verdicts(spark, folder).collect()}
    teams = {r.workbook_id: r.submitted_by
             for r in spark.read.parquet(os.path.join(folder, "form_registry.parquet")).collect()}
    want = {}
    for wid, team in teams.items():
        n = want.setdefault(team, [0, 0, 0, 0])
        n[0] += 1
        n[["ok", "mismatch", "rejected"].index(verdicts[wid]) + 1] += 1
    assert got == {k: tuple(v) for k, v in want.items()}

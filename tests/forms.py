"""Small hand-built order forms for tests.  All names and numbers are made up."""

from __future__ import annotations

import re

CELL_SCHEMA = "workbook_id string, sheet_no int, row_no int, col_no int, value string, fill string"
SHEET_SCHEMA = "workbook_id string, file_name string, sheet_no int, sheet_name string, visible boolean"
MERGE_SCHEMA = ("workbook_id string, sheet_no int, merge_no bigint, first_row int, last_row int, "
                "first_col int, last_col int")
FORM_SCHEMA = "workbook_id string, profile string, sheet_override string"
PROFILE_SCHEMA = (
    "profile string, main_header_row int, number_of_header_rows int, props_header_start_col int, "
    "props_header_tally_first int, props_header_end_col int, no_summary_table_rows int, "
    "summary_table_sum_row int, sheet_name string, country_col string, store_col string, "
    "storesap_col string, main_cols array<string>, drop_rows_with array<string>, entity_list array<string>"
)
LOOKUP_SCHEMA = "lookup_row bigint, product_name string, batch string, vendor_code string, lead_time_days string"

REGULAR = ("Regular", 7, 1, 5, 5, -1, 3, 1, "", "COUNTRY NAME", "STORE NAME", "", ["COUNTRY NAME"], ["Total:"],
           ["EAX", "EBX", "ECX"])
SEASONAL = ("Seasonal", 4, 2, 6, 1, -2, 3, 1, "", "Country Name", "STORE NAME", "SHOP SAP CODE",
            ["Country Name", "STORE NAME", "SHOP SAP CODE"], ["Total:"], ["EAX", "EBX", "ECX"])


def col_no(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + ord(ch) - 64
    return n


def parse_ref(ref: str) -> tuple[int, int]:
    m = re.fullmatch(r"([A-Z]+)([0-9]+)", ref)
    return int(m.group(2)), col_no(m.group(1))


def grid_rows(workbook_id: str, sheet_no: int, rows: dict, fills: dict | None = None):
    """Cell rows from {row: {letters: value}} and {ref: fill}."""
    out = []
    fills = dict(fills or {})
    for r, cols in rows.items():
        for letters, value in cols.items():
            ref = f"{letters}{r}"
            out.append((workbook_id, sheet_no, r, col_no(letters), value, fills.pop(ref, None)))
    for ref, fill in fills.items():
        r, c = parse_ref(ref)
        out.append((workbook_id, sheet_no, r, c, None, fill))
    return out


def merge_rows(workbook_id: str, sheet_no: int, refs: list[str]):
    out = []
    for i, ref in enumerate(refs, start=1):
        a, b = ref.split(":")
        r1, c1 = parse_ref(a)
        r2, c2 = parse_ref(b)
        out.append((workbook_id, sheet_no, i, r1, r2, c1, c2))
    return out


WORKED_ID = "forms/worked.xlsx"

# The worked Regular form: header on row 8, summary repeated on row 18.
WORKED_ROWS = {
    1: {"A": "Display Fixture Order Form"},
    8: {"A": "NO", "B": "COUNTRY NAME", "D": "STORE NAME", "E": "TYPE", "F": "STAND", "G": "Riser",
        "H": "Stand", "I": "PLINTH", "J": "HOOK", "K": "REMARKS"},
    9: {"B": "Unit cost", "F": "9", "G": "9", "H": "9", "I": "9", "J": "9"},
    11: {"A": "1", "B": "Northland", "D": "N-01", "E": "Mall", "F": "2", "G": "1", "J": "0"},
    12: {"A": "2", "D": "N-02", "E": "Mall", "F": " 3 ", "G": "TBC", "H": "4"},
    13: {"A": "3", "D": "N-03", "E": "Street", "F": "-1", "G": "NA"},
    14: {"D": "Total:", "F": "4", "G": "1", "H": "4"},
    15: {"A": "4", "B": "Islands", "C": "East Isle", "D": "E-01", "E": "Mall", "F": "1", "G": "2.5", "I": "6"},
    16: {"A": "5", "D": "E-02", "E": "Mall", "I": "1", "K": "rush", "L": "note"},
    18: {"F": "STAND", "G": "Riser", "H": "Stand", "I": "PLINTH", "J": "HOOK"},
    19: {"E": "Ordered", "F": "5", "G": "3.5", "H": "4", "I": "7"},
    20: {"E": "Spare", "F": "1", "G": "1", "H": "1", "I": "1", "J": "1"},
    21: {"E": "Approved"},
}
WORKED_FILLS = {"F11": "FFFFFF00", "H12": "FF92D050", "I15": "0", "I16": "5"}
WORKED_MERGES = ["B8:C8", "B11:B12", "H12:H13"]


def worked_form(workbook_id: str = WORKED_ID, rows: dict | None = None, fills: dict | None = None,
                merges: list[str] | None = None, sheet_name: str = "Spring"):
    """(cells, sheets, merges) rows of the worked form; sheet 1 is a hidden stale copy."""
    rows = WORKED_ROWS if rows is None else rows
    cells = grid_rows(workbook_id, 1, {1: {"A": "superseded"}})
    cells += grid_rows(workbook_id, 2, rows, WORKED_FILLS if fills is None else fills)
    sheets = [(workbook_id, workbook_id.rsplit("/", 1)[-1], 1, "Old", False),
              (workbook_id, workbook_id.rsplit("/", 1)[-1], 2, sheet_name, True)]
    return cells, sheets, merge_rows(workbook_id, 2, WORKED_MERGES if merges is None else merges)


SEASONAL_ID = "forms/seasonal.xlsx"
SEASONAL_ROWS = {
    5: {"A": "NO", "B": "Country Name", "C": "AREA", "D": "STORE NAME", "E": "SHOP SAP CODE", "F": "TYPE",
        "G": "WINDOW", "I": "SUM", "J": "REMARKS"},
    6: {"G": "Set A", "H": "Set B"},
    8: {"A": "1", "B": "Northland", "D": "N-01", "E": "1001", "F": "Mall", "G": "2", "I": "2"},
    9: {"A": "2", "D": "N-02", "F": "Mall", "G": "1", "H": "3", "I": "4"},
    10: {"G": "Set A", "H": "Set B"},
    11: {"G": "3", "H": "3"},
}
SEASONAL_MERGES = ["A5:A6", "B5:B6", "C5:C6", "D5:D6", "E5:E6", "F5:F6", "I5:I6", "J5:J6", "G5:H5"]


def seasonal_form(workbook_id: str = SEASONAL_ID):
    cells = grid_rows(workbook_id, 1, SEASONAL_ROWS)
    sheets = [(workbook_id, workbook_id.rsplit("/", 1)[-1], 1, "Winter", True)]
    return cells, sheets, merge_rows(workbook_id, 1, SEASONAL_MERGES)


def pipeline_for(spark, forms, cells, sheets, merges, profiles=(REGULAR, SEASONAL), lookup=None):
    from formwright.plans.pipeline import FormPipeline

    lk = spark.createDataFrame(list(lookup), LOOKUP_SCHEMA) if lookup is not None else None
    return FormPipeline(
        spark.createDataFrame(list(forms), FORM_SCHEMA),
        spark.createDataFrame(list(sheets), SHEET_SCHEMA),
        spark.createDataFrame(list(cells), CELL_SCHEMA),
        spark.createDataFrame(list(merges), MERGE_SCHEMA),
        spark.createDataFrame(list(profiles), PROFILE_SCHEMA),
        lk,
    )

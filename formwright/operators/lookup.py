"""The batch lookup and headed-sheet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formwright.functions import strip_whitespace, upper_text
from formwright.operators.grid import CELL_KEY, distinct_cells
from formwright.operators.ordering import tasks_for

LOOKUP_PAYLOAD = ["batch", "vendor_code", "lead_time_days"]


def _clean(col: str) -> F.Column:
    v = upper_text(strip_whitespace(col))
    return F.when(v != F.lit(""), v)


def normalize_lookup(lookup: DataFrame) -> DataFrame:
    """Trim and upper-case every text value of the lookup; blanks become null."""
    text_cols = [c for c, t in lookup.dtypes if t == "string"]
    return lookup.select(*[_clean(c).alias(c) if c in text_cols else F.col(c) for c in lookup.columns])


def ambiguous_lookup_keys(lookup: DataFrame) -> DataFrame:
    """Normalized product names held by two or more lookup rows, with their distinct batches."""
    norm = normalize_lookup(lookup).filter(F.col("product_name").isNotNull())
    return (
        norm.groupBy("product_name")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.array_sort(F.collect_set("batch")).alias("batches"))
        .filter(F.col("n_rows") >= 2)
    )


def headed_sheet(cells: DataFrame, sheets: DataFrame) -> DataFrame:
    """Cells of the given sheets read as a table headed by row 1.

    ``sheets`` has ``workbook_id`` and ``sheet_no`` (plus any columns to carry).  One row per
    non-empty stripped cell below row 1 in a column with a non-null name; merges are not expanded."""
    column = ["workbook_id", "sheet_no", "col_no"]
    names = cells.filter(F.col("row_no") == 1).dropDuplicates(column).select(
        *column, strip_whitespace("value").alias("column_name")
    ).filter(F.col("column_name").isNotNull()).join(sheets, ["workbook_id", "sheet_no"])
    # The values are dealt out once, by column, to meet their heading.  A column has at most 1048576 rows.
    body = cells.filter(F.col("row_no") > 1).repartition(tasks_for(cells), *column).select(
        *column, "row_no", strip_whitespace("value").alias("value")
    ).filter(F.col("value").isNotNull() & (F.col("value") != F.lit("")))
    return body.join(names, column).dropDuplicates(CELL_KEY)


def scan_all_sheets(sheets: DataFrame, cells: DataFrame, sheet_names: list[str] | None = None) -> DataFrame:
    """Every sheet (hidden too), or those named in ``sheet_names``, read as headed tables."""
    s = sheets.dropDuplicates(["workbook_id", "sheet_no"])
    if sheet_names is not None:
        s = s.filter(F.col("sheet_name").isin(list(sheet_names)))
    t = headed_sheet(cells, s.select("workbook_id", "sheet_no", "sheet_name"))
    return t.select("workbook_id", "sheet_no", "sheet_name", "row_no", "col_no", "column_name", "value")


def lookup_sheet(cells: DataFrame, sheets: DataFrame, key_heading: str = "PRODUCT NAME") -> DataFrame:
    """Sheets read as lookups with whatever columns they have: ``lookup_row, product_name, payload``.

    The names in row 1 head the columns.  ``product_name`` comes from the first column headed
    ``key_heading`` (in any case), ``payload`` holds the values of all other headed columns in sheet
    order, null where blank.  Values are cleaned as in ``normalize_lookup``; blank rows are left out."""
    c = distinct_cells(cells).join(sheets, ["workbook_id", "sheet_no"], "left_semi").select(
        "workbook_id", "sheet_no", "row_no", "col_no", _clean("value").alias("value")).filter("value is not null")
    # A worksheet has at most 16384 columns, so the headings of a sheet and the cells of a row fit a list.
    heads = c.filter("row_no = 1").groupBy("workbook_id", "sheet_no").agg(
        F.array_sort(F.collect_list(F.struct("col_no", "value"))).alias("heads"))
    named = F.filter("heads", lambda head: head["value"] == key_heading)
    heads = heads.withColumn("key_col", F.try_element_at(named, F.lit(1))["col_no"])
    rows = c.filter("row_no > 1").groupBy("workbook_id", "sheet_no", "row_no").agg(
        F.map_from_entries(F.collect_list(F.struct("col_no", "value"))).alias("by_col"))
    others = F.filter("heads", lambda head: head["col_no"] != F.col("key_col"))
    return rows.join(heads.filter("key_col is not null"), ["workbook_id", "sheet_no"]).select(
        F.col("row_no").cast("long").alias("lookup_row"), F.try_element_at("by_col", F.col("key_col")).alias("product_name"),
        F.transform(others, lambda head: F.try_element_at(F.col("by_col"), head["col_no"])).alias("payload"))

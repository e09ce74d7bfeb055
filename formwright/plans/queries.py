"""Named queries over a folder of input tables.

Every function takes ``(spark, folder)`` and returns a DataFrame; none collects to the driver.
The names follow the steps of converting order forms (see ``README.md``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formwright.functions.colours import TOTAL_BACKGROUND, TOTAL_BORDER, background_colour
from formwright.operators import grid as G
from formwright.operators.lookup import ambiguous_lookup_keys as _ambiguous, headed_sheet, normalize_lookup as _norm_lookup
from formwright.operators.lookup import scan_all_sheets as _scan_all_sheets
from formwright.operators.ordering import global_rank
from formwright.operators.profiles import SETTINGS_COLUMNS, resolve_profiles as _resolve
from formwright.operators.profiles import tag_entity as _tag_entity
from formwright.plans.forms import corpus_for, layout_columns
from formwright.plans.pipeline import CHECK_COLUMNS, KEYS, LINE_COLUMNS, flat_keys
from formwright.tables import FormTables

# -- settings and sheets ---------------------------------------------------------------------------


def resolve_profiles(spark: SparkSession, folder: str) -> DataFrame:
    c = corpus_for(spark, folder)
    return _resolve(layout_columns(c.registry), c.tables.layout_profiles).select(*SETTINGS_COLUMNS)


def select_sheet(spark: SparkSession, folder: str) -> DataFrame:
    return corpus_for(spark, folder).scanned.chosen_sheet


def tag_entity(spark: SparkSession, folder: str) -> DataFrame:
    """Entity code found in each registered form's file name."""
    c = corpus_for(spark, folder)
    t = c.tables
    scanned = t.form_sheets.groupBy("workbook_id").agg(F.min("file_name").alias("file_name"))
    files = t.form_files.select(F.col("path").alias("workbook_id"),
                                F.element_at(F.split("path", "/"), -1).alias("_file_name"))
    names = (
        c.registry.select("workbook_id")
        .join(scanned, "workbook_id", "left").join(files, "workbook_id", "left")
        .filter(F.col("file_name").isNotNull() | F.col("_file_name").isNotNull())
        .select("workbook_id", F.coalesce("file_name", "_file_name").alias("file_name"))
    )
    settings = _resolve(layout_columns(c.registry), t.layout_profiles)
    return _tag_entity(names, settings)


# -- cells --------------------------------------------------------------------------------------------


def trim_cells(spark: SparkSession, folder: str) -> DataFrame:
    return G.trim_cells(FormTables(spark, folder).form_cells)


def fill_merged_cells(spark: SparkSession, folder: str) -> DataFrame:
    t = FormTables(spark, folder)
    return G.fill_merged_cells(t.form_cells, t.form_merges)


def null_tokens(spark: SparkSession, folder: str) -> DataFrame:
    t = FormTables(spark, folder)
    return G.prepared_cells(t.form_cells, t.form_merges)


def normalize_colours(spark: SparkSession, folder: str) -> DataFrame:
    return G.normalize_colours(FormTables(spark, folder).form_cells)


# -- layout ---------------------------------------------------------------------------------------------


def _scanned(spark, folder):
    return corpus_for(spark, folder).scanned


def promote_header(spark: SparkSession, folder: str) -> DataFrame:
    return _scanned(spark, folder).columns.select("workbook_id", "col_no", "raw_name")


def detect_repeated_headers(spark: SparkSession, folder: str) -> DataFrame:
    return _scanned(spark, folder).row_facts.filter("is_boundary").select("workbook_id", "row_no")


def split_sections(spark: SparkSession, folder: str) -> DataFrame:
    return _scanned(spark, folder).sections


def find_body_start(spark: SparkSession, folder: str) -> DataFrame:
    return _scanned(spark, folder).body


def drop_blank_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _scanned(spark, folder).body_rows.select("workbook_id", "row_no")


def trim_trailing_columns(spark: SparkSession, folder: str) -> DataFrame:
    return _scanned(spark, folder).kept_columns.select("workbook_id", "col_no", "raw_name")


def normalize_headers(spark: SparkSession, folder: str) -> DataFrame:
    return _scanned(spark, folder).kept_columns.select("workbook_id", "col_no", F.col("norm_name").alias("name"))


def dedupe_headers(spark: SparkSession, folder: str) -> DataFrame:
    return _scanned(spark, folder).kept_columns.select("workbook_id", "col_no", "name")


def drop_marker_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _scanned(spark, folder).kept_rows.select("workbook_id", "row_no")


def coalesce_country(spark: SparkSession, folder: str) -> DataFrame:
    return _scanned(spark, folder).kept_rows.select("workbook_id", "row_no", "country")


def forward_fill_country(spark: SparkSession, folder: str) -> DataFrame:
    return _scanned(spark, folder).kept_rows.select("workbook_id", "row_no", F.col("country_filled").alias("country"))


def fill_blanks(spark: SparkSession, folder: str) -> DataFrame:
    return _scanned(spark, folder).kept_rows.select("workbook_id", "row_no", *flat_keys())


def select_product_columns(spark: SparkSession, folder: str) -> DataFrame:
    return _scanned(spark, folder).products.select("workbook_id", "product_col", "product")


def limit_summary_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _scanned(spark, folder).summary_rows


# -- quantities and lines -------------------------------------------------------------------------------


def coerce_quantities(spark: SparkSession, folder: str) -> DataFrame:
    return _scanned(spark, folder).product_cells.select("workbook_id", "row_no", "product_col", "raw", "qty")


def product_totals(spark: SparkSession, folder: str) -> DataFrame:
    return _scanned(spark, folder).product_totals


def _appended(p) -> DataFrame:
    detail = p.product_cells.select("workbook_id", "row_no", "product_col", "qty", F.lit(False).alias("is_total"))
    totals = p.product_totals.select("workbook_id", F.lit(None).cast("int").alias("row_no"), "product_col",
                                     F.col("total_qty").alias("qty"), F.lit(True).alias("is_total"))
    return detail.unionByName(totals)


def append_total_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _appended(_scanned(spark, folder))


def unpivot_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _scanned(spark, folder).product_cells.select(
        "workbook_id", F.col("row_no").alias("src_row"), "product_col", "product", *flat_keys(), "qty"
    )


def keep_positive_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _appended(_scanned(spark, folder)).filter(F.col("qty") > 0).select(
        "workbook_id", F.col("row_no").alias("src_row"), "product_col", "qty", "is_total"
    )


def label_total_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _scanned(spark, folder).total_lines.select(
        "workbook_id", "product_col", "product", *KEYS, "qty", "src_row", "src_col", "src_cell", "cell_colour",
        "is_total",
    )


def cell_lineage(spark: SparkSession, folder: str) -> DataFrame:
    return _scanned(spark, folder).detail_lines.select("workbook_id", "product_col", "src_row", "src_col", "src_cell")


def attach_cell_colour(spark: SparkSession, folder: str) -> DataFrame:
    return _scanned(spark, folder).detail_lines.select("workbook_id", "product_col", "src_row", "cell_colour")


def normalize_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return _norm_lookup(FormTables(spark, folder).batch_lookup)


def ambiguous_lookup_keys(spark: SparkSession, folder: str) -> DataFrame:
    return _ambiguous(FormTables(spark, folder).batch_lookup)


def enrich_with_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup payload of every detail and total line, before the lines are filtered to accepted forms."""
    p = _scanned(spark, folder)
    detail = p.detail_lines.drop("from_merge", "anchor_row", "anchor_col", "store")
    lines = detail.unionByName(p.total_lines)
    lk = _norm_lookup(FormTables(spark, folder).batch_lookup).filter(F.col("product_name").isNotNull())
    joined = lines.join(lk, lines["product"] == lk["product_name"], "left")
    return joined.select("workbook_id", "product_col", "src_row", "is_total", "lookup_row", "batch", "vendor_code",
                         "lead_time_days")


def sales_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched, traceable order lines of every scanned form."""
    return _scanned(spark, folder).order_lines.select(*LINE_COLUMNS)


def sequence_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return sales_order_lines(spark, folder).select("workbook_id", "line_no", "product_col", "src_row", "is_total",
                                                   "lookup_row")


DEFAULT_SORT = [("key_1", "asc"), ("qty", "desc")]


def sort_results(spark: SparkSession, folder: str, order: list[tuple[str, str]] | None = None) -> DataFrame:
    """Order lines ranked over the whole result by user-chosen columns (default key_1, qty desc)."""
    lines = sales_order_lines(spark, folder)
    exprs = []
    for name, direction in order or DEFAULT_SORT:
        c = F.col(name)
        exprs.append(c.asc_nulls_first() if direction.lower().startswith("asc") else c.desc_nulls_last())
    exprs += [F.col("workbook_id").asc(), F.col("line_no").asc()]
    used = dict.fromkeys(["workbook_id", "line_no", *[n for n, _ in (order or DEFAULT_SORT)]])
    return global_rank(lines.select(*used), exprs,
                       "sort_rank").select("workbook_id", "line_no", "sort_rank")


def reconcile_totals(spark: SparkSession, folder: str) -> DataFrame:
    return _scanned(spark, folder).reconciled.select(*CHECK_COLUMNS)


def cross_check_report(spark: SparkSession, folder: str) -> DataFrame:
    return _scanned(spark, folder).checks


def style_columns() -> list:
    """How an order line is painted in the report: background, bold font and border style."""
    return [
        F.when(F.col("is_total"), F.lit(TOTAL_BACKGROUND)).otherwise(background_colour("cell_colour")).alias("bg_colour"),
        F.col("is_total").alias("bold"),
        F.when(F.col("is_total"), F.lit(TOTAL_BORDER)).cast("int").alias("border"),
    ]


def with_row_styles(lines: DataFrame) -> DataFrame:
    return lines.select("*", *style_columns())


def report_row_styles(spark: SparkSession, folder: str) -> DataFrame:
    return sales_order_lines(spark, folder).select("workbook_id", "line_no", *style_columns())


REPORT_SUFFIX = "Analysis Report.xlsx"


def report_names(chosen: DataFrame, suffix: str = REPORT_SUFFIX) -> DataFrame:
    name = F.concat_ws(" ", F.col("sheet_name"), F.lit(suffix))
    return chosen.select("workbook_id", name.alias("report_name"),
                         F.concat(F.col("workbook_id"), F.lit("/"), name).alias("report_path"))


def accepted_report_names(pipeline, suffix: str = REPORT_SUFFIX) -> DataFrame:
    """Report names of the forms that get one, with or without product columns."""
    return report_names(pipeline.chosen_sheet.join(pipeline.accepted, "workbook_id", "left_semi"), suffix)


def report_file_names(spark: SparkSession, folder: str, suffix: str = REPORT_SUFFIX) -> DataFrame:
    return report_names(_scanned(spark, folder).chosen_sheet, suffix)


# -- headed sheets ----------------------------------------------------------------------------------------


def scan_lookup_table(spark: SparkSession, folder: str) -> DataFrame:
    p = _scanned(spark, folder)
    t = headed_sheet(FormTables(spark, folder).form_cells, p.chosen_sheet.select("workbook_id", "sheet_no"))
    return t.select("workbook_id", F.col("row_no").alias("lookup_row"), "col_no", "column_name", "value")


def scan_all_sheets(spark: SparkSession, folder: str, sheet_names: list[str] | None = None) -> DataFrame:
    t = FormTables(spark, folder)
    return _scan_all_sheets(t.form_sheets, t.form_cells, sheet_names)


# -- verdicts and rejects ---------------------------------------------------------------------------------


def workbook_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    return corpus_for(spark, folder).verdicts


def reject_bad_forms(spark: SparkSession, folder: str) -> DataFrame:
    """Forms that cannot be converted, per arrival path (scanned grid or uploaded file)."""
    c = corpus_for(spark, folder)
    grid = c.scanned.form_status.filter(F.col("reason").isNotNull()).select(
        "workbook_id", F.lit("grid").alias("source"), "reason",
        F.concat(F.lit("scanned grid rejected: "), F.col("reason")).alias("detail"),
    )
    unreadable = c.decoded.rejects.select(
        "workbook_id", F.lit("file").alias("source"), "reason", F.concat(F.lit("file "), F.col("detail")).alias("detail")
    )
    readable = c.uploaded.form_status.filter(F.col("reason").isNotNull()).select(
        "workbook_id", F.lit("file").alias("source"), "reason",
        F.concat(F.lit("decoded file rejected: "), F.col("reason")).alias("detail"),
    )
    return grid.unionByName(unreadable).unionByName(readable)


# -- uploaded files ---------------------------------------------------------------------------------------


def scan_workbook_cells(spark: SparkSession, folder: str) -> DataFrame:
    d = corpus_for(spark, folder).decoded
    return d.cells.select("workbook_id", "sheet_no", "row_no", "col_no", "value")


def scan_cell_fills(spark: SparkSession, folder: str) -> DataFrame:
    d = corpus_for(spark, folder).decoded
    return d.cells.filter(F.col("fill").isNotNull()).select("workbook_id", "sheet_no", "row_no", "col_no", "fill")


def form_files_inventory(spark: SparkSession, folder: str) -> DataFrame:
    c = corpus_for(spark, folder)
    return c.decoded.inventory(c.registry)


def form_files_to_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return corpus_for(spark, folder).uploaded.order_lines.select(*LINE_COLUMNS)


def form_files_cross_check(spark: SparkSession, folder: str) -> DataFrame:
    return corpus_for(spark, folder).uploaded.checks


# -- report workbooks -------------------------------------------------------------------------------------

"""The form conversion pipeline: raw cell grids to order lines and cross-checks.

``FormPipeline`` holds one lazily built DataFrame per step.  Every step is keyed by
``workbook_id`` and never collects to the driver, so one job converts any number of forms with
different layouts.  The same pipeline serves scanned grids and grids decoded from files.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formwright.functions import cell_address, column_letters, parse_decimal, quantity, zero_qty
from formwright.operators import layout as L
from formwright.operators.grid import DEAL_KEY, WIDE_ROWS, prepared_rows
from formwright.operators.lookup import LOOKUP_PAYLOAD, normalize_lookup
from formwright.operators.ordering import LAST_BLOCK, alike, block_of, forward_fill, number_rows, tasks_for
from formwright.operators.profiles import resolve_profiles, select_sheet
from formwright.session import reliable_checkpoint

LINE_COLUMNS = [
    "workbook_id", "line_no", "key_1", "key_2", "key_3", "product", "product_col", "qty", "src_row",
    "src_col", "src_cell", "cell_colour", "is_total", "lookup_row", "batch", "vendor_code", "lead_time_days",
]
CHECK_COLUMNS = ["workbook_id", "product_col", "product", "main_qty", "summary_qty", "matches"]
KEYS = ["key_1", "key_2", "key_3"]


def flat_keys() -> list:
    """The first three output keys as columns of their own; the array ``keys`` holds all of them."""
    return [F.get("keys", F.lit(i)).alias(name) for i, name in enumerate(KEYS)]


# Reasons a form cannot be converted, in the order they are checked.
REJECT_REASONS = ["unreadable", "no_sheet", "no_summary", "missing_column", "no_body"]


def cells_of(kept_rows: DataFrame, *more: str) -> DataFrame:
    """The product cells of kept rows with their quantity, one row each, and ``more`` columns of the row.

    Rows are chosen before they are taken apart: a join then moves a form's name once per row."""
    return kept_rows.select("workbook_id", "row_no", "keys", "store", *more, F.inline("products")).withColumn("qty", quantity("raw"))


def lines_of(kept_rows: DataFrame, *more: str) -> DataFrame:
    """The positive product cells of kept rows as traced lines, with ``more`` columns of the row."""
    return cells_of(kept_rows, *more).filter(F.col("qty") > 0).select(
        "workbook_id", *flat_keys(), "keys", "product", "product_col", "qty",
        F.col("row_no").alias("src_row"), column_letters("product_col").alias("src_col"),
        cell_address("product_col", "row_no").alias("src_cell"), "cell_colour", F.lit(False).alias("is_total"),
        "from_merge", "anchor_row", "anchor_col", "store", *more,
    )


def match_lookup(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Every line with the other columns of each lookup row that has its product's name, or once with nulls."""
    named = lookup.filter(F.col("product_name").isNotNull()).withColumnRenamed("product_name", "_lk_product")
    # The lookup is a small dimension; the planner broadcasts it when its size allows.
    return lines.join(named, lines["product"] == named["_lk_product"], "left").drop("_lk_product")


def number_lines(lines: DataFrame) -> DataFrame:
    """Number each form's lines from 0: by product column, then sheet row and lookup row, totals last."""
    # What other columns tell is left out of the shuffle and added again.
    lines = lines.drop(*KEYS, "src_col", "src_cell")
    detail_block = F.when(F.col("is_total"), F.lit(LAST_BLOCK)).otherwise(block_of("src_row"))
    numbered = number_rows(
        lines, ["workbook_id"], ["product_col", detail_block],
        [F.col("is_total").asc(), F.col("src_row").asc(), F.col("lookup_row").asc_nulls_first()], "line_no",
    )
    detail = ~F.col("is_total")
    return numbered.select("*", *flat_keys(), F.when(detail, column_letters("product_col")).alias("src_col"),
                           F.when(detail, cell_address("product_col", "src_row")).alias("src_cell"))


class FormPipeline:
    """All steps of converting a set of forms.

    ``forms``: one row per form (``workbook_id``, ``profile``, ``sheet_override``).
    ``sheets``/``cells``/``merges``: the scanned or decoded grid.  ``lookup`` is optional."""

    def __init__(self, forms: DataFrame, sheets: DataFrame, cells: DataFrame, merges: DataFrame,
                 profiles: DataFrame, lookup: DataFrame | None = None, stage: bool = True):
        self.stage = stage
        self.forms = forms
        self.sheets = sheets
        self.cells = cells
        self.merges = merges
        self.profiles = profiles
        self.lookup = lookup

    def _stage(self, df: DataFrame, by: list[str] | None = None) -> DataFrame:
        """Materialize a step that many later steps read, in the shared checkpoint folder.

        This keeps each later plan small and lets a lost executor resume from the staged step
        instead of recomputing the grid."""
        return reliable_checkpoint(df, by, self.tasks if by else None) if self.stage else df

    # -- settings and sheet -------------------------------------------------------------------
    @cached_property
    def settings(self) -> DataFrame:
        """Resolved layout settings per form."""
        return resolve_profiles(self.forms, self.profiles)

    @cached_property
    def chosen_sheet(self) -> DataFrame:
        """The sheet each form is read from."""
        return select_sheet(self.settings, self.sheets)

    @cached_property
    def tasks(self) -> int:
        """How many tasks share the sheet rows, in every step."""
        return tasks_for(self.cells)

    @cached_property
    def sheet_rows(self) -> DataFrame:
        """Rows of all sheets with their prepared cells."""
        return self._stage(prepared_rows(self.cells, self.merges, self.tasks), DEAL_KEY)

    @cached_property
    def blocks(self) -> DataFrame:
        """The blocks of rows that each form has."""
        return self._stage(self.sheet_rows.select(*DEAL_KEY).distinct())

    def by_block(self, forms: DataFrame) -> DataFrame:
        """What is known of forms, once for each block of their rows.

        Joined by ``DEAL_KEY`` it meets the staged rows without moving them."""
        return self.blocks.join(forms, "workbook_id")

    @cached_property
    def conf(self) -> DataFrame:
        """Settings of forms that have a chosen sheet (one row per form)."""
        return self._stage(self.settings.join(self.chosen_sheet.select("workbook_id", "sheet_no"), "workbook_id"))

    # -- layout -------------------------------------------------------------------------------
    @cached_property
    def extent(self) -> DataFrame:
        return L.sheet_extent(self.sheet_rows, self.conf)

    @cached_property
    def columns(self) -> DataFrame:
        """Header text of every column (``promote_header``)."""
        return L.promote_header(self.conf, self.extent, L.header_cells(self.sheet_rows, self.conf))

    @cached_property
    def kept_columns(self) -> DataFrame:
        """Columns up to the last named header with normalized, de-duplicated names."""
        return L.kept_columns(self.columns)

    @cached_property
    def layout(self) -> DataFrame:
        """One row per form: settings plus column facts (see ``form_layout``)."""
        return self._stage(L.form_layout(self.conf, self.extent, self.columns, self.kept_columns))

    @cached_property
    def row_facts(self) -> DataFrame:
        """Facts and product cells of every row below the header."""
        facts = self.layout.select(
            "workbook_id", "raw_names", "is_key", "last_col", "prod_first", "prod_last", "country_c",
            "store_c", "code_c", "tally_first", "tally_last", "n_tally_named", "drop_rows_with", "key_cols",
            "header_row", F.col("sheet_no").alias("chosen_no"),
        )
        rows = self.sheet_rows.join(self.by_block(facts), DEAL_KEY).filter(alike("sheet_no", "chosen_no"))
        return self._stage(L.row_facts(rows), DEAL_KEY)

    @cached_property
    def form_info(self) -> DataFrame:
        """One row per form: layout, repeated header rows ``b1``/``b2`` and body range."""
        bounds = L.boundaries(self.row_facts)
        body = L.body_start(self.row_facts, self.layout, bounds)
        return self._stage(
            self.layout.join(bounds, "workbook_id", "left").join(body, "workbook_id", "left")
        )

    @cached_property
    def bounds(self) -> DataFrame:
        """First and second repeated header rows per form."""
        return self.form_info.filter(F.col("b1").isNotNull()).select("workbook_id", "b1", "b2")

    @cached_property
    def body(self) -> DataFrame:
        """Body row range per form (``find_body_start``)."""
        return self.form_info.filter(F.col("body_start").isNotNull()).select("workbook_id", "body_start", "body_end")

    @cached_property
    def sections(self) -> DataFrame:
        return L.sections(self.layout, self.bounds)

    @cached_property
    def summary_rows(self) -> DataFrame:
        return L.summary_rows(self.layout, self.bounds)

    # -- rows ---------------------------------------------------------------------------------
    @cached_property
    def body_rows(self) -> DataFrame:
        """Non-blank rows of each body (``drop_blank_rows``), with their row facts."""
        body = self.form_info.filter(F.col("body_start").isNotNull()).select(
            "workbook_id", "body_start", "body_end", "key_is_country", "missing_column"
        )
        return (
            self.row_facts.join(self.by_block(body), DEAL_KEY)
            .filter(F.col("row_no").between(F.col("body_start"), F.col("body_end")) & F.col("nonblank"))
            .drop("body_start", "body_end")
        )

    @cached_property
    def kept_rows(self) -> DataFrame:
        """Body rows without a subtotal marker, with forward-filled country, output keys and product cells.

        ``accepted`` tells whether the form is: with a body row left, only a missing column rejects it."""
        rows = self.body_rows.filter(~F.col("has_marker"))
        rows = rows.withColumn("country", F.coalesce(F.col("next_raw"), F.col("country_raw")))
        rows = forward_fill(rows, ["workbook_id"], "row_no", "country", "country_filled", block_col="row_block")
        keys = F.zip_with("key_is_country", "keys_raw", lambda is_country, raw: F.coalesce(
            F.when(is_country, F.col("country_filled")).otherwise(raw), F.lit("0")))
        # The names join last: no earlier step has to carry one for every cell.
        named = F.transform("products", lambda c: c.withField("product", F.try_element_at("names", c["product_col"])))
        return self._stage(rows.join(self.by_block(self.layout.select("workbook_id", "names")), DEAL_KEY).select(
            "workbook_id", "row_block", "row_no", "country", "country_filled", keys.alias("keys"), "store", "store_code",
            named.alias("products"), (~F.col("missing_column")).alias("accepted")), DEAL_KEY)

    def rows_of(self, forms: DataFrame) -> DataFrame:
        """The kept rows of some forms, with the other columns of ``forms`` (one row per form)."""
        return self.kept_rows.join(self.by_block(forms), DEAL_KEY)

    # -- quantities ---------------------------------------------------------------------------
    @cached_property
    def products(self) -> DataFrame:
        """Product columns of each form (``select_product_columns``)."""
        # Read from the staged layout arrays (indexed by column number) instead of re-deriving
        # the column names.
        cols = self.layout.select(
            "workbook_id", "prod_first", "prod_last", "raw_names",
            F.posexplode(F.coalesce(F.col("names"), F.array().cast("array<string>"))).alias("pos", "product"),
        ).withColumn("product_col", F.col("pos") + 1)
        raw = F.element_at(F.col("raw_names"), F.col("product_col"))
        return cols.filter(F.col("product_col").between(F.col("prod_first"), F.col("prod_last"))).select(
            "workbook_id", F.col("product_col").cast("int").alias("product_col"), "product", raw.alias("raw_name"),
            F.coalesce(F.upper(raw), F.lit("NAN")).alias("norm_name"),
        )

    @cached_property
    def product_cells(self) -> DataFrame:
        """Non-null product cells of kept body rows with their quantity (``coerce_quantities``)."""
        return cells_of(self.kept_rows)

    @cached_property
    def product_totals(self) -> DataFrame:
        """Sum of every product column over the kept body rows, negatives included."""
        sums = self.product_cells.groupBy("workbook_id", "product_col").agg(F.sum("qty").alias("_sum"))
        withbody = self.products.join(self.body.select("workbook_id"), "workbook_id", "left_semi")
        return withbody.join(sums, ["workbook_id", "product_col"], "left").select(
            "workbook_id", "product_col", "product",
            F.coalesce(F.col("_sum"), zero_qty()).try_cast("decimal(18,6)").alias("total_qty"),
        )

    # -- lines --------------------------------------------------------------------------------
    @cached_property
    def detail_lines(self) -> DataFrame:
        """Positive product cells as traced lines (``keep_positive_lines`` detail part)."""
        return lines_of(self.kept_rows)

    @cached_property
    def total_lines(self) -> DataFrame:
        """One TOTAL line per product with a positive total (``label_total_lines``)."""
        keys = self.layout.select("workbook_id", F.array_repeat(F.lit("TOTAL"), F.col("n_keys")).alias("keys"))
        t = self.product_totals.filter(F.col("total_qty") > 0).join(keys, "workbook_id")
        nul_s = F.lit(None).cast("string")
        return t.select(
            "workbook_id", *flat_keys(), "keys", "product", "product_col", F.col("total_qty").alias("qty"),
            F.lit(None).cast("int").alias("src_row"), nul_s.alias("src_col"), nul_s.alias("src_cell"),
            nul_s.alias("cell_colour"), F.lit(True).alias("is_total"),
        )

    @cached_property
    def lines(self) -> DataFrame:
        """Detail and total lines of accepted forms, before lookup enrichment."""
        detail = lines_of(self.kept_rows.filter("accepted"))
        totals = self.total_lines.join(self.accepted, "workbook_id", "left_semi")
        return detail.drop("from_merge", "anchor_row", "anchor_col", "store").unionByName(totals)

    @cached_property
    def enriched_lines(self) -> DataFrame:
        """Lines with every matching lookup row's payload, or once with nulls (``enrich_with_batch``)."""
        if self.lookup is None:
            nul_s = F.lit(None).cast("string")
            return self.lines.select("*", F.lit(None).cast("long").alias("lookup_row"),
                                     *[nul_s.alias(c) for c in LOOKUP_PAYLOAD])
        return match_lookup(self.lines, normalize_lookup(self.lookup))

    @cached_property
    def order_lines(self) -> DataFrame:
        """Numbered, enriched order lines of every accepted form (``sales_order_lines``).

        Besides the named columns, ``keys`` holds all output keys, however many the layout has."""
        # Staged: reports, row styles, sorting and the current-lines table all read the lines.
        return self._stage(number_lines(self.enriched_lines).select(*LINE_COLUMNS, "keys"))

    # -- checks and verdicts ------------------------------------------------------------------
    @cached_property
    def reconciled(self) -> DataFrame:
        """Per product column: recomputed total against the declared total (``reconcile_totals``)."""
        s = self.bounds.join(self.layout.select("workbook_id", "summary_table_sum_row", "no_summary_table_rows",
                                                "last_row"), "workbook_id")
        s = s.select(
            "workbook_id",
            (
                (F.col("summary_table_sum_row") >= 0)
                & (F.col("summary_table_sum_row") < F.col("no_summary_table_rows"))
                & (F.col("b1") + F.col("summary_table_sum_row") <= F.coalesce(F.col("b2") - 1, F.col("last_row")))
            ).alias("in_summary"),
            (F.col("b1") + F.col("summary_table_sum_row")).alias("row_no"),
        )
        at = s.filter("in_summary").select("workbook_id", block_of("row_no", WIDE_ROWS).alias("row_block"), F.col("row_no").alias("sum_row"))
        sum_rows = self.row_facts.select(*DEAL_KEY, "row_no", "products").join(at, DEAL_KEY).filter(alike("row_no", "sum_row"))
        sum_cells = sum_rows.select("workbook_id", F.inline("products")).select("workbook_id", "product_col", F.col("raw").alias("value"))
        t = self.product_totals.join(s.select("workbook_id", "in_summary"), "workbook_id").join(
            sum_cells, ["workbook_id", "product_col"], "left"
        )
        declared = F.when(~F.col("in_summary") | F.col("value").isNull(), zero_qty()).otherwise(parse_decimal("value"))
        return t.select(
            "workbook_id", "product_col", "product", F.col("total_qty").alias("main_qty"),
            declared.alias("summary_qty"),
        ).withColumn(
            "matches", F.coalesce(F.col("summary_qty") == F.col("main_qty"), F.lit(False))
        )

    @cached_property
    def form_status(self) -> DataFrame:
        """Outcome of every form: the first reject reason that applies, or null when accepted.

        Forms without a grid at all (``unreadable``) are decided by the caller, which knows
        which grids exist."""
        f = self.forms.select("workbook_id")
        chosen = self.conf.select("workbook_id", F.lit(True).alias("_sheet"))
        info = self.form_info.select(
            "workbook_id", F.col("b1").isNotNull().alias("_has_b1"), F.col("missing_column").alias("_missing"),
            F.col("body_start").isNotNull().alias("_has_body"),
        )
        kept = self.kept_rows.groupBy("workbook_id").agg(F.count(F.lit(1)).alias("_kept"))
        d = f.join(chosen, "workbook_id", "left").join(info, "workbook_id", "left").join(kept, "workbook_id", "left")
        d = d.withColumn("_summary", F.when(F.col("_has_b1"), F.lit(True))).withColumn(
            "_body", F.when(F.col("_has_body"), F.lit(True)))
        reason = (
            F.when(F.col("_sheet").isNull(), F.lit("no_sheet"))
            .when(F.col("_summary").isNull(), F.lit("no_summary"))
            .when(F.coalesce(F.col("_missing"), F.lit(True)), F.lit("missing_column"))
            .when(F.col("_body").isNull() | F.col("_kept").isNull(), F.lit("no_body"))
        )
        return d.select("workbook_id", reason.alias("reason"))

    @cached_property
    def accepted(self) -> DataFrame:
        return self.form_status.filter(F.col("reason").isNull()).select("workbook_id")

    @cached_property
    def checks(self) -> DataFrame:
        """Cross-check rows of accepted forms (``cross_check_report``)."""
        return self.reconciled.join(self.accepted, "workbook_id", "left_semi").select(*CHECK_COLUMNS)

    @cached_property
    def verdicts(self) -> DataFrame:
        """Status per form: ok, mismatch, or rejected with its reason."""
        counts = self.checks.groupBy("workbook_id").agg(
            F.count(F.lit(1)).alias("n_products"), F.count(F.when(~F.col("matches"), F.lit(1))).alias("n_mismatches")
        )
        d = self.form_status.join(counts, "workbook_id", "left")
        rejected = F.col("reason").isNotNull()
        return d.select(
            "workbook_id",
            F.when(rejected, F.lit("rejected")).when(F.coalesce(F.col("n_mismatches"), F.lit(0)) > 0, F.lit("mismatch"))
            .otherwise(F.lit("ok")).alias("status"),
            "reason",
            F.when(~rejected, F.coalesce(F.col("n_products"), F.lit(0))).cast("long").alias("n_products"),
            F.when(~rejected, F.coalesce(F.col("n_mismatches"), F.lit(0))).cast("long").alias("n_mismatches"),
        )

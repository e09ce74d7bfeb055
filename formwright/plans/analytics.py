"""Reports over the whole corpus: arrivals, versions, demand and data-quality audits.

"Current forms" are the current versions of every form key (see ``Corpus.current_versions``),
whether they arrived scanned or as uploaded files.  Demand lines are their positive detail lines,
each counted once however many lookup rows match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formwright.functions import cell_address, parse_decimal
from formwright.operators.lookup import normalize_lookup
from formwright.plans.forms import Corpus, corpus_for
from formwright.plans.pipeline import KEYS, LINE_COLUMNS, cells_of, lines_of
from formwright.tables import FormTables

# -- arrival log -------------------------------------------------------------------------------------


def late_arrivals_report(spark: SparkSession, folder: str, threshold_hours: float = 48) -> DataFrame:
    """Forms whose log entry arrived more than ``threshold_hours`` after submission."""
    r = corpus_for(spark, folder).registry
    delay = (F.unix_timestamp("received_at") - F.unix_timestamp("submitted_at")) / F.lit(3600.0)
    return r.select("workbook_id", "form_key", "submitted_by", "submitted_at", "received_at",
                    delay.cast("double").alias("delay_hours")).filter(F.col("delay_hours") > F.lit(threshold_hours))


def latest_form_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Latest submitted version of every form key and how many versions arrived."""
    r = corpus_for(spark, folder).registry.filter(F.col("form_key").isNotNull())
    return r.groupBy("form_key").agg(
        F.max(F.struct("version", "submitted_at", "workbook_id")).alias("latest"),
        F.countDistinct("workbook_id").alias("n_versions"),
        F.min("submitted_at").alias("first_submitted_at"),
    ).select(
        "form_key", F.col("latest.workbook_id").alias("latest_workbook_id"),
        F.col("latest.version").alias("latest_version"), "n_versions", "first_submitted_at",
        F.col("latest.submitted_at").alias("latest_submitted_at"),
    )


def duplicate_delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Workbooks whose cells or log entries were delivered more than once."""
    t = FormTables(spark, folder)
    per_cell = t.form_cells.groupBy("workbook_id", "sheet_no", "row_no", "col_no").agg(F.count(F.lit(1)).alias("n"))
    cells = per_cell.groupBy("workbook_id").agg(
        F.sum("n").alias("n_cell_rows"), F.count(F.lit(1)).alias("n_distinct_cells")
    )
    reg = t.form_registry.groupBy("workbook_id").agg(F.count(F.lit(1)).alias("n_registry_rows"))
    d = cells.join(reg, "workbook_id", "full")
    d = d.select(
        "workbook_id",
        F.coalesce("n_cell_rows", F.lit(0)).cast("long").alias("n_cell_rows"),
        F.coalesce("n_distinct_cells", F.lit(0)).cast("long").alias("n_distinct_cells"),
        F.coalesce("n_registry_rows", F.lit(0)).cast("long").alias("n_registry_rows"),
    )
    return d.filter((F.col("n_cell_rows") > F.col("n_distinct_cells")) | (F.col("n_registry_rows") > 1))


def orphan_registry_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Logged workbooks that never arrived, and arrived workbooks that were never logged."""
    t = FormTables(spark, folder)
    present = (
        t.form_sheets.select("workbook_id")
        .unionByName(t.form_cells.select("workbook_id"))
        .unionByName(t.form_files.select(F.col("path").alias("workbook_id")))
        .distinct()
    )
    logged = t.form_registry.select("workbook_id").distinct()
    missing = logged.join(present, "workbook_id", "left_anti").withColumn("issue", F.lit("missing_workbook"))
    unregistered = present.join(logged, "workbook_id", "left_anti").withColumn("issue", F.lit("unregistered"))
    return missing.unionByName(unregistered)


# -- demand over current forms --------------------------------------------------------------------------


def current_order_lines(corpus: Corpus) -> DataFrame:
    """Order lines of current form versions with their form key and version."""
    cur = corpus.current_versions.select("workbook_id", "form_key", "version")
    return corpus.whole.order_lines.join(cur, "workbook_id").select(*LINE_COLUMNS, "form_key", "version")


def upsert_resubmitted_forms(spark: SparkSession, folder: str) -> DataFrame:
    return current_order_lines(corpus_for(spark, folder))


def approx_distinct_stores_per_product(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct stores per product (HyperLogLog++, 1% relative standard deviation)."""
    d = corpus_for(spark, folder).demand_lines.filter(F.col("store").isNotNull())
    return d.groupBy("product").agg(F.approx_count_distinct("store", rsd=0.01).cast("double").alias("est_stores"))


def approx_line_qty_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line quantities per product."""
    d = corpus_for(spark, folder).demand_lines
    q = F.percentile_approx(F.col("qty").cast("double"), [0.5, 0.9, 0.99], 10000)
    return d.groupBy("product").agg(F.count(F.lit(1)).alias("n_lines"), q.alias("q")).select(
        "product", "n_lines", F.col("q")[0].alias("q50"), F.col("q")[1].alias("q90"), F.col("q")[2].alias("q99")
    )


def top_products_by_qty(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` products with the largest ordered quantity over current forms."""
    d = corpus_for(spark, folder).demand_lines
    totals = d.groupBy("product").agg(F.sum("qty").try_cast("decimal(18,6)").alias("qty"))
    top = totals.orderBy(F.col("qty").desc(), F.col("product").asc()).limit(k)
    # At most k rows remain, so a single ordered window is cheap here.
    w = Window.orderBy(F.col("qty").desc(), F.col("product").asc())
    return top.select(F.row_number().over(w).alias("rank"), "product", "qty")


def mismatch_rate_by_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per layout profile: how often declared totals disagree with the recomputed ones."""
    c = corpus_for(spark, folder)
    v = c.verdicts.filter(F.col("status") != "rejected").join(c.registry.select("workbook_id", "profile"), "workbook_id")
    g = v.groupBy("profile").agg(
        F.count(F.lit(1)).alias("n_forms"),
        F.count(F.when(F.col("status") == "mismatch", F.lit(1))).alias("n_forms_mismatch"),
        F.sum("n_products").cast("long").alias("n_checks"),
        F.sum("n_mismatches").cast("long").alias("n_mismatched"),
    )
    return g.withColumn(
        "mismatch_rate",
        F.when(F.col("n_checks") > 0, F.col("n_mismatched") / F.col("n_checks")).cast("double"),
    )


def colour_flagged_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Quantities of highlighted cells per fill colour and product."""
    d = corpus_for(spark, folder).demand_lines.filter(F.col("cell_colour") != F.lit("00000000"))
    return d.groupBy("cell_colour", "product").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("qty").try_cast("decimal(18,6)").alias("qty")
    )


def monthly_product_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered quantity per product per month of submission."""
    c = corpus_for(spark, folder)
    d = c.demand_lines.withColumn("month", F.trunc(F.col("submitted_at").cast("date"), "month"))
    return d.groupBy("month", "product").agg(
        F.sum("qty").try_cast("decimal(18,6)").alias("qty"), F.countDistinct("workbook_id").alias("n_forms")
    )


def country_product_demand(spark: SparkSession, folder: str) -> DataFrame:
    """What each country's stores ordered of each product (country is the first key)."""
    d = corpus_for(spark, folder).demand_lines
    return d.groupBy(F.col("key_1").alias("country"), "product").agg(
        F.sum("qty").try_cast("decimal(18,6)").alias("qty"), F.count(F.lit(1)).alias("n_lines"),
        F.countDistinct("workbook_id").alias("n_forms"),
    )


def form_lines_by_country_month(spark: SparkSession, folder: str) -> DataFrame:
    """Current demand per country and month of submission, to plan where a rollout goes first."""
    c = corpus_for(spark, folder)
    d = c.demand_lines.withColumn("month", F.trunc(F.col("submitted_at").cast("date"), "month"))
    return d.groupBy(F.col("key_1").alias("country"), "month").agg(
        F.countDistinct("workbook_id").alias("n_forms"), F.countDistinct("workbook_id", "src_row").alias("n_store_rows"),
        F.count(F.lit(1)).alias("n_lines"), F.sum("qty").cast("decimal(38,6)").alias("qty"),
    )


def entity_product_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered quantity per business entity (from the file name) and product."""
    from formwright.plans.queries import tag_entity as tagged

    c = corpus_for(spark, folder)
    ent = tagged(spark, folder).select("workbook_id", "entity")
    # Added up by form first: fewer rows than lines have to meet their entity.
    forms = c.demand_lines.groupBy("workbook_id", "product").agg(F.sum("qty").alias("qty"))
    d = forms.join(ent, "workbook_id", "left")
    return d.groupBy("entity", "product").agg(
        F.sum("qty").try_cast("decimal(18,6)").alias("qty"), F.countDistinct("workbook_id").alias("n_forms")
    )


def _current_products(c: Corpus) -> DataFrame:
    return c.whole.products.join(c.current_versions.select("workbook_id"), "workbook_id", "left_semi")


def unmatched_lookup_products(spark: SparkSession, folder: str) -> DataFrame:
    """Product names on current forms that the batch lookup does not cover."""
    c = corpus_for(spark, folder)
    names = normalize_lookup(c.tables.batch_lookup).filter(F.col("product_name").isNotNull()).select(
        F.col("product_name").alias("product")
    ).distinct()
    cols = _current_products(c).join(names, "product", "left_anti")
    per_col = cols.groupBy("product").agg(F.countDistinct("workbook_id").alias("n_forms"))
    lines = c.demand_lines.join(names, "product", "left_anti").groupBy("product").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("qty").alias("qty")
    )
    return per_col.join(lines, "product", "left").select(
        "product", "n_forms", F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce("qty", F.lit(0)).try_cast("decimal(18,6)").alias("qty"),
    )


def product_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Product names used on current forms with their reach and volume."""
    c = corpus_for(spark, folder)
    totals = c.whole.product_totals.join(c.current_versions.select("workbook_id"), "workbook_id", "left_semi")
    per = totals.groupBy("product").agg(
        F.countDistinct("workbook_id").alias("n_forms"), F.sum("total_qty").try_cast("decimal(18,6)").alias("total_qty")
    )
    lines = c.demand_lines.groupBy("product").agg(F.count(F.lit(1)).alias("n_lines"))
    return per.join(lines, "product", "left").select(
        "product", "n_forms", F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"), "total_qty"
    )


def product_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Product names that form authors spell in several ways."""
    c = corpus_for(spark, folder)
    p = c.whole.products.join(c.whole.accepted, "workbook_id", "left_semi")
    g = p.groupBy(F.col("norm_name").alias("name")).agg(
        F.array_sort(F.collect_set("raw_name")).alias("spellings"), F.countDistinct("workbook_id").alias("n_forms")
    )
    return g.filter(F.size("spellings") >= 2)


# -- audits of accepted forms ---------------------------------------------------------------------------


def unparsed_quantity_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Product cells holding text that is not a number (counted as zero)."""
    p = corpus_for(spark, folder).whole
    cells = cells_of(p.kept_rows.filter("accepted")).filter(parse_decimal("raw").isNull())
    return cells.select("workbook_id", cell_address("product_col", "row_no").alias("src_cell"), "product", "raw")


def merged_quantity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines whose quantity was copied from a merged range."""
    p = corpus_for(spark, folder).whole
    d = lines_of(p.kept_rows.filter("accepted")).filter(F.col("from_merge"))
    return d.select("workbook_id", "src_cell", cell_address("anchor_col", "anchor_row").alias("anchor_cell"), "qty")


def form_layout_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The layout found in every accepted form."""
    c = corpus_for(spark, folder)
    p = c.whole
    acc = p.accepted
    n_products = p.products.groupBy("workbook_id").agg(F.count(F.lit(1)).alias("n_products"))
    n_rows = p.kept_rows.groupBy("workbook_id").agg(F.count(F.lit(1)).alias("n_body_rows"))
    n_lines = p.detail_lines.groupBy("workbook_id").agg(F.count(F.lit(1)).alias("n_lines"))
    d = (
        acc.join(c.registry.select("workbook_id", "profile"), "workbook_id", "left")
        .join(p.chosen_sheet, "workbook_id", "left")
        .join(p.layout.select("workbook_id", "header_row"), "workbook_id", "left")
        .join(p.body, "workbook_id", "left")
        .join(p.bounds.select("workbook_id", F.col("b1").alias("summary_row")), "workbook_id", "left")
        .join(n_products, "workbook_id", "left").join(n_rows, "workbook_id", "left").join(n_lines, "workbook_id", "left")
    )
    return d.select(
        "workbook_id", "profile", "sheet_no", "sheet_name", "header_row", "body_start", "body_end", "summary_row",
        *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in ("n_products", "n_body_rows", "n_lines")],
    )


def resubmission_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per store key and product: quantity in the previous accepted version against the latest."""
    c = corpus_for(spark, folder)
    acc = c.verdicts.filter(F.col("status") != "rejected").select("workbook_id")
    r = c.registry.filter(F.col("form_key").isNotNull()).join(acc, "workbook_id", "left_semi")
    ver = F.struct("version", "workbook_id")
    latest = r.groupBy("form_key").agg(F.max(ver).alias("a"))
    previous = r.join(latest, "form_key").filter(ver < F.col("a")).groupBy("form_key").agg(F.max(ver).alias("b"))
    pairs = latest.join(previous, "form_key")
    sides = pairs.select("form_key", F.col("a.workbook_id").alias("workbook_id"), F.lit("after").alias("side")).unionByName(
        pairs.select("form_key", F.col("b.workbook_id").alias("workbook_id"), F.lit("before").alias("side"))
    )
    lines = lines_of(c.whole.rows_of(sides), "form_key", "side")
    sums = lines.groupBy("form_key", *KEYS, "product").pivot("side", ["before", "after"]).agg(F.sum("qty"))
    out = sums.select(
        "form_key", *KEYS, "product",
        F.coalesce("before", F.lit(0)).try_cast("decimal(18,6)").alias("qty_before"),
        F.coalesce("after", F.lit(0)).try_cast("decimal(18,6)").alias("qty_after"),
    )
    return out.filter(~F.col("qty_before").eqNullSafe(F.col("qty_after")))


# -- follow-up reports ----------------------------------------------------------------------------------


def submitter_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per submitting team: how many of its registered forms converted cleanly, disagreed with
    their own declared totals, or were rejected, for follow-up with the team."""
    c = corpus_for(spark, folder)
    v = c.verdicts.join(c.registry.select("workbook_id", "submitted_by"), "workbook_id")
    g = v.groupBy("submitted_by").agg(
        F.count(F.lit(1)).alias("n_forms"),
        F.count(F.when(F.col("status") == "ok", F.lit(1))).alias("n_ok"),
        F.count(F.when(F.col("status") == "mismatch", F.lit(1))).alias("n_mismatch"),
        F.count(F.when(F.col("status") == "rejected", F.lit(1))).alias("n_rejected"),
    )
    return g.withColumn("rejected_rate", (F.col("n_rejected") / F.col("n_forms")).cast("double"))


def unordered_product_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Product columns of accepted forms, scanned or uploaded, that no store row ordered (no positive line),
    with the column's total, to prune unused products from forms and the catalogue."""
    p = corpus_for(spark, folder).whole
    ordered = p.detail_lines.select("workbook_id", "product_col").distinct()
    cols = p.product_totals.join(p.accepted, "workbook_id", "left_semi")
    return cols.join(ordered, ["workbook_id", "product_col"], "left_anti").select(
        "workbook_id", "product_col", "product", "total_qty"
    )

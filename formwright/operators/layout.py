"""Finding the tables of a form: header, repeated header (summary), body, columns and rows.

Per-column facts of a form are bounded by the worksheet format (at most 16384 columns), so they
are gathered into one row per form holding arrays indexed by column number.  Per-cell lookups
then cost O(1) and the only joins against the sheet rows are on ``workbook_id``, where adaptive
execution splits a hot workbook.  Per-row facts come from the row's own list of cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formwright.functions import upper_text
from formwright.operators.ordering import explode_range


def header_cells(rows: DataFrame, conf: DataFrame) -> DataFrame:
    """Prepared values on each form's header row: ``(workbook_id, col_no, raw_name)``."""
    at = conf.select("workbook_id", "sheet_no", F.col("header_row").alias("row_no"))
    # Layouts are few, and so are the row numbers that they give for the header.
    some = rows.join(F.broadcast(at.select("row_no").distinct()), "row_no", "left_semi")
    return some.join(at, ["workbook_id", "sheet_no", "row_no"]).select("workbook_id", F.inline("cells")).filter(
        "value is not null").select("workbook_id", "col_no", F.col("value").alias("raw_name"))


def sheet_extent(rows: DataFrame, conf: DataFrame) -> DataFrame:
    """Largest column and row holding a prepared value, per form."""
    held = F.transform(F.filter("cells", lambda c: c["value"].isNotNull()), lambda c: c["col_no"])
    widths = rows.select("workbook_id", "sheet_no", "row_no", F.array_max(held).alias("width")).filter("width is not null")
    return widths.groupBy("workbook_id", "sheet_no").agg(
        F.max("width").alias("max_col"), F.max("row_no").alias("last_row")
    ).join(conf.select("workbook_id", "sheet_no"), ["workbook_id", "sheet_no"]).drop("sheet_no")


def promote_header(conf: DataFrame, extent: DataFrame, headers: DataFrame) -> DataFrame:
    """One row per column 1..max_col of each form with its header text (``raw_name``) or null.

    A worksheet has at most 16384 columns, so each form's column list is generated in place."""
    forms = conf.select("workbook_id").join(extent, "workbook_id")
    cols = forms.select("workbook_id", F.explode(F.sequence(F.lit(1), F.col("max_col"))).alias("col_no"))
    return cols.join(headers, ["workbook_id", "col_no"], "left")


def kept_columns(columns: DataFrame) -> DataFrame:
    """Columns 1..last_col (the last named header) with normalized and de-duplicated names."""
    last = Window.partitionBy("workbook_id")
    named = columns.withColumn(
        "last_col", F.max(F.when(F.col("raw_name").isNotNull(), F.col("col_no"))).over(last)
    ).filter(F.col("col_no") <= F.col("last_col"))
    normalized = named.withColumn("norm_name", F.coalesce(upper_text("raw_name"), F.lit("NAN")))
    # Partitions hold the columns of one form sharing a name: bounded by the column limit.
    repeat = Window.partitionBy("workbook_id", "norm_name").orderBy("col_no")
    k = F.row_number().over(repeat) - 1
    return normalized.withColumn("repeat_no", k).withColumn(
        "name",
        F.when(F.col("repeat_no") > 0, F.concat(F.col("norm_name"), F.lit("_"), F.col("repeat_no").cast("string")))
        .otherwise(F.col("norm_name")),
    )


def _dense(values_by_col, size) -> F.Column:
    """Array indexed by column number (1-based) from a list of (col_no, value) structs."""
    # The one-element array holds the map, which is thus built once and not for every column.
    return F.get(F.transform(
        F.array(F.map_from_entries(values_by_col)),
        lambda by_col: F.transform(F.sequence(F.lit(1), size), lambda i: F.try_element_at(by_col, i)),
    ), F.lit(0))


def form_layout(conf: DataFrame, extent: DataFrame, columns: DataFrame, kept: DataFrame) -> DataFrame:
    """One row per form with its settings and column facts.

    Arrays are indexed by column number: ``raw_names`` (1..max_col), ``names`` (kept columns,
    de-duplicated) and ``is_key`` (header matches a key name).  Arrays with one element per key:
    ``key_cols`` and ``key_is_country``.  Scalars: ``last_col``, the product range
    ``prod_first``..``prod_last``, ``country_c`` (first column named like the country column),
    ``store_c`` and ``code_c`` (the store's name and code), the tally band, ``missing_key`` and ``missing_column`` (a key or the country)."""
    raw = columns.groupBy("workbook_id").agg(
        F.collect_list(F.struct("col_no", "raw_name")).alias("_raw_entries")
    )
    kept_agg = kept.groupBy("workbook_id").agg(
        F.max("last_col").alias("last_col"),
        F.collect_list(F.struct("col_no", "name")).alias("_name_entries"),
    )
    d = conf.join(extent, "workbook_id").join(raw, "workbook_id").join(kept_agg, "workbook_id", "left")
    d = d.withColumn("raw_names", _dense(F.col("_raw_entries"), F.col("max_col")))
    d = d.withColumn(
        "names",
        F.when(F.col("last_col").isNotNull(), _dense(F.col("_name_entries"), F.col("last_col"))),
    )
    main_u = F.transform(F.col("main_cols"), lambda c: upper_text(c))
    d = d.withColumn("_main_u", main_u).withColumn("_country_u", upper_text("country_col"))
    d = d.withColumn(
        "is_key",
        F.transform(F.col("raw_names"), lambda n: F.coalesce(F.array_contains(F.col("_main_u"), upper_text(n)), F.lit(False))),
    )

    def first_col(name):
        """The first kept column with this final name: a repeated header may take the name of a later one."""
        return F.nullif(F.array_position("names", name), F.lit(0)).cast("int")

    def missing(name):
        return ~F.coalesce(F.array_contains("names", name), F.lit(False))

    d = d.withColumn("missing_key", F.exists("_main_u", missing))
    d = d.withColumn("missing_column", F.col("missing_key") | missing(F.col("_country_u")))
    d = d.withColumn("country_c", first_col(F.col("_country_u")))
    d = d.withColumn("key_cols", F.transform("_main_u", first_col))
    d = d.withColumn("key_is_country", F.transform("_main_u", lambda name: F.coalesce(name == F.col("_country_u"), F.lit(False))))
    d = d.withColumn("n_keys", F.size("main_cols"))
    d = d.withColumn("store_c", first_col(upper_text("store_col"))).withColumn("code_c", first_col(upper_text("storesap_col")))
    front = F.col("props_header_start_col")
    end = F.col("props_header_end_col")
    d = d.withColumn("prod_first", front + 1).withColumn(
        "prod_last", F.least(F.col("last_col") + F.when(end < 0, end).otherwise(F.lit(0)), F.col("last_col"))
    )
    d = d.withColumn("tally_first", front + 1).withColumn("tally_last", front + F.col("props_header_tally_first"))
    tally_names = F.filter(
        F.sequence(F.col("tally_first"), F.greatest(F.col("tally_last"), F.col("tally_first"))),
        lambda c: (c <= F.col("tally_last")) & F.try_element_at(F.col("raw_names"), c).isNotNull(),
    )
    d = d.withColumn("n_tally_named", F.when(F.col("tally_last") >= F.col("tally_first"), F.size(tally_names)).otherwise(F.lit(0)))
    return d.drop("_raw_entries", "_name_entries", "_main_u", "_country_u")


def row_facts(rows: DataFrame) -> DataFrame:
    """Facts of each row below the header, from sheet rows joined to their form layout.

    One row per ``(workbook_id, row_no)`` with a cell position: whether it repeats the tally
    headers (``is_boundary``), holds a key (``has_key``), holds any value (``nonblank``), holds a
    subtotal marker within the kept columns (``has_marker``), the values of the country
    column, the column right of it, the key columns, and the store's name and code, and
    ``products``: its filled cells in product columns."""
    d = rows.filter((F.col("row_no") > F.col("header_row")) & (F.size("cells") > 0)).withColumn(
        "held", F.filter("cells", lambda c: c["value"].isNotNull()))
    next_c = F.col("country_c") + 1
    role_cols = F.concat(F.array(F.col("country_c"), next_c, F.col("store_c"), F.col("code_c")), F.col("key_cols"))
    d = d.withColumn("_role_cols", role_cols)
    d = d.withColumn("_roles", F.filter("held", lambda c: F.coalesce(F.array_contains("_role_cols", c["col_no"]), F.lit(False))))
    in_tally = F.filter("held", lambda c: c["col_no"].between(F.col("tally_first"), F.col("tally_last")))
    matches = F.filter(in_tally, lambda c: c["value"] == F.try_element_at("raw_names", c["col_no"]))
    blocks = F.exists(in_tally, lambda c: F.try_element_at("raw_names", c["col_no"]).isNull())
    has_key = F.exists("held", lambda c: F.coalesce(F.try_element_at("is_key", c["col_no"]), F.lit(False)))
    has_marker = F.exists("held", lambda c: F.coalesce(
        (c["col_no"] <= F.col("last_col")) & F.array_contains("drop_rows_with", c["value"]), F.lit(False)))
    in_products = F.filter("held", lambda c: F.coalesce(c["col_no"].between(F.col("prod_first"), F.col("prod_last")), F.lit(False)))
    products = F.transform(in_products, lambda c: F.struct(
        c["col_no"].alias("product_col"), c["value"].alias("raw"),
        c["from_merge"].alias("from_merge"), c["anchor_row"].alias("anchor_row"), c["anchor_col"].alias("anchor_col"),
        c["colour"].alias("cell_colour")))

    def pick(target):
        found = F.filter("_roles", lambda c: c["col_no"] == target)
        return F.try_element_at(found, F.lit(1))["value"]

    return d.select(
        "workbook_id", "row_block", "row_no", has_key.alias("has_key"), (F.size("held") > 0).alias("nonblank"), has_marker.alias("has_marker"),
        pick(F.col("country_c")).alias("country_raw"), F.when(next_c <= F.col("last_col"), pick(next_c)).alias("next_raw"),
        pick(F.col("store_c")).alias("store"), pick(F.col("code_c")).alias("store_code"),
        F.transform("key_cols", pick).alias("keys_raw"),
        ((F.col("n_tally_named") > 0) & (F.size(matches) == F.col("n_tally_named")) & ~blocks).alias("is_boundary"),
        products.alias("products"),
    )


def boundaries(facts: DataFrame) -> DataFrame:
    """First and second repeated-header rows (``b1``, ``b2``) of each form that has one."""
    rows = facts.filter(F.col("is_boundary")).select("workbook_id", "row_no")
    first = rows.groupBy("workbook_id").agg(F.min("row_no").alias("b1"))
    second = (
        rows.join(first, "workbook_id")
        .filter(F.col("row_no") > F.col("b1"))
        .groupBy("workbook_id")
        .agg(F.min("row_no").alias("b2"))
    )
    return first.join(second, "workbook_id", "left")


def body_start(facts: DataFrame, layout: DataFrame, bounds: DataFrame) -> DataFrame:
    """First main-table row whose key columns are all blank, per form: ``body_start``, ``body_end``.

    Rows with a key form runs; the first blank row is the row after the header when that row
    has no key, or else the row after the end of some run.  Only rows below the first
    repeated header (the main table) count."""
    keyed = facts.filter(F.col("has_key")).select("workbook_id", "row_no")
    after_run = keyed.select("workbook_id", (F.col("row_no") + 1).alias("row_no")).join(
        keyed, ["workbook_id", "row_no"], "left_anti"
    )
    top = layout.select("workbook_id", (F.col("header_row") + 1).alias("row_no")).join(
        keyed, ["workbook_id", "row_no"], "left_anti"
    )
    ok = layout.filter(~F.col("missing_key")).select("workbook_id").join(bounds, "workbook_id")
    return (
        after_run.unionByName(top)
        .join(ok, "workbook_id")
        .filter(F.col("row_no") <= F.col("b1") - 1)
        .groupBy("workbook_id", "b1")
        .agg(F.min("row_no").alias("body_start"))
        .select("workbook_id", "body_start", (F.col("b1") - 1).alias("body_end"))
    )


def sections(layout: DataFrame, bounds: DataFrame) -> DataFrame:
    """Every row from below the header to the last used row, tagged main (0) or summary (1).

    Rows from the second repeated header on are left out; forms without a repeated header
    have no rows."""
    d = layout.select("workbook_id", "header_row", "last_row").join(bounds, "workbook_id")
    stop = F.when(F.col("b2").isNotNull(), F.col("b2") - 1).otherwise(F.col("last_row"))
    rows = explode_range(d, F.col("header_row") + 1, stop, "row_no")
    return rows.select(
        "workbook_id", "row_no", F.when(F.col("row_no") < F.col("b1"), F.lit(0)).otherwise(F.lit(1)).alias("section_no")
    )


def summary_rows(layout: DataFrame, bounds: DataFrame) -> DataFrame:
    """The first ``no_summary_table_rows`` rows of each summary (header and blank rows count)."""
    d = layout.select("workbook_id", "last_row", "no_summary_table_rows").join(bounds, "workbook_id")
    end1 = F.when(F.col("b2").isNotNull(), F.col("b2") - 1).otherwise(F.col("last_row"))
    stop = F.least(end1, F.col("b1") + F.col("no_summary_table_rows") - 1)
    rows = explode_range(d, F.col("b1"), stop, "row_no")
    return rows.select("workbook_id", "row_no", (F.col("row_no") - F.col("b1")).alias("offset"))

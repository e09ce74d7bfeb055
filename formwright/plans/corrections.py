"""What to correct on the forms: totals that disagree, typing errors, stale sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formwright.functions import parse_decimal
from formwright.operators.grid import merged_grid, prepare_values
from formwright.operators.ordering import global_rank
from formwright.plans.forms import corpus_for
from formwright.plans.pipeline import CHECK_COLUMNS
from formwright.session import reliable_checkpoint


def mismatch_causes(checks: DataFrame, product_cells: DataFrame) -> DataFrame:
    """Why each disagreeing total of ``checks`` disagrees, from the cells that were added up.

    The first cause that holds counts: the declared total is no number; it counts merged
    quantities once, not once per cell; subtotal rows were added up as stores; something else."""
    wrong = checks.filter(~F.col("matches"))
    cells = product_cells.groupBy("workbook_id", "product_col").agg(
        F.sum(F.when(F.col("from_merge"), F.col("qty"))).alias("merged"),
        F.count(F.when(parse_decimal("raw").isNull(), F.lit(1))).alias("texts"))
    d = wrong.join(cells, ["workbook_id", "product_col"], "left").withColumn(
        "merged_qty", F.coalesce("merged", F.lit(0)).cast("decimal(38,6)"))
    rest = F.col("main_qty") - F.col("merged_qty")
    cause = (F.when(F.col("summary_qty").isNull(), "no_number").when(rest == F.col("summary_qty"), "merged")
             .when(rest == F.col("summary_qty") * 2, "subtotals").otherwise("other"))
    return d.select("workbook_id", "product_col", "product", "main_qty", "summary_qty", "merged_qty",
                    F.coalesce("texts", F.lit(0)).cast("long").alias("n_text"), cause.alias("cause"))


def explain_total_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    p = corpus_for(spark, folder).converted
    return mismatch_causes(p.checks, p.product_cells)


def exact_medians(rows: DataFrame, key: str, value: str) -> DataFrame:
    """``key, median``: the exact median of positive decimals, the mean of the middle two if they differ.

    Equal values are counted first.  A key's values are then cut into ranges that double sixteen
    times as slowly as the values do; only the ranges that hold the middle are sorted."""
    counted = rows.groupBy(key, value).agg(F.count(F.lit(1)).alias("n")).withColumn(
        "range", F.floor(F.log2(F.col(value).cast("double")) * 16))
    ranges = counted.groupBy(key, "range").agg(F.sum("n").alias("held"))
    by_range = Window.partitionBy(key).orderBy("range")
    ranges = ranges.withColumn("upto", F.sum("held").over(by_range)).withColumn(
        "total", F.sum("held").over(Window.partitionBy(key)))
    low, high = F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1
    holds = lambda place: (F.col("upto") >= place) & (F.col("upto") - F.col("held") < place)
    middle = counted.join(ranges.filter(holds(low) | holds(high)), [key, "range"])
    inside = Window.partitionBy(key, "range").orderBy(value)
    place = F.col("upto") - F.col("held") + F.sum("n").over(inside)
    return middle.withColumn("place", place).groupBy(key).agg(
        F.min(F.when(F.col("place") >= low, F.col(value))).alias("a"), F.min(F.when(F.col("place") >= high, F.col(value))).alias("b")
    ).select(key, ((F.col("a") + F.col("b")) * F.lit("0.5").cast("decimal(2,1)")).cast("decimal(20,7)").alias("median"))


def outlier_order_quantities(spark: SparkSession, folder: str, factor: int = 10) -> DataFrame:
    """Order lines above ``factor`` times the median quantity of their product, with the team to ask."""
    c = corpus_for(spark, folder)
    lines = c.demand_lines.select("workbook_id", "src_cell", "product", "qty")
    high = lines.join(exact_medians(lines, "product", "qty"), "product").filter(F.col("qty") > F.col("median") * factor)
    return high.join(c.registry.select("workbook_id", "submitted_by"), "workbook_id", "left").select(
        "workbook_id", "src_cell", "product", "qty", F.col("median").alias("median_qty"), "submitted_by")


def compare_hidden_sheets(chosen: DataFrame, sheets: DataFrame, cells: DataFrame, merges: DataFrame) -> DataFrame:
    """Forms whose first sheet is hidden and differs from the ``chosen`` one, with the number of differences."""
    first = sheets.groupBy("workbook_id").agg(F.min(F.struct("sheet_no", "sheet_name", "visible")).alias("first"))
    pairs = chosen.join(first, "workbook_id").filter(
        ~F.col("first.visible") & (F.col("first.sheet_no") != F.col("sheet_no"))).select(
        "workbook_id", F.col("first.sheet_no").alias("hidden_no"), F.col("first.sheet_name").alias("hidden_sheet"),
        F.col("sheet_no").alias("chosen_no"), F.col("sheet_name").alias("chosen_sheet"))
    pairs = reliable_checkpoint(pairs)  # read for every table of the grid
    wanted = pairs.select("workbook_id", F.explode(F.array("hidden_no", "chosen_no")).alias("sheet_no"))
    of_pairs = lambda rows: rows.join(wanted, ["workbook_id", "sheet_no"], "left_semi")
    values = prepare_values(merged_grid(of_pairs(cells), of_pairs(merges))).filter("value is not null")
    both = values.join(pairs, "workbook_id").groupBy("workbook_id", "hidden_sheet", "chosen_sheet", "row_no", "col_no").agg(
        F.max(F.when(F.col("sheet_no") == F.col("hidden_no"), F.col("value"))).alias("hidden"),
        F.max(F.when(F.col("sheet_no") == F.col("chosen_no"), F.col("value"))).alias("chosen"))
    count = lambda condition: F.count(F.when(condition, F.lit(1)))
    return both.filter(~F.col("hidden").eqNullSafe(F.col("chosen"))).groupBy("workbook_id", "hidden_sheet", "chosen_sheet").agg(
        count(F.col("hidden").isNotNull() & F.col("chosen").isNotNull()).alias("n_changed"),
        count(F.col("chosen").isNull()).alias("n_only_hidden"), count(F.col("hidden").isNull()).alias("n_only_chosen"))


def stale_hidden_sheet_audit(spark: SparkSession, folder: str) -> DataFrame:
    c = corpus_for(spark, folder)
    return compare_hidden_sheets(c.whole.chosen_sheet, *c.grids())


DEFAULT_CHECK_SORT = [("matches", "asc"), ("main_qty", "desc")]


def sort_cross_check(spark: SparkSession, folder: str, order: list[tuple[str, str]] | None = None) -> DataFrame:
    """Cross-check rows of all forms ranked by the given columns, by default the worst disagreements first."""
    order = order or DEFAULT_CHECK_SORT
    unknown = [name for name, _ in order if name not in CHECK_COLUMNS]
    if unknown:
        raise ValueError(f"not columns of the cross-check: {unknown}")
    by = [F.col(name).asc_nulls_first() if direction.lower().startswith("asc") else F.col(name).desc_nulls_last()
          for name, direction in order]
    used = dict.fromkeys(["workbook_id", "product_col", *[name for name, _ in order]])
    checks = corpus_for(spark, folder).converted.checks.select(*used)
    return global_rank(checks, [*by, F.col("workbook_id").asc(), F.col("product_col").asc()], "sort_rank").select(
        "workbook_id", "product_col", "sort_rank")

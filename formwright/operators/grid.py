"""Cell grid preparation: repeated deliveries, merged ranges, trimming, missing tokens, colours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formwright.functions import NO_FILL, normalize_colour, null_tokens, strip_whitespace
from formwright.operators.ordering import alike, block_of, explode_range, tasks_for

ROW_KEY = ["workbook_id", "sheet_no", "row_no"]
CELL_KEY = [*ROW_KEY, "col_no"]
# Sheet rows are dealt to tasks by form and block of ``WIDE_ROWS`` rows: a large form is spread, and what
# is known of a form needs one copy per block to meet its rows.
DEAL_KEY = ["workbook_id", "row_block"]

# A range with an empty top-left cell fills nothing.  Above this number of positions it is not
# expanded but compared with the rows there are, in blocks of this many rows.
WIDE_RANGE = 1024
WIDE_ROWS = 256


def distinct_cells(cells: DataFrame) -> DataFrame:
    """One row per cell position; repeated deliveries of a cell are exact copies.

    The cells are dealt out first: nearly all differ, so folding them where they are read would only
    hold them in memory."""
    return cells.repartition(tasks_for(cells), *CELL_KEY).dropDuplicates(CELL_KEY)


def trim_cells(cells: DataFrame) -> DataFrame:
    """Stored values stripped of outer Unicode whitespace, one row per position with a value."""
    return (
        distinct_cells(cells)
        .filter(F.col("value").isNotNull())
        .select(*CELL_KEY, strip_whitespace("value").alias("value"))
    )


def normalize_colours(cells: DataFrame) -> DataFrame:
    """Fill colour of every cell position, with a missing fill and theme 0 shown as no fill."""
    return distinct_cells(cells).select(*CELL_KEY, normalize_colour("fill").alias("colour"))


def gathered_rows(cells: DataFrame, merges: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per sheet row, partitioned by ``DEAL_KEY``: ``items`` holds its stored cells and the merged ranges that start in it.

    Repeated deliveries are exact copies, which the set folds.  This is the only shuffle of the cells, to ``tasks`` tasks
    (as many as they need if not given)."""
    cell = "struct<col_no: int, value: string, fill: string>"
    span = "struct<merge_no: bigint, last_row: int, first_col: int, last_col: int>"
    stored = cells.select(*ROW_KEY, F.struct("col_no", "value", "fill").cast(cell).alias("cell"), F.lit(None).cast(span).alias("range"))
    starts = merges.select(
        "workbook_id", "sheet_no", F.col("first_row").alias("row_no"), F.lit(None).cast(cell).alias("cell"),
        F.struct("merge_no", "last_row", "first_col", "last_col").cast(span).alias("range"))
    # Keys are never null.  Saying so keeps the plan of these rows alike wherever they are read, so that
    # Spark shuffles them once.
    placed = stored.unionByName(starts).filter(" and ".join(f"{name} is not null" for name in ROW_KEY))
    # Dealt out first: a task that gathers what it reads would have to hold all of it.
    return placed.withColumn("row_block", block_of("row_no", WIDE_ROWS)).repartition(tasks or tasks_for(cells), *DEAL_KEY).groupBy("row_block", *ROW_KEY).agg(
        F.collect_set(F.struct("cell", "range")).alias("items"))


def anchored_ranges(rows: DataFrame) -> DataFrame:
    """The merged ranges of gathered rows, each with the value of its top-left cell (``anchor_value``)."""
    item = rows.filter(F.exists("items", lambda i: i["range"].isNotNull())).select("row_block", *ROW_KEY, F.explode("items").alias("i"))
    at_start = item.groupBy("row_block", *ROW_KEY, F.coalesce("i.cell.col_no", "i.range.first_col").alias("first_col")).agg(
        F.max("i.cell.value").alias("anchor_value"), F.collect_set("i.range").alias("ranges"))
    return at_start.select(
        "workbook_id", "sheet_no", F.col("row_no").alias("first_row"), "first_col", "anchor_value", F.explode("ranges").alias("r")
    ).select("*", "r.merge_no", "r.last_row", "r.last_col").drop("r")


def merge_coverage(ranges: DataFrame, cells: DataFrame) -> DataFrame:
    """What merged ranges cover in each sheet row.

    ``covered`` lists positions with the range that governs them: ``merge_value`` is the raw value of
    the top-left cell of the covering range with the lowest ``merge_no`` (null when that cell is empty),
    ``anchor_row``/``anchor_col`` its top-left cell, and ``inner`` whether some covering range has the
    position other than as its top-left cell.  ``wide`` lists large ranges that fill nothing, in the rows there are."""
    area = (F.col("last_row").cast("long") - F.col("first_row") + 1) * (F.col("last_col") - F.col("first_col") + 1)
    is_wide = F.col("anchor_value").isNull() & (area > WIDE_RANGE)
    rows = explode_range(ranges.filter(~is_wide), F.col("first_row"), F.col("last_row"), "row_no")
    positions = rows.filter("last_col >= first_col").withColumn("col_no", F.explode(F.sequence("first_col", "last_col")))
    governed = positions.groupBy(*CELL_KEY).agg(
        F.min(F.struct("merge_no", "anchor_value", "first_row", "first_col")).alias("win"),
        F.max(~((F.col("row_no") == F.col("first_row")) & (F.col("col_no") == F.col("first_col")))).alias("inner"),
    ).select(*ROW_KEY, F.struct(
        "col_no", F.col("win.merge_no").alias("merge_no"), F.col("win.anchor_value").alias("merge_value"),
        F.col("win.first_row").alias("anchor_row"), F.col("win.first_col").alias("anchor_col"), "inner").alias("at"))
    blocks = ranges.filter(is_wide).withColumn("_block", F.explode(
        F.sequence(F.floor(F.col("first_row") / WIDE_ROWS), F.floor(F.col("last_row") / WIDE_ROWS))))
    there = cells.select(*ROW_KEY).unionByName(rows.select(*ROW_KEY)).distinct().withColumn(
        "_block", F.floor(F.col("row_no") / WIDE_ROWS))
    wide = there.join(blocks, ["workbook_id", "sheet_no", "_block"]).filter(
        F.col("row_no").between(F.col("first_row"), F.col("last_row"))
    ).select(*ROW_KEY, F.struct("merge_no", "first_row", "first_col", "last_col").alias("over"))
    return governed.unionByName(wide, allowMissingColumns=True).groupBy(*ROW_KEY).agg(
        F.collect_list("at").alias("covered"), F.collect_list("over").alias("wide"))


def merged_rows(cells: DataFrame, merges: DataFrame, tasks: int | None = None) -> DataFrame:
    """Sheet rows after merge filling: ``cells`` lists the positions that are stored or filled from a range.

    Each has ``col_no``, ``raw`` (own value, or the governing range's top-left value when the own value
    is missing), ``from_merge``, ``anchor_row``/``anchor_col`` of the filling range, and
    ``colour``: the normalized own fill, or no fill for a position inside a range other than as
    its top-left cell.

    A sheet row has at most 16384 cells.  Keeping them together names the workbook once per row, in
    this step and in all that follow."""
    rows = gathered_rows(cells, merges, tasks)
    keys = ["row_block", *ROW_KEY]
    over = merge_coverage(anchored_ranges(rows), cells).withColumn("row_block", block_of("row_no", WIDE_ROWS)).withColumnsRenamed(
        {name: f"over_{name}" for name in keys})
    met = [F.col(name) == F.col(f"over_{name}") for name in DEAL_KEY] + [alike(name, f"over_{name}") for name in ("sheet_no", "row_no")]
    both = rows.join(over, met, "full").withColumns({name: F.coalesce(name, f"over_{name}") for name in keys})
    both = both.withColumn("own", F.transform(F.filter("items", lambda i: i["cell"].isNotNull()), lambda i: i["cell"])).withColumn(
        "by_col", F.map_from_entries(F.transform("covered", lambda c: F.struct(c["col_no"], c))))

    def position(col_no, value, fill, merge):
        """``merge`` is the covering range among those that are listed by position."""
        over = F.filter("wide", lambda w: col_no.between(w["first_col"], w["last_col"]))
        empty = F.exists(over, lambda w: merge["merge_no"].isNull() | (w["merge_no"] < merge["merge_no"]))
        inner = F.exists(over, lambda w: (w["first_row"] != F.col("row_no")) | (w["first_col"] != col_no))
        given = F.when(~F.coalesce(empty, F.lit(False)), merge["merge_value"])
        filled = value.isNull() & given.isNotNull()
        no_fill = F.coalesce(merge["inner"], F.lit(False)) | F.coalesce(inner, F.lit(False))
        return F.struct(
            col_no.alias("col_no"), F.coalesce(value, given).alias("raw"), filled.alias("from_merge"),
            F.when(filled, merge["anchor_row"]).alias("anchor_row"), F.when(filled, merge["anchor_col"]).alias("anchor_col"),
            F.when(no_fill, F.lit(NO_FILL)).otherwise(normalize_colour(fill)).alias("colour"))

    nothing = F.lit(None).cast("string")
    stored = F.transform("own", lambda c: position(c["col_no"], c["value"], c["fill"], F.try_element_at("by_col", c["col_no"])))
    own_cols = F.transform("own", lambda c: c["col_no"])
    absent = F.filter("covered", lambda c: c["merge_value"].isNotNull() & ~F.coalesce(F.array_contains(own_cols, c["col_no"]), F.lit(False)))
    added = F.filter(F.transform(absent, lambda c: position(c["col_no"], nothing, nothing, c)), lambda c: c["raw"].isNotNull())
    lists = F.filter(F.array(stored, added), lambda cells: cells.isNotNull())
    return both.select(*keys, F.flatten(lists).alias("cells"))


def prepared_rows(cells: DataFrame, merges: DataFrame, tasks: int | None = None) -> DataFrame:
    """``merged_rows`` with the prepared ``value`` of each cell in place of ``raw``."""
    return merged_rows(cells, merges, tasks).withColumn("cells", F.transform("cells", lambda c: F.struct(
        c["col_no"].alias("col_no"), prepared_text(c["raw"]).alias("value"), c["from_merge"].alias("from_merge"),
        c["anchor_row"].alias("anchor_row"), c["anchor_col"].alias("anchor_col"), c["colour"].alias("colour"))))


def merged_grid(cells: DataFrame, merges: DataFrame) -> DataFrame:
    """The positions of ``merged_rows``, one row each."""
    return merged_rows(cells, merges).select(*ROW_KEY, F.inline("cells")).select(
        *CELL_KEY, "raw", "from_merge", "anchor_row", "anchor_col", "colour")


def fill_merged_cells(cells: DataFrame, merges: DataFrame) -> DataFrame:
    """Positions with a value after merge filling; ``from_merge`` marks filled positions."""
    return (
        merged_grid(cells, merges)
        .filter(F.col("raw").isNotNull())
        .select(*CELL_KEY, F.col("raw").alias("value"), "from_merge")
    )


def prepared_text(raw: Column | str) -> Column:
    """A cell's text trimmed, null for the missing-value tokens."""
    return null_tokens(strip_whitespace(raw))


def prepare_values(grid: DataFrame) -> DataFrame:
    """Add ``value``: the merge-filled value trimmed, null for the missing-value tokens."""
    return grid.withColumn("value", prepared_text("raw"))


def prepared_cells(cells: DataFrame, merges: DataFrame) -> DataFrame:
    """Prepared value of every position that has a value after merge filling."""
    return prepare_values(merged_grid(cells, merges).filter(F.col("raw").isNotNull())).select(*CELL_KEY, "value")

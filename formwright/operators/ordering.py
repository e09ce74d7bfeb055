"""Order-dependent operations that stay balanced when one group is huge.

A window partitioned by ``workbook_id`` alone would put a whole workbook into one task, and one
workbook may hold a large share of all rows.  These helpers cut each group into blocks of a
bounded number of consecutive positions, work inside the blocks in parallel, and carry the
per-block results (one small row per block) across with a window over block summaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sheet rows per block.  A block holds at most this many rows of one group.
BLOCK_ROWS = 4096

# Block index after every real block, used for rows that sort last (such as total lines).
LAST_BLOCK = 2**31 - 1


# Rows that a task may have to sort at once: some 250 MB of cells, each with the name of its workbook.
TASK_ROWS = 1_000_000


def tasks_for(rows: DataFrame) -> int:
    """How many tasks to deal ``rows`` out to, so that each can sort its share in memory.

    Form names repeat and shrink to almost nothing in a shuffle.  Its size on disk, by which adaptive execution
    joins partitions, thus says little about the memory they need; partitions of an explicit number stay apart."""
    least = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, -(-rows.count() // TASK_ROWS))


def block_of(position: Column | str, size: int = BLOCK_ROWS) -> Column:
    p = F.col(position) if isinstance(position, str) else position
    return F.floor(p / F.lit(size)).cast("int")


def alike(a: str, b: str) -> Column:
    """Whether two numbers are equal, asked in a way that does not make them keys of a join.

    Rows that are partitioned by the keys of a join, and by no others, meet without a shuffle."""
    return F.col(a) - F.col(b) == 0


def forward_fill(df: DataFrame, group_cols: list[str], order_col: str, value_col: str,
                 out_col: str, block_size: int = BLOCK_ROWS, block_col: str | None = None) -> DataFrame:
    """Add ``out_col``: the last non-null ``value_col`` at or before each row of its group.

    ``order_col`` must be unique within a group.  Work is split into blocks of ``block_size``
    consecutive order values; a block takes the last value of earlier blocks when it has none.
    ``block_col`` names a column that numbers such blocks already."""
    block = block_col or "_ff_block"
    keys = list(group_cols) + [block]
    d = df if block_col else df.withColumn(block, block_of(order_col, block_size))
    inside = Window.partitionBy(*keys).orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_ff_own", F.last(value_col, ignorenulls=True).over(inside))
    last_in_block = (
        d.groupBy(*keys)
        .agg(F.max(F.when(F.col(value_col).isNotNull(), F.struct(F.col(order_col), F.col(value_col))))
             .alias("_ff_last"))
        .select(*keys, F.col("_ff_last").getField(value_col).alias("_ff_last"))
    )
    earlier = Window.partitionBy(*group_cols).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    carry = last_in_block.select(*keys, F.last("_ff_last", ignorenulls=True).over(earlier).alias("_ff_carry"))
    return (
        d.join(carry, on=keys, how="left")
        .withColumn(out_col, F.coalesce(F.col("_ff_own"), F.col("_ff_carry")))
        .drop("_ff_block", "_ff_own", "_ff_carry")
    )


def number_rows(df: DataFrame, group_cols: list[str], block_cols: list[Column | str],
                order_cols: list[Column], out_col: str) -> DataFrame:
    """Add ``out_col``: the 0-based position of each row within its group in a total order.

    The order is ``block_cols`` (ascending, non-null) followed by ``order_cols``; blocks must be
    small.  Each block is numbered on its own and shifted by the row count of earlier blocks."""
    block_names = [f"_nr_b{i}" for i in range(len(block_cols))]
    d = df
    for name, expr in zip(block_names, block_cols):
        d = d.withColumn(name, F.col(expr) if isinstance(expr, str) else expr)
    keys = list(group_cols) + block_names
    sizes = d.groupBy(*keys).agg(F.count(F.lit(1)).alias("_nr_n"))
    earlier = Window.partitionBy(*group_cols).orderBy(*block_names).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, F.coalesce(F.sum("_nr_n").over(earlier), F.lit(0)).alias("_nr_offset"))
    inside = Window.partitionBy(*keys).orderBy(*order_cols)
    d = d.withColumn("_nr_pos", F.row_number().over(inside) - 1)
    return (
        d.join(offsets, on=keys, how="inner")
        .withColumn(out_col, (F.col("_nr_offset") + F.col("_nr_pos")).cast("int"))
        .drop(*block_names, "_nr_offset", "_nr_pos")
    )


def global_rank(df: DataFrame, order_cols: list[Column], out_col: str, partitions: int | None = None) -> DataFrame:
    """Add ``out_col``: the 1-based rank of each row in a total order over the whole DataFrame.

    The rows are range-partitioned and sorted in parallel, pinned in the shared checkpoint folder
    so that positions are stable, and each partition's ranks are shifted by the row counts of
    the partitions before it (a table of one row per partition)."""
    from formwright.session import reliable_checkpoint

    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_gr_part", F.spark_partition_id())
        .withColumn("_gr_id", F.monotonically_increasing_id())
    )
    ordered = reliable_checkpoint(ordered)
    positioned = ordered.withColumn("_gr_pos", F.col("_gr_id") - F.shiftleft(F.col("_gr_part").cast("long"), 33))
    counts = positioned.groupBy("_gr_part").agg(F.count(F.lit(1)).alias("_gr_n"))
    before = Window.orderBy("_gr_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: a bounded table, so a single-task window and a broadcast are safe.
    offsets = counts.select("_gr_part", F.coalesce(F.sum("_gr_n").over(before), F.lit(0)).alias("_gr_offset"))
    return (
        positioned.join(F.broadcast(offsets), "_gr_part")
        .withColumn(out_col, (F.col("_gr_offset") + F.col("_gr_pos") + 1).cast("long"))
        .drop("_gr_part", "_gr_id", "_gr_pos", "_gr_offset")
    )


def explode_range(df: DataFrame, start: Column, stop: Column, out_col: str,
                  chunk: int = BLOCK_ROWS) -> DataFrame:
    """One row per integer from ``start`` to ``stop`` inclusive (none when stop < start).

    Long ranges are first cut into chunks, which are spread over the cluster before the
    chunks are expanded, so one huge range is not generated by a single task."""
    # Spread over the cluster's task slots (an explicit count, which adaptive execution keeps).
    n = df.sparkSession.sparkContext.defaultParallelism
    d = df.withColumn("_er_start", start).withColumn("_er_stop", stop).filter(F.col("_er_stop") >= F.col("_er_start"))
    d = d.withColumn(
        "_er_chunk",
        F.explode(F.sequence(F.lit(0), F.floor((F.col("_er_stop") - F.col("_er_start")) / F.lit(chunk)).cast("int"))),
    )
    # Most forms start their ranges at the same row, so the form is part of the key.
    owner = [c for c in ("workbook_id",) if c in d.columns]
    d = d.repartition(n, *owner, "_er_chunk", "_er_start")
    lo = F.col("_er_start") + F.col("_er_chunk") * F.lit(chunk)
    hi = F.least(F.col("_er_stop"), lo + F.lit(chunk - 1))
    return d.withColumn(out_col, F.explode(F.sequence(lo, hi))).drop("_er_start", "_er_stop", "_er_chunk")

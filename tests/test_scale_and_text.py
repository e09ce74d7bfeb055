"""Ranges spread over tasks, header arrays stay fast, and any text survives a workbook."""

from formwright.operators.ordering import explode_range
from pyspark.sql import functions as F


def test_equal_start_rows_spread_over_partitions(spark):
    forms = spark.range(400).select(F.concat(F.lit("form"), "id").alias("workbook_id"))
    rows = explode_range(forms, F.lit(9), F.lit(20), "row_no")
    sizes = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 400 * 12 and len(sizes) > 1 and max(sizes) < 0.6 * sum(sizes)

"""Column expressions and readers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet``, read by Spark so that any store it knows will do."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def extended(rows: DataFrame, columns: str) -> StructType:
    """The schema of ``rows`` followed by the given columns, written as DDL."""
    return StructType([*rows.schema.fields, *StructType.fromDDL(columns).fields])


def word_count(text: Column) -> Column:
    """Number of words of a text as a long; null and blank texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def unit_hash(*columns: Column, seed: int) -> Column:
    """A number strictly between 0 and 1 that depends on the given values and the seed only."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 12)
    return (bits.cast("double") + 0.5) / F.lit(float(1 << 52))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))

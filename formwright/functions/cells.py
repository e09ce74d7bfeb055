"""Spreadsheet cell addressing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _letter(index: Column) -> Column:
    return F.chr(F.lit(65) + index)


def column_letters(col: Column | str) -> Column:
    """Column number in bijective base 26 (1 -> A, 27 -> AA, 16384 -> XFD); '' for n <= 0.

    Three letters cover every column a worksheet can have (up to 16384)."""
    n = F.col(col) if isinstance(col, str) else col
    third = F.when(n > 702, _letter(F.floor((n - 703) / 676) % 26)).otherwise(F.lit(""))
    second = F.when(n > 26, _letter(F.floor((n - 27) / 26) % 26)).otherwise(F.lit(""))
    first = _letter((n - 1) % 26)
    return F.when(n.isNull(), F.lit(None).cast("string")).when(n <= 0, F.lit("")).otherwise(
        F.concat(third, second, first)
    )


def cell_address(col: Column | str, row: Column | str) -> Column:
    """A1-style address such as ``AD11``."""
    r = F.col(row) if isinstance(row, str) else row
    return F.concat(column_letters(col), r.cast("string"))

"""Fill colours of cells and the report's row styles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ARGB text meaning "no fill".
NO_FILL = "00000000"

# Style of total lines in the report: bold, border style 3, light grey background.
TOTAL_BACKGROUND = "#e5e5e5"
TOTAL_BORDER = 3


def normalize_colour(col: Column | str) -> Column:
    """A missing fill and theme colour 0 mean no fill; any other value passes through."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNull() | (c == F.lit("0")), F.lit(NO_FILL)).otherwise(c)


def background_colour(colour: Column | str) -> Column:
    """Report background for a detail line: '#' + RGB of an 8-digit ARGB colour other than no fill."""
    c = F.col(colour) if isinstance(colour, str) else colour
    painted = c.rlike("^[0-9A-Fa-f]{8}$") & (c != F.lit(NO_FILL))
    return F.when(painted, F.concat(F.lit("#"), F.substring(c, 3, 6)))

"""Text clean-up expressions for cell values."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing runs of Unicode White_Space characters plus the information separators
# U+001C..U+001F, which spreadsheet users also see as blank.  `trim` alone strips only spaces.
EDGE_WHITESPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"

# Whole-cell texts that mean "no value" once trimmed (exact and case-sensitive).
MISSING_TOKENS = ("NA", "NONE", "NAN", "NULL", "")


def strip_whitespace(col: Column | str) -> Column:
    """Remove outer Unicode whitespace, keeping inner whitespace, case and accents."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, EDGE_WHITESPACE, "")


def null_tokens(col: Column | str, tokens=MISSING_TOKENS) -> Column:
    """Null out values equal to one of the missing-value tokens."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~c.isin(list(tokens)), c)


def upper_text(col: Column | str) -> Column:
    """Upper-case with full Unicode case mapping (``ß`` becomes ``SS``)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(c)


def _compose(texts: pd.Series) -> pd.Series:
    return texts.str.normalize("NFC")


def composed_upper(col: Column | str) -> Column:
    """Upper-cased text in composed form (NFC), so that neither case nor the encoding of accents tells texts apart.

    Composing needs Python: apply it after repeated texts are folded."""
    return F.pandas_udf(_compose, "string")(upper_text(col))

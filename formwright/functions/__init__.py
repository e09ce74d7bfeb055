"""Column expressions shared by the operators (all JVM-side built-ins)."""

from formwright.functions.cells import cell_address, column_letters
from formwright.functions.colours import NO_FILL, background_colour, normalize_colour
from formwright.functions.numbers import QTY_TYPE, parse_decimal, quantity, zero_qty
from formwright.functions.text import MISSING_TOKENS, composed_upper, null_tokens, strip_whitespace, upper_text

__all__ = [
    "MISSING_TOKENS",
    "NO_FILL",
    "QTY_TYPE",
    "background_colour",
    "cell_address",
    "column_letters",
    "composed_upper",
    "normalize_colour",
    "null_tokens",
    "parse_decimal",
    "quantity",
    "strip_whitespace",
    "upper_text",
    "zero_qty",
]

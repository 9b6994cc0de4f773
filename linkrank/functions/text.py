"""Column expressions for the text formats the jobs read and write.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII whitespace characters: space, tab, LF, CR, VT, FF.
ASCII_WHITESPACE = " \t\n\r\x0b\x0c"

# One token: a maximal run of characters that are not ASCII whitespace.
TOKEN_PATTERN = r"[^ \t\n\r\x0B\f]+"

# A finite decimal number: optional sign, digits with at most one point
# (at least one digit), optional exponent of E or e, optional sign and digits.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def tokens(line: Column | str) -> Column:
    """Array of whitespace-separated tokens, never holding an empty token."""
    return F.regexp_extract_all(_col(line), F.lit(TOKEN_PATTERN), 0)


def trim_ascii(value: Column | str) -> Column:
    """Strip ASCII whitespace from both ends (not Unicode spaces)."""
    return F.btrim(_col(value), F.lit(ASCII_WHITESPACE))


def is_decimal(text: Column | str) -> Column:
    """True when the text is a plain finite decimal number (no NaN, Infinity or comma)."""
    return F.coalesce(_col(text).rlike(DECIMAL_PATTERN), F.lit(False))


def parse_decimal(text: Column | str) -> Column:
    """The double nearest a decimal text, or null when the text is not one."""
    c = _col(text)
    return F.when(is_decimal(c), c.try_cast("double"))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c

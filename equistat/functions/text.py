"""Strict text-to-number rules for raw feed values and uploaded point lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed at both ends of raw lines: space, tab, CR, LF.
_EDGE_WS = " \t\r\n"

# A finite decimal coordinate: optional sign, ASCII digits with an optional
# point, optional exponent.
_DECIMAL = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Spellings of NaN and infinity, told apart from other non-numbers.
_NON_FINITE = r"(?i)\A[+-]?(nan|inf|infinity)\z"


# Unicode white space, as a Python-style strip() removes it: ASCII space,
# tab, line feed, vertical tab, form feed, carriage return, the file/group/
# record/unit separators, next line, no-break space, and the Unicode space
# separators and line/paragraph separators.
UNICODE_WS = (
    r"\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
)


def strip_unicode_ws(col: Column) -> Column:
    """Remove Unicode white space at both ends of a text."""
    return F.regexp_replace(col, f"^[{UNICODE_WS}]+|[{UNICODE_WS}]+$", "")


def strip_ws(col: Column) -> Column:
    """Remove spaces, tabs, carriage returns and line feeds at both ends."""
    return F.btrim(col, F.lit(_EDGE_WS))


def parse_int64(col: Column) -> Column:
    """The signed 64-bit integer a raw value spells, or null when it is bad.

    Leading zeros and a '+' are allowed; decimals, words, hex, underscores,
    non-ASCII digits and values outside the 64-bit range are bad.
    """
    s = strip_ws(col)
    n = s.try_cast("bigint")
    # The cast itself accepts exactly an optional sign and ASCII digits, but
    # also ignores control characters at the ends; the first and last
    # characters are checked so those stay bad.
    first = F.substring(s, 1, 1)
    last = F.substring(s, -1, 1)
    plain = last.between("0", "9") & (first.between("0", "9") | first.isin("+", "-"))
    return F.when(plain, n)


def decimal_field_ok(field: Column) -> Column:
    """True when a (space-trimmed) coordinate field is a plain decimal number."""
    return field.rlike(_DECIMAL)


def non_finite_word(field: Column) -> Column:
    """True when a coordinate field spells NaN or infinity."""
    return field.rlike(_NON_FINITE)

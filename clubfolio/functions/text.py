"""Text cleaning expressions shared by the sheet, universe and price jobs.

Spark's ``trim`` removes only the ASCII space, while sheet cells carry tabs,
no-break spaces and other Unicode spaces.  These expressions strip every
Unicode white-space character (plus the ASCII separators U+001C-U+001F, which
Python's ``str.strip`` also removes) with a regular expression that runs in
the JVM, so cleaning stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters, and U+001C-U+001F, written so that the same
# class works in Java regular expressions and in RE2.
UNICODE_SPACE = (
    r"[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
    r"\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]"
)

# A plain decimal number: optional sign, digits with an optional point, and an
# optional exponent.  Spark's own cast also accepts "1d", "NaN" and hex floats.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Roles a tracked ticker may have in a portfolio's universe list.
VALID_ROLES = ("HOLDING", "WATCHLIST", "BENCHMARK")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    return F.regexp_replace(_col(c), rf"^{UNICODE_SPACE}+|{UNICODE_SPACE}+$", "")


def is_blank(c: Column | str) -> Column:
    """True when the text is null or only white space."""
    return F.coalesce(strip_space(c) == F.lit(""), F.lit(True))


def clean_ticker(c: Column | str) -> Column:
    """Ticker as compared everywhere: stripped and upper-cased; null gives ''."""
    return F.upper(strip_space(F.coalesce(_col(c), F.lit(""))))


def clean_role(c: Column | str) -> Column:
    """Role as compared: all white space removed and upper-cased; null stays null."""
    return F.upper(F.regexp_replace(_col(c), rf"{UNICODE_SPACE}+", ""))


def is_number_text(c: Column | str) -> Column:
    """True when the text is a plain decimal number (see ``NUMBER_PATTERN``)."""
    return _col(c).rlike(NUMBER_PATTERN)


def parse_number(c: Column | str) -> Column:
    """Parse plain decimal text to double; anything else gives null (never raises)."""
    c = _col(c)
    return F.when(is_number_text(c), c.try_cast("double"))


def shares_text(c: Column | str) -> Column:
    """Share cell with every comma removed and surrounding white space stripped."""
    return strip_space(F.replace(_col(c), F.lit(","), F.lit("")))


def parse_shares(c: Column | str) -> Column:
    """Share count: empty or null gives null, a number gives its value, junk null."""
    return parse_number(shares_text(c))


def is_junk_shares(c: Column | str) -> Column:
    """True when the cleaned share cell is non-empty but not a number."""
    t = shares_text(c)
    return F.coalesce((t != F.lit("")) & ~is_number_text(t), F.lit(False))

"""Column expressions used by the operators."""

from clubfolio.functions.dates import (
    add_months,
    as_date,
    lookback_start,
    lookback_start_col,
    month_index,
    month_start,
    utc_date,
)
from clubfolio.functions.text import (
    NUMBER_PATTERN,
    UNICODE_SPACE,
    VALID_ROLES,
    clean_role,
    clean_ticker,
    is_blank,
    is_junk_shares,
    is_number_text,
    parse_number,
    parse_shares,
    shares_text,
    strip_space,
)

__all__ = [
    "NUMBER_PATTERN", "UNICODE_SPACE", "VALID_ROLES", "add_months", "as_date",
    "clean_role", "clean_ticker", "is_blank", "is_junk_shares", "is_number_text",
    "lookback_start", "lookback_start_col", "month_index", "month_start",
    "parse_number", "parse_shares", "shares_text", "strip_space", "utc_date",
]

"""Column-level building blocks: parsing raw text, normalising names and codes."""

from ledgerlake.functions.parse import (
    NA_TOKENS,
    null_if_na,
    to_date,
    to_int,
    to_money,
    to_timestamp,
    money_in_range,
)
from ledgerlake.functions.text import (
    default_if_blank,
    is_valid_email,
    match_key,
    normalize_code,
    standardize,
    title_case,
)

__all__ = [
    "NA_TOKENS",
    "null_if_na",
    "to_date",
    "to_int",
    "to_money",
    "to_timestamp",
    "money_in_range",
    "default_if_blank",
    "is_valid_email",
    "match_key",
    "normalize_code",
    "standardize",
    "title_case",
]

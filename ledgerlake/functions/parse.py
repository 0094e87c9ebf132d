"""Strict text-to-type parsing for raw feed values.

Every parser returns NULL when the text does not have the expected shape, so a
caller can tell a malformed value (non-NULL text, NULL result) from a missing
one.  All parsers are native Spark expressions and do not depend on the
session's ANSI setting: they guard the shape with a regular expression and
then use ``try_cast``/``try_to_date``, which never raise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that load as NULL, besides the empty field: the default
# missing-value markers of pandas.
NA_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

INT_PATTERN = r"^[+-]?[0-9]+\z"
MONEY_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
SLASH_DATE_PATTERN = r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}\z"
COMPACT_DATE_PATTERN = r"^[0-9]{8}\z"
US_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
# Date, optional time (T or space separated, optional seconds and fraction),
# optional zone offset.  The offset is ignored, as a zone-less timestamp does.
TIMESTAMP_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[T ]([0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,6})?)?))?"
    r"(?:[+-][0-9]{2}(?::?[0-9]{2})?|Z)?\z"
)

MONEY_TYPE = "decimal(18,2)"
# A decimal(18,2) holds at most 16 integer digits.
MONEY_LIMIT = 10 ** 16


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_na(c: Column | str) -> Column:
    """The empty field and the NA tokens become NULL; all other text is kept as is."""
    c = _col(c)
    return F.when(~(c.isin(*NA_TOKENS) | (c == F.lit(""))), c)


def to_int(c: Column | str) -> Column:
    """Space-trimmed decimal text as a 32-bit integer: '007' and ' 7 ' give 7."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INT_PATTERN), t.try_cast("int"))


def to_money(c: Column | str) -> Column:
    """Plain decimal text as decimal(18,2), rounding half away from zero."""
    t = F.trim(_col(c))
    return F.when(t.rlike(MONEY_PATTERN), t.try_cast(MONEY_TYPE))


def money_in_range(c: Column | str) -> Column:
    """False when well-formed decimal text needs more than 16 integer digits."""
    t = F.trim(_col(c))
    wide = t.try_cast("decimal(38,2)")
    return F.when(t.rlike(MONEY_PATTERN), F.coalesce(F.abs(wide) < F.lit(MONEY_LIMIT), F.lit(False)))


def to_date(c: Column | str) -> Column:
    """Date from yyyy-mm-dd, yyyy/mm/dd, yyyymmdd or mm/dd/yyyy; impossible days give NULL."""
    t = F.trim(_col(c))
    return (
        F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-M-d"))
        .when(t.rlike(SLASH_DATE_PATTERN), F.try_to_date(t, "yyyy/M/d"))
        .when(t.rlike(COMPACT_DATE_PATTERN), F.try_to_date(t, "yyyyMMdd"))
        .when(t.rlike(US_DATE_PATTERN), F.try_to_date(t, "M/d/yyyy"))
    )


def to_timestamp(c: Column | str) -> Column:
    """Zone-less timestamp from a date-time; a trailing zone offset is ignored."""
    t = F.trim(_col(c))
    day = F.regexp_extract(t, TIMESTAMP_PATTERN, 1)
    clock = F.nullif(F.regexp_extract(t, TIMESTAMP_PATTERN, 2), F.lit(""))
    return F.when(t.rlike(TIMESTAMP_PATTERN), F.concat_ws(" ", day, clock).try_cast("timestamp_ntz"))

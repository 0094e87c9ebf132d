"""Text normalisation rules used by the silver cleaning jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# A maximal run of letters or digits (any script), or a maximal run of anything else.
_WORD_OR_GAP = r"[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+"

# Case-insensitive email shape; \z anchors at the very end, so a trailing
# newline does not match.
EMAIL_PATTERN = r"(?i)^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_code(c: Column | str) -> Column:
    """Trim spaces and upper-case."""
    return F.upper(F.trim(_col(c)))


def match_key(c: Column | str) -> Column:
    """Trim spaces and lower-case, the form vocabularies are matched on."""
    return F.lower(F.trim(_col(c)))


def title_case(c: Column | str) -> Column:
    """Upper-case the first character of every letter-or-digit run and lower-case the rest.

    Unlike Spark's ``initcap``, a word starts after any character that is not a
    letter or digit, so "o'brien mary-jane" gives "O'Brien Mary-Jane".
    NULL stays NULL and the empty string stays empty.
    """
    c = _col(c)
    pieces = F.regexp_extract_all(c, F.lit(_WORD_OR_GAP), 0)
    cased = F.transform(
        pieces,
        lambda w: F.concat(F.upper(w.substr(F.lit(1), F.lit(1))), F.lower(w.substr(F.lit(2), F.length(w)))),
    )
    return F.when(c.isNotNull(), F.array_join(cased, ""))


def default_if_blank(c: Column | str, default: str) -> Column:
    """NULL or empty text becomes ``default``."""
    return F.coalesce(F.nullif(_col(c), F.lit("")), F.lit(default))


def standardize(c: Column | str, vocabulary: Mapping[str, str], other: str = "Unknown") -> Column:
    """Map the trimmed lower-case text through ``vocabulary``; anything else, NULL included, is ``other``."""
    key = match_key(c)
    expr = None
    for raw, label in vocabulary.items():
        expr = F.when(key == F.lit(raw), F.lit(label)) if expr is None else expr.when(key == F.lit(raw), F.lit(label))
    return expr.otherwise(F.lit(other)) if expr is not None else F.lit(other)


def is_valid_email(c: Column | str) -> Column:
    """True when the space-trimmed text is a plausible address; NULL gives false."""
    return F.coalesce(F.trim(_col(c)).rlike(EMAIL_PATTERN), F.lit(False))

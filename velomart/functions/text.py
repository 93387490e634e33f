"""Text hygiene expressions.

White space means every Unicode white-space character, non-breaking spaces included:
Java regular expressions match that set with ``\\s`` under the ``(?U)`` flag.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens that stand for a missing value in free text, compared ignoring case.
NULL_TOKENS = ("N/A", "NULL", "-")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c) -> Column:
    """True when the value is NULL or holds only white space (non-breaking spaces included)."""
    c = _col(c)
    return c.isNull() | c.rlike(r"(?U)^\s*$")


def squish(c) -> Column:
    """Trim white space of any kind at both ends and collapse inner runs to one ASCII space."""
    trimmed = F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")
    return F.regexp_replace(trimmed, r"(?U)\s+", " ")


def null_if_blank(c, tokens=()) -> Column:
    """NULL for empty text and for any of ``tokens`` (ignoring case); the value otherwise."""
    c = _col(c)
    cond = c == ""
    if tokens:
        cond = cond | F.upper(c).isin([t.upper() for t in tokens])
    return F.when(cond, F.lit(None)).otherwise(c)


def tidy_case(c) -> Column:
    """Trimmed, first letter upper case and the rest lower case (``' bikes '`` -> ``Bikes``)."""
    t = F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(t.substr(F.lit(2), F.length(t))))


def shape(c) -> Column:
    """Shape of a value: letters of any script become ``A``, decimal digits ``9``, the rest stays."""
    return F.regexp_replace(F.regexp_replace(_col(c), r"\p{L}", "A"), r"\p{Nd}", "9")


def digits(c) -> Column:
    """The decimal digits of a value, in order."""
    return F.regexp_replace(_col(c), r"[^0-9]", "")


def phone_key(c) -> Column:
    """Ten-digit phone key: digits only, a leading 1 dropped from 11 digits; NULL otherwise."""
    d = digits(c)
    d = F.when((F.length(d) == 11) & d.startswith("1"), d.substr(F.lit(2), F.lit(10))).otherwise(d)
    return F.when(F.length(d) == 10, d)


def email_key(c) -> Column:
    """Email trimmed and lower-cased; NULL when empty."""
    e = F.lower(F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", ""))
    return F.when(e != "", e)

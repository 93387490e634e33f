"""Fiscal and calendar expressions.

The fiscal year starts on 1 July and is named for the calendar year it ends in, so
2024-07-01 to 2025-06-30 is fiscal year 2025 and July to September is fiscal quarter 1.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FISCAL_START_MONTH = 7


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fiscal_year(d, start_month: int = FISCAL_START_MONTH) -> Column:
    """Fiscal year of a date or timestamp, named for the calendar year it ends in."""
    d = _col(d)
    if start_month == 1:
        return F.year(d)
    return F.year(d) + F.when(F.month(d) >= start_month, 1).otherwise(0)


def fiscal_quarter(d, start_month: int = FISCAL_START_MONTH) -> Column:
    """Quarter 1 to 4 counted from the fiscal year's first month."""
    d = _col(d)
    return F.floor(((F.month(d) - start_month + 12) % 12) / 3).cast("int") + 1


def fiscal_year_bounds(year: int, start_month: int = FISCAL_START_MONTH) -> tuple[str, str]:
    """First day of the fiscal year and first day of the next one, as ISO dates."""
    if start_month == 1:
        return f"{year}-01-01", f"{year + 1}-01-01"
    return f"{year - 1}-{start_month:02d}-01", f"{year}-{start_month:02d}-01"


def to_day(ts) -> Column:
    """Calendar day of a timestamp (no time zone shift for timestamp_ntz)."""
    return F.to_date(_col(ts))


def month_start(ts) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(F.to_date(_col(ts)), "month")


def quarter_start(ts) -> Column:
    """First day of the calendar quarter; fiscal quarters starting in July share these dates."""
    return F.trunc(F.to_date(_col(ts)), "quarter")


def in_fiscal_year(ts, year: int, start_month: int = FISCAL_START_MONTH) -> Column:
    """Predicate on a timestamp: inside the fiscal year (half-open), stated as a range so it pushes down."""
    lo, hi = fiscal_year_bounds(year, start_month)
    c = _col(ts)
    return (c >= F.lit(lo).cast("timestamp_ntz")) & (c < F.lit(hi).cast("timestamp_ntz"))

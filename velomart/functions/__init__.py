"""Reusable column expressions: fiscal calendar, text hygiene and sales measures."""

from velomart.functions.calendar import (fiscal_quarter, fiscal_year, fiscal_year_bounds, in_fiscal_year,
                                         month_start, quarter_start, to_day)
from velomart.functions.measures import net_amount, safe_ratio
from velomart.functions.text import (NULL_TOKENS, digits, email_key, is_blank, null_if_blank, phone_key,
                                     shape, squish, tidy_case)

__all__ = ["fiscal_quarter", "fiscal_year", "fiscal_year_bounds", "in_fiscal_year", "month_start",
           "quarter_start", "to_day", "net_amount", "safe_ratio", "NULL_TOKENS", "digits", "email_key",
           "is_blank", "null_if_blank", "phone_key", "shape", "squish", "tidy_case"]

"""Sales measures shared by every report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def net_amount(qty: str = "order_qty", price: str = "unit_price",
               discount: str = "unit_price_discount") -> Column:
    """Net line amount: quantity times unit price times one minus the discount fraction."""
    return F.col(qty) * F.col(price) * (F.lit(1) - F.col(discount))


def safe_ratio(num, den) -> Column:
    """``num / den`` as a double, NULL when the divisor is 0 or NULL."""
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    return F.try_divide(num.cast("double"), F.when(den != 0, den.cast("double")))

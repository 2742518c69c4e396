"""Net sales rules as column expressions.

The order system only knows what was delivered and what came back, so the
sold quantity is derived: deliveries minus cleaned returns, where a return at
or above the delivery means everything was sold (the return is treated as a
booking error), and the planner adds a safety uplift per category.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from breadcast.config import DEFAULT, ForecastConfig


def clean_returns(raw: Column, cfg: ForecastConfig = DEFAULT) -> Column:
    """Missing returns and daily totals below the minimum (negatives included) become 0."""
    return F.when(raw >= cfg.min_return, raw).otherwise(F.lit(0.0))


def net_sale(deliveries: Column, returns: Column) -> Column:
    """Deliveries minus returns; all deliveries when the return is as large or larger."""
    return F.when(returns >= deliveries, deliveries).otherwise(deliveries - returns)


def uplift(sale: Column, category: Column, cfg: ForecastConfig = DEFAULT) -> Column:
    """Sale scaled by the safety factor of its category."""
    factor = None
    for name, value in cfg.uplift:
        factor = (
            F.when(category == name, F.lit(value))
            if factor is None
            else factor.when(category == name, F.lit(value))
        )
    factor = F.lit(cfg.default_uplift) if factor is None else factor.otherwise(F.lit(cfg.default_uplift))
    return sale * factor


def return_rate(delivered: Column, sold: Column) -> Column:
    """100 * (delivered - sold) / delivered, null when nothing was delivered."""
    return F.when(delivered != 0, F.try_divide(F.lit(100.0) * (delivered - sold), delivered))

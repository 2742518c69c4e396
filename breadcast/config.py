"""Constants of the replenishment forecast, gathered in one frozen object.

Every operator takes a ``ForecastConfig`` (or uses ``DEFAULT``), so a team can
change a rule in one place without touching the Spark code.
"""

from __future__ import annotations

from dataclasses import dataclass

# Series key: one forecast per delivery point and product.
SERIES_KEY = ("delivery_point_id", "product_id")

# The two bread categories the planner forecasts, spelt exactly as in the catalog.
PLANNING_CATEGORIES = ("Dnevni hleb", "Rezani hlebovi")


@dataclass(frozen=True)
class ForecastConfig:
    # Categories kept by the loader (exact, case- and space-sensitive match).
    categories: tuple[str, ...] = PLANNING_CATEGORIES
    # Safety uplift on net sales: 3% for daily bread, 4% for everything else.
    uplift: tuple[tuple[str, float], ...] = (("Dnevni hleb", 1.03),)
    default_uplift: float = 1.04
    # A series is forecast only with strictly more delivery days than this.
    min_series_days: int = 60
    # Daily return totals below this count as no return.
    min_return: float = 1.0
    # Number of lag columns on both feature tables.
    lags: int = 30
    # Row counts of the rolling frames of the quantity and gap features.
    sales_window: int = 7
    gap_window: int = 20
    # Stored tuning parameters are reused for this many days.
    max_param_age_days: int = 7


DEFAULT = ForecastConfig()

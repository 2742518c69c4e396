"""Column expressions for event days and the calendar features of a date.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Season boundaries on the offset (100 * month + day - 320) mod 1300, upper bounds
# inclusive: spring from Mar 20, summer from Jun 21, autumn from Sep 23, winter from Dec 21.
SEASON_BOUNDS = (("spring", 300), ("summer", 602), ("autumn", 900))

_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def event_day(text: Column | str) -> Column:
    """The calendar day in the first ten characters of an event's date text.

    ``yyyy-MM-dd`` with or without a trailing time of day; any other text
    (``dd.MM.yyyy``, an impossible day such as Feb 30, null) gives null.
    """
    c = F.col(text) if isinstance(text, str) else text
    head = F.substring(c, 1, 10)
    return F.when(head.rlike(_ISO_DAY), F.try_to_date(head, "yyyy-MM-dd"))


def day_of_week(d: Column) -> Column:
    """Monday 0 to Sunday 6."""
    return F.weekday(d)


def season_offset(d: Column) -> Column:
    return F.pmod(F.month(d) * 100 + F.dayofmonth(d) - 320, F.lit(1300))


def season(d: Column) -> Column:
    off = season_offset(d)
    expr = None
    for name, upper in SEASON_BOUNDS:
        expr = F.when(off <= upper, F.lit(name)) if expr is None else expr.when(off <= upper, F.lit(name))
    return expr.otherwise(F.lit("winter"))


def week_in_month(d: Column) -> Column:
    """Day of month divided by 7, rounded down, plus 1 (days 1-6 are week 1)."""
    return (F.floor(F.dayofmonth(d) / 7) + 1).cast("int")


def calendar_columns(d: Column) -> dict[str, Column]:
    """The five calendar features computed from the date alone (holidays need a join)."""
    return {
        "dayOfWeek": day_of_week(d),
        "month": F.month(d),
        "quarter": F.quarter(d),
        "season": season(d),
        "week_in_month": week_in_month(d),
    }

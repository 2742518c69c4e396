"""Public holiday calendar used to flag history days and to move forecast dates.

The calendar is generated as a Spark table from rules, for any range of
years, so nothing depends on a per-row library.  Its size is bounded by the
number of years (at most 16 dates a year), which is why joins against it use
an explicit broadcast.

Rules:
* January 1 and 2, February 15 and 16, May 1 and 2 and November 11, each
  with a substitute day when it falls on a Sunday: the first following day
  that is not already a holiday;
* January 7, without a substitute;
* Orthodox Good Friday through Easter Monday.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from breadcast.session import cut_lineage

# (month, day) of the fixed holidays that move to a substitute day when on a Sunday.
FIXED_WITH_SUBSTITUTE = ((1, 1), (1, 2), (2, 15), (2, 16), (5, 1), (5, 2), (11, 11))
# (month, day) of the fixed holidays without a substitute day.
FIXED_WITHOUT_SUBSTITUTE = ((1, 7),)
# Days relative to Orthodox Easter Sunday: Good Friday to Easter Monday.
EASTER_OFFSETS = (-2, -1, 0, 1)


def orthodox_easter(year: Column) -> Column:
    """Gregorian date of Orthodox Easter (Meeus' Julian algorithm plus 13 days, 1900-2099)."""
    d = F.pmod(F.pmod(year, F.lit(19)) * 19 + 15, F.lit(30))
    e = F.pmod(F.pmod(year, F.lit(4)) * 2 + F.pmod(year, F.lit(7)) * 4 - d + 34, F.lit(7))
    month = F.floor((d + e + 114) / 31).cast("int")
    day = (F.pmod(d + e + 114, F.lit(31)) + 1).cast("int")
    return F.date_add(F.make_date(year, month, day), 13)


def holidays_for_years(years: DataFrame) -> DataFrame:
    """Holiday dates for every year in ``years`` (one int column ``year``).

    Returns one row per date (``date``), each listed once.
    """
    y = F.col("year").cast("int")
    fixed = years.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.make_date(y, F.lit(m), F.lit(d)).alias("date"), F.lit(True).alias("substitute"))
                    for m, d in FIXED_WITH_SUBSTITUTE
                ],
                *[
                    F.struct(F.make_date(y, F.lit(m), F.lit(d)).alias("date"), F.lit(False).alias("substitute"))
                    for m, d in FIXED_WITHOUT_SUBSTITUTE
                ],
                *[
                    F.struct(F.date_add(orthodox_easter(y), off).alias("date"), F.lit(False).alias("substitute"))
                    for off in EASTER_OFFSETS
                ],
            )
        ).alias("h")
    ).select("h.date", "h.substitute")
    base = fixed.select("date").distinct()
    # A Sunday holiday moves to the first following day that is not a holiday itself;
    # holiday runs are at most four days long, so six candidates always suffice.
    sundays = fixed.where(F.col("substitute") & (F.weekday("date") == 6)).select(F.col("date").alias("holiday"))
    candidates = sundays.select(
        "holiday", F.explode(F.sequence(F.date_add("holiday", 1), F.date_add("holiday", 6))).alias("date")
    ).join(F.broadcast(base), "date", "left_anti")
    substitutes = candidates.groupBy("holiday").agg(F.min("date").alias("date")).select("date")
    return base.unionByName(substitutes).distinct()


def holiday_calendar(spark: SparkSession, first_year: int, last_year: int) -> DataFrame:
    """Holiday dates of ``first_year`` through ``last_year`` inclusive."""
    years = spark.range(int(first_year), int(last_year) + 1).select(F.col("id").cast("int").alias("year"))
    return holidays_for_years(years)


def holidays_covering(dates: DataFrame, date_col: str = "date", years_after: int = 1) -> DataFrame:
    """Holidays for every year in which ``dates`` fall, plus ``years_after`` later years.

    The years are derived from the data with Spark, so the calendar always covers
    every date it is joined to, including a shift past New Year.
    """
    bounds = dates.agg(F.min(F.year(date_col)).alias("lo"), F.max(F.year(date_col)).alias("hi"))
    years = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence(F.col("lo"), F.col("hi") + years_after)).alias("year")
    )
    return holidays_for_years(cut_lineage(years))  # read by each rule, found once


def next_open_day(calendar: DataFrame) -> DataFrame:
    """For each holiday, the first later day that is not a holiday.

    Consecutive holidays form a run (date minus its rank is constant within a
    run); every holiday of a run maps to the day after the run's end.  The
    calendar is bounded by its years, so the global window is over a small table.
    """
    ranked = calendar.select(
        "date", F.date_sub("date", F.row_number().over(Window.orderBy("date"))).alias("run")
    )
    run_end = Window.partitionBy("run")
    return ranked.select("date", F.date_add(F.max("date").over(run_end), 1).alias("open_day"))


def roll_past_holidays(df: DataFrame, date_col: str, out_col: str, calendar: DataFrame) -> DataFrame:
    """Adds ``out_col``: the first day on or after ``date_col`` that is not a holiday."""
    shift = F.broadcast(next_open_day(calendar)).withColumnRenamed("date", "_hday")
    return (
        df.join(shift, F.col(date_col) == F.col("_hday"), "left")
        .withColumn(out_col, F.coalesce(F.col("open_day"), F.col(date_col)))
        .drop("_hday", "open_day")
    )

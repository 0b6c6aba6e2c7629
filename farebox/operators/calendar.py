"""Holiday calendar, calendar parts and holiday flags, the next holiday after a date.

The calendar is a dimension of one row per holiday date (a dozen per year).
Holiday flags are equi-joins against it: the five-day window before each
holiday is expanded into its dates once, de-duplicated, and broadcast, so the
range condition never becomes a theta join over purchases.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.columns import flag, regime, weekday

# Calendar years the reports look holidays up in, inclusive.
REPORT_YEARS = (2013, 2024)
NO_NEXT_HOLIDAY_DAYS = 999


def holiday_calendar(
    holidays: DataFrame,
    kinds: Sequence[str] = ("national",),
    years: tuple[int, int] | None = None,
) -> DataFrame:
    """One row per holiday date of the chosen kinds and years; names of a date joined by '; '."""
    rows = holidays.where(F.col("kind").isin(list(kinds)))
    if years is not None:
        rows = rows.where(F.year("holiday_date").between(years[0], years[1]))
    return rows.groupBy("holiday_date").agg(
        F.array_join(F.array_sort(F.collect_set("holiday_name")), "; ").alias("holiday_name")
    )


def calendar_in_data_years(calendar: DataFrame, purchases: DataFrame, date_col: str = "purchase_date") -> DataFrame:
    """Calendar rows whose year lies between the smallest and largest purchase year.

    The year bounds are a one-row aggregate joined to the calendar, so the
    plan never brings data-dependent scalars back to the driver.
    """
    bounds = purchases.agg(F.min(F.year(date_col)).alias("_lo"), F.max(F.year(date_col)).alias("_hi"))
    y = F.year("holiday_date")
    return (
        calendar.crossJoin(F.broadcast(bounds))
        .where((y >= F.col("_lo")) & (y <= F.col("_hi")))
        .drop("_lo", "_hi")
    )


def pre_holiday_dates(calendar: DataFrame, days: int = 5) -> DataFrame:
    """Every date d with h - days <= d <= h for some holiday h, once."""
    return (
        calendar.select(F.explode(F.sequence(F.date_sub("holiday_date", days), F.col("holiday_date"))).alias("d"))
        .distinct()
    )


def add_calendar(df: DataFrame, calendar: DataFrame, days: int = 5, date_col: str = "purchase_date") -> DataFrame:
    """Add year, month, day, weekday, is_weekend, is_holiday and pre_holiday_<days>d.

    ``calendar`` is already restricted to the years it should cover. Both
    lookups are broadcast: their size is bounded by the calendar's dates.
    """
    d = F.col(date_col)
    holiday_dates = F.broadcast(calendar.select(F.col("holiday_date").alias("_hd")).distinct())
    window_dates = F.broadcast(pre_holiday_dates(calendar, days).withColumnRenamed("d", "_wd"))
    out = df.withColumns(
        {
            "year": F.year(d).cast("smallint"),
            "month": F.month(d).cast("tinyint"),
            "day": F.dayofmonth(d).cast("tinyint"),
            "weekday": weekday(d).cast("tinyint"),
        }
    ).withColumn("is_weekend", flag(F.col("weekday").isin(5, 6)))
    out = out.join(holiday_dates, d == F.col("_hd"), "left").withColumn("is_holiday", flag(F.col("_hd").isNotNull()))
    out = out.join(window_dates, d == F.col("_wd"), "left").withColumn(
        f"pre_holiday_{days}d", flag(F.col("_wd").isNotNull())
    )
    return out.drop("_hd", "_wd")


def purchase_calendar(clean: DataFrame, holidays: DataFrame) -> DataFrame:
    """Calendar parts, regime and holiday flags of every clean purchase."""
    calendar = calendar_in_data_years(holiday_calendar(holidays), clean)
    out = add_calendar(clean.select("order_id", "purchase_date"), calendar)
    return out.withColumn("regime", regime("purchase_date")).select(
        "order_id",
        "purchase_date",
        "year",
        "month",
        "day",
        "weekday",
        "is_weekend",
        "regime",
        "is_holiday",
        "pre_holiday_5d",
    )


def next_holiday(cutoff: DataFrame, calendar: DataFrame) -> DataFrame:
    """Forward as-of lookup: first calendar date strictly after each ``cutoff``, and the days until it.

    ``cutoff`` has a ``cutoff`` date column (usually one row). With no later
    holiday the date is NULL and the days are 999.
    """
    later = cutoff.join(F.broadcast(calendar.select("holiday_date")), F.col("holiday_date") > F.col("cutoff"), "left")
    return later.groupBy("cutoff").agg(F.min("holiday_date").alias("next_holiday")).select(
        "cutoff",
        "next_holiday",
        F.coalesce(F.datediff("next_holiday", "cutoff"), F.lit(NO_NEXT_HOLIDAY_DAYS)).cast("int").alias("days_to_next"),
    )

"""The date dimension. Date attributes are precomputed so that reports do not need to format dates."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wardmart.functions.dates import CALENDAR_RANGE, date_key
from wardmart.model.codes import FISCAL_START_MONTH, HOLIDAYS

Holiday = tuple[int, int] | date
"""A (month, day) that recurs every year, or a one-off date."""


def build_calendar_rows(
    spark: SparkSession,
    fiscal_start_month: int = FISCAL_START_MONTH,
    holidays: Iterable[Holiday] = HOLIDAYS,
) -> DataFrame:
    """Build one row per calendar day. Weeks are ISO weeks, and Monday is day 1."""
    days = spark.range(CALENDAR_RANGE.days, numPartitions=1).selectExpr(
        f"date_add(DATE '{CALENDAR_RANGE.first}', CAST(id AS INT)) AS calendar_date"
    )
    calendar_df = days.withColumn("date_key", date_key("calendar_date")).selectExpr(
        "*",
        "year(calendar_date) AS year",
        "quarter(calendar_date) AS quarter",
        "month(calendar_date) AS month",
        "date_format(calendar_date, 'MMMM') AS month_name",
        "monthname(calendar_date) AS month_abbr",
        "weekofyear(calendar_date) AS week_of_year",
        "day(calendar_date) AS day_of_month",
        "weekday(calendar_date) + 1 AS day_of_week",
        "date_format(calendar_date, 'EEEE') AS day_name",
        "dayname(calendar_date) AS day_abbr",
        "weekday(calendar_date) >= 5 AS is_weekend",
        "weekday(calendar_date) < 5 AS is_weekday",
        "dayofyear(calendar_date) AS day_of_year",
        "(day(calendar_date) + 6) DIV 7 AS week_of_month",
    )
    return with_holidays(with_fiscal_periods(calendar_df, fiscal_start_month), holidays)


def with_fiscal_periods(
    days: DataFrame, start_month: int = FISCAL_START_MONTH
) -> DataFrame:
    """Add the fiscal year, quarter, month and week of ``calendar_date``.

    A fiscal year is named for the year it ends in; its weeks are seven-day blocks from its start.
    """
    if not 1 <= start_month <= 12:
        raise ValueError(f"a fiscal year cannot start in month {start_month}")
    # Shifting dates forward by this many months aligns fiscal years with calendar years.
    month_offset = (13 - start_month) % 12
    shifted_date = f"add_months(calendar_date, {month_offset})"
    year_start = f"add_months(trunc({shifted_date}, 'year'), -{month_offset})"
    return days.selectExpr(
        "*",
        f"year({shifted_date}) AS fiscal_year",
        f"quarter({shifted_date}) AS fiscal_quarter",
        f"month({shifted_date}) AS fiscal_month",
        f"datediff(calendar_date, {year_start}) DIV 7 + 1 AS fiscal_week",
    )


def with_holidays(days: DataFrame, holidays: Iterable[Holiday] = HOLIDAYS) -> DataFrame:
    """Add an ``is_holiday`` flag that is true on ``holidays`` and false otherwise."""
    conditions = [
        (
            f"calendar_date = DATE '{holiday}'"
            if isinstance(holiday, date)
            else f"(month(calendar_date) = {holiday[0]:d} AND day(calendar_date) = {holiday[1]:d})"
        )
        for holiday in holidays
    ]
    return days.withColumn("is_holiday", expr(" OR ".join(conditions) or "false"))

"""Tests for text, date/time and exact decimal column expressions."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from fractions import Fraction
from math import floor
from random import Random

import pytest
from pyspark.sql.functions import col

from tests.support import parse_timestamp, create_df, collect_tuples
from wardmart.functions import dates, decimals, text
from wardmart.functions.dates import DateRange
from wardmart.model.calendar import with_fiscal_periods, with_holidays


def column(spark, schema, rows, expression) -> list:
    return [
        value
        for (value,) in collect_tuples(
            create_df(spark, schema, rows).select(expression.alias("x"))
        )
    ]


def round_half_away_from_zero(value: Fraction) -> Decimal:
    hundredths = floor(abs(value) * 100 + Fraction(1, 2))
    return Decimal(hundredths if value >= 0 else -hundredths).scaleb(-2)


def test_code_matching_normalizes_ascii_only(spark):
    # Deliberately corrupted spellings: a dotless i, the Kelvin sign, a non-breaking space and a tab.
    raw_codes = ["Kit", "  kIT ", "Kıt", "Kit", "Kit\xa0", "\tKit", "", None]
    rows = [(value,) for value in raw_codes]
    assert (
        column(spark, "t string", rows, text.match_code("t", ["Kit"]))
        == ["Kit"] * 2 + [None] * 6
    )
    assert column(spark, "t string", rows, text.canonicalize_code("t", ["Kit"])) == [
        "Kit",
        "Kit",
        *raw_codes[2:],
    ]


def test_ratios_round_half_away_from_zero(spark):
    rng = Random(1)
    pairs = [
        (rng.randint(-999, 999), rng.choice([-200, -8, 3, 7, 8, 200]))
        for _ in range(300)
    ]
    expected = [round_half_away_from_zero(Fraction(a, b)) for a, b in pairs]
    schema = "a bigint, b bigint"
    assert column(spark, schema, pairs, decimals.ratio("a", "b", 12)) == expected
    assert (
        column(spark, schema, pairs, decimals.integer_ratio(col("a"), col("b"), 12))
        == expected
    )


def test_percent_avoids_double_rounding_just_below_half(spark):
    total = Decimal(2 * 10**18)
    rows = [
        (total / 20_000 - Decimal("0.01"), total),
        (total / 20_000, total),
        (total, Decimal(0)),
    ]
    percents = column(
        spark, "a decimal(22,2), b decimal(22,2)", rows, decimals.percent("a", "b")
    )
    assert percents == [Decimal("0.00"), Decimal("0.01"), None]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Pacific/Kiritimati"])
def test_elapsed_hours_uses_wall_clock_time_in_any_time_zone(spark, zone):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", zone)
    stays = [
        (parse_timestamp("2024-03-10 01:30"), parse_timestamp("2024-03-10 02:30")),
        (parse_timestamp("2024-11-02 12:00"), parse_timestamp("2024-11-03 12:00")),
        (parse_timestamp("2024-04-03 10:59"), parse_timestamp("2024-04-03 12:01")),
        (parse_timestamp("2024-04-03 12:01"), parse_timestamp("2024-04-03 10:59")),
        (parse_timestamp("2024-04-03 12:01"), None),
    ]
    hours = column(
        session,
        "a timestamp_ntz, b timestamp_ntz",
        stays,
        dates.elapsed_hours("a", "b"),
    )
    assert hours == [1, 24, 1, -1, None]


def test_is_within_days_after_excludes_start_and_includes_end(spark):
    timestamps = [
        "01-05 10:00",
        "01-05 10:00:00.000001",
        "02-04 10:00",
        "02-04 10:00:00.000001",
    ]
    rows = [
        (parse_timestamp("2024-01-05 10:00"), parse_timestamp(f"2024-{ts}"))
        for ts in timestamps
    ] + [(None, None)]
    is_within_window = dates.is_within_days_after("a", "b", 30)
    actual = column(spark, "a timestamp_ntz, b timestamp_ntz", rows, is_within_window)
    assert actual == [False, True, True, False, False]


def test_out_of_range_dates_map_to_unknown_key(spark):
    timestamps = [
        "2014-12-31 23:59:59.999999",
        "2015-01-01",
        "2034-12-31 23:59",
        "2035-01-01",
    ]
    rows = [(parse_timestamp(ts),) for ts in timestamps] + [(None,)]
    keys = column(spark, "t timestamp_ntz", rows, dates.date_key("t"))
    assert keys == [-1, 20150101, 20341231, -1, None]


def test_leap_day_birthday_falls_on_march_first_in_non_leap_years(spark):
    as_of_dates = [date(2027, 2, 28), date(2027, 3, 1), date(2028, 2, 29)]
    rows = [(date(2000, 2, 29), as_of_date) for as_of_date in as_of_dates]
    assert column(spark, "a date, b date", rows, dates.age_in_years("a", "b")) == [
        26,
        27,
        28,
    ]


def test_date_range_computes_days_and_months_and_rejects_reversed_bounds():
    assert DateRange.month(2024, 2).days == 29
    assert DateRange(date(2023, 12, 31), date(2024, 1, 1)).month_keys == (
        202312,
        202401,
    )
    with pytest.raises(ValueError, match="before it starts"):
        DateRange(date(2024, 1, 2), date(2024, 1, 1))


@pytest.mark.parametrize(
    ("start_month", "periods"),
    [
        (7, [(2024, 4, 12, 53), (2025, 1, 1, 1)]),
        (1, [(2024, 2, 6, 26), (2024, 3, 7, 27)]),
        (10, [(2024, 3, 9, 40), (2024, 4, 10, 40)]),
    ],
)
def test_fiscal_years_can_start_in_any_month(spark, start_month, periods):
    calendar_df = create_df(
        spark, "calendar_date date", [(date(2024, 6, 30),), (date(2024, 7, 1),)]
    )
    assert (
        collect_tuples(
            with_fiscal_periods(calendar_df, start_month).drop("calendar_date")
        )
        == periods
    )


def test_supports_recurring_and_one_off_holidays(spark):
    rows = [
        (date(2024, 7, 4),),
        (date(2025, 7, 4),),
        (date(2024, 4, 1),),
        (date(2025, 4, 1),),
    ]
    calendar_df = with_holidays(
        create_df(spark, "calendar_date date", rows), [(7, 4), date(2024, 4, 1)]
    )
    assert collect_tuples(calendar_df, "is_holiday") == [
        (True,),
        (True,),
        (True,),
        (False,),
    ]

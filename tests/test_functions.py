"""Test money and date expressions against exact fractions and Python's datetime module."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction
from math import floor
from random import Random

import pytest

from starmart.functions.dates import (
    date_key,
    parse_date_key,
    elapsed_days,
    date_from_key,
    to_date_key,
    is_on_or_before,
)
from starmart.functions.money import net_amount, prorate, ratio, add_prorated_amounts
from starmart.functions.text import normalise_contact, full_name
from starmart.staging.calendar import build_calendar
from tests.comparison import make_df, collect_sorted_rows

LARGEST_AMOUNT = 10**14 - 1


def to_money(value: Fraction) -> Decimal:
    units = floor(abs(value) * 10000 + Fraction(1, 2))
    return Decimal(units if value >= 0 else -units).scaleb(-4)


def random_decimal(rng: Random, scale: int, max_digits: int) -> Decimal:
    return Decimal(
        rng.choice([1, 1, -1]) * rng.randrange(10 ** rng.randint(1, max_digits))
    ).scaleb(-scale)


def test_net_amount_is_rounded_once_at_every_magnitude(spark):
    rng = Random(1)
    cases = [
        (1, Decimal("0.0001"), Decimal("0.500001")),
        (-1, Decimal("0.0001"), Decimal("0.5")),
    ]
    cases += [
        (rng.randint(-999, 999), random_decimal(rng, 4, 15), random_decimal(rng, 6, 7))
        for _ in range(3000)
    ]
    exact_amounts = {
        case: case[0] * Fraction(case[1]) * (1 - Fraction(case[2])) for case in cases
    }
    in_range_cases = [
        case for case in cases if abs(exact_amounts[case]) < LARGEST_AMOUNT
    ]
    df = make_df(spark, "q int, p decimal(18,4), d decimal(18,6)", *in_range_cases)
    for *case, net in df.withColumn("net", net_amount("q", "p", "d")).collect():
        assert net == to_money(exact_amounts[tuple(case)]), case


def test_proration_rounds_correctly_at_and_near_ties_at_every_magnitude(spark):
    rng, quantum = Random(2), Decimal("0.0001")
    cases = [tuple(random_decimal(rng, 4, 18) for _ in range(3)) for _ in range(4000)]
    for _ in range(1000):
        half, odd_amount = (
            abs(random_decimal(rng, 4, 17)) + quantum,
            2 * random_decimal(rng, 4, 9) + quantum,
        )
        cases += [
            (half, odd_amount, 2 * half + offset) for offset in (0, quantum, -quantum)
        ]
    cases = [
        (p, a, w) for p, a, w in cases if w and abs(p) + abs(p * a / w) < LARGEST_AMOUNT
    ]
    df = make_df(
        spark, "part decimal(18,4), amount decimal(18,4), whole decimal(18,4)", *cases
    )
    result_df = df.select(
        "*",
        prorate("amount", "part", "whole"),
        add_prorated_amounts("part", "whole", "amount"),
    )
    for part, amount, whole, share, gross in result_df.collect():
        exact_share = Fraction(part) * Fraction(amount) / Fraction(whole)
        assert (share, gross) == (
            to_money(exact_share),
            to_money(Fraction(part) + exact_share),
        ), (part, amount, whole)


@pytest.mark.parametrize(
    ("amount", "whole", "share", "gross"),
    [
        ("1", "20001", "0", "1"),
        ("1", "20000", "0.0001", "1.0001"),
        ("5", "0", "0", "1"),
        ("5", None, "0", "1"),
        (None, "4", "0", "1"),
    ],
)
def test_proration_handles_tiny_shares_zero_totals_and_nulls(
    spark, amount, whole, share, gross
):
    df = make_df(
        spark,
        "part decimal(18,4), amount decimal(18,4), whole decimal(18,4)",
        ("1", amount, whole),
    )
    result_df = df.select(
        prorate("amount", "part", "whole"),
        add_prorated_amounts("part", "whole", "amount"),
    )
    assert collect_sorted_rows(result_df) == [(Decimal(share), Decimal(gross))]


def test_ratio_requires_positive_divisor(spark):
    df = make_df(spark, "a int, b int", (1, 4), (1, 0), (1, -2), (1, None))
    result_df = df.select("b", ratio("a", "b"), ratio("a", "b", otherwise=0))
    assert collect_sorted_rows(result_df) == [
        (None, None, 0),
        (-2, None, 0),
        (0, None, 0),
        (4, 0.25, 0.25),
    ]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_elapsed_days_are_floored_in_any_time_zone(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    starts = [
        datetime(2015, 3, 7, 2, 30),
        datetime(2015, 3, 8, 2, 30),
        datetime(2015, 10, 31, 23),
    ]
    deltas = [
        timedelta(hours=hours, microseconds=micros)
        for hours in (-48, -2, 0, 2, 24, 72)
        for micros in (-1, 0, 1)
    ]
    pairs = [
        (start.isoformat(), (start + delta).isoformat())
        for start in starts
        for delta in deltas
    ]
    df = make_df(spark, "a timestamp_ntz, b timestamp_ntz", *pairs)
    for start, end, days in df.withColumn("days", elapsed_days("a", "b")).collect():
        assert days == (end - start).days


def test_is_on_or_before_includes_last_microsecond_of_day(spark):
    df = make_df(
        spark,
        "t timestamp_ntz",
        ("2015-12-31T23:59:59.999999",),
        ("2016-01-01T00:00:00",),
    )
    assert df.filter(is_on_or_before("t", date(2015, 12, 31))).count() == 1


def test_date_keys_round_trip(spark):
    days = [date(1, 1, 1), date(1999, 12, 31), date(2000, 2, 29), date(9999, 12, 31)]
    keyed_df = make_df(spark, "d date", (None,), *((day,) for day in days)).withColumn(
        "k", date_key("d")
    )
    assert collect_sorted_rows(keyed_df.select("k", date_from_key("k"))) == [
        (None, None),
        *((to_date_key(day), day) for day in days),
    ]
    assert [parse_date_key(to_date_key(day)) for day in days] == days


def test_calendar_uses_iso_weeks_with_calendar_years(spark):
    calendar = {row.date_key: row for row in build_calendar(spark).collect()}
    assert (len(calendar), sum(row.is_weekend for row in calendar.values())) == (
        5844,
        1670,
    )
    assert (calendar[20000101].year, calendar[20000101].week) == (2000, 52)
    for key, row in calendar.items():
        day = parse_date_key(key)
        _, week, weekday = day.isocalendar()
        assert tuple(row) == (
            key,
            day,
            day.year,
            (day.month + 2) // 3,
            day.month,
            day.day,
            week,
            weekday,
            weekday > 5,
        )


def test_full_name_requires_first_and_last_name(spark):
    df = make_df(
        spark,
        "a string, b string",
        ("Ann", "Lee"),
        ("", ""),
        ("Ann", None),
        (None, "Lee"),
    )
    assert collect_sorted_rows(df.select(full_name("a", "b"))) == [
        (" ",),
        ("Ann Lee",),
        ("N/A",),
        ("N/A",),
    ]


def test_normalise_contact_only_trims_spaces_and_lowercases_ascii(spark):
    df = make_df(spark, "c string", (" A B ",), ("\tA",), ("É",), ("  ",))
    assert collect_sorted_rows(df.select(normalise_contact("c"))) == [
        (None,),
        ("\ta",),
        ("a b",),
        ("É",),
    ]

from datetime import date

import pytest
from pyspark.sql import functions as F

from starmart.functions.dates import (
    calendar_columns,
    date_key,
    day_of_key,
    parse_day,
    repair_day,
    utc_day,
    utc_midnight,
)
from starmart.functions.money import relative_change, signed_amount
from tests.support import (
    utc_timestamp,
    row_multiset,
    create_df,
    money,
    session_settings,
)

LEAP_DAY = date(2024, 2, 29)


def assert_function_results(spark, function, cases, ddl):
    """Check a column function against cases, each a tuple of its arguments followed by the expected result."""
    input_df = create_df(spark, [case[:-1] for case in cases], ddl)
    assert row_multiset(
        input_df.select("*", function(*map(F.col, input_df.columns)).alias("result"))
    ) == row_multiset(cases)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_day_accepts_only_strict_iso_dates(spark, ansi):
    invalid = [
        "2023-02-29",
        "2024-2-29",
        "2024",
        "12024-01-05",
        "0000-01-01",
        "2024-02-29\n",
        " 2024-02-29",
        "",
        None,
    ]
    cases = [
        ("2024-02-29", LEAP_DAY),
        ("0001-01-01", date.min),
        ("9999-12-31", date.max),
    ]
    cases += [(text, None) for text in invalid]
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_function_results(spark, parse_day, cases, "text string")


def test_parse_day_accepts_custom_pattern(spark):
    cases = [("29.02.2024", LEAP_DAY), ("junk", None)]
    assert_function_results(
        spark, lambda text: parse_day(text, "dd.MM.yyyy"), cases, "text string"
    )


def test_repair_day_parses_only_supported_formats(spark):
    valid = [
        " 2024-02-29 ",
        "29/02/2024",
        "2024/02/29",
        "20240229",
        "2024-02-29 00:00:00",
        "2024-02-29T23:59:59",
    ]
    invalid = [
        "\t2024-02-29",
        "02/29/2024",
        "30/02/2024",
        "2024-02-29T24:00:00",
        "2024-02-29T10:00:00Z",
        "45351",
        None,
    ]
    assert_function_results(
        spark,
        repair_day,
        [(t, LEAP_DAY) for t in valid] + [(t, None) for t in invalid],
        "text string",
    )


def test_date_keys_round_trip(spark):
    cases = [
        (LEAP_DAY, 20240229),
        (date.min, 10101),
        (date.max, 99991231),
        (None, None),
    ]
    assert_function_results(spark, date_key, cases, "day date")
    assert_function_results(
        spark, day_of_key, [case[::-1] for case in cases], "key int"
    )


def test_date_functions_ignore_session_time_zone(spark):
    date_skipped_in_apia = date(2011, 12, 30)
    with session_settings(spark, {"spark.sql.session.timeZone": "Pacific/Apia"}):
        row = (
            create_df(spark, [(date_skipped_in_apia,)], "day date")
            .select(calendar_columns(F.col("day")))
            .first()
        )
        assert tuple(row) == (
            20111230,
            date_skipped_in_apia,
            2011,
            4,
            12,
            "Dec",
            30,
            "Friday",
            False,
        )
        end_of_day_cases = [
            (utc_timestamp("2024-02-29 23:59:59.999999"), LEAP_DAY),
            (utc_timestamp("1969-12-31 23:59:59.5"), date(1969, 12, 31)),
        ]
        assert_function_results(spark, utc_day, end_of_day_cases, "instant timestamp")
        assert_function_results(
            spark, utc_midnight, [(LEAP_DAY, utc_timestamp("2024-02-29"))], "day date"
        )


def test_signed_amount_is_always_negative_for_refunds(spark):
    cases = [
        (5, True, -5),
        (-5, True, -5),
        (-5, False, -5),
        (5, None, 5),
        (None, True, None),
    ]
    cases = [
        (money(amount), is_refund, money(expected))
        for amount, is_refund, expected in cases
    ]
    assert_function_results(
        spark, signed_amount, cases, "amount decimal(18,2), is_refund boolean"
    )


def test_relative_change_uses_signed_denominator(spark):
    cases = [
        (15, 10, 0.5),
        (None, 10, -1.0),
        (10, -20, -1.5),
        (10, 0, None),
        (10, None, None),
    ]
    cases = [
        (money(current), money(previous), change) for current, previous, change in cases
    ]
    assert_function_results(
        spark, relative_change, cases, "current decimal(28,2), previous decimal(28,2)"
    )

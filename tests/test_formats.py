from datetime import date, datetime
from decimal import Decimal

import pytest

from rollbook.functions import formats, parsing
from rollbook.functions.clock import audit_timestamp


def apply_to_values(spark, column_fn, data_type, values):
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return dict(df.select("x", column_fn("x")).collect())


def with_decimal_keys(mapping):
    return {key and Decimal(key): value for key, value in mapping.items()}


def test_format_percent_rounds_half_away_from_zero_and_returns_null_on_overflow(spark):
    expected = with_decimal_keys(
        {
            "0": "0.00%",
            "0.0625": "6.25%",
            "0.12345": "12.35%",
            "-0.12345": "-12.35%",
            "-0.00004": "0.00%",
            "1": "100.00%",
            "9.999949": "999.99%",
            "9.99995": None,
            "-0.999949": "-99.99%",
            "-0.99995": None,
            None: None,
        }
    )
    assert (
        apply_to_values(spark, formats.format_percent, "decimal(12,6)", expected)
        == expected
    )


def test_format_decimal_uses_two_places_and_no_thousands_separator(spark):
    expected = with_decimal_keys(
        {
            "0.5": "0.50",
            "1.005": "1.01",
            "1234.5": "1234.50",
            "-0.004": "0.00",
            "-9999.9949": "-9999.99",
            "9999.995": None,
            None: None,
        }
    )
    assert (
        apply_to_values(spark, formats.format_decimal, "decimal(9,4)", expected)
        == expected
    )


def test_format_integer_returns_asterisk_on_overflow(spark):
    expected = {0: "0", 999: "999", 1000: "*", -99: "-99", -100: "*", None: None}
    assert apply_to_values(spark, formats.format_integer, "int", expected) == expected


def test_format_date_pads_with_leading_zeros(spark):
    expected = {
        date(2024, 3, 7): "03/07/2024",
        date(987, 12, 1): "12/01/0987",
        None: None,
    }
    assert apply_to_values(spark, formats.format_date, "date", expected) == expected


@pytest.mark.parametrize(
    ("parser", "good", "bad"),
    [
        (
            parsing.parse_integer,
            {"007": 7, "-9999999999": -9999999999},
            ["*", "+1", "1" * 11, "١"],
        ),
        (
            parsing.parse_decimal,
            {"1.50": 1.5},
            ["1,50", "1.5", ".50", "1.50\n", " 1.50"],
        ),
        (
            parsing.parse_percent,
            {"-6.25%": Decimal("-6.25")},
            ["6.25", "1000.00%", "6.25 %"],
        ),
        (
            parsing.parse_date,
            {"02/29/2024": date(2024, 2, 29)},
            ["02/29/2023", "1/2/2024", ""],
        ),
        (
            parsing.parse_date,
            {"01/01/1900": date(1900, 1, 1)},
            ["12/31/1899", "01/01/2100"],
        ),
    ],
)
def test_parsers_accept_only_exact_format(spark, parser, good, bad):
    assert apply_to_values(
        spark, parser, "string", [*good, *bad]
    ) == good | dict.fromkeys(bad)


@pytest.mark.parametrize(
    ("run_time", "stamp"),
    [
        ("2024-10-31 10:15:29.998", "2024-10-31 10:15"),
        ("2024-10-31 10:15:29.999", "2024-10-31 10:16"),
        ("2024-12-31 23:59:45", "2025-01-01 00:00"),
        ("2024-03-10 02:30:00", "2024-03-10 02:30"),
    ],
)
def test_audit_timestamp_rounds_to_minute_in_local_time(spark, run_time, stamp):
    row = (
        spark.range(1).select(audit_timestamp(datetime.fromisoformat(run_time))).first()
    )
    assert row[0] == datetime.fromisoformat(stamp)

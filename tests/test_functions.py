"""Tests for the text parsing, date and money column functions."""

from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, explode, lit

from tests.support import JUNE, settings
from tunetally.functions import dates, forms, money

# The largest representable amount, in cents.
MAX_CENTS = 10**18 - 1


def evaluate(spark, function, values):
    """Apply a column function to each value and collect the results."""
    column = explode(array(*map(lit, values))).alias("value")
    return [
        row[0]
        for row in spark.range(1)
        .select(column)
        .select(function(col("value")))
        .collect()
    ]


# The `unreadable` inputs are intentionally malformed.
@pytest.mark.parametrize(
    "parse, readable, unreadable",
    [
        (
            dates.parse_month,
            {"Jun 2024": JUNE, "  jUNE 2024 ": JUNE, "May 0001": date(1, 5, 1)},
            [
                "2024-06",
                "Jun 24",
                "Jun. 2024",
                "Jun  2024",
                "Sept 2024",
                "Jun 2024\n",
                "Jun +024",
                "",
            ],
        ),
        (
            forms.parse_duration,
            {"0:4:7": 247, "00:04:07": 247, "999:59:59": 3_599_999},
            [
                "4:05",
                "0:60:0",
                "0:0:60",
                "1000:0:0",
                " 0:4:7",
                "0:4:7\n",
                "-1:0:0",
                "0:4:7:1",
            ],
        ),
        (
            forms.parse_counter,
            {"007": 7, "-0": 0, "9" * 18: 10**18 - 1},
            ["9" * 19, "+1", "1.0", "1e3", " 1", "٣", "-", ""],
        ),
        (forms.parse_small_count, {"-999999999": -999_999_999}, ["1000000000"]),
        (
            forms.parse_rate,
            {"0.1": Decimal("0.10"), "-9999999.99": Decimal("-9999999.99")},
            [".5", "5.", "0.125", "12345678", "1,5", "NaN"],
        ),
        (
            forms.parse_flag,
            {"TRUE": True, "False": False, "1": True, "0": False},
            ["yes", "t", "01"],
        ),
        (
            forms.parse_date,
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-2-9", "2024-02-29 10:00", "0000-01-01", "2024"],
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_parser_accepts_only_valid_formats(spark, parse, readable, unreadable):
    inputs = [*readable, *unreadable, None]
    assert evaluate(spark, parse, inputs) == [readable.get(text) for text in inputs]


@pytest.mark.parametrize("months", [[JUNE], [None], [JUNE, date(2024, 5, 1), None], []])
def test_matches_any_month_agrees_with_parse_month(spark, months):
    inputs = [
        "Jun 2024",
        " JUNE 2024",
        "may 2024",
        "Jul 2024",
        "Jun 2024\n",
        "Jun  2024",
        "",
        None,
    ]
    parsed = evaluate(spark, dates.parse_month, inputs)
    matches = evaluate(
        spark, lambda text: dates.matches_any_month(text, months), inputs
    )
    assert matches == [month in months for month in parsed]


def test_lengths_are_counted_in_code_points(spark):
    inputs = ["\U0001f3b5" * 10, "\U0001f3b5" * 11, "0123456789 ", None]
    violations = evaluate(
        spark, lambda text: forms.validate_field("phone", text), inputs
    )
    assert violations == [None, "too_long", "too_long", None]


def test_month_arithmetic():
    assert dates.as_month("2024-06") == dates.as_month(date(2024, 6, 30)) == JUNE
    assert dates.add_months(JUNE, 7) == date(2025, 1, 1)
    assert dates.add_months(JUNE, -6) == date(2023, 12, 1)


def test_time_buckets_ignore_session_daylight_saving_time(spark):
    timestamps = [str(datetime(2024, 3, 10, hour, 30)) for hour in (1, 2, 3)]
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        buckets = evaluate(
            spark,
            lambda text: dates.time_bucket(text.cast("timestamp_ntz"), 60),
            timestamps,
        )
    assert [bucket - buckets[0] for bucket in buckets] == [0, 1, 2]


@examples(max_examples=10, deadline=None, database=None)
@given(st.lists(st.integers(-MAX_CENTS, MAX_CENTS), max_size=20), st.integers(0, 100))
def test_percentages_are_exact(spark, cents, percent):
    def apply_percent(amount):
        return money.from_cents(money.percent_of(money.to_cents(amount), percent))

    amounts = [
        Decimal(value).scaleb(-2)
        for value in [*cents, 5, -5, 50, -50, MAX_CENTS, -MAX_CENTS]
    ]
    unrounded = (value * percent / 100 for value in amounts)
    assert evaluate(spark, apply_percent, amounts) == [
        value.quantize(Decimal("0.01"), ROUND_HALF_UP) for value in unrounded
    ]


@examples(max_examples=10, deadline=None, database=None)
@given(st.integers(0, MAX_CENTS), st.integers(1, 12))
def test_equal_shares_sum_to_total_with_remainder_to_first_parties(
    spark, cents, num_parties
):
    def compute_share(position):
        return money.equal_share(lit(cents).cast("bigint"), position, lit(num_parties))

    shares = evaluate(spark, compute_share, range(1, num_parties + 1))
    assert sum(shares) == cents
    assert shares == sorted(shares, reverse=True)
    assert shares[0] - shares[-1] <= 1

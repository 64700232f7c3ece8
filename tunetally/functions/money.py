"""Exact money arithmetic. Amounts are decimals, and shares are computed in integer cents."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, when

from tunetally.schemas import MONEY


def zero_if_null(value: Column | str) -> Column:
    """Replace nulls with 0."""
    return coalesce(value, lit(0))


def to_money(value: Column | str) -> Column:
    """Cast a value to `MONEY`, treating null as 0."""
    return zero_if_null(value).cast(MONEY)


def sum_money(value: Column | str, where: Column | None = None) -> Column:
    """Sum amounts, optionally only over rows matching `where`. An empty sum is 0."""
    amount = col(value) if isinstance(value, str) else value
    return to_money(F.sum(amount if where is None else when(where, amount)))


def to_cents(amount: Column | str) -> Column:
    """Convert an amount to integer cents."""
    return (zero_if_null(amount) * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to a `MONEY` amount."""
    return (cents * lit(Decimal("0.01"))).cast(MONEY)


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def percent_of(cents: Column, percent: int) -> Column:
    """Return `percent` percent of `cents` in integer cents, rounding half away from zero.

    Whole units and remaining cents are multiplied separately, so no intermediate product overflows
    unless the result does.
    """
    half = when(cents < 0, -50).otherwise(50)
    return _integer_divide(cents, 100) * percent + _integer_divide(
        cents % 100 * percent + half, 100
    )


def equal_share(cents: Column, position: Column, n_parties: Column) -> Column:
    """Split a non-negative total evenly and return the share of the party at 1-based `position`.

    Shares are rounded down and the remainder goes to the first parties, one cent each, so the
    shares sum exactly to the total.
    """
    return _integer_divide(cents + n_parties - position, n_parties)

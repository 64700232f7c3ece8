"""Month and timestamp helpers. A month is always represented by the date of its first day."""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_format,
    expr,
    floor,
    lit,
    lower,
    ltrim,
    make_date,
    rtrim,
    substring_index,
    to_date,
    trim,
    trunc,
    when,
)

Month = date | str

MONTH_NAMES = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)
_MONTH_NUMBERS = {
    spelling: number
    for number, name in enumerate(MONTH_NAMES, 1)
    for spelling in (name[:3], name)
}


def as_month(value: Month) -> date:
    """Return the first day of the month for a date or a string such as '2024-06'."""
    parsed = datetime.strptime(value, "%Y-%m") if isinstance(value, str) else value
    return date(parsed.year, parsed.month, 1)


def add_months(month: Month, count: int) -> date:
    """Return the month `count` months after `month`, or before it if `count` is negative."""
    start = as_month(month)
    year, month_index = divmod(start.year * 12 + start.month - 1 + count, 12)
    return date(year, month_index + 1, 1)


def month_literal(month: Month) -> Column:
    """Return the month as a literal column named `month`."""
    return lit(as_month(month)).alias("month")


def month_start(month: Month) -> Column:
    """Return the month's start timestamp, for predicates that push down to the Parquet scan."""
    return month_literal(month).cast("timestamp_ntz")


def parse_month(text: Column) -> Column:
    """Read 'Feb 2024' or 'February 2024', ignoring case and outer spaces; otherwise null."""
    month_map = expr(
        f"map({', '.join(f'{name!r}, {n}' for name, n in _MONTH_NUMBERS.items())})"
    )
    month = month_map[lower(substring_index(ltrim(text), " ", 1))]
    year = substring_index(rtrim(text), " ", -1).try_cast("int")
    return when(
        text.rlike(r"\A *[A-Za-z]+ [0-9]{4} *\z"), make_date(year, month, lit(1))
    )


def matches_any_month(text: Column, months: Collection[date | None]) -> Column:
    """Check whether `parse_month(text)` is in `months`, at a fraction of the cost of parsing."""
    spellings = [
        f"{name} {month.year:04d}"
        for month in sorted(filter(None, months))
        for name, number in _MONTH_NUMBERS.items()
        if number == month.month
    ]
    matches = coalesce(lower(trim(text)).isin(spellings), lit(False))
    return matches | parse_month(text).isNull() if None in months else matches


def format_month(month: Column | str) -> Column:
    """Format a month as it appears in the ledgers, e.g. 'Feb 2024'."""
    return date_format(month, "MMM yyyy")


def truncate_to_month(timestamp: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_date(timestamp), "month")


def time_bucket(timestamp: Column, minutes: int) -> Column:
    """Return the index of a `minutes`-minute time bucket, independent of the session time zone."""
    seconds = (timestamp - expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")).cast("bigint")
    return floor(seconds / (60 * minutes))

"""Parsers for typed fields that arrive as strings, and length limits for plain string fields.

Every parser returns null for malformed input, so a bad value never fails a job. Input is not
trimmed. The patterns end in \\z because $ would accept a trailing newline.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import char_length, substring_index, when

from tunetally.functions.dates import parse_month
from tunetally.schemas import RATE

BAD_VALUE = "bad_value"
TOO_LONG = "too_long"

# Maximum string length per column, in code points.
LENGTH_LIMITS = {"phone": 10, "city": 50}
DEFAULT_LENGTH_LIMIT = 255


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(data_type))


def parse_counter(text: Column) -> Column:
    """Parse a bigint: an optional minus sign and 1-18 digits."""
    return _cast_if_matches(text, "-?[0-9]{1,18}", "bigint")


def parse_small_count(text: Column) -> Column:
    """Parse an int: an optional minus sign and 1-9 digits."""
    return _cast_if_matches(text, "-?[0-9]{1,9}", "int")


def parse_rate(text: Column) -> Column:
    """Parse a decimal: an optional minus sign, 1-7 digits and up to two decimal places."""
    return _cast_if_matches(text, r"-?[0-9]{1,7}(?:\.[0-9]{1,2})?", RATE)


def parse_flag(text: Column) -> Column:
    """Parse a boolean: 'true' or 'false' (case-insensitive), '1' or '0'."""
    return _cast_if_matches(text, "(?i:true|false|1|0)", "boolean")


def parse_date(text: Column) -> Column:
    """Parse a valid YYYY-MM-DD date. Year 0 is rejected because the calendar has none."""
    return _cast_if_matches(text, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}", "date")


def parse_duration(text: Column) -> Column:
    """Parse H:M:S into seconds. Zero padding is optional, and hours may exceed 24."""
    hours, minutes, seconds = (
        substring_index(substring_index(text, ":", part), ":", -1).try_cast("int")
        for part in (1, 2, 3)
    )
    is_valid = text.rlike(r"\A[0-9]{1,3}:[0-5]?[0-9]:[0-5]?[0-9]\z")
    return when(is_valid, hours * 3600 + minutes * 60 + seconds)


PARSERS: dict[str, Callable[[Column], Column]] = {
    "current_plays": parse_counter,
    "monthly_listeners": parse_counter,
    "listens": parse_counter,
    "ad_count": parse_small_count,
    "royalty_rate": parse_rate,
    "flat_fee": parse_rate,
    "ad_bonus": parse_rate,
    "royalty_paid": parse_flag,
    "is_active": parse_flag,
    "released_on": parse_date,
    "duration": parse_duration,
    "month_year": parse_month,
}


def parse_field(field: str, text: Column) -> Column:
    """Parse a string into the field's type. Fields without a parser are returned unchanged."""
    return PARSERS[field](text) if field in PARSERS else text


def validate_field(field: str, text: Column) -> Column:
    """Return `BAD_VALUE` or `TOO_LONG` if the text is invalid for the field. Nulls are valid."""
    if field in PARSERS:
        return when(text.isNotNull() & parse_field(field, text).isNull(), BAD_VALUE)
    return too_long(field, text)


def too_long(field: str, text: Column) -> Column:
    """Return `TOO_LONG` if the text exceeds the field's length limit in code points."""
    return when(
        char_length(text) > LENGTH_LIMITS.get(field, DEFAULT_LENGTH_LIMIT), TOO_LONG
    )

"""Strict date and timestamp parsers that return null unless the entire input is valid in the expected format.

Timestamps have no time zone, and results do not depend on the session time zone or time parser policy.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from clerkwork.functions.evaluation import let
from clerkwork.functions.text import ColumnOrName, is_full_match

MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
_YEAR = "(?!0000)[0-9]{4}"
_ISO_DATE = _YEAR + "-[0-9]{2}-[0-9]{2}"
_HOUR_MINUTE = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"


def timestamp_ntz_literal(value: datetime | str) -> Column:
    """Create a timestamp literal without a time zone."""
    return F.lit(datetime.fromisoformat(str(value)).isoformat()).cast("timestamp_ntz")


def parse_integer_date(date_int: ColumnOrName) -> Column:
    """Parse an eight-digit yyyymmdd integer as a date."""
    value = F.col(date_int) if isinstance(date_int, str) else date_int
    midnight = [F.lit(0)] * 3
    timestamp = F.try_make_timestamp_ntz(
        F.floor(value / 10000), F.floor(value / 100) % 100, value % 100, *midnight
    )
    return F.when(value.between(10000000, 99999999), timestamp.cast("date"))


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a date formatted like ``2020-03-07``."""
    return _extract_full_match(text, _ISO_DATE).try_cast("date")


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """The time written like ``2020-03-07 09:05:00``."""
    return _extract_full_match(text, f"{_ISO_DATE} {_HOUR_MINUTE}:[0-5][0-9]").try_cast(
        "timestamp_ntz"
    )


def parse_long_form_timestamp(text: ColumnOrName) -> Column:
    """The time written like ``7 March 2020, at 09:05``."""

    def build_timestamp(tokens: Column) -> Column:
        day, year, hour, minute = (
            F.get(tokens, index).cast("int") for index in (0, 2, 3, 4)
        )
        month = F.find_in_set(F.get(tokens, 1), F.lit(",".join(MONTHS)))
        return F.try_make_timestamp_ntz(year, month, day, hour, minute, F.lit(0))

    pattern = f"[0-9]{{1,2}} (?:{'|'.join(MONTHS)}) {_YEAR}, at {_HOUR_MINUTE}"
    return let(
        text,
        lambda col: F.when(
            is_full_match(col, pattern),
            let(F.split(col, ", at |[ :]"), build_timestamp),
        ),
    )


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(F.to_date(timestamp), "month")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds elapsed from ``start`` to ``end``."""
    return (end - start).cast("bigint")


def _extract_full_match(text: ColumnOrName, pattern: str) -> Column:
    return F.regexp_extract(text, rf"\A(?:{pattern})\z", 0)

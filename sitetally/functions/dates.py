"""Date, ISO week and month expressions. All use UTC, regardless of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    concat,
    date_add,
    date_from_unix_date,
    date_part,
    date_sub,
    floor,
    greatest,
    least,
    lit,
    lpad,
    make_date,
    month,
    overlay,
    regexp_extract,
    sequence,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
    weekofyear,
    when,
)

WEEKLY = "weekly"
MONTHLY = "monthly"

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400

_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_ISO_TIMESTAMP_PATTERN = r"\A(\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d)?)?)(?:[.,]\d+)?(?:Z|([+-])(\d\d)(?::?(\d\d))?)?\z"


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def utc_week(ts: Column | str) -> Column:
    """Return the Monday of a timestamp's ISO week."""
    return trunc(utc_date(ts), "week")


def utc_month(ts: Column | str) -> Column:
    """Return the first day of a timestamp's month."""
    return trunc(utc_date(ts), "month")


def utc_start_of_day(day: date) -> Column:
    """Return midnight UTC on `day`. Filtering on the timestamp rather than its date allows predicate pushdown."""
    return lit(datetime.combine(day, time(), UTC))


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds elapsed from `start` to `end`, rounded down."""
    return floor((unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND)


def parse_typed_date(text: Column) -> Column:
    """Parse a year-month-day date with optional zero padding; null for other formats and invalid dates."""
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp to second precision, assuming UTC if it has no offset; null if malformed."""
    local_time, sign, hours, minutes = (
        regexp_extract(text, _ISO_TIMESTAMP_PATTERN, group) for group in (1, 2, 3, 4)
    )
    offset = (
        lpad(hours, 2, "0").cast("int") * 3600 + lpad(minutes, 2, "0").cast("int") * 60
    )
    local_as_utc = concat(
        overlay(lit("0000-00-00 00:00:00"), local_time, 1), lit("Z")
    ).try_cast("timestamp")
    return timestamp_seconds(
        unix_seconds(local_as_utc) - when(sign == "-", -offset).otherwise(offset)
    )


def dates_between(start_exclusive: Column, end_exclusive: Column) -> Column:
    """Return the array of dates strictly between two dates; null if there are none."""
    first_date = date_add(start_exclusive, 1)
    last_date = date_sub(end_exclusive, 1)
    return when(first_date <= last_date, sequence(first_date, last_date))


def week_key(day: Column) -> Column:
    """Return ISO week-year * 100 + ISO week, e.g. 202053 for 2021-01-03."""
    return date_part(lit("YEAROFWEEK"), day) * 100 + weekofyear(day)


def month_key(day: Column) -> Column:
    """Return year * 100 + month."""
    return F.year(day) * 100 + month(day)


def period_key(day: Column, grain: Column) -> Column:
    """Return the key of the week or month containing `day`."""
    return when(grain == WEEKLY, week_key(day)).otherwise(month_key(day))


def period_start_date(day: Column, grain: Column, offset: int = 0) -> Column:
    """Return the first day of the week or month containing `day`, shifted forward by `offset` periods."""
    return when(grain == WEEKLY, date_add(trunc(day, "week"), 7 * offset)).otherwise(
        add_months(trunc(day, "month"), offset)
    )


def period_start(key: Column, grain: Column) -> Column:
    """Return the first day of the period for a six-digit key; null if there is no such week or month."""
    in_range_key = when(key.between(100_001, 999_953), key.try_cast("int"))
    year = floor(in_range_key / 100).cast("int")
    period_num = in_range_key % 100
    # January 4 is always in ISO week 1, and a week belongs to the year of its Thursday.
    monday = date_add(
        trunc(make_date(year, lit(1), lit(4)), "week"), 7 * (period_num - 1)
    )
    return when(
        grain == WEEKLY, when(F.year(date_add(monday, 3)) == year, monday)
    ).when(
        period_num.between(1, 12),
        make_date(year, least(greatest(period_num, lit(1)), lit(12)), lit(1)),
    )

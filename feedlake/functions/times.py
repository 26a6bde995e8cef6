"""Expressions for dates and timestamps, independent of the session time zone.

Table timestamps are `timestamp_ntz` values in UTC. Publication times arrive as strings.
"""

from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_PARTS = ("year", "month", "day")
HOUR_PARTS = (*DAY_PARTS, "hour")

# Regex fragments for validating ISO 8601, since Spark's cast also accepts '2026' and '10:15'.
_DATE = r"\d{4}-\d\d-\d\d"
_MINUTES = r"[T ]\d\d:\d\d"
_SECONDS = r":\d\d(\.\d+)?"
_ZONE = r"(Z|[+-]\d\d(:?\d\d)?)"

# Less common formats: no dashes or colons, or a comma before the fractional seconds.
_ISO_BASIC_FORMAT = r"\d{8}T\d{4}(\d\d([.,]\d+)?)?"
_ISO_COMMA_FRACTION = rf"{_DATE}{_MINUTES}:\d\d,\d+"


def timestamp_ntz_lit(value: datetime) -> Column:
    """Return a `timestamp_ntz` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def hours(count: int) -> Column:
    """Return an interval literal of `count` hours."""
    return F.expr(f"INTERVAL {count} HOURS")


def truncate_to_date(timestamp: Column | str) -> Column:
    """Truncate a timestamp to its date."""
    return F.to_date(timestamp)


def truncate_to_week(timestamp: Column | str) -> Column:
    """Return the Monday on or before a timestamp or date."""
    return F.trunc(truncate_to_date(timestamp), "week")


def timestamp_at_hour(day: Column, hour: Column) -> Column:
    """Return the timestamp `hour` hours after the start of `day`."""
    return F.timestamp_add("HOUR", hour, day.cast("timestamp_ntz"))


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp_at_hour(truncate_to_date(timestamp), F.hour(timestamp))


def whole_hours_between(start: Column, end: Column) -> Column:
    """Return the number of hours from `start` to `end`, truncated toward zero."""
    return F.call_function("div", end - start, hours(1))


def parse_iso_timestamp_sql(text: str) -> str:
    """Build SQL to parse ISO 8601 to a UTC `timestamp_ntz`, or null. The zone defaults to UTC."""

    def to_utc_sql(zoned_text: str) -> str:
        micros = f"unix_micros(try_cast({zoned_text} AS timestamp_ltz))"
        return f"TIMESTAMP_NTZ '1970-01-01' + {micros} * INTERVAL '0.000001' SECOND"

    digits = rf"regexp_replace({text}, r'{_ZONE}\z|\D', '') || '000'"
    normalized = rf"regexp_replace({digits}, '(....)(..)(..)(..)(..)(..)(.*)', '$1-$2-$3 $4:$5:$6.$7')"
    zone = rf"coalesce(regexp_substr({text}, r'{_ZONE}\z'), 'Z')"
    return rf"""CASE
        WHEN {text} RLIKE r'\A{_DATE}{_MINUTES}{_SECONDS}{_ZONE}\z' THEN {to_utc_sql(text)}
        WHEN {text} RLIKE r'\A{_DATE}({_MINUTES}({_SECONDS})?)?\z'
            THEN try_cast({text} AS timestamp_ntz)
        WHEN {text} RLIKE r'\A{_DATE}{_MINUTES}{_ZONE}\z'
            THEN {to_utc_sql(f"overlay({text} PLACING ':00' FROM 17 FOR 0)")}
        WHEN {text} RLIKE r'\A({_ISO_BASIC_FORMAT}|{_ISO_COMMA_FRACTION}){_ZONE}?\z'
            THEN {to_utc_sql(f"{normalized} || {zone}")}
        END"""


def parse_iso_timestamp(text: str) -> Column:
    """Parse an ISO 8601 column to a UTC `timestamp_ntz`, or null. The zone defaults to UTC."""
    return F.expr(parse_iso_timestamp_sql(text))


def partition_columns(
    time_col: str, parts: Sequence[str] = HOUR_PARTS
) -> dict[str, Column]:
    """Derive zero-padded partition columns from a timestamp or date column, keyed by name."""
    return {
        part: F.expr(f"lpad({part}({time_col}), {4 if part == 'year' else 2}, '0')")
        for part in parts
    }


def day_partition(day: date) -> tuple[str, str, str]:
    """Return the year, month and day partition values for a date."""
    return f"{day.year:04d}", f"{day.month:02d}", f"{day.day:02d}"


def expand_days(days: Iterable[date], *offsets: int) -> set[date]:
    """Return the given dates plus the dates at each day offset from them."""
    return {day + timedelta(days=offset) for day in days for offset in (0, *offsets)}

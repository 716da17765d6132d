"""Conversion and formatting of service-day times and local times.

Schedule times are seconds after the service day's midnight and may exceed 24 hours, so they are stored
as integers. Nothing here depends on the session time zone.
"""

from datetime import datetime, time, tzinfo
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_format,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    lit,
    pmod,
    timestamp_seconds,
    to_utc_timestamp,
    try_make_timestamp,
    unix_date,
    unix_seconds,
    when,
)

HOUR = 3600
DAY = 86400


def _parse_timezone(tz: str) -> tzinfo:
    return (
        datetime.strptime(tz, "%z").tzinfo
        if tz.startswith(("+", "-"))
        else ZoneInfo(tz)
    )


def to_local_datetime(dt: datetime, tz: str) -> datetime:
    """Convert a datetime to the given time zone. A naive datetime is assumed to be in that zone already."""
    return (
        dt.replace(tzinfo=_parse_timezone(tz))
        if dt.tzinfo is None
        else dt.astimezone(_parse_timezone(tz))
    )


def seconds_after_midnight(local_time: datetime | time) -> int:
    """Return the time of day as whole seconds after midnight."""
    return local_time.hour * HOUR + local_time.minute * 60 + local_time.second


def _local_epoch_seconds(timestamp: Column | str, tz: Column | str) -> Column:
    return unix_seconds(from_utc_timestamp(timestamp, tz))


def local_date(timestamp: Column | str, tz: Column | str) -> Column:
    """Return a timestamp's date in the given time zone."""
    return date_from_unix_date(
        floor(_local_epoch_seconds(timestamp, tz) / DAY).cast("int")
    )


def local_second_of_day(timestamp: Column | str, tz: Column | str) -> Column:
    """Return a timestamp's second of the day in the given time zone, truncating fractional seconds."""
    return pmod(_local_epoch_seconds(timestamp, tz), lit(DAY))


def service_time_to_timestamp(
    service_date: Column | str, seconds: Column, tz: str
) -> Column:
    """Return the timestamp `seconds` after local midnight at the start of the service date."""
    midnight = to_utc_timestamp(
        timestamp_seconds(unix_date(service_date).cast("long") * DAY), tz
    )
    return timestamp_seconds(unix_seconds(midnight) + seconds)


def hour_of(seconds: Column) -> Column:
    """Return the hour of a schedule time, which may exceed 23."""
    return floor(seconds / HOUR).cast("int")


def _format_time_parts(seconds: Column) -> list[Column]:
    parts = (hour_of(seconds), floor(seconds % HOUR / 60), seconds % 60)
    return [
        concat(when(part < 10, "0").otherwise(""), part.cast("string"))
        for part in parts
    ]


def format_hhmm(seconds: Column) -> Column:
    """Format a schedule time as HH:MM. Seconds are truncated and hours don't wrap at 24."""
    return concat_ws(":", *_format_time_parts(seconds)[:2])


def format_hhmmss(seconds: Column) -> Column:
    """Format a schedule time as HH:MM:SS."""
    return concat_ws(":", *_format_time_parts(seconds))


def format_batch_id(timestamp: Column | str) -> Column:
    """Format a timestamp as a batch ID: yyyyMMdd'T'HHmmss'Z' in UTC."""
    date_part = date_format(local_date(timestamp, "UTC"), "yyyyMMdd")
    return concat(
        date_part,
        lit("T"),
        *_format_time_parts(local_second_of_day(timestamp, "UTC")),
        lit("Z")
    )


def is_iana_timezone(name: Column) -> Column:
    """Check whether a string exactly matches an Area/Location name in the IANA time zone database."""
    probe_timestamp = try_make_timestamp(*map(lit, (2000, 1, 1, 12, 0, 0)), name)
    # Java also accepts SystemV names, which have been removed from the IANA database.
    return (
        name.contains("/") & ~name.startswith("SystemV/") & probe_timestamp.isNotNull()
    )

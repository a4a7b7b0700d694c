"""UTC date and time arithmetic and strict ISO 8601 parsing."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)\z"
)
_ISO_DURATION_PATTERN = (
    r"\AP(?=.*\d)(?:(\d{1,9})D)?(?:T(?:(\d{1,9})H)?(?:(\d{1,9})M)?(?:(\d{1,9})S)?)?\z"
)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact for all 64-bit values."""
    divisor = F.lit(divisor)
    return F.call_function("div", value - F.pmod(value, divisor), divisor)


def instant_at(microseconds: int | None) -> Column:
    """Return a timestamp literal, or null for None. Unlike a computed timestamp, a literal enables file skipping."""
    return F.timestamp_micros(F.lit(microseconds).cast("bigint"))


def time_bucket(instant: Column | str, width: timedelta) -> Column:
    """Return the index of the fixed-width bucket containing a timestamp, counted from the Unix epoch."""
    return floor_div(F.unix_micros(instant), to_micros(width))


def elapsed(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the number of whole units from start to end, rounded towards negative infinity."""
    return floor_div(F.unix_micros(end) - F.unix_micros(start), to_micros(unit))


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(instant, DAY).cast("int"))


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp for 00:00 UTC on a date."""
    return F.timestamp_micros(F.unix_date(day).cast("bigint") * to_micros(DAY))


def start_of_week(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(day, "week")


def milliseconds(seconds: Column) -> Column:
    """Convert seconds to whole milliseconds, rounding half up."""
    return F.floor(seconds * 1000 + 0.5)


def parse_instant(text: Column) -> Column:
    """Parse a full ISO 8601 timestamp with a zone offset. Return null for other formats and invalid dates."""
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def parse_duration(text: Column) -> Column:
    """Parse an ISO 8601 duration (days, hours, minutes, seconds) into seconds. Return null for any other input."""
    parts = (
        F.coalesce(
            F.regexp_extract(text, _ISO_DURATION_PATTERN, group).try_cast("bigint"),
            F.lit(0),
        )
        * (unit // SECOND)
        for group, unit in enumerate((DAY, HOUR, MINUTE, SECOND), start=1)
    )
    return F.when(text.rlike(_ISO_DURATION_PATTERN), sum(parts))

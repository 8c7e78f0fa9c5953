"""Wall-clock (``timestamp_ntz``) arithmetic, independent of the session time zone and daylight saving time."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import hour, lit, make_dt_interval, unix_date

MICROS_PER_HOUR = 3_600_000_000


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def wall_time(moment: datetime | None) -> Column:
    """Build a ``timestamp_ntz`` literal. A plain ``lit`` would interpret the value in the local time zone."""
    return lit(moment and moment.isoformat(sep=" ")).cast("timestamp_ntz")


def hours(num_hours: Column | int) -> Column:
    """Return an interval of ``num_hours`` hours."""
    return make_dt_interval(hours=lit(num_hours))


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the start of the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + hours(hour(timestamp))


def epoch_day(timestamp: Column) -> Column:
    """Return the number of whole days since 1970-01-01."""
    return unix_date(timestamp.cast("date"))


def epoch_micros(timestamp: Column) -> Column:
    """Return microseconds since 1970-01-01 00:00, without time zone conversion."""
    seconds = (timestamp - wall_time(datetime(1970, 1, 1))).cast("decimal(18, 6)")
    return (seconds * 1_000_000).cast("bigint")

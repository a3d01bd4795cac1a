"""Date and timestamp arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)


def to_microseconds(span: timedelta) -> int:
    """Convert a duration to microseconds."""
    return span // timedelta(microseconds=1)


def shift_timestamp(instant: Column | str, span: timedelta) -> Column:
    """Add ``span`` to a timestamp as elapsed time, not calendar time."""
    return timestamp_micros(unix_micros(instant) + to_microseconds(span))


def period_start(instant: Column | str, span: timedelta) -> Column:
    """Floor a timestamp to the start of its epoch-aligned tumbling window of length ``span``."""
    epoch_micros = unix_micros(instant)
    return timestamp_micros(
        epoch_micros - pmod(epoch_micros, lit(to_microseconds(span)))
    )


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    day = timedelta(days=1)
    midnight = unix_seconds(period_start(instant, day))
    return date_from_unix_date((midnight / day.total_seconds()).cast("int"))

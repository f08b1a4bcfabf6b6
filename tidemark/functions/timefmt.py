"""Time conversions between epoch milliseconds, timestamps and ISO text."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions import as_col

# The instants a Spark timestamp can hold, in epoch milliseconds:
# 0001-01-01 00:00:00.000 and 9999-12-31 23:59:59.999 UTC.
MIN_EPOCH_MILLIS = -62135596800000
MAX_EPOCH_MILLIS = 253402300799999

# ISO-8601 with microseconds and a numeric UTC offset, e.g. 2026-05-04T00:00:01.123456+00:00.
ISO_MICROS_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"


def millis_to_timestamp(millis: Column | str) -> Column:
    """The instant ``millis`` milliseconds after the epoch, exact to the millisecond.

    Out-of-range values give null instead of an overflow error, so one bad
    message cannot stop a stream.
    """
    m = as_col(millis)
    return F.when(m.between(MIN_EPOCH_MILLIS, MAX_EPOCH_MILLIS), F.timestamp_millis(m))


def iso_text(ts: Column | str) -> Column:
    """ISO-8601 text of an instant (the session must be in UTC)."""
    return F.date_format(as_col(ts), ISO_MICROS_PATTERN)


def epoch_millis(ts: Column | str) -> Column:
    """Epoch milliseconds of an instant, fractions dropped."""
    return F.unix_millis(as_col(ts))


def instant(value: str | dt.datetime | None) -> Column:
    """A timestamp literal for an instant parameter; ``None`` means the query's start time.

    Strings are read as UTC; naive datetimes are taken as UTC.
    """
    if value is None:
        return F.current_timestamp()
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        value = value.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp(F.lit(str(value)))


def minutes_before(as_of: Column, minutes: int) -> Column:
    """``as_of`` minus a whole number of minutes."""
    return as_of - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(int(minutes)))


# A tick's place in time order, (event_time, id), packed into one DECIMAL(38,0):
# microseconds since the epoch times 10^20, plus the id moved to be non-negative.
ORDER_ID_SPAN = 10 ** 20
ORDER_ID_OFFSET = 2 ** 63


def tick_order(event_time: Column | str = "event_time", tick_id: Column | str = "id") -> Column:
    """A single sort key equal in order to the pair ``(event_time, id)``; null when either is.

    Aggregates such as ``max_by(price, tick_order())`` then keep fixed-width
    buffers, so Spark runs them as hash aggregates instead of sorting every
    partition by symbol.
    """
    micros = F.unix_micros(as_col(event_time)).cast("decimal(18,0)")
    shifted = as_col(tick_id).cast("decimal(20,0)") + F.lit(Decimal(ORDER_ID_OFFSET)).cast("decimal(20,0)")
    return (micros * F.lit(Decimal(ORDER_ID_SPAN)).cast("decimal(21,0)") + shifted).cast("decimal(38,0)")

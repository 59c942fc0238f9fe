"""Time parsing and cycle arithmetic."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 instants as the providers write them: minutes or seconds, optional
# fraction, optional zone (Z or +hh:mm).  Zoneless text is read in the session
# zone, which the jobs pin to UTC.
ISO_INSTANT_PATTERN = "yyyy-MM-dd'T'HH:mm[:ss][.SSSSSS][XXX]"


def parse_instant(text: Column) -> Column:
    """ISO text -> TIMESTAMP, NULL when it does not parse; offsets honoured."""
    return F.try_to_timestamp(F.trim(text), F.lit(ISO_INSTANT_PATTERN))


def ts(value: datetime | str) -> Column:
    """A timestamp literal; strings and zoneless datetimes are UTC wall-clock time."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return F.lit(value).cast("timestamp")


def hours(n: int | Column) -> Column:
    """An interval of ``n`` hours."""
    return F.make_dt_interval(F.lit(0), n if isinstance(n, Column) else F.lit(n))


def seconds(n: int | Column) -> Column:
    """An interval of ``n`` seconds."""
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), n if isinstance(n, Column) else F.lit(n))


def floor_to_cycle(t: Column, lag_hours: int, cycle_hours: int) -> Column:
    """Newest cycle start expected to be published at ``t``.

    Subtract the publication lag and floor to a multiple of the cycle length
    (00/06/12/18 UTC for 6-hour cycles).
    """
    step = cycle_hours * 3600
    epoch = F.unix_seconds(t) - F.lit(lag_hours * 3600)
    return F.timestamp_seconds(F.floor(epoch / F.lit(step)) * F.lit(step))


def hour_harmonics(t: Column) -> tuple[Column, Column]:
    """sin and cos of 2*pi*(UTC hour of ``t``)/24."""
    angle = F.lit(2.0 * 3.141592653589793) * F.hour(t).cast("double") / F.lit(24.0)
    return F.sin(angle), F.cos(angle)


def epoch_hours_between(later: Column, earlier: Column) -> Column:
    """(later - earlier) in hours, as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(3600e6)

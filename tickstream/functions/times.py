"""Time arithmetic and text that do not depend on the session time zone.

Spark renders and truncates ``timestamp`` values in ``spark.sql.session.timeZone``. The
helpers here convert to a wall-clock ``timestamp_ntz`` in an explicit zone first, and
bucket by epoch arithmetic, so results are the same in every session.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text labels of instants: to the second, to the minute, and compact (for file names).
SECOND_LABEL = "yyyy-MM-dd HH:mm:ss"
MINUTE_LABEL = "yyyy-MM-dd HH:mm"
COMPACT_LABEL = "yyyyMMdd_HHmmss"

# Local bar time with its UTC offset, e.g. '2025-06-06 09:31:00-04:00'.
OFFSET_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}$"
OFFSET_TIME_FORMAT = "yyyy-MM-dd HH:mm:ssXXX"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(d: timedelta) -> int:
    """Whole microseconds in a duration."""
    return (d.days * 86_400 + d.seconds) * 1_000_000 + d.microseconds


_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def epoch_micros(value: datetime) -> int:
    """Epoch microseconds of a datetime; a naive value is read as UTC."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return micros(value - _EPOCH)


def instant(value: datetime) -> Column:
    """A timestamp literal for an exact instant, independent of the session and host zones."""
    return F.timestamp_micros(F.lit(epoch_micros(value)))


def floor_time(ts: Column | str, every: timedelta) -> Column:
    """Start of the epoch-aligned bucket of length ``every`` holding ``ts`` (UTC based)."""
    step = micros(every)
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / F.lit(step)).cast("long") * F.lit(step))


def wall_clock(ts: Column | str, zone: str | Column) -> Column:
    """The instant's wall-clock time in ``zone``, as ``timestamp_ntz``."""
    z = F.lit(zone) if isinstance(zone, str) else zone
    return F.convert_timezone(None, z, _col(ts))


def wall_clock_text(ts: Column | str, zone: str | Column = "UTC", fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Format an instant as wall-clock text in ``zone``, whatever the session zone is."""
    return F.date_format(wall_clock(ts, zone), fmt)


def local_offset_text(ts: Column | str, zone: str | Column) -> Column:
    """Local time in ``zone`` with its offset: 'yyyy-MM-dd HH:mm:ss+HH:MM'."""
    local = wall_clock(ts, zone)
    offset = F.timestamp_diff("SECOND", wall_clock(ts, "UTC"), local)
    sign = F.when(offset < 0, F.lit("-")).otherwise(F.lit("+"))
    a = F.abs(offset)
    hh = F.lpad((a / 3600).cast("long").cast("string"), 2, "0")
    mm = F.lpad(((a % 3600) / 60).cast("long").cast("string"), 2, "0")
    return F.concat(F.date_format(local, "yyyy-MM-dd HH:mm:ss"), sign, hh, F.lit(":"), mm)


def parse_offset_time(text: Column | str) -> Column:
    """Read 'yyyy-MM-dd HH:mm:ss+HH:MM' as the UTC instant it names; NULL if not that form."""
    t = _col(text)
    return F.when(
        t.rlike(OFFSET_TIME_PATTERN), F.try_to_timestamp(t, F.lit(OFFSET_TIME_FORMAT))
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds, keeping microseconds."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(1_000_000.0)


def local_to_instant(local: Column | str, zone: str | Column) -> Column:
    """A naive wall-clock time (``timestamp_ntz``) read in ``zone``, as a UTC instant.

    Wall-clock readings are converted from their own zone instead of being labelled UTC
    as they are; daylight-saving gaps and overlaps follow Spark's zone rules.
    """
    t = _col(local).cast("timestamp_ntz")
    z = F.lit(zone) if isinstance(zone, str) else zone
    seconds = F.date_format(t, "ss.SSSSSS").cast("decimal(8,6)")
    return F.make_timestamp(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t), seconds, z)

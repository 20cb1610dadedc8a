"""Event-time parsing, rendering and bucketing as column expressions.

``fired_ts`` arrives as ISO-8601 text ``YYYY-MM-DDTHH:MM:SS.F`` followed by
``Z`` or ``+HH:MM``/``-HH:MM``, with 1 to 9 fraction digits. It becomes a UTC
instant truncated to milliseconds. Buckets follow the collector's rule: the
epoch milliseconds divided by the width with the quotient truncated toward
zero, times the width. From 1970 on this is the start of the half-open
interval holding the event; before 1970 it rounds up toward 1970.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIVE_MINUTES_MS = 300_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000
WEEK_MS = 604_800_000

# Accepted text form: date, 'T', time, 1-9 fraction digits, then Z or an offset.
ISO_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2})\.([0-9]{1,9})(Z|[+-][0-9]{2}:[0-9]{2})\z"

_RENDER_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_utc(text: Column | str) -> Column:
    """ISO-8601 text to a UTC timestamp truncated to milliseconds, else null.

    The shape is checked with one regular expression; the pieces are then cut
    by position (seconds end at character 19, the offset is the last 1 or 6
    characters), the fraction is cut or padded to three digits, and Spark's
    cast does the calendar check (real dates, hours below 24, offsets up to
    18 hours), returning null instead of failing the task.
    """
    s = _col(text)
    n = F.length(s)
    offset_len = F.when(s.endswith("Z"), F.lit(1)).otherwise(F.lit(6))
    fraction = F.substring(s, F.lit(21), n - F.lit(20) - offset_len)
    millis = F.rpad(F.substring(fraction, 1, 3), 3, "0")
    offset = F.substring(s, n - offset_len + F.lit(1), offset_len)
    normal = F.concat(F.substring(s, 1, 19), F.lit("."), millis, offset)
    return F.when(s.rlike(ISO_PATTERN), normal.try_cast("timestamp"))


def epoch_millis(ts: Column | str) -> Column:
    """Signed milliseconds since 1970-01-01T00:00:00Z."""
    return F.unix_millis(_col(ts))


def from_epoch_millis(ms: Column | str) -> Column:
    return F.timestamp_millis(_col(ms))


def bucket_start(ts: Column | str, width_ms: int = FIVE_MINUTES_MS) -> Column:
    """Start of the event-time bucket of ``ts`` (quotient truncated toward zero)."""
    ms = epoch_millis(ts)
    return F.timestamp_millis(ms - ms % F.lit(int(width_ms)))


def render_iso_utc(ts: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSSZ`` text of a timestamp (session zone must be UTC)."""
    return F.date_format(_col(ts), _RENDER_FORMAT)


def day_of(ts: Column | str) -> Column:
    """UTC day of a bucket, as a date; the partition key of the state tables."""
    return F.to_date(bucket_start(ts, DAY_MS))

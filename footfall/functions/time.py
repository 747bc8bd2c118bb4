"""Zone-free parsing of the log's wall-clock text.

The log sends start times as text ``yyyy-MM-dd HH:mm:ss`` with no zone.
Spark's ``to_timestamp`` family yields a zoned timestamp, which moves
wall times that fall into a daylight-saving gap of the session zone and
accepts year 0.  Here the text is checked against the exact layout by one
pattern match and then cast to TIMESTAMP_NTZ with ``try_cast``: the result
never depends on the session time zone, impossible dates (30 February,
month 13, hour 24, second 60) become NULL instead of failing under ANSI
mode, and everything stays a JVM expression inside whole-stage code
generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout of the start text, in Spark datetime pattern letters.
WALL_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

_WALL_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# White space removed around values: blank, tab, line feed, carriage return
# and form feed.
_SPACE = " \t\n\r\x0c"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove white space (blanks, tabs, line breaks) around a text value."""
    return F.btrim(_col(c), F.lit(_SPACE))


def parse_wall_time(c: Column | str) -> Column:
    """Text ``yyyy-MM-dd HH:mm:ss`` (surrounding space allowed) to TIMESTAMP_NTZ.

    NULL when the text is NULL, empty, in another layout or not a real
    calendar time; never raises.
    """
    text = strip_space(c)
    valid = text.rlike(_WALL_TIME) & (F.substring(text, 1, 4) != "0000")
    return F.when(valid, text.try_cast("timestamp_ntz"))


def parse_wall_date(c: Column | str) -> Column:
    """Text ``yyyy-MM-dd`` (surrounding space allowed) to DATE, NULL if not a real date."""
    text = strip_space(c)
    valid = text.rlike(_DATE) & (F.substring(text, 1, 4) != "0000")
    return F.when(valid, text.try_cast("date"))


def epoch_second(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 on the same wall clock as a TIMESTAMP_NTZ."""
    return F.unix_timestamp(_col(ts))


def wall_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00:00 on the wall clock of a TIMESTAMP_NTZ, in any session zone."""
    t = _col(ts).cast("timestamp_ntz")
    seconds = F.unix_date(F.to_date(t)).cast("long") * 86_400 + F.hour(t) * 3600 + F.minute(t) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), t) * 1_000_000).cast("long")


def action_end_second(start_second: Column | str, duration_ms: Column | str) -> Column:
    """Start second plus the duration in whole seconds, truncated toward zero.

    999 ms adds nothing; NULL when either input is NULL.
    """
    dur = _col(duration_ms).cast("long")
    whole = F.when(dur >= 0, F.floor(dur / 1000)).otherwise(-F.floor(-dur / 1000)).cast("long")
    return _col(start_second) + whole

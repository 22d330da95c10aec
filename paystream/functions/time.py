"""Timestamp expressions that do not depend on the session time zone.

The pipeline's times are zone-less UTC wall clocks (``timestamp_ntz``).
Watermarks need an instant (``timestamp``), so the two are converted through
microseconds since the epoch, which gives the same answer whatever
``spark.sql.session.timeZone`` says.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# An accepted event time on the wire: ISO-8601 date and time with 'T', an
# optional fraction of 1 to 9 digits, and no zone.
WIRE_TIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?\z"


def ntz_micros(col: Column) -> Column:
    """Microseconds since the epoch of a zone-less timestamp.

    Built from the date and the time of day, which a zone-less value carries
    as they are; ``timestampdiff`` would read the value in the session time
    zone and be off by an hour on daylight-saving days.
    """
    days = F.unix_date(col.cast("date")).cast("bigint")
    minutes = (F.hour(col) * 60 + F.minute(col)).cast("bigint")
    seconds = F.date_part(F.lit("SECOND"), col)
    return days * 86_400_000_000 + minutes * 60_000_000 + (seconds * 1_000_000).cast("bigint")


def micros_to_ntz(micros: Column) -> Column:
    """The zone-less timestamp at a count of microseconds since the epoch."""
    return F.timestamp_add("MICROSECOND", micros, F.expr(_EPOCH_NTZ))


def ntz_to_instant(col: Column) -> Column:
    """Read a zone-less timestamp as a UTC instant."""
    return F.timestamp_micros(ntz_micros(col))


def instant_to_ntz(col: Column) -> Column:
    """Write an instant as its zone-less UTC wall clock."""
    return micros_to_ntz(F.unix_micros(col))


def truncate_to_millis(col: Column) -> Column:
    """Drop sub-millisecond digits of a zone-less timestamp."""
    sub_millis = (F.date_part(F.lit("SECOND"), col) * 1_000_000 % 1_000).cast("bigint")
    return F.timestamp_add("MICROSECOND", -sub_millis, col)


def parse_wire_time(text: Column) -> Column:
    """Event time from its wire text, or NULL when the text is not accepted.

    Only ``yyyy-MM-ddTHH:mm:ss[.f{1,9}]`` without a zone is accepted; it is
    read as UTC and truncated to milliseconds by keeping at most three
    fraction digits of the validated text. Invalid dates give NULL.
    """
    accepted = text.rlike(WIRE_TIME_PATTERN)
    return F.when(accepted, F.substring(text, 1, 23).try_cast("timestamp_ntz"))


def format_wire_time(col: Column) -> Column:
    """Event time as wire text: ``yyyy-MM-ddTHH:mm:ss.SSS``, no zone.

    Built from the zone-less text of the timestamp, so no session time zone
    (and no daylight-saving gap) can shift it.
    """
    text = col.cast("timestamp_ntz").cast("string")
    millis = F.rpad(F.substring(F.regexp_extract(text, r"\.([0-9]+)$", 1), 1, 3), 3, "0")
    return F.when(col.isNotNull(), F.concat(
        F.substring(text, 1, 10), F.lit("T"), F.substring(text, 12, 8), F.lit("."), millis))


def format_alert_time(col: Column) -> Column:
    """Window end as alert text: ``yyyy-MM-dd HH:mm:ss``, no zone."""
    return F.substring(col.cast("timestamp_ntz").cast("string"), 1, 19)


_UNIT_MICROS = {
    "microsecond": 1, "millisecond": 1_000, "second": 1_000_000,
    "minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000,
}


def duration_micros(text: str) -> int:
    """Microseconds in a duration such as ``"10 seconds"`` or ``"1 minute"``.

    The same strings ``window`` and ``withWatermark`` accept for fixed units.
    """
    parts = text.split()
    if len(parts) % 2:
        raise ValueError(f"not a duration: {text!r}")
    total = 0
    for amount, unit in zip(parts[::2], parts[1::2]):
        unit = unit.lower().rstrip("s")
        if unit not in _UNIT_MICROS:
            raise ValueError(f"unsupported unit in duration {text!r}")
        total += int(amount) * _UNIT_MICROS[unit]
    return total

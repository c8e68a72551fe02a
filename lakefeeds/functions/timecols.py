"""Column expressions for dates, instants and exchange-local time.

Everything here is independent of the session time zone: instants are turned
into UTC or exchange-local wall clocks through epoch arithmetic and
``from_utc_timestamp``/``to_utc_timestamp`` (which convert between explicit
zones), never through casts that use the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_MINUTE = 60_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def created_date(created_at) -> Column:
    """The yyyy-MM-dd date that starts an ISO text timestamp, with no zone shift.

    Null, empty or invalid text (``junk``, month 13, February 30) gives null.
    """
    return F.try_to_date(F.substring(_col(created_at), 1, 10), "yyyy-MM-dd")


def weekday_name(date) -> Column:
    """Three-letter English weekday (Mon..Sun); null for a null date."""
    return F.date_format(_col(date), "E")


def parse_utc_instant(text) -> Column:
    """An ISO-8601 instant such as ``2024-01-01T00:00:00.000Z``; null if unparseable."""
    return F.try_to_timestamp(_col(text), F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"))


def utc_midnight(date) -> Column:
    """00:00 UTC of a date, as an instant."""
    return F.timestamp_seconds(F.unix_date(_col(date)).cast("long") * 86400)


def utc_date(ts) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY).cast("int"))


def local_wall_micros(ts, zone) -> Column:
    """Exchange-local wall clock of an instant, as microseconds since 1970-01-01 00:00."""
    return F.unix_micros(F.from_utc_timestamp(_col(ts), _col(zone)))


def local_date(ts, zone) -> Column:
    """The date of an instant in the given zone."""
    return F.date_from_unix_date(
        F.floor(local_wall_micros(ts, zone) / MICROS_PER_DAY).cast("int"))


def local_minute_of_day(ts, zone) -> Column:
    """Minute of day (0..1439) of an instant in the given zone."""
    return F.pmod(F.floor(local_wall_micros(ts, zone) / MICROS_PER_MINUTE),
                  F.lit(1440)).cast("int")


def local_to_instant(local_micros, zone) -> Column:
    """The instant at which the zone's wall clock shows ``local_micros``."""
    return F.to_utc_timestamp(F.timestamp_micros(_col(local_micros)), _col(zone))


def api_timestamp(date) -> Column:
    """00:00 of a date as the search API's text form, with a literal ``.00Z``."""
    return F.concat(F.date_format(_col(date), "yyyy-MM-dd"), F.lit("T00:00:00.00Z"))


def local_bar_text(ts, zone) -> Column:
    """Local time of an instant as ``yyyy-MM-dd HH:mm:ss+hh:mm``, the provider's bar form."""
    wall = local_wall_micros(ts, zone)
    wall_seconds = F.floor(wall / 1_000_000)
    day = F.date_from_unix_date(F.floor(wall / MICROS_PER_DAY).cast("int"))
    sec_of_day = F.pmod(wall_seconds, F.lit(86400))
    offset_min = ((wall - F.unix_micros(_col(ts))) / MICROS_PER_MINUTE).cast("int")
    sign = F.when(offset_min < 0, F.lit("-")).otherwise(F.lit("+"))
    abs_off = F.abs(offset_min)
    return F.format_string(
        "%s %02d:%02d:%02d%s%02d:%02d",
        F.date_format(day, "yyyy-MM-dd"),
        (sec_of_day / 3600).cast("int"), (F.pmod(sec_of_day, F.lit(3600)) / 60).cast("int"),
        F.pmod(sec_of_day, F.lit(60)).cast("int"),
        sign, (abs_off / 60).cast("int"), F.pmod(abs_off, F.lit(60)).cast("int"))


def parse_bar_time(text) -> tuple[Column, Column]:
    """Split provider bar text ``yyyy-MM-dd HH:mm:ss+hh:mm`` into (instant, offset text).

    The instant is the written wall clock minus its offset, computed on epoch
    seconds so that the session zone plays no part. Malformed text gives null.
    """
    t = _col(text)
    pattern = r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}):(\d{2}):(\d{2})([+-]\d{2}:\d{2}|Z)$"
    day = F.try_to_date(F.regexp_extract(t, pattern, 1), "yyyy-MM-dd")
    hh = F.regexp_extract(t, pattern, 2).try_cast("int")
    mi = F.regexp_extract(t, pattern, 3).try_cast("int")
    ss = F.regexp_extract(t, pattern, 4).try_cast("int")
    offset = F.regexp_extract(t, pattern, 5)
    sign = F.when(F.substring(offset, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    off_seconds = F.when(offset == "Z", F.lit(0)).otherwise(
        sign * (F.substring(offset, 2, 2).try_cast("int") * 3600
                + F.substring(offset, 5, 2).try_cast("int") * 60))
    wall_seconds = F.unix_date(day).cast("long") * 86400 + hh * 3600 + mi * 60 + ss
    instant = F.timestamp_seconds(wall_seconds - off_seconds)
    return instant, F.when(day.isNotNull(), offset)

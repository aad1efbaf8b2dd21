"""Date and time expressions: epoch numbers, SAS dates, calendar parts, weekdays, date keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SAS_EPOCH = "1960-01-01"  # SAS dates count days from this day


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_timestamp(c: Column | str, unit: str = "ms", truncate: bool = False) -> Column:
    """Epoch number to a UTC timestamp; milliseconds are kept unless ``truncate``."""
    c = _col(c)
    if unit == "ms":
        return F.timestamp_seconds(F.floor(c / 1000)) if truncate else F.timestamp_millis(c.cast("bigint"))
    if unit == "s":
        return F.timestamp_seconds(c.cast("bigint"))
    raise ValueError(f"unknown epoch unit {unit!r}")


def utc_clock(c: Column | str) -> Column:
    """The UTC wall-clock time of a timestamp, as ``timestamp_ntz``.

    Calendar parts (hour, day, week, ...) and formatted text taken from the result are the
    UTC ones whatever the session time zone: the value is the zone-less epoch plus the
    timestamp's exact microseconds (integer arithmetic), never a zone conversion.
    """
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(c)), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def utc_hour_start(c: Column | str) -> Column:
    """The start of a timestamp's UTC hour, as a timestamp (the same instant in every zone)."""
    micros = F.unix_micros(_col(c))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def sas_to_date(c: Column | str) -> Column:
    """Days since 1960-01-01 to a date; fractions are dropped and NULL stays NULL."""
    return F.date_add(F.lit(SAS_EPOCH).cast("date"), F.floor(_col(c)).cast("int"))


def weekday_number(c: Column | str, convention: str = "monday0") -> Column:
    """Weekday under one of four numberings.

    ``monday0``: Monday 0 .. Sunday 6; ``sunday1``: Sunday 1 .. Saturday 7;
    ``sunday0``: Sunday 0 .. Saturday 6; ``iso``: Monday 1 .. Sunday 7.
    """
    c = _col(c)
    if convention == "monday0":
        return F.weekday(c)
    if convention == "sunday1":
        return F.dayofweek(c)
    if convention == "sunday0":
        return F.dayofweek(c) - 1
    if convention == "iso":
        return F.weekday(c) + 1
    raise ValueError(f"unknown weekday convention {convention!r}")


def is_weekend(c: Column | str) -> Column:
    """True on Saturday and Sunday."""
    return F.weekday(_col(c)) >= 5


def date_key(c: Column | str) -> Column:
    """A date as the integer yyyyMMdd (calendar month and day, never day of year)."""
    c = _col(c)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def date_parts(c: Column | str, parts: dict[str, str]) -> list[Column]:
    """Named calendar parts of a date or timestamp, e.g. ``{"hour": "hour", "week": "week"}``.

    Part names: hour, day (of month), day_of_year, week (ISO), month, quarter, year,
    and weekday_<convention> for :func:`weekday_number`. Parts of a zoned ``timestamp`` follow
    the session time zone; pass ``utc_clock(ts)`` for UTC parts.
    """
    c = _col(c)
    makers = {
        "hour": F.hour, "day": F.dayofmonth, "day_of_year": F.dayofyear, "week": F.weekofyear,
        "month": F.month, "quarter": F.quarter, "year": F.year,
    }
    out = []
    for name, part in parts.items():
        if part.startswith("weekday_"):
            expr = weekday_number(c, part[len("weekday_"):])
        else:
            expr = makers[part](c)
        out.append(expr.alias(name))
    return out


def parse_log_time(c: Column | str) -> Column:
    """Access-log time ``dd/MMM/yyyy:HH:mm:ss +hhmm`` to a UTC timestamp; bad text gives NULL."""
    return F.try_to_timestamp(_col(c), F.lit("dd/MMM/yyyy:HH:mm:ss Z"))


def zulu_to_epoch(date: Column | str, time: Column | str) -> Column:
    """A ``yyyy-MM-dd`` date and an ``HH:mm:ssZ`` time joined into epoch seconds."""
    stamp = F.try_to_timestamp(F.concat_ws(" ", _col(date), _col(time)), F.lit("yyyy-MM-dd HH:mm:ssX"))
    return F.unix_seconds(stamp)


def parse_datetime(c: Column | str, fmt: str | None = None, as_date: bool = False) -> Column:
    """Text to a timestamp (ISO forms unless ``fmt`` is given), or to a date with ``as_date``;
    text that does not parse gives NULL instead of failing the job."""
    c = _col(c)
    stamp = F.try_to_timestamp(c, F.lit(fmt)) if fmt else F.try_to_timestamp(c)
    return F.to_date(stamp) if as_date else stamp


def parse_coordinate(c: Column | str) -> Column:
    """``45.12N`` or ``93.20W`` to signed degrees: N and E positive, S and W negative."""
    c = F.trim(_col(c))
    number = F.regexp_extract(c, r"^([0-9]+(?:\.[0-9]+)?)\s*[NSEWnsew]$", 1)
    hemisphere = F.upper(F.substring(c, -1, 1))
    value = F.when(number == "", F.lit(None)).otherwise(number.try_cast("double"))
    return F.when(hemisphere.isin("S", "W"), -value).otherwise(value)

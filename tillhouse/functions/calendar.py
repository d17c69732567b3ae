"""Calendar expressions: integer and native date/time keys, day names and parts of day.

Keys are built from the timestamp's parts (``year``, ``hour``...), never through a
formatted string, so no session time zone or daylight-saving rule can move a
wall-clock time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.labels import col

#: Parts of the day by sale hour: 6-11, 12-17, 18-22, and every other hour.
DAYPART_MORNING = "Matin"
DAYPART_AFTERNOON = "Après-midi"
DAYPART_EVENING = "Soirée"
DAYPART_NIGHT = "Nuit"


def date_key_int(ts: str | Column) -> Column:
    """``yyyymmdd`` as an int."""
    ts = col(ts)
    return (F.year(ts) * 10000 + F.month(ts) * 100 + F.dayofmonth(ts)).cast("int")


def time_key_int(ts: str | Column) -> Column:
    """``hhmmss`` as an int: ``hour*10000 + minute*100 + second``."""
    ts = col(ts)
    return (F.hour(ts) * 10000 + F.minute(ts) * 100 + F.second(ts)).cast("int")


def time_text(ts: str | Column) -> Column:
    """Time of day as zero-padded 24-hour ``HH:mm:ss`` text."""
    ts = col(ts)
    return F.format_string("%02d:%02d:%02d", F.hour(ts), F.minute(ts), F.second(ts))


def day_name(d: str | Column) -> Column:
    """Full English day name (``Monday``); ``dayname`` would abbreviate it."""
    return F.date_format(col(d), "EEEE")


def iso_weekday(d: str | Column) -> Column:
    """ISO weekday number, 1 for Monday to 7 for Sunday."""
    return (F.weekday(col(d)) + 1).cast("int")


def am_pm(hour: str | Column) -> Column:
    return F.when(col(hour) < 12, F.lit("AM")).otherwise(F.lit("PM"))


def daypart(hour: str | Column) -> Column:
    """Part of the day for an hour 0-23."""
    h = col(hour)
    return (
        F.when(h.between(6, 11), F.lit(DAYPART_MORNING))
        .when(h.between(12, 17), F.lit(DAYPART_AFTERNOON))
        .when(h.between(18, 22), F.lit(DAYPART_EVENING))
        .otherwise(F.lit(DAYPART_NIGHT))
    )


def week_start(d: str | Column) -> Column:
    """The Monday on or before a date."""
    d = col(d)
    return F.date_sub(d, F.weekday(d))


def month_start(d: str | Column) -> Column:
    return F.trunc(col(d), "month")


def decode_date_key(key: str | Column) -> Column:
    """``yyyymmdd`` integer to a date; null when it names no real date."""
    k = col(key).cast("bigint")
    return F.try_make_timestamp_ntz(
        (k / 10000).cast("int"),
        ((k / 100) % 100).cast("int"),
        (k % 100).cast("int"),
        F.lit(0),
        F.lit(0),
        F.lit(0),
    ).cast("date")


def decode_time_key(key: str | Column) -> Column:
    """``hhmmss`` integer to ``HH:mm:ss`` text; midnight when null or not a real time."""
    k = col(key).cast("bigint")
    h = (k / 10000).cast("int")
    m = ((k / 100) % 100).cast("int")
    s = (k % 100).cast("int")
    valid = k.isNotNull() & (k >= 0) & (h <= 23) & (m <= 59) & (s <= 59)
    return F.when(valid, F.format_string("%02d:%02d:%02d", h, m, s)).otherwise(F.lit("00:00:00"))

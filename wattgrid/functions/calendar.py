"""Calendar, cyclic, lunar and holiday features of a timestamp column.

All are built-in Spark expressions, so they stay inside generated code.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# A third-quarter moon; the lunar day counts days since this instant.
LUNAR_EPOCH = "2023-02-13 18:00:00"
# Mean synodic month in days.
LUNAR_PERIOD = 29.53059

# Public holidays of the market area, 2021 to 2024.
HOLIDAYS = [
    "2021-01-01", "2021-02-24", "2021-04-02", "2021-04-04", "2021-05-01", "2021-05-23",
    "2021-06-23", "2021-06-24", "2021-08-20", "2021-12-24", "2021-12-25", "2021-12-26",
    "2022-01-01", "2022-02-24", "2022-04-15", "2022-04-17", "2022-05-01", "2022-06-05",
    "2022-06-23", "2022-06-24", "2022-08-20", "2022-12-24", "2022-12-25", "2022-12-26",
    "2023-01-01", "2023-02-24", "2023-04-07", "2023-04-09", "2023-05-01", "2023-05-28",
    "2023-06-23", "2023-06-24", "2023-08-20", "2023-12-24", "2023-12-25", "2023-12-26",
    "2024-01-01", "2024-02-24", "2024-03-29", "2024-03-31", "2024-05-01", "2024-05-19",
    "2024-06-23", "2024-06-24", "2024-08-20", "2024-12-24", "2024-12-25", "2024-12-26",
]

# Output order of the parts, whatever order they are asked for in.
PART_ORDER = ["day", "hour", "year", "month", "weekday", "lunarday"]

# Offset and period of each part for the cyclic encoding; the period of
# "day" is the length of the month and is computed per row.
CYCLE = {
    "day": (1, None),
    "hour": (0, 24),
    "year": (2021, 100),
    "month": (1, 12),
    "weekday": (0, 7),
    "lunarday": (0, LUNAR_PERIOD),
}


def lunar_day(ts: Column) -> Column:
    """Days since the lunar epoch, seconds truncated, modulo the period, >= 0."""
    micros = F.timestamp_diff("MICROSECOND", F.lit(LUNAR_EPOCH).cast("timestamp_ntz"), ts)
    seconds = F.floor(micros / F.lit(1_000_000))
    return F.pmod(seconds / F.lit(86400.0), F.lit(LUNAR_PERIOD))


def part(ts: Column, name: str) -> Column:
    if name == "day":
        return F.dayofmonth(ts)
    if name == "hour":
        return F.hour(ts)
    if name == "year":
        return F.year(ts)
    if name == "month":
        return F.month(ts)
    if name == "weekday":
        return F.weekday(ts)  # Monday is 0
    if name == "lunarday":
        return lunar_day(ts)
    raise ValueError(f"unknown calendar part {name!r}")


def cyclic(ts: Column, name: str) -> tuple[Column, Column]:
    """(cos, sin) of 2*pi*(x - offset) / period for one calendar part."""
    offset, period = CYCLE[name]
    x = part(ts, name).cast("double")
    p = F.dayofmonth(F.last_day(ts)).cast("double") if period is None else F.lit(float(period))
    angle = F.lit(2 * math.pi) * (x - F.lit(float(offset))) / p
    return F.cos(angle), F.sin(angle)


def calendar_columns(
    ts: Column, parts=("hour",), encode: bool = False, prefix: str = ""
) -> list[Column]:
    """Columns for the asked parts, in :data:`PART_ORDER`.

    Unknown parts are ignored.  With ``encode`` each part is replaced by its
    ``cos_<part>`` and ``sin_<part>`` columns.
    """
    if isinstance(parts, str):
        parts = (parts,)
    out = []
    for name in PART_ORDER:
        if name not in parts:
            continue
        if encode:
            c, s = cyclic(ts, name)
            out += [c.alias(f"{prefix}cos_{name}"), s.alias(f"{prefix}sin_{name}")]
        else:
            out.append(part(ts, name).alias(f"{prefix}{name}"))
    return out


def is_holiday(ts: Column, holidays=HOLIDAYS) -> Column:
    """True on the listed dates and on every Saturday and Sunday; null gives false."""
    d = F.to_date(ts)
    listed = d.isin([F.lit(h).cast("date") for h in holidays])
    return F.coalesce(listed | (F.weekday(ts) >= 5), F.lit(False))


def day_start(ts: Column) -> Column:
    """Midnight of the timestamp's day, as a timestamp without zone."""
    return F.to_date(ts).cast("timestamp_ntz")


def add_hours(ts: Column, hours: int) -> Column:
    return ts + F.make_dt_interval(F.lit(0), F.lit(hours))

"""Unit conversions of weather measures and grid coordinates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPS = 1e-7


def quantize(deg: Column) -> Column:
    """Degrees to integer tenths of a degree, rounding half to even."""
    return F.rint(deg * F.lit(10.0)).cast("int")


def wind_from_direction(speed: Column, direction_deg: Column) -> dict[str, Column]:
    """Components of a wind given as speed and direction (mathematical angle)."""
    theta = F.radians(direction_deg)
    return {
        "u_wind_component_10m": speed * F.cos(theta),
        "v_wind_component_10m": speed * F.sin(theta),
        "cos_winddirection_10m": F.cos(theta),
        "sin_winddirection_10m": F.sin(theta),
    }


def wind_from_components(u: Column, v: Column) -> dict[str, Column]:
    """Speed and direction cosines of a wind given as two components."""
    r = F.sqrt(u * u + v * v)
    return {
        "windspeed_10m": r,
        "cos_winddirection_10m": u / (r + F.lit(EPS)),
        "sin_winddirection_10m": v / (r + F.lit(EPS)),
    }


def clip_below(x: Column, floor: float = 0.0) -> Column:
    """max(x, floor) that keeps null as null (``greatest`` would not)."""
    return F.when(x < F.lit(floor), F.lit(floor)).otherwise(x)


def observed_precipitation(rain_mm: Column, snow_mm: Column) -> dict[str, Column]:
    """Millimetres of rain and snow to metres of water, plus their total."""
    rain = rain_mm / F.lit(1000.0)
    snow = snow_mm / F.lit(1000.0)
    return {"rain": rain, "snowfall": snow, "total_precipitation": rain + snow}


def forecast_rain(total: Column, snow: Column) -> Column:
    """Liquid part of a forecast precipitation total."""
    return clip_below(total - snow, 0.0)

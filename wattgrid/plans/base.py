"""Derived tables that many jobs start from.

Each function takes a :class:`~wattgrid.sources.tables.Tables` and returns a
lazy DataFrame.  Every key includes ``data_block_id``, so all day blocks are
processed in one plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattgrid.functions import weather as wx
from wattgrid.functions.calendar import day_start
from wattgrid.operators.spine import distinct_or_fail, first_by_order
from wattgrid.sources.schemas import B, CLIENT, SCHEMAS, SEGMENT
from wattgrid.sources.tables import ORDER, Tables

OBSERVED_OUT = [
    "temperature",
    "dewpoint",
    "rain",
    "snowfall",
    "total_precipitation",
    "surface_pressure",
    "cloudcover_total",
    "cloudcover_low",
    "cloudcover_mid",
    "cloudcover_high",
    "windspeed_10m",
    "u_wind_component_10m",
    "v_wind_component_10m",
    "cos_winddirection_10m",
    "sin_winddirection_10m",
    "shortwave_radiation",
    "direct_solar_radiation",
    "diffuse_radiation",
]

FORECAST_OUT = [
    "temperature",
    "dewpoint",
    "cloudcover_high",
    "cloudcover_low",
    "cloudcover_mid",
    "cloudcover_total",
    "u_wind_component_10m",
    "v_wind_component_10m",
    "direct_solar_radiation",
    "surface_solar_radiation_downwards",
    "snowfall",
    "total_precipitation",
    "rain",
    "windspeed_10m",
    "cos_winddirection_10m",
    "sin_winddirection_10m",
]

# Defaults for a client whose capacity report is missing or null.
DEFAULT_EIC_COUNT = 6.0
DEFAULT_CAPACITY = 168.0

#: Readings that one task sums to hourly targets.
TASK_READINGS = 500_000


def unique_readings(t: Tables) -> DataFrame:
    """Meter readings with re-sent copies removed (a row_id counts once).

    Copies are exact, so keeping any one of them is exact.  The aggregation
    combines copies map-side before the shuffle on ``row_id``.
    """
    return t.memo("unique_readings", lambda: _unique_readings(t))


def _unique_readings(t: Tables) -> DataFrame:
    return t("meter_readings").dropDuplicates(["row_id"])


def segment_hours(t: Tables, units: bool = False) -> DataFrame:
    """Hourly target per segment and block: sum of non-null readings.

    ``target`` is null when every reading of the hour is null; ``row_id`` is
    the smallest reading id of the hour.  With ``units`` the number of
    distinct metering units is added.  Copies of a reading share its segment and
    hour, so one shuffle on those serves the de-duplication and the sum.
    """
    return t.memo(("segment_hours", units), lambda: _segment_hours(t, units))


def _segment_hours(t: Tables, units: bool) -> DataFrame:
    aggs = [F.sum("target").alias("target"), F.min("row_id").alias("row_id")]
    if units:
        aggs.append(F.size(F.collect_set("prediction_unit_id")).cast("long").alias("units"))
    keys = [B, *SEGMENT, "datetime"]
    readings = t("meter_readings").select(*keys, "row_id", "target", "prediction_unit_id")
    # A task remembers every reading id it has seen, so the number of tasks follows the number of readings.
    tasks = -(-readings.count() // TASK_READINGS)
    dealt = readings.repartition(tasks, *keys) if tasks > 1 else readings.repartition(*keys)
    return dealt.dropDuplicates([*keys, "row_id"]).groupBy(*keys).agg(*aggs)


def block_starts(t: Tables) -> DataFrame:
    """Per block, the earliest reading and midnight of its day (the block's day D)."""
    return t.memo("block_starts", lambda: _block_starts(t))


def _block_starts(t: Tables) -> DataFrame:
    # Copies don't change a minimum; each task sends one row per block.
    return (
        t("meter_readings")
        .groupBy(B)
        .agg(F.min("datetime").alias("first_reading"))
        .select(B, "first_reading", day_start(F.col("first_reading")).alias("day_start"))
    )


def station_map(t: Tables) -> DataFrame:
    """Cell-to-county map on integer tenths of a degree; a cell with two counties fails."""
    return t.memo("station_map", lambda: _station_map(t))


def _station_map(t: Tables) -> DataFrame:
    cells = t("station_county_map").select(
        wx.quantize(F.col("latitude")).alias("latitude"),
        wx.quantize(F.col("longitude")).alias("longitude"),
        "county",
    )
    return distinct_or_fail(cells, ["latitude", "longitude"], "cell")


def added_measures(df: DataFrame, name: str, known: list[str]) -> list[str]:
    """Numeric columns of a delivery that neither the declared schema of ``name`` nor cleaning makes."""
    listed = {*SCHEMAS[name].names, *known, *ORDER}
    return [f.name for f in df.schema if isinstance(f.dataType, T.NumericType) and f.name not in listed]


def measures_of(df: DataFrame) -> list[str]:
    """The measures of a cleaned weather table: all columns but its keys, lead time and source order."""
    return [c for c in df.columns if c not in (B, "datetime", "latitude", "longitude", "hours_ahead", *ORDER)]


def clean_observed(t: Tables) -> DataFrame:
    """Observed weather on integer cells, first row per block, hour and cell."""
    return t.memo("clean_observed", lambda: _clean_observed(t))


def _clean_observed(t: Tables) -> DataFrame:
    w = t("weather_observed", with_order=True)
    wind = wx.wind_from_direction(F.col("windspeed_10m"), F.col("winddirection_10m"))
    precip = wx.observed_precipitation(F.col("rain"), F.col("snowfall"))
    derived = {
        **{c: F.col(c) for c in OBSERVED_OUT},
        **wind,
        **precip,
    }
    rows = w.select(
        B,
        "datetime",
        wx.quantize(F.col("latitude")).alias("latitude"),
        wx.quantize(F.col("longitude")).alias("longitude"),
        "_src_file",
        "_src_row",
        *[derived[c].alias(c) for c in OBSERVED_OUT],
        *added_measures(w, "weather_observed", OBSERVED_OUT),
    )
    return first_by_order(rows, [B, "datetime", "latitude", "longitude"])


def clean_forecast(t: Tables) -> DataFrame:
    """Forecast weather on integer cells, first row per block, forecast time and cell."""
    return t.memo("clean_forecast", lambda: _clean_forecast(t))


def _clean_forecast(t: Tables) -> DataFrame:
    return first_by_order(forecast_rows(t), [B, "datetime", "latitude", "longitude"])


def forecast_rows(t: Tables) -> DataFrame:
    """All delivered forecast rows on integer cells with their derived measures and source order, repeats included."""
    w = t("weather_forecast", with_order=True)
    wind = wx.wind_from_components(F.col("u_wind_component_10m"), F.col("v_wind_component_10m"))
    derived = {
        **{c: F.col(c) for c in FORECAST_OUT if c not in wind and c != "rain"},
        **wind,
        "rain": wx.forecast_rain(F.col("total_precipitation"), F.col("snowfall")),
    }
    return w.select(
        B,
        F.col("forecast_datetime").alias("datetime"),
        wx.quantize(F.col("latitude")).alias("latitude"),
        wx.quantize(F.col("longitude")).alias("longitude"),
        "_src_file",
        "_src_row",
        "hours_ahead",
        *[derived[c].alias(c) for c in FORECAST_OUT],
        *added_measures(w, "weather_forecast", FORECAST_OUT),
    )


def reading_counties(t: Tables) -> DataFrame:
    """Distinct (block, county) pairs that have a meter reading."""
    return t.memo("reading_counties", lambda: _reading_counties(t))


def _reading_counties(t: Tables) -> DataFrame:
    return t("meter_readings").select(B, "county").distinct()


def client_reports(t: Tables) -> DataFrame:
    """Client capacity rows, one per client and block (exact repeats collapse)."""
    return t.memo("client_reports", lambda: _client_reports(t))


def _client_reports(t: Tables) -> DataFrame:
    rows = t("client_capacity").select(B, *CLIENT, "eic_count", "installed_capacity", "date")
    return distinct_or_fail(rows, [B, *CLIENT], "client and block")


def capacities_with_defaults(t: Tables, keys: DataFrame) -> DataFrame:
    """``eic_count`` and ``installed_capacity`` for the (block, client) keys given.

    A missing or null report gives the fixed defaults.
    """
    rep = client_reports(t).select(B, *CLIENT, "eic_count", "installed_capacity")
    return keys.join(rep, [B, *CLIENT], "left").select(
        *keys.columns,
        F.coalesce(F.col("eic_count"), F.lit(DEFAULT_EIC_COUNT)).alias("eic_count"),
        F.coalesce(F.col("installed_capacity"), F.lit(DEFAULT_CAPACITY)).alias("installed_capacity"),
    )

"""Declared schemas of the input tables.

Readers never infer types: every table is read with the schema below and
columns are matched by name, so the column order of a file does not matter.
"""

from __future__ import annotations

from pyspark.sql import types as T

B = "data_block_id"
SEGMENT = ["county", "is_business", "product_type", "is_consumption"]
CLIENT = ["county", "is_business", "product_type"]
CELL = ["latitude", "longitude"]


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


D, I, L, TS, DT, S = (
    T.DoubleType(),
    T.IntegerType(),
    T.LongType(),
    T.TimestampNTZType(),
    T.DateType(),
    T.StringType(),
)

OBSERVED_MEASURES = [
    "temperature",
    "dewpoint",
    "rain",
    "snowfall",
    "surface_pressure",
    "cloudcover_total",
    "cloudcover_low",
    "cloudcover_mid",
    "cloudcover_high",
    "windspeed_10m",
    "winddirection_10m",
    "shortwave_radiation",
    "direct_solar_radiation",
    "diffuse_radiation",
]

FORECAST_MEASURES = [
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
]

SCHEMAS: dict[str, T.StructType] = {
    "meter_readings": _struct(
        [
            ("row_id", L),
            ("county", I),
            ("is_business", I),
            ("product_type", I),
            ("target", D),
            ("is_consumption", I),
            ("datetime", TS),
            (B, I),
            ("prediction_unit_id", L),
        ]
    ),
    "client_capacity": _struct(
        [
            ("product_type", I),
            ("county", I),
            ("eic_count", D),
            ("installed_capacity", D),
            ("is_business", I),
            ("date", DT),
            (B, I),
        ]
    ),
    "power_prices": _struct(
        [("forecast_date", TS), ("euros_per_mwh", D), ("origin_date", TS), (B, I)]
    ),
    "fuel_prices": _struct(
        [
            ("forecast_date", DT),
            ("lowest_price_per_mwh", D),
            ("highest_price_per_mwh", D),
            ("origin_date", DT),
            (B, I),
        ]
    ),
    "weather_observed": _struct(
        [("datetime", TS)]
        + [(m, D) for m in OBSERVED_MEASURES]
        + [("latitude", D), ("longitude", D), (B, I)]
    ),
    "weather_forecast": _struct(
        [
            ("latitude", D),
            ("longitude", D),
            ("origin_datetime", TS),
            ("hours_ahead", I),
            ("forecast_datetime", TS),
        ]
        + [(m, D) for m in FORECAST_MEASURES]
        + [(B, I)]
    ),
    "station_county_map": _struct(
        [("county_name", S), ("longitude", D), ("latitude", D), ("county", I)]
    ),
}

# Columns a row cannot do without; rows missing one are quarantined on load.
REQUIRED: dict[str, list[str]] = {
    "meter_readings": [
        "row_id",
        "county",
        "is_business",
        "product_type",
        "is_consumption",
        "datetime",
        B,
        "prediction_unit_id",
    ],
    "client_capacity": ["county", "is_business", "product_type", B],
    "power_prices": ["forecast_date", B],
    "fuel_prices": [B],
    "weather_observed": ["datetime", "latitude", "longitude", B],
    "weather_forecast": ["forecast_datetime", "latitude", "longitude", B],
    "station_county_map": ["latitude", "longitude"],
}

TABLES = list(SCHEMAS)

"""Jobs over meter readings: hourly targets, spines, lags, reports and calendar features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattgrid.functions.calendar import cyclic, is_holiday, lunar_day, part
from wattgrid.operators.columns import one_hot
from wattgrid.operators.spine import distinct_or_fail, hour_range
from wattgrid.plans import base
from wattgrid.sources.schemas import B, CLIENT, SEGMENT
from wattgrid.session import run_dir
from wattgrid.sources.sinks import read_back, write_partitioned
from wattgrid.sources.tables import Tables, quarantined, read_table


def segment_hourly_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """One hourly target per segment and block, with its smallest row id and unit count."""
    return base.segment_hours(Tables(spark, data_dir), units=True).select(
        B, *SEGMENT, "datetime", "target", "row_id", "units"
    )


def county_daily_energy_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Produced and consumed kWh per county and calendar day, and their difference."""
    sh = base.segment_hours(Tables(spark, data_dir))
    prod = F.sum(F.when(F.col("is_consumption") == 0, F.col("target")))
    cons = F.sum(F.when(F.col("is_consumption") == 1, F.col("target")))
    daily = sh.groupBy("county", F.to_date("datetime").alias("day")).agg(
        F.coalesce(prod, F.lit(0.0)).alias("production_kwh"),
        F.coalesce(cons, F.lit(0.0)).alias("consumption_kwh"),
    )
    return daily.withColumn("net_kwh", F.col("production_kwh") - F.col("consumption_kwh"))


def county_hourly_net_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumed and produced kWh per block, county and hour, and what the county draws from the grid."""
    sh = base.segment_hours(Tables(spark, data_dir))
    sides = {"consumption_kwh": 1, "production_kwh": 0}
    sums = [F.coalesce(F.sum(F.when(F.col("is_consumption") == v, F.col("target"))), F.lit(0.0)).alias(c) for c, v in sides.items()]
    hourly = sh.groupBy(B, "county", "datetime").agg(*sums)
    return hourly.withColumn("net_load_kwh", F.col("consumption_kwh") - F.col("production_kwh"))


def county_peak_consumption_hours(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Each county's k hours of highest total consumption, ties to the earlier hour."""
    sh = base.segment_hours(Tables(spark, data_dir)).where(F.col("is_consumption") == 1)
    hourly = (
        sh.groupBy("county", "datetime")
        .agg(F.sum("target").alias("total_kwh"))
        .where(F.col("total_kwh").isNotNull())
    )
    w = Window.partitionBy("county").orderBy(F.col("total_kwh").desc(), F.col("datetime").asc())
    return (
        hourly.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("county", F.col("rank").cast("int"), "datetime", "total_kwh")
    )


def series_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metered span of each segment, its present hours and its missing hours."""
    present = Tables(spark, data_dir)("meter_readings").select(*SEGMENT, "datetime").distinct()
    w = Window.partitionBy(*SEGMENT).orderBy("datetime")
    gaps = present.withColumn(
        "_gap", F.timestamp_diff("HOUR", F.lag("datetime").over(w), F.col("datetime")) - F.lit(1)
    )
    g = gaps.groupBy(*SEGMENT).agg(
        F.min("datetime").alias("first_datetime"),
        F.max("datetime").alias("last_datetime"),
        F.count("*").alias("present_hours"),
        F.coalesce(F.max("_gap"), F.lit(0)).alias("_longest"),
    )
    span = F.timestamp_diff("HOUR", F.col("first_datetime"), F.col("last_datetime")) + F.lit(1)
    return g.select(
        *SEGMENT,
        "first_datetime",
        "last_datetime",
        "present_hours",
        (span - F.col("present_hours")).cast("bigint").alias("missing_hours"),
        F.greatest(F.col("_longest"), F.lit(0)).cast("bigint").alias("longest_gap_hours"),
    )


def approx_units_per_county(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct metering units per county."""
    return (
        Tables(spark, data_dir)("meter_readings")
        .groupBy("county")
        .agg(F.approx_count_distinct("prediction_unit_id", rsd).cast("double").alias("units_estimate"))
    )


def approx_target_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of segment-hour targets per county and direction."""
    sh = base.segment_hours(Tables(spark, data_dir)).where(F.col("target").isNotNull())
    q = F.percentile_approx("target", [0.5, 0.95], accuracy)
    return (
        sh.groupBy("county", "is_consumption")
        .agg(F.count("*").alias("n"), q.alias("_q"))
        .select("county", "is_consumption", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))
    )


CALENDAR_PARTS = ("month", "weekday", "day", "hour")
ENCODED_PARTS = ("month", "weekday", "day", "lunarday", "hour")


def calendar_features(ts) -> list:
    """Raw parts, lunar day, cyclic encodings and holiday flag of a timestamp."""
    cols = [part(ts, p).alias(p) for p in CALENDAR_PARTS]
    cols.append(lunar_day(ts).alias("lunarday"))
    for p in ENCODED_PARTS:
        c, s = cyclic(ts, p)
        cols += [c.alias(f"cos_{p}"), s.alias(f"sin_{p}")]
    cols.append(is_holiday(ts).alias("is_holiday"))
    return cols


def reading_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts, cyclic encodings, lunar day and holiday flag of each reading."""
    r = base.unique_readings(Tables(spark, data_dir))
    return r.select("row_id", *calendar_features(F.col("datetime")))


def one_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday, month, hour and product type of each reading as indicator columns."""
    r = base.unique_readings(Tables(spark, data_dir)).select(
        "row_id",
        F.weekday("datetime").alias("weekday"),
        F.month("datetime").alias("month"),
        F.hour("datetime").alias("hour"),
        "product_type",
    )
    return one_hot(
        r,
        {
            "weekday": list(range(7)),
            "month": list(range(1, 13)),
            "hour": list(range(24)),
            "product_type": list(range(4)),
        },
    )


def block_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each block's first reading and the midnight that starts its target day."""
    return base.block_starts(Tables(spark, data_dir))


def series_hour_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (block, segment, hour of day) keys with a reading."""
    r = Tables(spark, data_dir)("meter_readings")
    return r.select(B, *SEGMENT, F.hour("datetime").alias("hour")).distinct()


def aligned_hours(t: Tables) -> DataFrame:
    """Every segment of a block times the 24 hours of the block's day, gaps as null."""
    sh = base.segment_hours(t)
    starts = base.block_starts(t).select(B, "day_start")
    spine = (
        sh.select(B, *SEGMENT)
        .distinct()
        .join(starts, B)
        .select(B, *SEGMENT, F.explode(hour_range(F.col("day_start"), 0, 23)).alias("datetime"))
    )
    return spine.join(sh, [B, *SEGMENT, "datetime"], "left")


def aligned_segment_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every segment of a block on the 24 hours of its day, with gaps as nulls."""
    return aligned_hours(Tables(spark, data_dir)).select(B, *SEGMENT, "datetime", "target")


def lag_by_block(
    sh: DataFrame, lag: int = 2, name: str = "rev_target", source: DataFrame | None = None
) -> DataFrame:
    """Attach the same segment's value at the same hour of day ``lag`` blocks earlier.

    Blocks are matched by number, not by elapsed time, so a gap in the series
    gives null rather than a value from the wrong day.  ``source`` holds the
    earlier values (default: ``sh`` itself).
    """
    src = (
        (sh if source is None else source).select((F.col(B) + F.lit(lag)).alias(B), *SEGMENT, F.hour("datetime").alias("hour"), "target")
        .groupBy(B, *SEGMENT, "hour")
        .agg(F.sum("target").alias(name))
    )
    return (
        sh.withColumn("hour", F.hour("datetime"))
        .join(src, [B, *SEGMENT, "hour"], "left")
        .drop("hour")
    )


def revealed_target_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each segment-hour target with the value revealed two blocks earlier."""
    sh = base.segment_hours(Tables(spark, data_dir))
    return lag_by_block(sh).select(B, *SEGMENT, "datetime", "rev_target")


def complete_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which blocks have every input a feature row needs."""
    return block_flags(Tables(spark, data_dir))


def block_flags(t: Tables) -> DataFrame:
    """Per block with readings, which inputs it has and whether it is complete."""
    return t.memo("block_flags", lambda: _block_flags(t))


def _block_flags(t: Tables) -> DataFrame:
    blocks = base.block_starts(t).select(B)
    flags = {
        "has_clients": "client_capacity",
        "has_power": "power_prices",
        "has_fuel": "fuel_prices",
        "has_observed": "weather_observed",
        "has_forecast": "weather_forecast",
    }
    out = blocks.join(
        blocks.select((F.col(B) + F.lit(2)).alias(B)).withColumn("has_lag_source", F.lit(True)), B, "left"
    )
    for flag, table in flags.items():
        present = t(table).select(B).distinct().withColumn(flag, F.lit(True))
        out = out.join(present, B, "left")
    cols = ["has_lag_source", *flags]
    out = out.select(B, *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in cols])
    complete = (
        F.col("has_lag_source")
        & F.col("has_clients")
        & F.col("has_power")
        & F.col("has_observed")
        & F.col("has_forecast")
    )
    return out.withColumn("complete", complete)


def county_weather_coverage(spark: SparkSession, data_dir: str, receiver: int = 12, donor: int = 6) -> DataFrame:
    """Metered counties, their map cells, and the donor county where they have none."""
    t = Tables(spark, data_dir)
    counties = t("meter_readings").select("county").distinct()
    cells = t("station_county_map").where(F.col("county").isNotNull()).groupBy("county").agg(
        F.count("*").alias("cells")
    )
    out = counties.join(cells, "county", "left").select(
        "county", F.coalesce(F.col("cells"), F.lit(0)).cast("bigint").alias("cells")
    )
    return out.select(
        "county",
        "cells",
        (F.col("cells") > 0).alias("has_weather"),
        F.when((F.col("county") == receiver) & (F.col("cells") == 0), F.lit(donor)).cast("int").alias("donor"),
    )


def client_keys_with_readings(t: Tables, production_only: bool = False) -> DataFrame:
    r = t("meter_readings")
    if production_only:
        r = r.where(F.col("is_consumption") == 0)
    return r.select(B, *CLIENT).distinct()


READING_COLUMNS = [
    "row_id",
    "county",
    "is_business",
    "product_type",
    "target",
    "is_consumption",
    "datetime",
    B,
    "prediction_unit_id",
]


def load_meter_readings_to(spark: SparkSession, data_dir: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Ingest meter readings into a table partitioned by block at ``path``.

    Rows that do not fit the declared schema go to ``<path>_quarantine``.
    Re-sent copies collapse to one row; one row_id with two different rows
    fails the job.  Re-running replaces the table, so it stays the same.
    """
    rows = read_table(spark, data_dir, "meter_readings", fmt=fmt, nan_as_null=False, fitting_only=True).select(*READING_COLUMNS)
    write_partitioned(distinct_or_fail(rows, ["row_id"], "row_id"), path)
    quarantined(spark, data_dir, "meter_readings", fmt).write.mode("overwrite").parquet(f"{path}_quarantine")
    return read_back(spark, path, READING_COLUMNS)


def load_meter_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest meter readings into a new table under the work folder and read it back."""
    return load_meter_readings_to(spark, data_dir, run_dir(spark, "meter_readings"))

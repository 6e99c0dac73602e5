"""Jobs over observed and forecast weather grids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattgrid.functions import weather as wx
from wattgrid.operators.impute import fill_from_donor, filled_hours, replace_from_donor_cells
from wattgrid.operators.spine import block_cell_hours, first_by_order, hour_range
from wattgrid.plans import base
from wattgrid.plans.base import FORECAST_OUT, OBSERVED_OUT
from wattgrid.sources.schemas import B
from wattgrid.sources.tables import Tables

CELL_KEYS = [B, "datetime", "latitude", "longitude"]

# Hour windows relative to a block's day D (midnight of its target day).
OBSERVED_WINDOW = (-37, -14)
FORECAST_WINDOW = (-21, 25)

# County 12 has no weather cell and borrows county 6's weather.
RECEIVER_COUNTY = 12
DONOR_COUNTY = 6

# Grid cells, in tenths of a degree, whose observations are replaced by a neighbour's.
FAULTY_CELLS = [((576, 232), (579, 232)), ((576, 242), (579, 242))]


def clean_weather_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed weather on integer cells, first row per key, wind components, metres of water."""
    return base.clean_observed(Tables(spark, data_dir)).select(*CELL_KEYS, *OBSERVED_OUT)


def clean_weather_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast weather on integer cells, first row per key within a block, wind speed, rain."""
    return base.clean_forecast(Tables(spark, data_dir)).select(*CELL_KEYS, "hours_ahead", *FORECAST_OUT)


def load_station_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell-to-county map on integer cells; a cell mapped to two counties fails."""
    return base.station_map(Tables(spark, data_dir))


def county_name_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each county has one name once case and surrounding white space are ignored."""
    m = Tables(spark, data_dir)("station_county_map").where(F.col("county").isNotNull())
    norm = F.lower(F.regexp_replace(F.col("county_name"), r"(?U)^\s+|\s+$", ""))
    per_name = m.groupBy("county", norm.alias("name")).agg(F.count("*").alias("_n"))
    best = F.min(F.when(F.col("name").isNotNull(), F.struct((-F.col("_n")).alias("k"), F.col("name").alias("v"))))
    g = per_name.groupBy("county").agg(
        F.sum("_n").alias("cells"),
        F.count("name").alias("names"),
        best.alias("_best"),
    )
    return g.select(
        "county",
        F.col("cells").cast("bigint"),
        F.col("names").cast("bigint"),
        F.col("_best.v").alias("name"),
        (F.col("names") <= 1).alias("consistent"),
    )


def repeat_counts(df: DataFrame, table_name: str, time_col: str) -> DataFrame:
    """Rows, exact repeats and keys with conflicting rows per block of one weather table."""
    keys = [B, time_col, "latitude", "longitude"]
    distinct_rows = df.groupBy(*df.columns).agg(F.count("*").alias("_n"))
    per_key = distinct_rows.groupBy(*keys).agg(F.sum("_n").alias("_rows"), F.count("*").alias("_distinct"))
    return per_key.groupBy(B).agg(
        F.lit(table_name).alias("table_name"),
        F.sum("_rows").alias("rows"),
        (F.sum("_rows") - F.sum("_distinct")).alias("exact_repeats"),
        F.count_if(F.col("_distinct") > 1).alias("conflicting_keys"),
    ).select("table_name", B, "rows", "exact_repeats", "conflicting_keys")


def weather_repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated and conflicting weather rows per table and block."""
    t = Tables(spark, data_dir)
    obs = repeat_counts(t.raw("weather_observed"), "weather_observed", "datetime")
    fc = repeat_counts(t.raw("weather_forecast"), "weather_forecast", "forecast_datetime")
    return obs.unionByName(fc)


def weather_spine(t: Tables, kind: str) -> DataFrame:
    """Blocks with readings times all grid cells times the observed or forecast hours."""
    return t.memo(("weather_spine", kind), lambda: _weather_spine(t, kind))


def _weather_spine(t: Tables, kind: str) -> DataFrame:
    first, last = OBSERVED_WINDOW if kind == "observed" else FORECAST_WINDOW
    return block_cell_hours(base.block_starts(t), base.station_map(t), first, last)


def weather_grid_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every grid cell and hour the observed and forecast windows of each block must cover."""
    t = Tables(spark, data_dir)
    parts = [
        weather_spine(t, kind).select(B, F.lit(kind).alias("kind"), "datetime", "latitude", "longitude")
        for kind in ("observed", "forecast")
    ]
    return parts[0].unionByName(parts[1])


def filled_forecast(t: Tables) -> DataFrame:
    """Forecast of every cell over the block's 47-hour window, gaps filled along time."""
    return t.memo("filled_forecast", lambda: _filled_forecast(t))


def _filled_forecast(t: Tables) -> DataFrame:
    rows = base.forecast_rows(t)
    series = block_cell_hours(base.block_starts(t), base.station_map(t), 0, 0).withColumnRenamed("datetime", "day_start")
    return filled_hours(rows, series, [B, "latitude", "longitude"], FORECAST_WINDOW, base.measures_of(rows))


def forecast_nearest_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every grid cell of a block on the full forecast window with gaps filled."""
    filled = filled_forecast(Tables(spark, data_dir))
    return filled.select(B, "latitude", "longitude", "datetime", *FORECAST_OUT)


def with_county(df: DataFrame, t: Tables) -> DataFrame:
    """Attach the county of each cell; cells with a null or no county are left out."""
    cells = base.station_map(t).where(F.col("county").isNotNull())
    return df.join(cells, ["latitude", "longitude"])


def county_means(df: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.avg(m).alias(m) for m in measures])


def observed_hourly(t: Tables) -> DataFrame:
    """Cell-mean observed weather per block, metered county and hour of day."""
    return t.memo("observed_hourly", lambda: _observed_hourly(t))


def _observed_hourly(t: Tables) -> DataFrame:
    clean = base.clean_observed(t)
    measures = base.measures_of(clean)
    obs = with_county(clean, t).withColumn("hour", F.hour("datetime"))
    means = county_means(obs, [B, "county", "hour"], measures)
    spine = base.reading_counties(t).select(B, "county", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    aligned = spine.join(means, [B, "county", "hour"], "left")
    return fill_from_donor(aligned, "county", RECEIVER_COUNTY, DONOR_COUNTY, [B, "hour"], measures)


def county_observed_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed weather averaged over each county's cells per block and hour of day."""
    return observed_hourly(Tables(spark, data_dir)).select(B, "county", "hour", *OBSERVED_OUT)


def forecast_hourly(t: Tables) -> DataFrame:
    """Cell-mean filled forecast per block, metered county and forecast hour."""
    return t.memo("forecast_hourly", lambda: _forecast_hourly(t))


def _forecast_hourly(t: Tables) -> DataFrame:
    filled = filled_forecast(t)
    measures = base.measures_of(filled)
    means = county_means(with_county(filled, t), [B, "county", "datetime"], measures)
    first, last = FORECAST_WINDOW
    starts = base.block_starts(t).select(B, "day_start")
    spine = (
        base.reading_counties(t)
        .join(starts, B)
        .select(B, "county", F.explode(hour_range(F.col("day_start"), first, last)).alias("datetime"))
    )
    aligned = spine.join(means, [B, "county", "datetime"], "left")
    return fill_from_donor(aligned, "county", RECEIVER_COUNTY, DONOR_COUNTY, [B, "datetime"], measures)


def county_forecast_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled forecast averaged over each county's cells per block and forecast hour."""
    return forecast_hourly(Tables(spark, data_dir)).select(B, "county", "datetime", *FORECAST_OUT)


def observed_summary(hourly: DataFrame) -> DataFrame:
    """Mean and sample std of each observed measure over a block's hours."""
    aggs = []
    for m in OBSERVED_OUT:
        aggs += [F.avg(m).alias(f"his_wea_{m}_mean"), F.stddev_samp(m).alias(f"his_wea_{m}_std")]
    return hourly.groupBy(B, "county").agg(*aggs)


def observed_county_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and spread of each county's observed weather over the block's observed hours."""
    return observed_summary(observed_hourly(Tables(spark, data_dir)))


SUMMARY_FORECAST = [m for m in FORECAST_OUT if m not in ("cos_winddirection_10m", "sin_winddirection_10m")]


def forecast_summary(hourly: DataFrame, target_times: DataFrame) -> DataFrame:
    """Mean and std of the forecast over the target day's hours ("half") and all hours ("full").

    ``target_times`` lists the (block, datetime) pairs of the targets.  Both
    summaries come out of one aggregation.
    """
    flagged = hourly.join(
        target_times.select(B, "datetime").distinct().withColumn("_half", F.lit(True)), [B, "datetime"], "left"
    )
    half = F.coalesce(F.col("_half"), F.lit(False))
    aggs = []
    for m in SUMMARY_FORECAST:
        x = F.when(half, F.col(m))
        aggs += [F.avg(x).alias(f"for_wea_half_{m}_mean"), F.stddev_samp(x).alias(f"for_wea_half_{m}_std")]
    for m in SUMMARY_FORECAST:
        aggs += [F.avg(m).alias(f"for_wea_full_{m}_mean"), F.stddev_samp(m).alias(f"for_wea_full_{m}_std")]
    return flagged.groupBy(B, "county").agg(*aggs)


def forecast_county_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and spread of each county's forecast over the target day's hours and the whole window."""
    t = Tables(spark, data_dir)
    return forecast_summary(forecast_hourly(t), base.segment_hours(t))


def measure_summary(t: Tables) -> DataFrame:
    """Mean and sample spread of every weather measure per source, block and metered county.

    Weather tables given with columns beyond the declared ones (see
    :func:`wattgrid.sources.tables.as_delivered`) have those summarized too.
    """

    def long(hourly: DataFrame, source: str) -> DataFrame:
        names = [c for c in base.measures_of(hourly) if c not in ("county", "hour")]
        stats = [F.struct(F.lit(m).alias("measure"), F.avg(m).alias("mean"), F.stddev_samp(m).alias("std")) for m in names]
        rows = hourly.groupBy(B, "county").agg(F.array(*stats).alias("_s"))
        return rows.select(F.lit(source).alias("source"), B, "county", F.inline("_s"))

    return long(observed_hourly(t), "observed").unionByName(long(forecast_hourly(t), "forecast"))


def donor_cell_replacement(spark: SparkSession, data_dir: str, pairs=tuple(FAULTY_CELLS)) -> DataFrame:
    """Observed weather of faulty cells replaced by their donor cell's values."""
    obs = base.clean_observed(Tables(spark, data_dir)).select(*CELL_KEYS, *OBSERVED_OUT)
    return replace_from_donor_cells(obs, list(pairs), [B, "datetime"], OBSERVED_OUT)


def hour_offsets(times: DataFrame) -> DataFrame:
    """Whole hours from each block's first time; ``times`` has block and datetime."""
    d = times.select(B, "datetime").distinct()
    first = F.min("datetime").over(Window.partitionBy(B))
    return d.select(B, "datetime", F.timestamp_diff("HOUR", first, F.col("datetime")).cast("int").alias("hour_offset"))


def forecast_hour_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours since each block's first forecast time, the axis frames are cut on."""
    fc = Tables(spark, data_dir)("weather_forecast").select(B, F.col("forecast_datetime").alias("datetime"))
    return hour_offsets(fc)


def first_observation(t: Tables) -> DataFrame:
    """First observed row per hour and cell in source order, whatever the block."""
    obs = t("weather_observed", with_order=True).select(
        "datetime",
        wx.quantize(F.col("latitude")).alias("latitude"),
        wx.quantize(F.col("longitude")).alias("longitude"),
        "_src_file",
        "_src_row",
        "temperature",
    )
    return first_by_order(obs, ["datetime", "latitude", "longitude"])


def forecast_error_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature error of forecasts against later observations, per lead time."""
    t = Tables(spark, data_dir)
    fc = base.clean_forecast(t).select("datetime", "latitude", "longitude", "hours_ahead", F.col("temperature").alias("_f"))
    obs = first_observation(t).select("datetime", "latitude", "longitude", F.col("temperature").alias("_o"))
    pairs = fc.join(obs, ["datetime", "latitude", "longitude"]).where(
        F.col("_f").isNotNull() & F.col("_o").isNotNull()
    )
    diff = F.col("_f") - F.col("_o")
    return pairs.groupBy("hours_ahead").agg(
        F.count("*").alias("pairs"),
        F.avg(F.abs(diff)).alias("mae_temperature"),
        F.avg(diff).alias("bias_temperature"),
    )


def forecast_revision_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much consecutive issues' forecasts of the same cell and hour differ."""
    fc = base.clean_forecast(Tables(spark, data_dir)).select(*CELL_KEYS, "temperature")
    earlier = fc.select(*CELL_KEYS, F.col("temperature").alias("_a"))
    later = fc.select((F.col(B) - F.lit(1)).alias(B), "datetime", "latitude", "longitude", F.col("temperature").alias("_b"))
    pairs = earlier.join(later, CELL_KEYS).where(F.col("_a").isNotNull() & F.col("_b").isNotNull())
    change = F.abs(F.col("_b") - F.col("_a"))
    return pairs.groupBy(B).agg(
        F.count("*").alias("revisions"),
        F.avg(change).alias("mean_abs_change"),
        F.max(change).alias("max_abs_change"),
    )


def solar_production_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of hourly county production with forecast direct solar radiation."""
    t = Tables(spark, data_dir)
    prod = (
        base.segment_hours(t)
        .where(F.col("is_consumption") == 0)
        .groupBy(B, "county", "datetime")
        .agg(F.sum("target").alias("_p"))
    )
    rad = forecast_hourly(t).select(B, "county", "datetime", F.col("direct_solar_radiation").alias("_r"))
    pairs = prod.join(rad, [B, "county", "datetime"]).where(F.col("_p").isNotNull() & F.col("_r").isNotNull())
    g = pairs.groupBy("county").agg(
        F.count("*").alias("pairs"),
        F.corr("_p", "_r").alias("_c"),
        F.var_pop("_p").alias("_vp"),
        F.var_pop("_r").alias("_vr"),
    )
    ok = (F.col("pairs") >= 2) & (F.col("_vp") > 0) & (F.col("_vr") > 0)
    return g.select("county", "pairs", F.when(ok, F.col("_c")).alias("correlation"))

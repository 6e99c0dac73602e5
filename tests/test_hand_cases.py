"""Small hand-computed cases for the column functions and operators."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from wattgrid.functions import weather as wx
from wattgrid.functions.calendar import cyclic, is_holiday, lunar_day
from wattgrid.operators.impute import fill_from_donor, nearest_fill, replace_from_donor_cells
from wattgrid.operators.spine import align_to_spine, distinct_or_fail, first_by_order
from wattgrid.plans import base
from wattgrid.sources.tables import Tables

T = dt.datetime


def test_lunar_day(spark):
    df = spark.createDataFrame([(T(2023, 2, 13, 18),), (T(2023, 2, 14, 6),), (T(2023, 2, 12, 18),)], "ts timestamp_ntz")
    got = [r[0] for r in df.select(lunar_day(F.col("ts"))).collect()]
    assert got == pytest.approx([0.0, 0.5, 28.53059])


def test_cyclic_encodings(spark):
    df = spark.createDataFrame([(T(2023, 2, 15, 6),), (T(2023, 1, 1, 0),)], "ts timestamp_ntz")
    hour = df.select(*cyclic(F.col("ts"), "hour")).collect()[0]
    assert (hour[0], hour[1]) == pytest.approx((0.0, 1.0), abs=1e-12)
    month = df.select(*cyclic(F.col("ts"), "month")).collect()[1]
    assert (month[0], month[1]) == pytest.approx((1.0, 0.0), abs=1e-12)
    day = df.select(*cyclic(F.col("ts"), "day")).collect()[0]
    assert (day[0], day[1]) == pytest.approx((-1.0, 0.0), abs=1e-12)


def test_holiday_flag(spark):
    rows = [(T(2024, 1, 1),), (T(2024, 1, 2),), (T(2024, 1, 6),), (T(2025, 1, 1),), (None,)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz")
    assert [r[0] for r in df.select(is_holiday(F.col("ts"))).collect()] == [True, False, True, False, False]


def test_quantize_rounds_half_to_even(spark):
    df = spark.createDataFrame([(57.6,), (0.25,), (0.75,)], "x double")
    assert [r[0] for r in df.select(wx.quantize(F.col("x"))).collect()] == [576, 2, 8]


def test_wind_and_precipitation(spark):
    df = spark.createDataFrame([(2.0, 90.0, 3.0, 4.0, 2.0, 1.0, 0.001, 0.003)],
                               "s double, d double, u double, v double, rain double, snow double, tot double, fsnow double")
    r = df.select(
        *[c.alias("d_" + k) for k, c in wx.wind_from_direction(F.col("s"), F.col("d")).items()],
        *[c.alias("c_" + k) for k, c in wx.wind_from_components(F.col("u"), F.col("v")).items()],
        *[c.alias("p_" + k) for k, c in wx.observed_precipitation(F.col("rain"), F.col("snow")).items()],
        wx.forecast_rain(F.col("tot"), F.col("fsnow")).alias("frain"),
        wx.forecast_rain(F.lit(None).cast("double"), F.col("fsnow")).alias("null_rain"),
    ).collect()[0]
    assert r["d_u_wind_component_10m"] == pytest.approx(0.0, abs=1e-12)
    assert r["d_v_wind_component_10m"] == pytest.approx(2.0)
    assert r["c_windspeed_10m"] == pytest.approx(5.0)
    assert (r["c_cos_winddirection_10m"], r["c_sin_winddirection_10m"]) == pytest.approx((0.6, 0.8), rel=1e-6)
    assert (r["p_rain"], r["p_snowfall"], r["p_total_precipitation"]) == pytest.approx((0.002, 0.001, 0.003))
    assert r["frain"] == 0.0 and r["null_rain"] is None
    calm = spark.range(1).select(*wx.wind_from_components(F.lit(0.0), F.lit(0.0)).values()).collect()[0]
    assert list(calm) == [0.0, 0.0, 0.0]


def test_first_by_order_keeps_first_even_if_null(spark):
    df = spark.createDataFrame([(1, None, "f", 0), (1, 5.0, "f", 1)], "k int, v double, _src_file string, _src_row long")
    assert first_by_order(df, ["k"]).collect()[0]["v"] is None


def test_align_to_spine(spark):
    spine = spark.createDataFrame([(1,), (2,)], "k int")
    rows = spark.createDataFrame([(2, "a"), (3, "b")], "k int, v string")
    got = sorted(tuple(r) for r in align_to_spine(spine, rows, ["k"]).collect())
    assert got == [(1, None), (2, "a")]


def test_distinct_or_fail(spark):
    same = spark.createDataFrame([(1, 2.0), (1, 2.0), (2, None), (2, None)], "k int, v double")
    assert distinct_or_fail(same, ["k"]).count() == 2
    different = spark.createDataFrame([(1, 2.0), (1, 3.0)], "k int, v double")
    with pytest.raises(Exception, match="two different rows"):
        distinct_or_fail(different, ["k"]).collect()


def test_nearest_fill(spark):
    vals = [None, 10.0, None, None, 40.0, None]
    df = spark.createDataFrame([(0, i, v) for i, v in enumerate(vals)], "g int, t int, x double")
    filled = nearest_fill(df, ["g"], ["t"], ["x"], flag="filled").orderBy("t").collect()
    assert [r["x"] for r in filled] == [10.0, 10.0, 25.0, 25.0, 40.0, 40.0]
    assert [r["filled"] for r in filled] == [True, False, True, True, False, True]
    again = nearest_fill(nearest_fill(df, ["g"], ["t"], ["x"]), ["g"], ["t"], ["x"]).orderBy("t").collect()
    assert [r["x"] for r in again] == [r["x"] for r in filled]
    empty = spark.createDataFrame([(0, 0, None), (0, 1, None)], "g int, t int, x double")
    assert [r["x"] for r in nearest_fill(empty, ["g"], ["t"], ["x"]).collect()] == [None, None]


def test_fill_from_donor(spark):
    rows = [(0, 6, 5.0), (0, 12, None), (1, 6, None), (1, 12, 7.0), (2, 6, 5.0), (2, 12, 7.0)]
    df = spark.createDataFrame(rows, "t int, county int, x double")
    got = {(r.t, r.county): r.x for r in fill_from_donor(df, "county", 12, 6, ["t"], ["x"]).collect()}
    assert got == {(0, 6): 5.0, (0, 12): 5.0, (1, 6): None, (1, 12): 7.0, (2, 6): 5.0, (2, 12): 7.0}


def test_replace_from_donor_cells(spark):
    rows = [(0, 1, 1, 1.0), (0, 2, 1, 2.0), (1, 1, 1, 1.0), (1, 2, 1, None), (2, 5, 5, 9.0)]
    df = spark.createDataFrame(rows, "t int, latitude int, longitude int, x double")
    out = replace_from_donor_cells(df, [((1, 1), (2, 1))], ["t"], ["x"])
    got = {(r.t, r.latitude): r.x for r in out.collect()}
    assert got == {(0, 1): 2.0, (0, 2): 2.0, (1, 1): 1.0, (1, 2): None, (2, 5): 9.0}


def test_tasks_for_hourly_targets_follow_the_readings(spark, monkeypatch):
    """Ten readings and one copy, at most two to a task on average."""
    rows = [(i, 1, 0, 1, 1.0, 1, T(2024, 3, 1, i), 0, 7) for i in [*range(10), 0]]
    columns = "row_id long, county int, is_business int, product_type int, target double, is_consumption int, datetime timestamp_ntz, data_block_id int, prediction_unit_id long"
    monkeypatch.setattr(base, "TASK_READINGS", 2)
    hours = base.segment_hours(Tables(spark, "").using(meter_readings=spark.createDataFrame(rows, columns)))
    assert hours.rdd.getNumPartitions() == 6
    assert sorted(r["target"] for r in hours.collect()) == [1.0] * 10

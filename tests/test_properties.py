"""Laws the jobs must obey on the project tables."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from wattgrid.plans import base, readings
from wattgrid.sources.tables import Tables

KEYS = ["data_block_id", "county", "is_business", "product_type", "is_consumption", "datetime"]


def test_units_estimate_within_five_percent(spark):
    d = data_dir("sf0.01")
    est = {r.county: r.units_estimate for r in readings.approx_units_per_county(spark, d).collect()}
    exact = Tables(spark, d)("meter_readings").groupBy("county").agg(F.count_distinct("prediction_unit_id").alias("n"))
    for r in exact.collect():
        assert abs(est[r.county] - r.n) <= 0.05 * r.n


def test_quantile_ranks_within_one_percent(spark):
    d = data_dir("sf0.01")
    got = readings.approx_target_quantiles(spark, d).toPandas()
    sh = base.segment_hours(Tables(spark, d)).where("target IS NOT NULL").toPandas()
    for _, r in got.iterrows():
        vals = np.sort(sh[(sh.county == r.county) & (sh.is_consumption == r.is_consumption)].target.to_numpy())
        assert len(vals) == r.n
        for q, est in ((0.5, r.p50), (0.95, r.p95)):
            lo = np.searchsorted(vals, est, side="left")
            hi = np.searchsorted(vals, est, side="right")
            target = q * len(vals)
            assert lo - 0.01 * len(vals) - 1 <= target <= hi + 0.01 * len(vals) + 1


def test_results_do_not_depend_on_partitioning(spark):
    d = data_dir("sf0.01")
    one = readings.revealed_target_lag(spark, d).toPandas().sort_values(KEYS).reset_index(drop=True)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        two = readings.revealed_target_lag(spark, d).toPandas().sort_values(KEYS).reset_index(drop=True)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    pd.testing.assert_frame_equal(one, two)

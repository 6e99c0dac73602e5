"""Values of grid samples against the long tables they are cut from, and the one-pass gap fill."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from wattgrid.operators.impute import filled_hours, nearest_fill

DAY = dt.datetime(2024, 3, 1)


def test_filled_hours_equal_the_window_fill(spark):
    rng = random.Random(2)
    series = [(b, cell, DAY) for b in range(40) for cell in range(3)]
    rows, first = [], {}
    for at in range(6000):
        b, cell, hour = rng.randrange(42), rng.randrange(4), rng.randrange(-3, 14)
        time = DAY + dt.timedelta(hours=hour, minutes=rng.choice([0] * 9 + [30]))
        if cell < 2 and rng.random() < 0.5:
            row = (b, cell, time, "a", at, *(None if rng.random() < 0.4 else rng.random() for _ in range(2)))
            rows.append(row)
            first.setdefault((b, cell, time), row[5:])
    given = spark.createDataFrame(rows, "b int, cell int, datetime timestamp_ntz, _src_file string, _src_row long, x double, y double").repartition(5)
    listed = spark.createDataFrame(series, "b int, cell int, day_start timestamp_ntz")
    got = filled_hours(given, listed, ["b", "cell"], (-2, 9), ["x", "y"])
    times = [DAY + dt.timedelta(hours=h) for h in range(-2, 10)]
    spine = [(b, c, t, *first.get((b, c, t), (None, None))) for b, c, _ in series for t in times]
    want = nearest_fill(spark.createDataFrame(spine, "b int, cell int, datetime timestamp_ntz, x double, y double"), ["b", "cell"], ["datetime"], ["x", "y"])
    assert sorted(map(repr, got.select("b", "cell", "datetime", "x", "y").collect())) == sorted(map(repr, want.collect()))

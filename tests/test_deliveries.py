"""CSV imports, added weather measures, profiles of training sets and held-out baselines."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from wattgrid.plans.deliveries import control_totals, read_delivery
from wattgrid.plans.weather import measure_summary
from wattgrid.sources.schemas import SCHEMAS
from wattgrid.sources.tables import Tables, as_delivered


def write(path, *lines):
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(path)


def test_csv_keeps_rows_and_texts(spark, tmp_path):
    # Made-up cells: padded, non-ASCII, quoted, empty and missing names, and a repeated row.
    lines = ["county,county_name,latitude,longitude"]
    lines += ["1,  PÕLVA ,57.6,23.2", '2,"a ""b"", c",57.6,23.7', '3,"",57.6,24.2', ",,57.6,NaN", ",,57.6,NaN"]
    table = read_delivery(spark, write(tmp_path / "map.csv", *lines), "station_county_map")
    assert [f.dataType for f in table.schema] == [f.dataType for f in SCHEMAS["station_county_map"]]
    assert {r.county_name for r in table.collect()} == {"  PÕLVA ", 'a "b", c', "", None}
    totals = control_totals(table, "station_county_map").first()
    assert (totals.data_block_id, totals.rows, totals.missing_values, totals.first_time) == (None, 5, 6, None)
    assert totals.control_total == pytest.approx(5 * 57.6 + 23.2 + 23.7 + 24.2)


@pytest.mark.parametrize("line", ["2024-03-01,about 40,50,2024-02-29,1", "2024-03-01,40,50,2024-02-29", "2024-03-01,40,50,2024-02-29,1,7"])
def test_csv_lines_that_do_not_fit_fail(spark, tmp_path, line):
    header = "forecast_date,lowest_price_per_mwh,highest_price_per_mwh,origin_date,data_block_id"
    path = write(tmp_path / "fuel.csv", header, "2024-03-01,40,50,2024-02-29,1", line)
    with pytest.raises(Exception, match="does not fit|MALFORMED"):
        read_delivery(spark, path, "fuel_prices").collect()


def test_csv_files_of_one_table_may_order_columns_differently(spark, tmp_path):
    folder = tmp_path / "map + 100 %20.csv"
    folder.mkdir()
    for i, columns in enumerate(["county,county_name,latitude,longitude", "longitude,latitude,county_name,county", "county,county_name,latitude,longitude"]):
        cell = {"county": i, "county_name": f"name {i}", "latitude": 57.5 + i, "longitude": 22.5}
        write(folder / f"part {i}.csv", columns, ",".join(str(cell[c]) for c in columns.split(",")))
    got = read_delivery(spark, str(folder), "station_county_map").collect()
    assert {(r.county, r.county_name, r.latitude, r.longitude) for r in got} == {(i, f"name {i}", 57.5 + i, 22.5) for i in range(3)}
    write(folder / "short.csv", "county,latitude,longitude", "1,57.5,22.5")
    with pytest.raises(Exception, match="county_name"):
        read_delivery(spark, str(folder), "station_county_map").collect()


def test_added_measure_changes_no_other(spark):
    folder = data_dir("odd")
    names = ("weather_observed", "weather_forecast")
    more = {n: as_delivered(spark.read.parquet(f"{folder}/{n}.parquet").withColumn("twice", 2 * F.col("temperature"))) for n in names}

    def rows(t):
        key = lambda r: (r.source, r.data_block_id, r.county, r.measure)
        return {key(r): (r["mean"], r["std"]) for r in measure_summary(t).collect()}

    plain, added = rows(Tables(spark, folder)), rows(Tables(spark, folder).using(**more))
    assert {k for k in added if k[3] != "twice"} == set(plain)
    for key, (mean, std) in added.items():
        want = [None if x is None else 2 * x for x in plain[*key[:3], "temperature"]] if key[3] == "twice" else plain[key]
        assert [mean, std] == [None if x is None else pytest.approx(x, abs=1e-9) for x in want]

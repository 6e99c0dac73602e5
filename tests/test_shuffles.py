"""How the shuffles of large tables are dealt to tasks."""

from __future__ import annotations

import datetime

from wattgrid.operators.spine import distinct_or_fail, first_by_order
from wattgrid.sources import tables
from wattgrid.sources.schemas import B, SCHEMAS
from wattgrid.sources.tables import Tables

PARTITIONS = "spark.sql.shuffle.partitions"


def test_number_of_tasks_follows_the_rows(spark, tmp_path, monkeypatch):
    """200 readings at 10 a task need 20 tasks; the caller's session keeps its own number."""
    row = {"county": 1, "is_business": 0, "product_type": 1, "target": 1.0, "is_consumption": 0, "datetime": datetime.datetime(2024, 1, 1), B: 0, "prediction_unit_id": 1}
    rows = [tuple((row | {"row_id": i}).get(c) for c in SCHEMAS["meter_readings"].names) for i in range(200)]
    spark.createDataFrame(rows, SCHEMAS["meter_readings"]).write.parquet(f"{tmp_path}/meter_readings.parquet")
    before = spark.conf.get(PARTITIONS)
    monkeypatch.setattr(tables, "TASK_ROWS", {"meter_readings": 10, "weather_forecast": 10})
    read = Tables(spark, str(tmp_path))("meter_readings")
    assert int(read.sparkSession.conf.get(PARTITIONS)) == 20
    assert read.count() == 200
    assert spark.conf.get(PARTITIONS) == before


def test_first_rows_are_sorted_after_the_shuffle_only(spark, capsys):
    """Before it, a task would sort all rows of a large input file."""
    rows = spark.createDataFrame([(1, 2, "b"), (1, 1, "a"), (2, 1, "c")], "key int, place int, value string")
    first = first_by_order(rows, ["key"], ["place"])
    assert sorted(map(tuple, first.collect())) == [(1, "a"), (2, "c")]
    first.explain()
    plan = capsys.readouterr().out
    assert "Sort [" in plan and "Sort [" not in plan[plan.rindex("Exchange") :]


def test_repeats_collapse_after_the_shuffle_only(spark, capsys):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, "c")], "key int, value string")
    once = distinct_or_fail(rows, ["key"])
    assert sorted(map(tuple, once.collect())) == [(1, "a"), (2, "c")]
    once.explain()
    plan = capsys.readouterr().out
    assert "Sort [" in plan and "Sort [" not in plan[plan.rindex("Exchange") :]

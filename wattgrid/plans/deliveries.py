"""Import of CSV deliveries into typed Parquet tables, with control totals."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattgrid.sources.schemas import B, SCHEMAS, TABLES

#: The column that dates each table's rows; the cell map has none.
TIMES = {
    "meter_readings": "datetime",
    "client_capacity": "date",
    "power_prices": "forecast_date",
    "fuel_prices": "forecast_date",
    "weather_observed": "datetime",
    "weather_forecast": "forecast_datetime",
}


def _files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """The files under ``path``, in one list per distinct header line."""
    # All lines of a file's first block are read by one task, in order.
    lines = spark.read.text(path).where("_metadata.file_block_start = 0").select("value", "_metadata.file_path")
    headers = lines.groupBy("file_path").agg(F.first("value").alias("header"))
    plain = F.url_decode(F.replace("file_path", F.lit("+"), F.lit("%2B")))
    return [r["files"] for r in headers.groupBy("header").agg(F.collect_list(plain).alias("files")).collect()]


def read_delivery(spark: SparkSession, path: str, name: str) -> DataFrame:
    """All rows of a CSV file, or of a folder of them, with the declared types of table ``name``.

    Columns are matched by header name, in any order, which may differ between files.  An empty field is
    null, a quoted empty one is empty text.  A line with too few or too many fields, a file that lacks a
    column and a value that does not fit its type fail the job, so no line is lost unseen.
    """
    schema = SCHEMAS[name]
    # Only text can hold line breaks; files of numbers stay splittable.
    texts = any(isinstance(f.dataType, T.StringType) for f in schema)
    options = {"header": True, "mode": "FAILFAST", "enforceSchema": False, "escape": '"', "multiLine": texts}
    # Spark reads a missing field as the null value, so one that differs from "" keeps empty text apart.
    options |= {"nullValue": "\0", "emptyValue": ""}
    groups = _files_by_header(spark, path)

    def typed(f: T.StructField):
        value = F.col(f.name)
        fit = value.try_cast(f.dataType)
        wrong = F.raise_error(F.concat(F.lit(f"{name}.{f.name} does not fit {f.dataType.simpleString()}: "), value))
        return F.when(value.isNotNull() & fit.isNull(), wrong.cast(f.dataType)).otherwise(fit).alias(f.name)

    parts = [spark.read.options(**options).csv(files) for files in (groups if len(groups) > 1 else [path])]
    return reduce(DataFrame.unionAll, [lines.select(*map(typed, schema)) for lines in parts])


def control_totals(table: DataFrame, name: str) -> DataFrame:
    """Rows, missing cells, sum of all measures and time range of a table per block."""
    doubles = [f.name for f in table.schema if isinstance(f.dataType, T.DoubleType)]
    others = [c for c in table.columns if c not in doubles]
    present = {c: F.nanvl(c, F.lit(None).cast("double")) for c in doubles}
    filled = reduce(lambda a, b: a + b, [F.count(F.col(c)) for c in others] + [F.count(v) for v in present.values()])
    total = reduce(lambda a, b: a + b, [F.coalesce(F.sum(v), F.lit(0.0)) for v in present.values()])
    time = F.col(TIMES[name]).cast("timestamp_ntz") if name in TIMES else F.lit(None).cast("timestamp_ntz")
    block = F.col(B) if B in table.columns else F.lit(None).cast("int")
    return table.groupBy(block.alias(B)).agg(
        F.count("*").alias("rows"),
        (F.count("*") * F.lit(len(table.columns)) - filled).alias("missing_values"),
        total.alias("control_total"),
        F.min(time).alias("first_time"),
        F.max(time).alias("last_time"),
    ).select(F.lit(name).alias("table_name"), B, "rows", "missing_values", "control_total", "first_time", "last_time")


def import_delivery(spark: SparkSession, csv_dir: str, out_dir: str) -> DataFrame:
    """Import ``<table>.csv`` of every input as ``<table>.parquet`` under ``out_dir``; returns the imported tables' totals.

    A table that is there already is replaced.  All other jobs can read ``out_dir``.
    """
    totals = []
    for name in TABLES:
        path = f"{out_dir.rstrip('/')}/{name}.parquet"
        read_delivery(spark, f"{csv_dir.rstrip('/')}/{name}.csv", name).write.mode("overwrite").parquet(path)
        totals.append(control_totals(spark.read.schema(SCHEMAS[name]).parquet(path), name))
    return reduce(DataFrame.unionByName, totals)

"""Jobs over client capacity reports: loading, defaults, rosters and histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattgrid.functions.safe import ratio
from wattgrid.plans import base
from wattgrid.plans.readings import lag_by_block
from wattgrid.session import run_dir
from wattgrid.sources.schemas import B, CLIENT, SEGMENT
from wattgrid.sources.sinks import read_back, write_partitioned
from wattgrid.sources.tables import Tables

CAPACITY_COLUMNS = ["county", "is_business", "product_type", B, "eic_count", "installed_capacity", "date"]


def load_client_capacity_to(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Ingest client capacity (one row per client and block) into a table partitioned by block."""
    rows = base.client_reports(Tables(spark, data_dir))
    write_partitioned(rows, path)
    return read_back(spark, path, CAPACITY_COLUMNS)


def load_client_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest client capacity into a new table under the work folder and read it back."""
    return load_client_capacity_to(spark, data_dir, run_dir(spark, "client_capacity"))


def clients_for_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connection count and capacity of each client a block's readings need, with defaults."""
    t = Tables(spark, data_dir)
    keys = t("meter_readings").select(B, *CLIENT).distinct()
    return base.capacities_with_defaults(t, keys)


def roster(reports: DataFrame) -> DataFrame:
    """Carry each client's latest report forward into the later blocks.

    Every report is valid from its block until the client's next report.  The
    validity range is expanded to block numbers and then kept only for the
    blocks that exist (an equi-join with the small block list), so no range
    join and no pairing of all clients with all blocks is needed.
    """
    blocks = reports.select(B).distinct()
    last = blocks.agg(F.max(B)).scalar()
    w = Window.partitionBy(*CLIENT).orderBy(B)
    spans = reports.select(
        *CLIENT,
        F.col(B).alias("source_block"),
        "eic_count",
        "installed_capacity",
        F.coalesce(F.lead(B).over(w) - F.lit(1), last).alias("_until"),
    )
    expanded = spans.select(
        "*", F.explode(F.sequence(F.col("source_block"), F.col("_until"))).alias(B)
    )
    return expanded.join(blocks, B).select(
        B,
        *CLIENT,
        "eic_count",
        "installed_capacity",
        "source_block",
        (F.col("source_block") < F.col(B)).alias("carried"),
    )


def client_roster_carry_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full client roster per block, each client with its most recent report."""
    return roster(base.client_reports(Tables(spark, data_dir)))


def missing_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known clients absent from a block's report, with the block they last reported in."""
    r = roster(base.client_reports(Tables(spark, data_dir)))
    return r.where("carried").select(B, *CLIENT, F.col("source_block").alias("last_block"))


def segment_capacity_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connections and lagged target of each segment-hour per unit of installed capacity."""
    t = Tables(spark, data_dir)
    sh = lag_by_block(base.segment_hours(t))
    keys = sh.select(B, *CLIENT).distinct()
    caps = base.capacities_with_defaults(t, keys)
    j = sh.join(caps, [B, *CLIENT], "left")
    return j.select(
        B,
        *SEGMENT,
        "datetime",
        ratio(F.col("eic_count"), F.col("installed_capacity")).alias("eic_per_cap"),
        ratio(F.col("rev_target"), F.col("installed_capacity")).alias("rev_tar_per_cap"),
    )


def client_capacity_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of installed capacity used by each client's production in a block."""
    t = Tables(spark, data_dir)
    prod = (
        base.segment_hours(t)
        .where(F.col("is_consumption") == 0)
        .groupBy(B, *CLIENT)
        .agg(F.coalesce(F.sum("target"), F.lit(0.0)).alias("production_kwh"))
    )
    caps = base.client_reports(t).select(B, *CLIENT, "installed_capacity")
    j = prod.join(caps, [B, *CLIENT], "left")
    return j.select(
        B,
        *CLIENT,
        "production_kwh",
        "installed_capacity",
        ratio(F.col("production_kwh"), F.col("installed_capacity") * F.lit(24.0)).alias("capacity_factor"),
    )


ROSTER_COLUMNS = [*CLIENT, "eic_count", "installed_capacity", "date", "last_block"]


def merge_reports(current: DataFrame | None, reports: DataFrame) -> DataFrame:
    """Merge capacity reports into a roster keyed by client, the latest block winning.

    ``current`` is a roster (or None); ``reports`` are client capacity rows of
    any number of blocks.  Merging the same block twice changes nothing; where a
    block comes again with other values, the newer delivery wins.
    """
    incoming = reports.select(
        *CLIENT, "eic_count", "installed_capacity", "date", F.col(B).alias("last_block")
    )
    incoming = incoming.withColumn("_new", F.lit(1))
    rows = incoming if current is None else current.select(*ROSTER_COLUMNS, F.lit(0).alias("_new")).unionByName(incoming)
    latest = F.max_by(F.struct("eic_count", "installed_capacity", "date", "last_block"), F.struct("last_block", "_new"))
    return rows.groupBy(*CLIENT).agg(latest.alias("_r")).select(
        *CLIENT, "_r.eic_count", "_r.installed_capacity", "_r.date", "_r.last_block"
    )


def merge_into_roster(spark: SparkSession, roster_path: str, version: int, reports: DataFrame) -> DataFrame:
    """Write ``merge(latest version, reports)`` as a new version of a roster table.

    A roster table is a folder of versions ``version=<n>``; readers take the
    highest.  Writing a new version never overwrites the one being read.
    """
    current = None
    if version > 0:
        current = spark.read.parquet(f"{roster_path}/version={version - 1}")
    merged = merge_reports(current, reports)
    out = f"{roster_path}/version={version}"
    merged.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select(*ROSTER_COLUMNS)


def upsert_client_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the capacity reports into a persistent current-roster table, the earlier half of the blocks first."""
    path = run_dir(spark, "client_roster")
    for version, reports in enumerate(_deliveries(Tables(spark, data_dir))):
        roster = merge_into_roster(spark, path, version, reports)
    return roster


def _deliveries(t: Tables) -> list[DataFrame]:
    """The capacity reports in two deliveries, cut in the middle of their blocks."""
    reports = base.client_reports(t)
    first, last = reports.agg(F.min(B), F.max(B)).first()
    middle = ((first or 0) + (last or 0)) // 2
    return [reports.where(F.col(B) <= middle), reports.where(F.col(B) > middle)]


def history_runs(rows: DataFrame) -> DataFrame:
    """Validity ranges of unchanged (eic_count, installed_capacity) per client.

    ``rows`` holds reports, or run starts of an existing history plus newer
    reports: a run is represented by its first row, and neighbouring runs
    differ, so recomputing runs from run starts and new rows gives the same
    history as recomputing from every report.
    """
    w = Window.partitionBy(*CLIENT).orderBy(B)
    same = F.col("eic_count").eqNullSafe(F.lag("eic_count").over(w)) & F.col(
        "installed_capacity"
    ).eqNullSafe(F.lag("installed_capacity").over(w))
    starts = rows.withColumn("_start", F.coalesce(~same, F.lit(True))).where("_start")
    return starts.select(
        *CLIENT,
        F.col(B).alias("valid_from_block"),
        (F.lead(B).over(w) - F.lit(1)).alias("valid_to_block"),
        "eic_count",
        "installed_capacity",
    )


def extend_history(history: DataFrame, reports: DataFrame) -> DataFrame:
    """History extended by newer reports."""
    starts = history.select(
        *CLIENT, F.col("valid_from_block").alias(B), "eic_count", "installed_capacity"
    )
    return history_runs(starts.unionByName(reports.select(*CLIENT, B, "eic_count", "installed_capacity")))


def client_capacity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """History table of each client's capacity with validity ranges in blocks."""
    path = run_dir(spark, "client_capacity_history")
    for version, reports in enumerate(_deliveries(Tables(spark, data_dir))):
        history = history_runs(reports) if version == 0 else extend_history(spark.read.parquet(f"{path}/version={version - 1}"), reports)
        history.write.mode("overwrite").parquet(f"{path}/version={version}")
    return spark.read.parquet(f"{path}/version={version}")

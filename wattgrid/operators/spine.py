"""Row creation: de-duplication, key spines and alignment to a spine.

A *spine* is a key-only DataFrame listing the rows a table must have.  Aligning
a table to a spine (a left join from the spine) adds missing rows as nulls
and drops rows the spine does not list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattgrid.functions.calendar import add_hours
from wattgrid.sources.tables import ORDER


def _cols(df: DataFrame, drop: Sequence[str]) -> list[str]:
    return [c for c in df.columns if c not in drop]


def first_by_order(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ORDER) -> DataFrame:
    """Keep, per key, the row that comes first by the ``order`` columns.

    ``row_number() = 1`` over the key: rows are shuffled once by key and each
    partition is sorted in parallel after the shuffle.  (An aggregation of
    ``min(struct(...))`` cannot use a hash aggregate, because its buffer is a
    struct, and would sort every input split before the shuffle as well.)
    The shuffle is asked for by name, because Spark would otherwise look for
    first rows before it too and sort each input file's rows in one task.
    The order columns are dropped.
    """
    values = _cols(df, list(keys) + list(order))
    w = Window.partitionBy(*keys).orderBy(*order)
    return (
        df.repartition(*keys)
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select(*keys, *values)
    )


def distinct_or_fail(df: DataFrame, keys: Sequence[str], what: str = "key") -> DataFrame:
    """One row per key; exact repeats collapse, two different rows fail the job.

    The check runs inside the same aggregation (``raise_error``), so it costs no
    extra pass over the data.  The rows are shuffled first: this aggregation sorts
    them, and would otherwise sort all rows of a large input file in one task.
    """
    values = _cols(df, keys)
    if not values:
        return df.select(*keys).distinct()
    row = F.struct(*[F.col(c) for c in values])
    g = df.repartition(*keys).groupBy(*keys).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    key_text = F.to_json(F.struct(*[F.col(k) for k in keys]))
    checked = F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).otherwise(
        F.raise_error(F.concat(F.lit(f"two different rows for one {what}: "), key_text))
    )
    return g.select(*keys, checked.alias("_row")).select(
        *keys, *[F.col(f"_row.`{c}`").alias(c) for c in values]
    )


def key_spine(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Distinct key combinations of a table."""
    return df.select(*keys).distinct()


def grid_axes(cells: DataFrame) -> DataFrame:
    """One row holding the sorted distinct latitudes and longitudes of a cell map."""
    return cells.agg(
        F.array_sort(F.collect_set("latitude")).alias("lats"),
        F.array_sort(F.collect_set("longitude")).alias("lons"),
    )


def grid_cells(cells: DataFrame) -> DataFrame:
    """Every distinct latitude times every distinct longitude of a cell map."""
    return (
        grid_axes(cells)
        .select(F.explode("lats").alias("latitude"), "lons")
        .select("latitude", F.explode("lons").alias("longitude"))
    )


def hour_range(start: Column, first: int, last: int) -> Column:
    """Array of hourly timestamps ``start + first h`` to ``start + last h``."""
    return F.sequence(add_hours(start, first), add_hours(start, last), F.expr("INTERVAL 1 HOUR"))


def block_cell_hours(
    blocks: DataFrame,
    cells: DataFrame,
    first: int,
    last: int,
    anchor: str = "day_start",
    partitions: int | None = None,
    key: str = "data_block_id",
) -> DataFrame:
    """Spine of (block, datetime, latitude, longitude) for an hour window.

    ``blocks`` has ``data_block_id`` and an anchor timestamp.  The grid axes
    come in as a scalar subquery (one row, bounded by the grid), so no join
    is needed, and blocks are spread over partitions before they are expanded
    so that no single task generates the whole spine.
    """
    axes = grid_axes(cells)
    n = partitions or int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        blocks.select(key, anchor)
        .repartition(n, key)
        .select(
            key,
            F.explode(hour_range(F.col(anchor), first, last)).alias("datetime"),
            axes.select("lats").scalar().alias("_lats"),
            axes.select("lons").scalar().alias("_lons"),
        )
        .select(key, "datetime", F.explode("_lats").alias("latitude"), "_lons")
        .select(key, "datetime", "latitude", F.explode("_lons").alias("longitude"))
    )


def align_to_spine(spine: DataFrame, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Exactly the spine's rows: missing ones get nulls, extra ones are dropped."""
    return spine.join(df, list(keys), "left")

"""Helpers shared by the corpus operators: written intermediate tables and global offsets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattgrid.session import run_dir

#: Text that a Python worker handles at once; hashing takes about forty times as much memory.
SLICE_BYTES = 512 << 10


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared work folder and continue from the written copy.

    A later loss of an executor then costs a read, not the work that led here.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(name: str, *tables: DataFrame) -> str:
    """``name``, with underscores before it until no column of the tables is called so."""
    taken = {c.lower() for t in tables for c in t.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose ``column`` holds about ``max_bytes``; a longer text stays whole."""
    sizes = [n or 0 for n in pc.binary_length(batch.column(column)).to_pylist()]
    start = total = 0
    for i, n in enumerate(sizes):
        if total and total + n > max_bytes:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += n
    if start < batch.num_rows:
        yield batch.slice(start)


def part_offsets(rows: DataFrame, part: str, size: str) -> DataFrame:
    """For each value of ``part``, the total ``size`` of all smaller parts, as ``part_start``.

    The running sum sees one row per part (a file or task of the writer), never the rows themselves.
    """
    totals = rows.groupBy(part).agg(F.sum(size).alias("_total"))
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(part, F.coalesce(F.sum("_total").over(before), F.lit(0)).cast("long").alias("part_start"))


def tiles(rows: DataFrame, key: str, member: str, most: int) -> DataFrame:
    """Deal the rows of each key into tiles so that any two of them meet in exactly one.

    A key with more than ``most`` rows is split by a hash of ``member`` into runs of about that size; a tile
    holds two runs, or one.  Adds ``tile`` and ``side``: 0 and 2 are the two runs, 1 is a run on its own.
    """
    large = rows.groupBy(key).count().where(F.col("count") > most).select(key, F.ceil(F.col("count") / most).cast("int").alias("_runs"))
    return (
        rows.join(large, key, "left").withColumn("_runs", F.coalesce("_runs", F.lit(1)))
        .withColumn("_run", F.pmod(F.xxhash64(member), "_runs").cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_runs") - 1)))
        .selectExpr(
            *(f"`{c}`" for c in rows.columns),
            f"xxhash64(`{key}`, least(_run, _other), greatest(_run, _other)) AS tile",
            "CASE WHEN _run = _other THEN 1 WHEN _run < _other THEN 0 ELSE 2 END AS side",
        )
    )


def whole_groups(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups of a stream sorted by ``column``, with the places where the groups start."""
    held: pa.Table | None = None
    for batch in batches:
        now = pa.Table.from_batches([batch])
        now = now if held is None else pa.concat_tables([held, now])
        if not now.num_rows:
            continue
        value = now[column].to_numpy()
        cuts = np.concatenate([[0], np.flatnonzero(value[1:] != value[:-1]) + 1])
        if cuts[-1]:
            yield now.slice(0, int(cuts[-1])).combine_chunks(), cuts[:-1]
        held = now.slice(int(cuts[-1]))  # the last group may go on in the next batch
    if held is not None and held.num_rows:
        yield held.combine_chunks(), np.array([0])


def bit_table(keys: DataFrame, key: str, bits: int) -> np.ndarray:
    """A table of ``2**bits`` bits in which the leading bits of every 64-bit ``key`` are set.

    Its size does not depend on the number of keys.  :func:`in_table` may find keys that were never set,
    but misses none that were.
    """
    slot = F.shiftrightunsigned(key, 64 - bits)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(`{key}`, {64 - bits}) & 63 AS int))")
    cells = keys.groupBy(F.shiftright(slot, 6).alias("cell")).agg(F.bit_or(bit).alias("bits")).toPandas()
    table = np.zeros(1 << (bits - 6), np.int64)
    table[cells["cell"].to_numpy(dtype=np.int64)] = cells["bits"].to_numpy(dtype=np.int64)
    return table.view(np.uint64)


def in_table(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = keys >> np.uint64(64 - (len(table).bit_length() + 5))
    return (table[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63))) & np.uint64(1) == 1

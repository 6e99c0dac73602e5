"""Gap filling: nearest-neighbour fill, donor fills and fixed defaults."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattgrid.sources.tables import ORDER

HOUR = 3_600_000_000


def nearest_fill(
    df: DataFrame,
    partition: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    flag: str | None = None,
) -> DataFrame:
    """Fill each null with the plain mean of the nearest earlier and later values.

    At an edge the one value that exists is used; an all-null series stays
    null.  ``10, null, null, 40`` becomes ``10, 25, 25, 40``.  Each column is
    filled on its own.  Two running windows (one ascending, one descending)
    are shared by all columns, so each partition is sorted twice whatever the
    number of columns, and every value is computed incrementally; a frame
    from the current row to the end would be recomputed for every row.
    ``flag`` names an optional boolean column that is true where the first of
    ``columns`` was filled.
    """
    fwd = Window.partitionBy(*partition).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    bwd = Window.partitionBy(*partition).orderBy(*[F.col(o).desc() for o in order]).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    out = []
    for c in df.columns:
        if c not in columns:
            out.append(F.col(c))
            continue
        x = F.col(c)
        prev = F.last(x, ignorenulls=True).over(fwd)
        nxt = F.last(x, ignorenulls=True).over(bwd)
        filled = (
            F.when(x.isNotNull(), x)
            .when(prev.isNotNull() & nxt.isNotNull(), (prev + nxt) / F.lit(2.0))
            .otherwise(F.coalesce(prev, nxt))
        )
        out.append(filled.alias(c))
    if flag:
        out.append(F.col(columns[0]).isNull().alias(flag))
    return df.select(out)


def whole_series(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole series of a stream sorted by ``keys``, with the number of each row's series in its table."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        if not held.num_rows:
            continue
        number = _series(held, keys)
        last = int(np.searchsorted(number, number[-1]))
        if last:
            yield held.slice(0, last), number[:last]
            held = held.slice(last)  # the last series may go on in the next batch
    if held is not None and held.num_rows:
        yield held, _series(held, keys)


def _series(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    new = np.zeros(table.num_rows, bool)
    for key in keys:
        value = table[key].to_numpy()
        new[1:] |= value[1:] != value[:-1]
    return np.cumsum(new)


def nearest_of(values: np.ndarray) -> np.ndarray:
    """Fill NaN along the second axis as :func:`nearest_fill` does."""
    hours = np.arange(values.shape[1])[None, :, None]
    known = ~np.isnan(values)
    before = np.maximum.accumulate(np.where(known, hours, 0), axis=1)
    after = np.minimum.accumulate(np.where(known, hours, len(hours[0]) - 1)[:, ::-1], axis=1)[:, ::-1]
    # At an edge, the place found may itself hold NaN.
    earlier, later = np.take_along_axis(values, before, axis=1), np.take_along_axis(values, after, axis=1)
    one = np.where(np.isnan(earlier), later, earlier)
    return np.where(known, values, np.where(np.isnan(earlier) | np.isnan(later), one, (earlier + later) / 2))


def filled_hours(rows: DataFrame, series: DataFrame, keys: Sequence[str], window: tuple[int, int], columns: Sequence[str]) -> DataFrame:
    """Every series on each hour of its window, with the gaps of each column filled from the nearest hours.

    ``series`` lists the integer ``keys`` of all series with ``day_start``; ``window`` is the first and last hour from there.  Of
    several ``rows`` for one hour, the first in source order counts; rows beyond the window or the listed series don't.
    The rows are shuffled and sorted once.  Each task then lays whole series out as arrays and fills both directions in one pass.
    """
    first, last = window
    size = last - first + 1

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, number in whole_series(batches, keys):
            heads = np.flatnonzero(np.diff(number, prepend=-1))
            start = table["day_start"].cast(pa.int64()).fill_null(-1).to_numpy()
            listed = start[heads] != -1  # the row that lists a series comes first
            opening = start[heads] + first * HOUR
            time = table["datetime"].cast(pa.int64()).fill_null(-1).to_numpy()
            slot, rest = np.divmod(time - opening[number], HOUR)
            fits = np.flatnonzero((start == -1) & listed[number] & (rest == 0) & (slot >= 0) & (slot < size))
            place = number[fits] * size + slot[fits]
            once = np.diff(place, prepend=-1) != 0
            values = np.full((len(heads) * size, len(columns)), np.nan)
            values[place[once]] = np.column_stack([table[c].to_numpy() for c in columns])[fits[once]]
            values = nearest_of(values.reshape(len(heads), size, -1))[listed].reshape(-1, len(columns))
            times = (opening[listed][:, None] + np.arange(size) * HOUR).ravel()
            out = {k: pa.array(np.repeat(table[k].to_numpy()[heads[listed]], size), pa.int32()) for k in keys}
            out["datetime"] = pa.array(times).cast(pa.timestamp("us"))
            yield pa.record_batch(out | {c: pa.array(values[:, i], from_pandas=True) for i, c in enumerate(columns)})

    given = rows.select(*keys, "datetime", *ORDER, *(F.col(c).cast("double").alias(c) for c in columns))
    together = series.select(*keys, "day_start").unionByName(given, allowMissingColumns=True).repartition(*keys)
    ordered = together.sortWithinPartitions(*keys, F.desc_nulls_last("day_start"), "datetime", *ORDER)
    kinds = [*(f"{k} int" for k in keys), "datetime timestamp_ntz", *(f"`{c}` double" for c in columns)]
    filled = ordered.select(*keys, "day_start", "datetime", *columns).mapInArrow(fill, ", ".join(kinds))
    return filled.select(keys[0], "datetime", *keys[1:], *columns)


def fill_from_donor(
    df: DataFrame,
    entity: str,
    receiver,
    donor,
    match: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Null values of the receiver entity take the donor's value at the same match keys.

    Only the receiver changes; the donor and other entities are left as they
    are.  The donor value is looked up with a window over ``match``, whose
    groups hold one row per entity.
    """
    w = Window.partitionBy(*match)
    is_recv = F.col(entity) == F.lit(receiver)
    out = []
    for c in df.columns:
        if c in columns:
            donor_val = F.max(F.when(F.col(entity) == F.lit(donor), F.col(c))).over(w)
            out.append(F.when(is_recv, F.coalesce(F.col(c), donor_val)).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return df.select(out)


def replace_from_donor_cells(
    df: DataFrame,
    pairs: Sequence[tuple[tuple[int, int], tuple[int, int]]],
    match: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Rows of faulty cells take each non-null value of their donor cell.

    ``pairs`` lists ``((lat, lon) faulty, (lat, lon) donor)``.  Only rows of
    faulty and donor cells take part in the join; all other rows pass
    through without a shuffle.  No row is added.
    """
    if not pairs:
        return df
    lat, lon = F.col("latitude"), F.col("longitude")

    def at(cells):
        cond = F.lit(False)
        for a, b in cells:
            cond = cond | ((lat == F.lit(a)) & (lon == F.lit(b)))
        return cond

    faulty_cells = [p[0] for p in pairs]
    faulty = df.where(at(faulty_cells))
    rest = df.where(~at(faulty_cells))
    donor_of_lat = F.lit(None).cast("int")
    donor_of_lon = F.lit(None).cast("int")
    for (fa, fb), (da, db) in reversed(list(pairs)):
        hit = (lat == F.lit(fa)) & (lon == F.lit(fb))
        donor_of_lat = F.when(hit, F.lit(da)).otherwise(donor_of_lat)
        donor_of_lon = F.when(hit, F.lit(db)).otherwise(donor_of_lon)
    faulty = faulty.withColumns({"_dlat": donor_of_lat, "_dlon": donor_of_lon})
    donors = df.where(at([p[1] for p in pairs])).select(
        *[F.col(k) for k in match],
        lat.alias("_dlat"),
        lon.alias("_dlon"),
        *[F.col(c).alias(f"_d_{c}") for c in columns],
    )
    joined = faulty.join(donors, [*match, "_dlat", "_dlon"], "left")
    fixed = joined.select(
        *[
            F.coalesce(F.col(f"_d_{c}"), F.col(c)).alias(c) if c in columns else F.col(c)
            for c in df.columns
        ]
    )
    return rest.unionByName(fixed)


def fill_defaults(df: DataFrame, defaults: dict[str, float]) -> DataFrame:
    """Replace nulls of the named columns with fixed values."""
    return df.fillna(defaults)

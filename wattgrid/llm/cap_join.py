"""Near-duplicate vectors by spherical-cap filters with structured random product codes.

Filters are directions on the sphere.  A direction joins one random code word from each of
``BLOCKS`` codebooks, one per block of dimensions of a randomly rotated vector, so a few hundred words
make millions of directions.  A vector is decoded to the list of its ``LIST`` best directions, whose
caps hold it; the level that they exceed adapts to the vector, so none is left without filters.
Close vectors share directions; several rotations make a miss at a cosine of 0.95 unlikely
(about one in a million).  Vectors under one filter are compared in tiles as 8-bit integers with an
exact error bound; what passes is settled in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattgrid.llm.common import stored, tiles, whole_groups
from wattgrid.llm.components import components

BLOCKS = 4
LIST = 10
ROTATIONS = 6
TILE = 1024


class ProductCode:
    """One rotation and its codebooks for vectors of ``dimension``; the same on every executor."""

    def __init__(self, dimension: int, words: int, rotation: int):
        rng = np.random.default_rng([dimension, words, rotation])
        width = -(-dimension // BLOCKS)
        turn, _ = np.linalg.qr(rng.normal(size=(width * BLOCKS, width * BLOCKS)))
        self.turn, self.words = turn[:dimension].astype(np.float32), words
        book = rng.normal(size=(BLOCKS, words, width))
        self.book = (book / np.linalg.norm(book, axis=2, keepdims=True)).astype(np.float32)

    def decode(self, unit: np.ndarray) -> np.ndarray:
        """The ``LIST`` directions with the largest inner product, per vector."""
        n, c = len(unit), self.words
        score = np.einsum("bcd,nbd->nbc", self.book, (unit @ self.turn).reshape(n, BLOCKS, -1))
        first = (score[:, 0, :, None] + score[:, 1, None, :]).reshape(n, -1)
        second = (score[:, 2, :, None] + score[:, 3, None, :]).reshape(n, -1)
        i, j = (np.argpartition(-x, LIST - 1, axis=1)[:, :LIST] for x in (first, second))
        both = (np.take_along_axis(first, i, 1)[:, :, None] + np.take_along_axis(second, j, 1)[:, None, :]).reshape(n, -1)
        best = np.argpartition(-both, LIST - 1, axis=1)[:, :LIST]
        return np.take_along_axis(i, best // LIST, 1) * (c * c) + np.take_along_axis(j, best % LIST, 1)


def _filters(words: int):
    codes: dict[tuple[int, int], ProductCode] = {}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, lengths = batch.column("vector").to_pylist(), np.array([len(v) for v in batch.column("vector").to_pylist()])
            for size in np.unique(lengths):
                for at in np.array_split(here := np.flatnonzero(lengths == size), len(here) // 500 + 1):
                    x = np.array([vectors[i] for i in at], dtype=np.float64)
                    unit = x / np.linalg.norm(x / np.abs(x).max(axis=1, keepdims=True), axis=1, keepdims=True) / np.abs(x).max(axis=1, keepdims=True)
                    step = np.abs(unit).max(axis=1, keepdims=True) / 127
                    small = np.rint(unit / step).astype(np.int8)
                    error = np.linalg.norm(unit - small * step, axis=1)
                    found = []
                    for r in range(ROTATIONS):
                        if (size, r) not in codes:
                            codes[size, r] = ProductCode(int(size), words, r)
                        found.append(codes[size, r].decode(unit.astype(np.float32)) * ROTATIONS + r)
                    filters = np.concatenate(found, axis=1).astype(np.int64) * 65_536 + size
                    row = np.repeat(np.arange(len(at)), filters.shape[1])
                    yield pa.record_batch(
                        {
                            "filter": pa.array(filters.ravel()),
                            "vec_id": batch.column("vec_id").take(pa.array(at[row])),
                            "small": pa.array([x.tobytes() for x in small], pa.binary()).take(pa.array(row)),
                            "step": pa.array(step.ravel()[row]),
                            "error": pa.array(error[row]),
                        }
                    )

    return run


def _close(cosine: float):
    """Pairs in a tile whose cosine may reach the threshold, given the rounding errors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in whole_groups(batches, "tile"):
            ids, side, step, error = (table[c].to_numpy() for c in ("vec_id", "side", "step", "error"))
            small = table["small"].to_pylist()
            pairs = [np.zeros((2, 0), np.int64)]
            for a, b in zip(cuts, [*cuts[1:], table.num_rows]):
                if b - a < 2:
                    continue
                x = np.frombuffer(b"".join(small[a:b]), np.int8).reshape(b - a, -1) * step[a:b, None].astype(np.float32)
                left, right = np.flatnonzero(side[a:b] <= 1), np.flatnonzero(side[a:b] >= 1)
                bound = cosine - 1e-5 - (error[a:b][left] * 1.01)[:, None] - (error[a:b][right] * 1.01)[None, :]
                i, j = np.nonzero(x[left] @ x[right].T >= bound)
                i, j = ids[a:b][left[i]], ids[a:b][right[j]]
                pairs.append(np.stack([np.maximum(i, j), np.minimum(i, j)])[:, i != j])
            a, b = np.unique(np.concatenate(pairs, axis=1), axis=1)
            yield pa.record_batch({"a": pa.array(a), "b": pa.array(b)})

    return run


def _exact(cosine: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (batch.column(c) for c in ("x", "y"))
            starts = x.offsets.to_numpy()[:-1] - x.offsets[0].as_py()
            x, y = x.flatten().to_numpy().astype(np.float64), y.flatten().to_numpy().astype(np.float64)
            if len(starts):
                dot, xx, yy = (np.add.reduceat(v, starts) for v in (x * y, x * x, y * y))
                batch = batch.filter(pa.array(dot / np.sqrt(xx) / np.sqrt(yy) >= cosine))
            yield batch.select(["a", "b"])

    return run


def linked_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Link vectors whose cosine is ``cosine`` or more.

    ``vectors`` needs ``vec_id`` (unique) and ``embedding`` (an array of numbers).  One row per vector:
    ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (the smallest ``vec_id`` reachable
    over links, itself included) and ``kept`` (whether that is the vector itself).  Null, empty and zero vectors
    and those with null or non-finite components link with nothing, nor do vectors of different lengths.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    # A length that over- or underflows when squared would leave no cosine.
    length = "aggregate(vector, 0D, (s, x) -> s + x * x)"
    usable = rows.where(f"vector IS NOT NULL AND size(vector) > 0 AND {length} > 0 AND {length} < double('infinity')")
    usable = usable.withColumn("vector", F.transform("vector", lambda x: x + F.lit(0.0)))  # one sign of zero
    classes = stored(usable.groupBy("vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "vector_classes")
    words = max(16, min(256, int((100 * classes.count()) ** (1 / BLOCKS)) + 1))

    filtered = classes.select("vec_id", "vector").mapInArrow(_filters(words), "filter long, vec_id long, small binary, step double, error double")
    filtered = stored(filtered, "vector_filters")
    dealt = tiles(filtered, "filter", "vec_id", TILE).drop("filter").repartition("tile").sortWithinPartitions("tile")
    pairs = dealt.mapInArrow(_close(cosine), "a long, b long").distinct()
    ends = classes.select("vec_id", "vector")
    both = pairs.join(ends.toDF("a", "x"), "a").join(ends.toDF("b", "y"), "b").select("a", "b", "x", "y")
    links = stored(both.mapInArrow(_exact(cosine), "a long, b long"), "vector_links")

    sizes = classes.select("vec_id", "copies")
    ways = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    degree = ways.join(sizes.withColumnRenamed("vec_id", "b"), "b").groupBy(F.col("a").alias("vec_id")).agg(F.sum("copies").alias("others"))
    joined = sizes.join(degree, "vec_id", "left").join(components(links).withColumnRenamed("node", "vec_id"), "vec_id", "left")
    told = classes.select("vec_id", "vector").join(joined, "vec_id").where("copies > 1 OR others IS NOT NULL").select(
        "vector", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")
    )
    linked = usable.join(told, "vector").select("vec_id", "n_links", "component_id")
    return (
        rows.select("vec_id").join(linked, "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )

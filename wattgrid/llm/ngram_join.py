"""Exact Jaccard join of documents on word n-grams, with size bands and bitmap bounds.

1. Each text becomes a set of n-gram hashes with a 1,024-bit parity bitmap.  Equal sets share
   one id and are joined as one class.
2. Size bands bound how much two similar sets can differ: sets of sizes ``a`` and ``b`` at
   similarity ``t`` differ in at most ``(1-t)/(1+t) * (a+b)`` n-grams.  N-grams are dealt by hash
   into more parts than that, so a similar pair agrees in whole parts, and the parts' hashes
   are join keys.  Small sets use all parts, which cannot miss a pair.  Larger ones use ``KEYS``
   parts out of one and a half times the bound; a pair at the threshold then misses all of them with a
   probability below 1e-10, whatever the texts.
3. Sets with an equal key are first compared with the smallest of them.  Where a key still spans
   several components, its members meet in tiles, each with those of other components.  A tile holds two runs of at most
   about ``TILE`` members, so no task holds a whole group.
4. The differing bits of two bitmaps bound the overlap from above.  Pairs that the bound allows are
   settled by intersecting their sorted n-gram arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattgrid.llm.common import slices, stored, tiles, whole_groups
from wattgrid.llm.components import components
from wattgrid.llm.words import mix, shingle_hashes, word_hashes

BITS = 1024
KEYS = 40
TILE = 2048


@dataclass(frozen=True)
class Bands:
    """Size bands in which partners of a set lie in its own band or the next."""

    low: np.ndarray  # smallest size of each band
    differ: np.ndarray  # most n-grams in which a pair can differ, its smaller set in this band
    parts: np.ndarray

    @staticmethod
    def of(similarity: Fraction, largest: int) -> "Bands":
        low, differ = [1], []
        while low[-1] <= largest:
            after = int(low[-1] / similarity) + 1
            smaller = after - 1
            differ.append(int((1 - similarity) / (1 + similarity) * (smaller + int(smaller / similarity))))
            low.append(after)
        d = np.array(differ, dtype=np.int64)
        return Bands(np.array(low), d, np.where(d < KEYS - 3, d + 3, d * 3 // 2))


def _sets(batch: pa.RecordBatch, n: int) -> list[np.ndarray]:
    """The sorted distinct n-gram hashes of each text."""
    hashes, starts = shingle_hashes(*word_hashes(batch.column("text")), n)
    return [np.unique(hashes[starts[i] : starts[i + 1]]) for i in range(batch.num_rows)]


def _set_id(grams: np.ndarray) -> int:
    twice = mix(grams ^ np.uint64(0xA5A5A5A5A5A5A5A5))
    both = np.array([np.add.reduce(twice) + np.uint64(len(grams))], dtype=np.uint64)
    return int(mix(both ^ (np.bitwise_xor.reduce(grams) if len(grams) else np.uint64(0))).view(np.int64)[0])


def _bitmap(grams: np.ndarray) -> np.ndarray:
    odd = np.bincount((grams & np.uint64(BITS - 1)).astype(np.int64), minlength=BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _profile(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = _sets(part, n)
                yield pa.record_batch(
                    {
                        "doc_id": part.column("doc_id"),
                        "n_shingles": pa.array([len(g) for g in sets], pa.int64()),
                        "set_id": pa.array([_set_id(g) for g in sets], pa.int64()),
                        "bits": pa.array([_bitmap(g) for g in sets], pa.list_(pa.int64())),
                    }
                )

    return run


def _part_keys(grams: np.ndarray, band: int, bands: Bands) -> np.ndarray:
    """Join keys of a set for pairs whose smaller member lies in ``band``."""
    parts, differ = int(bands.parts[band]), int(bands.differ[band])
    if not differ:  # only equal sets are similar, and those share one id already
        return np.zeros(0, np.uint64)
    part = ((grams >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
    used = min(parts, KEYS)
    if parts > KEYS:
        part, grams = part[: (n := int(np.searchsorted(part, KEYS)))], grams[:n]
    # The grams are sorted, so those of a part lie together.
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    there = part[starts]
    sums = np.add.reduceat(mix(grams), starts) if len(starts) else np.zeros(0, np.uint64)
    if parts <= KEYS and parts - len(there) >= parts - differ:
        # So many empty parts that a pair might agree in nothing else.
        empty = np.setdiff1d(np.arange(used), there)
        there, sums = np.concatenate([there, empty]), np.concatenate([sums, np.zeros(len(empty), np.uint64)])
    return mix(sums * np.uint64(3) + there.astype(np.uint64) + np.uint64(band << 32))


def _keys(n: int, similarity: Fraction, largest: int):
    """Rows (key, node, via): via is set where an earlier row of the same slice stands for the key."""
    bands = Bands.of(similarity, largest)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                keys, nodes, seen = [], [], set()
                for grams in _sets(part, n):
                    node = _set_id(grams)
                    if len(grams) == 0 or node in seen:
                        continue
                    seen.add(node)
                    band = int(np.searchsorted(bands.low, len(grams), side="right")) - 1
                    own = [_part_keys(grams, b, bands) for b in (band, band - 1) if b >= 0]
                    keys += own
                    nodes.append(np.full(sum(map(len, own)), node, dtype=np.int64))
                if not keys:
                    continue
                key, node = np.concatenate(keys).view(np.int64), np.concatenate(nodes)
                order = np.lexsort((node, key))
                key, node = key[order], node[order]
                head = np.flatnonzero(np.diff(key, prepend=key[:1] - 1))
                first = np.repeat(node[head], np.diff(head, append=len(key)))
                yield pa.record_batch({"key": pa.array(key), "node": pa.array(node), "via": pa.array(first, mask=first == node)})

    return run


def _grams(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.record_batch({"doc_id": part.column("doc_id"), "grams": pa.array([g.tobytes() for g in _sets(part, n)], pa.binary())})

    return run


def _similar(similarity: Fraction):
    """Keep the pairs whose sorted n-gram arrays intersect enough."""
    p, q = similarity.numerator, similarity.denominator

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.concatenate([x, y])
                both.sort()
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(q * shared >= p * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _may_link(similarity: Fraction) -> str:
    """Whether sizes (n, m) and bitmaps (p, q as arrays of longs) leave room for the threshold."""
    s, u = similarity.numerator, similarity.denominator
    differ = "aggregate(zip_with(p, q, (x, y) -> bit_count(x ^ y)), 0, (s, v) -> s + v)"
    return f"{u} * least(n, m) >= {s} * greatest(n, m) AND {u} * (n + m - {differ}) >= {s} * (n + m + {differ})"


def _tiles(similarity: Fraction, nearest: bool):
    """Compare the two runs of each tile by component, size and bitmap, all at once.

    With ``nearest``, each member gives only its closest partner.
    """
    s, u = similarity.numerator, similarity.denominator

    def compare(rows: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        left, right = np.flatnonzero(rows["side"] <= 1), np.flatnonzero(rows["side"] >= 1)
        n, m = rows["n"][left][:, None], rows["n"][right][None, :]
        bits = rows["bits"]
        differ = np.zeros((len(left), len(right)), dtype=np.int32)
        for word in range(bits.shape[1]):
            differ += np.bitwise_count(bits[left, word][:, None] ^ bits[right, word][None, :])
        ok = (rows["component"][left][:, None] != rows["component"][right][None, :]) & (u * (n + m - differ) >= s * (n + m + differ))
        if nearest and len(right):
            i = np.flatnonzero(ok.any(axis=1))
            j = np.where(ok[i], differ[i], BITS + 1).argmin(axis=1)
        else:
            i, j = np.nonzero(ok)
        return rows["doc"][left[i]], rows["doc"][right[j]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in whole_groups(batches, "tile"):
            columns = {c: table[c].to_numpy() for c in ("side", "n", "component", "doc")}
            columns["bits"] = table["bits"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(table.num_rows, -1)
            found = [compare({k: v[a:b] for k, v in columns.items()}) for a, b in zip(cuts, [*cuts[1:], table.num_rows])]
            a, b = (np.concatenate(x) for x in zip(*found, strict=True))
            a, b = np.unique(np.stack([np.maximum(a, b), np.minimum(a, b)]), axis=1)
            yield pa.record_batch({"a": pa.array(a), "b": pa.array(b)})

    return run


def similar_documents(docs: DataFrame, n: int = 5, similarity: Fraction = Fraction(4, 5)) -> DataFrame:
    """Join documents whose sets of word ``n``-grams have a Jaccard similarity of ``similarity`` or more.

    ``docs`` needs ``doc_id`` (unique) and ``text``; other columns are ignored.  Returns per document:
    ``doc_id``, ``n_shingles`` (size of its set) and ``component_id`` (the smallest ``doc_id``
    reachable over links, itself included).  A text with fewer than ``n`` words has its whole word
    sequence as only n-gram.  Null, empty and blank texts have an empty set and link with nothing.
    """
    docs = docs.select("doc_id", "text")
    profiles = stored(docs.mapInArrow(_profile(n), "doc_id long, n_shingles long, set_id long, bits array<long>"), "ngram_profiles")
    sets = profiles.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("doc"), F.count("*").alias("copies"), F.first("n_shingles").alias("n"), F.first("bits").alias("bits")
    )
    sets = stored(sets, "ngram_sets")
    largest = sets.agg(F.max("n")).first()[0] or 1

    keys = docs.mapInArrow(_keys(n, similarity, largest), "key long, node long, via long")
    # Rows that a slice has already tied to an earlier one form groups of their own.
    keys.createOrReplaceTempView("ngram_keys")
    shared = stored(
        docs.sparkSession.sql("""
            SELECT key, node, coalesce(via, low) AS near
            FROM (SELECT *, min(node) OVER (PARTITION BY key, via) AS low FROM ngram_keys)
            WHERE via IS NOT NULL OR node <> low"""),
        "ngram_candidates",
    )
    docs.sparkSession.catalog.dropTempView("ngram_keys")

    sized = sets.select("set_id", "doc", "n", F.col("bits").alias("p"))
    pairs = (
        shared.select("node", "near").distinct()
        .join(sized.withColumnRenamed("set_id", "node"), "node")
        .join(sized.select(F.col("set_id").alias("near"), F.col("doc").alias("other"), F.col("n").alias("m"), F.col("p").alias("q")), "near")
        .where(_may_link(similarity))
        .select(F.greatest("doc", "other").alias("a"), F.least("doc", "other").alias("b"))
        .distinct()
    )
    links = _verified(docs, pairs, n, similarity)
    joined = components(links)
    # Closest partners first: they join most of a large group, which leaves few pairs to the full comparison.
    for nearest in (True, False):
        more = _remaining(shared, sets, joined, similarity, nearest)
        if not more.isEmpty():
            links = links.unionAll(_verified(docs, more, n, similarity))
            joined = components(links)

    classes = (
        sets.join(joined.withColumnRenamed("node", "doc"), "doc", "left")
        .where("copies > 1 OR component IS NOT NULL")
        .select("set_id", F.coalesce("component", "doc").alias("component"))
    )
    return profiles.join(classes, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def _verified(docs: DataFrame, pairs: DataFrame, n: int, similarity: Fraction) -> DataFrame:
    """Of the pairs (a, b) of documents, those similar enough by their exact n-gram sets."""
    pairs = stored(pairs, "ngram_pairs")
    needed = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    grams = stored(docs.join(needed, "doc_id", "left_semi").mapInArrow(_grams(n), "doc_id long, grams binary"), "ngram_sorted")
    both = pairs.join(grams.select(F.col("doc_id").alias("a"), F.col("grams").alias("x")), "a").join(
        grams.select(F.col("doc_id").alias("b"), F.col("grams").alias("y")), "b"
    )
    return stored(both.select("a", "b", "x", "y").mapInArrow(_similar(similarity), "a long, b long"), "ngram_links")


def _remaining(shared: DataFrame, sets: DataFrame, joined: DataFrame, similarity: Fraction, nearest: bool) -> DataFrame:
    """Pairs that share a key, lie in different components and pass the bitmap bound.

    With ``nearest``, only each member's closest partner, under an eighth of the keys.
    """
    shared = shared.where("pmod(key, 8) = 0") if nearest else shared
    members = shared.select("key", F.explode(F.array("node", "near")).alias("set_id")).distinct()
    known = sets.join(joined.withColumnRenamed("node", "doc"), "doc", "left").withColumn("component", F.coalesce("component", "doc"))
    members = members.join(known.select("set_id", "component"), "set_id")
    open_keys = members.groupBy("key").agg(F.count("*").alias("members"), F.min("component").alias("lo"), F.max("component").alias("hi"))
    open_keys = open_keys.where("members > 2 AND lo <> hi").select("key")
    tiled = tiles(members.join(open_keys, "key").select("key", "set_id"), "key", "set_id", TILE)
    rows = tiled.join(known.select("set_id", "doc", "n", "bits", "component"), "set_id").drop("set_id", "key")
    found = rows.repartition("tile").sortWithinPartitions("tile").mapInArrow(_tiles(similarity, nearest), "a long, b long")
    return stored(found.where("a <> b").distinct(), "ngram_remaining")

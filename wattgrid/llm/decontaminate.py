"""Benchmark passages in documents, found with spaced seeds that tolerate changed words.

A seed is a fixed mask over consecutive words: the hash covers the masked words and ignores the
others.  Of any ``WINDOW`` aligned words with up to two changed, one mask of ``MASKS`` matches at some
place.  Shorter items have masks of four words: of any five words with one changed, one of
``SHORT_MASKS`` matches, and an item of up to 12 words that is similar enough holds five such words.  Document seeds pass a bit table of fixed size before they are joined with the benchmark's.
Each joined seed proposes an alignment of a document with an item, which is then checked word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattgrid.llm.common import bit_table, in_table, slices, stored
from wattgrid.llm.words import mix, word_hashes

#: Positions of the words that each mask looks at.
MASKS = ((0, 1, 2, 3, 4), (0, 1, 2, 3, 5))
#: The same for items of ``SHORTEST`` words or more, but fewer than ``WINDOW``.
SHORT_MASKS = ((0, 1, 2, 3), (0, 1, 2, 4), (0, 1, 3, 4), (0, 2, 3, 4))
WINDOW = 13
SHORTEST = 5
SIMILARITY = 0.8
TABLE_BITS = 24


def _seeds(words: np.ndarray, starts: np.ndarray, items: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every masked hash with the number of its text and its position there; of ``items``, only by the masks for their length."""
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    length = np.diff(starts)[text]
    place = np.arange(len(words)) - starts[text]
    keys, texts, places = [], [], []
    for number, mask in enumerate(MASKS + SHORT_MASKS):
        n = max(0, len(words) - mask[-1])
        key = np.full(n, number + 1, dtype=np.uint64)
        for step in mask:
            key = mix(key * np.uint64(3) + words[step : step + n])
        whole = text[:n] == text[mask[-1] : mask[-1] + n]
        if items:
            whole &= length[:n] >= WINDOW if mask in MASKS else (length[:n] >= SHORTEST) & (length[:n] < WINDOW)
        keys.append(key[whole])
        texts.append(text[:n][whole])
        places.append(place[:n][whole])
    return np.concatenate(keys), np.concatenate(texts), np.concatenate(places)


def _find(column: str, table=None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                keys, texts, places = _seeds(*word_hashes(rows.column("text")), items=table is None)
                if table is not None:
                    hit = in_table(table.value, keys)
                    keys, texts, places = keys[hit], texts[hit], places[hit]
                yield pa.record_batch({"key": pa.array(keys.view(np.int64)), column: rows.column(column).take(pa.array(texts)), "pos": pa.array(places, pa.int64())})

    return run


def _overlap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the alignments in which some window of words is similar enough, and say how far it reaches."""
    for batch in batches:
        for rows in slices(batch, "text"):
            docs, doc_starts = word_hashes(rows.column("text"))
            items, item_starts = word_hashes(rows.column("item_text"))
            out = []
            for i, shifts in enumerate(rows.column("shifts").to_pylist()):
                doc, item = docs[doc_starts[i] : doc_starts[i + 1]], items[item_starts[i] : item_starts[i + 1]]
                window = min(WINDOW, len(item))
                for shift in shifts:
                    first, last = max(0, -shift), min(len(item), len(doc) - shift)
                    if last - first < window:
                        continue
                    same = np.concatenate([[0], np.cumsum(item[first:last] == doc[first + shift : last + shift])])
                    alike = np.flatnonzero(same[window:] - same[:-window] >= SIMILARITY * window - 1e-9)
                    if len(alike):
                        a, b = int(alike[0]), int(alike[-1]) + window
                        out.append((i, first + a + shift, first + b + shift, int(same[b] - same[a])))
            at, start, stop, matching = zip(*out, strict=True) if out else ([], [], [], [])
            found = rows.select(["doc_id", "item_id"]).take(pa.array(at, pa.int64()))
            numbers = [pa.array(x, pa.int64()) for x in (start, stop, matching)]
            yield pa.RecordBatch.from_arrays([*found.columns, *numbers], names=["doc_id", "item_id", "start", "stop", "matching"])


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find documents that hold text of benchmark items, whole or with words changed.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``; other columns are ignored.  A
    document and an item overlap where, of ``WINDOW`` consecutive aligned words (all words of a shorter
    item), four fifths or more are equal.  One row per such pair: ``doc_id``, ``item_id``, ``start`` and
    ``stop`` (word positions in the document, ``stop`` excluded) and ``matching`` (equal words between them).
    Null and empty texts overlap with nothing, nor do items of fewer than five words.
    """
    docs = docs.select("doc_id", "text")
    items = benchmark.select("item_id", "text").where("item_id IS NOT NULL AND text IS NOT NULL").dropDuplicates()
    seeds = stored(items.mapInArrow(_find("item_id"), "key long, item_id long, pos long"), "benchmark_seeds")
    table = docs.sparkSession.sparkContext.broadcast(bit_table(seeds, "key", TABLE_BITS))
    hits = docs.mapInArrow(_find("doc_id", table), "key long, doc_id long, pos long")
    aligned = hits.join(seeds.select("key", "item_id", F.col("pos").alias("item_pos")), "key").select(
        "doc_id", "item_id", (F.col("pos") - F.col("item_pos")).alias("shift")
    )
    # A pair has no more alignments than both texts have words, and its texts are joined once for all of them.
    aligned = stored(aligned.groupBy("doc_id", "item_id").agg(F.collect_set("shift").alias("shifts")), "benchmark_alignments")
    texts = aligned.join(items.withColumnRenamed("text", "item_text"), "item_id").join(docs, "doc_id")
    found = texts.select("doc_id", "item_id", "shifts", "text", "item_text").mapInArrow(
        _overlap, "doc_id long, item_id long, start long, stop long, matching long"
    )
    return found.groupBy("doc_id", "item_id").agg(F.min("start").alias("start"), F.max("stop").alias("stop"), F.max("matching").alias("matching"))

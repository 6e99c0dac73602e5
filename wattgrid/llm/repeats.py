"""Repeated passages across documents, by a sparse suffix array over words.

1. Of every ``min_words`` consecutive words (a window), the run of ``GRAM`` words with the smallest hash is
   the anchor.  Equal windows have equal anchors at equal distances, so a window that occurs twice has an anchor that does.
2. Only suffixes that begin at an anchor are kept, about one in twenty words, each with the words around it.
   Anchors that occur once are left out by a bit table of fixed size; its false hits cost rows, not results.
3. The suffixes are sorted.  Neighbours are compared word by word, to the right in this order and to the left in the order of
   the words before the anchor.  Two places hold the same window if they agree far enough on both sides.
4. An anchor with more than ``PLACES`` places would load one task.  Its places are grouped by all their windows first, so
   copies count once; the windows of what is left are grouped by their hash.  Both are aggregates, combined before the shuffle.
5. Repeated windows that overlap or touch are joined to stretches.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattgrid.llm.common import bit_table, in_table, slices, stored, whole_groups
from wattgrid.llm.words import mix, word_hashes

GRAM = 8
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
TABLE_BITS = 26
#: Suffixes with one anchor that a task may hold at once.
PLACES = 1000
_PLACE = "key long, doc_id long, anchor int, first_start int, last_start int, before binary, after binary"
_REPEAT = "doc_id long, start int, stop int, first_doc_id long"
_STRETCH = "doc_id long, start long, stop long, first_doc_id long"


def _runs(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` words, joined from runs of 1, 2, 4 and so on."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    out, done, part, size = words[:0], 0, words, 1
    while True:
        if n & size:
            out = mix(out[: len(part) - done] * np.uint64(5) + part[done:]) if done else part
            done += size
        if done == n:
            return out
        part = mix(part[:-size] * np.uint64(5) + part[size:])
        size *= 2


def _smallest(values: np.ndarray, n: int) -> np.ndarray:
    """Where the smallest of every ``n`` consecutive values stands, the leftmost of equal ones."""

    def smaller(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.where(values[b] < values[a], b, a)

    at, span = np.arange(len(values)), 1
    while span * 2 <= n:
        at = smaller(at[:-span], at[span:])
        span *= 2
    return smaller(at[: len(at) - (n - span)], at[n - span :]) if span < n else at


def _each(batches: Iterator[pa.RecordBatch], min_words: int):
    """Per slice of rows: its words, where its texts start, and of all windows the start, text, place of the anchor and its hash."""
    for batch in batches:
        for rows in slices(batch, "text"):
            words, starts = word_hashes(rows.column("text"))
            if len(words) < min_words:
                continue
            text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
            at = np.flatnonzero(text[: len(text) - min_words + 1] == text[min_words - 1 :])
            grams = _runs(words, GRAM)
            anchors = _smallest(grams, min_words - GRAM + 1)[at]
            yield rows, words, starts, at, text[at], anchors, grams[anchors]


def _heads(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.zeros(0, np.int64)


def _keys(min_words: int):
    """Every anchor, once for each of its places."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for *_, anchors, keys in _each(batches, min_words):
            yield pa.record_batch({"key": pa.array(keys[_heads(anchors)].view(np.int64))})

    return run


def _places(min_words: int, again, many):
    """The suffixes at anchors that may occur again, but not too often for one task, with the words that their windows can reach."""
    side = min_words - GRAM

    def around(words: np.ndarray, places: np.ndarray) -> pa.Array:
        offsets = pa.py_buffer(np.arange(len(places) + 1, dtype=np.int32) * np.int32(4 * side))
        return pa.Array.from_buffers(pa.binary(), len(places), [None, offsets, pa.py_buffer(np.ascontiguousarray(words[places]))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps, edge = np.arange(side), np.zeros(side, np.uint32)
        for rows, words, starts, at, text, anchors, keys in _each(batches, min_words):
            heads = _heads(anchors)
            ends = np.append(heads[1:], len(at)) - 1
            kept = np.flatnonzero(in_table(again.value, keys[heads]) & ~in_table(many.value, keys[heads]))
            short = np.concatenate([edge, words.astype(np.uint32), edge])
            for i in range(0, len(kept), 10_000):
                first, last = heads[kept[i : i + 10_000]], ends[kept[i : i + 10_000]]
                anchor, begin = anchors[first], starts[text[first]]
                places = [pa.array((x - begin).astype(np.int32)) for x in (anchor, at[first], at[last])]
                before = around(short, (anchor + side - 1)[:, None] - steps)
                after = around(short, (anchor + side + GRAM)[:, None] + steps)
                yield pa.record_batch([pa.array(keys[first].view(np.int64)), rows.column("doc_id").take(pa.array(text[first])), *places, before, after], names=["key", "doc_id", "anchor", "first_start", "last_start", "before", "after"])

    return run


def _agreeing(words: np.ndarray, group: np.ndarray) -> np.ndarray:
    """How many leading words each row but the first shares with the row above; -1 in another group."""
    same = words[1:] == words[:-1]
    return np.where(group[1:] != group[:-1], -1, np.where(same.all(axis=1), words.shape[1], same.argmin(axis=1)))


def _extended(min_words: int):
    """Per suffix, the words of all its windows that an earlier place holds, with the first such document.

    The suffixes come sorted by anchor, then by the words after it.  Rows that agree in ``k`` words stand
    together in that order, so each row's run follows from comparing neighbours; likewise for the words before.
    """
    side = min_words - GRAM

    def matrix(column: pa.ChunkedArray) -> np.ndarray:
        return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, side)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in whole_groups(batches, "key"):
            sizes = np.diff(np.append(cuts, table.num_rows))
            table = table.filter(pa.array(np.repeat(sizes > 1, sizes)))
            n = table.num_rows
            if not n:
                continue
            group = np.repeat(np.arange(len(sizes)), sizes * (sizes > 1))
            doc, anchor, first_start, last_start = (table[c].to_numpy().astype(np.int64) for c in ("doc_id", "anchor", "first_start", "last_start"))
            before = matrix(table["before"])
            order = np.lexsort((before.view(f"S{4 * side}").ravel(), group))
            left, right = _agreeing(before[order], group[order]), _agreeing(matrix(table["after"]), group)
            by_place = np.lexsort((anchor, doc))
            start, stop, first_doc = np.zeros(n, np.int64), np.zeros(n, np.int64), doc.copy()
            for ahead in range(side + 1):  # words of the window before the anchor
                begin = anchor - ahead
                rows = by_place[((first_start <= begin) & (begin <= last_start))[by_place]]
                same_left = np.empty(n, np.int64)
                same_left[order] = np.append(0, np.cumsum(left < ahead))
                same_right = np.append(0, np.cumsum(right < side - ahead))
                _, earliest, number = np.unique(same_right[rows] * n + same_left[rows], return_index=True, return_inverse=True)
                source = rows[earliest][number]
                rows, source = rows[rows != source], source[rows != source]
                # All windows of a suffix hold its anchor, so together they are one stretch.
                stop[rows] = np.where(stop[rows] == 0, begin[rows] + min_words, stop[rows])
                start[rows] = begin[rows]
                first_doc[rows] = np.minimum(first_doc[rows], doc[source])
            found = stop > 0
            start, stop = (pa.array(x[found].astype(np.int32)) for x in (start, stop))
            yield pa.record_batch([pa.array(doc[found]), start, stop, pa.array(first_doc[found])], names=["doc_id", "start", "stop", "first_doc_id"])

    return run


def _windows(min_words: int, many):
    """The suffixes at anchors with many places, each with the hashes of its windows; ``start`` is where the first begins."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words, starts, at, text, anchors, keys in _each(batches, min_words):
            kept = in_table(many.value, keys)
            at, text, anchors = at[kept], text[kept], anchors[kept]
            heads = _heads(anchors)
            windows = pa.ListArray.from_arrays(pa.array(np.append(heads, len(at)), pa.int32()), pa.array(_runs(words, min_words)[at].view(np.int64)))
            start = pa.array((at - starts[text])[heads].astype(np.int32))
            yield pa.record_batch({"doc_id": rows.column("doc_id").take(pa.array(text[heads])), "start": start, "windows": windows})

    return run


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the repeats of each document, sorted by their start, where they overlap or touch."""
    names = ["doc_id", "start", "stop", "first_doc_id"]
    held = np.zeros((4, 0), np.int64)
    for batch in batches:
        rows = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in names])
        doc, start, stop, first = np.concatenate([held, rows], axis=1)
        if not len(doc):
            continue
        other = doc[1:] != doc[:-1]
        base = np.concatenate([[0], np.cumsum(other)]) << 32
        reach = np.maximum.accumulate(base + stop) - base  # the furthest stop so far in the document
        heads = np.concatenate([[0], np.flatnonzero(other | (start[1:] > reach[:-1])) + 1])
        ends = np.append(heads[1:], len(doc)) - 1
        joined = np.stack([doc[heads], start[heads], reach[ends], np.minimum.reduceat(first, heads)])
        held = joined[:, -1:]  # the last stretch may go on in the next batch
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in joined[:, :-1]], names=names)
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in held], names=names)


def repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Find all passages of ``min_words`` or more words that stand in more than one place.

    ``docs`` needs ``doc_id`` (unique) and ``text``; other columns are ignored.  One row per repeated
    stretch: ``doc_id``, ``start`` and ``stop`` (word positions, ``stop`` excluded) and ``first_doc_id``, the
    earliest document, maybe the same one, that holds ``min_words`` of its words in a row.  A stretch has every
    word of which ``min_words`` in a row stand at an earlier place, by document, then position; so the earliest
    place of a passage has no row.  Words are runs of visible characters with A-Z in lower case.  Null and
    short texts have no rows.  ``min_words`` must be over ``GRAM``.
    """
    if min_words <= GRAM:
        raise ValueError(f"min_words must be over {GRAM}")
    spark, docs = docs.sparkSession, docs.select("doc_id", "text")
    anchors = stored(docs.mapInArrow(_keys(min_words), "key long").groupBy("key").count().where("count > 1"), "anchors")
    again = spark.sparkContext.broadcast(bit_table(anchors, "key", TABLE_BITS))
    many = bit_table(anchors.where(F.col("count") > PLACES), "key", TABLE_BITS)
    any_has_many, many = many.any(), spark.sparkContext.broadcast(many)

    suffixes = docs.mapInArrow(_places(min_words, again, many), _PLACE).repartition("key").sortWithinPartitions("key", "after")
    repeats = suffixes.mapInArrow(_extended(min_words), _REPEAT)
    if any_has_many:
        repeats = repeats.unionAll(_equal_windows(docs, min_words, many))
    return repeats.repartition("doc_id").sortWithinPartitions("doc_id", "start").mapInArrow(_stretches, _STRETCH)


def _equal_windows(docs: DataFrame, min_words: int, many) -> DataFrame:
    """The words of repeated windows at anchors with many places, as one row per place."""
    places = docs.mapInArrow(_windows(min_words, many), "doc_id long, start int, windows array<long>")
    places = stored(places.withColumn("reach", F.xxhash64("windows")), "crowded_places")
    # Of places with the same windows throughout, all but the first are copies, and only the first is compared with others.
    firsts = stored(places.groupBy("reach").agg(F.min(F.struct("doc_id", "start")).alias("place"), F.first("windows").alias("windows")), "distinct_places")
    windows = firsts.select("reach", "place.doc_id", "place.start", F.posexplode("windows").alias("ahead", "window"))
    windows = windows.withColumn("own", F.struct("doc_id", (F.col("start") + F.col("ahead")).alias("start")))
    # Written tables on both sides let adaptive execution split the joins where many places share a key.
    earliest = windows.groupBy("window").agg(F.min("own").alias("earliest"), F.count("*").alias("places")).where("places > 1")
    earliest = stored(earliest.drop("places"), "repeated_windows")
    repeated = F.when(F.col("earliest") != F.col("own"), F.col("ahead"))
    shared = windows.join(earliest, "window").groupBy("reach").agg(
        F.min("earliest.doc_id").alias("first_doc_id"), F.min(repeated).alias("low"), F.max(repeated).alias("high")
    )
    known = firsts.select("reach", "place").join(shared, "reach", "left")
    known = stored(known.withColumn("first_doc_id", F.least("place.doc_id", "first_doc_id")), "distinct_repeats")
    copy = (F.col("doc_id") != F.col("place.doc_id")) | (F.col("start") != F.col("place.start"))
    low, high = F.when(copy, 0).otherwise(F.col("low")), F.when(copy, F.col("last")).otherwise(F.col("high"))
    found = places.select("reach", "doc_id", "start", (F.size("windows") - 1).alias("last")).join(known, "reach")
    return found.select("doc_id", (F.col("start") + low).alias("start"), (F.col("start") + high + min_words).alias("stop"), "first_doc_id").where("start IS NOT NULL")


def cut_passages(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the word ranges ``start`` to ``stop`` of ``spans`` from the texts of ``docs``, with the white space after them.

    Documents without a range stay as they are.  One whose words are all removed keeps an empty text.
    """
    # A document has at most one range per min_words of its own words.
    per_doc = spans.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("_cuts"))
    columns = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, cuts in zip(batch.column("text").to_pylist(), batch.column("_cuts").to_pylist(), strict=True):
                if cuts:
                    places = [m.start() for m in _WORD.finditer(text)] + [len(text)]
                    ends = [0, *(places[c["stop"]] for c in cuts)]
                    starts = [*(places[c["start"]] for c in cuts), len(text)]
                    text = "".join(text[a:b] for a, b in zip(ends, starts, strict=True))
                texts.append(text)
            arrays = [pa.array(texts, pa.string()) if c == "text" else batch.column(c) for c in columns]
            yield pa.RecordBatch.from_arrays(arrays, names=columns)

    return docs.join(per_doc, "doc_id", "left").select(*columns, "_cuts").mapInArrow(run, docs.schema)

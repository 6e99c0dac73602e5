"""Spelling variants: words one character apart, grouped under their most frequent form.

Of two words one error apart, either the first or the last half of the shorter one stands unchanged in both.
Every word is therefore dealt once by each half, and words with a half in common meet in one task.
There a bidirectional index finds the pairs: one FM-index over the words and one over the words read backwards.
A search starts at a word's edge, matches the common half exactly and goes on across the other half with
one error.  All searches run side by side; each holds an interval of ranks among the sorted suffixes.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattgrid.llm.common import slices, stored, tiles, whole_groups

#: Distinct words counted in a task before their counts are passed on.
COUNTED = 200_000
#: Words with one half in common that are indexed together; more are dealt to several tasks.
INDEXED = 50_000
SEARCHES = 5_000


def word_counts(docs: DataFrame, least_length: int = 5) -> DataFrame:
    """How often each word of ``least_length`` characters or more stands in the whole ``text`` of all rows: ``word``, ``n``.

    A word is a run of Latin letters (``A-Z``, ``a-z`` and U+00C0 to U+00FF), with ``A-Z`` in lower case.
    """
    words = re.compile(rb"[a-z\xC0-\xFF]{%d,}" % least_length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()

        def counts() -> pa.RecordBatch:
            names = [w.decode("latin-1") for w in found]
            return pa.record_batch({"word": pa.array(names, pa.string()), "n": pa.array(found.values(), pa.int64())})

        for batch in batches:
            for rows in slices(batch, "text"):
                for text in rows.column("text").to_pylist():
                    # One byte a character; others can't be part of a word.
                    found.update(words.findall((text or "").encode("latin-1", "replace").lower()))
                if len(found) > COUNTED:
                    yield counts()
                    found.clear()
        yield counts()

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class _Index:
    """FM-index over words that each end with a mark, the byte 0.  Symbols are read from a word's end to its start."""

    def __init__(self, words: list[str]):
        text = np.frombuffer(("\0".join(words) + "\0").encode("latin-1"), np.uint8)
        self.ends = np.flatnonzero(text == 0)
        sizes = np.diff(self.ends, prepend=-1)
        self.lengths = sizes - 1
        place, last, size = np.arange(len(text)), np.repeat(self.ends, sizes), len(text)
        # Suffixes up to their mark, sorted by doubling the length that is compared; equal ones keep the order of the words.
        rank, kinds, step = text.astype(np.int64), 0, 1
        while True:
            later = np.where(place + step <= last, rank[np.minimum(place + step, last)] + 1, 0)
            seen, rank = np.unique(rank * (size + 256) + later, return_inverse=True)
            if len(seen) == kinds:
                break
            kinds, step = len(seen), step * 2
        order = np.argsort(rank, kind="stable")
        self.text, self.size = text, size
        self.before = text[order - 1]
        self.symbols = np.unique(text[text > 0])
        self.keys = np.sort(self.before * np.int64(size) + place)
        self.owner = np.repeat(np.arange(len(words)), sizes)[order[self.before == 0]]

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranks of the suffixes that start with ``symbol`` and go on as those of the given ranks."""
        first = symbol * np.int64(self.size)
        return np.searchsorted(self.keys, first + low), np.searchsorted(self.keys, first + high)

    def branches(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every interval with each symbol that may stand before its suffixes, without the mark."""
        few = high - low <= len(self.symbols)
        state, width = np.flatnonzero(few), (high - low)[few]
        at = np.arange(width.sum()) - np.repeat(np.cumsum(width) - width - low[few], width)
        pairs = np.unique(np.repeat(state, width) * 256 + self.before[at])
        pairs = pairs[pairs % 256 > 0]
        many = (np.flatnonzero(~few)[:, None] * 256 + self.symbols).ravel()
        pairs = np.concatenate([pairs, many])
        return pairs // 256, pairs % 256

    def near(self, query: np.ndarray, exact: np.ndarray, longer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a word of ``query`` and one that differs by one error before the last ``exact`` characters.

        A ``longer`` word loses one character; others have one replaced or added.
        """
        size = self.lengths[query]
        low, high = np.zeros(len(query), np.int64), np.full(len(query), len(self.ends), np.int64)
        for t in range(exact.max(initial=0)):
            on = np.flatnonzero(t < exact)
            low[on], high[on] = self.extend(self.text[self.ends[query[on]] - 1 - t], low[on], high[on])
        # Searches without an error yet, and those with one: number of the query, place from the end, ranks.
        clean = np.stack([np.arange(len(query)), exact, low, high])
        wrong = np.zeros((4, 0), np.int64)
        found = []
        while clean.size or wrong.size:
            who, t, low, high = clean
            branch, symbol = self.branches(low, high)
            branch, symbol = branch[~longer[who[branch]]], symbol[~longer[who[branch]]]
            inner = t < size[who]
            expected = np.where(inner, self.text[self.ends[query[who]] - 1 - np.minimum(t, size[who] - 1)], 0)
            ranks = self.extend(symbol, low[branch], high[branch])
            other = inner[branch] & (symbol != expected[branch])
            new = [
                np.stack([who[branch], t[branch], *ranks]),
                np.stack([who[branch], t[branch] + 1, *ranks])[:, other],
                np.stack([who, t + 1, low, high])[:, inner & longer[who]],
            ]
            clean = self._on(clean[:, inner], query)
            wrong = np.concatenate([wrong, *new], axis=1)
            wrong = wrong[:, wrong[3] > wrong[2]]
            done = wrong[1] == size[wrong[0]]
            who, _, low, high = wrong[:, done]
            first, last = np.searchsorted(self.keys, low), np.searchsorted(self.keys, high)
            n = last - first
            found.append(np.repeat(who, n) * len(self.ends) + self.owner[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n - first, n)])
            wrong = self._on(wrong[:, ~done], query)
        pairs = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
        return query[pairs // len(self.ends)], pairs % len(self.ends)

    def _on(self, states: np.ndarray, query: np.ndarray) -> np.ndarray:
        """States moved on by the character that their query has next."""
        who, t, low, high = states
        low, high = self.extend(self.text[self.ends[query[who]] - 1 - t], low, high)
        return np.stack([who, t + 1, low, high])[:, high > low]


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of each row of a tile, as their number and the most frequent one."""
    for table, _ in whole_groups(batches, "block"):
        tile, side, half, short, n = (table[c].to_numpy() for c in ("tile", "side", "half", "short", "n"))
        words = table["word"].to_pylist()
        rank = np.empty(len(words), np.int64)
        rank[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
        for which in (0, 1):
            rows = np.flatnonzero(half == which)
            if not len(rows):
                continue
            # The common half comes last in the index that is searched.
            index = _Index([words[i] if which else words[i][::-1] for i in rows])
            m = short[rows].astype(np.int64)
            exact, longer = (m - m // 2 if which else m // 2), index.lengths > m
            order = np.argsort(index.lengths, kind="stable")
            for start in range(0, len(rows), SEARCHES):
                query = order[start : start + SEARCHES]
                a, b = (rows[x] for x in index.near(query, exact[query], longer[query]))
                fits = (tile[a] == tile[b]) & ((side[a] == 1) | (side[a] != side[b]))
                a, b = a[fits], b[fits]
                if which:  # with both halves in common, the pair is found by the first
                    apart = np.array([words[i][: short[i] // 2] != words[j][: short[i] // 2] for i, j in zip(a, b, strict=True)], bool)
                    a, b = a[apart], b[apart]
                best = np.lexsort([rank[b], -n[b], a])
                a, b = a[best], b[best]
                asked, first, count = np.unique(a, return_index=True, return_counts=True)
                yield pa.record_batch(
                    {
                        "word": pa.array([words[i] for i in asked], pa.string()),
                        "n_near": pa.array(count, pa.int64()),
                        "near": pa.array([words[i] for i in b[first]], pa.string()),
                        "near_n": pa.array(n[b[first]], pa.int64()),
                    }
                )


def near_words(words: DataFrame) -> DataFrame:
    """For each of the distinct words of ``words`` (``word``, ``n``) that has one: ``n_near``, and ``near`` with ``near_n``, the most frequent.

    Two words are near if one inserted, deleted or replaced character separates them.  Of equally frequent ones, the first by name counts.
    """
    size = F.length("word")
    sizes = words.withColumn("short", F.explode(F.array(size, size - 1))).where("short > 1")
    dealt = sizes.withColumn("half", F.explode(F.array(F.lit(0), F.lit(1))))
    part = F.expr("CASE WHEN half = 0 THEN left(word, short DIV 2) ELSE right(word, short - short DIV 2) END")
    tiled = tiles(dealt.withColumn("key", F.xxhash64("half", "short", part)), "key", "word", INDEXED)
    # Tiles are mostly small, so many share an index.
    blocks = F.greatest(F.lit(1), F.ceil(F.lit(words.count() * 4 / INDEXED))).cast("int")
    blocked = tiled.withColumn("block", F.pmod("tile", blocks).cast("int")).repartition("block").sortWithinPartitions("block")
    found = blocked.select("block", "tile", "side", "half", "short", "word", "n").mapInArrow(_search, "word string, n_near long, near string, near_n long")
    best = F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), "near")).alias("_best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", "_best.*")


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word that is reached from one to its ``form`` and on; each round doubles the steps."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "spelling_roots")
    while True:
        later = roots.select(F.col("word").alias("root"), F.col("root").alias("_later"))
        moved = stored(roots.join(later, "root", "left").select("word", F.coalesce("_later", "root").alias("root"), F.col("_later").isNotNull().alias("moved")), "spelling_roots")
        if moved.where("moved").isEmpty():
            return moved.drop("moved")
        roots = moved.drop("moved")


def spelling_variants(docs: DataFrame, least_length: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """Group the words of all texts by spelling: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    ``docs`` needs ``text``; null and empty texts have no words, and repeated rows count again.  Of the words that :func:`word_counts` finds,
    those with ``least_count`` places or more take part.  A word's ``form`` is its most frequent near word (see :func:`near_words`) if that has
    ``ratio`` times its places, else null; ``ratio`` must be above 1.  ``root`` is the last word reached by going from form to form.
    """
    words = stored(word_counts(docs, least_length).where(F.col("n") >= least_count), "spelling_words")
    near = stored(words.join(near_words(words), "word", "left"), "spelling_near")
    takes = F.col("near_n") >= ratio * F.col("n")
    formed = near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(takes, F.col("near")).alias("form"), F.when(takes, F.col("near_n")).alias("form_n"))
    roots = _roots(formed.where("form IS NOT NULL"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

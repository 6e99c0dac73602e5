"""Language identification by prediction by partial matching over bytes.

Per language, a tree of byte contexts of up to three bytes counts what follows each context.
After training the counts are frozen: a byte costs its probability after the longest known context,
or that context's escape probability and then the cost in the next shorter one, down to all 256
bytes alike.  A text's code length in a language is the sum over its bytes; the shortest wins.

Frozen statistics make each cost a function of the context and the byte alone.  All costs are
therefore worked out once, into a table of contexts by bytes by languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattgrid.llm.common import slices, unused

UNKNOWN = "und"
#: Bytes worked on at a time, within long texts too.
PIECE = 256 << 10


@dataclass
class LanguageModel:
    """Frozen code lengths ``bits[context * symbols + symbol, language]`` of every byte after every known context."""

    languages: list[str]
    symbol: np.ndarray  # of each byte; bytes never seen share the last one
    twos: np.ndarray  # known contexts of two bytes
    threes: np.ndarray
    bits: np.ndarray

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_context"}

    @cached_property
    def _context(self) -> np.ndarray:
        """For any three bytes, the number of the longest known context that they end in."""
        longest = np.tile(np.arange(256, dtype=np.int16), 1 << 16).reshape(256, 1 << 16)
        longest[:, self.twos] = 256 + np.arange(len(self.twos), dtype=np.int16)
        longest = longest.reshape(-1)
        longest[self.threes] = 256 + len(self.twos) + np.arange(len(self.threes), dtype=np.int16)
        return longest

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Bits of each text in each language, one row per text; nulls count as empty."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        out = np.zeros((len(texts), len(self.languages)))
        if not len(texts) or ends[-1] == ends[0] or not self.languages:
            return out
        data = np.frombuffer(texts.buffers()[2], np.uint8)[ends[0] : ends[-1]]
        filled = np.flatnonzero(np.diff(ends))
        starts = (ends - ends[0])[filled]
        for low in range(0, len(data), PIECE):
            high = min(len(data), low + PIECE)
            # Each text is read as if line breaks came before it.
            window = np.full(high - low + 3, 10, np.uint8)
            window[3 - min(3, low) :] = data[low - min(3, low) : high]
            first, last = np.searchsorted(starts, low, "right") - 1, np.searchsorted(starts, high)
            near = starts[max(0, first - 2) : last] - low
            context = np.zeros(high - low, np.int32)
            for k in (3, 2, 1):
                earlier = window[3 - k : len(window) - k].astype(np.int32)
                for at in (near + i for i in range(k)):
                    earlier[at[(at >= 0) & (at < high - low)]] = 10
                context = context << 8 | earlier
            cells = self._context[context].astype(np.int32) * (int(self.symbol.max()) + 1) + self.symbol[data[low:high]]
            cuts = np.maximum(starts[first:last] - low, 0)
            out[filled[first:last]] += np.add.reduceat(self.bits[cells], cuts, axis=0, dtype=np.float64)
        return out


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each run of four bytes per language."""
    for batch in batches:
        for rows in slices(batch, "text"):
            for lang, texts in rows.to_pandas().groupby("lang")["text"]:
                whole = np.frombuffer("\n\n\n".join(["", *texts]).encode(), np.uint8)
                for low in range(0, len(whole) - 3, PIECE):
                    data = whole[low : low + PIECE + 3].astype(np.int64)
                    grams, n = np.unique(data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:], return_counts=True)
                    yield pa.record_batch({"lang": pa.array([lang] * len(grams), pa.string()), "gram": pa.array(grams), "n": pa.array(n, pa.int64())})


def _frozen(counts: pd.DataFrame, contexts: tuple[int, int]) -> LanguageModel:
    """Work out every cost from the counts of runs of four bytes."""
    if counts.empty:
        return LanguageModel([], np.zeros(256, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, 0), np.float32))
    languages = sorted(counts["lang"].unique())
    lang = counts["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(dtype=np.int64)
    gram, n = counts["gram"].to_numpy(dtype=np.int64), counts["n"].to_numpy(dtype=float)
    seen = np.unique(gram & 255)
    symbol = np.full(256, len(seen), np.int32)
    symbol[seen] = np.arange(len(seen))
    last = symbol[gram & 255]

    def after(context: np.ndarray, known: np.ndarray) -> np.ndarray:
        """Counts by known context, symbol and language."""
        out = np.zeros((len(known), len(seen) + 1, len(languages)))
        at = np.minimum(np.searchsorted(known, context), len(known) - 1)
        ok = known[at] == context
        np.add.at(out, (at[ok], last[ok], lang[ok]), n[ok])
        return out

    def extended(shorter: np.ndarray, found: np.ndarray) -> np.ndarray:
        """Costs in a longer context, from its counts and the costs in the next shorter one."""
        total, kinds = found.sum(axis=1, keepdims=True), (found > 0).sum(axis=1, keepdims=True)
        with np.errstate(divide="ignore", invalid="ignore"):
            escape = np.where(total > 0, -np.log2(kinds / (total + kinds)), 0.0)
            return np.where(found > 0, -np.log2(found / (total + kinds)), shorter + escape)

    def frequent(context: np.ndarray, most: int) -> np.ndarray:
        return np.sort(pd.Series(n).groupby(context).sum().nlargest(most).index.to_numpy())

    twos, threes = frequent(gram >> 8 & 0xFFFF, contexts[0]), frequent(gram >> 8, contexts[1])
    threes = threes[np.isin(threes & 0xFFFF, twos)]
    none = extended(np.float64(8.0), after(gram * 0, np.zeros(1, np.int64)))
    one = extended(none, after(gram >> 8 & 255, np.arange(256)))
    two = extended(one[twos & 255], after(gram >> 8 & 0xFFFF, twos))
    three = extended(two[np.searchsorted(twos, threes & 0xFFFF)], after(gram >> 8, threes))
    bits = np.concatenate([one, two, three]).astype(np.float32).reshape(-1, len(languages))
    return LanguageModel(languages, symbol, twos, threes, bits)


def fit(labelled: DataFrame, per_language: int = 2000, contexts: tuple[int, int] = (4000, 6000)) -> LanguageModel:
    """Learn from about ``per_language`` whole texts of each language, drawn by a hash of ``doc_id``.

    ``labelled`` needs ``doc_id``, ``text`` and ``lang``; rows with a null text or language are left out.
    Of the contexts of two and of three bytes, the ``contexts`` most frequent are kept; with the number of languages they
    bound the model's size.  Rarer ones are judged by the next shorter context.  Without any labelled text the model knows no language.
    """
    rows = labelled.select("doc_id", "text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return _frozen(pd.DataFrame(), contexts)
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, per_language / n)))
    drawn = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30))
    counts = drawn.select("text", "lang").mapInArrow(_counts, "lang string, gram long, n long")
    return _frozen(counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas(), contexts)


def predict(docs: DataFrame, model: LanguageModel, names: tuple[str, str, str] = ("lang_pred", "score", "bits_per_byte")) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``bits_per_byte`` to ``docs`` under ``names``, judging whole texts by their bytes alone.

    ``lang_pred`` is the language with the shortest code, ``score`` its posterior probability under equal
    priors, ``bits_per_byte`` its code length over the text's bytes.  A null text or one without any letter
    is ``und`` with score 0, as is every text if the model knows no language.  Columns of ``docs`` that have one of the names are
    replaced, others stay.  Each row is judged on its own, repeated ones alike; an empty table stays empty.
    """
    added = dict(zip(names, ("string", "double", "double"), strict=True))
    docs = docs.drop(*names)
    letters = unused("letters", docs)
    kept = docs.columns
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        languages = np.array([*model.languages, UNKNOWN], dtype=object)
        for batch in batches:
            for rows in slices(batch, "text"):
                bits = model.code_lengths(rows.column("text"))
                size = np.array([n or 0 for n in pc.binary_length(rows.column("text")).to_pylist()])
                known = rows.column(letters).to_numpy(zero_copy_only=False).astype(bool) & (bits.shape[1] > 0)
                best = np.where(known, bits.argmin(axis=1) if bits.shape[1] else 0, len(languages) - 1)
                low = bits.min(axis=1, initial=np.inf)
                odds = np.exp2(np.where(known, low, 0)[:, None] - bits).sum(axis=1) if bits.shape[1] else np.ones(len(size))
                columns = {c: rows.column(c) for c in kept}
                columns[names[0]] = pa.array(languages[best], pa.string())
                columns[names[1]] = pa.array(np.where(known, 1 / np.maximum(odds, 1), 0.0))
                columns[names[2]] = pa.array(np.where(known, low / np.maximum(size, 1), 0.0))
                yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    schema = T.StructType(list(docs.schema.fields))
    for name, kind in added.items():
        schema.add(name, kind)
    return docs.withColumn(letters, has_letter(F.col("text"))).mapInArrow(run, schema)


def has_letter(text: Column) -> Column:
    """Whether a text holds any letter; false for null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))

"""Fill-in-the-middle training texts, made and undone column by column.

Every text is cut into units, a word of ASCII letters or any other single character, and its units are
dealt to a prefix, a middle and a suffix.  A model then sees the middle last and learns to fill the gap.
All of it runs as Arrow kernels over a batch: units as a list array, flattened with the number of their
text, filtered by role, rebuilt as lists and joined.  Nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattgrid.llm.common import slices

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: A word, one ASCII character or one longer UTF-8 sequence.
_UNIT = rb"([A-Za-z]+|[\x00-\x40\x5B-\x60\x7B-\x7F]|[\xC0-\xFF][\x80-\xBF]*)"
#: No UTF-8 text holds this byte.
_END = b"\xff"
_RESULT = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


def _dealt(texts: pa.Array, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, list[pa.Array]]:
    """Number of units of each text, and its prefix, middle and suffix: ``a`` and ``b`` modulo one more give the two cuts."""
    # Every unit ends with the mark, so each list closes with an empty string, which changes no piece.
    units = pc.split_pattern(pc.replace_substring_regex(texts, _UNIT, rb"\1" + _END), _END)
    flat, parent = units.flatten(), units.value_parent_indices().to_numpy()
    sizes = units.value_lengths().to_numpy().astype(np.int64)
    cuts = np.sort([a % sizes, b % sizes], axis=0)
    bounds = np.stack([np.zeros_like(sizes), *cuts, sizes])
    ordinal = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    pieces = []
    for first, last in zip(bounds, bounds[1:]):
        members = flat.filter(pa.array((ordinal >= first[parent]) & (ordinal < last[parent])))
        ends = np.concatenate([[0], np.cumsum(last - first)]).astype(np.int32)
        pieces.append(pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), members), b""))
    return sizes - 1, pieces


def _transform(plain_share: int, suffix_first_share: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                texts = rows.column("text").cast(pa.binary())
                a, b, c, d = (rows.column(x).to_numpy() for x in "abcd")
                n, (prefix, middle, suffix) = _dealt(texts, a, b)
                plain = (n == 0) | (c % 100 >= 100 - plain_share)
                for mark in (PREFIX, SUFFIX, MIDDLE):
                    plain |= pc.match_substring(texts, mark).to_numpy(zero_copy_only=False)
                suffix_first = pa.array(d % 100 < suffix_first_share)
                order = [
                    pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, b""),
                    pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, b""),
                ]
                kept = pa.array(plain)
                lengths = [pc.if_else(kept, None, pc.utf8_length(x.cast(pa.string())).cast(pa.int64())) for x in (prefix, middle)]
                output = pc.if_else(kept, texts, pc.if_else(suffix_first, order[1], order[0]))
                form = pc.if_else(kept, "plain", pc.if_else(suffix_first, "spm", "psm"))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(n), form, *lengths, output.cast(pa.string())],
                    names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
                )

    return run


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_share: int = 10, suffix_first_share: int = 20) -> DataFrame:
    """One training text per row of ``docs``, which needs ``doc_id`` and ``text``; other columns are ignored.

    Returns ``doc_id``, ``n`` (units of the text), ``form``, ``prefix_chars`` and ``middle_chars`` (null for ``plain``) and
    ``output``.  ``psm`` is prefix, suffix, middle; ``spm`` suffix, prefix, middle, for ``suffix_first_share`` percent of the
    rest; each piece follows its mark.  ``plain_share`` percent of the texts stay as they are, as do empty ones and those
    that hold a mark.  A null text is empty.  Cuts and forms follow from ``seed`` and ``doc_id`` alone, so repeated rows
    give repeated results and an empty table an empty one.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    dice = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long").alias(x) for i, x in enumerate("abcd")]
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), *dice)
    return rows.mapInArrow(_transform(plain_share, suffix_first_share), _RESULT)


def restored(output: Column, form: Column) -> Column:
    """The original text, from an output and its form."""
    p, s, m = (x.decode() for x in (PREFIX, SUFFIX, MIDDLE))
    head = F.substring_index(output, m, 1)
    middle = F.substring(output, F.length(head) + 4, F.length(output))
    first = F.when(form == "psm", F.substring_index(head, s, 1)).otherwise(F.substring_index(head, p, 1))
    second = F.substring(head, F.length(first) + 4, F.length(head))
    first = F.substring(first, F.lit(4), F.length(first))
    moved = F.when(form == "psm", F.concat(first, middle, second)).otherwise(F.concat(second, middle, first))
    return F.when(form == "plain", output).otherwise(moved)

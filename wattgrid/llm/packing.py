"""Concatenate-and-cut packing of documents into token sequences of one length.

Two passes: the first encodes every document once and writes its ids with its position within
the task's part; the parts' totals, summed in order, turn those into positions in one long stream.
The second cuts the stream at every multiple of the sequence length and records, for each piece,
where it lies in its document and in its sequence.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattgrid.llm.common import part_offsets, slices, stored

_PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def _encode(tokenizer: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from wattgrid.llm.tokenize import piece_cache

        encoder, part, position = piece_cache(tokenizer), TaskContext.get().partitionId(), 0
        # Two bytes hold an id of a vocabulary of up to 65,536.
        kind = "<u2" if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
        for batch in batches:
            for rows in slices(batch, "text"):
                ids, starts = encoder.encode(rows.column("text"), end_id)
                packed = ids.astype(kind)
                places = pa.py_buffer((starts * packed.itemsize).astype(np.int32))
                yield pa.record_batch(
                    {
                        "part": pa.array(np.full(rows.num_rows, part, np.int32)),
                        "doc_id": rows.column("doc_id"),
                        "part_position": pa.array(position + starts[:-1]),
                        "n_tokens": pa.array(np.diff(starts)),
                        "ids": pa.Array.from_buffers(pa.binary(), rows.num_rows, [None, places, pa.py_buffer(packed)]),
                    }
                )
                position += len(ids)

    return run


def _cut(length: int, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (part for batch in batches for part in slices(batch, "ids")):
            out: list[tuple] = []
            for doc, at, n, raw in zip(*(rows.column(c).to_pylist() for c in ("doc_id", "position", "n_tokens", "ids")), strict=True):
                ids = np.frombuffer(raw, dtype="<u2" if len(raw) == 2 * n else "<u4").astype("<u4")
                start = 0
                while start < n:
                    sequence, offset = divmod(at + start, length)
                    stop = min(n, start + length - offset)
                    piece = ids[start:stop]
                    row = (doc, start, stop - start, zlib.crc32(piece), n, sequence, offset)
                    out.append((*row, piece) if with_ids else row)
                    start = stop
            names = [c.split()[0] for c in _PIECE.split(", ")]
            columns = list(zip(*out, strict=True)) or [[]] * (len(names) + with_ids)
            arrays = {name: pa.array(c, pa.int64()) for name, c in zip(names, columns)}
            yield pa.record_batch(arrays | ({"ids": pa.array(columns[-1], pa.list_(pa.int32()))} if with_ids else {}))

    return run


def pack(docs: DataFrame, tokenizer: str, end_id: int = 0, length: int = 1024, with_ids: bool = True) -> DataFrame:
    """Pack whole documents into sequences of ``length`` tokens; only the last one may be shorter.

    ``docs`` needs ``doc_id`` and ``text``; a null or empty text gives its closing ``end_id`` alone.  One row
    per piece: ``doc_id``, ``start`` (the document's ids before it), ``length``, ``ids_crc32`` (of the ids as
    little-endian unsigned 32-bit integers), ``doc_tokens``, ``sequence_id``, ``offset`` (in the sequence)
    and, on request, ``ids``.  Pieces of a sequence follow each other without gaps.
    """
    encoded = docs.select("doc_id", "text").mapInArrow(_encode(tokenizer, end_id), "part int, doc_id long, part_position long, n_tokens long, ids binary")
    tokens = stored(encoded, "packing_tokens")
    placed = tokens.join(F.broadcast(part_offsets(tokens, "part", "n_tokens")), "part").select(
        "doc_id", (F.col("part_start") + F.col("part_position")).alias("position"), "n_tokens", "ids"
    )
    return placed.mapInArrow(_cut(length, with_ids), _PIECE + (", ids array<int>" if with_ids else ""))

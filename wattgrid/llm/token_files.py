"""Token ids in Parquet list columns, laid out for selective reads.

Rows are in ascending ``doc_id`` order, so row-group and page statistics let a reader skip to a
range of documents.  Ids are dictionary-encoded (a vocabulary fits one dictionary page, and an id
then takes as many bits as the vocabulary needs); lengths and positions are separate columns that
are read without touching the ids.  Each row holds its position within its file part, so global
positions need only the parts' totals.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.llm.common import part_offsets, slices

ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10
DICTIONARY_BYTES = 2 << 20
_SCHEMA = "part int, doc_id long, part_position long, n_tokens long, ids array<int>"


def _encode(tokenizer: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from wattgrid.llm.tokenize import piece_cache

        encoder, part, position = piece_cache(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in slices(batch, "text"):
                ids, starts = encoder.encode(rows.column("text"), end_id)
                yield pa.record_batch(
                    {
                        "part": pa.array(np.full(rows.num_rows, part, np.int32)),
                        "doc_id": rows.column("doc_id"),
                        "part_position": pa.array(position + starts[:-1]),
                        "n_tokens": pa.array(np.diff(starts)),
                        "ids": pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(ids.view(np.int32))),
                    }
                )
                position += len(ids)

    return run


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode whole texts and write them to ``path`` in ascending ``doc_id`` order.

    ``docs`` needs ``doc_id`` and ``text``; a null text counts as empty.  ``tokenizer`` is the path of a
    tokenizers JSON file that every executor can read.  ``end_id`` closes each document.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (
        ordered.mapInArrow(_encode(tokenizer, end_id), _SCHEMA)
        .write.option("parquet.block.size", ROW_GROUP_BYTES)
        .option("parquet.page.size", PAGE_BYTES)
        .option("parquet.dictionary.page.size", DICTIONARY_BYTES)
        .option("parquet.enable.dictionary", "true")
        .parquet(path)
    )


def read_tokens(spark: SparkSession, path: str, first_doc: int | None = None, last_doc: int | None = None) -> DataFrame:
    """Documents of a token table: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids``.

    A range of documents is pushed to the files' statistics, so only its pages are read.
    """
    rows = spark.read.schema(_SCHEMA).parquet(path)
    offsets = part_offsets(rows, "part", "n_tokens")
    if first_doc is not None:
        rows = rows.where(F.col("doc_id") >= first_doc)
    if last_doc is not None:
        rows = rows.where(F.col("doc_id") <= last_doc)
    return rows.join(F.broadcast(offsets), "part").select("doc_id", (F.col("part_start") + F.col("part_position")).alias("start"), "n_tokens", "ids")


def id_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``, the CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    kept = [f for f in tokens.schema if f.name != "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            flat, ends = memoryview(np.ascontiguousarray(ids.values.to_numpy(), dtype="<i4")), ids.offsets.to_pylist()
            sums = [zlib.crc32(flat[a:b]) for a, b in zip(ends, ends[1:])]
            columns = {f.name: batch.column(f.name) for f in kept}
            yield pa.record_batch(columns | {"ids_crc32": pa.array(sums, pa.int64())})

    types = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept]
    return tokens.mapInArrow(run, ", ".join([*types, "ids_crc32 long"]))

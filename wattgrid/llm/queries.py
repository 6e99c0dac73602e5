"""The corpus operators applied to whole tables: one function of ``(spark, data_dir)`` each."""

from __future__ import annotations

import os
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.llm import (
    cap_join, captures, decontaminate, fill_in_middle, ngram_join, packing, personal_data, ppm, propagation, repeats, token_files,
)
from wattgrid.session import run_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then find every one of them through the capture index."""
    pages, path = _table(spark, data_dir, "pages"), run_dir(spark, "captures")
    captures.write_captures(pages, path)
    found = captures.lookup(spark, path, pages, payloads=False)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents into 24 shards of equal row counts, equal texts side by side."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    shards = propagation.balanced_shards(docs.select(F.col("doc_id").alias("id")), propagation.equal_text_links(docs), 24)
    text = F.coalesce("text", F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return sized.join(shards.withColumnRenamed("id", "doc_id"), "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def token_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids and read them back: positions, lengths and checksums."""
    path = run_dir(spark, "token_table")
    token_files.write_tokens(_table(spark, data_dir, "documents"), path, _tokenizer("word_bpe_49k.json"), end_id=2)
    return token_files.id_checksums(token_files.read_tokens(spark, path))


def ngram_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among all documents: 4-word shingles, Jaccard similarity of 0.85 or more."""
    return ngram_join.similar_documents(_table(spark, data_dir, "documents"), n=4, similarity=Fraction(85, 100))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language from three quarters of the labels; the rest is held out."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = ppm.fit(docs.where(~held_out))
    judged = ppm.predict(docs.select("doc_id", "text"), model)
    return judged.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def vector_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate vectors among all embeddings, at a cosine of 0.95 or more."""
    return cap_join.linked_vectors(_table(spark, data_dir, "embeddings"), 0.95)


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark text, whole or with words changed."""
    return decontaminate.contaminated(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that stand in more than one place of the corpus."""
    return repeats.repeated_passages(_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens, one row per piece."""
    docs = _table(spark, data_dir, "documents")
    return packing.pack(docs, _tokenizer("byte_bpe_50k.json"), end_id=0, length=1024, with_ids=False)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents: counts and a checksum of the strict finds, and every span."""
    found = personal_data.personal_data(_table(spark, data_dir, "documents"))
    strict = F.filter("found", lambda s: s["strict"])
    kinds = F.array(*(F.lit(k) for k in personal_data.KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kinds, s["kind"] + 1), s["start"], s["end"])), ",")

    def count(number: int) -> Column:
        return F.size(F.filter(strict, lambda s: s["kind"] == number)).cast("long")

    counts = [count(i).alias(f"n_{k}") for i, k in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed(strict), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def fill_in_middle_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as fill-in-the-middle training texts, with checksums of the text made and of the one restored from it."""
    made = fill_in_middle.fill_in_middle(_table(spark, data_dir, "documents"))
    output = F.col("output")
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2(output, 256).alias("output_sha256"), F.sha2(fill_in_middle.restored(output, F.col("form")), 256).alias("restored_sha256"),
    )

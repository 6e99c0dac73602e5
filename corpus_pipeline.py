"""From raw documents to packed training sequences, in five stages.

Each stage is a function of ``(spark, docs, data_dir)`` that works on all documents its predecessor
kept.  All but the last return the columns of ``docs``.  :func:`run` writes each stage's result under
the shared work folder and reads it back for the next, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.llm import decontaminate, ngram_join, packing, ppm, repeats
from wattgrid.llm.common import stored, unused

#: Above so many bits per byte a text is as surprising as random bytes in every known language.
MOST_BITS = 7.0


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without letters and those that read like no language the labels show; without labels, the former alone."""
    model = ppm.fit(docs)
    if not model.languages:
        return docs.where(ppm.has_letter(F.col("text")))
    language, score, bits = (unused(name, docs) for name in ("language", "language_score", "language_bits"))
    judged = ppm.predict(docs, model, (language, score, bits))
    return judged.where((F.col(language) != ppm.UNKNOWN) & (F.col(bits) <= MOST_BITS)).select(*docs.columns)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the smallest ``doc_id`` of each group of near copies: 5-word shingles, similarity of 0.8 or more."""
    groups = ngram_join.similar_documents(docs, n=5, similarity=Fraction(4, 5))
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document holds; drop documents that have no words left."""
    spans = stored(repeats.repeated_passages(docs), "repeated_passages")
    cut = repeats.cut_passages(docs, spans).where(F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold text of a benchmark item."""
    benchmark = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    found = decontaminate.contaminated(docs, benchmark).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into sequences of 1,024 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=0, length=1024)


STAGES = [
    ("language", known_language),
    ("near_copies", one_of_near_copies),
    ("repeated_passages", without_repeats),
    ("benchmarks", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline_{name}")
    return docs

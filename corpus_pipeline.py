"""Turns raw documents into packed token sequences for training.

Each stage takes (spark, docs, tables_dir), works on everything the stage before it
kept, and returns a DataFrame that is written and read again before the next.

Null and empty texts are scored like any other and may be dropped by the first stage; those
that stay link with nothing, hold no item and no secret, and are packed as their end mark alone.
Columns besides ``doc_id`` and ``text`` pass through up to the last stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turbolife.llm import decontamination, ngram_join, packing, quality, queries, secret_scan
from turbolife.session import fresh_folder, read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    scored = quality.score_quality(docs, queries.quality_model(docs, tables_dir))
    return scored.where("score >= 0.5").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document, that with the smallest id, of each group of near copies."""
    copies = ngram_join.link_documents(docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that contain items of the benchmark."""
    leaks = decontamination.find_contamination(docs, read_table(spark, tables_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces secrets in the texts and brings their lengths up to date."""
    masked = secret_scan.redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, cut and placed in sequences of 2048 tokens."""
    pieces = packing.cut_documents(docs, fresh_folder(spark, "pieces"), queries.tokenizer_file("word_bpe_49k.json"),
                                   end_id=0, capacity=queries.SEQUENCE_TOKENS)
    return packing.place_pieces(pieces, queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality", keep_good_text),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; each result is written to the shared checkpoint folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        folder = fresh_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs

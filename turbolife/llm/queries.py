"""The operators applied to whole tables: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turbolife.llm import (collocations, decontamination, licenses, manifest, nearest, ngram_join, packing, quality,
                           secret_scan, sharding, token_files, toxicity, url_reputation)
from turbolife.llm.columns import ascii_lower
from turbolife.session import fresh_folder, read_table

SEQUENCE_TOKENS = 2048
SHARDS = 8
URL_RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def id_checksum(doc_id: Column) -> Column:
    """Checksum of an id's decimal digits."""
    return F.crc32(doc_id.cast("string").cast("binary"))


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learned from: a third, by a checksum of the id."""
    return F.coalesce(id_checksum(doc_id) % 3 == 1, F.lit(False))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the item, its score and both overlaps."""
    return decontamination.find_contamination(read_table(spark, tables_dir, "documents"),
                                              read_table(spark, tables_dir, "benchmark"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the number of its 5-word shingles and its group of near copies."""
    return ngram_join.link_documents(read_table(spark, tables_dir, "documents"))


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents as token files and reads them back with a checksum of their ids."""
    folder = fresh_folder(spark, "token-files")
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), folder,
                                  tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return token_files.read_token_files(spark, folder).select("doc_id", "start", "n_tokens",
                                                              F.crc32("ids").alias("ids_crc32"))


def quality_model(docs: DataFrame, tables_dir: str) -> quality.QualityModel:
    """Model fitted on labels and web text outside the held-out third."""
    labels = read_table(docs.sparkSession, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    return quality.train_quality(docs, labels, docs.select("doc_id").where(~held_out(F.col("doc_id"))))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, marked where its label was held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = quality.score_quality(docs, quality_model(docs, tables_dir))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packs all documents into sequences of 2048 tokens: each piece with its place and checksum."""
    pieces = packing.cut_documents(read_table(spark, tables_dir, "documents"), fresh_folder(spark, "pieces"),
                                   tokenizer_file("word_bpe_49k.json"), end_id=0, capacity=SEQUENCE_TOKENS)
    slim = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.place_pieces(slim, SEQUENCE_TOKENS).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices, labels and freedom of every document."""
    return licenses.scan_licenses(read_table(spark, tables_dir, "documents"))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page allowed or blocked, by the longest rule or else by its host's reputation."""
    return url_reputation.judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth vector."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest.find_nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts per kind, a checksum of the known ones, and all spans."""
    found = secret_scan.scan_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    counts = [secret_scan.count_kind(F.col("known"), k).cast("bigint").alias(f"n_{name}")
              for k, name in enumerate(secret_scan.PATTERNS)]
    return found.select("doc_id", *counts, F.sha2(secret_scan.span_text(F.col("known")), 256).alias("base_sha256"),
                        secret_scan.span_text(F.array_sort(F.concat("known", "random"))).alias("spans"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents dealt to 8 shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharding.assign_shards(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; the labels of a fifth are held out from learning."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    apart = F.coalesce(id_checksum(F.col("doc_id")) % 5 == 0, F.lit(False))
    model = toxicity.train_toxicity(docs, read_table(spark, tables_dir, "labels").where(~apart))
    return toxicity.score_toxicity(docs, model).select("doc_id", apart.alias("held_out"), "score",
                                                       (F.col("score") >= 0.5).cast("int").alias("predicted"))


def verified_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of all documents, and whether a copy with some texts in lower case still matches it."""
    docs = read_table(spark, tables_dir, "documents")
    leaf = manifest.leaf_digest("doc_id", "source", "lang", "n_chars", "text")
    changed = manifest.leaf_digest("doc_id", "source", "lang", "n_chars", ascii_lower(F.col("text")))
    rows = docs.select("doc_id", "source", leaf.alias("leaf"),
                       F.when(id_checksum(F.col("doc_id")) % 5 == 0, changed).otherwise(leaf).alias("copy"))
    proved = manifest.build_manifest(rows)
    return proved.select("doc_id", "leaf", "subroot", "root", manifest.sibling_digest("siblings").alias("proof_sha256"),
                         manifest.fold("copy", "siblings").alias("folded_root")) \
        .withColumn("verified", F.col("folded_root") == F.col("root"))


def frequent_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words most belong together."""
    return collocations.mine_collocations(read_table(spark, tables_dir, "documents"), top=2000)

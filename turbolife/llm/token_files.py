"""Token-id files: documents compressed one by one with a shared dictionary.

The ids of each document are serialised as little-endian integers and
compressed on their own with Zstandard, using a dictionary trained on a bounded
sample of such arrays.  Short documents then compress nearly as well as long
ones, and a single document can be read without its neighbours.

A folder holds two Parquet tables, so it can live in any store Spark reaches:

* ``dictionary``: one row with the dictionary, its hash and the integer width;
* ``blocks``: up to ``BLOCK_DOCS`` documents a row in ascending id order: their ids,
  token counts, byte offsets into ``payload``, and the dictionary hash.

Null and empty texts hold the end id alone.  Rows that share an id all stay, in
the order of a hash of their text.  Rows without an id come first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turbolife.llm.pieces import encoder

BLOCK_DOCS = 256
BLOCK_BYTES = 1 << 20
# Documents and bytes of each that the dictionary is trained on.
SAMPLE_DOCS = 1000
SAMPLE_BYTES = 1 << 14
DICTIONARY_BYTES = 1 << 16

_BLOCKS = ("part int, start_in_part bigint, first_doc bigint, last_doc bigint, doc_ids array<bigint>, "
           "n_tokens array<bigint>, offsets array<bigint>, dictionary_hash string, payload binary")


def _train_dictionary(docs: DataFrame, tokenizer_file: str, dtype: str) -> bytes:
    """A dictionary from the documents with the smallest id hashes; empty when they hold too little."""
    import zstandard
    chosen = [r[0] for r in docs.where("doc_id is not null").select("doc_id", F.xxhash64("doc_id").alias("h"))
              .orderBy("h", "doc_id").limit(SAMPLE_DOCS).select("doc_id").collect()]

    def serialise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = encoder(tokenizer_file).encode(batch.column(0))
            yield pa.RecordBatch.from_arrays([pa.array([x.astype(dtype).tobytes()[:SAMPLE_BYTES] for x in ids],
                                                       pa.binary())], ["ids"])

    sample = [bytes(r[0]) for r in docs.where(F.col("doc_id").isin(chosen)).select("text")
              .mapInArrow(serialise, "ids binary").limit(2 * SAMPLE_DOCS).collect() if r[0]]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sample).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> None:
    """Encodes every whole text, appends ``end_id`` and writes the folder described above.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Documents are
    dealt out by ranges of ids, so no task depends on the size of one source.
    """
    from tokenizers import Tokenizer
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    ids_end = max(end_id + 1, Tokenizer.from_file(tokenizer_file).get_vocab_size())
    dtype = "<u2" if ids_end <= 1 << 16 else "<u4"
    dictionary = _train_dictionary(docs, tokenizer_file, dtype)
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(digest, dtype, bytearray(dictionary))], "hash string, dtype string, dictionary binary") \
        .coalesce(1).write.mode("overwrite").parquet(f"{folder}/dictionary")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=1, dict_data=shared, write_content_size=True)
        part, done = TaskContext.get().partitionId(), 0
        names, counts, frames, size = [], [], [], 0

        def block() -> pa.RecordBatch:
            known = [n for n in names if n is not None]
            row = {"part": part, "start_in_part": done, "first_doc": min(known, default=None),
                   "last_doc": max(known, default=None), "doc_ids": names, "n_tokens": counts,
                   "offsets": np.cumsum([0, *map(len, frames)]).tolist(), "dictionary_hash": digest,
                   "payload": b"".join(frames)}
            return pa.RecordBatch.from_pylist([row], schema=_BLOCK_SCHEMA)

        for batch in batches:
            for name, ids in zip(batch.column(0).to_pylist(), encoder(tokenizer_file).encode(batch.column(1))):
                frames.append(compressor.compress(np.append(ids, np.uint32(end_id)).astype(dtype).tobytes()))
                names.append(name)
                counts.append(len(ids) + 1)
                size += len(frames[-1])
                if len(names) >= BLOCK_DOCS or size >= BLOCK_BYTES:
                    yield block()
                    done += sum(counts)
                    names, counts, frames, size = [], [], [], 0
        if names:
            yield block()

    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    (ordered.mapInArrow(pack, _BLOCKS).write.mode("overwrite")
     .option("compression", "uncompressed").parquet(f"{folder}/blocks"))


_BLOCK_SCHEMA = pa.schema([
    ("part", pa.int32()), ("start_in_part", pa.int64()), ("first_doc", pa.int64()), ("last_doc", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int64())),
    ("dictionary_hash", pa.string()), ("payload", pa.binary())])


def read_token_files(spark: SparkSession, folder: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Documents of a folder: doc_id, start (ids of all documents before it), n_tokens, ids.

    ``ids`` is binary, little-endian unsigned 32-bit.  With ``doc_ids``, only the
    blocks whose range holds one of them are read, and only those documents are
    decompressed.
    """
    digest, dtype, dictionary = spark.read.parquet(f"{folder}/dictionary").first()
    dictionary, wanted = bytes(dictionary), None if doc_ids is None else frozenset(doc_ids)
    blocks = spark.read.schema(_BLOCKS).parquet(f"{folder}/blocks")
    # One row for each part that was written: how many ids the earlier parts hold.
    parts = blocks.groupBy("part").agg(
        F.min("first_doc").alias("first_doc"),
        F.sum(F.aggregate("n_tokens", F.lit(0).cast("bigint"), lambda a, n: a + n)).alias("n"))
    before = Window.orderBy(F.col("first_doc").asc_nulls_first(), "part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    if wanted is not None:
        hit = F.lit(False)
        for i in sorted(wanted):
            hit = hit | F.lit(i).between(F.col("first_doc"), F.col("last_doc"))
        blocks = blocks.where(hit)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        decompressor = zstandard.ZstdDecompressor(dict_data=shared)
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                if row["dictionary_hash"] != digest:
                    raise ValueError("these blocks were written with another dictionary")
                starts = row["start_in_part"] + np.cumsum([0, *row["n_tokens"]])
                payload, out = row["payload"], []
                for i, name in enumerate(row["doc_ids"]):
                    if wanted is None or name in wanted:
                        raw = decompressor.decompress(payload[row["offsets"][i]:row["offsets"][i + 1]])
                        out.append((row["part"], name, int(starts[i]), row["n_tokens"][i],
                                    np.frombuffer(raw, dtype).astype("<u4").tobytes()))
                if out:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*out), (pa.int32(), pa.int64(), pa.int64(), pa.int64(),
                                                                   pa.binary()))],
                        ["part", "doc_id", "start", "n_tokens", "ids"])

    docs = blocks.mapInArrow(unpack, "part int, doc_id bigint, start bigint, n_tokens bigint, ids binary")
    # As many rows as tasks that wrote the folder, so the join moves no documents.
    return (docs.join(F.broadcast(parts), "part")
            .select("doc_id", (F.col("part_start") + F.col("start")).alias("start"), "n_tokens", "ids"))

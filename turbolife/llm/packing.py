"""Best-fit-decreasing packing of documents into fixed-length token sequences.

How pieces fit depends on their lengths alone, and a length is at most the
capacity.  So Spark counts the pieces of each length, the packing is worked out
once on that small table (with counts in place of single pieces), and every
piece then finds its own place from its rank among pieces of its length.  The
result is the one that placing the pieces singly in descending order would give.

Null and empty texts hold the end id alone.  Every row is packed, also where ids
repeat or are null.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turbolife.llm.pieces import encoder

_PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids binary, part int, place bigint"


class OpenBins:
    """Segment tree over remaining capacities: how many open bins have each."""

    def __init__(self, capacity: int):
        self.width = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.width)

    def add(self, remaining: int, bins: int) -> None:
        node = self.width + remaining
        while node:
            self.counts[node] += bins
            node //= 2

    def tightest(self, length: int) -> int | None:
        """The smallest remaining capacity of at least ``length``, in logarithmic time."""
        node = self.width + length
        while node > 1 and not self.counts[node]:
            while node & 1:
                node //= 2
            node = node + 1 if node else 0
        if node <= 1:
            return None
        while node < self.width:
            node = 2 * node if self.counts[2 * node] else 2 * node + 1
        return node - self.width


def plan(lengths: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Packs ``lengths`` (length: number of pieces) into bins of ``capacity``.

    Returns runs (length, first, count, per_bin, bin, offset): pieces ranked from
    ``first`` on go ``per_bin`` to a bin, from number ``bin`` on, the first of each
    at ``offset``.
    """
    tree, groups, runs, bins = OpenBins(capacity), {}, [], 0
    for length in sorted(lengths, reverse=True):
        left, rank = lengths[length], 0
        while left:
            room = tree.tightest(length)
            if room is None:
                room, number, first = capacity, -(-left // (capacity // length)), bins
                bins += number
            else:
                first, number = groups[room].pop()
                tree.add(room, -number)
            per_bin = room // length
            full = min(number, left // per_bin)
            used = [(full, per_bin)] if full else []
            if full < number and left > full * per_bin:
                used.append((1, left - full * per_bin))
            for many, each in used:
                runs.append((length, rank, many * each, each, first, capacity - room))
                rank, left, first, number = rank + many * each, left - many * each, first + many, number - many
                if rest := room - each * length:
                    groups.setdefault(rest, []).append((first - many, many))
                    tree.add(rest, many)
            if number:
                groups.setdefault(room, []).append((first, number))
                tree.add(room, number)
    return runs


def cut_documents(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, capacity: int) -> DataFrame:
    """Encodes whole texts, ends each with ``end_id`` and cuts longer ones at ``capacity``.

    The pieces are written to ``folder``, since their ranks must not change when a
    task runs again.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            names, rows, size = batch.column(0).to_pylist(), [], 0
            for k, ids in enumerate(encoder(tokenizer_file).encode(batch.column(1)), 1):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    own = ids[start:start + capacity]
                    rows.append((names[k - 1], piece, start, len(own), own.tobytes(), part, int(seen[len(own)])))
                    seen[len(own)] += 1
                    size += len(own)
                if rows and (size > 1 << 20 or k == len(names)):
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _TYPES)], _NAMES)
                    rows, size = [], 0

    (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(cut, _PIECES)
     .write.option("compression", "zstd").parquet(folder))
    return docs.sparkSession.read.schema(_PIECES).parquet(folder)


_TYPES = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64())
_NAMES = [field.split()[0] for field in _PIECES.split(", ")]


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces of :func:`cut_documents`.

    Other columns pass through, except ``part`` and ``place``.
    """
    spark = pieces.sparkSession
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_first"))
    # At most one row for each length up to the capacity, whatever the input.
    lengths = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    runs = spark.createDataFrame(plan(lengths, capacity), "length bigint, first bigint, count bigint, per_bin bigint, "
                                                          "bin bigint, shift bigint")
    by_length = runs.groupBy("length").agg(F.collect_list(F.struct("first", "count", "per_bin", "bin", "shift"))
                                           .alias("_runs"))
    rank = F.col("place") + F.col("_first")
    run = F.filter("_runs", lambda r: (r["first"] <= F.col("_rank")) & (F.col("_rank") < r["first"] + r["count"]))[0]
    own = F.col("_rank") - F.col("_run.first")
    return (pieces.join(firsts, ["length", "part"]).join(F.broadcast(by_length), "length")
            .withColumn("_rank", rank).withColumn("_run", run)
            .withColumn("sequence_id", F.col("_run.bin") + F.floor(own / F.col("_run.per_bin")))
            .withColumn("offset", F.col("_run.shift") + own % F.col("_run.per_bin") * F.col("length"))
            .select(*[c for c in pieces.columns if c not in ("part", "place")], "sequence_id", "offset"))

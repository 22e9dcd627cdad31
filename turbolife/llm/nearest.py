"""Approximate nearest neighbours over learned partitions.

A neighbour graph of a bounded sample is cut into balanced parts with few edges
between them, and a small network learns which part a vector belongs to.  Every
row is stored under its most probable part; a query visits its several most
probable parts and ranks what it finds there by the exact distance.  How many it
visits follows from the recall that held-out sample vectors reach: clustered
vectors need few parts, vectors without structure need most of them.

Vectors that are null, zero, of another length than most, or hold null or
non-finite components take no part.  Ties go to the smaller id.  Repeated ids
count as one row (of equal distance, the nearest copy); a query never finds its own id.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Vectors that partitions are learned from, taken in the order of an id hash.
SAMPLE_ROWS = 6_000
GRAPH_NEIGHBOURS = 10
PARTS, RECALL = 16, 0.95
HIDDEN, EPOCHS, BATCH, RATE = 64, 30, 256, 0.005
# Rows of one part that a task compares at a time; larger parts are split.
CHUNK_ROWS = 20_000


@dataclass
class Router:
    """Network that gives the probability of each part for a vector."""

    mean: np.ndarray
    scale: float
    hidden: np.ndarray
    out: np.ndarray
    probes: int = 1

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        z = np.maximum(_with_one((x - self.mean) / self.scale) @ self.hidden, 0)
        g = _with_one(z) @ self.out
        e = np.exp(g - g.max(1, keepdims=True))
        return e / e.sum(1, keepdims=True)


def _with_one(x: np.ndarray) -> np.ndarray:
    return np.concatenate([x, np.ones((len(x), 1), x.dtype)], axis=1)


def neighbour_graph(x: np.ndarray, k: int) -> np.ndarray:
    """Indices of the ``k`` nearest other rows of each row."""
    k, norms, rows = min(k, len(x) - 1), (x * x).sum(1), []
    for at in range(0, len(x), 1000):
        d = norms - 2 * x[at:at + 1000] @ x.T
        d[np.arange(len(d)), np.arange(at, at + len(d))] = np.inf
        rows.append(np.argpartition(d, k - 1, axis=1)[:, :k])
    return np.concatenate(rows)


def cut_graph(graph: np.ndarray, parts: int, seed: int = 0) -> np.ndarray:
    """Part of each node: halves the graph again and again at the median of its slowest mode."""
    rng, part = np.random.default_rng(seed), np.zeros(len(graph), np.int64)
    size = 1
    while size < parts:
        for p in range(size):
            nodes = np.flatnonzero(part == p)
            if len(nodes) < 2:
                continue
            place = np.full(len(graph), -1)
            place[nodes] = np.arange(len(nodes))
            source = np.repeat(np.arange(len(nodes)), graph.shape[1])
            target = place[graph[nodes].ravel()]
            source, target = source[target >= 0], target[target >= 0]
            source, target = np.concatenate([source, target]), np.concatenate([target, source])
            degree = np.bincount(source, minlength=len(nodes)) + 1.0
            mode = rng.normal(size=len(nodes))
            for _ in range(60):
                mode -= (mode * degree).sum() / degree.sum()
                mode = (mode + np.bincount(source, mode[target], len(nodes))) / degree
                mode /= np.abs(mode).max() or 1.0
            part[nodes[np.argsort(mode, kind="stable")[len(nodes) // 2:]]] += size
        size *= 2
    return part


def fit_router(x: np.ndarray, part: np.ndarray, parts: int, seed: int = 0) -> Router:
    """Trains the network on sampled vectors and their parts."""
    rng = np.random.default_rng(seed)
    mean, scale = x.mean(0), float(x.std()) or 1.0
    z = _with_one((x - mean) / scale)
    weights = [rng.normal(0, z.shape[1] ** -0.5, (z.shape[1], HIDDEN)), rng.normal(0, 0.1, (HIDDEN + 1, parts))]
    moments, step = [(np.zeros_like(w), np.zeros_like(w)) for w in weights], 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(z))
        for at in range(0, len(z), BATCH):
            own = order[at:at + BATCH]
            h = np.maximum(z[own] @ weights[0], 0)
            g = _with_one(h) @ weights[1]
            e = np.exp(g - g.max(1, keepdims=True))
            slope = e / e.sum(1, keepdims=True)
            slope[np.arange(len(own)), part[own]] -= 1
            slope /= len(own)
            grads, step = [z[own].T @ ((slope @ weights[1][:-1].T) * (h > 0)), _with_one(h).T @ slope], step + 1
            for k, (w, d) in enumerate(zip(weights, grads)):
                m, v = moments[k]
                m += 0.1 * (d - m)
                v += 0.001 * (d * d - v)
                w -= RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return Router(mean, scale, *weights)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) of the rows that take part, components as doubles."""
    e = F.col("embedding")
    finite = F.forall(e, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return (vectors.select("vec_id", e.cast("array<double>").alias("embedding"))
            .where(F.col("vec_id").isNotNull() & e.isNotNull() & finite & F.exists(e, lambda v: v != 0)))


def _matrix(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten()).reshape(len(column), -1)


def probes_for(router: Router, x: np.ndarray, graph: np.ndarray, recall: float) -> int:
    """Parts to visit so that ``recall`` of the neighbours in ``graph`` of its rows are found."""
    home = router.probabilities(x).argmax(1)
    order = np.argsort(-router.probabilities(x[:len(graph)]), axis=1, kind="stable")
    rank = np.argsort(order, axis=1)
    reached = np.sort(rank[np.arange(len(graph))[:, None], home[graph]].ravel())
    return int(reached[min(int(recall * len(reached)), len(reached) - 1)]) + 1


def learn_partitions(rows: DataFrame, parts: int = PARTS, recall: float = RECALL,
                     sample_rows: int = SAMPLE_ROWS) -> Router | None:
    """Router learned from a sample of usable vectors; None when there are none.

    A quarter of the sample is kept out of the fit and sets the number of probes.
    """
    sample = (rows.select("vec_id", "embedding", F.xxhash64("vec_id").alias("h"))
              .orderBy("h", "vec_id").limit(sample_rows).select("embedding").toArrow())
    if not sample.num_rows:
        return None
    lengths = sample.column(0).combine_chunks().value_lengths().to_numpy()
    usual = np.bincount(lengths).argmax()
    x = _matrix(sample.filter(pa.array(lengths == usual)).column(0)).astype(np.float32)
    if len(x) < 8 * parts:
        return Router(x.mean(0), 1.0, np.zeros((x.shape[1] + 1, 1)), np.zeros((2, 1)))
    held_out = len(x) // 4
    graph, learned = neighbour_graph(x, GRAPH_NEIGHBOURS), x[held_out:]
    router = fit_router(learned, cut_graph(neighbour_graph(learned, GRAPH_NEIGHBOURS), parts), parts)
    router.probes = probes_for(router, x, graph[:held_out], recall)
    return router


def _route(rows: DataFrame, router: Router, probes: int) -> DataFrame:
    """Adds ``part``: one row for each of the ``probes`` most probable parts."""

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                best = np.argsort(-router.probabilities(_matrix(batch.column(1))), axis=1, kind="stable")[:, :probes]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.ListArray.from_arrays(
                        np.arange(0, best.size + 1, best.shape[1], dtype=np.int32), best.ravel().astype(np.int32))],
                    ["vec_id", "embedding", "parts"])

    routed = rows.mapInArrow(route, "vec_id bigint, embedding array<double>, parts array<int>")
    return routed.select("vec_id", "embedding", F.explode("parts").alias("part"))


def _closest(k: int):
    """Compares the queries sent to a chunk with its rows: the ``k`` nearest of each."""

    def closest(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if rows.num_rows and queries.num_rows:
            ids, x = np.asarray(rows.column("vec_id")), _matrix(rows.column("embedding"))
            names, q = np.asarray(queries.column("vec_id")), _matrix(queries.column("embedding"))
            # Copies of an id lie together, so that each id counts once towards the nearest.
            order = np.argsort(ids, kind="stable")
            ids, x = ids[order], x[order]
            firsts = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
            norms = (x * x).sum(1)
            for at in range(0, len(q), 64):
                rough = norms - 2 * q[at:at + 64] @ x.T
                for name, own, d in zip(names[at:at + 64], q[at:at + 64], rough):
                    d[ids == name] = np.inf
                    each = d if len(firsts) == len(d) else np.minimum.reduceat(d, firsts)
                    last = np.partition(each, k - 1)[k - 1] if len(each) > k else np.inf
                    # Rounding may swap near ties, so a margin is ranked by the exact distance.
                    near = np.flatnonzero((d <= last + 1e-9 * (1 + abs(own @ own))) & (d < np.inf))
                    exact = np.sqrt(((x[near] - own) ** 2).sum(1))
                    order = np.lexsort((ids[near], exact))
                    _, first = np.unique(ids[near][order], return_index=True)
                    for i in order[np.sort(first)][:k]:
                        found.append((int(name), int(ids[near[i]]), float(exact[i])))
        return pa.table([pa.array(c, t) for c, t in zip(zip(*found) if found else ((), (), ()), _FOUND.types)],
                        schema=_FOUND)

    return closest


_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def find_nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, parts: int = PARTS,
                 recall: float = RECALL, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """The ``k`` nearest ``vectors`` of each of ``queries``: query_id, rank, vec_id, score (Euclidean).

    Both tables have vec_id and embedding.
    """
    rows, asked = usable_vectors(vectors), usable_vectors(queries)
    router = learn_partitions(rows, parts, recall)
    if router is None:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    length = F.size("embedding") == len(router.mean)
    rows, asked = rows.where(length), asked.where(length)
    stored = _route(rows, router, 1)
    # One row for each part: how many chunks hold it.
    sizes = {r.part: -(-r.n // chunk_rows) for r in stored.groupBy("part").agg(F.count("*").alias("n")).collect()}
    chunks = F.element_at(F.create_map(*[F.lit(v) for kv in sorted(sizes.items()) for v in kv]), F.col("part"))
    stored = stored.withColumn("chunk", F.pmod(F.xxhash64("vec_id"), chunks).cast("int"))
    sent = (_route(asked, router, router.probes).where(F.col("part").isin(list(sizes)))
            .withColumn("chunk", F.explode(F.sequence(F.lit(0), (chunks - 1).cast("int")))))
    found = (stored.groupBy("part", "chunk").cogroup(sent.groupBy("part", "chunk"))
             .applyInArrow(_closest(k), "query_id bigint, vec_id bigint, score double"))
    best = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return (best.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))

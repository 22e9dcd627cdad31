"""Merkle manifest of a dataset: prove that a document is the one that was released.

Every row is a leaf.  The leaves of one source, in order of their ids, form a tree
whose nodes are digests of up to 16 nodes below; the roots of the sources, in order of
source, form another tree above them, whose root names the whole release.

A node carries the interval of leaf ranks that it covers.  The parent of a node is the
node one level up whose interval holds its own, found by a join on the bucket that the
interval falls in.  What the parent covers beyond the node itself are its siblings, and
the siblings from leaf to root prove a leaf: folding them into its digest gives the root.

Null and empty values have digests of their own kind.  Rows that share an id are leaves
next to each other, in the order of their digests.  An empty table has no root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turbolife.session import fresh_folder

ARITY = 16
_SIBLINGS = "array<struct<before:string,after:string>>"


def digest(*values: Column | str) -> Column:
    """SHA-256 of texts one after another, as lower-case hex."""
    return F.sha2(F.concat(*values).cast("binary"), 256)


def leaf_digest(*values: Column | str) -> Column:
    """Digest of a row's values: ``-`` for null, else their length in bytes, ``:`` and the value."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def fold(leaf: Column | str, siblings: Column | str) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(siblings, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda own, s: digest(s["before"], own, s["after"]))


def sibling_digest(siblings: Column | str) -> Column:
    """One digest for all siblings, level by level from the leaf up, left to right."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(s["before"], s["after"])), "").cast("binary"), 256)


def _rank(rows: DataFrame, order: list[str]) -> DataFrame:
    """Adds each row's place ``_lo`` within its ``_tree`` by ``order``, and the tree's ``_size``.

    Rows are dealt by ranges of tree and order, so a large tree spreads over many tasks.
    """
    spark = rows.sparkSession
    dealt, ranked = fresh_folder(spark, "leaves"), fresh_folder(spark, "ranges")
    # Written first, since dealing by ranges reads its input twice.
    rows.write.option("compression", "zstd").parquet(dealt)
    (spark.read.parquet(dealt).repartitionByRange("_tree", *order).sortWithinPartitions("_tree", *order)
     .select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_place"))
     .write.option("compression", "zstd").parquet(ranked))
    rows = spark.read.parquet(ranked)
    # One row for each tree and task that holds a part of it.
    parts = rows.groupBy("_tree", "_part").agg(F.min("_place").alias("_first"), F.count("*").alias("_n"))
    before = Window.partitionBy("_tree").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("_tree", "_part", F.sum("_n").over(Window.partitionBy("_tree")).alias("_size"),
                         (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    return rows.join(parts, ["_tree", "_part"]).withColumn("_lo", F.col("_place") + F.col("_shift")) \
        .drop("_part", "_place", "_shift")


def _bucket(level: int) -> Column:
    """Which node of a level covers the interval that starts at ``_lo``."""
    return F.floor(F.col("_lo") / ARITY ** level)


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The nodes of all trees, level by level from the leaves up; each covers the ranks ``_lo`` to ``_hi``.

    A tree that is down to one node ends there: it has no nodes on higher levels.
    """
    spark, levels = leaves.sparkSession, [leaves.withColumn("_hi", F.col("_lo") + 1)]
    largest = leaves.agg(F.max("_size")).first()[0] or 0
    while ARITY ** (len(levels) - 1) < largest:
        below, level = levels[-1], len(levels)
        folder = fresh_folder(spark, "nodes")
        (below.where(F.col("_size") > ARITY ** (level - 1)).groupBy("_tree", "_size", _bucket(level).alias("_at"))
         .agg(F.array_sort(F.collect_list(F.struct("_lo", "_hi", "_digest"))).alias("_children"))
         .select("_tree", "_size", F.col("_children")[0]["_lo"].alias("_lo"),
                 F.element_at("_children", -1)["_hi"].alias("_hi"),
                 digest(F.array_join("_children._digest", "")).alias("_digest"), "_children")
         .write.option("compression", "zstd").parquet(folder))
        levels.append(spark.read.parquet(folder))
    return levels


def _roots(levels: list[DataFrame]) -> DataFrame:
    """The last node of each tree: _tree, _digest."""
    tops = [nodes.where(F.col("_size") <= ARITY ** k).select("_tree", "_digest") for k, nodes in enumerate(levels)]
    roots = tops[0]
    for more in tops[1:]:
        roots = roots.unionByName(more)
    return roots


def _attach(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with ``siblings`` on all levels, and what ``tops`` has for each tree's root.

    From the top down, each node is joined to the parent whose interval holds its own.
    """
    facts, above = [c for c in tops.columns if c not in ("_tree", "siblings")], None
    for k in reversed(range(len(levels))):
        own = levels[k].where(F.col("_size") <= ARITY ** k).join(tops, "_tree")
        if above is not None:
            parents = above.select("_tree", _bucket(k + 1).alias("_at"), F.col("_lo").alias("_from"), F.col("_hi").alias("_to"),
                                   F.col("_children").alias("_run"), F.col("siblings").alias("_above"), *facts)
            inner = (levels[k].where(F.col("_size") > ARITY ** k).withColumn("_at", _bucket(k + 1))
                     .join(parents, ["_tree", "_at"]).where("_from <= _lo and _hi <= _to"))
            # The parent's interval less the node's own: what lies before it and what after.
            before = F.filter("_run", lambda c: c["_hi"] <= F.col("_lo"))
            after = F.filter("_run", lambda c: c["_lo"] >= F.col("_hi"))
            beside = F.struct(F.array_join(before["_digest"], "").alias("before"),
                              F.array_join(after["_digest"], "").alias("after"))
            inner = inner.withColumn("siblings", F.concat(F.array(beside), "_above"))
            own = own.unionByName(inner.select(*own.columns))
        above = own
    return above


def build_manifest(rows: DataFrame) -> DataFrame:
    """Puts rows with ``doc_id``, ``source`` and ``leaf`` (their digest) into one tree.

    Adds ``siblings`` (digests before and after the own one, level by level from the leaf
    up), ``subroot`` (the root of the source) and ``root``.  Other columns pass through and
    are written on the way, so leave the texts out.
    """
    kept = [F.col(f"`{c}`") for c in rows.columns if c not in ("siblings", "subroot", "root")]
    leaves = _levels(_rank(rows.select(
        F.coalesce(F.concat(F.lit("+"), "source"), F.lit("")).alias("_tree"), F.col("doc_id").alias("_id"),
        F.col("leaf").alias("_digest"), F.struct(*kept).alias("_row")), ["_id", "_digest"]))
    sources = _levels(_rank(_roots(leaves).select(F.lit("").alias("_tree"), F.col("_tree").alias("_name"), "_digest"), ["_name"]))
    top = _roots(sources).select("_tree", F.array().cast(_SIBLINGS).alias("siblings"), F.col("_digest").alias("root"))
    tops = _attach(sources, top).select(F.col("_name").alias("_tree"), "siblings", F.col("_digest").alias("subroot"), "root")
    return _attach(leaves, tops).select("_row.*", "siblings", "subroot", "root")

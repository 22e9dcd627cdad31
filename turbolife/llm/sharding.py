"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points of a ring of hash cells; a row belongs to the shard
whose point comes next clockwise.  A shard takes no more than its bound, and rows
beyond it continue clockwise to the next shard with room.  With the bounds at the
mean number of rows, rounded up for the first shards and down for the others, row
counts differ by one at most, and most rows still lie where the ring puts them.

Only the ring's cells (a fixed number) are counted and planned; rows are placed by
expressions, from their rank within their cell.

Null texts have no bytes.  Repeated rows are placed singly, side by side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turbolife.llm.columns import small_table

POINTS_PER_SHARD = 64
CELLS = 4096


def ring_owners(shards: int, cells: int = CELLS, points: int = POINTS_PER_SHARD) -> list[int]:
    """Shard that each cell of the ring belongs to."""
    import zlib
    taken: dict[int, int] = {}
    for shard in range(shards):
        for point in range(points):
            at = zlib.crc32(f"{shard}/{point}".encode()) % cells
            taken[at] = min(taken.get(at, shard), shard)
    owners, shard = [0] * cells, taken[min(taken)]
    for cell in range(cells - 1, -1, -1):
        shard = taken.get(cell, shard)
        owners[cell] = shard
    return owners


def plan_ring(counts: dict[int, int], shards: int, cells: int = CELLS) -> list[tuple[int, int, int, int, int]]:
    """Where the rows of each cell go: runs (cell, first, count, shard, slot).

    Rows first fill the shards that own their cells; those beyond a bound then move
    clockwise to the next shard with room.
    """
    total, owners = sum(counts.values()), ring_owners(shards, cells)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    slots, runs, over = [0] * shards, [], []

    def place(cell: int, first: int, count: int, shard: int) -> int:
        taken = min(count, room[shard])
        if taken:
            runs.append((cell, first, taken, shard, slots[shard]))
            slots[shard] += taken
            room[shard] -= taken
        return taken

    for cell in sorted(counts):
        taken = place(cell, 0, counts[cell], owners[cell])
        if taken < counts[cell]:
            over.append((cell, taken))
    for cell, first in over:
        at = cell
        while first < counts[cell]:
            at = (at + 1) % cells
            if room[owners[at]]:
                first += place(cell, first, counts[cell] - first, owners[at])
            elif not any(room[s] for s in owners):  # a shard may own no cell of a very small ring
                first += place(cell, first, counts[cell] - first, room.index(max(room)))
    return runs


def assign_shards(docs: DataFrame, shards: int, cells: int = CELLS) -> DataFrame:
    """Adds ``shard`` (from 0) and ``slot`` (gapless from 0 within the shard) to every row.

    Needs a column ``doc_id``; other columns pass through.
    """
    names = [F.col(f"`{c}`") for c in docs.columns if c not in ("shard", "slot")]
    hashed = F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    cell = F.shiftrightunsigned(hashed, 40) % cells
    keyed = docs.select(*names, cell.cast("int").alias("_cell"), F.pmod(hashed, F.lit(1024)).cast("int").alias("_bin"))
    sizes = keyed.groupBy("_cell", "_bin").agg(F.count("*").alias("_n"))
    # At most one row for each cell of the ring, whatever the input.
    counts = {r[0]: r[1] for r in sizes.groupBy("_cell").agg(F.sum("_n")).collect()}
    runs = small_table(docs.sparkSession, plan_ring(counts, shards, cells),
                       "_cell int, first bigint, count bigint, shard int, slot bigint")
    by_cell = runs.groupBy("_cell").agg(F.collect_list(F.struct("first", "count", "shard", "slot")).alias("_runs"))
    # Rows are ranked in small groups (cell and bin), which keeps every sort short.
    before = Window.partitionBy("_cell").orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("_cell", "_bin", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    own = Window.partitionBy("_cell", "_bin").orderBy("doc_id")
    run = F.filter("_runs", lambda r: (r["first"] <= F.col("_rank")) & (F.col("_rank") < r["first"] + r["count"]))[0]
    return (keyed.withColumn("_own", F.row_number().over(own) - 1)
            .join(firsts, ["_cell", "_bin"]).join(F.broadcast(by_cell), "_cell")
            .withColumn("_rank", F.col("_first") + F.col("_own")).withColumn("_run", run)
            .select(*names, F.col("_run.shard").alias("shard"),
                    (F.col("_run.slot") + F.col("_rank") - F.col("_run.first")).alias("slot")))

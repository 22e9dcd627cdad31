"""Copy resolution, RUL labels, lifetimes and holdouts on made-up readings."""

from pyspark.sql import functions as F

from turbolife.operators import readings as RD
from turbolife.schema import LINE_VALUES, MAPPED_COLUMNS


def mapped_rows(spark, rows):
    """rows: (filename, unit, cycle, op_1, sensor_11, (y, m, d, h)); other values null."""
    out = []
    for fn, unit, cycle, op1, s11, part in rows:
        values = {n: None for n in LINE_VALUES}
        values.update(unit_number=unit, cycle=cycle, op_1=op1, sensor_measurement_11=s11)
        out.append((fn, *[values[n] for n in LINE_VALUES], *part))
    schema = ", ".join(f"{c} {'string' if c in ('filename', 'year', 'month', 'day', 'hour') else ('bigint' if c in ('unit_number', 'cycle', 'sensor_measurement_17', 'sensor_measurement_18') else 'double')}"
                       for c in MAPPED_COLUMNS)
    return spark.createDataFrame(out, schema)


P1 = ("2026", "03", "02", "08")
P2 = ("2026", "03", "02", "09")


def test_copy_resolution_per_column(spark):
    df = mapped_rows(spark, [
        ("f1", 1, 1, 1.0, None, P2),
        ("f1", 1, 1, 5.0, 7.0, P1),
        ("f1", 1, 1, 3.0, None, P1),
        ("f1", 1, 2, None, 9.0, P1),
        ("f1", None, 3, 1.0, 1.0, P1),
        ("f1", 1, None, 1.0, 1.0, P1),
    ])
    got = {r.cycle: r for r in RD.resolve_copies(df).collect()}
    assert set(got) == {1, 2}
    assert got[1].op_1 == 5.0 and got[1].sensor_measurement_11 == 7.0
    assert (got[1].year, got[1].month, got[1].day, got[1].hour) == P1
    assert got[2].op_1 is None


def test_label_laws_and_engines_across_files(spark):
    rows = [("f1", 1, c, 0.0, 0.0, P1) for c in (1, 2, 3, 5)] + [("f2", 1, c, 0.0, 0.0, P2) for c in range(1, 8)]
    cur = RD.curate(mapped_rows(spark, rows)).collect()
    by_engine = {}
    for r in cur:
        by_engine.setdefault(r.filename, []).append(r)
    for fn, rs in by_engine.items():
        last = max(r.cycle for r in rs)
        assert {r.cycle + r.failure_cycle for r in rs} == {last}
        assert min(r.failure_cycle for r in rs) == 0
    life = {(r.filename, r.unit_number): (r.last_cycle, r.readings)
            for r in RD.unit_lifetime(RD.resolve_copies(mapped_rows(spark, rows))).collect()}
    assert life == {("f1", 1): (5, 4), ("f2", 1): (7, 7)}
    means = {r.filename: (r.engines, r.mean_last_cycle)
             for r in RD.mean_lifetime(RD.unit_lifetime(RD.resolve_copies(mapped_rows(spark, rows)))).collect()}
    assert means == {"f1": (1, 5.0), "f2": (1, 7.0), None: (2, 6.0)}


def test_splits_keep_engines_whole(spark):
    rows = [(f, u, c, 0.0, 0.0, P1) for f in ("f1", "f2") for u in range(1, 7) for c in range(1, 11)]
    cur = RD.curate(mapped_rows(spark, rows))
    split = RD.split_by_unit(cur)
    per_engine = split.groupBy("filename", "unit_number").agg(F.count_distinct("split").alias("k"))
    assert per_engine.where("k != 1").count() == 0
    assert {r.unit_number for r in split.where("split = 'validation'").collect()} == {3, 6}
    timed = RD.split_by_time(cur, 0.8).groupBy("filename", "unit_number").agg(
        F.max(F.when(F.col("split") == "train", F.col("cycle"))).alias("t"),
        F.min(F.when(F.col("split") == "validation", F.col("cycle"))).alias("v"))
    assert timed.where("t >= v").count() == 0
    assert {(r.t, r.v) for r in timed.collect()} == {(8, 9)}

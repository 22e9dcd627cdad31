"""Ordering views, factorize, sampling and payload text on made-up rows."""

from pyspark.sql import functions as F

from turbolife.functions.numeric import shortest_text
from turbolife.operators import views as V


def readings(spark, n_units=3, n_cycles=5):
    rows = [(f, u, c, n_cycles - c, 0.1 * c, 0.2, 100.0) for f in ("f2", "f1") for u in range(1, n_units + 1)
            for c in range(1, n_cycles + 1)]
    return spark.createDataFrame(rows, "filename string, unit_number bigint, cycle bigint, "
                                       "failure_cycle bigint, op_1 double, op_2 double, op_3 double")


def test_factorize_first_appearance(spark):
    df = spark.createDataFrame([(1, "c"), (2, "a"), (3, "c"), (4, None), (5, "b")], "line_no long, name string")
    got = {r.name: r.code for r in V.factorize(df, "name", ["line_no", "name"]).collect()}
    assert got == {"c": 0, "a": 1, None: -1, "b": 2}


def test_boundary_rows_small_inputs(spark):
    base = readings(spark).withColumnRenamed("failure_cycle", "RUL")
    one = base.where("filename = 'f1' and unit_number = 1 and cycle = 1")
    got = sorted((r.position, r.cycle) for r in V.boundary_rows(one).collect())
    assert got == [("first", 1), ("last", 1)]
    two = base.where("filename = 'f1' and unit_number = 1 and cycle <= 2")
    got = sorted((r.position, r.cycle) for r in V.boundary_rows(two).collect())
    assert got == [("first", 1), ("last", 2), ("second", 2)]


def test_head_sort_and_sample(spark):
    cur = readings(spark)
    head = [(r.filename, r.unit_number, r.cycle) for r in V.head_rows(cur, 3).collect()]
    assert head == [("f1", 1, 1), ("f1", 1, 2), ("f1", 1, 3)]
    order = [(r.unit_number, r.cycle, r.filename) for r in V.sort_readings(cur).collect()]
    assert order == sorted(order)
    s1 = {tuple(r) for r in V.sample_rows(cur, 7, seed=5).collect()}
    s2 = {tuple(r) for r in V.sample_rows(cur.repartition(5), 7, seed=5).collect()}
    assert s1 == s2 and len(s1) == 7
    assert V.sample_rows(cur, 1000).count() == cur.count()


def test_select_sensors_excludes_derived(spark):
    df = spark.createDataFrame([("f", 1, 1, 1.0, 2.0, 3.0)], "filename string, unit_number bigint, cycle bigint, "
                               "sensor_measurement_10 double, sensor_measurement_2 double, "
                               "ewma_sensor_measurement_2 double")
    assert V.select_sensors(df).columns == ["filename", "unit_number", "cycle", "sensor_measurement_2",
                                            "sensor_measurement_10"]


def test_shortest_text_round_trips(spark):
    vals = [1e-4, 100.0, -3e-5, 1.2345678e7, 0.1 + 0.2, 0.0, 6e-4, 2360.0, 8.4252]
    df = spark.createDataFrame([(v,) for v in vals], "x double").select("x", shortest_text(F.col("x")).alias("s"))
    got = {r.x: r.s for r in df.collect()}
    assert got[1e-4] == "0.0001" and got[100.0] == "100" and got[6e-4] == "0.0006" and got[2360.0] == "2360"
    assert all(float(s) == x for x, s in got.items())

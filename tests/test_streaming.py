"""Streams equal their batch answers, whatever the micro-batch cuts, and restarts add nothing.

The records are made up for the test: resends, shuffled arrivals and one
engine spanning batches.
"""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from turbolife.sources.records import parse_delivery_records
from turbolife.schema import FEATURES
from turbolife.streaming import common, dedupe, incremental, landing, monitor

VALUES = "0.1 0.2 100 " + " ".join(["1.5"] * 16) + " 392 2388 100 39.06 23.419"


def records(spark):
    t0 = dt.datetime(2026, 3, 9, 7, 50)
    rows, rid = [], 0
    for unit in (1, 2):
        for cycle in range(1, 31):
            rid += 1
            ts = t0 + dt.timedelta(minutes=3 * cycle + unit)
            rows.append((rid, ts, f"train_FD001.txt {unit} {cycle} {VALUES}  \n"))
            if cycle % 7 == 0:
                rid += 1
                rows.append((rid, ts + dt.timedelta(seconds=5), f"train_FD001.txt {unit} {cycle} {VALUES}"))
    rid += 1
    rows.append((rid, t0, "  "))
    return spark.createDataFrame(rows, "record_id bigint, arrival_ts timestamp, data string")


def stage(spark, df, files):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/src"
    df.repartitionByRange(files, "record_id").sortWithinPartitions("record_id").write.parquet(path)
    return path


def test_dedupe_stream_equals_batch_and_restarts_cleanly(spark):
    recs = records(spark)
    src = stage(spark, recs, 5)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    dedupe.dedupe_stream(spark, src, root + "/out", root + "/ck", max_files=1)
    dedupe.dedupe_stream(spark, src, root + "/out", root + "/ck", max_files=1)
    got = {(r.filename, r.unit_number, r.cycle): r.record_id for r in dedupe.read_deduped(spark, root + "/out").collect()}
    want = {(r.filename, r.unit_number, r.cycle): r.record_id
            for r in dedupe.earliest_copies(parse_delivery_records(recs)).collect()}
    assert got == want and len(got) == 60


def test_a_copy_that_arrives_days_late_still_counts(spark):
    t0 = dt.datetime(2026, 3, 20)
    line = f"train_FD001.txt 1 %d {VALUES}"
    rows = [(1, t0, line % 1), (2, t0 + dt.timedelta(days=11), line % 2), (3, t0, line % 3), (4, t0 - dt.timedelta(days=12), line % 1)]
    src = stage(spark, spark.createDataFrame(rows, "record_id bigint, arrival_ts timestamp, data string"), 4)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    dedupe.dedupe_stream(spark, src, root + "/out", root + "/ck", max_files=1)
    assert {r.cycle: r.record_id for r in dedupe.read_deduped(spark, root + "/out").collect()} == {1: 4, 2: 2, 3: 3}


def test_incremental_curate_equals_single_batch(spark):
    recs = records(spark)
    src = stage(spark, recs, 4)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    incremental.curate_stream(spark, src, root, root + "/ck", max_files=1)
    got = sorted(tuple(r) for r in incremental.read_curated(spark, root).collect())
    want = sorted(tuple(r) for r in incremental.label_from_history(parse_delivery_records(recs)).collect())
    assert got == want
    assert {r.failure_cycle for r in incremental.read_curated(spark, root).where("cycle = 30").collect()} == {0}


def test_an_earlier_copy_in_a_later_batch_moves_the_reading(spark):
    t0 = dt.datetime(2026, 3, 9, 10)
    line = f"train_FD001.txt 1 %d {VALUES}"
    recs = spark.createDataFrame([(1, t0, line % 1), (2, t0 + dt.timedelta(hours=1), line % 2), (3, t0 - dt.timedelta(hours=2), line % 1)],
                                 "record_id bigint, arrival_ts timestamp, data string")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for batch in range(3):
        incremental.curate_batch(parse_delivery_records(recs.where(F.col("record_id") == batch + 1)), batch, root)
    got = {(r.cycle, r.hour, r.failure_cycle) for r in incremental.read_curated(spark, root).collect()}
    assert got == {(1, "08", 1), (2, "11", 0)} and incremental.read_curated(spark, root).count() == 2


def test_landing_keeps_every_record_once(spark):
    recs = records(spark)
    src = stage(spark, recs, 3)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing.land_stream(spark, src, root + "/land", root + "/ck", max_files=1)
    landing.land_stream(spark, src, root + "/land", root + "/ck", max_files=1)
    landed = landing.read_landed(spark, root + "/land")
    assert landed.count() == recs.count() == landed.select("record_id").distinct().count()
    assert landed.where(F.col("line").rlike(r"\s$")).count() == 0
    assert landing.read_landed_lines(spark, root + "/land").count() == recs.count()


def test_a_batch_rewrites_only_the_buckets_of_its_engines(spark):
    recs = records(spark)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = []
    for batch, unit in enumerate((1, 2)):
        rows = parse_delivery_records(recs).where(F.col("unit_number") == unit)
        incremental.curate_batch(rows, batch, root)
        files.append(set(spark.read.parquet(f"{root}/curated").inputFiles()))
    assert files[0] < files[1]
    incremental.curate_batch(parse_delivery_records(recs.limit(0)), 2, root)
    assert incremental.read_curated(spark, root).count() == 60


def test_many_batches_of_an_engine_rewrite_it_a_few_times(spark):
    rows = parse_delivery_records(records(spark)).where("unit_number = 1")
    root, versions = tempfile.mkdtemp(prefix="run-", dir="/tmp"), set()
    for batch in range(12):
        incremental.curate_batch(rows.where(F.col("cycle") == batch + 1), batch, root)
        versions.add(frozenset(spark.read.parquet(f"{root}/curated").inputFiles()))
        got = sorted((r.cycle, r.failure_cycle) for r in incremental.read_curated(spark, root).collect())
        assert got == [(c + 1, batch - c) for c in range(batch + 1)]
    assert len(versions) <= 5


def test_hourly_check_counts_the_first_capture_of_a_retried_request(spark):
    """The traffic is made up: a retry with a smaller id and other inputs comes one file later, one request far too late."""
    t0 = dt.datetime(2026, 3, 9, 10)

    def capture(i, event, minutes, value):
        return i, event, t0 + dt.timedelta(minutes=minutes), "e", "v", "text/csv", ",".join([value] * len(FEATURES)), "5"

    parts = [[capture(100 + i, f"r{i}", i, "1.5") for i in range(40)],
             [capture(i, f"r{i}", i, "9.5") for i in range(10)] + [capture(200, "next", 300, "1.5")],
             [capture(300, "late", 1, "9.5")]]
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for rows in parts:
        spark.createDataFrame(rows, common.CAPTURE_SCHEMA).coalesce(1).write.mode("append").parquet(root + "/src")
        monitor.monitor_stream(spark, root + "/src", root + "/out", root + "/ck")
    profile = spark.createDataFrame([(f, [float(k) for k in range(1, 10)], [0.0] + [1.0] * 8, "fractional", 1.0, True) for f in FEATURES],
                                    "feature string, edges array<double>, edge_cdf array<double>, kind string, "
                                    "completeness double, non_negative boolean")
    found = monitor.read_windows(spark, root + "/out", profile).collect()
    # 10 of 40 requests lie above every edge; the hour of one request alone is not reported.
    assert {(r.window_start, r.n, r.distance, r.alert) for r in found} == {(t0, 40, 0.25, False)}
    assert len(found) == len(FEATURES)

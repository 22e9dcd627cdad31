"""Strict parsing of raw records, test lines and truth lines.

All records here are made up for the test, including the malformed ones.
"""

import tempfile

from pyspark.sql import functions as F

from turbolife.plans import testset
from turbolife.plans.ingest import infer_layout, parse_and_quarantine
from turbolife.sources import records as R

GOOD_VALUES = "1 2 -0.0007 0.0004 100 518.67 641.82 1589.7 1400.6 14.62 21.61 554.36 2388.06 9046.19 1.3 " \
              "47.47 521.66 2388.02 8138.62 8.4195 0.03 392 2388 100 39.06 23.419"


def test_record_reasons(spark):
    rows = [
        (1, "train_FD001.txt " + GOOD_VALUES + "  \n"),
        (2, "train_FD001.txt " + GOOD_VALUES),
        (3, "   "),
        (4, ""),
        (5, "train_FD001.txt 1 2 3"),
        (6, "train_FD001.txt " + GOOD_VALUES.replace("-0.0007", "NaN")),
        (7, "train_FD001.txt " + GOOD_VALUES.replace("-0.0007", "−0.0007")),
        (8, "train_FD001.txt " + GOOD_VALUES.replace("518.67", "1.2.3")),
        (9, "train_FD001.txt " + GOOD_VALUES + " 0 0 0"),
        (10, "train_FD001.txt " + GOOD_VALUES.replace(" 392 ", " 392.5 ")),
        (11, "train_FD001.txt " + GOOD_VALUES.replace("100 518", "n/a 518")),
    ]
    df = spark.createDataFrame(rows, "record_id long, data string").withColumn(
        "arrival_ts", F.lit("2026-03-09 08:00:00").cast("timestamp"))
    rejects = {r.record_id: r.reason for r in R.reject_malformed_records(df).collect()}
    assert rejects == {3: "blank", 4: "blank", 5: "field_count", 6: "not_numeric", 7: "not_numeric",
                       8: "not_numeric", 9: "field_count", 10: "not_numeric", 11: "not_numeric"}
    parsed = R.parse_delivery_records(df).orderBy("record_id").collect()
    assert [r.record_id for r in parsed] == [1, 2]
    first = parsed[0]
    assert first.filename == "train_FD001.txt" and first.unit_number == 1 and first.cycle == 2
    assert first.op_1 == -0.0007 and first.sensor_measurement_17 == 392 and first.sensor_measurement_21 == 23.419
    assert len(parsed) + len(rejects) == len(rows)


def test_test_lines_and_truth(spark):
    lines = spark.createDataFrame(
        [("test_FD002.txt", 1, GOOD_VALUES + "  "), ("test_FD002.txt", 2, ""), ("test_FD002.txt", 3, "1 2 3"),
         ("test_FD002.txt", 4, GOOD_VALUES + "  ")], "file_name string, line_no long, line string")
    parsed = R.parse_test_lines(lines).collect()
    assert sorted(r.line_no for r in parsed) == [1, 4]
    assert {r.reason for r in R.test_line_rejects(lines).collect()} == {"blank", "field_count"}
    truth = spark.createDataFrame(
        [("RUL_FD002.txt", 1, "112 "), ("RUL_FD002.txt", 2, " "), ("RUL_FD002.txt", 3, "x"),
         ("RUL_FD004.txt", 7, "22")], "file_name string, line_no long, line string")
    got = sorted(tuple(r) for r in R.read_truth(truth).collect())
    assert got == [("test_FD002.txt", 1, 112), ("test_FD004.txt", 7, 22)]


def test_tag_source_file_keeps_blank_lines(spark):
    lines = spark.createDataFrame([("dir/test_FD001.txt", 1, "1 2"), ("test_FD001.txt", 2, "")],
                                  "file_name string, line_no long, line string")
    got = {r.line_no: r.data for r in R.tag_source_file(lines).collect()}
    assert got == {1: "test_FD001.txt 1 2", 2: "test_FD001.txt "}


def test_infer_layout_types(spark):
    recs = spark.createDataFrame([(1, "a 1 2.5 x  "), (2, "b 2 3 y 7"), (3, "c 99999999999999999999 4e3 z")],
                                 "record_id long, data string")
    got = {r.column: (r.position, r.type) for r in infer_layout(recs).collect()}
    assert got["col0"] == (0, "string")
    assert got["col1"] == (1, "double")
    assert got["col2"] == (2, "double")
    assert got["col3"] == (3, "string")
    assert got["col4"] == (4, "bigint")
    assert got["partition_2"] == (1002, "string")


def test_integers_are_valid_when_they_fit_in_64_bits(spark):
    tail = GOOD_VALUES.split(" ", 1)[1]
    units = ["9223372036854775807", "-9223372036854775808", "000000000000000000000000001", "9223372036854775808"]
    rows = [(k, None, f"train_FD001.txt {u} {tail}") for k, u in enumerate(units)]
    recs = spark.createDataFrame(rows, "record_id bigint, arrival_ts timestamp, data string")
    assert {r.record_id: r.unit_number for r in R.parse_delivery_records(recs).collect()} == {0: 2**63 - 1, 1: -2**63, 2: 1}
    assert [(r.record_id, r.reason) for r in R.reject_malformed_records(recs).collect()] == [(3, "not_numeric")]


def test_rejects_and_counts_are_kept(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    recs = spark.createDataFrame([(1, None, "train_FD001.txt " + GOOD_VALUES), (2, None, ""), (3, None, "x 1")],
                                 "record_id bigint, arrival_ts timestamp, data string")
    assert parse_and_quarantine(recs, folder + "/records").count() == 1
    assert spark.read.parquet(folder + "/records/counts").first().asDict() == {"valid": 1, "rejected": 2}
    assert {r.record_id for r in spark.read.parquet(folder + "/records/rejects").collect()} == {2, 3}
    lines = [("test_FD001.txt", 1, GOOD_VALUES), ("test_FD001.txt", 2, ""), ("test_FD002.txt", 1, "1 2"), ("test_FD002.txt", 2, "")]
    spark.createDataFrame(lines, "file_name string, line_no bigint, line string").write.parquet(folder + "/test_lines.parquet")
    assert testset.parse_test_lines(spark, folder, folder + "/lines").count() == 1
    assert {tuple(r) for r in spark.read.parquet(folder + "/lines/counts").collect()} == {("test_FD001.txt", 1), ("test_FD002.txt", 2)}
    assert {(r.file_name, r.line_no, r.reason) for r in spark.read.parquet(folder + "/lines/rejects").collect()} == {
        ("test_FD001.txt", 2, "blank"), ("test_FD002.txt", 1, "field_count"), ("test_FD002.txt", 2, "blank")}

"""Sensor text files, lost readings and reruns of jobs that write, on made-up readings and the given tables."""

from pyspark.sql import functions as F

from turbolife.operators.readings import find_lost_readings
from turbolife.plans import monitoring, publishing
from turbolife.plans.text_files import curate_text_files, curate_text_stream
from turbolife.session import fresh_folder


def line(unit, cycle, op="0.5"):
    return f"train_X.txt {unit} {cycle} {op} 0 100 " + " ".join("1" for _ in range(21)) + "  "


def test_text_files_at_once_and_as_a_stream(spark, tmp_path):
    # Made-up files: a resent reading, a blank and a broken line.
    for folder, lines in {"2026/03/09/08": [line(1, 1), line(1, 2), "", "train_X.txt 1 x"],
                          "2026/03/09/19": [line(1, 2, "0.9"), line(1, 3)]}.items():
        (tmp_path / "in" / folder).mkdir(parents=True)
        (tmp_path / "in" / folder / "part.txt").write_text("\n".join(lines) + "\n")
    source, out, bad = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "bad")
    for _ in range(2):
        rows = curate_text_files(spark, source, out, bad).orderBy("cycle").collect()
        assert [(r.cycle, r.failure_cycle, r.op_1, r.hour) for r in rows] == [
            (1, 2, 0.5, "08"), (2, 1, 0.5, "08"), (3, 0, 0.5, "19")]
    assert [(r.data, r.reason) for r in spark.read.parquet(bad).collect()] == [("train_X.txt 1 x", "field_count")]
    for _ in range(2):
        streamed = curate_text_stream(spark, source, str(tmp_path / "landed"), str(tmp_path / "out2"))
        assert streamed.orderBy("cycle").collect() == rows


def test_lost_readings_across_spans(spark):
    cycles = [3, 4, 7, 25]
    df = spark.createDataFrame([("f", 1, c) for c in cycles] + [("f", 2, 1), ("f", 2, 2)],
                               "filename string, unit_number bigint, cycle bigint")
    for span in (5, 100_000):
        got = sorted(tuple(r) for r in find_lost_readings(df, span).collect())
        assert got == [("f", 1, 1, 2, 2), ("f", 1, 5, 6, 2), ("f", 1, 8, 24, 17)]


def test_reruns_repeat_nothing(spark, sf0001):
    path = fresh_folder(spark, "captures")
    rows = [monitoring.capture_inference(spark, sf0001, path=path).count() for _ in range(2)]
    assert rows[0] == rows[1] == monitoring.captures(spark, sf0001).select("event_id").distinct().count()
    path = fresh_folder(spark, "published")
    first = publishing.publish_training_table(spark, sf0001, path)
    assert {r.hour for r in first.select("hour").distinct().collect()} == {"08"}
    for _ in range(2):
        both = publishing.append_training_table(spark, sf0001, path)
        count = both.count()
    table = spark.table(f"turbolife_{path.rsplit('-', 1)[-1]}.train_validate")
    assert table.count() == count and {r.hour for r in table.select("hour").distinct().collect()} == {"08", "19"}


def test_every_hour_has_a_stored_report(spark, sf0001, monkeypatch):
    first = monitoring.captures(spark, sf0001).select(F.min(F.date_trunc("hour", "inference_ts"))).first()[0]
    find = monitoring.MO.violations  # the first hour is made to have no violation
    monkeypatch.setattr(monitoring.MO, "violations", lambda *a, **k: find(*a, **k).where(F.col("window_start") != first))
    path = fresh_folder(spark, "reports")
    runs = monitoring.monitor_alerts(spark, sf0001, path).collect()
    stored = spark.read.parquet(path)
    assert {r.window_start for r in stored.select("window_start").distinct().collect()} == {r.window_start for r in runs}
    assert sum(r.violations for r in runs) == stored.where("check is not null").count()
    assert [(r.violations, r.retrain) for r in runs if r.window_start == first] == [(0, False)]
    assert sum(bool(r.is_latest) for r in runs) == 1

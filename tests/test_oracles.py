"""Jobs compared with independent SQL run by DuckDB over the same tables."""

import math

import pytest

from turbolife.plans import curation, modeling, monitoring, oracles, profiling, publishing, testset

from .conftest import duck


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list):
        return len(a) == len(b) and all(map(close, a, b))
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def rows_equal(spark_rows, duck_rows, key_len):
    a = sorted((tuple(r) for r in spark_rows), key=lambda t: tuple(str(x) for x in t[:key_len]))
    b = sorted((tuple(r) for r in duck_rows), key=lambda t: tuple(str(x) for x in t[:key_len]))
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert all(close(p, q) for p, q in zip(x, y)), (x, y)


@pytest.mark.parametrize("sf", ["sf0.01"])
def test_curated_matches_sql(spark, data_root, sf):
    d = f"{data_root}/{sf}"
    got = curation.curated(spark, d).collect()
    want = duck(d).execute(oracles.CURATED_SQL).fetchall()
    rows_equal(got, want, 4)


def test_fleet_split_summary_matches_sql(spark, sf001):
    got = curation.fleet_split_summary(spark, sf001).select("filename", "split", "engines", "rows", "mean_rul")
    rows_equal(got.collect(), duck(sf001).execute(oracles.FLEET_SPLIT_SUMMARY_SQL).fetchall(), 2)


def test_true_lifetime_matches_sql(spark, sf001):
    got = testset.true_lifetime(spark, sf001).collect()
    rows_equal(got, duck(sf001).execute(oracles.TRUE_LIFETIME_SQL).fetchall(), 2)


def test_censored_labels_end_at_truth(spark, sf001):
    lab = testset.label_censored(spark, sf001)
    life = testset.true_lifetime(spark, sf001)
    last = lab.groupBy("filename", "unit_number").agg({"cycle": "max", "RUL": "min"}).collect()
    truth = {(r.filename, r.unit_number): r.remaining_cycles for r in life.collect()}
    assert {(r.filename, r.unit_number): r["min(RUL)"] for r in last} == truth


def test_describe_by_group_matches_sql(spark, sf001):
    from turbolife.plans import profiling
    sql = f"""WITH c AS ({oracles.CURATED_SQL}), l AS (
                SELECT filename, 'cycle' AS col, CAST(cycle AS DOUBLE) AS v FROM c
                UNION ALL SELECT filename, 'failure_cycle', CAST(failure_cycle AS DOUBLE) FROM c)
              SELECT filename, col, count(v), avg(v), stddev_samp(v), min(v), quantile_cont(v, 0.25),
                     quantile_cont(v, 0.5), quantile_cont(v, 0.75), max(v) FROM l GROUP BY 1, 2"""
    got = profiling.describe_by_group(spark, sf001).collect()
    rows_equal(got, duck(sf001).execute(sql).fetchall(), 2)


@pytest.mark.parametrize("job, key_len", [
    (curation.unit_trajectory, 4), (curation.filter_partition, 3), (curation.select_features, 26), (curation.feature_cross, 3),
    (curation.log_target, 3), (profiling.lifetime_distribution, 0), (profiling.quantile_buckets, 3),
    (publishing.publish_training_table, 31), (publishing.append_training_table, 31), (publishing.export_baseline_csv, 26),
    (modeling.mean_baseline, 3), (monitoring.baseline_statistics, 1), (testset.union_sources, 4),
    (testset.observed_length_distribution, 0)], ids=lambda x: getattr(x, "__name__", ""))
def test_job_matches_sql(spark, sf0001, job, key_len):
    rows_equal(job(spark, sf0001).collect(), duck(sf0001).execute(oracles.VIEWS[job.__name__]).fetchall(), key_len)


def test_flattened_report_equals_the_statistics(spark, sf0001):
    rows_equal(monitoring.flatten_report(spark, sf0001).collect(), monitoring.baseline_statistics(spark, sf0001).collect(), 1)


def test_trajectories_hold_every_cycle_of_every_listed_engine(spark, sf0001):
    cycles = duck(sf0001).execute("SELECT col1, col2, max(col6) FROM submissions WHERE col0 = 'train_FD001.txt' AND col1 IN (1, 2) GROUP BY 1, 2").fetchall()
    last = max(c for _, c, _ in cycles)
    got = {(r.unit_number, r.cycle): r.value for r in profiling.sensor_trajectories(
        spark, sf0001, units=[2, 1, 999]).where("sensor = 'sensor_measurement_1'").collect()}
    assert set(got) == {(u, c) for u in (1, 2, 999) for c in range(1, last + 1)}
    assert {k for k, v in got.items() if v is not None} == {(u, c) for u, c, v in cycles if v is not None}


def test_registered_table_holds_the_curated_rows(spark, sf0001):
    want = duck(sf0001).execute(oracles.CURATED_SQL).fetchall()
    rows_equal(curation.register_table(spark, sf0001).select(*curation.CURATED_COLUMNS).collect(), want, 4)
    rows_equal(curation.read_curated_partition(spark, sf0001, "2026", "03", "09").collect(),
               [r for r in want if r[-4:-1] == ("2026", "03", "09")], 4)

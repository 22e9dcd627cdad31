"""Independent SQL (DuckDB dialect) stating what some jobs return.

Each statement reads the input tables as views named after them and is used
by the test suite to check the Spark job with an independent engine.
"""

from __future__ import annotations

from turbolife.schema import FEATURES

# Resolved, labelled readings of the crawled telemetry: per reading, each
# value from the earliest arrival folder, the largest non-null value among
# copies in that folder; RUL = engine's largest cycle - cycle.
CURATED_SQL = """
WITH m AS (
  SELECT col0 AS filename, col1 AS unit_number, col2 AS cycle,
         col3 AS op_1, col4 AS op_2, col5 AS op_3,
         col6 AS sensor_measurement_1, col7 AS sensor_measurement_2, col8 AS sensor_measurement_3,
         col9 AS sensor_measurement_4, col10 AS sensor_measurement_5, col11 AS sensor_measurement_6,
         col12 AS sensor_measurement_7, col13 AS sensor_measurement_8, col14 AS sensor_measurement_9,
         col15 AS sensor_measurement_10, col16 AS sensor_measurement_11, col17 AS sensor_measurement_12,
         col18 AS sensor_measurement_13, col19 AS sensor_measurement_14, col20 AS sensor_measurement_15,
         col21 AS sensor_measurement_16, col22 AS sensor_measurement_17, col23 AS sensor_measurement_18,
         col24 AS sensor_measurement_19, col25 AS sensor_measurement_20, col26 AS sensor_measurement_21,
         partition_0 AS year, partition_1 AS month, partition_2 AS day, partition_3 AS hour
  FROM submissions WHERE col1 IS NOT NULL AND col2 IS NOT NULL
), first_folder AS (
  SELECT *, min(year || month || day || hour) OVER (PARTITION BY filename, unit_number, cycle) AS first_p
  FROM m
), r AS (
  SELECT filename, unit_number, cycle,
         max(op_1) AS op_1, max(op_2) AS op_2, max(op_3) AS op_3,
         max(sensor_measurement_1) AS sensor_measurement_1, max(sensor_measurement_2) AS sensor_measurement_2,
         max(sensor_measurement_3) AS sensor_measurement_3, max(sensor_measurement_4) AS sensor_measurement_4,
         max(sensor_measurement_5) AS sensor_measurement_5, max(sensor_measurement_6) AS sensor_measurement_6,
         max(sensor_measurement_7) AS sensor_measurement_7, max(sensor_measurement_8) AS sensor_measurement_8,
         max(sensor_measurement_9) AS sensor_measurement_9, max(sensor_measurement_10) AS sensor_measurement_10,
         max(sensor_measurement_11) AS sensor_measurement_11, max(sensor_measurement_12) AS sensor_measurement_12,
         max(sensor_measurement_13) AS sensor_measurement_13, max(sensor_measurement_14) AS sensor_measurement_14,
         max(sensor_measurement_15) AS sensor_measurement_15, max(sensor_measurement_16) AS sensor_measurement_16,
         max(sensor_measurement_17) AS sensor_measurement_17, max(sensor_measurement_18) AS sensor_measurement_18,
         max(sensor_measurement_19) AS sensor_measurement_19, max(sensor_measurement_20) AS sensor_measurement_20,
         max(sensor_measurement_21) AS sensor_measurement_21,
         min(year) AS year, min(month) AS month, min(day) AS day, min(hour) AS hour
  FROM first_folder WHERE year || month || day || hour = first_p
  GROUP BY filename, unit_number, cycle
)
SELECT filename, unit_number,
       max(cycle) OVER (PARTITION BY filename, unit_number) - cycle AS failure_cycle,
       * EXCLUDE (filename, unit_number)
FROM r
"""

FLEET_SPLIT_SUMMARY_SQL = f"""
WITH c AS ({CURATED_SQL})
SELECT filename, CASE WHEN unit_number % 3 = 0 THEN 'validation' ELSE 'train' END AS split,
       count(DISTINCT unit_number) AS engines, count(*) AS rows, avg(failure_cycle) AS mean_rul
FROM c GROUP BY 1, 2
"""

# Valid test readings: 26 strict tokens; one per (file, unit, cycle) with the
# smallest line number; joined to the truth lines on test file name and unit.
TEST_TOKENS_SQL = r"""
WITH t AS (
  SELECT file_name, line_no, string_split(regexp_replace(line, '\s+$', ''), ' ') AS tok FROM test_lines
), v AS (
  SELECT * FROM t WHERE len(tok) = 26
   AND regexp_full_match(tok[1], '-?[0-9]+') AND regexp_full_match(tok[2], '-?[0-9]+')
   AND list_bool_and(list_transform(tok[3:21], lambda x: regexp_full_match(x, '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?')))
   AND regexp_full_match(tok[22], '-?[0-9]+') AND regexp_full_match(tok[23], '-?[0-9]+')
   AND list_bool_and(list_transform(tok[24:26], lambda x: regexp_full_match(x, '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?')))
), r AS (
  SELECT file_name AS filename, CAST(tok[1] AS BIGINT) AS unit_number, CAST(tok[2] AS BIGINT) AS cycle,
         min(line_no) AS line_no
  FROM v GROUP BY 1, 2, 3
), truth AS (
  SELECT 'test_' || regexp_extract(file_name, '^RUL_(.*)$', 1) AS filename, line_no AS unit_number,
         CAST(trim(line) AS BIGINT) AS remaining_cycles
  FROM rul_lines WHERE regexp_full_match(trim(line), '-?[0-9]+') AND file_name LIKE 'RUL\_%' ESCAPE '\'
)
"""

TRUE_LIFETIME_SQL = TEST_TOKENS_SQL + """
SELECT r.filename, r.unit_number, max(cycle) AS last_cycle, any_value(remaining_cycles) AS remaining_cycles,
       max(cycle) + any_value(remaining_cycles) AS max_cycles
FROM r JOIN truth USING (filename, unit_number) GROUP BY 1, 2
"""

_QUARTILES = """count({0}) AS count, avg({0}) AS mean, stddev_samp({0}) AS std, min({0}) AS min, quantile_cont({0}, 0.25) AS q25,
  quantile_cont({0}, 0.5) AS q50, quantile_cont({0}, 0.75) AS q75, max({0}) AS max"""
_INPUTS = ", ".join(FEATURES)
_AS_DOUBLES = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in FEATURES)

# Jobs on the curated readings; ``curated`` stands for CURATED_SQL.
OVER_CURATED = {
    "unit_trajectory": """
SELECT * EXCLUDE (year, month, day, hour) FROM curated WHERE filename = 'train_FD001.txt' AND unit_number = 1""",
    "filter_partition": """
SELECT filename, unit_number, cycle, failure_cycle, year, month, day, hour FROM curated WHERE hour = '08'""",
    "select_features": f"SELECT failure_cycle, {_INPUTS} FROM curated",
    "feature_cross": "SELECT filename, unit_number, cycle, op_1 * sensor_measurement_11 AS op1_x_s11 FROM curated",
    "log_target": """
SELECT filename, unit_number, cycle, ln(1 + failure_cycle) AS log_rul, CAST(failure_cycle AS DOUBLE) AS back FROM curated""",
    "lifetime_distribution": f"""
SELECT {_QUARTILES.format("life")} FROM (SELECT CAST(failure_cycle + 1 AS DOUBLE) AS life FROM curated WHERE cycle = 1)""",
    "quantile_buckets": """
SELECT filename, unit_number, cycle, greatest(len(list_filter(e, lambda x: x < cycle)) - 1, 0) AS bucket,
       e[bucket + 1] AS lo, coalesce(e[bucket + 2], e[-1]) AS hi
FROM curated, (SELECT list_sort(list_distinct(list_transform(
  quantile_cont(CAST(cycle AS DOUBLE), [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1]), lambda q: round(q, 9)))) AS e
  FROM curated WHERE unit_number % 3 = 0)
WHERE unit_number % 3 = 0""",
    "publish_training_table": f"""
SELECT failure_cycle, {_INPUTS}, CASE WHEN unit_number % 3 = 0 THEN 'validation' ELSE 'train' END AS split,
       year, month, day, hour FROM curated WHERE hour = '08'""",
    "append_training_table": f"""
SELECT failure_cycle, {_INPUTS}, CASE WHEN unit_number % 3 = 0 THEN 'validation' ELSE 'train' END AS split,
       year, month, day, hour FROM curated WHERE hour IN ('08', '19')""",
    "export_baseline_csv": f"SELECT failure_cycle, {_INPUTS} FROM curated WHERE hour IN ('08', '19') AND unit_number % 3 <> 0",
    "mean_baseline": f"""
SELECT filename, unit_number, cycle, failure_cycle,
       (SELECT avg(failure_cycle) FROM curated WHERE unit_number % 3 <> 0 AND {" AND ".join(f"{c} IS NOT NULL" for c in FEATURES)}) AS prediction
FROM curated WHERE unit_number % 3 = 0 AND {" AND ".join(f"{c} IS NOT NULL" for c in FEATURES)}""",
    "baseline_statistics": f"""
SELECT feature, count(value) AS present, count(*) - count(value) AS missing, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, max(value) AS max, list_transform(
         quantile_cont(value, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]), lambda q: round(q, 9)) AS edges
FROM (SELECT {_AS_DOUBLES} FROM curated WHERE hour IN ('08', '19') AND unit_number % 3 <> 0)
     UNPIVOT INCLUDE NULLS (value FOR feature IN ({_INPUTS})) GROUP BY feature""",
}

UNION_SOURCES_SQL = TEST_TOKENS_SQL + f""", curated AS ({CURATED_SQL})
SELECT 'train' AS set, filename, unit_number, cycle, failure_cycle AS rul FROM curated
UNION ALL
SELECT 'test', filename, unit_number, cycle,
       max(cycle) OVER (PARTITION BY filename, unit_number) + remaining_cycles - cycle
FROM r JOIN truth USING (filename, unit_number)
"""

OBSERVED_LENGTHS_SQL = TEST_TOKENS_SQL + f"""
SELECT {_QUARTILES.format("n")} FROM (SELECT CAST(max(cycle) AS DOUBLE) AS n FROM r GROUP BY filename, unit_number)
"""

ORACLES = {
    "curate_rul_labels": CURATED_SQL,
    "fleet_split_summary": FLEET_SPLIT_SUMMARY_SQL,
    "true_lifetime": TRUE_LIFETIME_SQL,
}

# Views and summaries by the name of their job.
VIEWS = {
    "union_sources": UNION_SOURCES_SQL,
    "observed_length_distribution": OBSERVED_LENGTHS_SQL,
    **{name: f"WITH curated AS ({CURATED_SQL}) {sql}" for name, sql in OVER_CURATED.items()},
}

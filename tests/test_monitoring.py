"""Payload parsing, baseline profile and violations on made-up captures."""

from turbolife.operators import monitoring as MO


def test_parse_predictions(spark):
    rows = [(1, "1,2.5, x ,4", " 12.5 "), (2, "", None), (3, "1,NaN", "n/a")]
    df = spark.createDataFrame(rows, "capture_id long, input_data string, output_data string")
    got = {r.capture_id: r for r in MO.parse_predictions(df).collect()}
    assert got[1].prediction == 12.5 and got[1].n_inputs == 4 and got[1].inputs == [1.0, 2.5, None, 4.0]
    assert got[2].prediction is None and got[2].n_inputs == 1
    assert got[3].inputs == [1.0, None] and got[3].prediction is None


def test_violations_flag_bad_traffic(spark):
    feats = ["a", "b"]
    base = spark.createDataFrame([(float(i), float(i % 7) + 0.5) for i in range(1, 101)], "a double, b double")
    profile = MO.baseline_profile(base, feats)
    prof = {r.feature: r for r in profile.collect()}
    assert prof["a"].kind == "integral" and prof["b"].kind == "fractional" and prof["a"].non_negative
    # Made-up captured payloads: one negated, one fractional, one short, then shifted values.
    rows = [(1, "-5,1.5", "1"), (2, "2.5,1.5", "1"), (3, "7", "1")] + \
           [(10 + i, f"{500 + i},{i % 7 + 0.5}", "1") for i in range(40)]
    caps = MO.parse_predictions(spark.createDataFrame(rows, "capture_id long, input_data string, output_data string"))
    got = {(r.feature, r.check): r for r in MO.violations(caps, profile, feats).collect()}
    assert got[("*", "column_count")].observed == 1.0
    assert got[("a", "negative")].observed == 1.0
    assert got[("a", "data_type")].observed == 1.0
    assert got[("a", "drift")].observed > 0.25
    assert ("b", "drift") not in got


def test_payload_problems_order(spark):
    rows = [("e1", "1,2", "3"), ("e2", "x,2,3", "3"), ("e3", "0,2,3", "3"), ("e4", "1,2,3", None),
            ("e5", "1,2,3", "4")]
    df = MO.parse_predictions(spark.createDataFrame(rows, "event_id string, input_data string, output_data string"),
                              ["event_id"])
    got = {r.event_id: r.problem for r in MO.payload_problems(df, 3).collect()}
    assert got == {"e1": "field_count", "e2": "not_numeric", "e3": "negative_cycle", "e4": "no_response"}

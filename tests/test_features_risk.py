import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import column, series
from vitalspark.config import SeriesSpec
from vitalspark.operators.alerts import alert_reason, should_alert, simple_alert
from vitalspark.operators.features import derived_indices, rolling_stats, zscore
from vitalspark.operators.risk import anomaly_component, risk_level, rolling_slope
from vitalspark.plans.batch import featurize, flag_and_clean, smooth_flags
from vitalspark.plans.series import number_series


def test_rolling_std_and_zscore(spark):
    df = number_series(series(spark, hr=[1.0, 2.0, 3.0]))
    std = column(rolling_stats(df), "heart_rate_std_60s")
    assert std[0] is None
    assert std[1] == pytest.approx(0.707107, abs=1e-6) and std[2] == pytest.approx(1.0)
    z = column(zscore(df), "heart_rate_zscore")
    assert z == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)


def test_zscore_constant_is_null(spark):
    assert column(zscore(number_series(series(spark, hr=[5.0] * 4))), "heart_rate_zscore") == [None] * 4


def test_slope_vector(spark):
    df = number_series(series(spark, hr=[1.0, 2.0, 3.0]))
    assert column(rolling_slope(df), "heart_rate_slope") == pytest.approx([0.0, 1.0, 1.0])


@pytest.mark.parametrize("chunk", [350, 16384])
def test_slope_matches_least_squares_with_gaps(spark, chunk):
    rng = random.Random(3)
    vals = [None if rng.random() < 0.05 else 80 + rng.gauss(0, 5) + 0.01 * i for i in range(800)]
    spec = SeriesSpec(chunk_rows=chunk)
    got = column(rolling_slope(number_series(series(spark, hr=vals), spec), spec), "heart_rate_slope")
    for i in (0, 1, 5, 299, 300, 349, 350, 351, 600, 799):
        xs = [j for j in range(max(0, i - 299), i + 1) if vals[j] is not None]
        ys = [vals[j] for j in xs]
        want = np.polyfit(xs, ys, 1)[0] if len(xs) >= 2 else 0.0
        assert got[i] == pytest.approx(want, rel=1e-7, abs=1e-9)


def test_derived_indices_example(spark):
    df = derived_indices(series(spark, hr=[75.0], spo2=[98.0], sbp=[120.0], dbp=[80.0]))
    r = df.first()
    assert r.shock_index == 0.625 and r.map == pytest.approx(93.333333, abs=1e-6)
    zero = derived_indices(series(spark, hr=[75.0], sbp=[0.0])).first()
    assert zero.shock_index is None


def test_anomaly_component_and_levels(spark):
    df = spark.createDataFrame([(-0.375,), (-0.5,), (-0.75,)], "anomaly_score double")
    assert [r[0] for r in df.select(anomaly_component(df.columns)).collect()] == [8.75, 10.0, 10.0]
    s = spark.createDataFrame([(x,) for x in (0.0, 3.0, 3.01, 6.0, 8.0, 8.01)], "risk_score double")
    got = [r[0] for r in s.select(risk_level("risk_score")).collect()]
    assert got == ["LOW", "LOW", "MODERATE", "MODERATE", "HIGH", "CRITICAL"]


def test_confidence_rounding_silences_critical(spark):
    # 60 flagged rows (heart rate out of range) with high motion.
    df = number_series(series(spark, hr=[300.0] * 60, motion=[2.5] * 60))
    from vitalspark.plans.batch import flag_and_clean

    out = featurize(flag_and_clean(df, checkpoint=False), checkpoint=False)
    last = out.orderBy(F.desc("seq")).first()
    assert last.confidence == 0.49999999999999994
    row = spark.createDataFrame([(9.0, "CRITICAL", last.confidence)], "risk_score double, risk_level string, confidence double")
    assert row.select(should_alert()).first()[0] is False
    assert row.select(should_alert(0.0)).first()[0] is True


def test_alert_rules_and_reasons(spark):
    rows = [
        (9.0, "CRITICAL", 0.9, 150.0, 85.0, 85.0, 1.76, 65.0),
        (7.0, "HIGH", 0.6, 80.0, 97.0, 120.0, 0.6, 90.0),
        (5.0, "MODERATE", 0.8, 80.0, 97.0, 120.0, 0.6, 90.0),
        (4.9, "MODERATE", 0.9, 80.0, 97.0, 120.0, 0.6, 90.0),
        (7.0, "HIGH", 0.61, 80.0, 97.0, 120.0, 0.6, 90.0),
    ]
    df = spark.createDataFrame(
        rows, "risk_score double, risk_level string, confidence double, heart_rate double, spo2 double, sbp double, shock_index double, map double"
    )
    df = df.withColumn("should_alert", should_alert())
    df = df.withColumn("alert_reason", alert_reason(df.columns)).withColumn("simple_alert", simple_alert())
    got = df.collect()
    assert [r.should_alert for r in got] == [True, True, True, False, True]
    assert got[0].alert_reason == (
        "CRITICAL risk level; Severe tachycardia (HR > 140); Critical hypoxia (SpO2 < 90%); "
        "Hypotension (SBP < 90); Shock index > 1.0; Critical MAP < 70"
    )
    assert got[1].alert_reason is None
    assert [r.simple_alert for r in got] == [True, False, False, False, True]


def test_smoothing_vector(spark):
    flags = [True] * 15 + [False] * 15
    df = number_series(series(spark, hr=[80.0] * 30)).withColumn("is_anomaly", F.col("seq") < 15)
    out = smooth_flags(df, 30, SeriesSpec(chunk_rows=40))
    got = column(out, "is_anomaly")
    assert got[:29] == [True] * 29 and got[29] is False
    assert flags[0]


@pytest.mark.parametrize("chunk", [31, 16384])
def test_smoothing_matches_brute_force(spark, chunk):
    rng = random.Random(9)
    flags = [rng.random() < 0.45 for _ in range(200)]
    rows = spark.createDataFrame([(1, i, f) for i, f in enumerate(flags)], "patient_id bigint, seq bigint, is_anomaly boolean")
    got = column(smooth_flags(rows, 30, SeriesSpec(chunk_rows=chunk)), "is_anomaly")
    want = []
    for i, f in enumerate(flags):
        frame = flags[max(0, i - 29) : i + 1]
        want.append(sum(frame) / len(frame) > 0.5 if len(frame) >= 15 else f)
    assert got == want


@pytest.mark.parametrize("batch", [7, 10000])
def test_trailing_statistics_equal_those_of_windows(spark, batch):
    gen = random.Random(3)
    values = [None if gen.random() < 0.1 or 100 <= i < 170 else gen.uniform(40, 180) for i in range(400)]
    df = series(spark, hr=values).union(series(spark, hr=values[:90], patient=2)).union(series(spark, hr=[None, 5.0], patient=3))
    df = number_series(df)
    names = [f"heart_rate_{k}_60s" for k in ("mean", "std", "min", "max")]
    read = lambda out: sorted(out.select("patient_id", "seq", *names).collect(), key=lambda r: r[:2])
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch))
    try:
        got = read(rolling_stats(df, SeriesSpec(chunk_rows=64)))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert got == read(rolling_stats(df, SeriesSpec(bounded=True)))


def test_narrow_features_keep_only_what_scoring_reads(spark):
    rows = flag_and_clean(number_series(series(spark, hr=[80.0, 90.0, None, 85.0])), checkpoint=False)
    wide, narrow = featurize(rows, checkpoint=False), featurize(rows, checkpoint=False, narrow=True)
    left_out = {f"{v}_{k}" for v in ("heart_rate", "spo2", "sbp", "dbp") for k in ("min_60s", "max_60s", "cleaned")}
    assert set(wide.columns) - set(narrow.columns) == left_out
    key = lambda r: r["seq"]
    assert sorted(wide.select(*narrow.columns).collect(), key=key) == sorted(narrow.collect(), key=key)

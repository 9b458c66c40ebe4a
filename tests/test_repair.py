import pytest
from pyspark.sql import functions as F

from conftest import column, series
from vitalspark.config import SeriesSpec
from vitalspark.operators.artifacts import detect_artifacts
from vitalspark.operators.repair import (
    clean_interpolate,
    clean_median,
    clean_remove,
    clean_signal,
    fill_gaps,
    interpolate_chunked,
)
from vitalspark.plans.batch import flag_and_clean
from vitalspark.plans.series import chunked, number_series


@pytest.mark.parametrize("chunk", [2, 3, 16384])
def test_interpolation_vector(spark, chunk):
    # The vector after blanking: interpolation alone, across chunk edges.
    vals = [None, 10.0, None, None, None, None, None, None, None, 90.0, None]
    spec = SeriesSpec(chunk_rows=chunk)
    df = number_series(series(spark, hr=[80.0] * 11), spec)
    df = df.withColumns({f"{v}_cleaned": F.col(v) for v in ("spo2", "sbp", "dbp")})
    blanks = spark.createDataFrame(list(enumerate(vals)), "seq bigint, heart_rate_cleaned double")
    df = df.join(blanks, "seq")
    out = interpolate_chunked(chunked(df, spec), spec)
    assert column(out, "heart_rate_cleaned") == [10.0, 10.0, 20.0, 30.0, 40.0, 50.0, 60.0, 60.0, 60.0, 90.0, 90.0]


def test_flagged_rows_blank_every_channel(spark):
    vals = [80.0, 81.0, None, 83.0, 84.0]
    out = clean_interpolate(detect_artifacts(number_series(series(spark, hr=vals, spo2=[97.0, 96.0, 95.0, 94.0, 93.0]))))
    assert column(out, "heart_rate_cleaned") == [80.0, 81.0, 82.0, 83.0, 84.0]
    assert column(out, "spo2_cleaned") == [97.0, 96.0, 95.0, 94.0, 93.0]


def test_every_row_flagged_stays_null(spark):
    df = detect_artifacts(number_series(series(spark, hr=[300.0] * 5)))
    out = clean_interpolate(df)
    assert column(out, "heart_rate_cleaned") == [None] * 5


def test_median_vector(spark):
    out = clean_median(number_series(series(spark, hr=[50.0, 10.0, 90.0, 30.0, 70.0])))
    assert column(out, "heart_rate_cleaned") == [10.0, 30.0, 50.0, 30.0, 30.0]


def test_median_leading_gap_is_null(spark):
    out = clean_median(number_series(series(spark, hr=[None, 10.0, 20.0, 30.0, 40.0, 50.0])))
    got = column(out, "heart_rate_cleaned")
    assert got[0] is None and got[1] is None and got[2] is None
    assert got[3] == 30.0


def test_remove_and_fill(spark):
    df = detect_artifacts(number_series(series(spark, hr=[80.0, 300.0, None, 82.0])))
    assert column(clean_remove(df), "heart_rate_cleaned") == [80.0, None, None, 82.0]
    filled = fill_gaps(number_series(series(spark, hr=[None, 2.0, None, 4.0])))
    assert column(filled, "heart_rate_filled") == [2.0, 2.0, 2.0, 4.0]


def test_unknown_method_raises(spark):
    with pytest.raises(ValueError):
        clean_signal(number_series(series(spark, hr=[80.0])), method="spline")


def test_neighbours_on_both_sides_are_found_in_one_order(spark):
    out = clean_interpolate(detect_artifacts(number_series(series(spark, hr=[80.0, None, 90.0]))))
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Window" in line and "seq" in line.split("], [")[-1] and "DESC" in line.split("], [")[-1]]


@pytest.mark.parametrize("chunk", [4, 16384])
def test_rows_away_from_flags_skip_the_repair(spark, chunk):
    vals = [300.0, 80.0, 80.0, 80.0, None, None, None, None, None, 86.0, 86.0, 86.0, 86.0, 86.0, None]
    spec = SeriesSpec(chunk_rows=chunk)
    df = number_series(series(spark, hr=vals), spec)
    whole, parts = (flag_and_clean(df, spec, checkpoint=c) for c in (False, True))
    assert sorted(whole.columns) == sorted(parts.columns)
    assert column(parts, "heart_rate_cleaned") == column(whole, "heart_rate_cleaned")
    assert "Union" in parts._jdf.queryExecution().optimizedPlan().toString()

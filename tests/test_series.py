from datetime import timedelta

from pyspark.sql import functions as F

from conftest import T0, series
from vitalspark.config import SeriesSpec
from vitalspark.plans.series import CHUNK, chunked, forward_fill, forward_fill_saved, nearest_present, number_series
from vitalspark.session import materialize


def test_seq_is_dense_and_ordered_across_buckets(spark):
    # Readings 20 minutes apart in shuffled order, numbered with 1-hour buckets
    # summed in groups of 2, so offsets cross both levels.
    rows = [(T0 + timedelta(minutes=20 * i), 1, float(i)) for i in range(30)]
    rows += [(T0 + timedelta(minutes=7 * i), 2, float(i)) for i in range(10)]
    df = spark.createDataFrame(rows[::-1], "timestamp timestamp, patient_id bigint, heart_rate double")
    spec = SeriesSpec(order=("timestamp", "heart_rate"), bucket_seconds=3600, buckets_per_group=2)
    out = number_series(df, spec).orderBy("patient_id", "seq").collect()
    p1 = [r for r in out if r.patient_id == 1]
    assert [r.seq for r in p1] == list(range(30))
    assert [r.heart_rate for r in p1] == [float(i) for i in range(30)]
    assert [r.seq for r in out if r.patient_id == 2] == list(range(10))


def test_ties_and_nulls_first(spark):
    rows = [(T0, 1, 80.0), (T0, 1, None), (T0, 1, 70.0), (T0, 1, 70.0)]
    df = spark.createDataFrame(rows, "timestamp timestamp, patient_id bigint, heart_rate double")
    out = number_series(df, SeriesSpec(order=("timestamp", "heart_rate"))).orderBy("seq").collect()
    assert [r.heart_rate for r in out] == [None, 70.0, 70.0, 80.0]


def test_nearest_present_crosses_chunks(spark):
    vals = [None, None, 5.0, None, None, None, None, None, 9.0, None, None]
    df = series(spark, hr=vals)
    spec = SeriesSpec(chunk_rows=3)
    numbered = number_series(df, spec)
    out = nearest_present(chunked(numbered, spec), ["heart_rate"], spec).orderBy("seq").collect()
    prev = [r["_prev_heart_rate"] for r in out]
    nxt = [r["_next_heart_rate"] for r in out]
    assert [p.v if p else None for p in prev] == [None, None, 5.0, 5.0, 5.0, 5.0, 5.0, 5.0, 9.0, 9.0, 9.0]
    assert [p.v if p else None for p in nxt] == [5.0, 5.0, 5.0, 9.0, 9.0, 9.0, 9.0, 9.0, 9.0, None, None]
    assert [p.s if p else None for p in nxt][:3] == [2, 2, 2]


def test_forward_fill_with_backward(spark):
    df = number_series(series(spark, hr=[None, 1.0, None, None, 4.0, None]), SeriesSpec(chunk_rows=2))
    spec = SeriesSpec(chunk_rows=2)
    out = forward_fill(chunked(df, spec), ["heart_rate"], spec, backward=True).drop(CHUNK)
    assert [r.heart_rate for r in out.orderBy("seq").collect()] == [1.0, 1.0, 1.0, 1.0, 4.0, 4.0]


def test_filling_sorts_a_series_in_one_direction(spark, capsys):
    spec = SeriesSpec(chunk_rows=2)
    forward_fill(chunked(number_series(series(spark, hr=[None, 1.0]), spec), spec), ["heart_rate"], spec, backward=True).explain()
    assert "DESC" not in capsys.readouterr().out


def test_filling_a_saved_table_sorts_only_rows_around_gaps(spark):
    # Gaps at both ends, across chunk edges and in a second column.
    hr = [None, None, 3.0, None, None, None, None, 8.0] + [9.0] * 80 + [None]
    spo2 = [90.0] * 20 + [None] + [91.0] * 68
    for size in (4, 16384):
        spec = SeriesSpec(chunk_rows=size)
        df = materialize(chunked(number_series(series(spark, hr=hr, spo2=spo2), spec), spec))
        for backward in (False, True):
            fill = lambda f: f(df, ["heart_rate", "spo2"], spec, backward=backward)
            found = fill(forward_fill_saved)
            order = lambda rows: rows.select("seq", "heart_rate", "spo2").orderBy("seq").collect()
            assert order(found) == order(fill(forward_fill))
            saved = found.where("seq BETWEEN 25 AND 40")
            assert saved.count() == 16
            assert "Union" in found._jdf.queryExecution().optimizedPlan().toString()

import pytest

from conftest import column, series
from vitalspark.config import SeriesSpec
from vitalspark.operators.artifacts import detect_artifacts
from vitalspark.plans.series import number_series

SPIKES = [
    ([80, 80, 130, 80, 80, 80, 80], [2, 3]),
    ([80, 80, 45, 80, 80, 80, 80], [2, 3, 4]),
    ([80, 80, 130, 131, 132, 133, 134], [2]),
    ([80, 80, 80, 80, 45, 80, 80], [4, 5]),
    ([80, 80, 130, None, 80, 81, 80], [2]),
]


def flagged_rows(df, name):
    return [i for i, v in enumerate(column(df, name)) if v]


@pytest.mark.parametrize("chunk", [4, 16384])
@pytest.mark.parametrize("hr,expected", SPIKES)
def test_spike_vectors(spark, hr, expected, chunk):
    spec = SeriesSpec(chunk_rows=chunk)
    df = detect_artifacts(number_series(series(spark, hr=[None if v is None else float(v) for v in hr]), spec), spec)
    assert flagged_rows(df, "artifact_spike") == expected


def test_range_vector(spark):
    df = detect_artifacts(number_series(series(spark, hr=[39.9, 40.0, 200.0, 200.1, None])))
    assert flagged_rows(df, "artifact_range") == [0, 3]
    assert flagged_rows(df, "artifact_dropout") == [4]
    assert None not in column(df, "artifact_range")


@pytest.mark.parametrize("chunk", [4, 16384])
def test_motion_vector(spark, chunk):
    spec = SeriesSpec(chunk_rows=chunk)
    df = detect_artifacts(number_series(series(spark, motion=[2.0, 0.0, 0.0, 0.0, 2.1, 0.0, 0.0, 0.0]), spec), spec)
    assert flagged_rows(df, "artifact_motion") == [2, 3, 4, 5, 6]


def test_missing_motion_column_and_patients_independent(spark):
    a = series(spark, hr=[80.0, 80.0, 130.0], patient=1).drop("motion_vibration")
    b = series(spark, hr=[80.0] * 3, patient=2).drop("motion_vibration")
    df = detect_artifacts(number_series(a.unionByName(b)))
    assert column(df, "artifact_motion") == [False] * 6
    assert column(df, "artifact_spike", patient=2) == [False] * 3

import random

import pytest

from conftest import series
from vitalspark.config import FeatureConfig, RiskConfig, SeriesSpec
from vitalspark.operators.features import rate_of_change, rolling_stats
from vitalspark.operators.risk import data_confidence, rolling_slope
from vitalspark.plans import series as chunks
from vitalspark.plans.series import number_series, with_arrays


@pytest.fixture(scope="module")
def rows(spark):
    """Readings made up for the test, with single gaps, a long one and artifacts."""
    draw = random.Random(3)
    hr = [None if draw.random() < 0.2 or 40 <= i < 90 else draw.gauss(80, 9) for i in range(250)]
    both = series(spark, hr=hr).unionByName(series(spark, hr=[73.3] * 30, patient=2))
    return number_series(both).selectExpr("* EXCEPT (timestamp, scenario)", "seq % 7 = 0 AS artifact_any").localCheckpoint()


@pytest.mark.parametrize(
    "find",
    [
        lambda df, spec: rolling_stats(df, spec, FeatureConfig(window=20)),
        rate_of_change,
        lambda df, spec: rolling_slope(df, spec, RiskConfig(slope_window=45)),
        lambda df, spec: data_confidence(df, spec, RiskConfig(confidence_window=20)),
    ],
)
def test_chunks_find_what_windows_over_whole_series_find(rows, find):
    whole = find(rows, SeriesSpec(bounded=True)).orderBy("patient_id", "seq")
    cut = find(rows, SeriesSpec(chunk_rows=64)).select(*whole.columns).orderBy("patient_id", "seq")
    for want, got in zip(whole.collect(), cut.collect(), strict=True):
        for name, value in want.asDict().items():
            assert got[name] == (None if value is None else pytest.approx(value, rel=1e-9, abs=1e-9)), name


def test_large_tables_are_sorted_in_small_parts(rows, monkeypatch):
    monkeypatch.setattr(chunks, "ROWS_PER_PART", 20)
    step = ({"one": "double"}, lambda column: {"one": (column("seq")[0] * 0 + 1, column("seq")[1])})
    found = with_arrays(rows, 1, 0, [step], SeriesSpec(chunk_rows=16), count=280)
    assert found.rdd.getNumPartitions() == 280 // 20 + 1
    assert found.where("one = 1").count() == 280

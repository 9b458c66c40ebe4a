import math

import numpy as np
import pytest
from conftest import T0, series

from vitalspark.config import SeriesSpec
from vitalspark.operators.decline import cumulative_decline, first_declines
from vitalspark.plans.series import number_series


def expected(values, sign, baseline, slack=0.5):
    """Declines one after another, and the row where each one's run began."""
    known = np.array([v for v in values[:baseline] if v is not None])
    mean, sd = known.mean(), known.std() or 1.0
    declines, onsets, last, onset = [], [], 0.0, None
    for i, v in enumerate(values):
        now = last if v is None else max(0.0, last + sign * (v - mean) / sd - slack)
        onset = i if now > 0 and last <= 0 else onset
        declines.append(now)
        onsets.append(onset)
        last = now
    return declines, onsets


def test_declines_against_own_baseline(spark):
    rng = np.random.default_rng(3)
    rates = [float(x) for x in 80 + rng.normal(0, 2, 400) + np.maximum(0, np.arange(400) - 250) * 0.05]
    rates[120] = None
    spo2 = [97.0 - (i > 300) for i in range(400)]
    rows = number_series(series(spark, hr=rates, spo2=spo2).unionByName(series(spark, hr=[80.0] * 5, patient=2)))
    got = cumulative_decline(rows, baseline_rows=60, spec=SeriesSpec(chunk_rows=37)).orderBy("patient_id", "seq").collect()
    for name, values, sign in (("heart_rate", rates, 1), ("spo2", spo2, -1)):
        declines, onsets = expected(values, sign, 60)
        assert [r[f"{name}_decline"] for r in got[:400]] == pytest.approx(declines, abs=1e-9)
        assert [r[f"{name}_onset"]["s"] for r in got[:400]] == onsets
    assert [r["heart_rate_decline"] for r in got[400:]] == [0.0] * 5


def test_first_declines(spark):
    # One step of 1 above a flat baseline adds 0.5 a row: 2 is exceeded at the fifth.
    rates = [80.0] * 10 + [81.0] * 3 + [70.0] + [81.0] * 20
    rows = number_series(series(spark, hr=rates, spo2=[None] * 34))
    found = first_declines(cumulative_decline(rows, 10), {"heart_rate": 2.0, "spo2": 2.0, "sbp": None}).collect()
    got = {r["vital"]: r for r in found}
    assert set(got) == {"heart_rate", "spo2", "sbp"}
    assert ((got["heart_rate"]["onset_at"] - T0).seconds, (got["heart_rate"]["detected_at"] - T0).seconds) == (14, 18)
    assert got["heart_rate"]["peak"] == 10.0 and got["spo2"]["peak"] is None
    assert got["sbp"]["peak"] == 0.0 and got["sbp"]["detected_at"] is None and math.isclose(got["spo2"]["threshold"], 2.0)

"""The batch flow gives the same rows whatever the chunk size.

With 320-row chunks the longest recordings of sf0.01 span several chunks, so
every overlap and cross-chunk carry is exercised on real data.
"""

import math
import os

from vitalspark.config import SeriesSpec
from vitalspark.plans.batch import clean_recordings, featurize
from vitalspark.sources.readings import read_readings


def _rows(spark, folder, spec):
    df = featurize(clean_recordings(read_readings(spark, f"{folder}/vitals.parquet"), spec), spec).drop("_chunk")
    cols = sorted(df.columns)
    return cols, {(r.patient_id, r.seq): r for r in df.select(*cols).collect()}


def test_small_chunks_match_default(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    cols, small = _rows(spark, folder, SeriesSpec(chunk_rows=320))
    _, big = _rows(spark, folder, SeriesSpec())
    assert small.keys() == big.keys()
    for k in big:
        for c in cols:
            a, b = small[k][c], big[k][c]
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9), (k, c, a, b)
            else:
                assert a == b, (k, c, a, b)

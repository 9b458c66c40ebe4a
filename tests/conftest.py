import os
import sys
import tempfile
from datetime import datetime, timedelta

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = (
        SparkSession.builder.master("local[4]")
        .appName("vitalspark-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .config("spark.checkpoint.dir", ckpt)
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_root():
    root = os.environ["TEST_DATA_DIR"]
    return root


T0 = datetime(2025, 1, 1, 0, 0, 0)

COLUMNS = "timestamp timestamp, patient_id bigint, heart_rate double, spo2 double, sbp double, dbp double, motion_vibration double, scenario string, event_time_sec double"


def series(spark, hr=None, spo2=None, sbp=None, dbp=None, motion=None, patient=1, scenario="normal_transport", event=None, start=0):
    """A 1 Hz series of one patient; unspecified channels hold normal values."""
    n = max(len(x) for x in (hr, spo2, sbp, dbp, motion) if x is not None)
    hr = hr or [80.0] * n
    spo2 = spo2 or [97.0] * n
    sbp = sbp or [120.0] * n
    dbp = dbp or [80.0] * n
    motion = motion or [0.5] * n
    rows = [
        (T0 + timedelta(seconds=start + i), patient, hr[i], spo2[i], sbp[i], dbp[i], motion[i], scenario, event)
        for i in range(n)
    ]
    return spark.createDataFrame(rows, COLUMNS)


def column(df, name, patient=None):
    if patient is not None:
        df = df.where(df.patient_id == patient)
    return [r[name] for r in df.orderBy("patient_id", "seq").select(name).collect()]

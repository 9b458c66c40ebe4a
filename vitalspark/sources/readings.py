"""Reading tables: load with the fixed schema, save, and save per patient.

NaN in any DOUBLE column becomes NULL on load, because Spark orders NaN above
every number (``NaN > 200`` is true) and a missing value must never pass or
trip a threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from vitalspark.functions.columns import nan_to_null

READING_SCHEMA = StructType(
    [
        StructField("timestamp", TimestampType()),
        StructField("patient_id", LongType()),
        StructField("heart_rate", DoubleType()),
        StructField("spo2", DoubleType()),
        StructField("sbp", DoubleType()),
        StructField("dbp", DoubleType()),
        StructField("motion_vibration", DoubleType()),
        StructField("scenario", StringType()),
        StructField("event_time_sec", DoubleType()),
    ]
)

OPTIONAL_COLUMNS = ("motion_vibration", "event_time_sec")


def conform_readings(df: DataFrame) -> DataFrame:
    """Project onto the nine-column reading schema.

    Columns are matched by name and cast; a column the input lacks is NULL;
    NaN becomes NULL in DOUBLE columns.  Extra columns are dropped.
    """
    present = set(df.columns)
    cols = []
    for field in READING_SCHEMA.fields:
        c = F.col(field.name).cast(field.dataType) if field.name in present else F.lit(None).cast(field.dataType)
        if isinstance(field.dataType, DoubleType):
            c = nan_to_null(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def read_readings(spark: SparkSession, *paths: str, fmt: str = "parquet") -> DataFrame:
    """Load one or more reading tables with the fixed schema.

    Several inputs are combined by column name.  CSV inputs need a header and
    microsecond timestamps; they are read as text and cast, so a file
    without an optional column still loads.
    """
    if not paths:
        raise ValueError("read_readings needs at least one path")
    frames = []
    for p in paths:
        if fmt == "csv":
            raw = spark.read.option("header", True).option("nanValue", "NaN").csv(p)
        else:
            raw = spark.read.format(fmt).load(p)
        frames.append(conform_readings(raw))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def write_stage(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Save a stage table, replacing any earlier copy at ``path``.

    CSV keeps all six fraction digits of timestamps (written in UTC) and
    writes NULL as an empty, unquoted field so it reads back as NULL.
    """
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer = (
            writer.option("header", True)
            .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
            .option("emptyValue", '""')
            .option("timeZone", "UTC")
        )
        writer.csv(path)
    else:
        writer.format(fmt).save(path)


def read_stage(spark: SparkSession, path: str, schema: StructType = READING_SCHEMA, fmt: str = "parquet") -> DataFrame:
    """Read a stage table written by :func:`write_stage` with its schema."""
    if fmt == "csv":
        return (
            spark.read.schema(schema)
            .option("header", True)
            .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
            .option("timeZone", "UTC")
            .csv(path)
        )
    return spark.read.schema(schema).format(fmt).load(path)


def write_by_patient(df: DataFrame, path: str, key: str = "patient_id") -> None:
    """Save readings as one folder per patient (``key=value``).

    The rebalance hint lets adaptive execution split a patient that holds
    many rows over several writers and merge small patients, so neither a
    long stay nor many short ones make a poor set of files.
    """
    df.hint("rebalance", key).write.mode("overwrite").partitionBy(key).parquet(path)


def read_patients(spark: SparkSession, path: str, patient_ids=None, key: str = "patient_id") -> DataFrame:
    """Read a per-patient table; with ``patient_ids`` only their folders are listed."""
    df = spark.read.parquet(path)
    df = df.withColumn(key, F.col(key).cast(LongType()))
    if patient_ids is not None:
        df = df.where(F.col(key).isin(list(patient_ids)))
    return df

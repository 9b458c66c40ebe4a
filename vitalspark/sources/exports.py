"""Monitor CSV exports stored one text line per row.

Each file carries its own header, so columns are matched by name per file.
Lines that do not parse go to a quarantine with a reason instead of failing
the job or silently losing values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.sources.readings import READING_SCHEMA

NUMBER_COLUMNS = ("heart_rate", "spo2", "sbp", "dbp", "motion_vibration", "event_time_sec")
# 'yyyy-MM-dd HH:mm:ss' with an optional fraction of up to six digits.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
INTEGER_PATTERN = r"^[+-]?\d+$"


def _clean_text(c):
    """Drop a leading byte-order mark and trailing carriage returns."""
    return F.regexp_replace(F.regexp_replace(c, "^﻿", ""), "\r+$", "")


def _cell(fields, index):
    v = F.trim(F.try_element_at(fields, (index + F.lit(1)).cast("int")))
    return F.when((v == F.lit("")) | (F.lower(v) == F.lit("nan")), F.lit(None).cast("string")).otherwise(v)


def parse_export_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split export lines into parsed readings and quarantined lines.

    Returns ``(readings, quarantine)``.  Readings carry ``path`` and
    ``line_no``; the quarantine carries ``path, line_no, text, reason``.
    Empty lines are skipped.  Output, quarantine and empty lines together
    account for every line after a header.
    """
    text = lines.select("path", "line_no", "text", _clean_text(F.col("text")).alias("_line"))
    headers = text.where(F.col("line_no") == F.lit(1)).select(
        "path", F.transform(F.split("_line", ","), lambda h: F.trim(h)).alias("_header")
    )
    data = text.where((F.col("line_no") > F.lit(1)) & (F.col("_line") != F.lit("")))
    data = data.join(headers, "path", "left")
    data = data.withColumn("_fields", F.split("_line", ",", -1))

    cells = {}
    for field in READING_SCHEMA.fields:
        idx = F.array_position(F.col("_header"), F.lit(field.name)) - F.lit(1)
        cells[f"_raw_{field.name}"] = F.when(idx >= F.lit(0), _cell(F.col("_fields"), idx))
    data = data.withColumns(cells)

    raw = {f.name: F.col(f"_raw_{f.name}") for f in READING_SCHEMA.fields}
    ts = F.when(raw["timestamp"].rlike(TIMESTAMP_PATTERN), F.expr("try_cast(concat(_raw_timestamp, 'Z') as timestamp)"))
    pid = F.when(raw["patient_id"].rlike(INTEGER_PATTERN), F.expr("try_cast(_raw_patient_id as bigint)"))
    parsed = {"timestamp": ts, "patient_id": pid, "scenario": raw["scenario"]}
    for c in NUMBER_COLUMNS:
        parsed[c] = F.expr(f"try_cast(_raw_{c} as double)")
    data = data.withColumns(parsed)

    problems = [
        F.when(F.col("_header").isNull(), F.lit("file has no header line")),
        F.when(F.size("_fields") != F.size("_header"), F.lit("field count differs from header")),
        F.when(F.col("timestamp").isNull(), F.lit("timestamp missing or unparsable")),
        F.when(F.col("patient_id").isNull(), F.lit("patient_id missing or not an integer")),
    ]
    for c in NUMBER_COLUMNS:
        problems.append(F.when(raw[c].isNotNull() & F.col(c).isNull(), F.lit(f"{c} is not a number")))
    data = data.withColumn("_reason", F.try_element_at(F.array_compact(F.array(*problems)), F.lit(1)))

    readings = data.where(F.col("_reason").isNull()).select(
        "path", "line_no", *[f.name for f in READING_SCHEMA.fields]
    )
    quarantine = data.where(F.col("_reason").isNotNull()).select(
        "path", "line_no", "text", F.col("_reason").alias("reason")
    )
    return readings, quarantine

"""From monitors' CSV exports to alerts."""

from __future__ import annotations

from vitalspark.config import SERIES_ORDER, VITALS, SeriesSpec
from vitalspark.plans.batch import score_readings_table
from vitalspark.plans.jobs import model, output_path, table
from vitalspark.plans.service import with_alerts
from vitalspark.session import materialize, writes_result
from vitalspark.sources.exports import parse_export_lines

# Equal readings of a patient follow the order of their files and lines.
EXPORT_SPEC = SeriesSpec(order=(*SERIES_ORDER, "path", "line_no"))
EXPORT_COLUMNS = (
    "path",
    "line_no",
    "patient_id",
    "timestamp",
    *VITALS,
    "artifact_any",
    "anomaly_score",
    "is_anomaly",
    "risk_score",
    "risk_level",
    "confidence",
    "should_alert",
    "alert_reason",
)


@writes_result
def q_score_exports(spark, data_dir, version="v2", model_dir=None, out=None):
    """Parse exported lines, clean and score each patient's series, rate risk.

    Saves the scored readings and, apart from them, lines that do not parse.
    ``model_dir`` is a folder that a fitting job wrote, whose ``version`` then
    takes the place of the served model.
    """
    path = output_path(spark, out, "score_exports")
    readings, quarantine = parse_export_lines(table(spark, data_dir, "export_lines"))
    quarantine.write.parquet(f"{path}/quarantine")
    scored = score_readings_table(materialize(readings, "parsed"), model(spark, model_dir or data_dir, version), EXPORT_SPEC)
    with_alerts(scored, 0.5).select(*EXPORT_COLUMNS).write.parquet(f"{path}/scored")
    return spark.read.parquet(f"{path}/scored")

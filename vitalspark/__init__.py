"""Vital-sign analytics on Spark.

DataFrame operators that flag and repair sensor artifacts in per-patient
vital-sign series, build rolling features, fit and apply an isolation forest,
rate risk, raise explained alerts and report data quality and detection
accuracy, in batch and on Structured Streaming.

The thresholds are those of an analysis tool and are not clinically
validated; results are decision support only.
"""

__version__ = "0.1.0"

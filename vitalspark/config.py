"""Thresholds, bands and weights used by the operators.

Every value here defines a result, so each is kept as a plain literal in the
order the rules are evaluated. The dataclasses are frozen so that a job can
take a modified copy (``dataclasses.replace``) without touching the defaults.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The four vital-sign channels, in model order.
VITALS: tuple[str, ...] = ("heart_rate", "spo2", "sbp", "dbp")

# Columns of a raw reading, in storage order.
READING_COLUMNS: tuple[str, ...] = (
    "timestamp",
    "patient_id",
    "heart_rate",
    "spo2",
    "sbp",
    "dbp",
    "motion_vibration",
    "scenario",
    "event_time_sec",
)

# Columns that order the rows of one patient into a series; ties in all of
# them are identical rows.
SERIES_ORDER: tuple[str, ...] = ("timestamp", "heart_rate", "spo2", "sbp", "dbp", "motion_vibration")

NORMAL_SCENARIO = "normal_transport"


@dataclass(frozen=True)
class SeriesSpec:
    """How rows are grouped into ordered series and split for distribution.

    ``chunk_rows`` bounds the rows that one window task holds: a series is cut
    into chunks of that many consecutive rows, each processed with a halo of
    neighbouring rows, so a very long recording never lands in one task.
    ``bucket_seconds`` bounds the rows numbered together when ``seq`` is built.
    """

    keys: tuple[str, ...] = ("patient_id",)
    order: tuple[str, ...] = SERIES_ORDER
    chunk_rows: int = 16384
    bucket_seconds: int = 3600
    # Buckets summed together before the per-series prefix sum, so that the
    # offset table of one very long series is 24 times smaller than its
    # bucket table.
    buckets_per_group: int = 24
    # Series small by construction (the readings of one request): one chunk
    # per series, plain windows, no cross-chunk carries.
    bounded: bool = False


@dataclass(frozen=True)
class ArtifactConfig:
    """Artifact rules of the monitor (rows, 1 Hz)."""

    # Physiological range per channel; values strictly outside are artifacts.
    ranges: dict = field(
        default_factory=lambda: {
            "heart_rate": (40.0, 200.0),
            "spo2": (70.0, 100.0),
            "sbp": (60.0, 250.0),
            "dbp": (40.0, 150.0),
        }
    )
    # Maximum plausible change per second per channel.
    max_rate: dict = field(
        default_factory=lambda: {"heart_rate": 30.0, "spo2": 5.0, "sbp": 40.0, "dbp": 30.0}
    )
    sampling_rate: float = 1.0
    motion_threshold: float = 2.0
    motion_radius: int = 2


# Wider plausibility bounds checked after repair.
PLAUSIBLE_BOUNDS: dict = {
    "heart_rate": (30.0, 220.0),
    "spo2": (60.0, 100.0),
    "sbp": (50.0, 260.0),
    "dbp": (30.0, 160.0),
}

# Inclusive bounds that the scoring service accepts for one reading.
REQUEST_BOUNDS: dict = {
    "heart_rate": (0.0, 300.0),
    "spo2": (0.0, 100.0),
    "sbp": (0.0, 300.0),
    "dbp": (0.0, 200.0),
    "motion_vibration": (0.0, 10.0),
}

INTERPOLATION_LIMIT = 5
MEDIAN_WIDTH = 5


@dataclass(frozen=True)
class FeatureConfig:
    window: int = 60

    def names(self) -> list[str]:
        """The 20 model features, in model order."""
        w = self.window
        return (
            [f"{v}_mean_{w}s" for v in VITALS]
            + [f"{v}_std_{w}s" for v in VITALS]
            + [f"{v}_roc" for v in VITALS]
            + [f"{v}_zscore" for v in VITALS]
            + ["shock_index", "map", "pulse_pressure", "hr_spo2_ratio"]
        )

    def all_names(self) -> list[str]:
        """All 28 feature columns in output order."""
        w = self.window
        rolling = [f"{v}_{s}_{w}s" for v in VITALS for s in ("mean", "std", "min", "max")]
        return (
            rolling
            + [f"{v}_roc" for v in VITALS]
            + [f"{v}_zscore" for v in VITALS]
            + ["shock_index", "map", "pulse_pressure", "hr_spo2_ratio"]
        )


@dataclass(frozen=True)
class ForestConfig:
    n_trees: int = 100
    sample_size: int = 256
    seed: int = 42


@dataclass(frozen=True)
class RiskConfig:
    """Weights and rules of the 0-10 risk score."""

    w_severity: float = 0.4
    w_trend: float = 0.3
    w_anomaly: float = 0.2
    w_combination: float = 0.1
    slope_window: int = 300
    confidence_window: int = 60
    artifact_penalty: float = 0.3
    motion_penalty: float = 0.2
    motion_threshold: float = 2.0
    suppress_threshold: float = 0.5


# Severity ladders: per signal, (comparison, threshold, points); the first rule
# that holds gives the points.
SEVERITY_LADDERS: dict = {
    "heart_rate": [(">", 140.0, 3), (">", 120.0, 2), (">", 100.0, 1), ("<", 40.0, 3), ("<", 50.0, 2)],
    "spo2": [("<", 85.0, 3), ("<", 90.0, 2), ("<", 94.0, 1)],
    "sbp": [("<", 80.0, 3), ("<", 90.0, 2), (">", 200.0, 3), (">", 180.0, 2)],
    "map": [("<", 65.0, 3), ("<", 70.0, 2)],
}

# Ladders of the explanation charts; they differ from the scorer on purpose.
CONTRIBUTION_LADDERS: dict = {
    "hr_contribution": ("heart_rate", [(">", 140.0, 3), (">", 120.0, 2), (">", 100.0, 1), ("<", 50.0, 3)]),
    "spo2_contribution": ("spo2", [("<", 85.0, 3), ("<", 90.0, 2), ("<", 94.0, 1)]),
    "bp_contribution": ("sbp", [("<", 80.0, 3), ("<", 90.0, 2), (">", 180.0, 2)]),
}

# Risk levels: upper bound (inclusive) and name, lowest first.
RISK_LEVELS: tuple = ((3.0, "LOW"), (6.0, "MODERATE"), (8.0, "HIGH"), (10.0, "CRITICAL"))

# Alert reasons, in the order they are listed: (text, condition as SQL).
ALERT_REASONS: tuple = (
    ("CRITICAL risk level", "risk_level = 'CRITICAL'"),
    ("Severe tachycardia (HR > 140)", "heart_rate > 140"),
    ("Severe bradycardia (HR < 40)", "heart_rate < 40"),
    ("Critical hypoxia (SpO2 < 90%)", "spo2 < 90"),
    ("Hypotension (SBP < 90)", "sbp < 90"),
    ("Shock index > 1.0", "shock_index > 1.0"),
    ("Critical MAP < 70", "map < 70"),
)

# Rule-based anomaly conditions (as SQL), any of which flags a reading.
STATISTICAL_RULES: tuple = (
    "heart_rate > 120",
    "heart_rate < 50",
    "spo2 < 90",
    "sbp < 90",
    "sbp > 180",
    "shock_index > 1",
    "map < 70",
)

# Model-free abnormality: signal -> (centre, scale); clipped at 2.
ABNORMALITY_CENTRES: dict = {
    "heart_rate": (80.0, 40.0),
    "spo2": (98.0, 10.0),
    "sbp": (120.0, 30.0),
    "dbp": (80.0, 20.0),
    "shock_index": (0.7, 0.3),
    "map": (90.0, 20.0),
}
ABNORMALITY_CAP = 2.0

# Ground truth: scenario families that count as abnormal, and the share of a
# deterioration that is still labelled normal.
ABNORMAL_PATTERN = "deterioration|acute"
DETERIORATION_PATTERN = "deterioration"
ACUTE_PATTERN = "acute"
ONSET_FRACTION = 300 / 1800

# Status texts of alert latency.
LATENCY_EARLY = "EARLY - Alert {n}s before event"
LATENCY_IMMEDIATE = "IMMEDIATE - Alert at event start"
LATENCY_DELAYED = "DELAYED - Alert {n}s after event"
LATENCY_MISSED = "MISSED - No alert triggered"

# Defaults the scoring service applies to incoming readings.
DEFAULT_MOTION = 0.5
REALTIME_SCENARIO = "real_time"
NO_REASON_TEXT = "High risk detected"

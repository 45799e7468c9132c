"""Input table schemas and the column names shared across operators."""

from __future__ import annotations

from collections.abc import Iterable

EXPERIMENT_KEYS = ("experiment_id",)
MEMBER_KEYS = ("experiment_id", "user_id")
FEATURES = tuple(f"f{i}" for i in range(12))
FLAGS = ("treatment", "conversion", "visit", "exposure")
TIMESTAMP_COLUMNS = ("assigned_at", "loaded_at")
COUNTS = (
    "n_control",
    "n_treatment",
    "conv_control",
    "conv_treatment",
    "visit_control",
    "visit_treatment",
)

# Partition expression for live user tables, which lets a job skip unrelated experiments.
EXPERIMENT_SHARD = "pmod(hash(experiment_id), 16)"


def _build_columns_ddl(names: Iterable[str], data_type: str) -> str:
    return ", ".join(f"{name} {data_type}" for name in names)


_MEASUREMENTS_DDL = (
    f"{_build_columns_ddl(FEATURES, 'double')}, {_build_columns_ddl(FLAGS, 'bigint')}"
)
_ARM_COUNTS_DDL = (
    "experiment_id string, analysis_type string, segment_name string, "
    f"{_build_columns_ddl(COUNTS, 'bigint')}, exposure_rate_treatment double"
)

# Raw schema of a single trial: a user ID, twelve pre-treatment features and four 0/1 flags.
TRIAL_USERS_SCHEMA = f"user_id bigint, {_MEASUREMENTS_DDL}"

_RAW_USERS_SCHEMA = f"experiment_id string, {TRIAL_USERS_SCHEMA}, {_build_columns_ddl(TIMESTAMP_COLUMNS, 'timestamp')}"

SCHEMAS = {
    "experiment_users": _RAW_USERS_SCHEMA,
    "targeting_users": _RAW_USERS_SCHEMA,
    "experiments": (
        "experiment_id string, team string, started_at timestamp, ended_at timestamp, "
        "expected_share double, srm_abs_share_tolerance double, balance_std_diff_pass double, "
        "balance_std_diff_fail double, practical_threshold_abs double, "
        "guardrail_visit_floor_abs double, hypothesis string"
    ),
    "source_extract": f"source_pos bigint, {_MEASUREMENTS_DDL}",
    "landing_lines": "line_id bigint, file_name string, line string",
    "user_exclusions": (
        "user_id bigint, experiment_id string, exclude_reason string, flagged_at timestamp"
    ),
    "user_revisions": (
        "revision_id bigint, experiment_id string, user_id bigint, is_deleted boolean, "
        f"{_build_columns_ddl(FLAGS, 'bigint')}, revised_at timestamp"
    ),
    "outcome_events": (
        "event_id bigint, experiment_id string, user_id bigint, event_type string, "
        "occurred_at timestamp, received_at timestamp, page_path string"
    ),
    "reported_counts": (
        f"report_id bigint, advertiser string, {_ARM_COUNTS_DDL}, srm_status string, "
        "balance_status string, practical_threshold_abs double, guardrail_visit_floor_abs double"
    ),
    "reported_segments": f"segment_row_id bigint, {_ARM_COUNTS_DDL}",
}

# Columns that every job requires in its source files. Individual jobs may require more.
REQUIRED_COLUMNS = {
    "experiment_users": (*MEMBER_KEYS, *FLAGS, *FEATURES),
    "targeting_users": (*MEMBER_KEYS, *FLAGS, *FEATURES),
    "experiments": EXPERIMENT_KEYS,
    "source_extract": ("source_pos", *FLAGS, *FEATURES),
    "landing_lines": ("line_id", "line"),
    "user_exclusions": MEMBER_KEYS,
    "user_revisions": ("revision_id", *MEMBER_KEYS, "is_deleted", *FLAGS, "revised_at"),
    "outcome_events": (
        "event_id",
        *MEMBER_KEYS,
        "event_type",
        "occurred_at",
        "received_at",
    ),
    "reported_counts": (*EXPERIMENT_KEYS, *COUNTS),
    "reported_segments": (*EXPERIMENT_KEYS, *COUNTS),
}

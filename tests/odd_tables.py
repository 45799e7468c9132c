"""Small test tables covering the edge cases that the schemas allow.

All data is synthetic, and the corrupted values and lines are deliberate.
"""

from __future__ import annotations

from math import inf, nan
from pathlib import Path
from random import Random

from liftgate.sources.schemas import COUNTS, FEATURES, FLAGS
from tests.rows import timestamp_at, user, write_rows

SPECIAL_CHARS_ID = "naïve 'id' \\ ${spark.app.name} {0} \"x\"/=%"
REGULAR_EXPERIMENT_IDS = ("big", "BIG", "", SPECIAL_CHARS_ID, "\U0001f600", "～")
EDGE_CASE_EXPERIMENT_IDS = (
    "one_arm",
    "constant",
    "featureless",
    "no_hits",
    "all_treated_convert",
    "null_flags",
    "inflated",
    "undated",
    "anonymous",
)

NUMERIC_STRINGS = (
    "",
    " ",
    "0",
    "-0",
    "+1",
    "007",
    "0.5",
    "-0.5",
    "0.6",
    "1.0",
    "2.5",
    "25e-1",
    "1E+2",
    "\t3 \r",
    "0.49999999999999999999999999999999999999999999",
    "9007199254740993",
    "9223372036854775807",
    "9223372036854775807.4",
    "9223372036854775807.5",
    "-9223372036854775808.4",
    "-9223372036854775808.5",
    "1e19",
    "1e308",
    "1e309",
    "-1e999",
    "1e-999",
    "0e99999999999999",
    "1e-99999999999999",
    "1e99999999999999",
    "1" + "0" * 60 + "e-60",
    "0." + "0" * 60 + "15e61",
    "1.",
    ".5",
    "1e",
    "7d",
    "1f",
    "0x10",
    "NA",
    "nan",
    "Infinity",
    "true",
    "１",
    "1 2",
    "1\n",
    '"1"',
    "﻿1",
    "--1",
    "1_0",
)


def write_edge_case_tables(output_dir: Path) -> str:
    """Write all ten tables, each as a directory of Parquet part files."""
    rng = Random(7)
    users = _make_users(rng)
    tables = {
        "experiment_users": users,
        "experiments": _make_registry(rng),
        "source_extract": [
            row | {"source_pos": 3 * n - 50} for n, row in enumerate(users[:401])
        ],
        "landing_lines": _lines(),
        "user_exclusions": _make_exclusions(rng),
        "user_revisions": _make_revisions(rng),
        "outcome_events": _make_events(rng, users),
        "reported_counts": _make_reports(rng),
        "reported_segments": _make_segments(rng),
        "targeting_users": users[:90]
        + [row | {"experiment_id": "007"} for row in users[:300]],
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        for part in range(3):
            write_rows(
                output_dir / f"{name}.parquet" / f"part-{part}.parquet",
                name,
                rows[part::3],
            )
    return str(output_dir)


def _maybe_edge_case(rng: Random, default, *edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.08 else default


def _make_regular_user(rng: Random, experiment_id: str, user_id: int) -> dict:
    treatment = user_id % 2
    features = {f: rng.gauss(10.0 ** (n % 4), 1 + n) for n, f in enumerate(FEATURES)}
    features |= {"f0": rng.choice([1.5, 1.5, 0.0, -0.0, rng.uniform(-3, 9)])}
    features |= {"f5": float(rng.random() < 0.4)}
    flags = {
        "conversion": int(rng.random() < 0.1 + 0.2 * treatment),
        "visit": int(rng.random() < 0.4),
        "exposure": int(rng.random() < 0.05 + 0.5 * treatment),
    }
    return user(
        _maybe_edge_case(rng, user_id, None, -user_id, 2**63 - 1),
        (
            _maybe_edge_case(rng, treatment, None, 2, -1)
            if experiment_id != "BIG"
            else treatment
        ),
        experiment_id=experiment_id,
        assigned_at=_maybe_edge_case(
            rng,
            timestamp_at(hours=rng.randrange(120)),
            None,
            timestamp_at(days=-30000.5),
        ),
        loaded_at=timestamp_at(days=7, hours=rng.randrange(200)),
        **{
            f: _maybe_edge_case(rng, value, None, nan, inf, -inf)
            for f, value in features.items()
        },
        **{
            name: _maybe_edge_case(rng, value, None, 2, -1)
            for name, value in flags.items()
        },
    )


def _make_users(rng: Random) -> list[dict]:
    def make_experiment_users(experiment_id: str, size: int, **overrides) -> list[dict]:
        return [
            _make_regular_user(rng, experiment_id, n) | overrides
            for n in range(1, size + 1)
        ]

    rows = make_experiment_users("big", 600) + make_experiment_users("BIG", 400)
    for experiment_id in REGULAR_EXPERIMENT_IDS[2:]:
        rows += make_experiment_users(experiment_id, 70)
    for size in (1, 2, 3, 4, 11):
        rows += make_experiment_users(f"pilot_{size}", size)
    rows += make_experiment_users("one_arm", 20, treatment=1)
    rows += make_experiment_users("constant", 47, **dict.fromkeys(FEATURES, 0.1))
    rows += make_experiment_users("featureless", 20, **dict.fromkeys(FEATURES, nan))
    rows += make_experiment_users("no_hits", 20, conversion=0, visit=0, exposure=0)
    rows += [
        row
        | {"conversion": int(row["treatment"] == 1), "f2": row["f1"], "f10": row["f1"]}
        for row in make_experiment_users("all_treated_convert", 20)
    ]
    rows += make_experiment_users("null_flags", 20, conversion=None, exposure=None)
    rows += make_experiment_users("inflated", 20, visit=2)
    rows += make_experiment_users("undated", 20, assigned_at=None)
    rows += make_experiment_users("anonymous", 20, user_id=None)
    near_duplicates = [
        row | {rng.choice(FLAGS): rng.choice([0, 1, None])} for row in rows[::9]
    ]
    hot_key_row = user(
        7, 1, experiment_id="big", visit=1, **dict.fromkeys(FEATURES, 1.5)
    )
    return rows + near_duplicates + rows[::23] + [hot_key_row] * 800


def _make_registry(rng: Random) -> list[dict]:
    return [
        {
            "experiment_id": experiment_id,
            "team": rng.choice(
                [None, "", "  ", "ALL", "Growth", " growth ", "ÉQUIPE", "\tads"]
            ),
            "started_at": rng.choice([None, timestamp_at(hours=5), timestamp_at()]),
            "ended_at": rng.choice([None, timestamp_at(hours=100)]),
            "expected_share": rng.choice([None, nan, 0.5, 0.45, 0.0, 1.0, 1.5]),
            "srm_abs_share_tolerance": rng.choice([None, nan, 0.2, 1.0, inf]),
            "balance_std_diff_pass": rng.choice([None, nan, 0.3, 5.0]),
            "balance_std_diff_fail": rng.choice([None, nan, 0.05, 9.0]),
            "practical_threshold_abs": rng.choice([None, nan, 0.0, 0.15]),
            "guardrail_visit_floor_abs": rng.choice([None, nan, -0.5, -inf]),
        }
        for experiment_id in (
            *REGULAR_EXPERIMENT_IDS[1:],
            *EDGE_CASE_EXPERIMENT_IDS[1:],
            "without_users",
        )
    ]


def _lines() -> list[dict]:
    valid_fields = ["1"] * 17
    lines = [
        ",".join([*valid_fields[:index], value, *valid_fields[index + 1 :]])
        for value in NUMERIC_STRINGS
        for index in (0, 1, 12, 13, 14, 15, 16)
    ]
    lines += [
        None,
        "",
        "," * 16,
        "," * 17,
        ";".join(valid_fields),
        ",".join(valid_fields[1:]),
        lines[20],
    ]
    lines += [
        ",".join(["user_id", *FEATURES, *FLAGS]),
        " " * 50_000 + ",".join(valid_fields),
    ]
    return [
        {"line_id": n, "file_name": f"{n % 3}.csv", "line": line}
        for n, line in enumerate(lines)
    ]


def _make_exclusions(rng: Random) -> list[dict]:
    rows = [
        {
            "user_id": rng.choice([7, 2**63 - 1, *range(1, 60)]),
            "experiment_id": rng.choice([None, "unknown", *REGULAR_EXPERIMENT_IDS]),
            "exclude_reason": rng.choice(
                [None, "", " ", " Bot ", "bot", "DÉJÀ", "\tstaff", "z"]
            ),
            "flagged_at": rng.choice([None, timestamp_at(), timestamp_at(days=1)]),
        }
        for _ in range(150)
    ]
    return rows + rows[::10] + [{"user_id": 1, "experiment_id": "pilot_1"}]


def _make_revisions(rng: Random) -> list[dict]:
    rows = [
        {
            "revision_id": revision_id,
            "experiment_id": rng.choice(
                ["big", "", "one_arm", "pilot_2", "inflated", "new"]
            ),
            "user_id": rng.choice([*range(1, 25), 5000]),
            "is_deleted": rng.choice([None, False, False, True]),
            "revised_at": timestamp_at(days=rng.randrange(3)),
            **{flag: rng.choice([0, 1, 0, 1, None]) for flag in FLAGS},
        }
        for revision_id in range(200)
    ]
    tombstone = {
        "experiment_id": "pilot_4",
        "is_deleted": True,
        "revised_at": timestamp_at(days=9),
    }
    rows += [tombstone | {"revision_id": 1000 + n, "user_id": n} for n in (1, 3)]
    return rows + rows[::7]


def _make_events(rng: Random, users: list[dict]) -> list[dict]:
    rows = []
    for index in range(4000):
        user_row = rng.choice(users)
        hours = rng.choice(
            [-72, -1, 0, 0, 6, 24, 72, 96, 168, 336, rng.uniform(0, 400)]
        )
        delay = (
            timestamp_at(hours=hours, microseconds=rng.choice([-1, 0, 0, 1]))
            - timestamp_at()
        )
        occurred_at = (user_row["assigned_at"] or timestamp_at()) + delay
        ingestion_lag = (
            timestamp_at(
                hours=rng.choice([-1, 1, 1, 90]), microseconds=rng.randrange(2)
            )
            - timestamp_at()
        )
        event_type = rng.choice(["exposure", "visit", "conversion"])
        rows.append(
            {
                "event_id": index - 10,
                "experiment_id": _maybe_edge_case(
                    rng, user_row["experiment_id"], None, "unknown"
                ),
                "user_id": _maybe_edge_case(rng, user_row["user_id"], None, 9999),
                "event_type": _maybe_edge_case(
                    rng,
                    event_type,
                    None,
                    f" {event_type.upper()} ",
                    f"\t{event_type}",
                    "ping",
                ),
                "occurred_at": _maybe_edge_case(rng, occurred_at, None),
                "received_at": occurred_at + ingestion_lag,
                "page_path": rng.choice([None, "/", "/é"]),
            }
        )
    return rows + rows[::11] + [rows[0]] * 100


def _make_counts(rng: Random) -> dict:
    arm_sizes = [
        rng.choice([1, 2, 5, 100, 1000, 1000, 40_000, 6_000_000_000]) for _ in range(2)
    ]
    base_rate = rng.choice([0, 0.002, 0.05, 0.3, 1])
    rates = [base_rate, min(1, base_rate + rng.choice([0, 0.001, 0.003, 0.05, 1]))]
    rates += [0.3, rng.choice([0.298, 0.3, 0.31, 0.2])]
    counts = [
        *arm_sizes,
        *(int(size * rate + 0.5) for size, rate in zip(arm_sizes * 2, rates)),
    ]
    if rng.random() < 0.15:
        counts[rng.randrange(6)] = rng.choice([None, 0, -1, 2**40])
    labels = {"analysis_type": rng.choice([None, "", "ITT", " itt"])}
    return (
        dict(zip(COUNTS, counts))
        | labels
        | {"exposure_rate_treatment": rng.choice([None, 0.4])}
    )


def _make_reports(rng: Random) -> list[dict]:
    statuses = [None, "", "pass", "pass", "PASS", "warn", "fail ", "FAIL"]
    return [
        _make_counts(rng)
        | {
            "report_id": report_id,
            "advertiser": rng.choice(
                ["a", "a", "a", "A", "", f"small_{report_id % 40}"]
            ),
            "experiment_id": _maybe_edge_case(
                rng, f"r{report_id}", "r1", f"R{report_id}", f"r{report_id - 1}"
            ),
            "segment_name": rng.choice([None, "", "ALL", " all"]),
            "srm_status": rng.choice(statuses),
            "balance_status": rng.choice(statuses),
            "practical_threshold_abs": _maybe_edge_case(
                rng, rng.choice([None, 0.0, 0.001]), nan, -0.01, inf
            ),
            "guardrail_visit_floor_abs": _maybe_edge_case(
                rng, rng.choice([None, -0.002]), nan, 0.0
            ),
        }
        for report_id in range(400)
    ]


def _make_segments(rng: Random) -> list[dict]:
    return [
        _make_counts(rng)
        | {
            "segment_row_id": row_id,
            "experiment_id": "r2" if row_id % 3 == 0 else f"r{rng.randrange(100, 450)}",
            "segment_name": rng.choice(
                [None, "", "aLl", " ALL", "ALL\n", "f0_low", "größer"]
            ),
        }
        for row_id in range(1200)
    ]

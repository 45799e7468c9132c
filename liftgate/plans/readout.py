"""Readout jobs: compute and save decisions from raw users or reported counts.

An experiment or segment that cannot be analysed does not block the others. It is written to the
table of the same name in ``quarantine``, with the reason in the ``problem`` column.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from liftgate.distributed.checkpoints import checkpoint
from liftgate.functions.sql import with_columns, aggregate_by, text
from liftgate.operators.balance import experiment_statistics
from liftgate.operators.decisions import DECISIONS, experiment_results, segment_results
from liftgate.operators.followups import assign_followup, followup_balance
from liftgate.operators.history import decision_history
from liftgate.operators.inference import check_counts, validate_counts
from liftgate.operators.population import user_fact
from liftgate.operators.readouts import experiment_readout
from liftgate.operators.segments import segment_counts
from liftgate.operators.staging import stage_experiment
from liftgate.operators.validity import results_input
from liftgate.plans.ingest import ValidatedOutput, export_trial, save_with_quarantine
from liftgate.plans.models import (
    build_aggregate_models,
    build_analysis_input,
    read_users,
)
from liftgate.policy import DEFAULT_POLICY, Policy
from liftgate.sources.readers import InputError, read_source, require_non_empty
from liftgate.sources.schemas import COUNTS, EXPERIMENT_KEYS
from liftgate.sources.user_store import read_experiments
from liftgate.sources.warehouse import Warehouse

_REJECTED = "problem IS NOT NULL"
_MARTS = ("kpis_by_variant", "validity_checks", "results_input", "segment_counts")


class LoadCheckError(InputError):
    """Raised when a loaded table's IDs do not match the exported IDs."""


def run_experiment_readout(
    warehouse: Warehouse, source: str, policy: Policy = DEFAULT_POLICY
) -> ValidatedOutput:
    """Compute and save a decision for every experiment, scanning the source once."""
    stats_df = experiment_statistics(_read_fact(warehouse, source))
    checked_df = check_counts(checkpoint(results_input(stats_df, policy)), policy)
    results_df = experiment_results(checked_df)
    return save_with_quarantine(
        warehouse, "experiment_readout", results_df, checked_df.filter(_REJECTED)
    )


def run_segment_readout(
    warehouse: Warehouse, source: str, policy: Policy = DEFAULT_POLICY
) -> ValidatedOutput:
    """Compute and save the exploratory decision for each ``f0`` tertile of every experiment."""
    checked_df = check_counts(
        checkpoint(segment_counts(_read_fact(warehouse, source))), policy
    )
    results_df = segment_results(checked_df)
    return save_with_quarantine(
        warehouse, "segment_readout", results_df, checked_df.filter(_REJECTED)
    )


def run_reported_results(
    warehouse: Warehouse, source: str, policy: Policy = DEFAULT_POLICY
) -> ValidatedOutput:
    """Compute and save decisions for externally run experiments from their reported arm counts."""
    counts_df = read_source(warehouse.spark, source, "reported_counts")
    checked_df = validate_counts(require_non_empty(counts_df, source), policy)
    results_df = experiment_results(checked_df)
    return save_with_quarantine(
        warehouse, "experiment_results", results_df, checked_df.filter(_REJECTED)
    )


def run_reported_segments(
    warehouse: Warehouse, source: str, policy: Policy = DEFAULT_POLICY
) -> ValidatedOutput:
    """Compute and save the exploratory decision for each row of reported segment counts."""
    counts_df = read_source(warehouse.spark, source, "reported_segments")
    checked_df = check_counts(require_non_empty(counts_df, source), policy)
    results_df = segment_results(checked_df, ["segment_row_id", "experiment_id"])
    return save_with_quarantine(
        warehouse, "segment_results", results_df, checked_df.filter(_REJECTED)
    )


def publish_readout(
    warehouse: Warehouse,
    source: str,
    policy: Policy = DEFAULT_POLICY,
    population: DataFrame | None = None,
    exclusions: DataFrame | None = None,
) -> DataFrame:
    """Overwrite the six dashboard tables and return the row and experiment counts of each.

    The update is atomic: if the run is interrupted, readers see all six tables from the previous
    run. For ``population`` and ``exclusions`` see :func:`liftgate.plans.models.build_analysis_input`.
    """
    raw_df = require_non_empty(
        read_users(warehouse, source, population, exclusions), source
    )
    with warehouse.run() as run:
        models = build_aggregate_models(
            build_analysis_input(run, raw_df, population, exclusions), policy
        )
        saved_tables = run.write_all(
            {f"analytics.{name}": models[name] for name in _MARTS}
            | _build_readout_tables(
                models["results_input"], models["segment_counts"], policy
            )
        )
    published_names = (*_MARTS, "experiment_readout", "segment_readout")
    return _summarize_datasets(
        {name: saved_tables[f"analytics.{name}"] for name in published_names}
    )


def decide_on_models(warehouse: Warehouse, policy: Policy = DEFAULT_POLICY) -> None:
    """Rebuild both readouts from the existing models, without reading user-level data."""
    count_dfs = (
        warehouse.read(f"analytics.{name}")
        for name in ("results_input", "segment_counts")
    )
    warehouse.save_tables(_build_readout_tables(*count_dfs, policy))


def published_overview(warehouse: Warehouse) -> DataFrame:
    """Join the six published tables, returning one row per experiment and one per segment."""
    kpis_df, checks_df, overall_df, segments_df = (
        warehouse.read(f"analytics.{name}") for name in _MARTS
    )
    join_keys = [*EXPERIMENT_KEYS, "segment_name"]
    decision_columns = (
        "experiment_id",
        "segment AS segment_name",
        "conversion_lift",
        "decision",
    )
    readout_dfs = (
        warehouse.read(f"analytics.{name}_readout")
        for name in ("experiment", "segment")
    )
    signals_df = aggregate_by(
        checks_df,
        EXPERIMENT_KEYS,
        srm_signal="max(signal_value) FILTER (WHERE check_name = 'SRM')",
        balance_signal="max(signal_value) FILTER (WHERE check_name = 'BALANCE')",
    )
    exposed_df = aggregate_by(
        kpis_df, EXPERIMENT_KEYS, exposed_users="max(IF(variant = 'Exposed', users, 0))"
    )
    return (
        overall_df.select(*join_keys, *COUNTS)
        .union(segments_df.select(*join_keys, *COUNTS))
        .join(
            DataFrame.union(*(df.selectExpr(*decision_columns) for df in readout_dfs)),
            join_keys,
            "left",
        )
        .join(signals_df, "experiment_id", "left")
        .join(exposed_df, "experiment_id", "left")
    )


def published_decisions(warehouse: Warehouse) -> DataFrame:
    """Union both published readouts and add each experiment's gate statuses and overall decision."""
    overall_df, segments_df, inputs_df = (
        warehouse.read(f"analytics.{name}")
        for name in ("experiment_readout", "segment_readout", "results_input")
    )
    count_columns = (
        "control_users",
        "treatment_users",
        "control_conversions",
        "treatment_conversions",
    )
    result_columns = (
        "conversion_lift",
        "ci_lower",
        "ci_upper",
        "visit_lift",
        "decision",
    )
    output_columns = [
        *EXPERIMENT_KEYS,
        "segment",
        "is_exploratory",
        *count_columns,
        *result_columns,
    ]
    decisions_df = overall_df.selectExpr(
        *EXPERIMENT_KEYS, "decision AS overall_decision"
    )
    return (
        with_columns(overall_df, is_exploratory="false")
        .select(output_columns)
        .union(segments_df.select(output_columns))
        .join(
            inputs_df.select(*EXPERIMENT_KEYS, "srm_status", "balance_status"),
            "experiment_id",
            "left",
        )
        .join(decisions_df, "experiment_id", "left")
    )


def assign_followups(
    warehouse: Warehouse,
    source: str,
    exclusions: DataFrame | None = None,
    policy: Policy = DEFAULT_POLICY,
    seed: int = 0,
) -> DataFrame:
    """Re-randomize the eligible users of experiments whose decision is to run a follow-up.

    Overwrites ``analytics.followup_assignment``, which is returned, and its summary per new arm,
    ``analytics.followup_balance``. See :func:`liftgate.operators.followups.assign_followup`.
    """
    readout_df = experiment_readout(_read_fact(warehouse, source), policy)
    needs_followup_df = readout_df.filter(
        readout_df["decision"] == DECISIONS["run_follow_up"]
    )
    fact_df = user_fact(
        stage_experiment(read_experiments(warehouse.spark, source, needs_followup_df))
    )
    with warehouse.run() as run:
        assignments_df = run.write(
            "analytics.followup_assignment", assign_followup(fact_df, exclusions, seed)
        )
        run.write("analytics.followup_balance", followup_balance(assignments_df))
    return assignments_df


def backfill_history(
    warehouse: Warehouse,
    source: str,
    revisions: DataFrame,
    exclusions: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Overwrite ``analytics.decision_history`` with weekly point-in-time decisions."""
    raw_df = read_source(warehouse.spark, source, also=["loaded_at"])
    history_df = decision_history(raw_df, revisions, exclusions, policy)
    return warehouse.save_table("analytics.decision_history", history_df)


def run_single_trial(
    warehouse: Warehouse, source: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Export and load a downloaded trial, then compute its overall and per-tertile decisions."""
    raw_df = warehouse.save_table(
        "raw.trial_users", export_trial(warehouse, source).drop("half")
    )
    require_consecutive_ids(raw_df)
    fact_df = user_fact(stage_experiment(raw_df, experiment_id="trial"))
    inputs_df = results_input(experiment_statistics(fact_df), policy)
    overall_df, segments_df = warehouse.save_tables(
        {
            "analytics.trial_results": experiment_results(
                check_counts(inputs_df, policy)
            ),
            "analytics.trial_segments": segment_results(
                check_counts(segment_counts(fact_df), policy)
            ),
        }
    ).values()
    return overall_df.unionByName(segments_df, allowMissingColumns=True).selectExpr(
        "segment",
        "coalesce(is_exploratory, false) AS is_exploratory",
        "control_users",
        "treatment_users",
        "control_conversions",
        "treatment_conversions",
        "conversion_lift",
        "ci_lower",
        "ci_upper",
        "p_value",
        "visit_lift",
        "srm_status",
        "balance_status",
        "decision",
        "decision_reason",
    )


def require_consecutive_ids(users_df: DataFrame) -> None:
    """Raise :class:`LoadCheckError` unless the N rows have exactly the IDs 1 to N.

    Dense IDs pack into 32,768-bit bitmaps, so the exact distinct count shuffles one bit per user.
    """
    bucket_stats_df = aggregate_by(
        users_df.selectExpr("user_id", "bitmap_bucket_number(user_id) AS block"),
        ["block"],
        size="count(*)",
        ids="bitmap_count(bitmap_construct_agg(bitmap_bit_position(user_id)))",
        low="min(user_id)",
        high="max(user_id)",
    )
    totals_df = bucket_stats_df.selectExpr(
        "sum(size)", "sum(ids)", "min(low)", "max(high)"
    )
    row_count, distinct_count, min_id, max_id = totals_df.first()
    if row_count and (distinct_count, min_id, max_id) != (row_count, 1, row_count):
        raise LoadCheckError(
            f"{row_count} rows hold {distinct_count} different ids from {min_id} to {max_id}"
        )


def _read_fact(warehouse: Warehouse, source: str) -> DataFrame:
    return user_fact(stage_experiment(read_source(warehouse.spark, source)))


def _build_readout_tables(
    inputs_df: DataFrame, segments_df: DataFrame, policy: Policy
) -> dict[str, DataFrame]:
    """Return both readouts and their quarantined rows, keyed by table name."""
    checked_inputs_df = check_counts(inputs_df, policy)
    checked_segments_df = check_counts(segments_df, policy)
    return {
        "analytics.experiment_readout": experiment_results(checked_inputs_df),
        "analytics.segment_readout": segment_results(checked_segments_df),
        "quarantine.experiment_readout": checked_inputs_df.filter(_REJECTED),
        "quarantine.segment_readout": checked_segments_df.filter(_REJECTED),
    }


def _summarize_datasets(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows and distinct experiments per dataset, including empty datasets."""
    tagged_dfs = [
        df.selectExpr(f"{text(name)} AS dataset", "experiment_id", "1 AS size")
        for name, df in datasets.items()
    ]
    placeholder_rows = ", ".join(
        f"({text(name)}, string(NULL), 0)" for name in datasets
    )
    return aggregate_by(
        reduce(
            DataFrame.union,
            [*tagged_dfs, tagged_dfs[0].sparkSession.sql(f"VALUES {placeholder_rows}")],
        ),
        ["dataset"],
        row_count="sum(size)",
        experiment_count="count(DISTINCT experiment_id)",
    )

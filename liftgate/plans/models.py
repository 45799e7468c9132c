"""The layered models that analysts query by name: staging, intermediate and marts."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from liftgate.distributed.checkpoints import checkpoint
from liftgate.functions.sql import with_columns, aggregate_by, text
from liftgate.operators.balance import arm_statistics, combine_arms, summarize_balance
from liftgate.operators.kpis import kpis_by_variant
from liftgate.operators.population import (
    apply_exclusions,
    fact_columns,
    first_assignment_population,
    population_columns,
    user_fact,
    view_columns,
)
from liftgate.operators.quality import source_tests
from liftgate.operators.segments import segment_counts
from liftgate.operators.staging import stage_experiment, staged_columns
from liftgate.operators.validity import (
    results_input,
    validity_checks,
    with_population_split,
)
from liftgate.policy import DEFAULT_POLICY, Policy
from liftgate.sources.paths import qualify_path
from liftgate.sources.readers import is_catalog_name, read_source
from liftgate.sources.schemas import EXPERIMENT_KEYS, SCHEMAS, TIMESTAMP_COLUMNS
from liftgate.sources.warehouse import TableFiles, Run, View, Warehouse

LAYERS = {
    "stage_users": "staging",
    "population": "intermediate",
    "user_fact": "intermediate",
    "analysis_views": "intermediate",
    "balance_summary": "intermediate",
    "kpis_by_variant": "marts",
    "validity_checks": "marts",
    "results_input": "marts",
    "segment_counts": "marts",
}

# SQL expression for each dataset's conversions per row. Unlisted models have no conversion counts.
CONVERSIONS = {
    "stage_users": "conversion_flag",
    "user_fact": "conversion_flag",
    "analysis_views": "IF(analysis_type = 'ITT', conversion, 0)",
    "kpis_by_variant": (
        "IF(analysis_type = 'ITT' AND metric_name = 'conversion_rate', metric_numerator, 0)"
    ),
    "results_input": "conv_control + conv_treatment",
    "segment_counts": "conv_control + conv_treatment",
    "experiment_readout": "control_conversions + treatment_conversions",
    "segment_readout": "control_conversions + treatment_conversions",
}

_SOURCE = "raw.model_source"
_STAGED = "analytics.stage_users"
_FACT = "analytics.user_fact"
_SUPPLIED = "analytics.supplied_population"
_ELIGIBLE = "analytics.eligible_users"


class AnalysisInput(NamedTuple):
    """A job's user fact table and its population, which is ``None`` if all rows are analysed."""

    fact: DataFrame
    population: DataFrame | None


def read_users(
    warehouse: Warehouse,
    source: str,
    population: DataFrame | None,
    exclusions: DataFrame | None,
) -> DataFrame:
    """Read raw users, requiring all columns that :func:`build_analysis_input` needs."""
    use_first_assignment = population is None and exclusions is not None
    return read_source(
        warehouse.spark, source, also=["assigned_at"] if use_first_assignment else []
    )


def build_analysis_input(
    run: Run,
    raw_df: DataFrame,
    population: DataFrame | None,
    exclusions: DataFrame | None,
) -> AnalysisInput:
    """Build the user fact table from all raw rows, or from ``population`` minus ``exclusions``.

    A population has ``experiment_id``, ``user_id``, ``variant``, ``is_in_analysis`` and
    ``exclude_reason``. If only exclusions are given, it is derived from each user's first
    assignment. It is materialized as ``analytics.supplied_population``, and its fact table as
    ``analytics.eligible_users``, to avoid repeating the join for each mart.
    """
    staged_df = stage_experiment(raw_df)
    if population is None and exclusions is None:
        return AnalysisInput(user_fact(staged_df), None)
    if population is None:
        population = first_assignment_population(
            stage_experiment(raw_df, keep=["assigned_at"])
        )
    if exclusions is not None:
        population = apply_exclusions(population, exclusions)
    saved_population_df = run.write(_SUPPLIED, population)
    return AnalysisInput(
        run.write(_ELIGIBLE, user_fact(staged_df, saved_population_df)),
        saved_population_df,
    )


def build_aggregate_models(
    analysis_input: AnalysisInput, policy: Policy
) -> dict[str, DataFrame]:
    """Build the balance summary and the four marts. Three of them share one fact table scan."""
    arm_stats_df = checkpoint(arm_statistics(analysis_input.fact))
    stats_df = combine_arms(arm_stats_df)
    row_count = arm_stats_df.selectExpr("sum(size)").first()[0]
    if analysis_input.population is not None:
        stats_df = checkpoint(
            with_population_split(stats_df, analysis_input.population)
        )
    return {
        "balance_summary": summarize_balance(arm_stats_df),
        "kpis_by_variant": kpis_by_variant(analysis_input.fact),
        "validity_checks": validity_checks(stats_df, policy),
        "results_input": results_input(stats_df, policy),
        "segment_counts": checkpoint(
            segment_counts(analysis_input.fact, row_count=row_count)
        ),
    }


def build_models(
    warehouse: Warehouse,
    source: str,
    policy: Policy = DEFAULT_POLICY,
    population: DataFrame | None = None,
    exclusions: DataFrame | None = None,
) -> DataFrame:
    """Build the nine models in ``analytics``, read them back by name and return their row counts.

    The four user-level models are projections, so they are views: materializing them would
    duplicate the raw data several times. The five aggregate models are tables. The ID and
    assignment tests are reported in ``analytics.source_tests``. For ``population`` and
    ``exclusions`` see :func:`build_analysis_input`.
    """
    raw_df = read_users(warehouse, source, population, exclusions)
    staged_df = stage_experiment(raw_df)
    views = {
        _SOURCE: _reference_source(warehouse, source, raw_df),
        _STAGED: View([_SOURCE], staged_columns(raw_df.schema)),
        "analytics.population": View([_STAGED], population_columns()),
        _FACT: View([_STAGED], fact_columns(staged_df.columns)),
        "analytics.analysis_views": View([_FACT], view_columns()),
    }
    with warehouse.run() as run:
        analysis_input = build_analysis_input(run, raw_df, population, exclusions)
        if analysis_input.population is not None:
            views["analytics.population"] = View(
                [_SUPPLIED], analysis_input.population.columns
            )
            views[_FACT] = View([_ELIGIBLE], analysis_input.fact.columns)
        tables = build_aggregate_models(analysis_input, policy) | {
            "source_tests": source_tests(staged_df)
        }
        run.write_all({f"analytics.{name}": df for name, df in tables.items()})
        run.define(views)
    count_dfs = [
        aggregate_by(
            warehouse.read(f"analytics.{name}"), [], row_count="count(*)"
        ).selectExpr(
            f"{text(name)} AS model_name", f"{text(layer)} AS layer", "row_count"
        )
        for name, layer in LAYERS.items()
    ]
    return reduce(DataFrame.union, count_dfs)


def reconcile_conversions(warehouse: Warehouse) -> DataFrame:
    """Attach the models and both readouts, and reconcile each experiment's conversions across them.

    ``conversion_gap`` is the staged total minus the dataset's total. Unless users were excluded,
    only the segment datasets may have a gap, because they drop rows with a missing feature value.
    """
    datasets = list(LAYERS | CONVERSIONS)
    warehouse.attach(*(f"analytics.{name}" for name in datasets))

    def compute_totals(name: str) -> DataFrame:
        conversions_expr = (
            f"coalesce({CONVERSIONS[name]}, 0)"
            if name in CONVERSIONS
            else "bigint(NULL)"
        )
        df = with_columns(warehouse.read(f"analytics.{name}"), dataset=text(name))
        aggregations = {
            "row_count": "count(*)",
            "conversions": f"sum({conversions_expr})",
        }
        return aggregate_by(df, ["dataset", *EXPERIMENT_KEYS], **aggregations)

    staged_total_expr = "max(IF(dataset = 'stage_users', conversions, NULL)) OVER (PARTITION BY experiment_id)"
    totals_df = reduce(DataFrame.union, map(compute_totals, datasets))
    return with_columns(totals_df, conversion_gap=f"{staged_total_expr} - conversions")


def _reference_source(
    warehouse: Warehouse, source: str, raw_df: DataFrame
) -> TableFiles | View:
    """Return a warehouse dataset that references the source without copying its data."""
    if not is_catalog_name(warehouse.spark, source):
        return TableFiles(
            qualify_path(warehouse.spark, source),
            SCHEMAS["experiment_users"],
            outside=True,
        )
    columns = [
        f"{dtype}({name}) AS {name}"
        for name, dtype in raw_df.dtypes
        if name not in TIMESTAMP_COLUMNS
    ]
    internal_sources = [
        name for name in warehouse.datasets() if warehouse.catalog_name(name) == source
    ]
    return View(internal_sources or [source], columns, outside=not internal_sources)

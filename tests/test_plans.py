"""Check the physical plan properties that queries need to scale to large datasets."""

from __future__ import annotations

import re
from dataclasses import replace

import pytest

from liftgate.distributed import ordering
from liftgate.functions.sql import with_columns
from liftgate.operators.readouts import experiment_readout
from liftgate.operators.repairs import deduplicate_user_rows
from liftgate.operators.segments import segment_counts
from liftgate.queries.inputs import load_fact
from liftgate.sources.readers import read_table
from tests.catalog import QUERIES

CROSS_JOIN_PATTERN = "CartesianProduct|BroadcastNestedLoopJoin"


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_readout_uses_single_scan_without_joins_or_python_udfs(
    spark, sample_dir, explain
):
    plan = explain(experiment_readout(load_fact(spark, sample_dir)))
    assert plan.count("FileScan") == 1
    assert not re.search("Join|Python|Window", plan)
    exchanges = re.findall(r"Exchange .*\n.*", plan)
    assert len(exchanges) == 2 and all("partial_" in exchange for exchange in exchanges)


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("srm_check", {"experiment_id", "treatment"}),
        ("source_tests", {"experiment_id", "user_id", "treatment"}),
        ("permutation_test", {"experiment_id", "treatment", "conversion"}),
        ("covariate_adjusted_lift", {"experiment_id", "f0", "treatment", "conversion"}),
        (
            "approx_cumulative_reach",
            {"experiment_id", "user_id", "event_type", "occurred_at"},
        ),
    ],
)
def test_scan_prunes_unused_columns(spark, sample_dir, explain, name, columns):
    (schema,) = re.findall(
        "ReadSchema: (.*)", explain(QUERIES[name](spark, sample_dir), "formatted")
    )
    assert set(re.findall(r"(\w+):", schema)) == columns


@pytest.mark.parametrize("experiment", ["experiment_id", "'only one'"])
def test_tertiles_avoid_sorting_entire_experiment(
    spark, sample_dir, explain, experiment
):
    plan = explain(
        segment_counts(
            with_columns(load_fact(spark, sample_dir), experiment_id=experiment)
        )
    )
    assert re.findall(r"windowspecdefinition\((\w+)", plan) == ["_span"]
    assert not re.search(f"{CROSS_JOIN_PATTERN}|SinglePartition", plan)


def test_distribution_distance_windows_are_partitioned_by_span(
    spark, sample_dir, explain
):
    plan = explain(QUERIES["feature_distribution_distance"](spark, sample_dir))
    windows = re.findall(r"windowspecdefinition\(([^(]*)", plan)
    assert windows and all("_span" in window for window in windows)


def test_kpis_use_single_scan(spark, sample_dir, explain):
    assert explain(QUERIES["kpis_by_variant"](spark, sample_dir)).count("FileScan") == 1


def test_deduplication_shuffles_wide_rows_once(
    spark, sample_dir, explain, no_broadcasts
):
    plan = explain(
        deduplicate_user_rows(read_table(spark, sample_dir, "experiment_users")),
        "formatted",
    )
    assert len(re.findall(r"\) Exchange\nInput.* f11#", plan)) == 1


def test_report_validation_avoids_sort_and_shuffle(spark, sample_dir, explain):
    plan = explain(QUERIES["rollout_decision"](spark, sample_dir))
    assert not re.search("Sort|hashpartitioning", plan)


def test_running_total_windows_are_partitioned_by_bucket(spark, sample_dir, explain):
    plan = explain(QUERIES["assign_user_ids"](spark, sample_dir))
    row_windows = re.findall(r"windowspecdefinition\(([^(]*) ASC NULLS LAST", plan)
    assert row_windows and all("_bucket" in window for window in row_windows)
    assert not re.search(f"{CROSS_JOIN_PATTERN}|SinglePartition", plan)


@pytest.mark.parametrize(
    "name",
    [
        "all_feature_segment_scan",
        "quantile_segments",
        "uplift_scores",
        "exposure_adjusted_effect",
    ],
)
def test_codegen_methods_stay_below_jit_size_limit(
    spark, sample_dir, explain, configure, monkeypatch, name
):
    configure({"spark.sql.adaptive.enabled": "false"})
    original_assign = ordering.OrderedBuckets.assign

    def assign_at_full_depth(buckets, df):
        return original_assign(replace(buckets, depth=2 * ordering.NODE_BITS), df)

    monkeypatch.setattr(ordering.OrderedBuckets, "assign", assign_at_full_depth)
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", explain(QUERIES[name](spark, sample_dir), "codegen")
    )
    assert max(map(int, method_sizes)) < 8000

"""Subgroup analysis queries: quantile segments, user clusters, uplift scores and targeting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftgate.operators import (
    clusters,
    rule_policies,
    segments,
    targeting,
    uplift,
    uplift_tree,
)
from liftgate.queries.inputs import load_all_trials, load_fact
from liftgate.sources.readers import read_table


def quantile_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to an exact ``f0`` tertile within their experiment."""
    segmented_df = segments.quantile_segments(load_fact(spark, data_dir))
    return segmented_df.select(
        "experiment_id", "user_id", "variant", "f0", "tile", "segment_name"
    )


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-arm counts for each exact ``f0`` tertile."""
    return segments.segment_counts(load_fact(spark, data_dir))


def approx_segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-arm segment counts using approximate ``f0`` tertile boundaries."""
    return segments.approx_segment_counts(load_fact(spark, data_dir))


def all_feature_segment_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift per exact tertile for each of the twelve features."""
    return segments.all_feature_segment_scan(load_fact(spark, data_dir))


def post_stratified_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each experiment's lift as a weighted mean over its ``f0`` strata."""
    return segments.post_stratified_lift(load_fact(spark, data_dir))


def uplift_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate incremental conversions from treating only the top ``f0`` deciles."""
    return segments.uplift_curve(load_fact(spark, data_dir))


def feature_cluster_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each experiment's lift for six feature-based user clusters."""
    return clusters.feature_cluster_segments(load_fact(spark, data_dir))


def uplift_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each row's out-of-sample conversion probability under treatment and control."""
    return uplift.uplift_scores(load_fact(spark, data_dir))


def uplift_tree_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature rules for each uplift tree leaf, with lift estimated on holdout users."""
    leaves_df = uplift_tree.uplift_tree_segments(load_all_trials(spark, data_dir))
    return leaves_df.drop("leaf_id", "train_users", "contrast_z", "confirmed")


def targeted_rollout_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's targeting rules and their gain, subject to its visit guardrail."""
    registry_df = read_table(spark, data_dir, "experiments")
    return rule_policies.targeted_rollout_policy(
        load_all_trials(spark, data_dir), registry_df
    )


def scored_rollout_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's linear targeting policy and its gain over treating all users."""
    registry_df = read_table(spark, data_dir, "experiments")
    return targeting.scored_rollout_policy(load_fact(spark, data_dir), registry_df)


def rollout_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each row is targeted by its experiment's scored rollout policy."""
    policies_df = scored_rollout_policy(spark, data_dir)
    audience_df = targeting.apply_rollout_policy(
        load_fact(spark, data_dir), policies_df
    )
    return audience_df.select("experiment_id", "user_id", "treat")

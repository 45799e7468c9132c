"""Statistical inference on advertiser-reported counts from external experiments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftgate.functions.sql import with_columns
from liftgate.operators import (
    decisions,
    inference,
    meta_analysis,
    programme,
    randomization,
)
from liftgate.plans import readout
from liftgate.queries.inputs import load_accepted_reports, create_scratch_job_args
from liftgate.sources.readers import read_table

_ZTEST_COLUMNS = (
    "standard_error",
    "z_score",
    "ci_lower",
    "ci_upper",
    "p_value",
    "significant",
)


def count_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's validation result, labels and thresholds, with defaults applied."""
    checked_df = inference.validate_counts(
        read_table(spark, data_dir, "reported_counts")
    )
    label_columns = ["report_id", "experiment_id", "analysis_type", "segment_name"]
    flagged_df = with_columns(checked_df, accepted="problem IS NULL")
    return flagged_df.select(
        *label_columns, *inference.THRESHOLDS, "accepted", "problem"
    )


def validate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports that are valid for inference, with defaults applied."""
    return load_accepted_reports(spark, data_dir).drop("problem")


def proportion_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion rates and absolute and relative lift for each accepted report."""
    lifts_df = inference.proportion_lift(load_accepted_reports(spark, data_dir))
    rate_columns = ["control_conversion_rate", "treatment_conversion_rate"]
    return lifts_df.select(
        "experiment_id", *rate_columns, "conversion_lift", "conversion_lift_relative"
    )


def proportion_ztest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a two-proportion z-test for each accepted report."""
    ztest_df = inference.proportion_ztest(load_accepted_reports(spark, data_dir))
    return ztest_df.select("experiment_id", *_ZTEST_COLUMNS)


def segment_ztest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a two-proportion z-test for each valid reported segment."""
    valid_df = _load_checked_segments(spark, data_dir).filter("problem IS NULL")
    return inference.segment_ztest(valid_df).select("segment_row_id", *_ZTEST_COLUMNS)


def guardrail_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each accepted report's visit lift and check it against its guardrail floor."""
    checked_df = inference.guardrail_check(load_accepted_reports(spark, data_dir))
    return checked_df.select(
        "experiment_id", "visit_lift", "visit_lift_relative", "guardrail_pass"
    )


def practical_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each accepted report's conversion lift against its practical significance threshold."""
    lifts_df = inference.proportion_lift(load_accepted_reports(spark, data_dir))
    checked_df = inference.practical_check(lifts_df)
    return checked_df.select("experiment_id", "conversion_lift", "practical_pass")


def rollout_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted report's rollout decision and which of the six rules matched."""
    assessed_df = decisions.assess_experiments(load_accepted_reports(spark, data_dir))
    return assessed_df.select("experiment_id", "rule_no", "decision", "decision_reason")


def experiment_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the full readout for each accepted report; quarantine invalid reports."""
    return readout.run_reported_results(
        *create_scratch_job_args(spark, data_dir, "reported_counts")
    ).kept


def segment_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the readout for each valid reported segment; quarantine invalid segments."""
    return readout.run_reported_segments(
        *create_scratch_job_args(spark, data_dir, "reported_segments")
    ).kept


def threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of decisions for each of 24 threshold pairs."""
    return programme.threshold_sensitivity(load_accepted_reports(spark, data_dir))


def followup_sample_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the required follow-up sample size for each inconclusive report."""
    return programme.followup_sample_size(load_accepted_reports(spark, data_dir))


def posterior_win_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute posterior probabilities of positive and practically significant lift per report."""
    return randomization.posterior_win_probability(
        load_accepted_reports(spark, data_dir)
    )


def shrunken_lifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrink each reported lift toward its advertiser's typical lift."""
    lifts_df = inference.lift_interval(load_accepted_reports(spark, data_dir))
    return meta_analysis.shrunken_lifts(lifts_df)


def segment_heterogeneity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test for lift heterogeneity across each experiment's reported segments."""
    return meta_analysis.segment_heterogeneity(
        _compute_segment_results(spark, data_dir)
    )


def segment_false_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust each exploratory segment's p-value for multiple testing."""
    return meta_analysis.segment_false_discovery(
        _compute_segment_results(spark, data_dir)
    )


def segment_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each experiment's reported segment counts against its reported totals."""
    totals_df = read_table(spark, data_dir, "reported_counts")
    segments_df = read_table(spark, data_dir, "reported_segments")
    return programme.segment_total_reconciliation(totals_df, segments_df)


def _load_checked_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return inference.check_counts(read_table(spark, data_dir, "reported_segments"))


def _compute_segment_results(spark: SparkSession, data_dir: str) -> DataFrame:
    key_columns = ["segment_row_id", "experiment_id"]
    return decisions.segment_results(
        _load_checked_segments(spark, data_dir), key_columns
    )

"""Bootstrap, permutation and Bayesian inference, plus A/A tests of the normal approximation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from liftgate.distributed.blocks import apply_vectorized_udf, apply_scalar_udf
from liftgate.functions.resampling import (
    bootstrap_lift,
    permutation_p_value,
    posterior_chances,
)
from liftgate.functions.sql import (
    array,
    pushdown_barrier,
    with_columns,
    double,
    aggregate_by,
)
from liftgate.operators.counts import hit_counts
from liftgate.operators.inference import proportion_lift, proportion_ztest
from liftgate.operators.population import CONVERTED, TREATED
from liftgate.policy import Z_95
from liftgate.sources.schemas import EXPERIMENT_KEYS

_ARMS = ("n_control", "conv_control", "n_treatment", "conv_treatment")


def aa_split_tests(fact: DataFrame) -> DataFrame:
    """Run A/A tests on 64 reproducible random splits of each control arm.

    Neither half is treated, so the expected false positive rate is about 5%. Each hexadecimal
    digit of the SHA-256 of ``experiment_id:user_id`` determines one split. The splits are summed as
    64 columns, so each row is aggregated once instead of 64 times.
    """
    controls = fact.filter(f"user_id IS NOT NULL AND NOT {TREATED}").selectExpr(
        "experiment_id",
        f"int({CONVERTED}) AS converted",
        pushdown_barrier(digest="sha2(concat(experiment_id, ':', user_id), 256)"),
    )
    words = {
        f"word{w}": f"bigint(conv(substr(digest, {8 * w + 1}, 8), 16, 10))"
        for w in range(8)
    }
    high_bits = [
        f"shiftright({word}, {shift}) & 1"
        for word in words
        for shift in range(31, 0, -4)
    ]
    outcome_counts = aggregate_by(
        controls.selectExpr("*", pushdown_barrier(**words)),
        [*EXPERIMENT_KEYS, "converted"],
        size="count(*)",
        on_b=array(f"sum({bit})" for bit in high_bits),
    )
    split_counts = aggregate_by(
        outcome_counts.selectExpr("*", "posexplode_outer(on_b) AS (split, b)"),
        [*EXPERIMENT_KEYS, "split"],
        n_control="sum(size - b)",
        n_treatment="sum(b)",
        conv_control="sum((size - b) * converted)",
        conv_treatment="sum(b * converted)",
    )
    return proportion_ztest(split_counts).selectExpr(
        "experiment_id",
        "split + 1 AS split_no",
        "n_control AS n_a",
        "n_treatment AS n_b",
        "conv_control AS conv_a",
        "conv_treatment AS conv_b",
        "z_score",
        f"coalesce(abs(z_score) > {double(Z_95)}, false) AS false_alarm",
    )


def bootstrap_lift_interval(
    fact: DataFrame, keys: Sequence[str] = EXPERIMENT_KEYS
) -> DataFrame:
    """Return the lift with a deterministic bootstrap standard error and percentile interval."""
    # Rows are small but expensive to resample, so partition by parallelism instead of data size.
    num_partitions = fact.sparkSession.sparkContext.defaultParallelism
    lifts = proportion_lift(hit_counts(fact, keys)).repartition(num_partitions)
    bootstrap_stats = apply_scalar_udf(bootstrap_lift, "array<double>", *_ARMS)
    return lifts.withColumn("boot", bootstrap_stats).selectExpr(
        *keys,
        "conversion_lift",
        "boot[0] AS boot_se",
        "boot[1] AS ci_lower",
        "boot[2] AS ci_upper",
    )


def permutation_test(
    fact: DataFrame, keys: Sequence[str] = EXPERIMENT_KEYS
) -> DataFrame:
    """Return the lift and its exact two-sided permutation p-value, valid even for rare conversions."""
    p_value = apply_scalar_udf(permutation_p_value, "double", *_ARMS).alias("p_value")
    return proportion_lift(hit_counts(fact, keys)).select(
        *keys, "conversion_lift", p_value
    )


def posterior_win_probability(
    valid_counts: DataFrame, keys: Sequence[str] = EXPERIMENT_KEYS
) -> DataFrame:
    """Return flat-prior posterior probabilities of a positive and a practically significant lift."""
    probabilities = apply_vectorized_udf(
        posterior_chances, *_ARMS, "practical_threshold_abs"
    )
    posterior_mean = "(conv_{0} + 1D) / (n_{0} + 2D)".format
    posteriors = with_columns(
        valid_counts.withColumn("chances", probabilities),
        posterior_lift=f"{posterior_mean('treatment')} - {posterior_mean('control')}",
        prob_better="chances[0]",
        prob_practical="IF(practical_threshold_abs >= 0, array_min(chances), chances[1])",
    )
    return posteriors.select(*keys, "posterior_lift", "prob_better", "prob_practical")

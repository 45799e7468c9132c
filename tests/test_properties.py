"""Test invariants that must hold for any input, including empty and very small datasets."""

from __future__ import annotations

import pytest

from liftgate.functions.sql import with_columns
from liftgate.operators.balance import experiment_statistics, standardized_differences
from liftgate.operators.readouts import experiment_readout, segment_readout
from liftgate.queries.inputs import load_fact
from liftgate.sources.readers import EmptyInputError
from liftgate.sources.schemas import SCHEMAS
from tests.catalog import QUERIES, STATEMENTS
from tests.compare import assert_same_rows, run_sql
from tests.rows import user, write_rows

QUERIES_REQUIRING_ROWS = {
    "publish_readout",
    "publish_for_population",
    "publish_from_catalog",
    "experiment_results",
    "segment_results",
}
ML_QUERIES = (
    "feature_cluster_segments",
    "uplift_scores",
    "uplift_tree_segments",
    "targeted_rollout_policy",
    "scored_rollout_policy",
)


@pytest.fixture(scope="module")
def fact(spark, sample_dir):
    return load_fact(spark, sample_dir)


def write_data_dir(output_dir, users: list[dict]) -> str:
    for name in SCHEMAS:
        write_rows(
            output_dir / f"{name}.parquet",
            name,
            users if name == "experiment_users" else [],
        )
    return str(output_dir)


def test_swapping_arms_negates_lift_and_preserves_uncertainty(fact):
    swapped_df = with_columns(
        fact, variant="IF(variant = 'Control', 'Treatment', 'Control')"
    )
    invariant_columns = ["experiment_id", "standard_error", "p_value"]
    assert_same_rows(
        experiment_readout(swapped_df).selectExpr(
            *invariant_columns, "-conversion_lift AS conversion_lift"
        ),
        experiment_readout(fact).select(*invariant_columns, "conversion_lift"),
    )


@pytest.mark.parametrize("readout", [experiment_readout, segment_readout])
def test_readout_is_independent_of_other_experiments_and_partitioning(fact, readout):
    predicate = "experiment_id LIKE 'retarget%'"
    assert_same_rows(
        readout(fact.filter(predicate).repartition(13)), readout(fact).filter(predicate)
    )


@pytest.mark.parametrize("readout", [experiment_readout, segment_readout])
def test_extra_grouping_keys_treat_null_as_a_group(fact, readout):
    market_df = with_columns(fact, market="IF(f5 = 1, 'north', NULL)")
    readout_df = readout(market_df, keys=["experiment_id", "market"])
    assert_same_rows(
        readout_df.filter("market IS NULL").drop("market"),
        readout(market_df.filter("market IS NULL")),
    )


def test_standardized_difference_is_shift_and_scale_invariant(fact):
    def compute_std_diffs(df):
        differences_df = standardized_differences(experiment_statistics(df, ["f1"]))
        return differences_df.select("experiment_id", "std_diff")

    assert_same_rows(
        compute_std_diffs(with_columns(fact, f1="f1 * 1000 + 1e6")),
        compute_std_diffs(fact),
    )


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables(spark, tmp_path, name):
    data_dir = write_data_dir(tmp_path, [])
    if name in QUERIES_REQUIRING_ROWS:
        with pytest.raises(EmptyInputError):
            QUERIES[name](spark, data_dir)
    elif name in STATEMENTS:
        assert_same_rows(
            QUERIES[name](spark, data_dir), run_sql(STATEMENTS[name], data_dir)
        )
    else:
        assert QUERIES[name](spark, data_dir).collect() == []


@pytest.mark.parametrize("size", [1, 3])
@pytest.mark.parametrize("name", ML_QUERIES)
def test_ml_queries_handle_very_small_inputs(spark, tmp_path, name, size):
    data_dir = write_data_dir(
        tmp_path, [user(n, n % 2, f0=float(n)) for n in range(size)]
    )
    assert 1 <= len(QUERIES[name](spark, data_dir).collect()) <= size

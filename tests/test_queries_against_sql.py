"""Compare each query that has a SQL equivalent with the reference result from DuckDB."""

from __future__ import annotations

import pytest

from tests.catalog import QUERIES, STATEMENTS
from tests.compare import assert_same_rows, run_sql


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_same_rows(
        QUERIES[name](spark, sample_dir), run_sql(STATEMENTS[name], sample_dir)
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_edge_cases_with_shuffle_joins_and_non_utc_time_zone(
    spark, odd_dir, configure, no_broadcasts, name
):
    configure({"spark.sql.session.timeZone": "America/St_Johns"})
    assert_same_rows(QUERIES[name](spark, odd_dir), run_sql(STATEMENTS[name], odd_dir))

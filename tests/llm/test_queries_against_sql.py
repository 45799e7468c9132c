from __future__ import annotations

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from liftgate.llm import queries, queries_sql
from liftgate.sources.readers import table_path
from tests.compare import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS

STATEMENTS = {
    queries.quality_verdicts: queries_sql.QUALITY_COUNTS,
    queries.repeated_span_removal: queries_sql.REPEATED_SPAN_REMOVAL,
    queries.benchmark_contamination: queries_sql.BENCHMARK_CONTAMINATION,
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS,
    queries.strongest_phrases: queries_sql.STRONGEST_PHRASES,
}


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory) -> str:
    directory = str(tmp_path_factory.mktemp("odd_corpus"))
    for name, id_column, texts in [
        ("documents", "doc_id", EDGE_CASE_TEXTS * 2),
        ("benchmark", "item_id", [*EDGE_CASE_TEXTS[:-1], *["again " * 12] * 5]),
    ]:
        columns = {
            id_column: range(len(texts)),
            "text": texts,
            "lang": pa.nulls(len(texts), pa.string()),
        }
        pq.write_table(pa.table(columns), table_path(directory, name))
    return directory


@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    with duckdb.connect() as connection:
        for name in "documents", "benchmark":
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        expected = pa.table(connection.sql(STATEMENTS[query]))
    assert_same_rows(query(spark, data_dir).drop("kept", "partner_id"), expected)

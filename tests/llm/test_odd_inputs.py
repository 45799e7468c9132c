"""Test every operator on nulls, duplicate rows, long texts, conflicting columns and empty input."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from liftgate.llm.decontamination import find_contamination
from liftgate.llm.jaccard import jaccard_components
from liftgate.llm.language_model import score_texts
from liftgate.llm.packing import tokenize_and_chunk, pack_chunks
from liftgate.llm.quality import judge_quality
from liftgate.llm.repeated_spans import remove_repeated_spans
from liftgate.llm.surrogates import replace_personal_data
from liftgate.llm.token_counts import count_tokens
from liftgate.llm.toxicity import score_toxicity, train_toxicity
from liftgate.llm.unigrams import score_unigrams
from tests.llm.corpora import EDGE_CASE_ROWS, make_edge_case_documents


def toxicity(docs):
    return score_toxicity(
        docs, train_toxicity(docs, docs.withColumn("toxic", F.col("doc_id") % 2))
    )


def contamination(docs):
    return find_contamination(
        docs, docs.filter("doc_id < 6").withColumn("item_id", F.col("doc_id"))
    )


PASSTHROUGH_OPERATORS = {
    "toxicity": toxicity,
    "language_model": score_texts,
    "unigrams": score_unigrams,
    "quality": judge_quality,
    "token_counts": count_tokens,
    "repeated_spans": remove_repeated_spans,
    "surrogates": lambda docs: replace_personal_data(docs, "key"),
    "contamination": contamination,
}
OPERATORS = PASSTHROUGH_OPERATORS | {
    "packing": lambda docs: pack_chunks(tokenize_and_chunk(docs)).filter("start = 0"),
    "jaccard": jaccard_components,
    "jaccard_counts": lambda docs: jaccard_components(docs, count_links=True),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_returns_one_row_per_edge_case_row(spark, name):
    result = OPERATORS[name](make_edge_case_documents(spark))
    rows = result.collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    assert len({column.lower() for column in result.columns}) == len(result.columns)
    if name in PASSTHROUGH_OPERATORS:
        assert {
            row[column] for row in rows for column in ("found", "carried", "a.b c")
        } == {"own"}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(spark, name):
    assert (
        OPERATORS[name](make_edge_case_documents(spark).filter("false")).collect() == []
    )

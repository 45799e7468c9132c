"""Test the pipeline on a synthetic corpus that exercises every stage."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from liftgate.llm.queries import read_corpus_table
from liftgate.sources.readers import table_path
from tests.llm.corpora import collect_by_id, make_edge_case_documents, random_words

QUESTION = " ".join(random_words(999, 15))
TOXIC_IDS = set(range(10, 200, 5))
COPY, NEAR_COPY, LEAK, PRIVATE = 2, 3, 4, 6


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory) -> str:
    texts = [
        " ".join(random_words(n, 80, 300) + ["vile", "wretch"] * (n in TOXIC_IDS))
        for n in range(200)
    ]
    texts[COPY], texts[NEAR_COPY] = texts[1], texts[1] + " and more"
    texts[LEAK] += " " + QUESTION
    texts[PRIVATE] += " Ask Mr. Li at someone@example.com"
    tables = {
        "documents": {
            "doc_id": range(200),
            "text": texts,
            "n_chars": list(map(len, texts)),
        },
        "labels": {
            "doc_id": range(150),
            "toxic": [int(n in TOXIC_IDS) for n in range(150)],
        },
        "benchmark": {"item_id": [1], "text": [QUESTION]},
    }
    directory = str(tmp_path_factory.mktemp("corpus"))
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), table_path(directory, name))
    return directory


def test_packs_only_clean_documents(spark, corpus_dir):
    packed = collect_by_id(corpus_pipeline.run(spark, corpus_dir))
    assert set(packed) == set(range(200)) - TOXIC_IDS - {COPY, NEAR_COPY, LEAK}


def test_interrupted_run_resumes_from_failed_stage(
    spark, corpus_dir, tmp_path, monkeypatch
):
    calls = []

    def run_pipeline(*conditions: str) -> list[int]:
        def make_filter_stage(condition):
            return lambda spark, docs, data_dir: calls.append(condition) or docs.filter(
                condition
            )

        stages = [
            (f"stage{i}", make_filter_stage(sql)) for i, sql in enumerate(conditions)
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        results = corpus_pipeline.run_stages(spark, corpus_dir, str(tmp_path))
        return [df.count() for df in results.values()]

    with pytest.raises(Exception, match="cut short"):
        run_pipeline("doc_id < 50", "assert_true(doc_id < 9, 'cut short') IS NULL")
    calls.clear()
    assert (
        run_pipeline("doc_id < 50", "doc_id < 9")
        == run_pipeline("doc_id < 50", "doc_id < 9")
        == [50, 9]
    )
    assert calls == ["doc_id < 9"]


def test_replaces_pii_and_leaves_other_rows_unchanged(spark, corpus_dir):
    docs = read_corpus_table(spark, corpus_dir)
    replaced_df = corpus_pipeline.replace_personal_data(spark, docs, corpus_dir)
    (changed_row,) = replaced_df.exceptAll(docs).collect()
    assert (changed_row.doc_id, changed_row.n_chars) == (PRIVATE, len(changed_row.text))
    assert "someone@" not in changed_row.text and " Li " not in changed_row.text


@pytest.mark.parametrize("condition", ["true", "false"])
@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(
    spark, corpus_dir, name, stage, condition
):
    docs = make_edge_case_documents(spark).filter(condition)
    result = stage(spark, docs, corpus_dir)
    expected = Counter(row.doc_id for row in docs.collect())
    if name == "near_duplicates":
        expected = {
            doc_id: count if doc_id is None else 1 for doc_id, count in expected.items()
        }
    per_doc_df = result.filter("start = 0") if name == "packing" else result
    assert Counter(row.doc_id for row in per_doc_df.collect()) == expected
    assert name == "packing" or result.dtypes == docs.dtypes


def test_cli_requires_surrogate_key(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.delenv(corpus_pipeline.SURROGATE_KEY_ENV_VAR, raising=False)
    monkeypatch.setattr("sys.argv", ["corpus_pipeline", str(tmp_path), str(tmp_path)])
    with pytest.raises(SystemExit):
        corpus_pipeline.main()
    assert "give a secret key" in capsys.readouterr().err

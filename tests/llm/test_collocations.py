from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from urllib.parse import urlparse

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from liftgate.llm.collocations import _split_score, mine_phrases, search_rounds
from liftgate.llm.phrase_counts import EncodedCorpus
from liftgate.llm.scratch import ScratchDirectory
from tests.llm.corpora import CLASHING_COLUMNS, EDGE_CASE_TEXTS


def brute_force_collocations(
    rows, top_k: int, min_count: int, max_words: int = 5
) -> list[tuple]:
    """Count every n-gram, then score and rank all candidates."""
    counts_by_lang, ranked = defaultdict(Counter), []
    for lang, text in rows:
        for segment in re.split(rb"[.,;:!?\n-\r]", (text or "").encode().lower()):
            words = re.findall(rb"[^ \t]+", segment)
            for size in range(1, max_words + 1):
                ngrams = zip(*(words[start:] for start in range(size)))
                counts_by_lang["und" if lang is None else lang].update(ngrams)
    for lang, counts in counts_by_lang.items():
        total_words = sum(count for words, count in counts.items() if len(words) == 1)
        candidates = {
            words
            for words, count in counts.items()
            if len(words) > 1 and count >= min_count
        }
        subsumed = {
            ngram[start:end]
            for ngram in candidates
            for start in range(len(ngram))
            for end in range(start + 2, len(ngram) + (start > 0))
            if counts[ngram] >= counts[ngram[start:end]]
        }
        scored = []
        for words in candidates - subsumed:
            split_counts = [
                (counts[words[:k]], counts[words[k:]]) for k in range(1, len(words))
            ]
            left_count, right_count = min(
                split_counts,
                key=lambda pair: 1000
                * counts[words]
                * total_words
                // (pair[0] * pair[1]),
            )
            score = 1000 * counts[words] * total_words // (left_count * right_count)
            scored.append(
                (-score, -counts[words], b" ".join(words), left_count, right_count)
            )
        ranked += [
            (
                lang,
                rank,
                phrase.decode(),
                -neg_count,
                left_count,
                right_count,
                total_words,
                -neg_score,
            )
            for rank, (
                neg_score,
                neg_count,
                phrase,
                left_count,
                right_count,
            ) in enumerate(sorted(scored)[:top_k], 1)
        ]
    return sorted(ranked)


def corpus() -> list[tuple]:
    """Generate synthetic texts with frequent stop words, nested and tied phrases, and punctuation."""
    rng = random.Random(0)
    phrases = [
        "New York",
        "new york city",
        "ad hoc",
        "a b c d e f g",
        "é ü",
        "zz ü",
        "ha ha ha",
    ]
    phrases += [f"left{i} right{i}" for i in range(8)]
    filler = [*"the the the of of and to in it".split(), "end.", "so,", "\n", "\t"]
    rows = []
    for i in range(60):
        words = [*rng.choices(filler, k=120), *phrases]
        rng.shuffle(words)
        rows.append((["en", "en", "de", None, "und"][i % 5], " ".join(words)))
    return rows


def table(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string").coalesce(3)


class ScratchSpy(ScratchDirectory):
    """Scratch directory that prints each table's query plan and records its row group sizes."""

    def __init__(self, spark) -> None:
        super().__init__(spark)
        self.group_bytes = []

    def table(self, rows, *arguments, **options):
        rows.explain()
        stored_df = super().table(rows, *arguments, **options)
        for file_uri in stored_df.inputFiles():
            for row_group in pq.read_metadata(urlparse(file_uri).path).to_dict()[
                "row_groups"
            ]:
                self.group_bytes.append(
                    sum(c["total_compressed_size"] for c in row_group["columns"])
                )
        return stored_df


def test_edge_case_rows_match_brute_force(spark):
    rows = [
        *corpus(),
        *[("odd", text) for text in EDGE_CASE_TEXTS] * 5,
        ("", "rare words"),
        (None, None),
    ]
    clashing_columns = [*CLASHING_COLUMNS, "words", "phrase", "a", "n", "rank", "slice"]
    docs_df = table(spark, rows).withColumns(
        dict.fromkeys(clashing_columns, F.lit("own"))
    )
    assert sorted(mine_phrases(docs_df, 300, 5).collect()) == brute_force_collocations(
        rows, 300, 5
    )


def test_score_bound_prunes_frequent_words_and_preserves_ties(
    spark, monkeypatch, small_slices
):
    monkeypatch.setattr("liftgate.llm.collocations.MIN_OCCURRENCES", 1)
    monkeypatch.setattr("liftgate.llm.collocations.LAST_SHARE", 1 / 8)
    monkeypatch.setattr("liftgate.llm.phrase_counts.MAX_NODES", 6 * 40)
    monkeypatch.setattr("liftgate.llm.exchange.MAX_FAN_OUT", 3)
    with ScratchDirectory(spark) as scratch:
        rounds = list(search_rounds(table(spark, corpus()), 4, 5, 3, scratch))
        expanded = [
            [bytes(row.phrase) for row in search_round.expanded.collect()]
            for search_round in rounds
        ]
        top_phrases_df = rounds[-1].best.selectExpr(
            "lang", "rank", "string(phrase)", *"alrn", "score"
        )
        assert sorted(top_phrases_df.collect()) == brute_force_collocations(
            corpus(), 4, 5, 3
        )
    assert max(map(len, expanded)) < 40
    assert not any(b"the" in phrases for phrases in expanded)


def test_encoded_corpus_has_bounded_row_group_size(spark):
    words_expr = "transform(sequence(1, 1000), place -> conv(pmod(hash(id, place), 40000), 10, 36))"
    docs_df = spark.range(0, 8000, 1, 1).selectExpr(
        "'en' AS lang", f"concat_ws(' ', {words_expr}) AS text"
    )
    with ScratchSpy(spark) as scratch:
        EncodedCorpus.of(docs_df, 100, scratch)
    assert sum(scratch.group_bytes) > 48 * 1024**2
    assert max(scratch.group_bytes) < 12 * 1024**2


def test_word_id_encoding_avoids_on_heap_collect_list(spark, small_slices, capsys):
    with ScratchSpy(spark) as scratch:
        EncodedCorpus.of(table(spark, corpus()).fillna("und"), 5, scratch)
    plans = capsys.readouterr().out
    assert "Physical Plan" in plans and "collect_list" not in plans


def test_total_word_count_includes_slices_without_frequent_words(spark, small_slices):
    rare_words = " ".join(f"once{i}" for i in range(600))
    rows = [("en", rare_words), ("en", "." * 5000), ("en", "ad hoc. " * 600)]
    assert sorted(
        mine_phrases(table(spark, rows), 10, 5).collect()
    ) == brute_force_collocations(rows, 10, 5)


def test_scores_are_exact_beyond_64_bits(spark):
    phrase_count = 10**15 + 7
    left_count = 10**15 + 9
    right_count = 3 * 10**15 + 1
    total_words = 10**16 + 3
    score_df = spark.sql(f"SELECT {total_words}L AS n").selectExpr(
        _split_score(f"{phrase_count}L", f"{left_count}L", f"{right_count}L")
    )
    assert score_df.first()[0] == 1000 * phrase_count * total_words // (
        left_count * right_count
    )


def test_empty_input_or_no_candidates_returns_no_rows(spark):
    assert mine_phrases(table(spark, [])).collect() == []
    assert (
        mine_phrases(table(spark, [("en", "word. " * 200), ("en", None)])).collect()
        == []
    )

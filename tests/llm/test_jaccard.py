from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from liftgate.llm import jaccard
from liftgate.llm.components import connected_components
from liftgate.llm.jaccard import drop_near_duplicates, jaccard_components
from liftgate.llm.scratch import ScratchDirectory
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, documents, random_words


def shingle_sets(texts, ngram: int) -> list[set]:
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - ngram + 1, 1)) if words else ()
        sets.append({tuple(words[start : start + ngram]) for start in starts})
    return sets


def all_pairs_components(
    texts, ngram: int, threshold: str
) -> list[tuple[int, int, int]]:
    sets = shingle_sets(texts, ngram)
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and len(sets[a] & sets[b]) >= Fraction(threshold) * len(
            sets[a] | sets[b]
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [(doc_id, len(sets[doc_id]), label) for doc_id, label in enumerate(labels)]


def make_near_duplicate_texts() -> list[str]:
    """Build a corpus of exact duplicates and near duplicates above and below the thresholds.

    Also includes a chain of overlapping texts and texts that share boilerplate.
    """
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, "", "WORD", "two words", "Two  words"]
    for seed, copies in enumerate([90, 30, 10, 4, 2, 2]):
        for _ in range(copies):
            words = random_words(seed, 70 + 25 * seed)
            for _ in range(rng.randrange(5)):
                words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
            texts.append(" ".join(words))
    texts += [
        " ".join(random_words(50, 200)[start : start + 80])
        for start in range(0, 120, 4)
    ]
    texts += [
        " ".join(random_words(60, 60) + random_words(100 + n, n)) for n in range(25)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("ngram", "threshold", "block"), [(3, "0.9", 4000), (5, "0.8", 1 << 18)]
)
def test_components_match_brute_force(spark, monkeypatch, ngram, threshold, block):
    monkeypatch.setattr("liftgate.llm.jaccard.BLOCK_ENTRIES", block)
    monkeypatch.setattr("liftgate.llm.batches.SLICE_BYTES", block)
    monkeypatch.setattr("liftgate.llm.jaccard.BLOCKS_PER_PAIRING", 2)
    monkeypatch.setattr("liftgate.llm.exchange.MAX_FAN_OUT", 3 if ngram == 3 else 5000)
    texts = make_near_duplicate_texts()
    components_df = jaccard_components(
        documents(spark, enumerate(texts)), ngram, float(threshold)
    )
    rows = sorted(components_df.collect())
    sets = shingle_sets(texts, ngram)
    assert [row[:3] for row in rows] == all_pairs_components(texts, ngram, threshold)
    for row, shingles in zip(rows, sets):
        matches = (
            shingles and len(shingles & s) >= Fraction(threshold) * len(shingles | s)
            for s in sets
        )
        partner_ids = {
            doc_id for doc_id, is_match in enumerate(matches) if is_match
        } - {row.doc_id}
        assert row.partner_id in (partner_ids or {None})


def test_work_scales_linearly_with_near_duplicate_group_size(spark, monkeypatch):
    tile_row_counts = Counter()
    original_multiply = jaccard._multiply

    def count_and_multiply(tiles, matrix, threshold):
        tile_row_counts.update(
            dict(tiles.join(matrix, "node").groupBy("n_shingles").count().collect())
        )
        return original_multiply(tiles, matrix, threshold)

    monkeypatch.setattr(jaccard, "_multiply", count_and_multiply)
    groups = {100: 1500, 120: 3000}
    texts = [
        f"{' '.join(random_words(n_words, n_words))} {n}"
        for n_words in groups
        for n in range(groups[n_words])
    ]
    components_df = jaccard_components(documents(spark, enumerate(texts)), 3, 0.9)
    assert sorted(components_df.groupBy("component_id").count().collect()) == [
        (0, 1500),
        (1500, 3000),
    ]
    assert all(
        copies <= tile_row_counts[n_words - 1] < 1.1 * copies
        for n_words, copies in groups.items()
    )


def test_link_counts_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr("liftgate.llm.jaccard.BLOCK_ENTRIES", 4000)
    texts = make_near_duplicate_texts()
    sets = shingle_sets(texts, 3)
    counts = [
        sum(10 * len(a & b) >= 9 * len(a | b) for b in sets) - 1 if a else 0
        for a in sets
    ]
    docs = documents(
        spark, [*enumerate(texts), (None, texts[counts.index(max(counts))])]
    )
    null_id_row, *rows = (
        jaccard_components(docs, 3, 0.9, count_links=True).sort("doc_id").collect()
    )
    assert [row.n_links for row in rows] == counts
    assert [row[:3] for row in rows] == all_pairs_components(texts, 3, "0.9")
    assert (null_id_row.component_id, null_id_row.n_links) == (None, 0)


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        " ".join(letters)
        for letters in ("abcdefghi", "abcdefghij", "klmnopqr", "klmnopqrs")
    ]
    rows_by_id = collect_by_id(
        jaccard_components(documents(spark, enumerate(texts)), ngram=1, threshold=0.9)
    )
    assert [rows_by_id[doc_id].component_id for doc_id in range(4)] == [0, 0, 2, 3]


def test_deduplication_keeps_one_row_per_group(spark):
    text = " ".join(random_words(0, 100))
    rows = [
        (7, text),
        (3, text + " more"),
        (3, text + " more"),
        (None, text),
        (8, ""),
        (9, ""),
    ]
    deduplicated = (
        drop_near_duplicates(documents(spark, rows)).orderBy("doc_id").collect()
    )
    assert deduplicated == [(None, text), (3, text + " more"), (8, ""), (9, "")]


def test_connected_components_collapses_shuffled_path_to_star_graph(spark):
    nodes = random.Random(1).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])]
    edges_df = spark.createDataFrame(edges, "node long, parent long")
    with ScratchDirectory(spark) as scratch:
        components_df = connected_components(edges_df, scratch)
        assert sorted(components_df.collect()) == [(node, 0) for node in range(1, 40)]

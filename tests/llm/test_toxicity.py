from __future__ import annotations

import re
import zlib
from itertools import combinations

import numpy as np
import pytest

from liftgate.llm import queries, toxicity
from liftgate.llm.toxicity import (
    FactorizationMachine,
    SparseTermMatrix,
    score_toxicity,
    train_toxicity,
)
from tests.llm.corpora import collect_by_id, documents, random_words

MATRIX = SparseTermMatrix(
    np.array([0, 3, 3, 5]), np.array([0, 1, 3, 1, 2]), np.array([0.9, 1.0, 0.5])
)
INSULTS = ("vile", "foul", "scum")


def random_model() -> FactorizationMachine:
    rng = np.random.default_rng(1)
    vocabulary = np.arange(1, 5, dtype=np.uint64)
    return FactorizationMachine(
        vocabulary, -0.3, rng.normal(size=4), rng.normal(size=(4, 2))
    )


def make_labels_df(spark, labels):
    return spark.createDataFrame(list(labels), "doc_id long, toxic int")


def test_log_odds_sum_linear_terms_and_pairwise_interactions():
    model, expected = random_model(), []
    for terms, value in zip(
        np.split(MATRIX.terms, MATRIX.offsets[1:-1]), MATRIX.values
    ):
        interactions = sum(
            model.factors[a] @ model.factors[b] for a, b in combinations(terms, 2)
        )
        log_odds = (
            model.bias + value * model.weights[terms].sum() + value**2 * interactions
        )
        expected.append(1 / (1 + np.exp(-log_odds)))
    assert model.probabilities(MATRIX) == pytest.approx(expected)


def test_scores_match_naive_sliding_window_implementation():
    rng = np.random.default_rng(5)
    num_buckets = toxicity.BUCKETS
    parameters = rng.normal(0, 0.2, num_buckets), rng.normal(0, 0.05, (num_buckets, 2))
    model = FactorizationMachine(np.zeros(0, np.uint64), -1.0, *parameters)

    def compute_odds(words: list[str]) -> float:
        encoded_words = (
            toxicity._encode_terms([word.encode()], model.vocabulary)[0]
            for word in set(words)
        )
        terms = {
            term for word_terms in encoded_words for term in word_terms.ravel()
        } - {-1}
        value = (1 + len(words) / 200) ** -0.5
        interactions = sum(
            model.factors[a] @ model.factors[b] for a, b in combinations(terms, 2)
        )
        return np.exp(
            model.bias
            + value * sum(model.weights[t] for t in terms)
            + value**2 * interactions
        )

    texts = [
        "",
        "Vile, VILE wretchedness!",
        *("longer-".join(random_words(n, n, 60)) for n in (200, 650)),
    ]
    for text, score in zip(texts, model.scores([text.encode() for text in texts])):
        words = re.findall("[a-z0-9]+", text.lower())
        starts = {*range(0, len(words) - 200, 100), max(len(words) - 200, 0)}
        window_odds = [compute_odds(words[start : start + 200]) for start in starts]
        expected_odds = max(np.mean(window_odds), max(window_odds) / 100)
        assert score == pytest.approx(expected_odds / (1 + expected_odds))


@pytest.mark.parametrize("size", [3, 50_000, 300_000])
def test_training_batches_sample_every_row_equally_often(size):
    counts = np.bincount(
        np.concatenate(toxicity._shuffled_batches(size, np.random.default_rng(0)))
    )
    assert len(counts) == size and counts.min() == counts.max() >= toxicity.MIN_EPOCHS


def test_gradients_match_finite_differences():
    model = random_model()
    labels = np.array([1, 0, 0])

    def loss() -> float:
        return -np.log(abs(1 - labels - model.probabilities(MATRIX))).mean()

    for parameters, gradient in zip(
        (model.weights, model.factors), model.gradients(MATRIX, labels)
    ):
        for index in np.ndindex(parameters.shape):
            base_loss = loss()
            parameters[index] += 1e-7
            assert (loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )


def test_learns_interactions_that_are_not_linearly_separable(spark):
    # Synthetic insults and groups in an XOR pattern: each insult is toxic with only one group.
    cases = [
        ("vile elves", 1),
        ("foul gnomes", 1),
        ("vile gnomes", 0),
        ("foul elves", 0),
    ]
    cases += [("", 0)] * 4
    rows = [(n, " ".join([*random_words(n, 12), cases[n % 8][0]])) for n in range(1200)]
    docs = documents(spark, rows)
    model = train_toxicity(
        docs, make_labels_df(spark, ((n, cases[n % 8][1]) for n in range(1000)))
    )
    held_out = score_toxicity(docs.filter("doc_id >= 1000"), model).collect()
    assert (
        np.mean([row.predicted == cases[row.doc_id % 8][1] for row in held_out]) > 0.98
    )


# Synthetic insults and groups. Each group is exactly as common in clean texts as in toxic ones.
@pytest.mark.parametrize(
    ("toxic", "clean"),
    [
        (["vile elves", "scum"], ["vile", "vile", "elves", "elves", "elves", ""]),
        (["vile elves", "foul gnomes"], ["vile gnomes", "foul elves"]),
    ],
    ids=["neutral group", "neutral group and insult"],
)
def test_learns_interactions_with_individually_uninformative_terms(spark, toxic, clean):
    phrases = (toxic + clean) * (4400 // len(toxic + clean))
    docs = documents(
        spark, ((n, " ".join([*random_words(n, 12), p])) for n, p in enumerate(phrases))
    )
    labels = [int(phrase in toxic) for phrase in phrases]
    model = train_toxicity(docs, make_labels_df(spark, enumerate(labels[:4000])))
    held_out = score_toxicity(docs.filter("doc_id >= 4000"), model).collect()
    assert np.mean([row.predicted == labels[row.doc_id] for row in held_out]) > 0.98


def test_detects_insult_at_any_position_and_ignores_invalid_labels(spark):
    rows = [
        (n, " ".join(random_words(n, 20) + ["Vile!"] * (n % 5 == 0)))
        for n in range(300)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (None, 1),
        (1, None),
        (2, 7),
        (5, 1),
    ]
    model = train_toxicity(
        documents(spark, rows * 2), make_labels_df(spark, labels), max_rows=200
    )
    filler = " ".join(random_words(-1, 150))
    texts = [f"vile {filler}", f"{filler} VILE", filler, "", None]
    scored = collect_by_id(score_toxicity(documents(spark, enumerate(texts)), model))
    assert [scored[n].predicted for n in range(5)] == [1, 1, 0, 0, 0]
    assert scored[0].score == pytest.approx(scored[1].score)
    assert scored[3].score == scored[4].score == pytest.approx(0.2, abs=0.06)


@pytest.fixture(scope="module")
def insult_model(spark) -> FactorizationMachine:
    rows = [
        (n, " ".join(random_words(n, 150) + [INSULTS[n % 3]] * (n % 5 == 0)))
        for n in range(600)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(600)]
    return train_toxicity(documents(spark, rows), make_labels_df(spark, labels))


@pytest.mark.parametrize("length", [20_000, 200_000])
def test_long_texts_cause_no_false_negatives_or_false_positives(
    spark, insult_model, length
):
    # Synthetic texts: one clean, one with an insult every 60 words, and three with one toxic span.
    clean = random_words(-1, length)
    toxic_throughout = [
        word if pos % 60 else INSULTS[0] for pos, word in enumerate(clean)
    ]
    with_toxic_span = [
        [*clean[:pos], *INSULTS, *clean[pos:]] for pos in (0, 9_999, length)
    ]
    texts = map(" ".join, [clean, toxic_throughout, *with_toxic_span])
    scored = collect_by_id(
        score_toxicity(documents(spark, enumerate(texts)), insult_model)
    )
    assert [scored[n].predicted for n in range(5)] == [0, 1, 1, 1, 1]


def test_model_trained_without_labels_predicts_non_toxic(spark):
    docs = documents(spark, [(1, "vile"), (2, None)])
    scored = score_toxicity(docs, train_toxicity(docs, make_labels_df(spark, [])))
    assert [row.predicted for row in scored.collect()] == [0, 0]


def test_held_out_accuracy_on_sample(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels_df = queries.read_corpus_table(spark, data_dir, "labels")
    rows = queries.toxicity_scores(spark, data_dir).join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert np.mean([row.predicted for row in rows if row.held_out and row.toxic]) > 0.85
    assert (
        np.mean([row.predicted for row in rows if row.held_out and not row.toxic])
        < 0.01
    )


def test_long_training_texts_are_downsampled_to_max_bytes(spark, monkeypatch):
    captured_matrices = []
    monkeypatch.setattr(
        toxicity, "_fit", lambda model, matrix, *_: captured_matrices.append(matrix)
    )
    docs = documents(
        spark, [(doc_id, " ".join(random_words(doc_id, 500))) for doc_id in range(200)]
    )
    train_toxicity(
        docs, make_labels_df(spark, [(n, n % 2) for n in range(200)]), max_bytes=100_000
    )
    assert 10_000 < captured_matrices[0].terms.nbytes <= 100_000

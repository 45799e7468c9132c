from __future__ import annotations

from collections import Counter
from math import log10

import numpy as np
import pytest

from liftgate.llm import queries
from liftgate.llm.attention import AttentionNetwork, NetworkShape, Weights
from liftgate.llm.language_model import (
    LanguageModel,
    TrainingSchedule,
    ContextWindows,
    score_texts,
)
from liftgate.llm.unigrams import score_unigrams
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, documents, random_words

TINY_SHAPE = NetworkShape(context=6, width=4, hidden=5, branches=3)


def random_model(vocab_size: int = 21) -> LanguageModel:
    rng = np.random.default_rng(2)
    model = LanguageModel.untrained(TINY_SHAPE, rng.integers(0, 50, vocab_size))
    return model._replace(
        parameters=np.float32(rng.normal(0, 0.7, len(model.parameters)))
    )


def softmax(logits: np.ndarray) -> np.ndarray:
    return np.exp(logits) / np.exp(logits).sum()


def probability(model: LanguageModel, context: list[int], target: int) -> float:
    """Compute P(target | context) with an unbatched reference forward pass."""
    weights = Weights.within(model.parameters, TINY_SHAPE, model.tree)
    embeddings = weights.embeddings[context].astype(float)
    last_embedding = embeddings[-1]
    attention = softmax(
        embeddings @ (last_embedding @ weights.query_key)
        + weights.distance_bias[: len(embeddings)][::-1]
    )
    hidden = np.tanh(
        last_embedding @ weights.from_own
        + attention @ embeddings @ weights.from_attended
    )
    hidden[-1] = 1
    nodes, branches = divmod(
        model.tree.steps[: model.tree.depths[target], target], TINY_SHAPE.branches
    )
    return np.prod(
        [softmax(hidden @ weights.to_branch[n])[b] for n, b in zip(nodes, branches)]
    )


@pytest.mark.parametrize("overlap", [0, 2, 5])
def test_batched_windows_match_unbatched_predictions(monkeypatch, overlap):
    monkeypatch.setattr("liftgate.llm.language_model.BATCH_IDS", 24)
    model = random_model()
    lengths = np.array([1, 6, 7, 2, 31, 10])
    ids = np.random.default_rng(3).integers(0, 20, lengths.sum())
    expected = []
    for tokens in np.split(ids, np.cumsum(lengths)[:-1]):
        input_ids, start = [21, *tokens], 0
        for position, token in enumerate(tokens):
            start += (TINY_SHAPE.context - overlap) * (
                position == start + TINY_SHAPE.context
            )
            expected.append(
                log10(probability(model, input_ids[start : position + 1], token))
            )
    assert model.log10_probabilities(ids, lengths, overlap) == pytest.approx(
        expected, abs=1e-4
    )

    windows = ContextWindows(ids, lengths, 21, TINY_SHAPE.context, overlap)
    scored_positions = np.concatenate(
        [batch[2] for batch in windows.batches(np.arange(len(windows)))]
    )
    assert scored_positions.tolist() == list(range(len(ids)))


def test_next_token_probabilities_sum_to_one():
    sequences = np.array([[4, 11, 7, next_token] for next_token in range(21)])
    log_probs = random_model().log10_probabilities(
        sequences.ravel(), np.full(21, 4), overlap=2
    )
    assert (10 ** log_probs[3::4]).sum() == pytest.approx(1, abs=1e-5)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(4)
    model = random_model()
    batch = rng.integers(0, 22, (3, 6)), np.arange(1, 16), rng.integers(0, 21, 15)
    network = AttentionNetwork(*model[:3])
    numeric_grad = []
    analytic_grad = np.zeros(len(model.parameters))
    for index in range(len(model.parameters)):
        losses = []
        for delta in 0.01, -0.02, 0.01:
            model.parameters[index] += delta
            losses.append(-network.log_probabilities(*batch).mean())
        numeric_grad.append((losses[0] - losses[1]) / 0.02)
    grad_views = Weights.within(analytic_grad, TINY_SHAPE, model.tree)
    for grad_view, (rows, values) in zip(grad_views, network.gradient(*batch)):
        grad_view[rows] = values / 15
    assert analytic_grad == pytest.approx(numeric_grad, abs=3e-4)


def test_learns_rare_token_transitions_in_large_vocabulary():
    counts = np.arange(50_000, 0, -1)
    ids = np.tile([49_000, 49_999, 49_128, 49_871], 100_000)
    lengths = np.array([400_000])
    model = LanguageModel.untrained(NetworkShape(), counts)
    trained = model.trained([(ids, lengths)], TrainingSchedule.of(len(ids)), 0)
    assert (
        10 ** trained.log10_probabilities(ids[:16], np.array([16]), 4)[4:] > 0.9
    ).all()


def test_learns_word_order_from_training_rows_only(spark, library_ids):
    forward = "red green blue black white brown pink gray "
    backward = " ".join(reversed(forward.split())) + " "
    rows = [(n, forward * (100 + n)) for n in range(200)]
    rows += [(-1, forward * 20), *((-n, backward * (18 + n)) for n in range(2, 400))]
    scored = collect_by_id(score_texts(documents(spark, rows), training="doc_id >= 0"))
    assert scored[-1].n_subwords == len(library_ids(forward * 20)) + 1
    assert scored[-1].perplexity < 6 and scored[-2].perplexity > 8


def test_distributed_training_is_independent_of_partitioning(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr("liftgate.llm.language_model.STEPS_PER_TRAINER", 40)
    docs = queries.read_corpus_table(spark, sample_dir).select("doc_id", "text")
    perplexities = []
    for partitions in 1, 32:
        scored_df = score_texts(docs.repartition(partitions), training="doc_id % 7 > 0")
        held_out_df = scored_df.filter("doc_id % 7 = 0")
        perplexities += held_out_df.selectExpr(
            "pow(10, -sum(score) / sum(n_subwords))"
        ).first()
    assert TrainingSchedule.of(
        scored_df.selectExpr("sum(n_subwords) * 6 DIV 7").first()[0]
    )[1:] == (2, 3)
    assert (
        perplexities[0] == pytest.approx(perplexities[1], rel=0.001)
        and perplexities[0] < 150
    )


def test_steps_per_trainer_increase_with_corpus_size():
    tokens_per_trainer = [
        n_tokens / TrainingSchedule.of(n_tokens).trainers
        for n_tokens in (10**power for power in range(5, 15))
    ]
    assert all(
        larger > 2 * smaller
        for smaller, larger in zip(tokens_per_trainer, tokens_per_trainer[1:])
    )


@pytest.mark.parametrize("broadcast_tokens", [0, 20, 1000])
def test_unigram_scores_match_reference_counts(
    spark, monkeypatch, small_slices, broadcast_tokens
):
    monkeypatch.setattr("liftgate.llm.unigrams.BROADCAST_TOKENS", broadcast_tokens)
    texts = (
        EDGE_CASE_TEXTS
        + ["Word WORD"]
        + [" ".join(random_words(n, 40, 300)) for n in range(30)]
    )
    tokenized = [[*(text or "").encode().lower().split(), None] for text in texts]
    counts = Counter(
        token
        for doc_id, tokens in enumerate(tokenized)
        if doc_id % 4
        for token in tokens
    )
    scored = collect_by_id(
        score_unigrams(documents(spark, enumerate(texts)), "doc_id % 4 > 0")
    )
    for doc_id, tokens in enumerate(tokenized):
        score = sum(
            log10((counts[t] + 1) / (counts.total() + len(counts) + 1)) for t in tokens
        )
        n_in_vocab = sum(token in counts for token in tokens)
        assert scored[doc_id] == (
            doc_id,
            len(tokens),
            n_in_vocab,
            counts.total(),
            pytest.approx(score),
        )


def test_held_out_sample_perplexity_beats_unigram_baseline(spark, sample_dir):
    rows = queries.language_model_scores(spark, sample_dir).collect()
    assert len(rows) == queries.read_corpus_table(spark, sample_dir).count()
    held_out = [row for row in rows if row.held_out]
    mean_log_prob = sum(row.score for row in held_out) / sum(
        row.n_subwords for row in held_out
    )
    # Subword frequencies alone give a perplexity of about 340.
    assert 10**-mean_log_prob < 150

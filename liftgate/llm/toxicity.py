"""Toxicity scoring with a factorization machine over hashed terms (Rendle, 2010).

Every term has a weight and a low-dimensional factor vector. Each pair of terms in a text adds the
dot product of their vectors to its log-odds, so an insult combined with the mention of a group can
score higher than either does alone. The pairwise sum takes time linear in the number of terms.

Terms that are individually predictive of the label get dedicated parameters. All others share a
fixed number of hash buckets, so a word that is harmless alone still contributes to interactions.

A long text is scored in overlapping windows that cover all of it, and its odds are the mean of the
window odds. Sustained abuse therefore scores the same at any length, while a few false-positive
windows do not flag a long clean text, as they would with max pooling. A single window with very
high odds is still enough to flag a text, however much clean text surrounds it.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftgate.functions.sql import with_columns, aggregate_by
from liftgate.llm.arrays import (
    HashTable,
    run_start_mask,
    mix64,
    lengths_to_offsets,
    ranges,
    runs,
    argsort_hashes,
)
from liftgate.llm.batches import map_texts, to_binary_array, with_text_columns
from liftgate.llm.columns import filter_by_text
from liftgate.llm.optimizer import Adam
from liftgate.llm.scratch import ScratchDirectory
from liftgate.llm.words import NOT_ALPHANUMERIC, Words

# Word prefixes of these byte lengths are also terms. They approximate stemming in any language.
STEM_BYTES = (4, 6)

# Terms are down-weighted in texts beyond this many words, which contain many terms by chance.
SHORT_TEXT_WORDS = 200

# Window size, roughly the length of a typical labelled text. Windows overlap by at least half.
WINDOW_WORDS = 200

# A text's odds are at least its maximum window odds divided by this, which caps dilution by length.
CONCLUSIVE_ODDS = 100

# Minimum G statistic against the label for a term to enter the vocabulary (p < 0.005).
MIN_EVIDENCE = 8.0

# Number of hash buckets for out-of-vocabulary terms. Bucket ids follow the vocabulary ids.
BUCKETS = 1 << 15

# The L1 penalty on weights and the L2 penalty on factors, for a term at MIN_EVIDENCE.
WEIGHT_PENALTY = 0.5
FACTOR_PENALTY = 8.0

# Both penalties also grow with document frequency. A text has hundreds of common terms, and their
# small pairwise interactions would otherwise dominate the score for any unusual combination.
COMMON_TERM_PENALTY = 0.002

# Penalty multiplier for buckets, to stop the model from memorizing labels through rare words.
BUCKET_PENALTY = 4.0

# Fraction of terms dropped in each training step, so that the model relies on no single term.
DROPOUT = 0.4

# Training runs over all rows in shuffled epochs until both minimums are met.
MIN_EPOCHS = 4
MIN_STEPS = 800
BATCH_ROWS = 256
LEARNING_RATE = 0.08


class SparseTermMatrix(NamedTuple):
    """A sparse document-term matrix in which all entries of a row share one value."""

    offsets: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    @classmethod
    def of(
        cls, numbers: np.ndarray, starts: np.ndarray, n_words: np.ndarray
    ) -> SparseTermMatrix:
        """Build one row per word span. ``numbers`` holds each word's term ids, -1 if missing."""
        term_ids = numbers[ranges(starts, n_words)]
        rows = np.repeat(np.arange(len(starts)), n_words)
        entries = np.sort((rows[:, None] << 32 | term_ids)[term_ids >= 0])
        entries = entries[run_start_mask(entries)]
        offsets = np.searchsorted(entries >> 32, np.arange(len(starts) + 1))
        return cls(
            offsets, entries.astype(np.int32), (1 + n_words / SHORT_TEXT_WORDS) ** -0.5
        )

    def row_sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum per-entry scalars or vectors within each row, scaled by the row's value."""
        nonempty_rows = np.flatnonzero(np.diff(self.offsets))
        sums = np.zeros((len(self.values), *entry_values.shape[1:]))
        sums[nonempty_rows] = np.add.reduceat(entry_values, self.offsets[nonempty_rows])
        return (sums.T * self.values).T

    def term_sums(self, row_arrays: list[np.ndarray], n_terms: int) -> list[np.ndarray]:
        """Sum each array of per-row values over the rows that contain each term."""
        terms = self.terms.astype(np.intp)
        sizes = np.diff(self.offsets)
        return [
            np.bincount(terms, np.repeat(values, sizes), n_terms)
            for values in row_arrays
        ]

    def take(self, rows: np.ndarray) -> SparseTermMatrix:
        """Select the given rows, in the given order."""
        sizes = self.offsets[rows + 1] - self.offsets[rows]
        entries = ranges(self.offsets[rows], sizes)
        return SparseTermMatrix(
            lengths_to_offsets(sizes), self.terms[entries], self.values[rows]
        )

    def thinned(self, kept: np.ndarray) -> SparseTermMatrix:
        """Filter entries by the boolean mask ``kept``, preserving all rows."""
        return SparseTermMatrix(
            lengths_to_offsets(kept)[self.offsets], self.terms[kept], self.values
        )


class FactorizationMachine(NamedTuple):
    """The vocabulary's term hashes, with a weight and factor vector per term and per bucket."""

    vocabulary: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, matrix: SparseTermMatrix) -> np.ndarray:
        """Return the probability that each row is toxic."""
        return _sigmoid(self._forward(matrix)[0])

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Return the probability that each text is toxic, pooling the odds of its windows."""
        term_ids, offsets = _encode_terms(texts, self.vocabulary)
        rows, starts, n_words = _windows(offsets)
        log_odds = np.empty(len(rows))
        for batch_start in range(0, len(rows), BATCH_ROWS):
            batch = slice(batch_start, batch_start + BATCH_ROWS)
            log_odds[batch] = self._forward(
                SparseTermMatrix.of(term_ids, starts[batch], n_words[batch])
            )[0]
        first_windows, window_counts = runs(rows)
        log_mean_odds = np.logaddexp.reduceat(log_odds, first_windows) - np.log(
            window_counts
        )
        max_log_odds = np.maximum.reduceat(log_odds, first_windows)
        return _sigmoid(
            np.maximum(log_mean_odds, max_log_odds - np.log(CONCLUSIVE_ODDS))
        )

    def gradients(
        self, matrix: SparseTermMatrix, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients of the mean log loss with respect to the weights and factors."""
        log_odds, factor_sums = self._forward(matrix)
        errors = (_sigmoid(log_odds) - labels) * matrix.values / len(labels)
        row_arrays = [errors, errors * matrix.values, *(errors * factor_sums.T)]
        weight_grad, self_sums, *pair_sums = matrix.term_sums(
            row_arrays, len(self.weights)
        )
        return (
            weight_grad,
            np.column_stack(pair_sums) - self_sums[:, None] * self.factors,
        )

    def _forward(self, matrix: SparseTermMatrix) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's log-odds and the scaled sum of its factor vectors."""
        entry_factors = self.factors.take(matrix.terms, axis=0)
        factor_sums = matrix.row_sums(entry_factors)
        squares = (
            matrix.row_sums(np.einsum("ij,ij->i", entry_factors, entry_factors))
            * matrix.values
        )
        interactions = (np.einsum("ij,ij->i", factor_sums, factor_sums) - squares) / 2
        return (
            self.bias + matrix.row_sums(self.weights.take(matrix.terms)) + interactions,
            factor_sums,
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 50_000,
    max_terms: int = 4096,
    factors: int = 4,
    max_bytes: int = 256 * 1024**2,
) -> FactorizationMachine:
    """Fit the model to the texts of the documents that ``labels`` marks as ``toxic`` 0 or 1.

    Training uses at most ``max_rows`` labelled documents, sampled by a hash of their id, and
    downsamples further if their encoded terms could exceed ``max_bytes``. Spark ranks the terms by
    their G statistic against the label, and the top ``max_terms`` get dedicated parameters. The
    remaining terms share hash buckets.

    Other labels and null ids are ignored. An id with both labels is treated as toxic, and an id
    with several texts uses ``max(text)``. Without labels the model predicts nothing as toxic.
    """
    with ScratchDirectory(docs.sparkSession) as scratch:
        sample = scratch.table(_sample_labelled_docs(docs, labels, max_rows))
        size_bound_expr = f"sum(least(octet_length(text), {2 * (max_terms + BUCKETS)}))"
        if (
            term_bytes := sample.selectExpr(size_bound_expr).first()[0] or 0
        ) > max_bytes:
            sample = sample.filter(
                f"pmod(xxhash64(doc_id, toxic), {term_bytes}) < {max_bytes}"
            )
        n_docs, n_toxic = sample.selectExpr("count(*)", "count_if(toxic = 1)").first()
        ranked = _term_evidence(sample, n_docs, n_toxic).orderBy(
            F.desc("evidence"), "term"
        )
        terms, evidence = map(np.array, ranked.limit(max_terms).toArrow().columns)
        vocabulary = terms.view(np.uint64)
        matrix, targets = _collect_training_data(sample, vocabulary)
    rng = np.random.default_rng(0)
    n_terms = len(terms) + BUCKETS
    model = FactorizationMachine(
        vocabulary,
        bias=float(np.log((n_toxic + 0.1) / (n_docs - n_toxic + 0.9))),
        weights=np.zeros(n_terms),
        factors=np.zeros((n_terms, factors)),
    )
    if 0 < n_toxic < n_docs:
        model.factors[:] = rng.normal(0, 0.02, model.factors.shape)
        base_penalties = np.append(
            (MIN_EVIDENCE / evidence) ** 2, np.full(BUCKETS, BUCKET_PENALTY)
        )
        doc_freqs = np.zeros(n_terms)
        np.add.at(doc_freqs, matrix.terms, 1.0)
        _fit(
            model,
            matrix,
            targets,
            (base_penalties + COMMON_TERM_PENALTY * doc_freqs) / n_docs,
            rng,
        )
    return model


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Add a ``score`` from 0 to 1 for each full text, and ``predicted``: 1 if the score is >= 0.5.

    A null or empty text scores the toxic base rate of the training data. Each row is scored from
    its text alone, without a shuffle. Empty input gives empty output.
    """

    def score_batch(texts: list[bytes]) -> dict[str, object]:
        scores = model.scores(texts)
        return {"score": scores, "predicted": (scores >= 0.5).astype(np.int32)}

    return with_text_columns(docs, score_batch, "score double, predicted int")


def remove_toxic(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Drop the rows that :func:`score_toxicity` predicts to be toxic, leaving the rest unchanged."""
    return filter_by_text(
        docs, lambda rows: score_toxicity(rows, model), "predicted = 0"
    )


def _extract_terms(texts: list[bytes]) -> tuple[np.ndarray, Words]:
    """Return a row of word and stem hashes per word (0 for a missing stem), and the words."""
    lowercased = [text.decode(errors="replace").lower().encode() for text in texts]
    words = Words(lowercased, NOT_ALPHANUMERIC)
    lengths = words.ends - words.starts
    stems = (
        np.where(lengths > size, mix64(words.leading_bytes(size)), 0)
        for size in STEM_BYTES
    )
    return np.column_stack([words.hashes, *stems]), words


def _encode_terms(
    texts: list[bytes], vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a row of term ids per word (-1 for a missing stem), and each text's word offset."""
    hashes, words = _extract_terms(texts)
    term_ids = np.full(hashes.shape, -1, np.int32)
    present = hashes != 0
    terms = hashes[present]
    vocab_ids = HashTable.of(vocabulary, np.arange(len(vocabulary))).get(terms)
    term_ids[present] = np.where(
        vocab_ids >= 0, vocab_ids, len(vocabulary) + terms.view(np.int64) % BUCKETS
    )
    return term_ids, words.offsets


def _windows(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, first word and length of every sliding window.

    The last window of a text is aligned with the end of that text.
    """
    n_words = np.diff(offsets)
    stride = WINDOW_WORDS // 2
    max_shifts = np.maximum(n_words - WINDOW_WORDS, 0)
    counts = 1 + -(-max_shifts // stride)
    rows = np.repeat(np.arange(len(counts)), counts)
    shifts = np.minimum(
        ranges(np.zeros_like(counts), counts) * stride, max_shifts[rows]
    )
    return rows, offsets[rows] + shifts, np.minimum(n_words, WINDOW_WORDS)[rows]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    valid_labels = labels.filter("doc_id IS NOT NULL AND int(toxic) IN (0, 1)")
    doc_labels = aggregate_by(valid_labels, ["doc_id"], toxic="max(int(toxic))")
    hashed = with_columns(
        doc_labels, draw=f"pmod(xxhash64(doc_id), {max(doc_labels.count(), 1)})"
    )
    sampled_labels = (
        hashed.filter(f"draw < {max_rows}").orderBy("draw", "doc_id").limit(max_rows)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    return aggregate_by(texts, ["doc_id", "toxic"], text="max(text)")


def _term_evidence(sample: DataFrame, size: int, toxic: int) -> DataFrame:
    """Return the terms associated with the label, with their G statistic as ``evidence``."""

    def count_terms(texts: list[bytes], labels: pa.Array) -> dict[str, object]:
        word_terms, words = _extract_terms(texts)
        rows = words.rows[word_terms.nonzero()[0]]
        hashes = word_terms[word_terms != 0]
        order = argsort_hashes(hashes)
        order = order[run_start_mask(hashes[order], rows[order])]
        starts, doc_freqs = runs(hashes[order])
        toxic_cumsum = lengths_to_offsets(labels.to_numpy()[rows[order]])
        toxic_counts = toxic_cumsum[starts + doc_freqs] - toxic_cumsum[starts]
        terms = hashes[order[starts]].view(np.int64)
        return {"term": terms, "toxic": toxic_counts, "clean": doc_freqs - toxic_counts}

    def x_log_x(*counts: object) -> str:
        return " + ".join(f"({count}) * ln(greatest({count}, 1))" for count in counts)

    partial_counts = map_texts(
        sample, count_terms, "term long, toxic long, clean long", "text", F.col("toxic")
    )
    cells = x_log_x(
        "toxic", "clean", f"{toxic} - toxic", f"{size - toxic} - clean", size
    )
    margins = x_log_x("toxic + clean", f"{size} - toxic - clean", toxic, size - toxic)
    totals = aggregate_by(
        partial_counts, ["term"], toxic="sum(toxic)", clean="sum(clean)"
    )
    evidence_expr = f"2 * ({cells} - ({margins})) AS evidence"
    return totals.selectExpr("term", evidence_expr).filter(
        f"evidence >= {MIN_EVIDENCE}"
    )


def _collect_training_data(
    sample: DataFrame, vocabulary: np.ndarray
) -> tuple[SparseTermMatrix, np.ndarray]:
    """Collect the sample's term matrix and labels to the driver, ordered by ``doc_id``."""
    term_dtype = np.min_scalar_type(len(vocabulary) + BUCKETS)

    def encode_batch(texts: list[bytes]) -> dict[str, object]:
        term_ids, offsets = _encode_terms(texts, vocabulary)
        matrix = SparseTermMatrix.of(term_ids, offsets[:-1], np.diff(offsets))
        terms = to_binary_array(matrix.terms.astype(term_dtype), matrix.offsets)
        return {"terms": terms, "size": np.diff(matrix.offsets), "value": matrix.values}

    encoded = with_text_columns(
        sample, encode_batch, "terms binary, size long, value double"
    )
    table = encoded.drop("text").toArrow().sort_by("doc_id")
    terms = np.frombuffer(b"".join(table["terms"].to_pylist()), term_dtype)
    matrix = SparseTermMatrix(
        lengths_to_offsets(table["size"].to_numpy()), terms, table["value"].to_numpy()
    )
    return matrix, table["toxic"].to_numpy()


def _fit(
    model: FactorizationMachine,
    matrix: SparseTermMatrix,
    labels: np.ndarray,
    penalties: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Train in place. ``penalties`` scales both penalties per term, as in the adaptive lasso."""
    weight_optimizer = Adam(model.weights)
    factor_optimizer = Adam(model.factors)
    batches = _shuffled_batches(len(labels), rng)
    for step, rows in enumerate(batches):
        batch = matrix.take(rows)
        masked_batch = batch.thinned(rng.random(len(batch.terms)) >= DROPOUT)
        weight_grad, factor_grad = model.gradients(masked_batch, labels[rows])
        lr = LEARNING_RATE * (1 - step / len(batches))
        weight_optimizer.step(
            weight_grad + WEIGHT_PENALTY * penalties * np.sign(model.weights), lr
        )
        factor_optimizer.step(
            factor_grad + FACTOR_PENALTY * penalties[:, None] * model.factors, lr / 5
        )


def _shuffled_batches(size: int, rng: np.random.Generator) -> list[np.ndarray]:
    """Return the row indices of each mini-batch. Every row appears once per epoch."""
    epochs = max(MIN_EPOCHS, -(-MIN_STEPS * BATCH_ROWS // size))
    order = rng.permuted(np.tile(np.arange(size), (epochs, 1)), axis=1).ravel()
    return np.array_split(order, len(order) // BATCH_ROWS)

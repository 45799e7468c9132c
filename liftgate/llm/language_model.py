"""Score texts with a causal self-attention model trained on the corpus itself.

Texts are tokenized into subword ids once. Training runs one epoch of local SGD (Stich, 2019) across
a few *trainers*, whose parameters and optimizer states are averaged after each *round*. The trainer
and round counts are derived from the token count, and rows are partitioned and sorted by hash. The
model is therefore independent of the input partitioning and task parallelism, and the number of
steps per trainer keeps growing with the corpus.

Scoring uses overlapping sliding windows over each text. A window scores only the tokens that no
earlier window scored and uses the rest as context.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftgate.distributed.checkpoints import checkpoint
from liftgate.functions.sql import with_columns
from liftgate.llm.arrays import lengths_to_offsets, ranges
from liftgate.llm.attention import (
    AttentionNetwork,
    NetworkShape,
    SoftmaxTree,
    Weights,
    initial_parameters,
)
from liftgate.llm.batches import (
    broadcast_per_worker,
    slices,
    to_binary_array,
    with_text_columns,
)
from liftgate.llm.columns import pack_passthrough_columns, unpack_passthrough_columns
from liftgate.llm.optimizer import RowwiseRmsProp
from liftgate.llm.scratch import ScratchDirectory
from liftgate.llm.subwords import Encoder, read_tokenizer, vocabulary_size

# Initial learning rate per weight table. Each decays linearly toward zero during training.
LEARNING_RATES = Weights(
    embeddings=0.4,
    query_key=0.1,
    distance_bias=0.3,
    from_own=0.1,
    from_attended=0.1,
    to_branch=0.3,
)

BATCH_IDS = 4096

# With N trainers, each one runs at least N times this many steps.
STEPS_PER_TRAINER = 256

# Additive smoothing for token counts, so unseen tokens get a nonzero probability.
SMOOTHING = 0.01

# Per-partition vectors are split into this many chunks, which are summed in parallel.
VECTOR_CHUNKS = 64


class TokenIdFormat(NamedTuple):
    """Storage format for token ids. The largest id, unused by the tokenizer, marks end of text."""

    end_id: int

    @property
    def dtype(self) -> np.dtype:
        """The smallest dtype that can hold every token id."""
        return np.min_scalar_type(self.end_id)

    def read(self, serialized_ids: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        lengths = np.array([len(ids) for ids in serialized_ids]) // self.dtype.itemsize
        return np.frombuffer(b"".join(serialized_ids), self.dtype), lengths


class TrainingSchedule(NamedTuple):
    """How the training tokens (``ids`` in total) are split across trainers and rounds."""

    ids: int
    trainers: int
    rounds: int

    @classmethod
    def of(cls, ids: int) -> TrainingSchedule:
        """Scale trainers and their steps with sqrt(``ids``), and rounds with log(``ids``)."""
        num_trainers = max(isqrt(ids // BATCH_IDS // STEPS_PER_TRAINER), 1)
        return cls(ids, num_trainers, (num_trainers**2).bit_length())


class LanguageModel(NamedTuple):
    """A network's softmax tree and parameters, plus its optimizer state (``squares``)."""

    shape: NetworkShape
    tree: SoftmaxTree
    parameters: np.ndarray
    squares: np.ndarray

    @classmethod
    def untrained(cls, shape: NetworkShape, token_counts: np.ndarray) -> LanguageModel:
        """Create an initial model that predicts tokens from their unigram counts alone."""
        tree = SoftmaxTree.of(token_counts + SMOOTHING, shape.branches)
        num_rows = sum(size[0] for size in Weights.sizes(shape, tree))
        return cls(
            shape, tree, initial_parameters(shape, tree), np.zeros(num_rows, np.float32)
        )

    def log10_probabilities(
        self, ids: np.ndarray, lengths: np.ndarray, overlap: int
    ) -> np.ndarray:
        """Return each token's log10 probability given at least ``overlap`` prior tokens of its text."""
        network = AttentionNetwork(self.shape, self.tree, self.parameters)
        log_probs = np.empty(len(ids))
        windows = ContextWindows(
            ids, lengths, len(self.tree.depths), self.shape.context, overlap
        )
        for inputs, batch_positions, token_positions in windows.batches(
            np.arange(len(windows))
        ):
            log_probs[token_positions] = network.log_probabilities(
                inputs, batch_positions, ids[token_positions]
            )
        return log_probs / np.log(10)

    def trained(
        self,
        token_batches: Iterator[tuple[np.ndarray, np.ndarray]],
        schedule: TrainingSchedule,
        round_index: int,
    ) -> LanguageModel:
        """Return a copy of the model trained for one round on a trainer's (ids, lengths) batches."""
        model = self._replace(
            parameters=self.parameters.copy(), squares=self.squares.copy()
        )
        network = AttentionNetwork(*model[:3])
        rng = np.random.default_rng(round_index)
        optimizer = RowwiseRmsProp(network.weights, model.squares)
        round_progress = 0.0
        for ids, lengths in token_batches:
            windows = ContextWindows(
                ids, lengths, len(self.tree.depths), self.shape.context, overlap=0
            )
            for inputs, batch_positions, token_positions in windows.batches(
                rng.permutation(len(windows))
            ):
                lr_scale = (
                    1 - (round_index + min(round_progress, 0.98)) / schedule.rounds
                )
                gradient = network.gradient(
                    inputs, batch_positions, ids[token_positions]
                )
                optimizer.step(gradient, (lr * lr_scale for lr in LEARNING_RATES))
                round_progress += (
                    len(token_positions)
                    * schedule.trainers
                    * schedule.rounds
                    / schedule.ids
                )
        return model


class ContextWindows:
    """Sliding windows over texts, each sharing ``overlap`` positions with the previous window."""

    def __init__(
        self,
        ids: np.ndarray,
        lengths: np.ndarray,
        start_id: int,
        context: int,
        overlap: int,
    ) -> None:
        self._context = context
        stride = context - overlap
        offsets = lengths_to_offsets(lengths)
        window_counts = np.maximum(-((overlap - lengths) // stride), 1)
        relative_starts = ranges(np.zeros_like(window_counts), window_counts) * stride
        self._starts = np.repeat(offsets[:-1], window_counts) + relative_starts
        self._first_new = np.where(relative_starts > 0, overlap, 0)
        remaining = np.repeat(lengths, window_counts) - relative_starts
        self._new = np.minimum(remaining, context) - self._first_new
        # A window may read past the end of its text, but those inputs are masked at scored positions.
        shifted_ids = np.pad(
            ids.astype(np.min_scalar_type(start_id), copy=False), (1, context)
        )
        shifted_ids[offsets[:-1]] = start_id
        self._inputs = np.lib.stride_tricks.sliding_window_view(shifted_ids, context)

    def __len__(self) -> int:
        return len(self._starts)

    def batches(
        self, order: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each batch's inputs and its target positions, both in the batch and in ``ids``."""
        for batch in np.array_split(order, -(-len(order) * self._context // BATCH_IDS)):
            starts = self._starts[batch]
            target_offsets = self._first_new[batch]
            target_counts = self._new[batch]
            batch_positions = ranges(
                np.arange(len(batch)) * self._context + target_offsets, target_counts
            )
            yield self._inputs[starts], batch_positions, ranges(
                starts + target_offsets, target_counts
            )


def score_texts(
    docs: DataFrame,
    training: str = "true",
    tokenizer: str | None = None,
    shape: NetworkShape = NetworkShape(),
    overlap: int = 4,
) -> DataFrame:
    """Train on the rows matching the SQL predicate ``training``, then score every row's full text.

    Replaces ``text`` with ``n_subwords``, ``score`` (the text's log10 probability) and per-subword
    ``perplexity``. An end-of-text token is appended to every text, so a null or empty text consists
    of that token alone. Duplicate rows are each trained on and scored. With no training rows, token
    probabilities are roughly uniform. Empty input produces empty output.
    """
    if not 0 <= overlap < shape.context:
        raise ValueError(
            f"overlap must be from 0 to {shape.context - 1}, not {overlap}"
        )
    tokenizer_definition = read_tokenizer(tokenizer)
    id_format = TokenIdFormat(vocabulary_size(tokenizer_definition))
    with ScratchDirectory(docs.sparkSession) as scratch:
        tokenized_df = scratch.table(
            _tokenize_texts(
                pack_passthrough_columns(docs, learn=training),
                tokenizer_definition,
                id_format,
            )
        )
        model = train_language_model(
            tokenized_df.filter("learn"), id_format, shape, scratch
        )

        def score_batch(serialized_ids: list[bytes]) -> dict[str, object]:
            ids, lengths = id_format.read(serialized_ids)
            log_probs = model.log10_probabilities(ids, lengths, overlap)
            scores = np.add.reduceat(log_probs, lengths_to_offsets(lengths)[:-1])
            return {
                "n_subwords": lengths,
                "score": scores,
                "perplexity": 10 ** (-scores / lengths),
            }

        schema = "score double, n_subwords long, perplexity double"
        scored_df = with_text_columns(tokenized_df, score_batch, schema, "ids")
        return checkpoint(unpack_passthrough_columns(scored_df.drop("ids", "learn")))


def train_language_model(
    tokenized_df: DataFrame,
    id_format: TokenIdFormat,
    shape: NetworkShape,
    scratch: ScratchDirectory,
) -> LanguageModel:
    """Count token frequencies in the ``ids`` column, then train on it for one epoch.

    The row hash includes the ``carried`` columns, so duplicate texts are spread across trainers.
    """

    def count_tokens(batches: Iterator[list[bytes]]) -> np.ndarray:
        token_counts = np.zeros(id_format.end_id + 1)
        for serialized_ids in batches:
            token_counts += np.bincount(
                id_format.read(serialized_ids)[0], minlength=len(token_counts)
            )
        return token_counts

    token_counts = _sum_over_partitions(
        tokenized_df, count_tokens, np.float64
    ) + np.zeros(id_format.end_id + 1)
    model = LanguageModel.untrained(shape, token_counts)
    schedule = TrainingSchedule.of(int(token_counts.sum()))
    hashed_df = tokenized_df.selectExpr("ids", "xxhash64(ids, string(carried)) AS lot")
    partitioned_df = scratch.table(
        with_columns(hashed_df, round=f"pmod(lot, {schedule.rounds})"), "round"
    )
    trainer_id = F.expr(f"pmod(hash(lot), {schedule.trainers})")
    for round_index in range(schedule.rounds):
        round_df = partitioned_df.filter(f"round = {round_index}").repartitionById(
            schedule.trainers, trainer_id
        )
        model = _train_round(
            model,
            round_df.sortWithinPartitions("lot"),
            id_format,
            schedule,
            round_index,
        )
    return model


def _train_round(
    model: LanguageModel,
    round_df: DataFrame,
    id_format: TokenIdFormat,
    schedule: TrainingSchedule,
    round_index: int,
) -> LanguageModel:
    """Train one round, averaging each model value's delta over the trainers that updated it."""

    def train_partition(batches: Iterator[list[bytes]]) -> np.ndarray:
        local_model = model.trained(map(id_format.read, batches), schedule, round_index)
        deltas = np.concatenate(
            [
                local_model.parameters - model.parameters,
                local_model.squares - model.squares,
            ]
        )
        return np.concatenate([deltas, deltas != 0])

    state = np.concatenate([model.parameters, model.squares])
    deltas, update_counts = np.split(
        _sum_over_partitions(round_df, train_partition, np.float32)
        + np.zeros(2 * len(state)),
        2,
    )
    state += deltas / np.maximum(update_counts, 1)
    parameters, squares = np.split(state, [len(model.parameters)])
    return model._replace(parameters=parameters, squares=np.maximum(squares, 0))


def _tokenize_texts(
    df: DataFrame, tokenizer_definition: str, id_format: TokenIdFormat
) -> DataFrame:
    get_encoder = broadcast_per_worker(df.sparkSession, Encoder, tokenizer_definition)

    def encode_batch(texts: list[bytes]) -> dict[str, object]:
        ids, lengths = get_encoder().encode(texts)
        terminated_ids = np.insert(ids, np.cumsum(lengths), id_format.end_id).astype(
            id_format.dtype
        )
        return {"ids": to_binary_array(terminated_ids, lengths_to_offsets(lengths + 1))}

    return with_text_columns(df, encode_batch, "ids binary").drop("text")


def _sum_over_partitions(
    df: DataFrame,
    partition_fn: Callable[[Iterator[list[bytes]]], np.ndarray],
    dtype: type,
) -> np.ndarray | int:
    """Sum the vectors ``partition_fn`` returns for each partition's ``ids`` (0 with no partitions)."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = partition_fn(
            serialized_ids
            for batch in batches
            for (serialized_ids,) in slices(batch["ids"])
        )
        chunks = [
            chunk.tobytes()
            for chunk in np.array_split(vector.astype(dtype), VECTOR_CHUNKS)
        ]
        yield pa.record_batch({"part": range(VECTOR_CHUNKS), "values": chunks})

    def sum_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = Counter()
        for batch in batches:
            for chunk_id, values in zip(batch["part"].to_pylist(), batch["values"]):
                totals[chunk_id] += np.frombuffer(values.as_buffer(), dtype)
        for chunk_id, total in totals.items():
            yield pa.record_batch({"part": [chunk_id], "values": [total.tobytes()]})

    schema = "part long, values binary"
    chunks_df = df.select("ids").mapInArrow(map_partition, schema)
    sums_df = chunks_df.repartition("part").mapInArrow(sum_chunks, schema)
    vector_bytes = b"".join(values for _, values in sorted(sums_df.collect()))
    return np.frombuffer(vector_bytes, dtype) if vector_bytes else 0

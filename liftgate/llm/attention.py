"""A small causal self-attention network in NumPy, with backpropagation.

Each position attends to itself and earlier positions, using content scores and a learned relative
position bias. A hidden layer combines the attention output with the token's embedding and predicts
the next token with a hierarchical softmax over a Huffman tree of the full vocabulary (Morin and
Bengio, 2005). Every token has its own embedding and leaf, and frequent tokens have short paths.
"""

from __future__ import annotations

from heapq import heapify, heappop, heappush
from math import prod
from typing import NamedTuple

import numpy as np

from liftgate.llm.arrays import lengths_to_offsets, ranges, runs

# Logits are clipped to this magnitude so that exponentials never overflow or become subnormal.
MAX_LOGIT = 25.0

# Rows per block in the batched matrix multiplication at each tree node.
BLOCK_ROWS = 16


class NetworkShape(NamedTuple):
    """Network dimensions. Each internal node of the softmax tree has ``branches`` children."""

    context: int = 16
    width: int = 16
    hidden: int = 16
    branches: int = 16


class SoftmaxTree(NamedTuple):
    """The root-to-leaf path of each token. A *step* is encoded as ``node * branches + branch``.

    Attributes:
        steps: The encoded steps, with one row per depth and one column per token.
        depths: The path length of each token.
        masses: The total token count in the subtree under each node and branch.
    """

    steps: np.ndarray
    depths: np.ndarray
    masses: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray, branches: int) -> SoftmaxTree:
        """Build the Huffman tree for the given token counts, which must be positive."""
        num_padding = -(len(counts) - 1) % (branches - 1)
        masses = [*counts.tolist(), *[counts.min() * 1e-9] * num_padding]
        heap, num_leaves, children = [*zip(masses, range(len(masses)))], len(masses), []
        heapify(heap)
        while len(heap) > 1:
            children += (heappop(heap)[1] for _ in range(branches))
            masses.append(sum(masses[child] for child in children[-branches:]))
            heappush(heap, (masses[-1], len(masses) - 1))
        paths = {len(masses) - 1: ()}
        for step in reversed(range(len(children))):
            paths[children[step]] = (*paths[num_leaves + step // branches], step)
        depths = np.array([len(paths[leaf]) for leaf in range(len(counts))], np.int8)
        steps = np.zeros((len(counts), depths.max()), np.min_scalar_type(len(children)))
        for leaf, depth in enumerate(depths):
            steps[leaf, :depth] = paths[leaf]
        return cls(
            steps.T.copy(), depths, np.array(masses)[children].reshape(-1, branches)
        )


class Weights(NamedTuple):
    """Named views of the flat parameter vector. The last embedding is the start-of-text token."""

    embeddings: np.ndarray
    query_key: np.ndarray
    distance_bias: np.ndarray
    from_own: np.ndarray
    from_attended: np.ndarray
    to_branch: np.ndarray

    @staticmethod
    def sizes(shape: NetworkShape, tree: SoftmaxTree) -> list[tuple[int, ...]]:
        """Return the shape of each weight tensor."""
        context, width, hidden, branches = shape
        inner_shapes = [(width, width), (context,), (width, hidden), (width, hidden)]
        return [
            (len(tree.depths) + 1, width),
            *inner_shapes,
            (len(tree.masses), hidden, branches),
        ]

    @classmethod
    def within(
        cls, parameters: np.ndarray, shape: NetworkShape, tree: SoftmaxTree
    ) -> Weights:
        """Split a flat parameter vector into one view per weight tensor."""
        sizes = cls.sizes(shape, tree)
        offsets = lengths_to_offsets(np.array([prod(size) for size in sizes]))
        return cls(*map(np.reshape, np.split(parameters, offsets[1:-1]), sizes))


# Sparse gradient: for each weight tensor, the rows used by a batch and their gradients.
Gradient = list[tuple[np.ndarray | slice, np.ndarray]]


class _Activations(NamedTuple):
    own: np.ndarray
    keys: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    attended: np.ndarray
    hidden: np.ndarray


def initial_parameters(shape: NetworkShape, tree: SoftmaxTree) -> np.ndarray:
    """Initialize parameters to predict unigram frequencies and attend to recent positions."""
    parameters = np.zeros(sum(map(prod, Weights.sizes(shape, tree))), np.float32)
    weights = Weights.within(parameters, shape, tree)
    rng = np.random.default_rng(0)
    weights.embeddings[:] = rng.normal(0, 0.3, weights.embeddings.shape)
    for matrix in weights.query_key, weights.from_own, weights.from_attended:
        matrix[:] = rng.normal(0, shape.width**-0.5, matrix.shape)
    weights.distance_bias[:] = -2 * np.log1p(abs(np.arange(shape.context) - 1))
    weights.to_branch[:, -1] = np.log(
        tree.masses / tree.masses.mean(axis=1, keepdims=True)
    )
    return parameters


class AttentionNetwork:
    """A causal attention network over the given parameters. Batches are (windows, positions)."""

    def __init__(
        self, shape: NetworkShape, tree: SoftmaxTree, parameters: np.ndarray
    ) -> None:
        self.weights = Weights.within(parameters, shape, tree)
        self._tree = tree
        positions = np.arange(shape.context)
        self._distances = np.maximum(positions[:, None] - positions, 0)
        self._mask = np.where(positions[:, None] >= positions, 0, -np.inf).astype(
            np.float32
        )
        # Multiplying by this matrix broadcasts each row's sum across that row.
        self._ones = np.ones((shape.context, shape.context), np.float32)

    def log_probabilities(
        self, inputs: np.ndarray, positions: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return each target's natural log probability at its position in the flattened batch."""
        hidden = self._attend(inputs).hidden
        return _TreeTraversal(
            self._tree, self.weights.to_branch, hidden, positions, targets
        ).logs()

    def gradient(
        self, inputs: np.ndarray, positions: np.ndarray, targets: np.ndarray
    ) -> Gradient:
        """Compute the gradient of the targets' summed negative log-likelihood."""
        weights, all_rows = self.weights, slice(None)
        embedded, keys, queries, attention, attended, hidden = self._attend(inputs)
        traversal = _TreeTraversal(
            self._tree, weights.to_branch, hidden, positions, targets
        )
        grad_hidden, grad_nodes = traversal.backward()
        grad_hidden *= 1 - hidden * hidden
        grad_attended = _batch_matmul(grad_hidden, weights.from_attended.T)

        grad_logits = grad_attended @ keys
        grad_logits -= _batch_matmul(grad_logits * attention, self._ones)
        grad_logits *= attention
        grad_queries = grad_logits @ embedded

        grad_embedded = _batch_matmul(grad_hidden, weights.from_own.T)
        grad_embedded += _batch_matmul(grad_queries, weights.query_key.T)
        grad_embedded += attention.mT @ grad_attended
        grad_embedded += grad_logits.mT @ queries
        order = np.argsort(inputs, axis=None, kind="stable")
        starts, _ = runs(ids := inputs.take(order))
        return [
            (
                ids[starts],
                np.add.reduceat(_rows(grad_embedded).take(order, axis=0), starts),
            ),
            (all_rows, _sum_outer_products(embedded, grad_queries)),
            (
                all_rows,
                np.bincount(self._distances.ravel(), grad_logits.sum(axis=0).ravel()),
            ),
            (all_rows, _sum_outer_products(embedded, grad_hidden)),
            (all_rows, _sum_outer_products(attended, grad_hidden)),
            (traversal.nodes, grad_nodes),
        ]

    def _attend(self, inputs: np.ndarray) -> _Activations:
        weights = self.weights
        embedded = weights.embeddings.take(inputs, axis=0)
        keys = embedded.mT.copy()
        queries = _batch_matmul(embedded, weights.query_key)
        attention = queries @ keys
        attention.clip(-MAX_LOGIT, MAX_LOGIT, out=attention)
        attention += weights.distance_bias[self._distances] + self._mask
        np.exp(attention, out=attention)
        attention /= _batch_matmul(attention, self._ones)
        attended = attention @ embedded
        hidden = _batch_matmul(embedded, weights.from_own)
        hidden += _batch_matmul(attended, weights.from_attended)
        np.tanh(hidden, out=hidden)
        # The last unit is constant, so its outgoing weights are the biases.
        hidden[:, :, -1] = 1
        return _Activations(embedded, keys, queries, attention, attended, hidden)


class _TreeTraversal:
    """A hierarchical softmax pass over a batch, with steps grouped into row blocks by node.

    Targets are sorted by descending depth, so those that reach a given depth always form a prefix.
    """

    def __init__(
        self,
        tree: SoftmaxTree,
        to_branch: np.ndarray,
        hidden: np.ndarray,
        positions: np.ndarray,
        targets: np.ndarray,
    ) -> None:
        branches = to_branch.shape[-1]
        depths = tree.depths.take(targets)
        self._order = np.argsort(-depths, kind="stable")
        self._shape = hidden.shape
        self._places, sorted_targets = positions[self._order], targets[self._order]
        active_counts = len(targets) - np.cumsum(np.bincount(depths))[:-1]
        steps = np.concatenate(
            [row.take(sorted_targets[:n]) for row, n in zip(tree.steps, active_counts)]
        )
        node_order = np.argsort(nodes := steps // branches, kind="stable")
        starts, sizes = runs(nodes[node_order])
        self.nodes = nodes[node_order[starts]]
        block_counts = -(-sizes // BLOCK_ROWS)
        self._first_blocks = lengths_to_offsets(block_counts)[:-1]
        rows = np.empty(len(steps), np.int64)
        rows[node_order] = ranges(self._first_blocks * BLOCK_ROWS, sizes)
        self._rows = rows
        self._borders = np.cumsum(active_counts)[:-1]
        self._chosen = rows * branches + (steps - nodes * branches)

        gather_indices = np.zeros(block_counts.sum() * BLOCK_ROWS, np.int64)
        gather_indices[rows] = np.concatenate([self._places[:n] for n in active_counts])
        self._states = _rows(hidden).take(
            gather_indices.reshape(-1, BLOCK_ROWS), axis=0
        )
        self._layers = to_branch.take(np.repeat(self.nodes, block_counts), axis=0)
        logits = self._states @ self._layers
        self._odds = np.exp(logits.clip(-MAX_LOGIT, MAX_LOGIT, out=logits), out=logits)
        self._totals = (_rows(self._odds) @ np.ones(branches, np.float32)).take(rows)

    def logs(self) -> np.ndarray:
        """Return the log probability of each target."""
        log_probs = np.empty(len(self._order))
        log_probs[self._order] = self._per_target(
            np.log(self._odds.take(self._chosen) / self._totals)
        )
        return log_probs

    def backward(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients of the hidden layer and visited ``nodes``. Overwrites ``_odds``."""
        grad_logits = self._odds
        inverse_totals = np.zeros((*self._odds.shape[:2], 1), np.float32)
        inverse_totals.ravel()[self._rows] = 1 / self._totals
        grad_logits *= inverse_totals
        grad_logits.ravel()[self._chosen] -= 1
        grad_steps = _rows(grad_logits @ self._layers.mT).take(self._rows, axis=0)
        grad_hidden = np.zeros(self._shape, np.float32)
        _rows(grad_hidden)[self._places] = self._per_target(grad_steps)
        return grad_hidden, np.add.reduceat(
            self._states.mT @ grad_logits, self._first_blocks
        )

    def _per_target(self, step_values: np.ndarray) -> np.ndarray:
        totals, *deeper_levels = np.split(step_values, self._borders)
        for values in deeper_levels:
            totals[: len(values)] += values
        return totals


def _rows(batch: np.ndarray) -> np.ndarray:
    return batch.reshape(-1, batch.shape[-1])


def _split_row_blocks(batch: np.ndarray) -> np.ndarray:
    """Reshape the rows into blocks small enough for BLAS to multiply without repacking."""
    windows, context, width = batch.shape
    return batch.reshape(context, windows, width)


def _batch_matmul(batch: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    return (_split_row_blocks(batch) @ np.ascontiguousarray(matrix)).reshape(
        *batch.shape[:2], -1
    )


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sum the outer products of two batches' corresponding rows over all positions."""
    return (_split_row_blocks(left).mT @ _split_row_blocks(right)).sum(axis=0)

"""A baseline unigram language model with add-one (Laplace) smoothing."""

from __future__ import annotations

from itertools import accumulate
from math import log10

import numpy as np
from pyspark.sql import DataFrame

from liftgate.functions.sql import double, aggregate_by
from liftgate.llm.arrays import HashTable, lengths_to_offsets
from liftgate.llm.batches import (
    map_texts,
    broadcast_per_worker,
    to_list_array,
    with_text_columns,
)
from liftgate.llm.columns import pack_passthrough_columns, unpack_passthrough_columns
from liftgate.llm.scratch import ScratchDirectory
from liftgate.llm.words import Words

# The counts of at most this many of the most frequent tokens are broadcast. The rest are joined.
BROADCAST_TOKENS = 1 << 20

_END_TOKEN = 1


def score_unigrams(docs: DataFrame, training: str = "true") -> DataFrame:
    """Count the tokens of all rows that meet the SQL condition ``training``, and score every row.

    Texts are split on ASCII whitespace, with A-Z lower-cased, and tokens are compared by 64-bit
    hash. Each text also gets an end token, the only token of a null or empty text. With N training
    tokens and vocabulary size V, a token with count c has probability (c + 1) / (N + V + 1).

    ``text`` is replaced by ``n_tokens``, ``n_known`` (tokens with c > 0), ``train_tokens`` (N) and
    ``base_score`` (the text's log10 probability). Rows are not deduplicated. Empty input gives
    empty output.
    """
    with ScratchDirectory(docs.sparkSession) as scratch:
        partial_counts = map_texts(
            docs.filter(training), _count_tokens, "token long, count long"
        )
        counts = scratch.table(
            aggregate_by(partial_counts, ["token"], count="sum(count)")
        )
        binned_counts = counts.selectExpr("*", "int(2 * log2(count)) AS grade")
        histogram = aggregate_by(
            binned_counts, ["grade"], kinds="count(*)", n="sum(count)"
        )
        bins = sorted(histogram.collect(), reverse=True)
        train_tokens = sum(row.n for row in bins)
        vocab_size = sum(row.kinds for row in bins)
        cumulative_sizes = accumulate(row.kinds for row in bins)
        broadcast_bins = [
            row.grade
            for row, size in zip(bins, cumulative_sizes)
            if size <= BROADCAST_TOKENS
        ]
        is_frequent = binned_counts["grade"].isin(broadcast_bins)

        partial_scores = _look_up_frequent_tokens(
            pack_passthrough_columns(docs), binned_counts.filter(is_frequent)
        )
        indexed = scratch.table(
            partial_scores.selectExpr("*", "monotonically_increasing_id() AS row")
        )
        rare_tokens = indexed.selectExpr("row", "explode(rare) AS token")
        rare_counts = rare_tokens.join(binned_counts.filter(~is_frequent), "token")
        rare_sums = aggregate_by(
            rare_counts,
            ["row"],
            rare_known="count(*)",
            rare_logs="sum(log10(count + 1))",
        )
        scored = indexed.join(rare_sums, "row", "left").selectExpr(
            "carried",
            "n_tokens",
            "known + coalesce(rare_known, 0) AS n_known",
            f"{train_tokens}L AS train_tokens",
            f"logs + coalesce(rare_logs, 0) - n_tokens * {double(log10(train_tokens + vocab_size + 1))}"
            " AS base_score",
        )
        return scratch.result(unpack_passthrough_columns(scored))


def _hash_tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all tokens and each text's offset into them."""
    words = Words(texts, lower=True)
    return np.insert(words.hashes, words.offsets[1:], _END_TOKEN), lengths_to_offsets(
        words.counts + 1
    )


def _count_tokens(texts: list[bytes]) -> dict[str, object]:
    tokens, counts = np.unique(_hash_tokens(texts)[0], return_counts=True)
    return {"token": tokens.view(np.int64), "count": counts}


def _look_up_frequent_tokens(docs: DataFrame, frequent_counts: DataFrame) -> DataFrame:
    """Replace each text with the sums over its frequent tokens and a list of its ``rare`` tokens."""
    tokens, counts = map(
        np.array, frequent_counts.select("token", "count").toArrow().columns
    )
    get_table = broadcast_per_worker(
        docs.sparkSession, HashTable.of, tokens.view(np.uint64), counts
    )

    def look_up_batch(texts: list[bytes]) -> dict[str, object]:
        hashes, offsets = _hash_tokens(texts)
        token_counts = np.maximum(get_table().get(hashes), 0)
        rare_offsets = lengths_to_offsets(token_counts == 0)[offsets]
        return {
            "n_tokens": np.diff(offsets),
            "known": np.diff(offsets - rare_offsets),
            "logs": np.add.reduceat(np.log10(token_counts + 1), offsets[:-1]),
            "rare": to_list_array(
                hashes[token_counts == 0].view(np.int64), rare_offsets
            ),
        }

    schema = "n_tokens long, known long, logs double, rare array<long>"
    return with_text_columns(docs, look_up_batch, schema).drop("text")

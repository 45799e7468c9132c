"""Centroid initialization over the full dataset using k-means|| (Bahmani et al., 2012)."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from liftgate.distributed.blocks import as_matrix, sum_block_statistics
from liftgate.functions.solvers import squared_distances, fit_weighted_kmeans
from liftgate.functions.sql import with_columns, aggregate_by

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each pass hashes rows into SAMPLES_PER_PASS buckets and samples one candidate per bucket.
SAMPLING_PASSES = 3
SAMPLES_PER_PASS = 64

# k-means only finds a local optimum, so use the best of this many initializations.
NUM_INITIALIZATIONS = 16


def init_centroids(
    df: DataFrame, features: Sequence[str], hash_col: str, num_clusters: int
) -> list[list[float]]:
    """Return up to ``num_clusters`` centroids in ascending order. Features must be zero-centred.

    Any row can be sampled as a candidate, weighted by its squared distance to the nearest existing
    candidate. All randomness comes from ``hash_col``, so row order does not matter. Each
    initialization runs weighted k-means on the means of the candidates' clusters, and the one with
    the lowest cost over all rows is returned.
    """
    candidates = np.zeros((1, len(features)))
    for pass_index in range(SAMPLING_PASSES):
        new_candidates = _sample_candidates(
            df, features, f"xxhash64({hash_col}, {pass_index})", candidates
        )
        candidates = np.vstack([candidates, *new_candidates])

    def compute_cluster_stats(block: np.ndarray) -> np.ndarray:
        nearest = squared_distances(block, candidates).argmin(axis=1)
        return np.concatenate(
            [np.bincount(nearest, c, len(candidates)) for c in (None, *block.T)]
        )

    if len(candidates) == 1:
        return candidates.tolist()
    sizes, *feature_sums = _sum_statistic(df, features, compute_cluster_stats).reshape(
        -1, len(candidates)
    )
    means, sizes = (
        np.transpose(feature_sums)[sizes > 0] / sizes[sizes > 0, None],
        sizes[sizes > 0],
    )
    centroid_sets = [
        fit_weighted_kmeans(means, sizes, num_clusters, seed)
        for seed in range(NUM_INITIALIZATIONS)
    ]

    def compute_costs(block: np.ndarray) -> np.ndarray:
        return np.array(
            [squared_distances(block, c).min(axis=1).sum() for c in centroid_sets]
        )

    return sorted(
        centroid_sets[_sum_statistic(df, features, compute_costs).argmin()].tolist()
    )


def _sample_candidates(
    df: DataFrame, features: Sequence[str], hash_expr: str, candidates: np.ndarray
) -> list[list[float]]:
    """Sample one row per hash bucket, weighted by squared distance to the nearest candidate.

    This is equivalent to taking the row with the highest ratio of squared distance to an
    exponential variate, so each task only needs to emit its top row per bucket.
    """

    def select_top_per_bucket(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        max_priorities = np.zeros(SAMPLES_PER_PASS)
        points = np.zeros((SAMPLES_PER_PASS, len(features)))
        for batch in batches:
            block = as_matrix(batch, features)
            bucket_ids = batch["_lane"].to_numpy()
            min_sq_distances = squared_distances(block, candidates).min(axis=1)
            priorities = min_sq_distances / batch["_variate"].to_numpy()
            np.maximum.at(max_priorities, bucket_ids, priorities)
            is_bucket_max = priorities == max_priorities[bucket_ids]
            points[bucket_ids[is_bucket_max]] = block[is_bucket_max]
        yield pa.record_batch(
            {
                "lane": range(SAMPLES_PER_PASS),
                "priority": max_priorities,
                "point": points.tolist(),
            }
        )

    variates_df = df.selectExpr(
        *features,
        f"pmod({hash_expr}, {SAMPLES_PER_PASS}) AS _lane",
        f"-ln((shiftrightunsigned({hash_expr}, 12) + 0.5D) / {2**52}) AS _variate",
    )
    partition_top_df = variates_df.mapInArrow(
        select_top_per_bucket, "lane long, priority double, point array<double>"
    )
    sampled_df = aggregate_by(
        partition_top_df.filter("priority > 0"),
        ["lane"],
        point="max_by(point, priority)",
    )
    return [point for _, point in sorted(sampled_df.collect())]


def _sum_statistic(df: DataFrame, features: Sequence[str], statistic_fn) -> np.ndarray:
    return np.array(
        sum_block_statistics(
            with_columns(df, _all="0"), ["_all"], features, statistic_fn
        )
        .first()
        .sums
    )

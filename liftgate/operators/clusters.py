"""K-means user segmentation on pre-treatment features, with lift per experiment and cluster."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from liftgate.distributed.checkpoints import checkpoint
from liftgate.distributed.iteration import MAX_PASSES
from liftgate.distributed.regression import standardize_overall
from liftgate.distributed.seeding import init_centroids
from liftgate.functions.solvers import NotConvergedError
from liftgate.functions.sql import (
    array,
    with_columns,
    double,
    aggregate_by,
    weighted_sum,
)
from liftgate.operators.counts import CONVERSION_COUNTS, CONVERSION_HITS, sums
from liftgate.operators.inference import proportion_lift
from liftgate.sources.schemas import EXPERIMENT_KEYS, FEATURES

Centres = list[list[float]]


def feature_cluster_segments(
    fact: DataFrame,
    num_clusters: int = 6,
    features: Sequence[str] = FEATURES,
    keys: Sequence[str] = EXPERIMENT_KEYS,
    tolerance: float = 0.08,
) -> DataFrame:
    """Compute counts and lift per experiment and k-means cluster of the standardized features.

    Clusters are fitted across all experiments, so a ``cluster_id`` identifies the same segment in
    each one. Lloyd's algorithm iterates over all rows until each centroid (``centre``) is within
    ``tolerance`` of its cluster mean, and the final iteration also provides the counts. The result
    is independent of row order and partitioning.
    """
    hashed_df = with_columns(
        fact, row_hash=f"xxhash64({', '.join([*keys, 'user_id', *features])})"
    )
    standardized_df, _ = standardize_overall(hashed_df, features)
    centroids = init_centroids(standardized_df, features, "row_hash", num_clusters)
    for iteration in range(MAX_PASSES):
        counts = checkpoint(_cluster_counts(standardized_df, centroids, features, keys))
        means = _cluster_means(counts, centroids, features)
        if iteration and max(map(math.dist, centroids, means)) <= tolerance:
            centroids_expr = array(
                array(map(double, centroid)) for centroid in centroids
            )
            return proportion_lift(counts).selectExpr(
                *keys,
                "cluster_id",
                f"element_at({centroids_expr}, cluster_id) AS centre",
                *CONVERSION_COUNTS,
                "conversion_lift",
            )
        centroids = means
    raise NotConvergedError(
        f"The cluster centres did not settle in {MAX_PASSES} passes"
    )


def _cluster_counts(
    df: DataFrame, centroids: Centres, features: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Aggregate counts and feature sums by group and nearest centroid (lowest index on ties)."""
    # Squared distance to each centroid, omitting the row's squared norm, which is common to all.
    distances = array(
        weighted_sum(
            [math.sumprod(centroid, centroid), *(-2 * c for c in centroid)], features
        )
        for centroid in centroids
    )
    assigned_df = df.selectExpr(
        "*",
        f"{distances} AS distances",
        "int(array_position(distances, array_min(distances))) AS cluster_id",
    )
    feature_sums = {feature: f"sum({feature})" for feature in features}
    return aggregate_by(
        assigned_df, [*keys, "cluster_id"], **sums(CONVERSION_HITS), **feature_sums
    )


def _cluster_means(
    counts: DataFrame, centroids: Centres, features: Sequence[str]
) -> Centres:
    """Return each cluster's mean, falling back to the current centroid for empty clusters."""
    mean_expr = array(
        f"sum({feature}) / sum(n_control + n_treatment)" for feature in features
    )
    means_by_cluster = dict(
        aggregate_by(counts, ["cluster_id"], mean=mean_expr).take(len(centroids))
    )
    return [
        means_by_cluster.get(cluster_id, centroid)
        for cluster_id, centroid in enumerate(centroids, start=1)
    ]

"""K-means training and centroid refinement."""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, xxhash64

from wakeline.clustering.model import ClusterModel
from wakeline.clustering.scaling import Point, Scaling, standardised_column_names
from wakeline.functions.sampling import SEED, is_drawn
from wakeline.schema import REPORT_KEY_COLUMNS
from wakeline.session import map_concurrently
from wakeline.storage.scratch import materialize

CLUSTER_COUNT = 4
MIN_ROWS_TO_SAMPLE = 10_000
MAX_ITERATIONS = 20
TOLERANCE = 1e-4

_POINTS_PER_TASK = 100_000

# Ten standard deviations above the expected sample size at MIN_ROWS_TO_SAMPLE. A sample this
# large implies enough input rows, so the full count can be skipped.
_SUFFICIENT_SAMPLE_SIZE = 200


def sample_training_rows(df: DataFrame) -> DataFrame:
    """Return a deterministic 1% sample of the reports, or all of them if there are too few to sample.

    The result is materialised so that scaling, training and evaluation do not rescan the full input.
    """
    sample_df = materialize(df.filter(is_drawn(REPORT_KEY_COLUMNS)), "training-sample")
    if sample_df.count() < _SUFFICIENT_SAMPLE_SIZE and df.count() < MIN_ROWS_TO_SAMPLE:
        return materialize(df, "training-rows")
    return sample_df


def train_kmeans(
    df: DataFrame, scaling: Scaling, k: int = CLUSTER_COUNT, seed: int = SEED
) -> ClusterModel:
    """Fit a k-means model with `k` clusters."""
    return train_kmeans_models(df, scaling, [k], seed)[0]


def train_kmeans_models(
    df: DataFrame, scaling: Scaling, cluster_counts: Sequence[int], seed: int = SEED
) -> list[ClusterModel]:
    """Fit one MLlib k-means model per cluster count, concurrently on the same cached features.

    MLlib's seeded initialisation depends on partition layout, so rows are first repartitioned and
    sorted by a hash of their key. This makes the model independent of input order and partitioning.
    With fewer distinct points than clusters, the extra centroids duplicate the last one and their
    clusters stay empty.
    """
    feature_array = array(*standardised_column_names(scaling.features))
    row_count, min_point, max_point = (
        scaling.apply(df)
        .agg(count("*"), F.min(feature_array), F.max(feature_array))
        .first()
    )
    # MLlib fails unless there are at least two distinct points.
    if min_point == max_point:
        single_centroid = tuple(min_point or [0.0] * len(scaling.features))
        return [ClusterModel(scaling, (single_centroid,) * k) for k in cluster_counts]
    key_columns = [
        name for name in df.columns if name not in scaling.features
    ] or df.columns
    features_df = (
        scaling.apply(df)
        .select(xxhash64(*key_columns).alias("place"), feature_array.alias("point"))
        .repartition(math.ceil(row_count / _POINTS_PER_TASK), "place")
        .sortWithinPartitions("place")
        .select(array_to_vector("point").alias("features"))
        .persist()
    )

    def fit(k: int) -> ClusterModel:
        kmeans_model = KMeans(
            k=k, seed=seed, maxIter=MAX_ITERATIONS, tol=TOLERANCE
        ).fit(features_df)
        centroids = [
            tuple(centroid.tolist()) for centroid in kmeans_model.clusterCenters()
        ]
        return ClusterModel(
            scaling, tuple(centroids + centroids[-1:] * (k - len(centroids)))
        )

    try:
        return map_concurrently(df.sparkSession, fit, cluster_counts)
    finally:
        features_df.unpersist()


def refine_centroids(
    df: DataFrame,
    initial_model: ClusterModel,
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
) -> tuple[ClusterModel, int]:
    """Run Lloyd's algorithm from given initial centroids, which MLlib's DataFrame API does not support.

    Returns the model and the number of iterations run. Each iteration is a single aggregation in
    which every task shuffles one row per cluster. Empty clusters keep their previous centroid.
    """
    features_df = df.select(*initial_model.scaling.features).persist()
    model = initial_model
    iterations = 0
    max_shift = math.inf
    try:
        while iterations < max_iterations and max_shift > tolerance:
            centroids = _recompute_centroids(features_df, model)
            max_shift = max(map(math.dist, centroids, model.centres))
            model, iterations = ClusterModel(model.scaling, centroids), iterations + 1
    finally:
        features_df.unpersist()
    return model, iterations


def _recompute_centroids(
    features_df: DataFrame, model: ClusterModel
) -> tuple[Point, ...]:
    columns = standardised_column_names(model.scaling.features)
    means_df = model.label(features_df).groupBy("vessel_cluster").avg(*columns)
    means = {cluster_id: tuple(mean) for cluster_id, *mean in means_df.collect()}
    return tuple(
        means.get(cluster_id, centroid)
        for cluster_id, centroid in enumerate(model.centres)
    )

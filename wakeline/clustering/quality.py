"""Clustering evaluation. Models that share scaling parameters are evaluated together in two passes."""

import sys
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from wakeline.clustering.labelling import (
    constant_sets_sql,
    point_to_constants,
    assign_clusters_per_model,
    squared_distance_sql,
)
from wakeline.clustering.model import ClusterModel
from wakeline.clustering.scaling import Point, standardised_column_names
from wakeline.session import create_local_df

ALL_CLUSTERS = -1

# Sentinel variance for empty clusters, so they are never chosen as a row's nearest other cluster.
_MAX_DISTANCE = sys.float_info.max


@dataclass(frozen=True)
class ClusterMoments:
    """Cluster statistics in standardised units; `cost` is the sum of squared distances to the centroid."""

    size: int
    mean: Point
    variance: float
    cost: float


def compute_cluster_moments(
    df: DataFrame, models: Sequence[ClusterModel]
) -> list[list[ClusterMoments]]:
    """Compute per-cluster moments for each model, padded to the largest model's cluster count."""
    columns = standardised_column_names(models[0].scaling.features)
    empty_moments = ClusterMoments(0, (0.0,) * len(columns), _MAX_DISTANCE, 0.0)
    moments = [
        [empty_moments] * max(len(model.centres) for model in models) for _ in models
    ]
    grouped = _scale_and_assign_clusters(df, models).groupBy("model", "vessel_cluster")
    stats_df = grouped.agg(
        count("*"),
        expr(f"array({', '.join(f'avg({column})' for column in columns)})"),
        expr(" + ".join(f"var_pop({column})" for column in columns)),
        expr("sum(distance * distance)"),
    )
    for model_index, cluster_id, size, mean, variance, cost in stats_df.collect():
        moments[model_index][cluster_id] = ClusterMoments(
            size, tuple(mean), variance, cost
        )
    return moments


def with_silhouette(
    df: DataFrame, models: Sequence[ClusterModel], moments: list[list[ClusterMoments]]
) -> DataFrame:
    """Assign clusters under each model and add each row's `silhouette` (squared Euclidean distance).

    The mean squared distance from a point to a cluster's members is its squared distance to their
    mean plus their variance, so the score is exact without pairwise comparisons. It is 0 for a
    singleton cluster and null when there is no other cluster.
    """
    features = models[0].scaling.features
    cluster_ids = range(len(moments[0]))

    def build_constants(clusters: list[ClusterMoments]) -> dict[str, float]:
        constants = {}
        for n, cluster in enumerate(clusters):
            constants |= point_to_constants(f"mean_{n}", features, cluster.mean)
            constants |= {f"variance_{n}": cluster.variance, f"size_{n}": cluster.size}
        return constants

    def assigned_cluster_sql(prefix: str) -> str:
        return f"CASE vessel_cluster {' '.join(f'WHEN {n} THEN {prefix}_{n}' for n in cluster_ids)} END"

    mean_distances = (
        f"{squared_distance_sql(f'mean_{n}', features)} + variance_{n} AS to_{n}"
        for n in cluster_ids
    )
    other_distances = ", ".join(
        f"IF(vessel_cluster = {n}, NULL, to_{n})" for n in cluster_ids
    )
    return (
        _scale_and_assign_clusters(df, models)
        .selectExpr(
            "*",
            f"inline(slice({constant_sets_sql(map(build_constants, moments))}, model + 1, 1))",
        )
        .selectExpr("*", *mean_distances, f"{assigned_cluster_sql('size')} AS members")
        .selectExpr(
            "*",
            f"{assigned_cluster_sql('to')} * try_divide(members, members - 1) AS own",
            f"least({other_distances}, {_MAX_DISTANCE}D) AS other",
        )
        .selectExpr(
            *df.columns,
            "model",
            "vessel_cluster",
            f"""IF(other < {_MAX_DISTANCE}D, coalesce(try_divide(other - own, greatest(own, other)), 0), NULL)
                AS silhouette""",
        )
    )


def describe_clusters(df: DataFrame, model: ClusterModel) -> DataFrame:
    """Return size, mean silhouette and feature means per cluster, plus an overall row as cluster -1."""
    mean_columns = {
        "silhouette": "silhouette",
        **{f"avg_{name}": name for name in model.scaling.features},
    }
    scored_df = with_silhouette(df, [model], compute_cluster_moments(df, [model]))
    sum_exprs = [f"sum({name}) AS {name}" for name in mean_columns.values()]
    per_cluster_df = scored_df.groupBy("vessel_cluster").agg(
        expr("count(*) AS size"), *map(expr, sum_exprs)
    )
    overall_df = per_cluster_df.selectExpr(
        f"{ALL_CLUSTERS} AS vessel_cluster",
        "coalesce(sum(size), 0) AS size",
        *sum_exprs,
    )
    return per_cluster_df.unionByName(overall_df).selectExpr(
        "vessel_cluster",
        "size AS observation_count",
        *(
            f"try_divide({name}, size) AS {alias}"
            for alias, name in mean_columns.items()
        ),
    )


def compare_models(df: DataFrame, models: Sequence[ClusterModel]) -> DataFrame:
    """Return the centroid, size and cost of each model's clusters, with the model's silhouette score.

    `is_best` marks the model with the highest silhouette; ties go to the earlier model.
    """
    moments = compute_cluster_moments(df, models)
    scores = dict(
        with_silhouette(df, models, moments)
        .groupBy("model")
        .avg("silhouette")
        .collect()
    )
    best_index = max(
        sorted(scores),
        key=lambda model_index: _silhouette_or_min(scores[model_index]),
        default=None,
    )
    rows = [
        (
            len(models[model_index].centres),
            cluster_id,
            *models[model_index].scaling.restore(centroid),
            moments[model_index][cluster_id].size,
            moments[model_index][cluster_id].cost,
            score,
            model_index == best_index,
        )
        for model_index, score in sorted(scores.items())
        for cluster_id, centroid in enumerate(models[model_index].centres)
    ]
    centroid_schema = ", ".join(
        f"centre_{name} double" for name in models[0].scaling.features
    )
    return create_local_df(
        df.sparkSession,
        rows,
        f"k int, vessel_cluster int, {centroid_schema}, observation_count bigint, cost double,"
        " silhouette double, is_best boolean",
    )


def _scale_and_assign_clusters(
    df: DataFrame, models: Sequence[ClusterModel]
) -> DataFrame:
    scaling = models[0].scaling
    return assign_clusters_per_model(
        scaling.apply(df), scaling.features, [model.centres for model in models]
    )


def _silhouette_or_min(silhouette: float | None) -> float:
    return -1.0 if silhouette is None else silhouette

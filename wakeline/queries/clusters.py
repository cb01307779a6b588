"""Clustering queries for vessels and for movements (reports with a plausible speed and course)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wakeline.clustering import summaries
from wakeline.clustering.labelling import label
from wakeline.clustering.model import DEFAULT_CENTROIDS, ClusterModel
from wakeline.clustering.quality import compare_models, describe_clusters
from wakeline.clustering.scaling import (
    MOVEMENT_FEATURES,
    Scaling,
    standardise,
    standardised_column_names,
)
from wakeline.clustering.training import (
    refine_centroids,
    train_kmeans,
    train_kmeans_models,
    sample_training_rows,
)
from wakeline.functions.sampling import is_drawn
from wakeline.operators.cleaning import select_movements, with_event_time
from wakeline.operators.fleet import summarise_vessel_speeds
from wakeline.plans.clustering import run_clustering, read_labels
from wakeline.queries.inputs import load_cleaned_archive, load_cleaned_reports
from wakeline.queries.sql_parts import CLEANED_REPORTS, grid_cell_columns
from wakeline.schema import REPORT_KEY_COLUMNS
from wakeline.storage.csv_export import read_csv, write_csv
from wakeline.storage.scratch import materialize, create_scratch_dir

CANDIDATE_CLUSTER_COUNTS = range(2, 9)
CIRCULAR_FEATURES = ("longitude", "latitude", "sog", "eastward", "northward")
VESSEL_FEATURES = ("avg_sog", "max_sog", "stddev_sog", "stopped_share")

MOVEMENTS_SQL = f"""
SELECT mmsi, base_date_time, event_ts, longitude, latitude, sog, cog
FROM {CLEANED_REPORTS} WHERE sog BETWEEN 0 AND 50 AND cog BETWEEN 0 AND 360"""

_Z_SCORES_SQL = ", ".join(
    f"""coalesce(({name} - avg({name}) OVER ()) / nullif(stddev_samp({name}) OVER (), 0), 0)
        AS z_{name}"""
    for name in MOVEMENT_FEATURES
)
_STANDARDISED_SQL = f"(SELECT *, {_Z_SCORES_SQL} FROM ({MOVEMENTS_SQL}))"
_LABELLED_SQL = f"""(
    SELECT *, (list_position(squares, list_min(squares)) - 1)::INT AS vessel_cluster,
           sqrt(list_min(squares)) AS distance
    FROM (SELECT *, [(z_longitude - c[1]) ** 2 + (z_latitude - c[2]) ** 2 + (z_sog - c[3]) ** 2
                     + (z_cog - c[4]) ** 2
                     FOR c IN [[-1, -1, 0, -1], [1, -1, 0, 1], [-1, 1, 0, 1], [0, 0, 1, 0]]] AS squares
          FROM {_STANDARDISED_SQL}))"""


def training_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 1% sample of movements, independent of row order and partitioning."""
    return _load_movements(spark, data_dir).filter(is_drawn(REPORT_KEY_COLUMNS))


def standardize_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return z-scores for the position, speed and course of every movement."""
    standardised_df = with_event_time(standardise(_load_movements(spark, data_dir)))
    return standardised_df.select(
        *REPORT_KEY_COLUMNS, "event_ts", *standardised_column_names()
    )


STANDARDISED_MOVEMENTS_SQL = (
    f"SELECT * EXCLUDE (longitude, latitude, sog, cog) FROM {_STANDARDISED_SQL}"
)


def cluster_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train k-means (k=4) on a sample, then label and store every movement."""
    ml_dir = create_scratch_dir(spark, "ml")
    run_clustering(_load_movements(spark, data_dir), ml_dir)
    return read_labels(spark, ml_dir)


def kmeans_from_given_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train k-means deterministically on all movements, starting from the default centroids."""
    features_df = _materialise_features(spark, data_dir)
    model, iterations = refine_centroids(
        features_df, _build_reference_model(features_df)
    )
    centroids_df = summaries.count_rows_per_centroid(
        model, observation_count=features_df
    )
    centroids_df = centroids_df.withColumn("rounds", lit(iterations))
    return centroids_df.limit(0) if features_df.isEmpty() else centroids_df


def score_given_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every movement with its nearest default centroid and the distance to it."""
    labelled_df = _load_labelled_movements(spark, data_dir)
    return labelled_df.select(
        *REPORT_KEY_COLUMNS, *MOVEMENT_FEATURES, "vessel_cluster", "distance"
    )


LABELLED_MOVEMENTS_SQL = f"""
SELECT mmsi, base_date_time, longitude, latitude, sog, cog, vessel_cluster, distance
FROM {_LABELLED_SQL}"""


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, vessel count and mean position, speed and course of each default cluster."""
    return summaries.cluster_profile(_load_labelled_movements(spark, data_dir))


CLUSTER_PROFILE_SQL = f"""
SELECT vessel_cluster, count(*) AS observation_count, count(DISTINCT mmsi) AS unique_vessels,
       avg(longitude) AS avg_longitude, avg(latitude) AS avg_latitude, avg(sog) AS avg_sog,
       avg(cog) AS avg_cog
FROM {_LABELLED_SQL} GROUP BY 1"""


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact silhouette score of each default cluster over all movements."""
    features_df = _materialise_features(spark, data_dir)
    clusters_df = describe_clusters(features_df, _build_reference_model(features_df))
    return clusters_df.select("vessel_cluster", "observation_count", "silhouette")


def cluster_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export default cluster counts per grid cell as CSV, flagging each cell's dominant cluster."""
    cells_df = summaries.cluster_map(_load_labelled_movements(spark, data_dir))
    path = f"{create_scratch_dir(spark, 'export')}/cluster_map"
    write_csv(cells_df, path)
    return read_csv(spark, path, cells_df.schema)


CLUSTER_MAP_SQL = f"""
SELECT *, observation_count / sum(observation_count) OVER place AS cell_share,
       row_number() OVER (place ORDER BY observation_count DESC, vessel_cluster) = 1 AS is_dominant
FROM (SELECT {grid_cell_columns()}, vessel_cluster, count(*) AS observation_count FROM {_LABELLED_SQL} GROUP BY ALL)
WINDOW place AS (PARTITION BY latitude_zone, longitude_zone)"""


def vessel_cluster_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vessel's movement count per default cluster and its most frequent cluster."""
    labelled_df = _load_labelled_movements(spark, data_dir)
    return summaries.vessel_cluster_mix(labelled_df, len(DEFAULT_CENTROIDS))


VESSEL_CLUSTER_MIX_SQL = f"""
SELECT mmsi, sum(n)::BIGINT AS observation_count,
       {", ".join(f"sum(IF(vessel_cluster = {c}, n, 0))::BIGINT AS in_cluster_{c}" for c in range(4))},
       first(vessel_cluster ORDER BY n DESC, vessel_cluster) AS main_cluster,
       max(n) / sum(n) AS main_share
FROM (SELECT mmsi, vessel_cluster, count(*) AS n FROM {_LABELLED_SQL} GROUP BY ALL) GROUP BY mmsi"""


def cluster_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each default cluster's 20 movements farthest from its centroid (anomalies or bad data)."""
    return summaries.cluster_outliers(_load_labelled_movements(spark, data_dir))


CLUSTER_OUTLIERS_SQL = f"""
SELECT vessel_cluster,
       row_number() OVER (PARTITION BY vessel_cluster
                          ORDER BY distance DESC, mmsi, base_date_time NULLS FIRST)::INT AS place,
       mmsi, base_date_time, longitude, latitude, sog, cog, distance
FROM {_LABELLED_SQL} QUALIFY place <= 20"""


def choose_cluster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train k-means for k from 2 to 8 and flag the k with the best silhouette score."""
    features_df = _materialise_features(spark, data_dir)
    sample_df = sample_training_rows(_load_movements(spark, data_dir))
    return compare_models(
        features_df,
        train_kmeans_models(
            sample_df, Scaling.fit(features_df), CANDIDATE_CLUSTER_COUNTS
        ),
    )


def cluster_circular_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster with course encoded as sine and cosine, so 359 is near 1; unknown courses are excluded."""
    movements_df = (
        _load_movements(spark, data_dir)
        .filter("cog < 360")
        .selectExpr(
            "*", "sin(radians(cog)) AS eastward", "cos(radians(cog)) AS northward"
        )
    )
    sample_df = sample_training_rows(movements_df)
    labelled_df = train_kmeans(
        sample_df, Scaling.fit(sample_df, CIRCULAR_FEATURES)
    ).label(movements_df)
    return labelled_df.select(*REPORT_KEY_COLUMNS, *MOVEMENT_FEATURES, "vessel_cluster")


def cluster_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vessels into four clusters by their speed statistics, weighting each vessel equally."""
    vessels_df = materialize(
        summarise_vessel_speeds(load_cleaned_reports(spark, data_dir)), "vessel-speeds"
    )
    labelled_df = train_kmeans(
        vessels_df, Scaling.fit(vessels_df, VESSEL_FEATURES)
    ).label(vessels_df)
    return labelled_df.select(*vessels_df.columns, "vessel_cluster")


SPEED_BEHAVIOUR_SQL = f"""
SELECT mmsi, count(*) AS observation_count, avg(sog) AS avg_sog, max(sog) AS max_sog,
       stddev_samp(sog) AS stddev_sog, avg(IF(sog < 0.5, 1, 0)) AS stopped_share
FROM {CLEANED_REPORTS} WHERE sog BETWEEN 0 AND 50 GROUP BY mmsi HAVING count(*) >= 10"""


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the archive, save and reload the model, and count both periods' movements per cluster."""
    archive_df = materialize(
        select_movements(load_cleaned_archive(spark, data_dir, through="cog")),
        "movements",
    )
    model_path = f"{create_scratch_dir(spark, 'ml')}/model"
    train_kmeans(sample_training_rows(archive_df), Scaling.fit(archive_df)).save(
        spark, model_path
    )
    return summaries.count_rows_per_centroid(
        ClusterModel.load(spark, model_path),
        archive_count=archive_df,
        current_count=_load_movements(spark, data_dir),
    )


def _load_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_movements(load_cleaned_reports(spark, data_dir, through="cog"))


def _materialise_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise the four movement features so multi-pass algorithms do not repeat the cleaning."""
    return materialize(
        _load_movements(spark, data_dir).select(*MOVEMENT_FEATURES), "movements"
    )


def _build_reference_model(rows: DataFrame) -> ClusterModel:
    return ClusterModel(Scaling.fit(rows), DEFAULT_CENTROIDS)


def _load_labelled_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return label(
        standardise(_load_movements(spark, data_dir)),
        MOVEMENT_FEATURES,
        DEFAULT_CENTROIDS,
    )

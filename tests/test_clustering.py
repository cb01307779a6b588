"""Test clustering against brute-force NumPy references, against MLlib, and on held-out points."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler

from tests.building import timestamp_at, make_df, report, values, write_tables
from tests.comparing import assert_matches_sql, run_sql
from wakeline.clustering.model import DEFAULT_CENTROIDS, ClusterModel
from wakeline.clustering.quality import ALL_CLUSTERS, describe_clusters
from wakeline.clustering.scaling import MOVEMENT_FEATURES, Scaling, standardise
from wakeline.clustering.training import (
    MIN_ROWS_TO_SAMPLE,
    train_kmeans,
    sample_training_rows,
)
from wakeline.operators.cleaning import select_movements
from wakeline.plans.clustering import (
    MODEL_DIR,
    run_clustering,
    read_cluster_sizes,
    read_labels,
)
from wakeline.queries import clusters, dashboards
from wakeline.queries.sql_parts import CLEANED_REPORTS, CLEANED_ARCHIVE

FEATURES = list(MOVEMENT_FEATURES)
CENTROID_COLUMNS = [f"centre_{name}" for name in FEATURES]
IDENTITY_SCALING = Scaling(("sog",), (0.0,), (1.0,))


def load_expected_movements(data_dir, sql=clusters.MOVEMENTS_SQL):
    columns, rows = run_sql(sql, data_dir)
    return pd.DataFrame(rows, columns=[name for name, _ in columns])[
        FEATURES
    ].to_numpy()


def standardise_points(points, reference=None):
    reference = points if reference is None else reference
    return (points - reference.mean(0)) / reference.std(0, ddof=1)


def squared_distances(points, other_points):
    return ((points[:, None] - other_points[None]) ** 2).sum(2)


def assign_nearest_centroid(points, centroids):
    return squared_distances(points, centroids).argmin(1)


def reference_silhouette_scores(points, labels):
    distances = squared_distances(points, points)
    scores = []
    for row, label in zip(distances, labels):
        peer_count = (labels == label).sum() - 1
        intra_dist = row[labels == label].sum() / max(peer_count, 1)
        inter_dist = min(
            row[labels == other_label].mean() for other_label in set(labels) - {label}
        )
        scores.append(
            (inter_dist - intra_dist) / max(intra_dist, inter_dist) if peer_count else 0
        )
    return np.array(scores)


def unexplained_variance_ratio(points, labels):
    z = standardise_points(points)
    return (
        sum(((z[labels == n] - z[labels == n].mean(0)) ** 2).sum() for n in set(labels))
        / (z**2).sum()
    )


def make_blobs(spark, seed, size):
    """Generate synthetic movements around four well-separated centroids, one per vessel."""
    rng = np.random.default_rng(seed)
    centroids = np.array(
        [(-120, 30, 2, 40), (-70, 40, 30, 100), (10, -20, 15, 300), (150, 55, 40, 200)]
    )
    rows = [
        report(
            mmsi=f"20000000{n % 4}",
            base_date_time=timestamp_at(seconds=n),
            **dict(zip(FEATURES, point)),
        )
        for n in range(size)
        for point in [centroids[n % 4] + rng.uniform(-1, 1, 4)]
    ]
    return select_movements(make_df(spark, rows))


def test_model_assigns_held_out_points_to_true_cluster(spark):
    train_df = make_blobs(spark, 1, 400)
    labelled_df = train_kmeans(train_df, Scaling.fit(train_df)).label(
        make_blobs(spark, 2, 400)
    )
    pairs = set(values(labelled_df, "mmsi", "vessel_cluster"))
    assert sorted(cluster for _, cluster in pairs) == [0, 1, 2, 3]


def test_training_ignores_row_order_and_partitioning(spark, sample_dir):
    df = clusters.training_sample(spark, sample_dir)
    scaling = Scaling.fit(df)
    assert train_kmeans(df.coalesce(1), scaling) == train_kmeans(
        df.repartition(5, "cog"), scaling
    )


def test_sampling_is_skipped_below_min_row_count(spark):
    def count_training_rows(count):
        return sample_training_rows(
            spark.range(count).selectExpr("id AS mmsi", "id AS base_date_time")
        ).count()

    assert count_training_rows(MIN_ROWS_TO_SAMPLE - 1) == MIN_ROWS_TO_SAMPLE - 1
    assert 40 < count_training_rows(MIN_ROWS_TO_SAMPLE) < 160


def test_scaling_and_silhouette_match_mllib(spark):
    df = make_blobs(spark, 3, 200)
    model = ClusterModel(Scaling.fit(df), DEFAULT_CENTROIDS)
    assembled_df = VectorAssembler(inputCols=FEATURES, outputCol="raw").transform(
        model.label(df)
    )
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True).fit(
        assembled_df
    )
    assert model.scaling.means == pytest.approx(scaler.mean.toArray())
    assert model.scaling.deviations == pytest.approx(scaler.std.toArray())

    expected = ClusteringEvaluator(predictionCol="vessel_cluster").evaluate(
        scaler.transform(assembled_df)
    )
    overall = (
        describe_clusters(df, model).where(f"vessel_cluster = {ALL_CLUSTERS}").first()
    )
    assert overall.silhouette == pytest.approx(expected)


def test_ties_resolve_to_lowest_cluster_id(spark):
    df = make_df(spark, [report(sog=sog) for sog in (1.0, 2.0, 3.0)])
    labelled_df = ClusterModel(IDENTITY_SCALING, ((3.0,), (1.0,), (1.0,))).label(df)
    assert values(labelled_df, "sog", "vessel_cluster", "distance") == [
        (1, 1, 0),
        (2, 0, 1),
        (3, 0, 0),
    ]


def test_constant_feature_is_standardised_to_zero(spark):
    df = make_df(spark, [report(latitude=0.1, sog=float(n)) for n in range(7)])
    for scaled_df in (Scaling.fit(df).apply(df), standardise(df)):
        assert set(values(scaled_df, "z_latitude")) == {0.0}


def test_silhouette_is_zero_for_singleton_and_null_with_only_one_cluster(spark):
    df = make_df(spark, [report(sog=sog) for sog in (0.0, 0.0, 9.0)])
    two_cluster_df = describe_clusters(
        df, ClusterModel(IDENTITY_SCALING, ((0.0,), (9.0,), (99.0,)))
    )
    assert values(two_cluster_df, "vessel_cluster", "silhouette") == [
        (-1, pytest.approx(2 / 3)),
        (0, 1),
        (1, 0),
    ]
    one_cluster_df = describe_clusters(
        df, ClusterModel(IDENTITY_SCALING, ((0.0,), (99.0,)))
    )
    assert values(one_cluster_df, "vessel_cluster", "silhouette") == [
        (-1, None),
        (0, None),
    ]


def test_silhouette_matches_pairwise_reference(spark, awkward_dir):
    points = standardise_points(load_expected_movements(awkward_dir))
    labels = assign_nearest_centroid(points, np.array(DEFAULT_CENTROIDS))
    scores = reference_silhouette_scores(points, labels)
    actual = clusters.cluster_silhouette(spark, awkward_dir).collect()
    assert {row.vessel_cluster for row in actual} == {ALL_CLUSTERS, *labels}
    for cluster, size, silhouette in actual:
        cluster_scores = (
            scores if cluster == ALL_CLUSTERS else scores[labels == cluster]
        )
        assert (size, silhouette) == (
            len(cluster_scores),
            pytest.approx(cluster_scores.mean()),
        )


@pytest.mark.parametrize("data_dir", ["sample", "awkward"], indirect=True)
def test_training_from_initial_centroids_matches_numpy_lloyd(spark, data_dir):
    raw_points = load_expected_movements(data_dir)
    points = standardise_points(raw_points)
    centroids = np.array(DEFAULT_CENTROIDS, float)
    for iterations in range(1, 21):
        labels = assign_nearest_centroid(points, centroids)
        prev_centroids = centroids.copy()
        for cluster in set(labels):
            centroids[cluster] = points[labels == cluster].mean(0)
        if np.linalg.norm(centroids - prev_centroids, axis=1).max() <= 1e-4:
            break
    actual = (
        clusters.kmeans_from_given_centres(spark, data_dir)
        .orderBy("vessel_cluster")
        .toPandas()
    )
    assert standardise_points(
        actual[CENTROID_COLUMNS].to_numpy(), raw_points
    ) == pytest.approx(centroids)
    assert list(actual.observation_count) == list(
        np.bincount(assign_nearest_centroid(points, centroids), minlength=4)
    )
    assert set(actual["rounds"]) == {iterations}


def test_training_sample_is_one_percent_of_movements(spark, sample_dir):
    sql = f"SELECT * EXCLUDE (event_ts) FROM ({clusters.MOVEMENTS_SQL})"
    all_rows = set(run_sql(sql, sample_dir)[1])
    sample = clusters.training_sample(spark, sample_dir).collect()
    assert set(sample) <= all_rows and len(set(sample)) == len(sample)
    assert len(sample) == pytest.approx(
        len(all_rows) / 100, abs=6 * (len(all_rows) / 100) ** 0.5
    )


def test_all_movements_are_labelled_and_clusters_have_low_variance(spark, sample_dir):
    labelled_df = clusters.cluster_movements(spark, sample_dir)
    unlabelled_df = labelled_df.drop("vessel_cluster").withColumnRenamed(
        "timestamp", "event_ts"
    )
    assert_matches_sql(unlabelled_df, clusters.MOVEMENTS_SQL, sample_dir)
    actual = labelled_df.toPandas()
    assert (
        unexplained_variance_ratio(
            actual[FEATURES].to_numpy(), actual.vessel_cluster.to_numpy()
        )
        <= 0.72
    )


def test_circular_clusters_have_low_variance_and_exclude_unknown_courses(
    spark, sample_dir
):
    actual = clusters.cluster_circular_course(spark, sample_dir).toPandas()
    assert len(actual) == (load_expected_movements(sample_dir)[:, 3] < 360).sum()
    course = np.radians(actual.cog)
    points = np.column_stack([actual[FEATURES[:3]], np.sin(course), np.cos(course)])
    assert unexplained_variance_ratio(points, actual.vessel_cluster.to_numpy()) <= 0.8


def test_courses_on_both_sides_of_north_share_a_cluster(spark, tmp_path):
    courses = [359.0, 1.0, 89.0, 91.0, 179.0, 181.0, 269.0, 271.0]
    rows = [
        report(base_date_time=timestamp_at(seconds=n), cog=cog)
        for n, cog in enumerate(courses * 5)
    ]
    labelled_df = clusters.cluster_circular_course(
        spark, write_tables(tmp_path, position_reports=rows)
    )
    cluster_by_course = dict(values(labelled_df, "cog", "vessel_cluster"))
    assert cluster_by_course[359] == cluster_by_course[1] != cluster_by_course[181]


def test_vessel_clusters_have_low_variance(spark, sample_dir):
    labelled_df = clusters.cluster_vessels(spark, sample_dir)
    assert_matches_sql(
        labelled_df.drop("vessel_cluster"), clusters.SPEED_BEHAVIOUR_SQL, sample_dir
    )
    actual = labelled_df.toPandas()
    points = actual[list(clusters.VESSEL_FEATURES)].to_numpy()
    assert unexplained_variance_ratio(points, actual.vessel_cluster.to_numpy()) <= 0.6


def test_metrics_for_each_k_match_brute_force(spark, awkward_dir):
    raw_points = load_expected_movements(awkward_dir)
    points = standardise_points(raw_points)
    actual = (
        clusters.choose_cluster_count(spark, awkward_dir)
        .orderBy("k", "vessel_cluster")
        .toPandas()
    )
    assert actual.groupby("k").size().to_dict() == {k: k for k in range(2, 9)}
    for k, model in actual.groupby("k"):
        distances = squared_distances(
            points, standardise_points(model[CENTROID_COLUMNS].to_numpy(), raw_points)
        )
        labels = distances.argmin(1)
        assert list(model.observation_count) == list(np.bincount(labels, minlength=k))
        assert list(model.cost) == pytest.approx(
            np.bincount(labels, distances.min(1), k)
        )
        assert list(model.silhouette) == pytest.approx(
            [reference_silhouette_scores(points, labels).mean()] * k
        )
    assert set(actual.k[actual.is_best]) == {actual.k[actual.silhouette.idxmax()]}


def test_candidate_model_costs_are_within_bounds(spark, sample_dir):
    totals = (
        clusters.choose_cluster_count(spark, sample_dir).toPandas().groupby("k").sum()
    )
    cost_per_movement = totals.cost / totals.observation_count
    assert cost_per_movement[4] <= 2.9 and cost_per_movement[8] <= 2


def test_published_cluster_tables_are_queryable_and_overwritten_on_rerun(
    spark, awkward_dir, sample_dir
):
    for data_dir in (awkward_dir, sample_dir):
        daily = dashboards.publish_cluster_tables(spark, data_dir).toPandas()
        raw_points = load_expected_movements(data_dir)
        sizes = dict(
            spark.sql(f"FROM {dashboards.SCRATCH_DATABASE}.kmeans_summary").collect()
        )
        assert spark.table(
            f"{dashboards.SCRATCH_DATABASE}.kmeans_results"
        ).count() == len(raw_points)
        assert (
            daily.groupby("vessel_cluster").observation_count.sum().to_dict() == sizes
        )
        assert dict(zip(daily.vessel_cluster, daily.cluster_total)) == sizes
        assert daily.groupby(
            "event_date", dropna=False
        ).day_share.sum().to_numpy() == pytest.approx(1)
        means = np.average(
            daily[[f"avg_{name}" for name in FEATURES]], 0, daily.observation_count
        )
        assert means == pytest.approx(raw_points.mean(0))


def test_saved_model_scores_both_periods_with_archive_scaling(spark, sample_dir):
    archive = load_expected_movements(
        sample_dir, clusters.MOVEMENTS_SQL.replace(CLEANED_REPORTS, CLEANED_ARCHIVE)
    )
    actual = (
        clusters.score_with_saved_model(spark, sample_dir)
        .orderBy("vessel_cluster")
        .toPandas()
    )
    centroids = standardise_points(actual[CENTROID_COLUMNS].to_numpy(), archive)
    for column, raw_points in (
        ("archive_count", archive),
        ("current_count", load_expected_movements(sample_dir)),
    ):
        labels = assign_nearest_centroid(
            standardise_points(raw_points, archive), centroids
        )
        assert list(actual[column]) == list(np.bincount(labels, minlength=4))
    assert (
        squared_distances(standardise_points(archive), centroids).min(1).mean() <= 2.9
    )


def test_clustering_rerun_overwrites_labels_sizes_and_model(spark, tmp_path):
    run_clustering(make_blobs(spark, 4, 120), str(tmp_path))
    model = run_clustering(make_blobs(spark, 5, 40), str(tmp_path))
    assert read_labels(spark, str(tmp_path)).count() == 40
    assert (
        values(read_cluster_sizes(spark, str(tmp_path)), "observation_count")
        == [10] * 4
    )
    assert ClusterModel.load(spark, str(tmp_path / MODEL_DIR)) == model


@pytest.mark.parametrize(
    ("query", "rows_of_none", "rows_of_one"),
    [
        (clusters.cluster_movements, 0, 1),
        (clusters.cluster_circular_course, 0, 1),
        (clusters.cluster_vessels, 0, 0),
        (clusters.cluster_silhouette, 1, 2),
        (clusters.kmeans_from_given_centres, 0, 4),
        (clusters.choose_cluster_count, 0, 35),
        (clusters.score_with_saved_model, 4, 4),
    ],
)
def test_queries_handle_empty_and_single_row_input(
    spark, tmp_path, empty_dir, query, rows_of_none, rows_of_one
):
    assert len(query(spark, empty_dir).collect()) == rows_of_none
    assert (
        len(query(spark, write_tables(tmp_path, position_reports=[report()])).collect())
        == rows_of_one
    )

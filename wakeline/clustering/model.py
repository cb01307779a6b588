"""Clustering model consisting of feature scaling parameters and centroids."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wakeline.clustering.labelling import label
from wakeline.clustering.scaling import MOVEMENT_FEATURES, Point, Scaling
from wakeline.session import create_local_df
from wakeline.storage.tables import read_parquet

_MODEL_SCHEMA = "features array<string>, means array<double>, deviations array<double>, centres array<array<double>>"


@dataclass(frozen=True)
class ClusterModel:
    """Cluster centroids in standardised units. Input rows must not have null features."""

    scaling: Scaling
    centres: tuple[Point, ...]

    def label(self, df: DataFrame) -> DataFrame:
        """Add the standardised features, the nearest `vessel_cluster` and the `distance` to it."""
        return label(self.scaling.apply(df), self.scaling.features, self.centres)

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return one row per `vessel_cluster`, with its centroid in original units as `centre_<feature>`."""
        centroid_schema = ", ".join(
            f"centre_{name} double" for name in self.scaling.features
        )
        rows = [
            (cluster_id, *self.scaling.restore(centroid))
            for cluster_id, centroid in enumerate(self.centres)
        ]
        return create_local_df(spark, rows, f"vessel_cluster int, {centroid_schema}")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a single-row Parquet table, overwriting any existing one."""
        row = (
            self.scaling.features,
            self.scaling.means,
            self.scaling.deviations,
            self.centres,
        )
        create_local_df(spark, [row], _MODEL_SCHEMA).write.mode("overwrite").parquet(
            path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ClusterModel":
        """Load a model written by `save`."""
        row = read_parquet(spark, path, _MODEL_SCHEMA).first()
        scaling = Scaling(tuple(row.features), tuple(row.means), tuple(row.deviations))
        return cls(scaling, tuple(map(tuple, row.centres)))


# Four fixed centroids in standardised longitude, latitude, speed and course. They need no
# training and keep cluster labels stable across runs.
DEFAULT_CENTROIDS = ((-1, -1, 0, -1), (1, -1, 0, 1), (-1, 1, 0, 1), (0, 0, 1, 0))

# The default centroids with fixed scaling, for labelling reports before any training data exists.
DEFAULT_MODEL = ClusterModel(
    Scaling(MOVEMENT_FEATURES, (-87.3, 32.9, 6.7, 191.3), (61.7, 12.3, 7.1, 109.9)),
    DEFAULT_CENTROIDS,
)

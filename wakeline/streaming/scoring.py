"""Streaming job that labels incoming reports with their movement cluster."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.clustering.model import DEFAULT_MODEL, ClusterModel
from wakeline.clustering.scaling import MOVEMENT_FEATURES
from wakeline.functions.rules import is_valid
from wakeline.operators.cleaning import select_movements
from wakeline.schema import REPORT_KEY_COLUMNS
from wakeline.streaming.job import StreamingAppendJob


class LiveClusterLabels(StreamingAppendJob):
    """Appends every valid movement with its cluster label. The job is stateless and keeps duplicates."""

    schema = (
        "mmsi string, base_date_time string, longitude double, latitude double, sog double,"
        " cog double, vessel_cluster int, distance double"
    )

    def __init__(
        self, spark: SparkSession, folder: str, model: ClusterModel = DEFAULT_MODEL
    ):
        super().__init__(spark, folder)
        self.model = model

    def prepare(self, reports_df: DataFrame) -> DataFrame:
        labelled_df = self.model.label(select_movements(reports_df.filter(is_valid())))
        return labelled_df.select(
            *REPORT_KEY_COLUMNS, *MOVEMENT_FEATURES, "vessel_cluster", "distance"
        )

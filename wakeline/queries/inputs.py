"""Input loaders shared by most queries."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators.cleaning import clean, fixes, cast_to_schema
from wakeline.plans.workflow import Layout, Workflow
from wakeline.sources.deliveries import LineTableSource
from wakeline.sources.tables import (
    archived_reports,
    file_deliveries,
    file_lines,
    position_reports,
)
from wakeline.storage.scratch import create_scratch_dir


def load_cleaned_reports(
    spark: SparkSession, data_dir: str, through: str = "sog"
) -> DataFrame:
    """Read and clean the position reports, keeping columns up to `through`."""
    return clean(position_reports(spark, data_dir), through)


def load_cleaned_archive(
    spark: SparkSession, data_dir: str, through: str = "sog"
) -> DataFrame:
    """Read, cast and clean the archived reports, keeping columns up to `through`."""
    return clean(cast_to_schema(archived_reports(spark, data_dir), through), through)


def create_scratch_workflow(spark: SparkSession, data_dir: str) -> Workflow:
    """Create a workflow over the delivered files, rooted in a new scratch directory."""
    layout = Layout(create_scratch_dir(spark, "run"))
    return Workflow(
        spark,
        layout,
        file_deliveries(spark, data_dir),
        LineTableSource(file_lines(spark, data_dir)),
    )


def load_track_fixes(
    spark: SparkSession, data_dir: str, through: str = "sog"
) -> DataFrame:
    """Load position fixes from the position reports, keeping columns up to `through`."""
    return fixes(position_reports(spark, data_dir), through)

"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from wakeline.storage.folders import TempFolder
from wakeline.storage.tables import read_parquet


def create_scratch_dir(
    spark: SparkSession, label: str, parent_dir: str | None = None
) -> str:
    """Create a directory that all executors can access and that is deleted when the application exits."""
    folder = TempFolder(
        spark, parent_dir or _get_scratch_root(spark), f"wakeline-{label}"
    )
    folder.discard_at_exit()
    return folder.path


def materialize(df: DataFrame, label: str, parent_dir: str | None = None) -> DataFrame:
    """Write a DataFrame to scratch Parquet and read it back, so that it is computed only once.

    This truncates the lineage, survives executor loss and allows column pruning in later reads.
    Pass `parent_dir` to use a different shared directory.
    """
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark, label, parent_dir)}/rows"
    df.write.parquet(path)
    return read_parquet(spark, path, df.schema)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wakeline-"))
    return sc.getCheckpointDir()

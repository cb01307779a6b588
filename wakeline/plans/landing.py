"""Landing delivered files in the raw folder exactly once."""

from dataclasses import astuple, dataclass
from datetime import datetime
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wakeline.session import create_local_df
from wakeline.sources.deliveries import (
    DeliverySource,
    delivery_folder,
    format_part_name,
)
from wakeline.sources.raw_files import PART_PREFIX, raw_file_exists
from wakeline.storage.folders import Folder, TempFolder, escape_glob


@dataclass(frozen=True)
class LandingResult:
    """The outcome of a delivery: 'landed', 'skipped' or 'failed'."""

    delivery_id: int
    file_name: str
    delivered_at: datetime
    outcome: str


def is_safe_relative_path(name: str) -> bool:
    """Return whether `name` is a normalized relative path that cannot escape its folder."""
    return not {"", ".", ".."} & set(name.split("/")) and "\0" not in name


def land_deliveries(
    deliveries: DataFrame, source: DeliverySource, raw_dir: str
) -> list[LandingResult]:
    """Land the first complete delivery of each file name not already in the raw folder.

    `deliveries` holds one row of metadata per transfer; file contents stay on the executors. Files
    are written to a hidden staging folder and then renamed into place, so readers never see a partial
    file and a retry lands only the missing ones. A delivery whose name is unsafe or collides with a
    subfolder fails without affecting the others.
    """
    spark = deliveries.sparkSession
    raw_folder = Folder(spark, raw_dir)
    raw_folder.create()
    results = _plan_landings(deliveries, raw_folder)
    files_to_land = {
        result.delivery_id: result.file_name
        for result in results
        if result.outcome == "landed"
    }
    if not files_to_land:
        return results
    staging = TempFolder(spark, raw_folder.path, "_landing")
    try:
        source.unpack(list(files_to_land), f"{staging.path}/files")
        for delivery_id, file_name in files_to_land.items():
            parts_dir = f"files/{delivery_folder(delivery_id)}"
            if not staging.exists(parts_dir):
                staging.write_marker(f"{parts_dir}/{format_part_name(0)}", "")
            staging.move(parts_dir, raw_folder, file_name)
    finally:
        staging.discard()
    return results


def build_landing_summary(
    spark: SparkSession, results: list[LandingResult], raw_dir: str
) -> DataFrame:
    """Return one row per delivery, with the actual line and byte counts of its landed file."""
    raw_folder = Folder(spark, raw_dir)
    rows = [
        (
            *astuple(result),
            *(
                _locate(raw_folder, result)
                if result.outcome == "landed"
                else (None, None)
            ),
        )
        for result in results
    ]
    summary = create_local_df(
        spark,
        rows,
        "delivery_id bigint, file_name string, delivered_at timestamp_ntz, outcome string,"
        " folder string, byte_count bigint",
    )
    landed_names = [
        result.file_name for result in results if result.outcome == "landed"
    ]
    return summary.join(
        _count_lines(spark, raw_folder, landed_names), "folder", "left"
    ).selectExpr(
        "delivery_id",
        "file_name",
        "delivered_at",
        "outcome",
        "IF(byte_count = 0, 0, line_count) AS line_count",
        "byte_count",
    )


def _plan_landings(deliveries: DataFrame, raw_folder: Folder) -> list[LandingResult]:
    results = []
    reserved_names = set()
    reserved_dirs = set()
    for delivery in sorted(deliveries.collect(), key=lambda row: row.delivery_id):
        name = delivery.file_name
        if not is_safe_relative_path(name):
            outcome = "failed"
        elif name in reserved_names or raw_file_exists(raw_folder, name):
            outcome = "skipped"
        elif (
            delivery.is_complete
            and name not in reserved_dirs
            and _is_path_available(raw_folder, name)
        ):
            outcome = "landed"
            reserved_names.add(name)
            reserved_dirs.update(_parent_dirs(name))
        else:
            outcome = "failed"
        results.append(
            LandingResult(delivery.delivery_id, name, delivery.delivered_at, outcome)
        )
    return results


def _parent_dirs(name: str) -> list[str]:
    return [str(parent) for parent in PurePosixPath(name).parents[:-1]]


def _is_path_available(raw_folder: Folder, name: str) -> bool:
    return not any(
        map(raw_folder.is_file, _parent_dirs(name))
    ) and not raw_folder.exists(name)


def _locate(raw_folder: Folder, result: LandingResult) -> tuple[str, int]:
    return raw_folder.url(result.file_name), raw_folder.usage(result.file_name)[1]


def _count_lines(
    spark: SparkSession, raw_folder: Folder, file_names: list[str]
) -> DataFrame:
    if not file_names:
        return create_local_df(spark, [], "folder string, line_count bigint")
    lines = spark.read.text(
        [escape_glob(f"{raw_folder.path}/{name}") for name in file_names],
        pathGlobFilter=f"{PART_PREFIX}*",
    )
    return (
        lines.groupBy(expr("_metadata.file_path AS piece"))
        .count()
        .groupBy(expr("regexp_replace(piece, '/[^/]*$', '') AS folder"))
        .agg(expr("sum(count) AS line_count"))
    )

"""Sources that provide the contents of delivered files."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wakeline.session import create_local_df
from wakeline.sources.raw_files import PART_PREFIX
from wakeline.sources.tables import DELIVERY_SCHEMA
from wakeline.storage.folders import Folder, escape_glob

COMPRESSED_SUFFIXES = (".zst", ".gz", ".bz2")

_BLOCKS_DIR = "blocks"


def delivery_folder(delivery_id: int) -> str:
    """Return the name of the directory that holds a delivery's part files."""
    return f"delivery_id={delivery_id}"


def format_part_name(part_index: int) -> str:
    """Return the file name for one part of a landed file."""
    return f"{PART_PREFIX}{part_index:05d}.txt"


class DeliverySource(Protocol):
    """Interface for extracting deliveries as plain text."""

    def unpack(self, delivery_ids: Sequence[int], target_dir: str) -> None:
        """Write each non-empty delivery to its own directory under `target_dir` as ordered part files."""


@dataclass(frozen=True)
class LineTableSource:
    """Deliveries stored in a table with `delivery_id`, `line_id` and `line` columns."""

    lines: DataFrame

    def unpack(self, delivery_ids: Sequence[int], target_dir: str) -> None:
        """Write the lines as text, range-partitioned so that a large delivery is spread across tasks."""
        (
            self.lines.filter(col("delivery_id").isin(*delivery_ids))
            .repartitionByRange("delivery_id", "line_id")
            .sortWithinPartitions("delivery_id", "line_id")
            .select("delivery_id", "line")
            .write.partitionBy("delivery_id")
            .text(target_dir)
        )


@dataclass(frozen=True)
class CompressedInboxSource:
    """Deliveries stored under `path/delivery_id=<id>/` as `.zst`, `.gz`, `.bz2` or uncompressed files.

    A delivery may consist of multiple parts, which are ordered by file name.
    """

    spark: SparkSession
    path: str

    def unpack(self, delivery_ids: Sequence[int], target_dir: str) -> None:
        """Decompress all parts of the given deliveries in a single Spark job."""
        delivery_dirs = set(map(delivery_folder, delivery_ids))
        if missing_dirs := delivery_dirs - set(Folder(self.spark, self.path).names()):
            raise FileNotFoundError(
                f"{self.path} lacks {', '.join(sorted(missing_dirs))}"
            )
        text_df = (
            self.spark.read.schema("value string, delivery_id bigint")
            .option("basePath", self.path)
            .text(
                [escape_glob(f"{self.path}/{name}") for name in sorted(delivery_dirs)]
            )
        )
        output_folder = _write_blocks(text_df, target_dir, "delivery_id")
        for delivery_dir in delivery_dirs:
            part_dirs = sorted(
                output_folder.names(f"{_BLOCKS_DIR}/{delivery_dir}"),
                key=_parse_part_name,
            )
            _move_blocks_in_order(
                output_folder,
                [f"{_BLOCKS_DIR}/{delivery_dir}/{part_dir}" for part_dir in part_dirs],
                delivery_dir,
            )


class DownloadFolderSource:
    """Daily files as published, in a flat directory: `<file name>.zst`, `.gz` or `.bz2`.

    A truncated download cannot be decompressed, so landing fails instead of silently ingesting
    a partial day.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        if not self._folder.exists():
            raise FileNotFoundError(path)
        visible_names = (
            name for name in self._folder.names() if not name.startswith((".", "_"))
        )
        self._names = [
            name for name in visible_names if name.endswith(COMPRESSED_SUFFIXES)
        ]

    def deliveries(self) -> DataFrame:
        """Return one delivery row per file, each marked as complete."""
        rows = [
            (delivery_id, name.rpartition(".")[0], self._folder.modified_at(name), True)
            for delivery_id, name in enumerate(self._names)
        ]
        return create_local_df(self.spark, rows, DELIVERY_SCHEMA)

    def unpack(self, delivery_ids: Sequence[int], target_dir: str) -> None:
        """Decompress the files of the given deliveries in a single Spark job."""
        id_by_file_name = {
            self._names[delivery_id]: delivery_id for delivery_id in delivery_ids
        }
        text_df = self.spark.read.text(
            [escape_glob(f"{self._folder.path}/{name}") for name in id_by_file_name]
        )
        output_folder = _write_blocks(text_df, target_dir)
        for part_dir in output_folder.names(_BLOCKS_DIR):
            if part_dir.startswith("piece="):
                _move_blocks_in_order(
                    output_folder,
                    [f"{_BLOCKS_DIR}/{part_dir}"],
                    delivery_folder(id_by_file_name[_parse_part_name(part_dir)]),
                )


def _write_blocks(text_df: DataFrame, target_dir: str, *parent_columns: str) -> Folder:
    """Write each input file block as plain text from the task that read it, avoiding a shuffle."""
    partition_columns = (*parent_columns, "piece", "block")
    (
        text_df.selectExpr(
            *parent_columns,
            "_metadata.file_name AS piece",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS position",
            "value",
        )
        .sortWithinPartitions(*partition_columns, "position")
        .drop("position")
        .write.partitionBy(*partition_columns)
        .text(f"{target_dir}/{_BLOCKS_DIR}")
    )
    return Folder(text_df.sparkSession, target_dir)


def _parse_part_name(folder: str) -> str:
    # The name is percent-encoded twice: once in the file URL and again as a partition value.
    return unquote(unquote(folder.partition("=")[2]))


def _move_blocks_in_order(
    output_folder: Folder, part_dirs: Sequence[str], delivery_dir: str
) -> None:
    """Move the block files into the delivery directory, numbered in part and block offset order."""
    block_dirs = [
        f"{part_dir}/{block_dir}"
        for part_dir in part_dirs
        for block_dir in sorted(
            output_folder.names(part_dir), key=lambda name: int(name.partition("=")[2])
        )
    ]
    files = [
        f"{block_dir}/{file}"
        for block_dir in block_dirs
        for file in output_folder.names(block_dir)
    ]
    for part_index, file in enumerate(files):
        output_folder.move(
            file, output_folder, f"{delivery_dir}/{format_part_name(part_index)}"
        )

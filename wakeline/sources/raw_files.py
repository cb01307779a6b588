"""Read the daily CSV files in the raw directory as typed reports.

A daily file is a top-level entry whose name ends in `.csv` (case-insensitive). It is either a
regular file or, to allow parallel writes, a directory of ordered `part-*` files.

Files are read as text and then parsed against the declared schema. Spark's CSV reader would treat
a header in the middle of a file as a record, and it accepts values such as "1d" as numbers.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, raise_error, substr, substring_index, when

from wakeline.functions.columns import pushdown_barrier
from wakeline.functions.csv_fields import is_record, split_fields
from wakeline.functions.numbers import are_safe_to_cast, parse_number
from wakeline.schema import CSV_HEADER, NUMERIC_COLUMNS, REPORT_TYPES
from wakeline.session import create_local_df
from wakeline.sources.tables import create_file_stream_reader
from wakeline.storage.folders import Folder, escape_glob

PART_PREFIX = "part-"

_HEADER_BYTES = 4096


def is_daily_file(name: str) -> bool:
    """Return whether a path relative to the raw directory is a valid daily file name."""
    return "/" not in name and name[-4:].isascii() and name[-4:].lower() == ".csv"


def raw_file_exists(raw_folder: Folder, name: str) -> bool:
    """Return whether `name` exists as a regular file or as a directory of part files."""
    return raw_folder.is_file(name) or any(
        part.startswith(PART_PREFIX) for part in raw_folder.names(name)
    )


def list_daily_files(spark: SparkSession, raw_dir: str) -> list[str]:
    """Return the sorted names of the daily files, including those with no records."""
    raw_folder = Folder(spark, raw_dir)
    names = (
        name
        for name in raw_folder.names()
        if is_daily_file(name) and raw_file_exists(raw_folder, name)
    )
    # Spark's readers treat regular files with a dot or underscore prefix as in progress and skip them.
    return [
        name
        for name in names
        if not (name.startswith((".", "_")) and raw_folder.is_file(name))
    ]


def read_raw_reports(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Read all daily files as typed records with a `source_file` column."""
    return parse_records(read_record_lines(spark, raw_dir))


def read_record_lines(
    spark: SparkSession, raw_dir: str, file_names: Sequence[str] | None = None
) -> DataFrame:
    """Read each record's `source_file` and `line` in one scan of the given daily files (default: all)."""
    file_names = list_daily_files(spark, raw_dir) if file_names is None else file_names
    if not file_names:
        return create_local_df(spark, [], "source_file string, line string")
    return _extract_record_lines(
        spark.read.text([escape_glob(f"{raw_dir}/{name}") for name in file_names]),
        raw_dir,
    )


def stream_raw_reports(spark: SparkSession, raw_dir: str, **options: str) -> DataFrame:
    """Stream records from daily files as they arrive. `options` are passed to the file stream source.

    The directory itself is monitored because Hadoop globs fail on names containing a colon. Spark skips
    directories with a dot or underscore prefix, so those are listed explicitly when the stream starts.
    """
    raw_folder = Folder(spark, raw_dir)
    source_glob = escape_glob(raw_dir.rstrip("/"))
    if hidden_names := [
        name for name in list_daily_files(spark, raw_dir) if name.startswith((".", "_"))
    ]:
        # Escape twice: Hadoop strips one level of escaping during brace expansion.
        alternatives = (
            escape_glob(escape_glob(name)).replace(",", r"\,")
            for name in ["", *hidden_names]
        )
        source_glob = escape_glob(source_glob) + "{/" + ",/".join(alternatives) + "}"
    is_daily_path = col("_metadata.file_path").rlike(
        rf"\A{re.escape(raw_folder.url().rstrip('/'))}/[^/]*\.(?i:csv)(/|\z)"
    )
    return parse_records(
        _extract_record_lines(
            create_file_stream_reader(spark, **options)
            .text(source_glob)
            .filter(is_daily_path),
            raw_dir,
        )
    )


def find_unexpected_header(raw_folder: Folder, name: str) -> str | None:
    """Return a daily file's first non-blank line if it differs from the expected header, else None."""
    part_paths = (
        f"{name}/{part}"
        for part in raw_folder.names(name)
        if part.startswith(PART_PREFIX)
    )
    head_bytes = raw_folder.read_start(
        name if raw_folder.is_file(name) else next(part_paths), _HEADER_BYTES
    )
    lines = (line.decode("utf-8-sig", "replace") for line in head_bytes.splitlines())
    first_line = next((line for line in lines if line.strip()), CSV_HEADER)
    return None if first_line == CSV_HEADER else first_line


def parse_records(lines_df: DataFrame) -> DataFrame:
    """Replace `line` with the 17 typed report columns. Empty, missing or malformed fields become null."""
    passthrough_columns = [name for name in lines_df.columns if name != "line"]
    field_exprs = (
        f"nullif(get(fields, {index}), '') AS {name}"
        for index, name in enumerate(REPORT_TYPES)
    )
    typed_columns = (
        (
            parse_number(name, data_type, "plain").alias(name)
            if name in NUMERIC_COLUMNS
            else col(name)
        )
        for name, data_type in REPORT_TYPES.items()
    )
    return (
        lines_df.select(split_fields().alias("fields"), *passthrough_columns)
        .selectExpr(*field_exprs, *passthrough_columns)
        .withColumn("plain", are_safe_to_cast(NUMERIC_COLUMNS))
        .select(pushdown_barrier(*typed_columns), *passthrough_columns)
    )


def _extract_record_lines(text_df: DataFrame, raw_dir: str) -> DataFrame:
    """Select record lines with their `source_file`: the input file, or its parent directory for a part file."""
    relative_path = _relative_file_path(Folder(text_df.sparkSession, raw_dir))
    path_columns = pushdown_barrier(
        relative_path.alias("path"),
        substring_index(relative_path, "/", 1).alias("entry"),
    )
    return (
        text_df.filter(is_record("value"))
        .select(path_columns, "value")
        .filter(f"path = entry OR startswith(path, entry || '/{PART_PREFIX}')")
        .selectExpr(
            "IF(contains(entry, '%'), url_decode(replace(entry, '+', '%2B')), entry) AS source_file",
            "value AS line",
        )
    )


def _relative_file_path(folder: Folder) -> Column:
    """Return each row's file URL relative to `folder`. Byte slicing is much cheaper than a string search."""
    url = col("_metadata.file_path")
    prefix = f"{folder.url().rstrip('/')}/"
    relative_path = substr(url.cast("binary"), lit(len(prefix.encode()) + 1)).cast(
        "string"
    )
    return when(url.startswith(prefix), relative_path).otherwise(
        raise_error(f"a file is not in {prefix}")
    )

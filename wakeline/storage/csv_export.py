"""CSV exports for dashboard tools, configured so that every value round-trips unchanged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wakeline.storage.folders import escape_glob

MAX_ROWS_PER_FILE = 1_000_000

# Nulls are written as empty fields and empty strings as "". Spark's reader can only distinguish
# the two when `nullValue` is set to a non-empty string.
_NULL_SENTINEL = "\x00 no value in this field \x00"


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite `path` with CSV files that include headers. Use `single_file` only for small reports."""
    if single_file:
        writer = df.coalesce(1).write
    else:
        writer = df.write.option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
    writer.csv(
        path,
        mode="overwrite",
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV export, failing if a file's header does not match the schema."""
    return spark.read.csv(
        escape_glob(path),
        schema=schema,
        header=True,
        enforceSchema=False,
        escape='"',
        multiLine=True,
        lineSep="\n",
        nullValue=_NULL_SENTINEL,
        mode="FAILFAST",
    )


def read_header(spark: SparkSession, path: str) -> str:
    """Return the header line of a CSV export."""
    return ",".join(spark.read.csv(escape_glob(path), header=True).columns)

"""Console output for jobs, written to stderr alongside Spark's own logs."""

import sys

import pandas as pd
from pyspark.sql import DataFrame

MAX_CELL_WIDTH = 40


def print_message(message: str) -> None:
    """Print a message to stderr."""
    print(message, file=sys.stderr)


def show(title: str, df: DataFrame, num_rows: int = 20) -> None:
    """Print a title followed by the first `num_rows` rows of a DataFrame."""
    head = pd.DataFrame(df.take(num_rows), columns=df.columns, dtype=object)
    print_message(
        f"{title}\n{head.to_string(index=False, max_colwidth=MAX_CELL_WIDTH)}\n"
    )

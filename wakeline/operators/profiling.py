"""Column profiling for flat tables. Each profile scans every column once, regardless of table width."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wakeline.functions.numbers import finite_or_null
from wakeline.schema import DOUBLE_COLUMNS
from wakeline.session import create_local_df, union_all

# 2^12 HLL registers give a standard error of 1.6%.
_SKETCH_BITS = 12


def describe_schema(df: DataFrame) -> DataFrame:
    """Return the `column_name`, 1-based `position` and `data_type` of each column."""
    columns = [
        (name, position, dtype) for position, (name, dtype) in enumerate(df.dtypes, 1)
    ]
    return create_local_df(
        df.sparkSession, columns, "column_name string, position int, data_type string"
    )


def approximate_profile(df: DataFrame) -> DataFrame:
    """Return each column's data type, null or NaN count, and approximate distinct count."""
    profile_exprs = []
    for position, (name, dtype) in enumerate(df.dtypes, 1):
        is_missing = f"`{name}` IS NULL" + (
            f" OR isnan(`{name}`)" if dtype == "double" else ""
        )
        sketch = (
            f"hll_sketch_agg(nvl2(`{name}`, xxhash64(`{name}`), NULL), {_SKETCH_BITS})"
        )
        profile_exprs.append(
            f"""struct('{name}' AS column_name, {position} AS position, '{dtype}' AS data_type,
                       count(*) AS total_records, count_if({is_missing}) AS missing_count,
                       hll_sketch_estimate({sketch}) AS approx_distinct)"""
        )
    return _aggregate_to_rows(df, profile_exprs)


def exact_profile(df: DataFrame) -> DataFrame:
    """Return each column's data type and exact null and distinct counts.

    Multiple `count(DISTINCT ...)` aggregates in one query would copy the whole row for each. Instead,
    columns of the same type are unpivoted into one, and values are pre-aggregated before the shuffle.
    """
    stack_args_by_type = defaultdict(list)
    for position, (name, dtype) in enumerate(df.dtypes, 1):
        stack_args_by_type[dtype].append(f"{position}, `{name}`")
    counts_df = union_all(
        df.selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (position, value)"
        )
        .groupBy("position", "value")
        .count()
        .groupBy("position")
        .agg(
            expr("sum(count) AS total_rows"),
            expr("sum(IF(value IS NULL, count, 0)) AS null_count"),
            expr("count(value) AS distinct_count"),
        )
        for stack_args in stack_args_by_type.values()
    )
    schema_df = describe_schema(df)
    profile_df = schema_df.join(counts_df, "position", "left").fillna(0)
    return profile_df.select(*schema_df.columns, *counts_df.columns[1:])


def numeric_summary(
    df: DataFrame, columns: Sequence[str] = DOUBLE_COLUMNS
) -> DataFrame:
    """Return the count, mean, sample standard deviation, min and max of each column's finite values."""
    summary_exprs = [
        f"""struct('{name}' AS column_name, count({name}) AS value_count, avg({name}) AS mean_value,
                   stddev_samp({name}) AS stddev_value,
                   min({name}) AS min_value, max({name}) AS max_value)"""
        for name in columns
    ]
    return _aggregate_to_rows(
        df.withColumns({name: finite_or_null(name) for name in columns}), summary_exprs
    )


def _aggregate_to_rows(df: DataFrame, agg_exprs: Sequence[str]) -> DataFrame:
    return df.selectExpr(f"array({', '.join(agg_exprs)}) AS each").selectExpr(
        "inline(each)"
    )

"""Data quality audits of the input and row count reconciliation for the cleaning step."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    datediff,
    expr,
    isnull,
    median,
    size,
    transform,
    translate,
    trim,
    when,
)

from wakeline.functions.columns import pushdown_barrier
from wakeline.functions.csv_fields import (
    is_blank,
    is_simple_valid_line,
    is_record,
    split_fields,
)
from wakeline.functions.numbers import parse_number, rounded_ratio
from wakeline.functions.rules import (
    NOT_AVAILABLE_SENTINELS,
    USABLE_RANGES,
    VALIDITY_RULES,
    first_failed_rule,
    is_valid,
)
from wakeline.functions.times import extract_first_date
from wakeline.operators.cleaning import clean, with_event_time
from wakeline.operators.repeats import filter_candidate_duplicates
from wakeline.schema import (
    CSV_HEADER,
    NUMERIC_COLUMNS,
    REPORT_COLUMNS,
    REPORT_KEY_COLUMNS,
    REPORT_TYPES,
    VALUE_COLUMNS,
)
from wakeline.storage.scratch import materialize

CODE_COLUMNS = (
    "mmsi",
    "vessel_name",
    "imo",
    "call_sign",
    "vessel_type",
    "status",
    "cargo",
    "transceiver",
)


def reconcile_cleaning(reports: DataFrame) -> DataFrame:
    """Count input rows, rows removed by each rule and output rows, per source file and in total."""
    failure_columns = [f"bad_{rule}" for rule in VALIDITY_RULES]
    input_counts_df = (
        reports.select("source_file", first_failed_rule().alias("rule"))
        .groupBy("source_file")
        .agg(
            expr("count(*) AS rows_before"),
            *(
                expr(f"count_if(rule = '{rule}') AS bad_{rule}")
                for rule in VALIDITY_RULES
            ),
        )
    )
    reconciliation_df = reconcile_row_counts(input_counts_df, clean(reports))
    return reconciliation_df.selectExpr(
        "source_file",
        "rows_before",
        *failure_columns,
        f"removed - {' - '.join(failure_columns)} AS duplicates",
        "rows_after",
        "removed",
        "removed_pct",
    )


def reconcile_row_counts(
    input_counts_df: DataFrame, cleaned_df: DataFrame
) -> DataFrame:
    """Reconcile per-file input counts, which must include `rows_before`, with the cleaned row counts.

    The row with a null `source_file` holds the totals.
    """
    output_counts_df = cleaned_df.groupBy("source_file").agg(
        expr("count(*) AS rows_after")
    )
    counts_df = input_counts_df.unionByName(output_counts_df, allowMissingColumns=True)
    sum_exprs = [
        expr(f"coalesce(sum({name}), 0) AS {name}") for name in counts_df.columns[1:]
    ]
    per_file_df = counts_df.groupBy("source_file").agg(*sum_exprs)
    return add_removal_stats(
        per_file_df.unionByName(per_file_df.agg(*sum_exprs), allowMissingColumns=True)
    )


def add_removal_stats(counts_df: DataFrame) -> DataFrame:
    """Add `removed` and `removed_pct`, derived from `rows_before` and `rows_after`."""
    stats_df = counts_df.withColumn("removed", expr("rows_before - rows_after"))
    return stats_df.withColumn(
        "removed_pct", rounded_ratio(expr("100 * removed"), col("rows_before"), 2)
    )


def audit_headers(deliveries_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Compare the first non-blank line of each delivery with the expected CSV header.

    Column names are matched ignoring ASCII case and surrounding spaces, but only the exact header is 'ok'.
    """
    headers_df = (
        lines_df.filter(~is_blank())
        .groupBy("delivery_id")
        .agg(
            expr("min_by(line, line_id) AS header"),
            count_if(is_record()).alias("record_count"),
        )
    )
    normalised_names = transform(
        split_fields("header"),
        lambda name: translate(trim(name), ascii_uppercase, ascii_lowercase),
    )
    expected_sql = f"split('{CSV_HEADER}', ',')"
    return (
        deliveries_df.join(headers_df, "delivery_id", "left")
        .withColumn("names", coalesce(normalised_names, array()))
        .withColumn("found", expr(f"size(array_intersect({expected_sql}, names))"))
        .selectExpr(
            "delivery_id",
            "file_name",
            "header",
            f"""CASE WHEN header IS NULL THEN 'empty' WHEN header = '{CSV_HEADER}' THEN 'ok'
                     WHEN found = 0 THEN 'absent' ELSE 'differs' END AS verdict""",
            f"array_join(array_except({expected_sql}, names), ',') AS missing_columns",
            f"""array_join(filter({expected_sql}, (name, n) -> array_position(names, name) NOT IN (0, n + 1)),
                           ',') AS moved_columns""",
            "size(names) - found AS extra_fields",
            "coalesce(record_count, 0) AS record_count",
        )
    )


def find_malformed_lines(lines_df: DataFrame) -> DataFrame:
    """Return the lines with the wrong field count or an unparseable number."""
    expected_field_count = len(REPORT_COLUMNS)
    candidates_df = lines_df.filter(~is_simple_valid_line() & is_record())
    fields_df = candidates_df.withColumn("fields", split_fields()).withColumns(
        {
            name: expr(f"get(fields, {REPORT_COLUMNS.index(name)})")
            for name in NUMERIC_COLUMNS
        }
    )
    parse_errors = (
        when(
            expr(f"{name} != ''") & isnull(parse_number(name, REPORT_TYPES[name])), name
        )
        for name in NUMERIC_COLUMNS
    )
    diagnostics = pushdown_barrier(
        size("fields").alias("field_count"),
        concat_ws(",", *parse_errors).alias("bad_columns"),
    )
    return (
        fields_df.select("*", diagnostics)
        .filter(f"field_count != {expected_field_count} OR bad_columns != ''")
        .selectExpr(
            "line_id",
            "delivery_id",
            f"""CASE WHEN field_count < {expected_field_count} THEN 'short'
                     WHEN field_count > {expected_field_count} THEN 'long'
                     ELSE 'number' END AS problem""",
            "field_count",
            "bad_columns",
            "line",
        )
    )


def repeated_keys(reports: DataFrame) -> DataFrame:
    """Return the duplicate keys among valid reports, with their version counts and source files.

    Rows are pre-aggregated by version and by file, which spreads a hot key across many tasks.
    """
    candidates_df = filter_candidate_duplicates(
        reports.filter(is_valid()), REPORT_KEY_COLUMNS
    )
    by_version = [*REPORT_KEY_COLUMNS, *VALUE_COLUMNS]
    by_file = [*REPORT_KEY_COLUMNS, "source_file"]
    return (
        candidates_df.groupingSets([by_version, by_file], *by_version, "source_file")
        .agg(expr("count(*) AS n"), expr("grouping(source_file) = 1 AS is_version"))
        .groupBy(*REPORT_KEY_COLUMNS)
        .agg(
            expr("sum(n) FILTER (WHERE is_version) AS copies"),
            expr("count_if(is_version) AS versions"),
            expr("count(source_file) AS file_count"),
            expr("min(source_file) AS first_file"),
            expr("max(source_file) AS last_file"),
        )
        .filter("copies > 1")
    )


def audit_timestamp_formats(reports: DataFrame) -> DataFrame:
    """Summarise each file's reports by timestamp format and arrival delay in days."""
    time_format_sql = """CASE WHEN base_date_time IS NULL THEN 'missing'
                   WHEN event_ts IS NULL THEN 'unreadable'
                   WHEN contains(base_date_time, 'T') THEN 't'
                   ELSE 'space' END AS time_form"""
    per_date_df = (
        with_event_time(reports)
        .groupBy("source_file", expr(time_format_sql), "event_date")
        .agg(
            expr("count(*) AS n"),
            expr("min(event_ts) AS low"),
            expr("max(event_ts) AS high"),
        )
    )
    days_late = datediff(extract_first_date("source_file"), "event_date").alias(
        "days_late"
    )
    return per_date_df.groupBy("source_file", "time_form", days_late).agg(
        expr("sum(n) AS report_count"),
        expr("min(low) AS first_ts"),
        expr("max(high) AS last_ts"),
    )


def audit_hourly_coverage(
    reports: DataFrame, min_coverage_ratio: float = 0.25
) -> DataFrame:
    """Compare each daily file's hourly report counts for its own date with the median across files.

    An hour is flagged `is_thin` when its count is below `min_coverage_ratio` times that median, for
    example after a receiver outage or in a truncated file. The median uses one row per file. A date
    within the covered range that has no file gets a null `source_file` and 24 flagged hours.
    """
    by_hour = with_event_time(reports).groupBy(
        "source_file", "event_date", F.hour("event_ts").alias("hour")
    )
    counts_df = by_hour.count().select(
        "*", pushdown_barrier(extract_first_date("source_file").alias("file_date"))
    )
    count_exprs = (
        f"sum(IF(event_date = file_date AND hour = {hour}, count, 0))"
        for hour in range(24)
    )
    per_file = counts_df.filter("file_date IS NOT NULL").groupBy(
        "source_file", "file_date"
    )
    per_file = materialize(
        per_file.agg(expr(f"array({', '.join(count_exprs)}) AS counts")),
        "hourly-counts",
    )
    calendar_df = per_file.selectExpr(
        "explode(sequence(min(file_date), max(file_date))) AS file_date"
    )
    hourly_df = calendar_df.join(per_file, "file_date", "left").selectExpr(
        "source_file",
        "file_date",
        "posexplode(coalesce(counts, array_repeat(NULL, 24))) AS (hour, heard)",
    )
    return hourly_df.withColumn(
        "usual_count", median("heard").over(Window.partitionBy("hour"))
    ).selectExpr(
        "source_file",
        "file_date",
        "hour",
        "coalesce(heard, 0) AS report_count",
        "usual_count",
        f"coalesce(heard < {min_coverage_ratio} * usual_count, true) AS is_thin",
    )


def audit_unavailable_values(reports: DataFrame) -> DataFrame:
    """Count missing, unavailable, usable and out-of-range values per file, transceiver and navigation field."""
    field_stats_exprs = (
        f"""struct('{field}' AS field,
                   count_if({field} IS NULL OR isnan({field})) AS missing_count,
                   count_if({field} = {sentinel}D) AS unavailable_count,
                   count_if({USABLE_RANGES[field]}) AS usable_count)"""
        for field, sentinel in NOT_AVAILABLE_SENTINELS.items()
    )
    return (
        reports.groupBy("source_file", "transceiver")
        .agg(
            expr("count(*) AS total_records"),
            expr(f"array({', '.join(field_stats_exprs)}) AS fields"),
        )
        .selectExpr("source_file", "transceiver", "total_records", "inline(fields)")
        .selectExpr(
            "source_file",
            "transceiver",
            "field",
            "total_records",
            "missing_count",
            "unavailable_count",
            "usable_count",
            "total_records - missing_count - unavailable_count - usable_count AS out_of_range_count",
        )
    )


def find_frequent_values(
    reports: DataFrame, columns: Sequence[str] = CODE_COLUMNS, min_percent: int = 1
) -> DataFrame:
    """Return the values of each column that occur in at least `min_percent` percent of all rows.

    Identifier cardinality grows with fleet size rather than report count, so partial aggregation
    leaves little to shuffle. This gives exact counts at a cost comparable to an approximate sketch.
    """
    stack_args = ", ".join(f"'{name}', string({name})" for name in columns)
    total_count = reports.agg(count("*")).scalar()
    return (
        reports.selectExpr(
            f"stack({len(columns)}, {stack_args}) AS (column_name, value)"
        )
        .filter("value IS NOT NULL")
        .groupBy("column_name", "value")
        .agg(expr("count(*) AS approx_count"))
        .withColumn("total_records", total_count)
        .filter(f"100 * approx_count >= {min_percent} * total_records")
    )

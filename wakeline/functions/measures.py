"""Aggregate expressions shared by the traffic reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count_distinct,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
)

from wakeline.functions.numbers import SUM_TYPE, exact_mean, exact_sum, rounded_ratio

SPEED_DECIMALS = 2
POSITION_DECIMALS = 4

# 2^11 registers give a standard error of 2.3%. Low-cardinality sketches are exact and take a few bytes.
VESSEL_SKETCH_BITS = 11

TRAFFIC_TOTALS_SCHEMA = (
    f"reports bigint, vessels binary, speed_sum {SUM_TYPE}, speed_count bigint"
)


def traffic_measures(exact: bool) -> list[Column]:
    """Return the `total_records`, `unique_vessels` (exact or approximate) and `avg_speed_knots` aggregates."""
    vessel_count = (
        count_distinct("mmsi") if exact else hll_sketch_estimate(vessel_sketch())
    )
    return [
        expr("count(*) AS total_records"),
        vessel_count.alias("unique_vessels"),
        mean_speed(),
    ]


def partial_traffic_aggregates() -> list[Column]:
    """Return partial aggregates for `traffic_measures` that can be stored and merged later."""
    return [
        expr("count(mmsi) AS reports"),
        vessel_sketch().alias("vessels"),
        *partial_speed_aggregates(),
    ]


def merge_traffic_aggregates() -> list[Column]:
    """Roll up `partial_traffic_aggregates` into approximate `traffic_measures`."""
    return [
        expr("sum(reports) AS total_records"),
        expr("hll_sketch_estimate(hll_union_agg(vessels)) AS unique_vessels"),
        merge_speed_aggregates(),
    ]


def vessel_sketch() -> Column:
    """Build a HyperLogLog sketch of distinct vessels that can be stored and merged."""
    return hll_sketch_agg("mmsi", VESSEL_SKETCH_BITS)


def mean_speed() -> Column:
    """Compute the mean speed over ground as `avg_speed_knots`."""
    return exact_mean("sog", SPEED_DECIMALS).alias("avg_speed_knots")


def partial_speed_aggregates() -> list[Column]:
    """Return `speed_sum` and `speed_count`, the mergeable partial aggregates for mean speed."""
    return [exact_sum("sog").alias("speed_sum"), expr("count(sog) AS speed_count")]


def merge_speed_aggregates() -> Column:
    """Roll up `partial_speed_aggregates` into `avg_speed_knots`."""
    mean = rounded_ratio(F.sum("speed_sum"), F.sum("speed_count"), SPEED_DECIMALS)
    return mean.alias("avg_speed_knots")

"""Detect close encounters between vessels.

Each fix is assigned to one spatiotemporal bucket and probes the few buckets within range for later
fixes. An equi-join on the bucket therefore finds each contact exactly once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col, count, expr

from wakeline.functions.geo import to_ecef, great_circle_nm
from wakeline.functions.rules import is_moving
from wakeline.functions.sampling import is_drawn
from wakeline.functions.times import epoch_seconds, from_epoch_seconds
from wakeline.operators.proximity import CubeGrid
from wakeline.storage.scratch import materialize

HOT_BUCKET_FIXES = 2000

_HOT_BUCKET_SAMPLE_HITS = 20
_FIX_COLUMNS = ("mmsi", "second", "latitude", "longitude")


def find_close_encounters(
    fixes_df: DataFrame,
    max_nm: float = 0.1,
    max_seconds: int = 60,
    crowd_fixes: int = HOT_BUCKET_FIXES,
) -> DataFrame:
    """Return the contact count, time range and minimum distance for each pair of moving vessels in contact.

    Buckets with more than roughly `crowd_fixes` fixes are salted across tasks; no contacts are dropped.
    """
    moving_df = (
        fixes_df.filter(is_moving())
        .withColumn("second", epoch_seconds("event_ts"))
        .select(*_FIX_COLUMNS)
    )
    indexed_df, probe_df = _assign_buckets(
        materialize(moving_df, "moving-fixes"), max_nm, max_seconds
    )
    indexed_df, probe_df = _salt_hot_buckets(indexed_df, probe_df, crowd_fixes)

    earlier_df = probe_df.withColumnsRenamed(
        {name: f"from_{name}" for name in _FIX_COLUMNS}
    )
    later_df = indexed_df.withColumnsRenamed(
        {name: f"to_{name}" for name in _FIX_COLUMNS}
    )
    contacts_df = (
        earlier_df.join(
            later_df, [name for name in indexed_df.columns if name not in _FIX_COLUMNS]
        )
        .filter(
            f"to_second - from_second BETWEEN 0 AND {max_seconds} AND from_mmsi != to_mmsi"
        )
        .filter("from_second < to_second OR from_mmsi < to_mmsi")
        .withColumn("distance_nm", great_circle_nm())
        .filter(col("distance_nm") <= max_nm)
    )
    by_vessel_pair = contacts_df.groupBy(
        expr("least(from_mmsi, to_mmsi) AS mmsi_a"),
        expr("greatest(from_mmsi, to_mmsi) AS mmsi_b"),
    )
    return by_vessel_pair.agg(
        expr("count(*) AS contact_count"),
        from_epoch_seconds("min(from_second)").alias("first_ts"),
        from_epoch_seconds("max(to_second)").alias("last_ts"),
        expr("min(distance_nm) AS min_distance_nm"),
    )


def _assign_buckets(
    fixes_df: DataFrame, max_nm: float, max_seconds: int
) -> tuple[DataFrame, DataFrame]:
    """Return both join sides: fixes keyed by their own `bucket`, and fixes exploded per bucket to probe."""
    grid = CubeGrid(max_nm, side_in_reaches=8)
    slot_seconds = max(2 * max_seconds, 1)
    coords_df = fixes_df.withColumns(
        {**to_ecef(), "slot": expr(f"floor(second / {slot_seconds})")}
    )
    indexed_df = coords_df.withColumn("cube", grid.home("x", "y", "z"))
    probe_df = grid.cubes_in_reach(coords_df, "cube", "x", "y", "z").withColumn(
        "slot",
        expr(
            f"explode(sequence(slot, floor((second + {max_seconds}) / {slot_seconds})))"
        ),
    )
    return indexed_df.select(_bucket_key(), *_FIX_COLUMNS), probe_df.select(
        _bucket_key(), *_FIX_COLUMNS
    )


def _bucket_key() -> Column:
    """Pack `cube` and `slot` into one integer join key for fast sorting. Only distant buckets can collide."""
    return expr(f"pmod(cube, {2**42}) * {2**21} + pmod(slot, {2**21}) AS bucket")


def _salt_hot_buckets(
    indexed_df: DataFrame, probe_df: DataFrame, crowd_fixes: int
) -> tuple[DataFrame, DataFrame]:
    """Salt the fixes in each hot bucket and replicate its probe rows for every salt value (`share`).

    Hot buckets are detected from a sample. Sampling error affects only load balancing, never the results.
    """
    sample_fraction = min(1.0, _HOT_BUCKET_SAMPLE_HITS / crowd_fixes)
    hot_buckets_df = (
        indexed_df.filter(is_drawn(("mmsi", "second"), sample_fraction))
        .groupBy("bucket")
        .agg(ceil(count("*") / (sample_fraction * crowd_fixes)).alias("shares"))
        .filter("shares > 1")
    )
    hot_buckets_df = materialize(hot_buckets_df, "crowded-buckets")
    if hot_buckets_df.isEmpty():
        return indexed_df, probe_df

    def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        joined_df = df.join(hot_buckets_df, "bucket", "left").fillna({"shares": 1})
        return joined_df.selectExpr(*df.columns, f"{salt_sql} AS share")

    return (
        add_salt(indexed_df, "pmod(xxhash64(second, mmsi), shares)"),
        add_salt(probe_df, "explode(sequence(0L, shares - 1))"),
    )

"""Streaming job that incrementally updates the 0.1-degree traffic map."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wakeline.functions.geo import grid_cell_columns
from wakeline.functions.measures import merge_speed_aggregates
from wakeline.functions.numbers import SUM_TYPE, exact_sum
from wakeline.functions.rules import is_valid
from wakeline.operators.changes import upsert
from wakeline.operators.cleaning import with_event_time
from wakeline.operators.repeats import group_by_key
from wakeline.schema import CELL_COLUMNS, REPORT_KEY_COLUMNS
from wakeline.session import cached
from wakeline.storage.tables import PartitionedTable
from wakeline.storage.updates import KeyFilter, compact_small_files
from wakeline.streaming.job import StreamingMergeJob

_CELL_SCHEMA = "latitude_zone double, longitude_zone double"
_LATITUDE_BAND_EXPR = "int(floor(latitude_zone / 10))"
_READING_STRUCT_EXPR = "struct(longitude, latitude, sog)"


class LiveTrafficMap(StreamingMergeJob):
    """Produces the same map as the batch job, even when a late duplicate moves a report to another cell.

    Each batch's keys are looked up in a log of the readings kept by deduplication. Deltas per cell and
    vessel (the new reading's contribution minus that of the one it supersedes) are appended to the
    totals, and only the changed cells are re-aggregated. The log is written last and the totals record
    the batch ID, so a replayed batch is counted only once.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.log = PartitionedTable(
            spark,
            f"{folder}/log",
            "mmsi string, base_date_time string, longitude double, latitude double, sog double,"
            " event_date date",
        )
        self.totals = PartitionedTable(
            spark,
            f"{folder}/totals",
            f"{_CELL_SCHEMA}, mmsi string, reports bigint, speed_sum {SUM_TYPE}, speed_count bigint,"
            " latitude_band int",
            "latitude_band",
        )
        self.cells = PartitionedTable(
            spark,
            f"{folder}/table",
            f"{_CELL_SCHEMA}, total_records bigint, unique_vessels bigint, avg_speed_knots double,"
            " latitude_band int",
            "latitude_band",
        )

    def prepare(self, reports_df: DataFrame) -> DataFrame:
        valid_df = with_event_time(reports_df.filter(is_valid()))
        return valid_df.select(
            *REPORT_KEY_COLUMNS, "longitude", "latitude", "sog", "event_date"
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self.log.recover()
        date_counts = self.log.partitions_of(batch_df)
        with cached(self._new_winners(batch_df, date_counts)) as changes_df, cached(
            _compute_deltas(changes_df)
        ) as deltas_df:
            if bands := self.totals.partitions_of(deltas_df):
                self._add(deltas_df, bands, str(batch_id))
                self.log.append(
                    changes_df.select(*REPORT_KEY_COLUMNS, "now.*", "event_date")
                )
        compact_small_files(self.log, date_counts)
        compact_small_files(self.totals, bands, condense=_sum_by_cell_and_vessel)

    def result(self) -> DataFrame:
        return self.cells.read().drop("latitude_band")

    def _new_winners(
        self, batch_df: DataFrame, date_counts: dict[date | None, int]
    ) -> DataFrame:
        """Return the keys whose minimum reading changed in this batch, with its `before` and `now` values."""
        key_filter = KeyFilter(
            batch_df,
            REPORT_KEY_COLUMNS,
            sum(date_counts.values()),
            self.max_broadcast_keys,
        )
        logged_df = key_filter.pick(self.log.read(date_counts)).selectExpr(
            "*", "true AS is_logged"
        )
        readings_df = group_by_key(
            logged_df.unionByName(batch_df.selectExpr("*", "false AS is_logged")),
            REPORT_KEY_COLUMNS,
        ).agg(
            expr("min(event_date) AS event_date"),
            expr(f"min({_READING_STRUCT_EXPR}) AS now"),
            expr(f"min({_READING_STRUCT_EXPR}) FILTER (WHERE is_logged) AS before"),
        )
        return readings_df.filter("NOT now <=> before")

    def _add(
        self, deltas_df: DataFrame, bands: dict[int, int], batch_label: str
    ) -> None:
        if not self.totals.has_label(batch_label):
            self.totals.swap([], self.totals.rebalance(deltas_df), batch_label)
        # The global grid has 6.5 million cells, which bounds the join side that Spark may broadcast.
        affected_df = self.totals.read(bands).join(
            deltas_df.select(*CELL_COLUMNS).distinct(), list(CELL_COLUMNS), "semi"
        )
        updates_df = (
            _sum_by_cell_and_vessel(affected_df)
            .groupBy(*CELL_COLUMNS, "latitude_band")
            .agg(
                expr("sum(reports) AS total_records"),
                expr("count_if(reports > 0) AS unique_vessels"),
                merge_speed_aggregates(),
            )
        )
        self.cells.rewrite(
            bands,
            lambda existing_df: upsert(existing_df, updates_df, CELL_COLUMNS).filter(
                "total_records > 0"
            ),
        )


def _sum_by_cell_and_vessel(totals: DataFrame) -> DataFrame:
    """Aggregate the totals to one row per cell and vessel."""
    return totals.groupBy(*CELL_COLUMNS, "mmsi", "latitude_band").agg(
        expr("sum(reports) AS reports"),
        expr(f"CAST(sum(speed_sum) AS {SUM_TYPE}) AS speed_sum"),
        expr("sum(speed_count) AS speed_count"),
    )


def _compute_deltas(changes_df: DataFrame) -> DataFrame:
    """Compute the net change per cell and vessel by adding new readings and retracting superseded ones."""
    signed_df = changes_df.selectExpr(
        "mmsi",
        """stack(2, 1, now.latitude, now.longitude, now.sog,
                   -1, before.latitude, before.longitude, -before.sog
           ) AS (sign, latitude, longitude, sog)""",
    )
    return (
        signed_df.filter("latitude IS NOT NULL")
        .groupBy(*grid_cell_columns(), "mmsi")
        .agg(
            expr("sum(sign) AS reports"),
            exact_sum("sog").cast(SUM_TYPE).alias("speed_sum"),
            expr("sum(IF(sog IS NULL, 0, sign)) AS speed_count"),
        )
        .withColumn("latitude_band", expr(_LATITUDE_BAND_EXPR))
    )

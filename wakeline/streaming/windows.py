"""Streaming job that aggregates traffic over sliding windows."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wakeline.functions.times import epoch_seconds, from_epoch_seconds
from wakeline.operators.cleaning import select_timestamped_reports
from wakeline.storage.tables import PartitionedTable
from wakeline.storage.updates import compact_small_files
from wakeline.streaming.job import StreamingMergeJob

STEP_SECONDS = 900
STEPS_PER_WINDOW = 4

_STEPS_PER_DAY = 86_400 // STEP_SECONDS
_EPOCH_ORDINAL = date(1970, 1, 1).toordinal()


class LiveTrafficWindows(StreamingMergeJob):
    """Maintains exact aggregates over one-hour windows that slide every 15 minutes.

    Each batch is logged as one summary per vessel and 15-minute step: the seconds at which the vessel
    reported and its maximum speed. Only the four windows covering each affected step are recomputed.
    Logging a batch twice does not change the result, because the windows count distinct seconds.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.log = PartitionedTable(
            spark,
            f"{folder}/log",
            "step bigint, mmsi string, seconds array<smallint>, sog double, event_date date",
        )
        self.windows = PartitionedTable(
            spark,
            f"{folder}/table",
            "step bigint, window_start timestamp_ntz, window_end timestamp_ntz, fix_count bigint,"
            " unique_vessels bigint, max_speed_knots double, start_date date",
            "start_date",
        )

    def prepare(self, reports_df: DataFrame) -> DataFrame:
        timestamped_df = select_timestamped_reports(reports_df).withColumn(
            "time", epoch_seconds("event_ts")
        )
        return timestamped_df.selectExpr(
            f"floor(time / {STEP_SECONDS}) AS step",
            "mmsi",
            f"smallint(pmod(time, {STEP_SECONDS})) AS second",
            "sog",
            "date(event_ts) AS event_date",
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_steps = {
            step for (step,) in batch_df.select("step").distinct().collect()
        }
        if not affected_steps:
            return
        self.log.append(
            batch_df.groupBy("step", "mmsi", "event_date").agg(
                expr("collect_set(second) AS seconds"), expr("max(sog) AS sog")
            )
        )
        compact_small_files(self.log, _steps_to_dates(affected_steps))
        start_steps = {
            step - offset
            for step in affected_steps
            for offset in range(STEPS_PER_WINDOW)
        }
        input_steps = {
            start + offset
            for start in start_steps
            for offset in range(STEPS_PER_WINDOW)
        }
        updates_df = _aggregate_windows(
            self.log.read(_steps_to_dates(input_steps)).filter(
                _build_step_filter(input_steps)
            )
        ).filter(_build_step_filter(start_steps))
        self.windows.rewrite(
            _steps_to_dates(start_steps),
            lambda existing_df: existing_df.filter(
                f"NOT {_build_step_filter(start_steps)}"
            ).unionByName(updates_df),
        )

    def result(self) -> DataFrame:
        return self.windows.read().drop("step", "start_date")


def _build_step_filter(steps: set[int]) -> str:
    return f"step IN ({', '.join(map(str, steps))})"


def _steps_to_dates(steps: Iterable[int]) -> set[date]:
    ordinals = {_EPOCH_ORDINAL + step // _STEPS_PER_DAY for step in steps}
    return {
        date.fromordinal(min(max(ordinal, 1), date.max.toordinal()))
        for ordinal in ordinals
    }


def _aggregate_windows(summaries_df: DataFrame) -> DataFrame:
    """Aggregate per-step summaries into sliding windows, each keyed by its starting `step`."""
    vessel_steps_df = summaries_df.groupBy("step", "mmsi").agg(
        expr("size(array_distinct(flatten(collect_list(seconds)))) AS fixes"),
        expr("max(sog) AS sog"),
    )
    return (
        vessel_steps_df.withColumn(
            "step", expr(f"explode(sequence(step - {STEPS_PER_WINDOW - 1}, step))")
        )
        .groupBy("step")
        .agg(
            expr("sum(fixes) AS fix_count"),
            expr("count(DISTINCT mmsi) AS unique_vessels"),
            expr("max(sog) AS max_speed_knots"),
        )
        .withColumn("window_start", from_epoch_seconds(f"step * {STEP_SECONDS}"))
        .withColumn(
            "window_end",
            from_epoch_seconds(f"(step + {STEPS_PER_WINDOW}) * {STEP_SECONDS}"),
        )
        .withColumn(
            "start_date", expr(f"greatest(date(window_start), DATE '{date.min}')")
        )
    )

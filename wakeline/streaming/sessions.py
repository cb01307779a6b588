"""Streaming job that sessionizes each vessel's reports into periods of continuous activity."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wakeline.operators.cleaning import select_timestamped_reports
from wakeline.operators.segments import merge_sessions
from wakeline.session import cached
from wakeline.storage.tables import PartitionedTable
from wakeline.storage.updates import KeyFilter, compact_small_files, update_rows
from wakeline.streaming.job import StreamingMergeJob

_SESSION_COLUMNS = ("mmsi", "session_start", "session_end", "fix_count")

# The session's end date, and a power of two that is an exclusive upper bound on its length in days.
_SPAN_PARTITION_EXPR = "concat(date(session_end), '_', shiftleft(1, length(bin(datediff(session_end, session_start)))))"


class LiveSessions(StreamingMergeJob):
    """Merges previously unseen events into each vessel's neighbouring sessions.

    A late event can therefore merge two sessions into one. Sessions are partitioned by end date and
    an upper bound on their length, so partitions that a batch cannot affect are pruned by name.
    The table records the last merged batch ID, so a replayed batch is not counted twice.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.log = PartitionedTable(
            spark,
            f"{folder}/log",
            "mmsi string, event_ts timestamp_ntz, event_date date",
        )
        self.sessions = PartitionedTable(
            spark,
            f"{folder}/table",
            "mmsi string, session_start timestamp_ntz, session_end timestamp_ntz, fix_count bigint,"
            " span string",
            "span",
        )

    def prepare(self, reports_df: DataFrame) -> DataFrame:
        return select_timestamped_reports(reports_df).selectExpr(
            "mmsi", "event_ts", "date(event_ts) AS event_date"
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self.log.recover()
        self.sessions.recover()
        if not (date_counts := self.log.partitions_of(batch_df)):
            return
        event_filter, vessel_filter = (
            KeyFilter(batch_df, key, sum(date_counts.values()), self.max_broadcast_keys)
            for key in (["mmsi", "event_ts"], ["mmsi"])
        )
        partitions = self._spans_around(date_counts)
        with cached(
            _get_new_events(batch_df, event_filter.pick(self.log.read(date_counts)))
        ) as new_events_df:
            update_rows(
                self.sessions,
                partitions,
                vessel_filter,
                lambda existing_df: _merge_events_into_sessions(
                    existing_df, new_events_df
                ),
                str(batch_id),
            )
            self.log.append(new_events_df)
        compact_small_files(self.log, date_counts)
        compact_small_files(self.sessions, partitions)

    def result(self) -> DataFrame:
        return self.sessions.read().select(*_SESSION_COLUMNS)

    def _spans_around(self, dates: Collection[date]) -> list[str]:
        """Return the partitions that may contain a session within one day of the given dates."""

        def may_overlap(partition: str) -> bool:
            end_date, _, max_days = partition.partition("_")
            return any(
                -1 <= (date.fromisoformat(end_date) - day).days <= int(max_days)
                for day in dates
            )

        return list(filter(may_overlap, self.sessions.partitions()))


def _get_new_events(batch_df: DataFrame, seen_df: DataFrame) -> DataFrame:
    """Return the batch's distinct events that did not appear in an earlier batch."""
    combined_df = batch_df.selectExpr("*", "true AS is_new").unionByName(
        seen_df.selectExpr("*", "false AS is_new")
    )
    events_df = combined_df.groupBy(*batch_df.columns).agg(
        expr("bool_and(is_new) AS is_new")
    )
    return events_df.filter("is_new").drop("is_new")


def _merge_events_into_sessions(
    sessions_df: DataFrame, events_df: DataFrame
) -> DataFrame:
    intervals_df = sessions_df.select(*_SESSION_COLUMNS).union(
        events_df.selectExpr("mmsi", "event_ts", "event_ts", "1L")
    )
    return merge_sessions(intervals_df).selectExpr(
        *_SESSION_COLUMNS, f"{_SPAN_PARTITION_EXPR} AS span"
    )

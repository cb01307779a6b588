"""Pack tokenised documents into training sequences with little padding and no unnecessary truncation.

Best-fit decreasing bin packing is planned on the length histogram, whose size is bounded by the
sequence capacity regardless of corpus size. Each piece is then assigned to its planned position by its
rank among pieces of the same length. Based on Krell et al., "Efficient Sequence Packing without
Cross-contamination" (2021), and Ding et al., "Fewer Truncations Improve Language Modeling" (2024).
"""

from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
)

from wakeline.llm.documents import checkpoint_to_storage
from wakeline.llm.ranking import add_group_index
from wakeline.session import create_local_df


class Placement(NamedTuple):
    """An assignment of `count` pieces of one `length`, starting at `first_rank`, to consecutive sequences.

    Each sequence from `first_sequence` onwards holds `per_sequence` pieces, starting at `offset`.
    """

    length: int
    first_rank: int
    count: int
    first_sequence: int
    per_sequence: int
    offset: int


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Plan best-fit decreasing packing from a length histogram.

    Consecutive sequences with the same free space are filled together as one run.
    """
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    plan: list[Placement] = []
    open_runs: list[tuple[int, int, int]] = []
    next_sequence = 0
    for length in sorted(histogram, reverse=True):
        num_placed = 0
        while remaining := histogram[length] - num_placed:
            best_fit_index = bisect_left(open_runs, (length,))
            if best_fit_index < len(open_runs):
                free_space, first_sequence, num_sequences = open_runs.pop(
                    best_fit_index
                )
            else:
                free_space = capacity
                first_sequence = next_sequence
                num_sequences = max(1, remaining // (capacity // length))
                next_sequence += num_sequences
            per_sequence = min(free_space // length, remaining)
            num_filled = min(num_sequences, remaining // per_sequence)
            plan.append(
                Placement(
                    length,
                    num_placed,
                    per_sequence * num_filled,
                    first_sequence,
                    per_sequence,
                    capacity - free_space,
                )
            )
            num_placed += per_sequence * num_filled
            if free_space > per_sequence * length:
                insort(
                    open_runs,
                    (free_space - per_sequence * length, first_sequence, num_filled),
                )
            if num_sequences > num_filled:
                insort(
                    open_runs,
                    (
                        free_space,
                        first_sequence + num_filled,
                        num_sequences - num_filled,
                    ),
                )
    return plan


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within that sequence, based on its `length`.

    Existing `sequence_id` and `offset` columns are replaced; all others are preserved. Duplicate rows are
    packed separately, ties in length are broken by row content, and empty input gives empty output.
    """
    unassigned = pieces.drop("sequence_id", "offset")
    checkpointed = checkpoint_to_storage(
        unassigned.select("length", struct("*").alias("piece")), "pieces"
    )
    histogram = dict(checkpointed.groupBy("length").count().collect())
    schema = ", ".join(f"{field} bigint" for field in Placement._fields)
    plan = broadcast(
        create_local_df(pieces.sparkSession, plan_best_fit(histogram, capacity), schema)
    )
    joined = add_group_index(checkpointed, "length", "rank").join(plan, "length")
    return joined.filter("rank >= first_rank AND rank < first_rank + count").selectExpr(
        "piece.*",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its pieces' concatenated `ids`, `doc_ids` and `offsets`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )

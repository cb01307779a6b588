"""Partition a corpus into size-balanced shards using a fixed set of virtual slots.

Records are hashed into thousands of slots, and a small, versioned map assigns each slot to a shard.
Rebalancing updates the map, so only records in reassigned slots move.

A record's size is the UTF-8 length of its text (0 if null) plus `RECORD_OVERHEAD`. Every row is
assigned, including duplicates and rows with a null id. An empty table yields a valid map and no rows.
"""

import heapq
import json
import re
from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    from_json,
    length,
    lit,
    pmod,
    when,
    xxhash64,
)

from wakeline.llm.documents import checkpoint_to_storage, row_key_columns, text_or_empty
from wakeline.llm.ranking import add_group_index
from wakeline.storage.folders import Folder

RECORD_OVERHEAD = 16
VIRTUAL_SLOTS = 8192


@dataclass(frozen=True)
class SlotMap:
    """Versioned mapping from virtual slots to shards.

    Records are assigned to slots by text hash, which colocates identical texts. The `overfull` slots
    are too large for a single shard, so their records are salted by id and spread over all slots.
    """

    version: int
    shards: int
    shard_of_slot: list[int]
    overfull: list[int]

    def shard(self, id_key: Column, text_key: Column) -> Column:
        """Return the shard for the given row key."""
        shard_lookup = from_json(lit(json.dumps(self.shard_of_slot)), "array<int>")
        return shard_lookup[
            _virtual_slot(id_key, text_key, len(self.shard_of_slot), self.overfull)
        ]

    def save(self, spark: SparkSession, path: str) -> None:
        """Save this version alongside earlier ones. Existing versions are never overwritten."""
        Folder(spark, path).write_marker(
            f"slots-{self.version:06d}.json", json.dumps(asdict(self))
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, version: int | None = None
    ) -> "SlotMap":
        """Load a saved version, defaulting to the latest."""
        folder = Folder(spark, path)
        version_pattern = r"\d{6}" if version is None else f"{version:06d}"
        names = [
            name
            for name in folder.names()
            if re.fullmatch(rf"slots-{version_pattern}\.json", name)
        ]
        if not names:
            raise FileNotFoundError(f"no such slot map in {path}")
        return cls(**json.loads(folder.read_marker(names[-1])))


def compute_record_stats(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, row key, `size` and `text_crc32` per row, checkpointed so texts are read only once."""
    text = text_or_empty(docs).cast("binary")
    size = (length(text).cast("bigint") + RECORD_OVERHEAD).alias("size")
    return checkpoint_to_storage(
        docs.select(
            "doc_id", *row_key_columns(docs), size, crc32(text).alias("text_crc32")
        ),
        "sizes",
    )


def plan_shards(
    records: DataFrame, num_shards: int, num_slots: int = VIRTUAL_SLOTS
) -> SlotMap:
    """Build the initial map from record stats, assigning slots largest first to the least-loaded shard."""
    if not 0 < num_shards <= num_slots:
        raise ValueError(f"shards must be from 1 to the number of slots, {num_slots}")
    unsalted_sizes = _compute_slot_sizes(records, num_slots, [])
    overfull = np.flatnonzero(
        unsalted_sizes > unsalted_sizes.sum() / num_shards
    ).tolist()
    slot_sizes = (
        _compute_slot_sizes(records, num_slots, overfull)
        if overfull
        else unsalted_sizes
    )
    shard_of_slot = [0] * num_slots
    load_heap = [(0, shard) for shard in range(num_shards)]
    for slot in np.argsort(-slot_sizes, kind="stable").tolist():
        load, shard = load_heap[0]
        shard_of_slot[slot] = shard if slot_sizes[slot] else slot % num_shards
        heapq.heapreplace(load_heap, (load + slot_sizes[slot], shard))
    return SlotMap(1, num_shards, shard_of_slot, overfull)


def rebalance(
    slot_map: SlotMap, records: DataFrame, num_shards: int, tolerance: float = 0.02
) -> SlotMap:
    """Return the next version of the map, rebalanced for changed records or a new shard count.

    Slots on removed shards are reassigned first. Slots then move one at a time to the least-loaded
    shard, as long as another shard exceeds it by more than `tolerance` times the mean load and has a
    slot whose move would narrow the gap.
    """
    if not 0 < num_shards <= len(slot_map.shard_of_slot):
        raise ValueError(
            f"shards must be from 1 to the number of slots, {len(slot_map.shard_of_slot)}"
        )
    assignment = np.array(slot_map.shard_of_slot)
    slot_sizes = _compute_slot_sizes(records, len(assignment), slot_map.overfull)
    loads = np.bincount(assignment, slot_sizes, minlength=num_shards)[:num_shards]
    for slot in sorted(
        np.flatnonzero(assignment >= num_shards), key=lambda slot: -slot_sizes[slot]
    ):
        assignment[slot] = loads.argmin() if slot_sizes[slot] else slot % num_shards
        loads[assignment[slot]] += slot_sizes[slot]
    while True:
        target_shard = loads.argmin()
        gap = loads[assignment] - loads[target_shard]
        movable = np.flatnonzero(
            (slot_sizes > 0) & (slot_sizes < gap) & (gap > tolerance * loads.mean())
        )
        if not len(movable):
            return replace(
                slot_map,
                version=slot_map.version + 1,
                shards=num_shards,
                shard_of_slot=assignment.tolist(),
            )
        candidates = movable[gap[movable] == gap[movable].max()]
        slot = candidates[np.abs(slot_sizes[candidates] - gap[candidates] / 2).argmin()]
        loads[assignment[slot]] -= slot_sizes[slot]
        loads[target_shard] += slot_sizes[slot]
        assignment[slot] = target_shard


def build_shard_manifest(records: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Return `doc_id`, `size`, `text_crc32`, `shard` and a contiguous zero-based `position` in the shard."""
    shard = slot_map.shard(col("id_key"), col("text_key")).alias("shard")
    return add_group_index(
        records.select("doc_id", "size", "text_crc32", shard), "shard", "position"
    )


def write_shards(docs: DataFrame, slot_map: SlotMap, path: str) -> None:
    """Write the rows as Parquet partitioned by `shard`, replacing any existing column of that name."""
    sharded = docs.withColumn("shard", slot_map.shard(*row_key_columns(docs)))
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def _virtual_slot(
    id_key: Column, text_key: Column, num_slots: int, overfull: list[int]
) -> Column:
    text_slot = pmod(text_key, lit(num_slots))
    salted_slot = pmod(xxhash64(id_key, text_key), lit(num_slots))
    return when(text_slot.isin(overfull), salted_slot).otherwise(text_slot).cast("int")


def _compute_slot_sizes(
    records: DataFrame, num_slots: int, overfull: list[int]
) -> np.ndarray:
    slot = _virtual_slot(col("id_key"), col("text_key"), num_slots, overfull)
    slot_sizes = np.zeros(num_slots, np.int64)
    for slot_id, size in records.groupBy(slot).agg(F.sum("size")).collect():
        slot_sizes[slot_id] = size
    return slot_sizes

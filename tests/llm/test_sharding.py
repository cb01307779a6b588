"""Tests that shards are balanced and complete, and that rebalancing minimizes data movement."""

import random
import zlib
from collections import Counter, defaultdict

import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    make_numbered_documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)
from wakeline.llm.queries import balanced_shards
from wakeline.llm.sharding import (
    SlotMap,
    compute_record_stats,
    plan_shards,
    rebalance,
    build_shard_manifest,
    write_shards,
)


def measured(row):
    text_bytes = (row["text"] or "").encode()
    return row["doc_id"], len(text_bytes) + 16, zlib.crc32(text_bytes)


def assert_complete(manifest, rows, position_col="position"):
    assert_same_rows([row[:3] for row in manifest], list(map(measured, rows)))
    positions_by_shard = defaultdict(list)
    for row in manifest:
        positions_by_shard[row.shard].append(row[position_col])
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def assert_shards_balanced(manifest, num_shards):
    shard_sizes = Counter()
    for row in manifest:
        shard_sizes[row.shard] += row.size
    assert sorted(shard_sizes) == list(range(num_shards))
    assert max(shard_sizes.values()) <= 1.05 * min(shard_sizes.values())


def test_duplicates_are_colocated_unless_shard_would_overflow(spark):
    rng = random.Random(18)
    texts = [generate_text(rng, rng.randrange(5, 60)) for _ in range(700)]
    rows = make_numbered_documents(texts * 2 + [generate_text(rng, 30)] * 700)
    stats_df = compute_record_stats(make_documents_df(spark, rows))
    manifest = build_shard_manifest(stats_df, plan_shards(stats_df, 10)).collect()
    assert_complete(manifest, rows)
    assert_shards_balanced(manifest, 10)
    shard_by_doc = {row.doc_id: row.shard for row in manifest}
    assert (
        sum(shard_by_doc[doc_id] != shard_by_doc[doc_id + 700] for doc_id in range(700))
        <= 1
    )


def test_rebalance_updates_saved_slot_map_with_minimal_data_movement(spark, tmp_path):
    rng = random.Random(19)
    stats_df = compute_record_stats(
        make_documents_df(
            spark,
            make_numbered_documents(
                generate_text(rng, rng.randrange(5, 60)) for _ in range(2000)
            ),
        )
    )
    plan_shards(stats_df, 10).save(spark, str(tmp_path))
    for num_shards in (11, 9):
        old_slot_map = SlotMap.load(spark, str(tmp_path))
        rebalance(old_slot_map, stats_df, num_shards).save(spark, str(tmp_path))
        old_shard_by_doc = {
            row.doc_id: row.shard
            for row in build_shard_manifest(stats_df, old_slot_map).collect()
        }
        new_manifest = build_shard_manifest(
            stats_df, SlotMap.load(spark, str(tmp_path))
        ).collect()
        assert_shards_balanced(new_manifest, num_shards)
        moved_bytes = sum(
            row.size
            for row in new_manifest
            if row.shard != old_shard_by_doc[row.doc_id]
        )
        assert moved_bytes <= 1.1 * abs(num_shards - old_slot_map.shards) / 11 * sum(
            row.size for row in new_manifest
        )
    assert [
        SlotMap.load(spark, str(tmp_path), version).shards for version in (1, 2, 3)
    ] == [10, 11, 9]
    with pytest.raises(FileExistsError):
        old_slot_map.save(spark, str(tmp_path))


def test_written_shards_match_manifest_for_edge_case_rows(spark, tmp_path):
    docs_df = make_documents_df(spark, make_edge_case_rows())
    stats_df = compute_record_stats(docs_df)
    slot_map = plan_shards(stats_df, 4)
    manifest = build_shard_manifest(stats_df, slot_map).collect()
    assert_complete(manifest, make_edge_case_rows())
    write_shards(docs_df, slot_map, str(tmp_path / "shards"))
    written_rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert_same_rows(
        [(*measured(row), row.shard) for row in written_rows],
        [row[:4] for row in manifest],
    )


def test_query_produces_forty_balanced_shards(spark, sample_dir):
    manifest = balanced_shards(spark, sample_dir).collect()
    assert_complete(manifest, read_sample_rows(sample_dir), "slot")
    assert_shards_balanced(manifest, 40)

"""Tests that near-duplicate groups match a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    make_document,
    make_documents_df,
    make_numbered_documents,
    make_edge_case_rows,
    read_sample_rows,
    run_corpus_sql,
    sliding_windows,
    split_into_words,
)
from wakeline.llm.minhash import (
    SimilarityConfig,
    circulant_minhash,
    fold_bitmap,
    parity_bitmap,
)
from wakeline.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from wakeline.llm.queries import NEAR_DUPLICATE_GROUPS_SQL, near_duplicate_groups

RESULT_COLUMNS = ["doc_id", "n_shingles", "component_id", "kept"]


def reference_duplicate_groups(rows, shingle_size):
    word_lists = [split_into_words(row["text"]) for row in rows]
    shingle_sets = [
        set(sliding_windows(words, min(shingle_size, len(words)))) if words else set()
        for words in word_lists
    ]
    groups = [{i} for i in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        smaller, larger = sorted((shingle_sets[i], shingle_sets[j]), key=len)
        if (
            smaller
            and 5 * len(smaller) >= 4 * len(larger)
            and 9 * len(smaller & larger) >= 4 * (len(smaller) + len(larger))
        ):
            for member in (merged := groups[i] | groups[j]):
                groups[member] = merged
    component_ids = [
        min({rows[member]["doc_id"] for member in group} - {None}, default=None)
        for group in groups
    ]
    return [
        (row["doc_id"], len(shingles), component_id, row["doc_id"] == component_id)
        for row, shingles, component_id in zip(rows, shingle_sets, component_ids)
    ]


def generate_text_variants(rng, count, n_words, max_changes):
    """Yield variants of one text with a few words changed, so many pairs fall on each side of the threshold."""
    original_words = [f"w{rng.randrange(10**6)}" for _ in range(n_words)]
    for _ in range(count):
        changed_positions = set(rng.sample(range(n_words), rng.randint(1, max_changes)))
        yield " ".join(
            f"x{rng.randrange(2)}{word}" if i in changed_positions else word
            for i, word in enumerate(original_words)
        )


@pytest.mark.parametrize(("size", "tile_side"), [(2, 7), (5, 2000)])
def test_groups_match_brute_force_including_tiled_buckets(spark, size, tile_side):
    rng = random.Random(size)
    chained_texts = (
        " ".join(f"c{i}" for i in range(start, start + 60))
        for start in range(0, 100, 5)
    )
    texts = [
        *generate_text_variants(rng, 150, 12 * size, 3),
        *generate_text_variants(rng, 60, 300, 2),
        *chained_texts,
        "a b",
        "A\tb",
        "a",
    ]
    rng.shuffle(texts)
    rows = make_numbered_documents(texts) + make_edge_case_rows()
    groups_df = group_near_duplicates(
        make_documents_df(spark, rows), SimilarityConfig(shingle_words=size), tile_side
    )
    assert_same_rows(
        groups_df.select(RESULT_COLUMNS).collect(),
        reference_duplicate_groups(rows, size),
    )


def test_keeps_one_row_per_group_and_threshold_is_inclusive(spark):
    def make_text(prefix, n_shingles):
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 4))

    rows = make_numbered_documents(
        [
            make_text("a", 100),
            make_text("a", 80),
            make_text("b", 100),
            make_text("b", 79),
            None,
            None,
            "",
            "same",
        ]
    )
    docs = make_documents_df(
        spark,
        [*rows, rows[7], make_document(None, "same"), make_document(None, "alone")],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id").collect(),
        [(doc_id,) for doc_id in (None, 0, 2, 3, 4, 5, 6, 7)],
    )


def test_signatures_estimate_jaccard_and_bands_collide_at_expected_rate():
    rng = np.random.default_rng(7)
    shingle_hashes = rng.integers(0, 2**32, (2000, 100), dtype=np.uint32)
    left, right = (
        circulant_minhash(subset.ravel(), np.arange(2000) * 90, 240)
        for subset in (shingle_hashes[:, :90], shingle_hashes[:, 10:])
    )
    assert (left == right).mean() == pytest.approx(0.8, abs=0.005)
    band_collisions = (left == right).reshape(6, 40, -1).all(axis=0)
    assert band_collisions.mean() == pytest.approx(0.8**6, abs=0.01)
    assert band_collisions.sum(axis=0).std() == pytest.approx(
        (40 * 0.8**6 * (1 - 0.8**6)) ** 0.5, rel=0.1
    )


def test_bitmap_hamming_distance_never_exceeds_symmetric_difference():
    rng = np.random.default_rng(8)
    for size in range(2, 300, 7):
        shingle_hashes = rng.integers(0, 2**63, size, dtype=np.uint64)
        left = parity_bitmap(shingle_hashes[: size // 2 + 1])
        right = parity_bitmap(shingle_hashes[1:])
        width = min(len(left), len(right))
        assert (
            np.bitwise_count(fold_bitmap(left, width) ^ fold_bitmap(right, width)).sum()
            <= size - size // 2
        )


def test_query_matches_brute_force_comparison(spark, sample_dir):
    actual = near_duplicate_groups(spark, sample_dir).collect()
    assert_same_rows(
        actual, reference_duplicate_groups(read_sample_rows(sample_dir), 2)
    )
    assert_same_rows(actual, run_corpus_sql(NEAR_DUPLICATE_GROUPS_SQL, sample_dir))

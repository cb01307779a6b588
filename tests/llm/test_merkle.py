"""Tests that Merkle trees detect identical texts and locate edits."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tests.comparing import assert_same_rows
from tests.llm.corpus import make_documents_df, make_edge_case_rows, generate_text
from wakeline.llm.merkle import (
    build_tree,
    compare_trees,
    compare_versions,
    build_merkle_trees,
)


def test_root_hashes_match_if_and_only_if_texts_match():
    rng = random.Random(4)
    texts = {"".join(rng.choices("ab \n", k=rng.randrange(9))) for _ in range(3000)}
    assert len({build_tree(text).digest for text in [*texts, *texts]}) == len(texts)


def test_edits_are_located_and_change_only_affected_section_hashes():
    rng = random.Random(5)
    paragraphs = [generate_text(rng, 12) for _ in range(200)]
    edited_text = "\n".join(
        [
            *paragraphs[:20],
            "new 𝒜",
            "also new",
            *paragraphs[20:150],
            "changed",
            *paragraphs[151:],
        ]
    )
    original_tree = build_tree("\n".join(paragraphs))
    edited_tree = build_tree(edited_text)
    similarity, edit_spans = compare_trees(original_tree, edited_tree)
    assert [edited_text[start:end] for start, end in edit_spans] == [
        "new 𝒜\nalso new",
        "changed",
    ]
    assert 0.98 < similarity < 1
    assert (
        len(
            {node.digest for node in edited_tree.children}
            - {node.digest for node in original_tree.children}
        )
        <= 5
    )


def test_similarity_matches_brute_force_paragraph_comparison():
    rng = random.Random(6)
    for _ in range(300):
        left, right = (
            rng.choices(["", "a", "bb", "ccc", "dddd"], k=rng.randrange(1, 15))
            for _ in range(2)
        )
        shared_chars = sum(
            len(line) + 1 for line in (Counter(left) & Counter(right)).elements()
        )
        similarity, _ = compare_trees(
            build_tree("\n".join(left)), build_tree("\n".join(right))
        )
        assert similarity == pytest.approx(
            2 * shared_chars / sum(len(line) + 1 for line in left + right)
        )


def test_serialized_trees_cover_every_paragraph_of_edge_case_rows(spark):
    rows = make_edge_case_rows()
    rows[0]["text"] = "one\n\ntwo\nthree\n"
    trees = build_merkle_trees(make_documents_df(spark, rows)).collect()
    actual = [
        (
            tree.doc_id,
            tree.fingerprint,
            [
                leaf.end - leaf.start
                for section in tree.sections
                for leaf in section.paragraphs
            ],
        )
        for tree in trees
    ]
    expected = [
        (
            row["doc_id"],
            build_tree(row["text"]).digest.hex(),
            list(map(len, row["text"].split("\n"))),
        )
        for row in rows
    ]
    assert_same_rows(actual, expected)


def test_compare_versions_treats_null_as_empty_in_edge_case_rows(spark):
    docs = make_documents_df(spark, make_edge_case_rows()).withColumns(
        {"same": col("text"), "none": lit(None).cast("string")}
    )
    comparisons = compare_versions(docs, ["same", "none"], keep=["n_chars"]).collect()
    assert len(comparisons) == len(make_edge_case_rows())
    for row in comparisons:
        assert tuple(row.same) == (row.fingerprint, 1.0, [])
        assert (
            (row.none.fingerprint == row.fingerprint)
            == (not row.n_chars)
            == (row.none.likeness == 1)
        )
    assert (
        compare_versions(docs.limit(0), ["same"]).collect()
        == build_merkle_trees(docs.limit(0)).collect()
        == []
    )

"""Tests that the count-min sketch misses no duplicates and passage deduplication keeps only first occurrences."""

import random
from hashlib import sha256

import numpy as np
import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    make_numbered_documents,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    run_corpus_sql,
    sliding_windows,
    split_into_words,
)
from wakeline.llm import parcels
from wakeline.llm.queries import REPEATED_PASSAGE_REMOVAL_SQL, repeated_passage_removal
from wakeline.llm.repeated_passages import CountMinSketch, remove_repeated_passages


def reference_remove_passages(rows, window_size):
    seen, results = set(), {}
    distinct_docs = {(row["doc_id"], row["text"]) for row in rows}
    for doc_id, text in sorted(
        distinct_docs, key=lambda row: (row[0] is not None, row[0])
    ):
        words, removed_positions = split_into_words(text, lower=False), set()
        for start, window in enumerate(sliding_windows(words, window_size)):
            if window in seen:
                removed_positions.update(range(start, start + window_size))
            seen.add(window)
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        results[doc_id, text] = (
            doc_id,
            len(words),
            len(removed_positions),
            remaining_words,
        )
    return [results[row["doc_id"], row["text"]] for row in rows]


@pytest.mark.parametrize("width", [2, 1 << 16])
def test_merged_sketches_never_underestimate(width):
    keys = np.unique(
        np.random.default_rng(22).integers(0, 2**32, 9000, dtype=np.uint32)
    )
    sketch = CountMinSketch(width)
    for key_batch, count in ((keys[:5000], 1), (keys[4000:8000], 1), (keys[8000:], 2)):
        sketch.merge(key_batch, count)
    assert (sketch.estimate(keys[4000:5000]) == 2).all() and (
        sketch.estimate(keys[8000:]) == 2
    ).all()
    assert width == 2 or (sketch.estimate(keys[:4000]) == 2).mean() < 0.01


@pytest.mark.parametrize(
    ("window", "slice_bytes", "fan_out"), [(8, 20_000, 4), (20, 16 << 20, 256)]
)
def test_removes_duplicate_passages_within_and_across_documents(
    spark, monkeypatch, window, slice_bytes, fan_out
):
    monkeypatch.setattr(parcels, "FAN_OUT", fan_out)
    rng = random.Random(window)
    passages = [
        generate_text(rng, num_words)
        for num_words in (window - 1, window, window + 1, 70)
    ]

    def make_random_text():
        parts = [
            rng.choice([*passages, generate_text(rng, 25), "la " * 45])
            for _ in range(rng.randrange(5))
        ]
        return rng.choice([" ", "\n", " \t "]).join(" ".join(parts).split())

    rows = (
        make_numbered_documents(make_random_text() for _ in range(200))
        + make_edge_case_rows()
    )
    deduplicated_rows = remove_repeated_passages(
        make_documents_df(spark, rows), window, slice_bytes
    ).collect()
    assert_same_rows(
        [
            (*row[:3], split_into_words(row.text, lower=False))
            for row in deduplicated_rows
        ],
        reference_remove_passages(rows, window),
    )


def test_preserves_whitespace_in_remaining_text(spark):
    texts = [" a b\tc\n", " é\n\nx  a b c y\n", "A b c"]
    deduplicated_df = remove_repeated_passages(
        make_documents_df(spark, make_numbered_documents(texts)), window=3
    )
    assert [row.text for row in sorted(deduplicated_df.collect())] == [
        texts[0],
        " é\n\nx  y\n",
        texts[2],
    ]


def test_query_matches_python_and_sql_references(spark, sample_dir):
    expected = [
        (*row[:3], sha256(" ".join(row[3]).encode()).hexdigest())
        for row in reference_remove_passages(read_sample_rows(sample_dir), 20)
    ]
    result = repeated_passage_removal(spark, sample_dir).collect()
    assert_same_rows(result, expected)
    assert_same_rows(result, run_corpus_sql(REPEATED_PASSAGE_REMOVAL_SQL, sample_dir))

"""Tests that winnowing finds exactly the same n-gram matches as a brute-force search."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from tests.building import make_df, values
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    make_numbered_documents,
    make_edge_case_rows,
    read_sample_rows,
    run_corpus_sql,
    sliding_windows,
    split_into_words,
)
from wakeline.llm.decontamination import drop_contaminated, find_contamination
from wakeline.llm.queries import BENCHMARK_CONTAMINATION_SQL, benchmark_contamination

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ITEM_SCHEMA = "item_id bigint, text string"


def reference_find_contamination(rows, items):
    item_ids_by_ngram = defaultdict(set)
    for item in items:
        if words := split_into_words(item["text"], pattern=WORD_PATTERN):
            for ngram in sliding_windows(words, min(10, len(words))):
                item_ids_by_ngram[ngram].add(item["item_id"])
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for row in rows:
        words = split_into_words(row["text"], pattern=WORD_PATTERN)
        matched_positions = set()
        matched_item_ids = set()
        for size in ngram_sizes:
            for start, ngram in enumerate(sliding_windows(words, size)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids_by_ngram[ngram]
        yield row["doc_id"], len(words), sorted(matched_positions), sorted(
            map(str, matched_item_ids - {None})
        )


@pytest.mark.parametrize("gram", [2, 5, 10])
def test_finds_all_shared_ngrams_in_repetitive_and_edge_case_texts(spark, gram):
    rng = random.Random(gram)

    def generate_repetitive_text(n_words):
        return "".join(
            rng.choice(["a", "A", "é"]) + rng.choice([" ", ", ", "_", "\n"])
            for _ in range(n_words)
        )

    rows = (
        make_numbered_documents(
            [
                *(generate_repetitive_text(rng.randrange(120)) for _ in range(150)),
                "a " * 3000,
            ]
        )
        + make_edge_case_rows()
    )
    item_texts = [
        *map(generate_repetitive_text, (6, 9, 10, 11, 14, 25)),
        "a " * 12,
        "WORD!",
        None,
        "?!",
        rows[-3]["text"][:150],
    ]
    items = [
        {"item_id": item_id, "text": text} for item_id, text in enumerate(item_texts, 5)
    ]
    items += [items[0], {"item_id": None, "text": rows[-6]["text"]}]
    contamination_df = find_contamination(
        make_documents_df(spark, rows), make_df(spark, items, ITEM_SCHEMA), gram=gram
    )
    actual = contamination_df.select(
        "doc_id", "n_words", "hit_words", "item_ids"
    ).collect()
    assert_same_rows(actual, list(reference_find_contamination(rows, items)))


def test_drops_documents_with_ten_word_overlap_but_not_nine(spark):
    words = [f"w{i}" for i in range(30)]
    docs = make_documents_df(
        spark,
        make_numbered_documents(
            [" ".join(words[3:12]), "So: " + "-".join(words[3:13]).upper(), None]
        ),
    )
    benchmark_df = make_df(
        spark, [{"item_id": 1, "text": " ".join(words)}], ITEM_SCHEMA
    )
    clean_df = drop_contaminated(docs, benchmark_df)
    assert clean_df.dtypes == docs.dtypes and values(clean_df, "doc_id") == [0, 2]
    assert values(drop_contaminated(docs, benchmark_df.limit(0)), "doc_id") == [0, 1, 2]


def test_query_matches_brute_force_search(spark, sample_dir):
    expected = [
        (
            doc_id,
            n_words,
            len(matched_positions),
            len(item_ids),
            sha256(",".join(item_ids).encode()).hexdigest(),
            bool(matched_positions),
        )
        for doc_id, n_words, matched_positions, item_ids in reference_find_contamination(
            read_sample_rows(sample_dir), read_sample_rows(sample_dir, "benchmark")
        )
    ]
    assert any(row[-1] for row in expected)
    actual = benchmark_contamination(spark, sample_dir).collect()
    assert_same_rows(actual, expected)
    assert_same_rows(actual, run_corpus_sql(BENCHMARK_CONTAMINATION_SQL, sample_dir))

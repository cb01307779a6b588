"""Tests for the operators' shared utilities: tokenization, array compression and group indexing."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tests.llm.corpus import split_into_words
from wakeline.llm.parcels import compress_array, unpack
from wakeline.llm.ranking import add_group_index
from wakeline.llm.words import (
    LOWER_CASE,
    TokenizedTexts,
    iter_coalesced_text_blocks,
    iter_text_blocks,
)

PROPERTY_TEST_SETTINGS = settings(deadline=None, database=None, derandomize=True)


@PROPERTY_TEST_SETTINGS
@given(st.lists(st.text("aAb\x00É𝒜 \n\u00a0", max_size=60), max_size=6))
def test_words_and_hashes_match_reference_split(texts):
    tokenized = TokenizedTexts(pa.array(texts, pa.string()), LOWER_CASE)
    expected = [word for text in texts for word in split_into_words(text)]
    assert tokenized.counts.tolist() == [len(split_into_words(text)) for text in texts]
    assert [
        word.decode() for word in tokenized.phrases(np.arange(len(expected)), 1)
    ] == expected
    hashes = tokenized.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_hash_depends_on_every_byte_of_a_long_word():
    variants = ["a" * position + "b" + "a" * (99 - position) for position in range(100)]
    assert len(set(TokenizedTexts(pa.array(variants), LOWER_CASE).hashes())) == 100


@PROPERTY_TEST_SETTINGS
@given(
    arrays(
        st.sampled_from([np.int64, np.uint64, np.int32, np.float32]), st.integers(0, 50)
    ),
    st.booleans(),
)
def test_array_compression_round_trips(values, should_sort):
    values = np.sort(values) if should_sort else values
    restored = unpack(compress_array(values))
    assert restored.dtype == values.dtype and restored.tobytes() == values.tobytes()


def test_blocks_are_size_bounded_and_never_split_a_text():
    batch = pa.record_batch({"text": ["aa", "", "bbb", "c" * 50, "d"]})
    blocks = [
        block["text"].to_pylist() for block in iter_text_blocks([batch], max_bytes=5)
    ]
    assert blocks == [["aa", "", "bbb"], ["c" * 50], ["d"]]


def test_coalesced_blocks_are_independent_of_batch_boundaries():
    batch = pa.record_batch({"text": ["aa", "", "bbb", "c" * 50, "d"]})
    for split_index in range(6):
        blocks = iter_coalesced_text_blocks(
            [batch[:split_index], batch[split_index:]], max_bytes=5
        )
        assert [block["text"].to_pylist() for block in blocks] == [
            ["aa", "", "bbb"],
            ["c" * 50],
            ["d"],
        ]


def test_group_index_is_contiguous_and_independent_of_partitioning(spark):
    df = spark.range(3000).selectExpr(
        "IF(id < 2000, 0, id % 5) AS key", "id DIV 2 AS lane"
    )
    single_partition_rows, multi_partition_rows = (
        sorted(add_group_index(df.repartition(n), "key", "n").collect()) for n in (1, 7)
    )
    assert single_partition_rows == multi_partition_rows
    for key in range(5):
        indices = sorted(row.n for row in single_partition_rows if row.key == key)
        assert indices == list(range(2200 if key == 0 else 200))

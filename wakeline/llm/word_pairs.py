"""Count the bigrams of a corpus in balanced shards, with no limit on vocabulary size.

Bigrams are partitioned by their first word. To avoid skew, those that start with a common word are
partitioned by their second word instead, or by a hash of both words if the second is also common.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from wakeline.llm import parcels
from wakeline.llm.arrays import factorize, mix64, find_runs
from wakeline.llm.documents import total_text_bytes
from wakeline.llm.words import LOWER_CASE, TokenizedTexts, iter_coalesced_text_blocks

# Sentinel code that marks the end of a text and serves as the context of its first word.
BOUNDARY = 0
MIN_SHARDS = 8
MIN_COMMON_WORDS = 1 << 16
MAX_COMMON_WORDS = 1 << 21

_RARE_WORD_FLAG = np.uint64(1 << 63)


class Pairs(NamedTuple):
    """Sorted distinct bigrams of a batch of texts. `rows` holds the row index of each occurrence."""

    context: np.ndarray
    word: np.ndarray
    count: np.ndarray
    rows: np.ndarray


@dataclass(frozen=True)
class PairLayout:
    """Partitioning scheme for words and bigrams. `common` words are encoded by 1-based rank, others by hash."""

    shards: int
    common: np.ndarray

    def is_common(self, codes: np.ndarray) -> np.ndarray:
        """Return whether each code is the boundary or a common word."""
        return codes < _RARE_WORD_FLAG

    def owner(self, codes: np.ndarray) -> np.ndarray:
        """Return the shard that stores each word's totals."""
        return codes % self.shards

    def shard(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Return the shard of each bigram."""
        fallback_key = np.where(self.is_common(word), mix64(context << 32 | word), word)
        return self.owner(np.where(self.is_common(context), fallback_key, context))

    def pairs(self, texts: pa.Array) -> Pairs:
        """Count lowercased bigrams, including those with the boundary at the start and end of each text."""
        words = TokenizedTexts(texts, LOWER_CASE)
        hashes = words.hashes()
        rank = pd.Index(self.common).get_indexer(hashes) + 1
        codes = np.where(rank > 0, rank.view(np.uint64), hashes | _RARE_WORD_FLAG)
        vocabulary, tokens = factorize(
            np.insert(codes, words.first + words.counts, BOUNDARY)
        )
        rows = np.repeat(np.arange(len(texts)), words.counts + 1)
        word_bits = len(vocabulary).bit_length()
        row_bits = (len(texts) - 1).bit_length()
        keys = np.sort((np.roll(tokens, 1) << word_bits | tokens) << row_bits | rows)
        run_starts, counts = find_runs(keys >> row_bits)
        context, word = np.divmod(keys[run_starts] >> row_bits, 1 << word_bits)
        return Pairs(
            vocabulary[context], vocabulary[word], counts, keys & ((1 << row_bits) - 1)
        )


def plan_layout(texts: DataFrame, shard_bytes: int) -> PairLayout:
    """Build a layout with one shard per `shard_bytes` of text and a bounded list of common words.

    A word that is frequent in the corpus must be frequent in at least one block, so each block emits
    only its frequent words. The list affects only partitioning, never the counts themselves.
    """
    num_shards = max(MIN_SHARDS, -(-total_text_bytes(texts) // shard_bytes))
    top_k = min(max(4 * num_shards, MIN_COMMON_WORDS), MAX_COMMON_WORDS) - 1

    def count_frequent_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_coalesced_text_blocks(batches, parcels.BLOCK_BYTES):
            hashes, counts = np.unique(
                TokenizedTexts(block["text"], LOWER_CASE).hashes(), return_counts=True
            )
            is_frequent = counts > max(1, counts.sum() / (4 * top_k))
            yield pa.record_batch(
                {
                    "word": hashes[is_frequent].view(np.int64),
                    "count": counts[is_frequent],
                }
            )

    block_counts = texts.select("text").mapInArrow(
        count_frequent_words, "word bigint, count bigint"
    )
    word_counts = block_counts.groupBy("word").agg(F.sum("count").alias("count"))
    top_words = word_counts.orderBy(desc("count"), "word").limit(top_k)
    return PairLayout(
        num_shards, top_words.toArrow()["word"].to_numpy().view(np.uint64)
    )

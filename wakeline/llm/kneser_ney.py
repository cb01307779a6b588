"""An interpolated modified Kneser-Ney trigram model (Chen and Goodman, 1998).

Each frequent word has its own token. Any other word maps to a word-shape token, whose probability is
split evenly among the rare words with that shape. A word is unknown, and gets only the uniform floor
probability, if its shape was not seen in training or it occurs for the third or later time in a row.
The repetition rule keeps degenerate, repetitive text from getting a low perplexity.

Counts are sharded by the trigram's middle word, which colocates the counts needed to compute its
probability. Texts are scored by joining their trigrams with those shards.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit

from wakeline.llm import parcels
from wakeline.llm.arrays import factorize, lookup_sorted, find_runs, sum_by_index
from wakeline.llm.documents import (
    checkpoint_to_storage,
    select_keyed_texts,
    total_text_bytes,
)
from wakeline.llm.parcels import ShardInput, Parcel
from wakeline.llm.words import CASE_SENSITIVE, TokenizedTexts, iter_text_blocks

SHARDS = 16
TEXT_BYTES_PER_TASK = 16 << 20
UNKNOWN, BOUNDARY = 0, 1
MIN_WORD_COUNT = 3
# Discounts for counts of 0, 1, 2 and 3+, used when there is too little data to estimate them.
FALLBACK_DISCOUNTS = np.array([0.0, 0.5, 1.0, 1.5])

# A trigram is packed into one integer as three 16-bit tokens, from high to low: middle, first, last.
_TOKEN_MASK = 0xFFFF
_NUM_WORD_SHAPES = 8 * 8 * 8 * 4


def _byte_class(byte: int) -> int:
    char = chr(byte)
    checks = (byte > 127, char.islower(), char.isupper(), char.isdigit())
    return (*checks, char in ".!?", char in ",;:", char in "\"'()-", True).index(True)


_BYTE_CLASSES = np.array([_byte_class(byte) for byte in range(256)], np.uint16)


@dataclass(frozen=True)
class Vocabulary:
    """Word hashes and shapes for token IDs 2 and up, and each token's spelling cost in nats."""

    keys: np.ndarray
    spelling_cost: np.ndarray

    def trigrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the packed trigram ending at each word or end-of-text token, and its row index."""
        words = TokenizedTexts(texts, CASE_SENSITIVE)
        hashes = words.hashes()
        vocab_index = pd.Index(self.keys)
        key_indices = vocab_index.get_indexer(hashes)
        rare_indices = np.flatnonzero(key_indices < 0)
        key_indices[rare_indices] = vocab_index.get_indexer(
            _compute_word_shapes(words, rare_indices)
        )
        tokens = np.where(
            (key_indices < 0) | _is_stuck(words, hashes), UNKNOWN, key_indices + 2
        ).astype(np.uint64)
        last = np.insert(tokens, words.first + words.counts, BOUNDARY)
        middle, first = np.roll(last, 1), np.roll(last, 2)
        first[middle == BOUNDARY] = BOUNDARY
        row_indices = np.repeat(
            np.arange(len(texts), dtype=np.uint16), words.counts + 1
        )
        return middle << 32 | first << 16 | last, row_indices


@dataclass(frozen=True)
class SmoothingParams:
    """Parameters shared by all shards: trigram and bigram discounts, and unigram probabilities."""

    trigram_discounts: np.ndarray
    bigram_discounts: np.ndarray
    unigrams: np.ndarray


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained model, with each shard's parcel of trigram `counts` and fraction of all tokens (`shares`)."""

    vocabulary: Vocabulary
    smoothing: SmoothingParams
    counts: DataFrame
    shares: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Compute `n_texts`, `n_tokens` and `log_perplexity` (in nats) for each `id_key`.

        `n_tokens` counts words and end-of-text tokens. Null text is treated as empty, and rows with the
        same ID are scored together.
        """
        texts = select_keyed_texts(docs)
        num_tasks = total_text_bytes(texts) / TEXT_BYTES_PER_TASK
        num_salts = lit([1 + int(num_tasks * share) for share in self.shares])[
            col("shard")
        ]
        postings = parcels.map_text_blocks(
            texts, SHARDS, partial(_emit_postings, self.vocabulary)
        )
        score_fn = partial(_score_shard, self.smoothing, self.vocabulary.spelling_cost)
        schema = "id_key bigint, n_texts bigint, n_tokens bigint, cost double"
        partial_scores = parcels.reduce_to_rows(
            parcels.salt_for_join(self.counts, postings, num_salts), score_fn, schema
        )
        return partial_scores.groupBy("id_key").agg(
            F.sum("n_texts").alias("n_texts"),
            F.sum("n_tokens").alias("n_tokens"),
            F.round(F.sum("cost") / F.sum("n_tokens"), 9).alias("log_perplexity"),
        )


def train_kneser_ney(docs: DataFrame, max_words: int = 16_000) -> KneserNeyModel:
    """Train a trigram model on all documents.

    The `max_words` most frequent words that occur at least three times get their own tokens. An empty
    corpus yields a uniform distribution over tokens.
    """
    if max_words + _NUM_WORD_SHAPES + 2 > _TOKEN_MASK:
        raise ValueError(
            f"max_words must be at most {_TOKEN_MASK - _NUM_WORD_SHAPES - 2}"
        )
    texts = select_keyed_texts(docs)
    vocabulary = _build_vocabulary(texts, max_words)
    partial_counts = parcels.map_text_blocks(
        texts, SHARDS, partial(_emit_trigram_counts, vocabulary)
    )
    merged_counts = checkpoint_to_storage(
        parcels.shuffle_and_reduce(partial_counts, SHARDS, _merge_counts), "trigrams"
    )

    trigram_spectrum, bigram_spectrum = np.zeros((2, 6), np.int64)
    continuation_counts = np.zeros(len(vocabulary.spelling_cost), np.int64)
    shard_sizes = np.ones(SHARDS)
    for summary in ShardInput(
        parcels.filter_by_kind(merged_counts, "summary").toArrow()
    ).each("summary"):
        trigram_spectrum += summary.trigram_spectrum
        bigram_spectrum += summary.bigram_spectrum
        continuation_counts[: len(summary.followed)] += summary.followed
        shard_sizes += summary.sizes
    seen_tokens = np.flatnonzero(continuation_counts).astype(np.uint64)
    unigram_level = _NgramLevel(
        seen_tokens,
        continuation_counts[seen_tokens],
        discounts(_count_of_counts(continuation_counts[seen_tokens])),
    )
    unigram_probs = unigram_level.interpolate(
        np.arange(len(continuation_counts), dtype=np.uint64),
        1 / len(continuation_counts),
    )
    smoothing = SmoothingParams(
        discounts(trigram_spectrum), discounts(bigram_spectrum), unigram_probs
    )
    return KneserNeyModel(
        vocabulary,
        smoothing,
        parcels.filter_by_kind(merged_counts, "counts"),
        shard_sizes / shard_sizes.sum(),
    )


def discounts(spectrum: np.ndarray) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from the frequency spectrum (count of counts)."""
    if not spectrum[1:5].all():
        return FALLBACK_DISCOUNTS
    scale = spectrum[1] / (spectrum[1] + 2 * spectrum[2])
    estimates = [
        count - (count + 1) * scale * spectrum[count + 1] / spectrum[count]
        for count in (1, 2, 3)
    ]
    return np.array([0.0, *estimates]) if min(estimates) > 0 else FALLBACK_DISCOUNTS


class _NgramLevel:
    """One order of the model, built from sorted n-grams whose low 16 bits hold the predicted token."""

    def __init__(
        self, ngrams: np.ndarray, counts: np.ndarray, discount_by_count: np.ndarray
    ):
        run_starts, run_lengths = find_runs(ngrams >> 16)
        discount = discount_by_count[np.minimum(counts, 3)]
        context_totals = np.add.reduceat(counts, run_starts)
        self._grams = ngrams
        self._contexts = ngrams[run_starts] >> 16
        # The appended entries are defaults for unseen n-grams and contexts (lookup index -1).
        self._own = np.append(
            (counts - discount) / np.repeat(context_totals, run_lengths), 0.0
        )
        self._backoff = np.append(
            np.add.reduceat(discount, run_starts) / context_totals, 1.0
        )

    def interpolate(
        self, ngrams: np.ndarray, lower_order_probs: np.ndarray | float
    ) -> np.ndarray:
        """Return the probability of each n-gram's last token, interpolated with the next lower order."""
        return (
            self._own[lookup_sorted(self._grams, ngrams)]
            + self._backoff[lookup_sorted(self._contexts, ngrams >> 16)]
            * lower_order_probs
        )


def _compute_word_shapes(words: TokenizedTexts, word_indices: np.ndarray) -> np.ndarray:
    """Encode each selected word's shape: the classes of its first and last two bytes, and its length bucket."""
    start = words.start[word_indices]
    end = words.end[word_indices]
    first, second_last, last = (
        _BYTE_CLASSES[words.codes[offset]]
        for offset in (start, np.maximum(end - 2, start), end - 1)
    )
    length_bucket = np.searchsorted([3, 12, 30], end - start)
    return (((first * 8 + second_last) * 8 + last) * 4 + length_bucket).astype(
        np.uint64
    )


def _is_stuck(words: TokenizedTexts, hashes: np.ndarray) -> np.ndarray:
    is_repeated = np.zeros(len(hashes), bool)
    is_repeated[2:] = (
        (hashes[2:] == hashes[1:-1])
        & (hashes[2:] == hashes[:-2])
        & (words.text_of[2:] == words.text_of[:-2])
    )
    return is_repeated


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, parcels.BLOCK_BYTES):
        words = TokenizedTexts(block["text"], CASE_SENSITIVE)
        hashes, first_indices, counts = np.unique(
            words.hashes(), return_index=True, return_counts=True
        )
        shapes = _compute_word_shapes(words, first_indices).view(np.int64)
        yield pa.record_batch(
            {"word": hashes.view(np.int64), "shape": shapes, "count": counts}
        )


def _build_vocabulary(texts: DataFrame, max_words: int) -> Vocabulary:
    partial_counts = texts.select("text").mapInArrow(
        _count_words, "word bigint, shape bigint, count bigint"
    )
    word_counts = checkpoint_to_storage(
        partial_counts.groupBy("word", "shape").agg(F.sum("count").alias("count")),
        "words",
    )
    frequent_words = (
        word_counts.where(col("count") >= MIN_WORD_COUNT)
        .orderBy(desc("count"), "word")
        .limit(max_words)
    )
    rare_words = word_counts.join(broadcast(frequent_words), "word", "left_anti")
    key_counts = frequent_words.selectExpr("word AS key", "count").union(
        rare_words.select("shape", "count")
    )
    tokens = (
        key_counts.groupBy("key")
        .agg(F.sum("count").alias("count"), F.count("*").alias("spellings"))
        .toArrow()
    )
    tokens = tokens.sort_by([("count", "descending"), ("key", "ascending")])
    num_spellings = tokens["spellings"].to_numpy()
    spelling_cost = np.log(
        np.concatenate(([num_spellings.max(initial=1), 1], num_spellings))
    )
    return Vocabulary(tokens["key"].to_numpy().view(np.uint64), spelling_cost)


def _emit_trigram_counts(
    vocabulary: Vocabulary, block: pa.RecordBatch
) -> Iterator[Parcel]:
    trigrams, counts = np.unique(
        vocabulary.trigrams(block["text"])[0], return_counts=True
    )
    is_known = np.all(
        [trigrams >> shift & _TOKEN_MASK != UNKNOWN for shift in (0, 16, 32)], axis=0
    )
    return parcels.partition_by_shard(
        "counts",
        (trigrams[is_known] >> 32) % SHARDS,
        trigram=trigrams[is_known],
        count=counts[is_known],
    )


def _merge_counts(inbox: ShardInput) -> Iterator[Parcel]:
    partial_counts = inbox.merged("counts")
    trigrams, inverse_indices = np.unique(partial_counts.trigram, return_inverse=True)
    counts = sum_by_index(inverse_indices, partial_counts.count, len(trigrams))
    bigrams, continuation_counts = np.unique(
        _trigrams_to_bigrams(trigrams), return_counts=True
    )
    yield parcels.make_parcel("counts", inbox.shard, trigram=trigrams, count=counts)
    yield parcels.make_parcel(
        "summary",
        inbox.shard,
        trigram_spectrum=_count_of_counts(counts),
        bigram_spectrum=_count_of_counts(continuation_counts),
        sizes=(np.arange(SHARDS) == inbox.shard) * counts.sum(),
        followed=np.bincount((bigrams & _TOKEN_MASK).view(np.int64)),
    )


def _trigrams_to_bigrams(trigrams: np.ndarray) -> np.ndarray:
    return trigrams >> 32 << 16 | trigrams & _TOKEN_MASK


def _count_of_counts(counts: np.ndarray) -> np.ndarray:
    return np.bincount(np.minimum(counts, 5), minlength=6)


def _emit_postings(vocabulary: Vocabulary, block: pa.RecordBatch) -> Iterator[Parcel]:
    trigrams, row_indices = vocabulary.trigrams(block["text"])
    postings = np.sort(trigrams << 16 | row_indices)
    return parcels.partition_by_shard(
        "postings",
        (postings >> 48) % SHARDS,
        context=postings >> 32,
        token=postings >> 16 & _TOKEN_MASK,
        id_key=block["id_key"].to_numpy()[postings.astype(np.uint16)],
    )


def _score_shard(
    smoothing: SmoothingParams, spelling_cost: np.ndarray, inbox: ShardInput
) -> Iterator[pa.RecordBatch]:
    shard_counts = inbox.merged("counts")
    trigrams, counts = (
        (shard_counts.trigram, shard_counts.count)
        if shard_counts
        else (np.empty(0, np.uint64), np.empty(0, np.int64))
    )
    trigram_level = _NgramLevel(trigrams, counts, smoothing.trigram_discounts)
    bigram_level = _NgramLevel(
        *np.unique(_trigrams_to_bigrams(trigrams), return_counts=True),
        smoothing.bigram_discounts,
    )
    for postings in inbox.each("postings"):
        run_starts, run_lengths = find_runs(postings.context, postings.token)
        tokens = postings.token[run_starts]
        query_trigrams = postings.context[run_starts] << 16 | tokens
        probs = trigram_level.interpolate(
            query_trigrams,
            bigram_level.interpolate(
                _trigrams_to_bigrams(query_trigrams), smoothing.unigrams[tokens]
            ),
        )
        costs = np.repeat(spelling_cost[tokens] - np.log(probs), run_lengths)
        id_keys, doc_indices = factorize(postings.id_key)
        yield pa.record_batch(
            {
                "id_key": id_keys,
                "n_texts": sum_by_index(
                    doc_indices[postings.token == BOUNDARY], 1, len(id_keys)
                ),
                "n_tokens": np.bincount(doc_indices),
                "cost": np.bincount(doc_indices, costs),
            }
        )

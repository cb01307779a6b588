"""Shingle set sketches: circulant MinHash LSH bands generate candidates and parity bitmaps prune them."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from wakeline.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    mix64,
    lengths_to_offsets,
    release_freed_memory,
    run_start_mask,
)
from wakeline.llm.words import LOWER_CASE, TokenizedTexts, iter_text_blocks

SKETCH_SCHEMA = "digest binary, n_shingles bigint, bands array<bigint>, bitmap binary"
BITMAP_BITS_PER_SHINGLE = 4

# The multipliers of the 32-bit MurmurHash3 finaliser.
_MULTIPLIERS = np.uint32(0x85EBCA6B), np.uint32(0xC2B2AE35)


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling and LSH settings. Two texts match if their Jaccard similarity is at least `percent`%.

    A pair with Jaccard similarity s misses every band with probability (1 - s^rows)^bands: with the
    defaults, 5e-6 at 0.8 and 7e-14 at 0.9.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    rows: int = 6

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the exact set of word shingles, after lower-casing A-Z and splitting on ASCII whitespace.

        A text with fewer than `shingle_words` words forms a single shingle.
        """
        words = text.lower().split()
        return set(
            zip(
                *(words[shift:] for shift in range(min(self.shingle_words, len(words))))
            )
        )

    def holds(self, left: set, right: set) -> bool:
        """Return whether two exact shingle sets meet the Jaccard threshold."""
        return self.allows(
            len(left) + len(right), len(left) + len(right) - 2 * len(left & right)
        )

    def allows(
        self, total_size: np.ndarray | int, diff_size: np.ndarray | int
    ) -> np.ndarray | bool:
        """Check the Jaccard threshold from two sets' summed sizes and their symmetric difference size."""
        return 100 * (total_size - diff_size) >= self.percent * (total_size + diff_size)


def circulant_minhash(
    shingles: np.ndarray, offsets: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Compute MinHash signatures, one column per set, for 32-bit shingle sets starting at `offsets`.

    An initial permutation of the 32-bit integers shuffles the shingles. A second one, circularly shifted
    by one more position for each hash, produces all the minima (Li and Li, "C-MinHash", 2022).
    """
    shuffled = _permute(shingles ^ np.uint32(GOLDEN_RATIO_64 >> 32), _MULTIPLIERS[::-1])
    shifts = range(1, num_hashes + 1)
    return np.stack(
        [
            np.minimum.reduceat(_permute(shuffled - shift, _MULTIPLIERS), offsets)
            for shift in shifts
        ]
    )


def parity_bitmap(shingles: np.ndarray) -> bytes:
    """Build a bitmap of power-of-two width in which each shingle toggles one bit.

    Shared shingles cancel out, so the Hamming distance between two bitmaps of equal width is a lower
    bound on the size of their sets' symmetric difference (Sandes et al., "Bitmap Filter", 2020).
    """
    num_bits = max(64, 1 << (BITMAP_BITS_PER_SHINGLE * len(shingles)).bit_length())
    flip_counts = np.bincount(
        (shingles & (num_bits - 1)).view(np.int64), minlength=num_bits
    )
    return np.packbits(flip_counts.astype(np.uint8) & 1).tobytes()


def fold_bitmap(bitmap: bytes, num_bytes: int) -> np.ndarray:
    """XOR-fold a bitmap into the same set's bitmap of width `num_bytes`, returned as 64-bit integers."""
    return np.bitwise_xor.reduce(
        np.frombuffer(bitmap, np.uint64).reshape(-1, num_bytes // 8)
    )


def sketch_texts(
    likeness: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace `text` with the `SKETCH_SCHEMA` columns, dropping rows that have no words.

    Texts with the same word sequence get the same `digest`.
    """
    release_freed_memory()
    for block in iter_text_blocks(batches, max_bytes=1 << 19):
        words = TokenizedTexts(block["text"], LOWER_CASE)
        non_empty = np.flatnonzero(words.counts)
        if not len(non_empty):
            continue
        starts, counts = words.first[non_empty], words.counts[non_empty]
        ngrams = words.grams(likeness.shingle_words)
        ends = starts + np.maximum(counts - likeness.shingle_words + 1, 1)
        sorted_shingles = (
            np.sort(ngrams[start:end]) for start, end in zip(starts, ends)
        )
        shingle_sets = [
            shingles[run_start_mask(shingles)] for shingles in sorted_shingles
        ]
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        signatures = circulant_minhash(
            (np.concatenate(shingle_sets) >> 32).astype(np.uint32),
            lengths_to_offsets(sizes)[:-1],
            likeness.bands * likeness.rows,
        )
        passthrough = block.drop_columns("text").take(non_empty)
        yield pa.record_batch(
            {
                **dict(zip(passthrough.column_names, passthrough.columns)),
                "digest": pa.array(
                    map(xxhash.xxh3_128_digest, words.phrases(starts, counts)),
                    pa.binary(),
                ),
                "n_shingles": sizes,
                "bands": to_list_array(
                    _compute_band_keys(signatures, likeness.bands),
                    np.full(len(shingle_sets), likeness.bands),
                ),
                "bitmap": pa.array(map(parity_bitmap, shingle_sets), pa.binary()),
            }
        )


def _permute(values: np.ndarray, multipliers: tuple[np.uint32, ...]) -> np.ndarray:
    """Apply a permutation of the 32-bit integers in place."""
    for multiplier in multipliers:
        values ^= values >> 15
        values *= multiplier
    return values


def _compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    keys = np.arange(num_bands, dtype=np.uint64)[:, None] * GOLDEN_RATIO_64
    for row in signatures.reshape(-1, num_bands, signatures.shape[1]):
        keys = mix64(keys + row)
    return keys.T.ravel().view(np.int64)

"""Vectorised tokenization of text batches, without creating a Python object per word."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wakeline.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

SPACE = 0x20
BLANKS = b" \t\n\v\f\r"
MAX_BLOCK_ROWS = 4096

_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_PADDING = b" " * 8


def _spelling(separators: Iterable[int], lower_case: bool) -> bytes:
    table = bytearray(range(256)).lower() if lower_case else bytearray(range(256))
    for byte in separators:
        table[byte] = SPACE
    return bytes(table)


# Tokenization modes, as byte translation tables that map every separator to a space.
CASE_SENSITIVE = _spelling(BLANKS, lower_case=False)
LOWER_CASE = _spelling(BLANKS, lower_case=True)
WITHOUT_PUNCTUATION = _spelling(
    (b for b in range(128) if not chr(b).isalnum()), lower_case=True
)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Yield blocks with at most `max_bytes` of `text`. An oversized text is yielded whole in its own block."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())
        start_row = 0
        while start_row < batch.num_rows:
            rows_within_limit = (
                np.searchsorted(offsets, offsets[start_row] + max_bytes, side="right")
                - 1
                - start_row
            )
            block_rows = min(max(rows_within_limit, 1), MAX_BLOCK_ROWS)
            yield batch.slice(start_row, block_rows)
            start_row += block_rows


def iter_coalesced_text_blocks(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the blocks that `iter_text_blocks` would produce if all rows were in a single batch."""
    pending = []
    for batch in filter(len, batches):
        *full_blocks, last_block = iter_text_blocks(
            [pa.concat_batches([*pending, batch])], max_bytes
        )
        yield from full_blocks
        pending = [last_block]
    yield from pending


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text."""
    return texts.cast(pa.large_binary()).to_pylist()


class TokenizedTexts:
    """Word offsets for a batch of texts, with words indexed consecutively across the batch.

    Word `i` is `data[start[i]:end[i]]` and belongs to text `text_of[i]`. Text `t` has `counts[t]`
    words, starting at word index `first[t]` and byte offset `text_start[t]`.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes):
        encoded_texts = to_utf8_bytes(texts)
        self.data = b" ".join([b"", *encoded_texts, _PADDING]).translate(
            translation_table
        )
        in_word = self.codes != SPACE
        word_boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.start = word_boundaries[0::2].copy()
        self.end = word_boundaries[1::2].copy()
        self.text_start = (
            lengths_to_offsets([len(text) + 1 for text in encoded_texts]) + 1
        )
        word_offsets = np.searchsorted(self.start, self.text_start)
        self.first = word_offsets[:-1]
        self.counts = np.diff(word_offsets)
        self.text_of = np.repeat(
            np.arange(len(encoded_texts), dtype=np.int32), self.counts
        )

    @property
    def codes(self) -> np.ndarray:
        """A `uint8` array view of `data`."""
        return np.frombuffer(self.data, np.uint8)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.end - self.start
        hashes = mix64(uint64_view[self.start] & _BYTE_MASKS[np.minimum(lengths, 8)])
        hashes += lengths.view(np.uint64) * GOLDEN_RATIO_64
        long_word_ids = np.flatnonzero(lengths > 8)
        extra_chunk_counts = (lengths[long_word_ids] - 1) // 8
        word_ids = np.repeat(long_word_ids, extra_chunk_counts)
        offsets = 8 * concat_ranges(1, extra_chunk_counts)
        chunks = (
            uint64_view[self.start[word_ids] + offsets]
            & _BYTE_MASKS[np.minimum(lengths[word_ids] - offsets, 8)]
        )
        np.add.at(
            hashes, word_ids, mix64(chunks + offsets.view(np.uint64) * GOLDEN_RATIO_64)
        )
        return mix64(hashes)

    def grams(self, n: int) -> np.ndarray:
        """Return a hash of the n-gram starting at each word, truncated at the end of its text."""
        positions = np.arange(len(self.start)) + (n - 1) * self.text_of.astype(np.int64)
        num_positions = len(self.start) + (n - 1) * len(self.counts)
        padded_hashes = np.zeros(num_positions + n - 1, np.uint64)
        padded_hashes[positions] = self.hashes()
        ngram_hashes = padded_hashes[:num_positions].copy()
        for shift in range(1, n):
            ngram_hashes *= GOLDEN_RATIO_64
            ngram_hashes += padded_hashes[shift : shift + num_positions]
        return mix64(ngram_hashes[positions])

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of every window of `size` words that fits within a single text."""
        return concat_ranges(self.first, np.maximum(self.counts - size + 1, 0))

    def phrases(self, starts: np.ndarray, sizes: np.ndarray | int) -> Iterator[bytes]:
        """Iterate over the phrases of `sizes` words (at least one) at `starts`, joined by single spaces."""
        if not len(starts):
            return iter(())
        keep_mask = self.codes != SPACE
        keep_mask[self.end] = True
        compacted = self.codes[keep_mask].tobytes()
        offsets = lengths_to_offsets(self.end - self.start + 1)
        slices = map(
            slice, offsets[starts].tolist(), (offsets[starts + sizes] - 1).tolist()
        )
        return map(compacted.__getitem__, slices)

"""Passage-level deduplication: remove passages that already occur earlier in the corpus.

Most word windows occur only once, and grouping all of them would be the pipeline's largest shuffle.
A count-min sketch (Cormode and Muthukrishnan, 2005) therefore selects candidate duplicates first. It
can only overestimate, so there are no false negatives. Only the candidates are then grouped by content.

A sketch wide enough for a large corpus does not fit on one machine, so it is hash-partitioned into
slices whose number scales with the corpus. Each text block emits a sparse sketch with a four-byte key
per distinct window. Each slice merges its input and emits the windows whose counters all reach two.
"""

from collections.abc import Iterator
from functools import partial
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from wakeline.llm import parcels
from wakeline.llm.arrays import to_list_array, mix64, run_start_mask, find_runs
from wakeline.llm.documents import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    checkpoint_to_storage,
    select_keyed_texts,
    total_text_bytes,
)
from wakeline.llm.parcels import ShardInput, Parcel
from wakeline.llm.words import (
    CASE_SENSITIVE,
    TokenizedTexts,
    to_utf8_bytes,
    iter_text_blocks,
)

SKETCH_DEPTH = 3
MIN_SLICES = 8


class CountMinSketch:
    """Count-min sketch whose counters saturate at two, which is enough to detect duplicates."""

    def __init__(self, width: int, depth: int = SKETCH_DEPTH):
        self._bits = min(max(width - 1, 1).bit_length(), 32)
        self._multipliers = (
            mix64(np.arange(1, depth + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        self._counters = np.zeros((depth, 1 << self._bits), np.uint8)

    def merge(self, keys: np.ndarray, count: int) -> None:
        """Merge a sparse sketch of 32-bit keys that each occurred `count` times."""
        for row, cells in self._cells(keys):
            unique_cells, hits = np.unique(cells, return_counts=True)
            row[unique_cells] = np.minimum(row[unique_cells] + count * hits, 2)

    def estimate(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's estimated count, capped at two. Collisions can only raise the estimate."""
        return np.minimum.reduce([row[cells] for row, cells in self._cells(keys)])

    def _cells(self, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for row, multiplier in zip(self._counters, self._multipliers):
            yield row, keys * multiplier >> (32 - self._bits)


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, slice_bytes: int = 16 << 20
) -> DataFrame:
    """Remove every word covered by a `window`-word sequence that also occurs earlier in the corpus.

    Words are split on ASCII whitespace and compared verbatim using a 128-bit digest of the window.
    "Earlier" means a smaller `doc_id`, or an earlier position in the same document. All windows are
    evaluated against the original input. Each sketch slice is about `slice_bytes` counters wide and
    covers that many bytes of text.

    Returns `doc_id`, `n_words`, `n_removed` and the remaining `text`. A word is removed together with
    its trailing whitespace; everything else is preserved. Null text is treated as empty. Null ids sort
    first, and different texts with the same id are ordered by hash. Duplicate rows are counted once
    and produce identical results.
    """
    texts = select_keyed_texts(docs)
    total_bytes = total_text_bytes(texts)
    slices = max(MIN_SLICES, -(-total_bytes // slice_bytes))

    sketches = parcels.map_text_blocks(
        texts, slices, partial(_sketch_block, window, slices)
    )
    candidates = _group_starts_by_document(
        parcels.shuffle_and_reduce(
            sketches,
            slices,
            partial(_find_candidate_repeats, total_bytes // slices, slices),
        )
    )

    candidate_texts = (
        texts.select(*ROW_KEY, "text").join(candidates, ROW_KEY).dropDuplicates(ROW_KEY)
    )
    digests = parcels.map_text_blocks(
        candidate_texts,
        slices,
        partial(_hash_candidate_windows, window, slices),
        "starts",
    )
    duplicates = _group_starts_by_document(
        parcels.shuffle_and_reduce(
            digests, slices, partial(_find_duplicate_windows, slices)
        )
    )

    marked_texts = texts.join(duplicates, ROW_KEY, "left").select(
        "doc_id", "text", "starts"
    )
    return marked_texts.mapInArrow(
        partial(_remove_marked_windows, window),
        "doc_id bigint, n_words bigint, n_removed bigint, text string",
    )


def _sketch_block(window: int, slices: int, block: pa.RecordBatch) -> Iterator[Parcel]:
    """Emit each distinct window to its slice once. Windows repeated within the block need no estimate."""
    words = TokenizedTexts(block["text"], CASE_SENSITIVE)
    starts = words.window_starts(window)
    hashes = words.grams(window)[starts]
    distinct_hashes, inverse, counts = np.unique(
        hashes, return_inverse=True, return_counts=True
    )
    repeated_hashes = distinct_hashes[counts > 1]
    is_singleton = counts[inverse] == 1
    yield from parcels.partition_by_shard(
        "twice", (repeated_hashes >> 32) % slices, key=repeated_hashes.astype(np.uint32)
    )
    singletons, locations = hashes[is_singleton], vars(
        _window_locations(block, words, starts[is_singleton])
    )
    yield from parcels.partition_by_shard(
        "once",
        (singletons >> 32) % slices,
        key=singletons.astype(np.uint32),
        **locations,
    )
    yield from _emit_locations(
        slices, _window_locations(block, words, starts[~is_singleton])
    )


def _find_candidate_repeats(
    width: int, slices: int, inbox: ShardInput
) -> Iterator[Parcel]:
    yield from inbox.unopened("found")
    sketch = CountMinSketch(width)
    for kind, count in (("once", 1), ("twice", 2)):
        for part in inbox.each(kind):
            sketch.merge(part.key, count)
    if candidates := parcels.concat_parts(
        _select_locations(part, sketch.estimate(part.key) > 1)
        for part in inbox.each("once")
    ):
        yield from _emit_locations(slices, candidates)


def _hash_candidate_windows(
    window: int, slices: int, block: pa.RecordBatch
) -> Iterator[Parcel]:
    """Partition each candidate's first occurrence in the block by digest and emit the rest as duplicates."""
    words = TokenizedTexts(block["text"], CASE_SENSITIVE)
    starts = np.flatnonzero(_window_start_mask(block, words))
    digests = np.fromiter(
        map(xxhash.xxh3_128_digest, words.phrases(starts, window)), "S16", len(starts)
    )
    high, low = digests.view(np.uint64).reshape(-1, 2).T
    order = np.lexsort((low, high))
    is_first = np.empty(len(starts), bool)
    is_first[order] = run_start_mask(high[order], low[order])
    locations = vars(_window_locations(block, words, starts[is_first]))
    yield from parcels.partition_by_shard(
        "digests",
        high[is_first] % slices,
        high=high[is_first],
        low=low[is_first],
        **locations,
    )
    yield from _emit_locations(
        slices, _window_locations(block, words, starts[~is_first])
    )


def _find_duplicate_windows(slices: int, inbox: ShardInput) -> Iterator[Parcel]:
    yield from inbox.unopened("found")
    if windows := inbox.merged("digests"):
        order = np.lexsort(
            (windows.start, windows.text_key, windows.id_key, windows.low, windows.high)
        )
        yield from _emit_locations(
            slices,
            _select_locations(
                windows,
                np.sort(
                    order[~run_start_mask(windows.high[order], windows.low[order])]
                ),
            ),
        )


def _group_starts_by_document(locations_df: DataFrame) -> DataFrame:
    """Group window locations by document, returning each row key with its `starts` array."""

    def collect_starts(inbox: ShardInput) -> Iterator[pa.RecordBatch]:
        locations = inbox.merged("found")
        locations = _select_locations(
            locations, np.lexsort((locations.text_key, locations.id_key))
        )
        run_starts, run_lengths = find_runs(locations.id_key, locations.text_key)
        keys = {name: getattr(locations, name)[run_starts] for name in ROW_KEY}
        yield pa.record_batch(
            {**keys, "starts": to_list_array(locations.start, run_lengths)}
        )

    return checkpoint_to_storage(
        parcels.reduce_to_rows(
            locations_df, collect_starts, f"{ROW_KEY_SCHEMA}, starts array<int>"
        ),
        "windows",
    )


def _remove_marked_windows(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        words = TokenizedTexts(block["text"], CASE_SENSITIVE)
        windows_started = np.cumsum(_window_start_mask(block, words))
        is_removed = (
            windows_started
            > np.concatenate((np.zeros(window, np.int64), windows_started))[
                : len(windows_started)
            ]
        )
        n_removed = np.bincount(words.text_of[is_removed], minlength=block.num_rows)
        texts = to_utf8_bytes(block["text"])
        for row in np.flatnonzero(n_removed):
            word_range = slice(words.first[row], words.first[row] + words.counts[row])
            lengths = np.diff(
                words.start[word_range] - words.text_start[row],
                prepend=0,
                append=len(texts[row]),
            )
            keep_mask = np.repeat(
                np.concatenate(([True], ~is_removed[word_range])), lengths
            )
            texts[row] = np.frombuffer(texts[row], np.uint8)[keep_mask].tobytes()
        cleaned_texts = pa.array(texts, pa.binary()).view(pa.string())
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_words": words.counts,
                "n_removed": n_removed,
                "text": cleaned_texts,
            }
        )


def _window_start_mask(block: pa.RecordBatch, words: TokenizedTexts) -> np.ndarray:
    """Return a boolean mask of the words whose positions are listed in the `starts` column."""
    counts = block["starts"].value_lengths().fill_null(0).to_numpy()
    mask = np.zeros(len(words.start), bool)
    mask[np.repeat(words.first, counts) + block["starts"].flatten().to_numpy()] = True
    return mask


def _window_locations(
    block: pa.RecordBatch, words: TokenizedTexts, starts: np.ndarray
) -> SimpleNamespace:
    """Return each window's row key and its `start` word offset within the document."""
    row_indices = words.text_of[starts]
    keys = {name: block[name].to_numpy()[row_indices] for name in ROW_KEY}
    return SimpleNamespace(
        **keys, start=(starts - words.first[row_indices]).astype(np.int32)
    )


def _select_locations(locations: SimpleNamespace, rows: np.ndarray) -> SimpleNamespace:
    return SimpleNamespace(
        **{name: getattr(locations, name)[rows] for name in (*ROW_KEY, "start")}
    )


def _emit_locations(slices: int, locations: SimpleNamespace) -> Iterator[Parcel]:
    """Partition window locations by document so that a frequent window does not cause shard skew."""
    return parcels.partition_by_shard(
        "found", parcels.get_document_shard(locations.id_key, slices), **vars(locations)
    )

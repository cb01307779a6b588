"""Benchmark contamination detection in training documents, using winnowing.

The fingerprint of a word window is the minimum hash of its k-grams (Schleimer et al.,
"Winnowing: Local Algorithms for Document Fingerprinting", 2003). Adjacent windows usually share a
fingerprint, so each text has few distinct ones. Identical windows always share one, so there are no
false negatives. Documents are joined to the benchmark on fingerprint, and each hit is then expanded
into its surrounding windows, which are verified by exact match.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    expr,
    flatten,
    inline,
    sort_array,
    split,
)

from wakeline.llm.arrays import to_list_array, release_freed_memory, find_runs
from wakeline.llm.documents import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    broadcast_if_small,
    checkpoint_to_storage,
    select_keyed_texts,
    text_or_empty,
    anti_join_on_row_key,
)
from wakeline.llm.words import WITHOUT_PUNCTUATION, TokenizedTexts, iter_text_blocks

# Size of the bitmap that prefilters fingerprints before the join. Saturation only affects performance.
FILTER_BITS = 1 << 26

_HIT_SCHEMA = "fingerprint bigint, size int, start int, phrase string"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Find the words in each document that match a window of a benchmark item (`item_id`, `text`).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each item
    is split into sliding windows of `window` words. A shorter item forms a single window, and an empty
    item has none.

    Returns `doc_id`, the row key, `n_words`, `hit_words` (0-based positions, ascending) and `item_ids`
    (sorted strings). Null text has no words. An item with a null ID contributes to `hit_words` but not
    to `item_ids`, and duplicate items count once. Every input row produces an output row, including
    duplicates and rows with a null ID.
    """
    items = benchmark.select(
        col("item_id").cast("string"), text_or_empty(benchmark).alias("text")
    )
    item_schema = "item_id string, fingerprint bigint, size int, phrase string"
    windows = checkpoint_to_storage(
        items.mapInArrow(
            partial(_extract_benchmark_windows, window, gram), item_schema
        ),
        "benchmark",
    )
    sizes = sorted(size for (size,) in windows.select("size").distinct().collect())
    scan_fn = partial(
        _scan_fingerprints, sizes, gram, _build_fingerprint_filter(windows)
    )
    scan_schema = f"doc_id bigint, {ROW_KEY_SCHEMA}, n_words bigint, hits array<struct<{_HIT_SCHEMA}>>"
    scanned_docs = checkpoint_to_storage(
        select_keyed_texts(docs).mapInArrow(scan_fn, scan_schema), "fingerprints"
    )

    fingerprints = broadcast_if_small(windows.select("fingerprint", "size").distinct())
    hits = scanned_docs.select(*ROW_KEY, inline("hits")).join(
        fingerprints, fingerprints.columns, "left_semi"
    )
    matched_windows = _expand_hits(hits).join(
        windows.select("phrase", "item_id").distinct(), "phrase"
    )
    doc_matches = matched_windows.groupBy(*ROW_KEY).agg(
        sort_array(array_distinct(flatten(collect_set("covered")))).alias("hit_words"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    array_cols = [
        coalesce(name, array()).alias(name) for name in ("hit_words", "item_ids")
    ]
    return scanned_docs.join(doc_matches, ROW_KEY, "left").select(
        "doc_id", *ROW_KEY, "n_words", *array_cols
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop documents that contain a benchmark window, preserving all columns."""
    return anti_join_on_row_key(
        docs, find_contamination(docs, benchmark, window).filter("size(hit_words) > 0")
    )


def winnow(
    words: TokenizedTexts, window: int, gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word index and the fingerprint of every window."""
    gram = min(gram, window)
    hashes = words.grams(gram).view(np.int64)
    min_hashes = hashes.copy()
    for shift in range(1, window - gram + 1):
        np.minimum(min_hashes[:-shift], hashes[shift:], out=min_hashes[:-shift])
    starts = words.window_starts(window)
    return starts, min_hashes[starts]


def _extract_benchmark_windows(
    window: int, gram: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        words = TokenizedTexts(block["text"], WITHOUT_PUNCTUATION)
        item_window_sizes = np.minimum(words.counts, window)
        for size in np.unique(item_window_sizes[item_window_sizes > 0]).tolist():
            starts, fingerprints = winnow(words, size, gram)
            size_mask = item_window_sizes[words.text_of[starts]] == size
            yield pa.record_batch(
                {
                    "item_id": block["item_id"].take(words.text_of[starts[size_mask]]),
                    "fingerprint": fingerprints[size_mask],
                    "size": np.full(size_mask.sum(), size, np.int32),
                    "phrase": _to_string_array(words.phrases(starts[size_mask], size)),
                }
            )


def _build_fingerprint_filter(windows: DataFrame) -> Broadcast:
    """Build and broadcast a fixed-size bitmap with a bit set for every benchmark fingerprint."""
    bit_indices = windows.selectExpr(f"fingerprint & {FILTER_BITS - 1} AS bit")
    bits_by_cell = bit_indices.groupBy(expr("bit DIV 64").alias("cell"))
    cell_masks = bits_by_cell.agg(
        expr("bit_or(shiftleft(1L, CAST(bit % 64 AS int))) AS bits")
    ).toArrow()
    bitmap = np.zeros(FILTER_BITS // 64, np.int64)
    bitmap[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return windows.sparkSession.sparkContext.broadcast(bitmap)


def _scan_fingerprints(
    sizes: list[int], gram: int, bitmap: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each text's fingerprints that pass the bitmap filter, with the phrases their windows span."""
    release_freed_memory()
    for block in iter_text_blocks(batches):
        words = TokenizedTexts(block["text"], WITHOUT_PUNCTUATION)
        candidates = [np.empty((4, 0), np.int64)]
        for size in sizes:
            starts, fingerprints = winnow(words, size, gram)
            run_starts, run_lengths = find_runs(fingerprints, words.text_of[starts])
            bit_indices = fingerprints[run_starts] & (FILTER_BITS - 1)
            in_filter = (bitmap.value[bit_indices >> 6] >> (bit_indices & 63)) & 1 == 1
            run_starts = run_starts[in_filter]
            span_lengths = run_lengths[in_filter] + size - 1
            candidates.append(
                np.stack(
                    [
                        starts[run_starts],
                        span_lengths,
                        fingerprints[run_starts],
                        np.full(len(run_starts), size),
                    ]
                )
            )
        unsorted_hits = np.hstack(candidates)
        span_starts, span_lengths, hit_fingerprints, window_sizes = unsorted_hits[
            :, np.argsort(unsorted_hits[0])
        ]
        text_indices = words.text_of[span_starts]
        hits = pa.record_batch(
            {
                "fingerprint": hit_fingerprints,
                "size": window_sizes.astype(np.int32),
                "start": (span_starts - words.first[text_indices]).astype(np.int32),
                "phrase": _to_string_array(words.phrases(span_starts, span_lengths)),
            }
        )
        hits_per_text = to_list_array(
            hits.to_struct_array(), np.bincount(text_indices, minlength=block.num_rows)
        )
        with_word_counts = block.drop_columns("text").append_column(
            "n_words", pa.array(words.counts)
        )
        yield with_word_counts.append_column("hits", hits_per_text)


def _expand_hits(hits: DataFrame) -> DataFrame:
    """Expand hits into each document's distinct windows (`phrase`) and their word positions (`covered`)."""
    tokenized = hits.withColumn("words", split("phrase", " "))
    exploded = tokenized.withColumn(
        "shift", expr("explode(sequence(0, size(words) - size))")
    )
    windows = exploded.selectExpr(
        *ROW_KEY,
        "array_join(slice(words, shift + 1, size), ' ') AS phrase",
        "sequence(start + shift, start + shift + size - 1) AS covered",
    )
    return windows.groupBy(*ROW_KEY, "phrase").agg(
        array_distinct(flatten(collect_set("covered"))).alias("covered")
    )


def _to_string_array(phrases: Iterator[bytes]) -> pa.Array:
    return pa.array(list(phrases), pa.binary()).view(pa.string())

"""Column expressions for locating and replacing text spans. Offsets are zero-based, in code points."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    concat,
    decode,
    element_at,
    encode,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

CONTEXT_CHARS = 60

_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once however often `func` references it."""
    return transform(F.array(value), lambda x: func(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive scan of an array (e.g. running sum or maximum) in log n stride-doubling steps."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            acc,
            lambda value, i: when(
                i >= stride, combine(acc[i - stride], value)
            ).otherwise(value),
        )

    def scan_array(array: Column) -> Column:
        steps = sequence(lit(0), log2(greatest(size(array), lit(1))).cast("int"))
        return aggregate(steps, array, scan_step)

    return bind_once(values, scan_array)


def locate_matches(text: Column, pattern: str) -> Column:
    """Return leftmost non-overlapping matches with `start`, `end`, `value` and `before`/`after` context.

    Offsets are derived from the lengths of the matches and the gaps between them, so the text is
    scanned only twice regardless of the number of matches.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        segment_lengths = transform(
            matches, lambda value, i: length(gaps[i]) + length(value)
        )
        return transform(
            prefix_scan(segment_lengths, lambda left, right: left + right),
            lambda end, i: struct(
                (end - length(matches[i])).alias("start"),
                end.alias("end"),
                matches[i].alias("value"),
                F.right(gaps[i], lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    def matches_to_spans(matches: Column) -> Column:
        return bind_once(
            when(size(matches) > 0, split(text, pattern)),
            lambda gaps: build_spans(matches, gaps),
        )

    return bind_once(regexp_extract_all(text, lit(pattern), 0), matches_to_spans)


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span (`start`, `end`, `label`) in the text with its label. `spans` must be non-empty.

    Overlapping spans are merged and replaced with the label of the first.
    """

    def rebuild_text(utf32: Column, sorted_spans: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            part = substring(utf32, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(_BYTE_ORDER_MARK), part), "UTF-32")

        def render_segment(span: Column, i: Column) -> Column:
            prev_end = when(i > 0, max_ends[i - 1]).otherwise(0)
            return when(
                span.start >= prev_end,
                concat(slice_text(prev_end, span.start), span.label),
            )

        suffix = slice_text(element_at(max_ends, -1), (length(utf32) / 4).cast("int"))
        return concat(array_join(transform(sorted_spans, render_segment), ""), suffix)

    def replace_sorted_spans(sorted_spans: Column) -> Column:
        # UTF-32 uses four bytes per code point, so slicing does not need to scan from the start of the text.
        return bind_once(
            encode(text, "UTF-32"),
            lambda utf32: bind_once(
                prefix_scan(sorted_spans.end, greatest),
                lambda max_ends: rebuild_text(utf32, sorted_spans, max_ends),
            ),
        )

    return bind_once(sort_array(spans), replace_sorted_spans)

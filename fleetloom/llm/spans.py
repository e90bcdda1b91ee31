"""Column expressions for text spans (kind, start, exclusive end), with offsets in code points."""

import codecs
import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array of counts in O(n log n) by stride doubling."""

    def scan_step(totals: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            totals,
            lambda total, i: combine(
                total, F.coalesce(F.get(totals, i - stride), F.lit(0))
            ),
        )

    def scan(bound: Column) -> Column:
        steps = F.sequence(F.lit(0), F.log2(F.size(bound) + 1).cast("int"))
        return F.aggregate(steps, bound, scan_step)

    return let(values, scan)


def pattern_spans(
    text: Column,
    kind: str,
    pattern: str,
    predicate: Callable[[Column], Column] = F.isnotnull,
) -> Column:
    """Return the spans of the leftmost non-overlapping matches that satisfy ``predicate``.

    Spark returns matches without offsets, so these are computed as a prefix sum of the match and
    gap lengths. Texts without an accepted match skip that step.
    """

    def make_span(length: Column, end: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"), (end - length).alias("start"), end.alias("end")
        )

    def locate_matches(matches: Column) -> Column:
        lengths = F.zip_with(
            F.split(text, pattern),
            matches,
            lambda gap, match: F.length(gap) + match.size,
        )
        spans = F.zip_with(
            matches,
            _prefix_scan(lengths, operator.add),
            lambda match, end: F.when(match.accepted, make_span(match.size, end)),
        )
        any_accepted = F.exists(matches, lambda match: match.accepted)
        return F.when(any_accepted, F.filter(spans, lambda span: span.isNotNull()))

    match_info = F.transform(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda match: F.struct(
            F.length(match).alias("size"), predicate(match).alias("accepted")
        ),
    )
    return F.coalesce(let(match_info, locate_matches), F.array().cast(SPANS_SCHEMA))


def sort_spans(*span_arrays: Column) -> Column:
    """Concatenate span arrays and sort by start. The sort is stable, so ties keep input order."""
    return F.array_sort(
        F.concat(*span_arrays), lambda left, right: left.start - right.start
    )


def replace_spans(
    text: Column, spans: Column, marker: Callable[[Column], Column]
) -> Column:
    """Replace each span in ``text`` with ``marker(kind)``. Spans must be sorted by start.

    Overlapping spans are merged and use the first span's marker. Text without spans is unchanged.
    """

    def rebuild_text(bound: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            byte_slice = F.substring(bound.wide, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), byte_slice), "UTF-32")

        def build_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(bound.reached, i - 1), F.lit(0))
            segment = F.concat(slice_text(prev_end, span.start), marker(span.kind))
            return F.when(span.start >= prev_end, segment)

        suffix = slice_text(F.element_at(bound.reached, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

    # UTF-32 allows constant-time indexing; in UTF-8 every slice would scan from the start.
    utf32 = F.encode(text, "UTF-32")
    max_ends = _prefix_scan(spans.end, F.greatest)
    replaced = let(
        F.struct(utf32.alias("wide"), max_ends.alias("reached")), rebuild_text
    )
    return F.when(F.size(spans) > 0, replaced).otherwise(text)


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ","
    )

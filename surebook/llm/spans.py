"""Text span operations using only Spark built-ins. A span is a struct with ``start`` and an exclusive ``end``.

Spark resolves a string offset by scanning from the start of the string. These functions avoid doing that once per
span, so the cost stays close to linear in the text length, even with many spans.
"""

from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    zip_with,
)

from surebook.functions.arrays import evaluate_once, prefix_scan

CONTEXT_CHARACTERS = 40


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern``, which must not match the empty string.

    Each match is a span in code points with its ``value`` and its ``before`` and ``after`` context, truncated at the
    adjacent match or at ``CONTEXT_CHARACTERS``. Null text has no matches.
    """

    def build_spans(values: Column, gaps: Column) -> Column:
        ends = prefix_scan(
            transform(values, lambda value, i: length(gaps[i]) + length(value)), add
        )
        return transform(
            ends,
            lambda end, i: struct(
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                F.right(gaps[i], lit(CONTEXT_CHARACTERS)).alias("before"),
                F.left(gaps[i + 1], lit(CONTEXT_CHARACTERS)).alias("after"),
            ),
        )

    def build_spans_or_empty(values: Column) -> Column:
        spans = evaluate_once(
            split(text, pattern), lambda gaps: build_spans(values, gaps)
        )
        return when(size(values) > 0, spans).otherwise(array())

    return evaluate_once(
        regexp_extract_all(text, lit(pattern), 0), build_spans_or_empty
    )


def find_matches_with_context(text: Column, pattern: str) -> Column:
    """Like ``find_matches``, but ``before`` and ``after`` are not truncated at adjacent matches."""

    def concat_suffix(left: Column, right: Column) -> Column:
        return F.right(concat_ws("", left, right), lit(CONTEXT_CHARACTERS))

    def concat_prefix(left: Column, right: Column) -> Column:
        return F.left(concat_ws("", left, right), lit(CONTEXT_CHARACTERS))

    def extend_context(spans: Column) -> Column:
        leading = transform(
            spans,
            lambda span, i: concat_suffix(get(spans, i - 1)["value"], span["before"]),
        )
        trailing = transform(
            spans,
            lambda span, i: concat_prefix(span["after"], get(spans, i + 1)["value"]),
        )
        after_contexts = reverse(
            prefix_scan(reverse(trailing), lambda acc, x: concat_prefix(x, acc))
        )
        with_before = zip_with(
            spans,
            prefix_scan(leading, concat_suffix),
            lambda span, before: span.withField("before", before),
        )
        with_context = zip_with(
            with_before,
            after_contexts,
            lambda span, after: span.withField("after", after),
        )
        return when(size(spans) > 1, with_context).otherwise(spans)

    return evaluate_once(find_matches(text, pattern), extend_context)


def merge_spans(spans: Column) -> Column:
    """Sort spans and merge each overlapping group into its first span. ``start`` must be the first struct field."""

    def merge_sorted(ordered: Column, max_ends: Column) -> Column:
        boundaries = transform(
            ordered,
            lambda span, i: when((i == 0) | (span["start"] >= get(max_ends, i - 1)), i),
        )

        def merge_groups(first_indices: Column) -> Column:
            def merge_group(first_index: Column, group_index: Column) -> Column:
                last_index = (
                    coalesce(get(first_indices, group_index + 1), size(ordered)) - 1
                )
                return ordered[first_index].withField("end", max_ends[last_index])

            return transform(first_indices, merge_group)

        return evaluate_once(
            F.filter(boundaries, lambda i: i.isNotNull()), merge_groups
        )

    return evaluate_once(
        sort_array(spans),
        lambda ordered: evaluate_once(
            prefix_scan(ordered["end"], greatest),
            lambda max_ends: merge_sorted(ordered, max_ends),
        ),
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with its uppercased ``kind`` in square brackets. Returns null for null text."""

    def apply_masks(chars: Column, merged: Column) -> Column:
        def get_gap_before(i: Column, end: Column) -> Column:
            start = coalesce(get(merged, i - 1)["end"], lit(0))
            return array_join(F.slice(chars, start + 1, end - start), "")

        def mask_span(span: Column, i: Column) -> Column:
            return concat(
                get_gap_before(i, span["start"]),
                lit("["),
                upper(span["kind"]),
                lit("]"),
            )

        return concat(
            array_join(transform(merged, mask_span), ""),
            get_gap_before(size(merged), size(chars)),
        )

    def mask_if_needed(merged: Column) -> Column:
        return when(
            size(merged) > 0,
            evaluate_once(split(text, ""), lambda chars: apply_masks(chars, merged)),
        ).otherwise(text)

    return evaluate_once(merge_spans(spans), mask_if_needed)

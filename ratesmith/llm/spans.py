"""SQL expressions that find and replace text spans in near-linear time in the text length."""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    coalesce,
    concat,
    get,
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
    substr,
    transform,
    when,
)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. In a lambda, Spark would otherwise recompute it per element."""
    return transform(array(value), func)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array, such as its running sums or maxima.

    The stride doubles on each pass. Appending to an accumulator instead would copy the array for every element.
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc, lambda x, i: coalesce(combine(x, get(acc, i - stride)), x)
        )

    def run_scan(initial: Column) -> Column:
        passes = sequence(lit(0), log2(size(initial) + 1).cast("int"))
        return aggregate(
            transform(passes, lambda step: F.pow(2, step).cast("int")),
            initial,
            scan_step,
        )

    return bind_once(values, run_scan)


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping regex matches in a non-null text as an array of structs.

    ``start`` (inclusive) and ``end`` (exclusive) are zero-based code point offsets. ``value`` is the matched text.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        offset_deltas = transform(
            matches, lambda match, i: length(get(gaps, i)) + length(match)
        )
        return transform(
            prefix_scan(offset_deltas, add),
            lambda end, i: struct(
                (end - length(get(matches, i))).alias("start"),
                end.alias("end"),
                get(matches, i).alias("value"),
            ),
        )

    def build_spans_or_empty(matches: Column) -> Column:
        spans = bind_once(
            split(text, pattern, -1), lambda gaps: build_spans(matches, gaps)
        )
        return when(size(matches) > 0, spans).otherwise(array())

    return bind_once(regexp_extract_all(text, lit(pattern), 0), build_spans_or_empty)


def replace_spans(text: Column, spans: Column) -> Column:
    """Apply each ``(start, end, replacement)`` span. Overlapping spans are merged and use the first replacement."""

    def rebuild_text(
        characters: Column, sorted_spans: Column, max_ends: Column
    ) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            gap_text = array_join(
                F.slice(characters, prev_end + 1, span["start"] - prev_end), ""
            )
            return when(
                span["start"] >= prev_end, concat(gap_text, span["replacement"])
            )

        suffix = substr(text, array_max(max_ends) + 1)
        return concat(array_join(transform(sorted_spans, build_segment), ""), suffix)

    def apply_replacements(sorted_spans: Column) -> Column:
        max_ends = prefix_scan(sorted_spans["end"], greatest)
        inputs = struct(split(text, "").alias("characters"), max_ends.alias("covered"))
        return bind_once(
            inputs,
            lambda bound: rebuild_text(
                bound["characters"], sorted_spans, bound["covered"]
            ),
        )

    return when(
        size(spans) > 0, bind_once(sort_array(spans), apply_replacements)
    ).otherwise(text)

"""Array expressions that operate within a single document. All are subquadratic in its length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattline.functions.columns import bind_value
from wattline.llm.corpus import find_all


def drop_first(values: Column, count: int) -> Column:
    """Return the array without its first `count` elements."""
    return F.slice(values, count + 1, F.size(values))


def total(values: Column) -> Column:
    """Return the sum of an integer array."""
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative ints in O(log n) passes."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        offset = F.call_function("shiftleft", F.lit(1), exponent)
        shifted = F.slice(
            F.concat(F.array_repeat(F.lit(0), offset), acc), 1, F.size(acc)
        )
        return F.zip_with(shifted, acc, lambda left, right: combine(left, right))

    def scan(array: Column) -> Column:
        max_exponent = F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), max_exponent), array, scan_step)

    return bind_value(values.cast("array<int>"), scan)


def sliding_reduce(
    values: Column, width: int, combine: Callable[[Column, Column, int], Column]
) -> Column:
    """Reduce each sliding window of `width` values. Shorter input produces an empty array.

    `combine(left, right, right_width)` merges the results of two adjacent windows. The window
    size doubles in each pass, so the cost is logarithmic in `width`.
    """

    def merge_windows(
        left: Column, left_width: int, right: Column, right_width: int
    ) -> Column:
        return F.transform(
            drop_first(right, left_width),
            lambda value, i: combine(left[i], value, right_width),
        )

    def reduce_windows(array: Column, size: int) -> Column:
        if size == 1:
            return array
        if size % 2:
            return bind_value(
                reduce_windows(array, size - 1),
                lambda windows: merge_windows(windows, size - 1, array, 1),
            )
        half = size // 2
        return bind_value(
            reduce_windows(array, half),
            lambda windows: merge_windows(windows, half, windows, half),
        )

    return bind_value(values, lambda array: reduce_windows(array, width))


def find_match_spans(
    text: Column,
    pattern: Column | str,
    length_fn: Callable[[Column], Column] = F.length,
) -> Column:
    """Find all leftmost non-overlapping matches. The pattern must not match the empty string.

    Each match is a struct of `start`, exclusive `end`, `value`, and the text `before` and `after`
    it up to the adjacent matches. `length_fn` returns a string's length and so sets the unit of
    the offsets, which defaults to code points.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        strides = F.transform(
            matches, lambda value, i: length_fn(gaps[i]) + length_fn(value)
        )
        return F.transform(
            prefix_scan(strides, lambda left, right: left + right),
            lambda end, i: F.struct(
                (end - length_fn(matches[i])).alias("start"),
                end.alias("end"),
                matches[i].alias("value"),
                gaps[i].alias("before"),
                gaps[i + 1].alias("after"),
            ),
        )

    def locate_matches(matches: Column) -> Column:
        split_text = F.when(F.size(matches) > 0, F.split(text, F.lit(pattern)))
        return bind_value(split_text, lambda gaps: build_spans(matches, gaps))

    return bind_value(find_all(text, pattern), locate_matches)


def mark_contained(spans: Column, rank_field: str) -> Column:
    """Sort structs with a `start` and an `end`, and flag each span `contained` in another.

    Among spans with identical bounds, the one with the lowest `rank_field` contains the others.
    """

    def sort_key(span: Column) -> Column:
        return F.array(span["start"], -span["end"], span[rank_field])

    def compare(left: Column, right: Column) -> Column:
        is_before = sort_key(left) < sort_key(right)
        is_after = sort_key(left) > sort_key(right)
        return F.when(is_before, -1).when(is_after, 1).otherwise(0)

    def add_contained_flag(sorted_spans: Column) -> Column:
        return bind_value(
            F.array_prepend(prefix_scan(sorted_spans["end"], F.greatest), -1),
            lambda max_prior_ends: F.transform(
                sorted_spans,
                lambda span, i: span.withField(
                    "contained", span["end"] <= max_prior_ends[i]
                ),
            ),
        )

    return bind_value(F.array_sort(spans, compare), add_contained_flag)

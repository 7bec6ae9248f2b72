"""Shared column expressions for text and arrays."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = " \t\n\v\f\r"


def split_words(text: Column) -> Column:
    """Split text into non-empty words on :data:`WHITESPACE`."""
    return F.regexp_extract_all(text, F.lit(r"\S+"), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once even if it is used per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def indices(count: Column) -> Column:
    """Return an array of the integers in ``[0, count)``."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def prefix_sums(values: Column) -> Column:
    """Compute an array's prefix sums, doubling the stride to keep the cost at O(n log n)."""

    def add_shifted(sums: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    def scan(array: Column) -> Column:
        num_steps = F.length(F.bin(F.size(array)))
        return F.aggregate(indices(num_steps), array, add_shifted)

    return let(values, scan)


def slices_outside_spans(items: Column, spans: Column) -> Column:
    """Return the slices of ``items`` before, between and after sorted, disjoint ``spans``.

    Each span is a struct with a 0-based ``start`` and an exclusive ``end``.
    """

    def slice_gaps(array: Column) -> Column:
        def slice_gap(i: Column) -> Column:
            start = F.coalesce(F.get(spans, i - 1)["end"], F.lit(0))
            end = F.coalesce(F.get(spans, i)["start"], F.size(array))
            return F.slice(array, start + 1, end - start)

        return F.transform(indices(F.size(spans) + 1), slice_gap)

    return let(items, slice_gaps)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans into sorted, disjoint spans."""

    def merge(starts: Column, ends: Column) -> Column:
        def is_gap_before(i: Column) -> Column:
            return F.coalesce(F.get(starts, i) > F.get(ends, i - 1), F.lit(True))

        return F.zip_with(
            F.filter(starts, lambda _, i: is_gap_before(i)),
            F.filter(ends, lambda _, i: is_gap_before(i + 1)),
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    bounds = F.array(F.sort_array(spans["start"]), F.sort_array(spans["end"]))
    return let(bounds, lambda pair: merge(pair[0], pair[1]))

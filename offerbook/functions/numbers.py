"""Column helpers for exact integer arithmetic, range filters and large array literals."""

import json
from collections.abc import Iterable
from functools import reduce
from heapq import nlargest
from itertools import chain, pairwise
from operator import add, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Compute ``value // divisor`` for a positive divisor, without casting to double."""
    quotient = F.call_function("div", value, F.lit(divisor))
    return quotient - (value % divisor < 0).cast("long")


def ceil_div(value: Column, divisor: Column | int) -> Column:
    """Divide ``value`` by a positive divisor, rounding up."""
    return -floor_div(-value, divisor)


def floor_to_multiple(value: Column, step: int) -> Column:
    """Round ``value`` down to a multiple of ``step``."""
    return value - F.pmod(value, F.lit(step))


def clamp(value: Column, lower: Column | float, upper: Column | float) -> Column:
    """Clamp ``value`` to the inclusive range from ``lower`` to ``upper``."""
    return F.greatest(F.lit(lower), F.least(value, F.lit(upper)))


def total(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of the given columns."""
    return reduce(add, terms)


def build_range_filter(
    value: Column, ranges: Iterable[tuple[int, int]], max_ranges: int
) -> Column:
    """Build a predicate over disjoint, inclusive ranges that can be pushed down to the scan.

    Ranges are merged into at most ``max_ranges``, so values in all but the widest gaps also match.
    """
    ranges = sorted(ranges)
    if not ranges:
        return F.lit(False)
    gaps = [
        (end, start) for (_, end), (start, _) in pairwise(ranges) if start > end + 1
    ]
    widest_gaps = sorted(
        nlargest(max_ranges - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    bounds = [ranges[0][0], *chain.from_iterable(widest_gaps), ranges[-1][1]]
    return reduce(or_, map(value.between, bounds[::2], bounds[1::2]))


def constant_array(values: list, element_type: DataType) -> Column:
    """Build an array literal that is sent to the JVM as one JSON string and constant-folded once."""
    return F.from_json(F.lit(json.dumps(values)), ArrayType(element_type))

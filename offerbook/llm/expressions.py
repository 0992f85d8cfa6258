"""Array column expressions whose cost stays linear in the text length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once rather than once per array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def index_range(count: Column) -> Column:
    """Return the integers in ``[0, count)``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def drop_at_positions(items: Column, positions: Column) -> Column:
    """Remove the array elements at the given zero-based positions."""

    def select_remaining(array: Column) -> Column:
        return F.transform(
            F.array_except(index_range(F.size(array)), positions), lambda i: array[i]
        )

    return let(items, select_remaining)

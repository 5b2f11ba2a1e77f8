"""Helpers for array expressions that must stay efficient on long arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    element_at,
    lit,
    sequence,
    transform,
)

_PREFIX_SUM_STRIDE = 64


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once rather than per element inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def running_totals(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an integer array.

    Appending to an array copies it, so only every 64th sum is accumulated that way.
    """

    def prefix_sums(values: Column) -> Column:
        def sum_range(first: Column, last: Column) -> Column:
            return aggregate(
                sequence(first, last), lit(0), lambda acc, i: acc + values[i]
            )

        def append_offset(offsets: Column, last: Column) -> Column:
            return array_append(
                offsets,
                element_at(offsets, -1)
                + sum_range(last - _PREFIX_SUM_STRIDE + 1, last),
            )

        def sum_from_offsets(offsets: Column) -> Column:
            return transform(
                values,
                lambda _, i: offsets[(i / _PREFIX_SUM_STRIDE).cast("int")]
                + sum_range(i - i % _PREFIX_SUM_STRIDE, i),
            )

        indices = transform(values, lambda _, i: i)
        stride_ends = F.filter(
            indices, lambda i: i % _PREFIX_SUM_STRIDE == _PREFIX_SUM_STRIDE - 1
        )
        return let(
            aggregate(stride_ends, array(lit(0)), append_offset), sum_from_offsets
        )

    return let(numbers, prefix_sums)

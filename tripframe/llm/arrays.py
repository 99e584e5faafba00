"""Array column expressions that run in near-linear time in the array length.

Spark's built-in `slice` and `array_append` copy the whole array, and `array_contains` scans it.
"""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    call_function,
    element_at,
    flatten,
    get,
    least,
    lit,
    log2,
    sequence,
    transform,
    when,
)

from tripframe.functions.columns import let

BinaryOp = Callable[[Column, Column], Column]

_BLOCK_SIZE = 256


def stretch(values: Column, start: Column, end: Column) -> Column:
    """Return the zero-based slice `values[start:end]`. Bind `values` with `let` first."""
    indices = when(start < end, sequence(start, end - 1)).otherwise(array())
    return transform(indices.cast("array<int>"), lambda i: values[i])


def prefix_scan(numbers: Column, step: BinaryOp = add) -> Column:
    """Compute the inclusive prefix scan with the associative operator `step`, starting from 0.

    Only short arrays are built by appending: the scan of each block and that of the block totals.
    """
    zero = lit(0).cast("long")

    def scan_left(values: Column, initial: Column) -> Column:
        return aggregate(
            values,
            array(initial),
            lambda acc, x: array_append(acc, step(element_at(acc, -1), x)),
        )

    def split_into_blocks(values: Column) -> Column:
        size = F.size(values)
        starts = sequence(lit(0), size, lit(_BLOCK_SIZE))
        return transform(
            starts,
            lambda start: stretch(values, start, least(start + _BLOCK_SIZE, size)),
        )

    def scan_blocks(blocks: Column) -> Column:
        totals = transform(blocks, lambda block: aggregate(block, zero, step))
        return let(
            scan_left(totals, zero),
            lambda offsets: transform(
                blocks,
                lambda block, i: F.slice(scan_left(block, offsets[i]), 2, _BLOCK_SIZE),
            ),
        )

    return flatten(let(let(numbers, split_into_blocks), scan_blocks))


def sorted_contains(value: Column, sorted_values: Column) -> Column:
    """Check whether an array sorted in ascending order contains the value, using binary search."""

    def binary_search(target: Column) -> Column:
        def set_bit(index: Column, bit: Column) -> Column:
            candidate = index + call_function("shiftleft", lit(1), bit)
            return when(get(sorted_values, candidate) <= target, candidate).otherwise(
                index
            )

        bits = sequence(log2(F.size(sorted_values) + 1).cast("int"), lit(0))
        return get(sorted_values, aggregate(bits, lit(0), set_bit)).eqNullSafe(target)

    return let(value, binary_search)

"""Building blocks for column expressions over large arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCAN_BLOCK_SIZE = 512


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often it is referenced."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(combine: Callable[[Column, Column], Column], numbers: Column) -> Column:
    """Return the inclusive running sum or maximum of a non-empty array of non-negative numbers.

    Each scan step copies the accumulated array. Scanning in blocks keeps that cheap for arrays of
    a million elements.
    """
    zero = F.lit(0).cast("long")

    def scan(values: Column, initial: Column) -> Column:
        def append_next(acc: Column, value: Column) -> Column:
            return F.concat(acc, F.array(combine(F.element_at(acc, -1), value)))

        return F.aggregate(values, F.array(initial), append_next)

    def split_into_blocks(values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(values), F.lit(_SCAN_BLOCK_SIZE))
        return F.transform(
            starts, lambda start: F.slice(values, start, _SCAN_BLOCK_SIZE)
        )

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(
            blocks, lambda b: F.aggregate(b, zero, lambda acc, x: combine(acc, x))
        )
        prefixes = F.slice(scan(totals, zero), 1, F.size(blocks))
        scanned = F.zip_with(
            blocks,
            prefixes,
            lambda b, prefix: F.slice(scan(b, prefix), 2, _SCAN_BLOCK_SIZE),
        )
        return F.flatten(scanned)

    return let(let(numbers, split_into_blocks), scan_blocks)

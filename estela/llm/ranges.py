"""Splitting a table into ranges of an ordered key, the same way on every run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLED_PER_RANGE = 16


def range_starts(keys: DataFrame, key: str, ranges: int) -> list:
    """First keys of at most ``ranges`` ranges that hold about equally many rows each.

    The keys with the lowest hashes are a random sample that only depends on
    the data, so unlike Spark's own range partitioning the ranges never change
    between runs or retries. Every range holds its own start, hence a row.
    """
    hashed = keys.select(key).where(F.col(key).isNotNull()).distinct()
    sample = sorted(r[0] for r in hashed.orderBy(F.xxhash64(key), key).limit(ranges * SAMPLED_PER_RANGE).collect())
    lowest = keys.agg(F.min(key)).first()[0]
    if lowest is None:
        return []
    step = max(1, len(sample) // ranges)
    return sorted({lowest, *sample[step::step]})


def range_number(key: Column, starts: list) -> Column:
    """The number of the range that holds ``key``, found by bisection; null keys are in range 0."""
    if len(starts) < 2:
        return F.lit(0)
    steps = [1 << n for n in reversed(range(len(starts).bit_length()))]
    bounds, last = F.array(*[F.lit(s) for s in starts]), len(starts) - 1

    def halve(at: Column, step: Column) -> Column:
        further = F.least(at + step, F.lit(last))
        return F.when((at + step <= last) & (F.get(bounds, further) <= key), further).otherwise(at)

    return F.aggregate(F.array(*[F.lit(s) for s in steps]), F.lit(0), halve)

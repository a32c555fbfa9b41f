"""Comparing two tables by digests of key ranges, and row by row only where those differ."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Digests are one row for each range, so this also bounds what is broadcast.
RANGES = 65_536


def key_range(key: str, ranges: int = RANGES) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(ranges)).cast("int")


def range_digests(table: DataFrame, key: str, columns: Sequence[str], ranges: int = RANGES) -> DataFrame:
    """``(range, digest)`` over all values; equal rows in any order and layout give equal digests.

    The hash functions skip nulls, so where nulls stand is hashed as well. Two
    independent 64-bit sums and the number of rows make a chance match of
    different ranges practically impossible. ``key`` must be unique.
    """
    nulls = [F.isnull(c) for c in columns]
    row = [key, *columns, *nulls]
    parts = F.struct(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*row)), F.bit_xor(F.xxhash64(F.lit("second"), *row)))
    return table.groupBy(key_range(key, ranges).alias("range")).agg(parts.alias("digest"))


def differing_ranges(one: DataFrame, other: DataFrame, key: str, columns: Sequence[str], ranges: int = RANGES) -> DataFrame:
    """The ranges of keys in which the two tables are not equal."""
    left = range_digests(one, key, columns, ranges)
    right = range_digests(other, key, columns, ranges).withColumnRenamed("digest", "other")
    return left.join(right, "range", "full").where(~F.col("digest").eqNullSafe(F.col("other"))).select("range")


def in_ranges(table: DataFrame, key: str, chosen: DataFrame, ranges: int = RANGES) -> DataFrame:
    """The rows whose key lies in a chosen range (at most ``ranges`` rows, so they are broadcast)."""
    return table.join(F.broadcast(chosen), key_range(key, ranges) == F.col("range"), "left_semi")


def row_differences(source: DataFrame, replica: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """One row per key on which the tables differ: ``key``, ``change``, ``columns``, ``source``, ``replica``.

    ``change`` is ``insert`` where only the source has the key, ``delete``
    where only the replica does, else ``update``, for which ``columns`` lists
    the differing columns in order. ``source`` and ``replica`` hold the rows.
    """
    left = source.select(key, F.struct(*columns).alias("source"))
    right = replica.select(key, F.struct(*columns).alias("replica"))
    differs = [F.when(~F.col(f"source.{c}").eqNullSafe(F.col(f"replica.{c}")), F.lit(c)) for c in columns]
    change = F.when(F.col("replica").isNull(), "insert").when(F.col("source").isNull(), "delete").otherwise("update")
    names = F.when(change == "update", F.array_compact(F.array(*differs))).otherwise(F.array().cast("array<string>"))
    found = left.join(right, key, "full").select(key, change.alias("change"), names.alias("columns"), "source", "replica")
    return found.where((F.col("change") != "update") | (F.size("columns") > 0))

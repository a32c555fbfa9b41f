"""Scalar column expressions.

All are compositions of ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def round2_half_even(x: Column) -> Column:
    """Round a double to 2 places, ties to even, on the binary value.

    ``rint(x * 100) / 100``: ``bround`` rounds the shortest decimal text of the
    double instead (1.015 -> 1.02), which disagrees with float semantics.
    """
    return F.rint(x.cast("double") * F.lit(100.0)) / F.lit(100.0)


def epoch_day(ts: Column) -> Column:
    """UTC calendar day of a timestamp; a null timestamp reads as 1970-01-01."""
    return F.to_date(F.coalesce(ts, F.timestamp_seconds(F.lit(0))))


def first_of_month(year: Column, month: Column) -> Column:
    """First day of (year, month); null for a month outside 1-12 or a null part."""
    valid = month.between(1, 12) & year.between(1, 9999)
    return F.when(valid, F.make_date(year, month, F.lit(1)))


def hour_boundaries_between(start: Column, end: Column) -> Column:
    """Number of clock-hour boundaries crossed from ``start`` to ``end``.

    Both ends are truncated to the hour first, so 10:59 -> 11:00 counts 1.
    """
    a = F.unix_seconds(F.date_trunc("hour", start))
    b = F.unix_seconds(F.date_trunc("hour", end))
    return F.floor((b - a) / F.lit(3600)).cast("long")


def md5_prefix_uint(text: Column) -> Column:
    """Unsigned integer written by the first 8 hex digits of md5(text)."""
    return F.conv(F.substring(F.md5(text.cast("string")), 1, 8), 16, 10).cast("long")


def hash_bucket_label(text: Column, labels: Sequence[str]) -> Column:
    """Stable, even split of ``text`` into ``labels`` by its md5 prefix."""
    idx = F.pmod(md5_prefix_uint(text), F.lit(len(labels))).cast("int")
    return F.element_at(F.array(*[F.lit(x) for x in labels]), idx + 1)


def type_zero(dtype: T.DataType) -> Column:
    """The zero value a non-nullable column of ``dtype`` stores for a null."""
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    if isinstance(dtype, T.TimestampType):
        return F.timestamp_seconds(F.lit(0))
    if isinstance(dtype, T.DateType):
        return F.lit("1970-01-01").cast("date")
    return F.lit(0).cast(dtype)


def zero_filled(col_name: str, dtype: T.DataType) -> Column:
    """``col_name`` with nulls read as the type's zero."""
    return F.coalesce(F.col(col_name), type_zero(dtype))


def present_text(col_name: str) -> Column:
    """Text is present when, null read as '', it is not the empty string."""
    return F.coalesce(F.col(col_name), F.lit("")) != F.lit("")

"""Histories of a value, from the changes that current state forgets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estela.operators.current_state import delete_flag


def value_periods(changes: DataFrame, key: str, value: str, at: str, order: Sequence[str]) -> DataFrame:
    """``(key, period, value, since, until)``: one row for each run of equal values of a key.

    Changes count in ``order`` up to the key's first delete, which ends the
    last period; without one ``until`` is null there. Null is a value like any
    other. A change delivered again has the value of its first delivery before
    it, so it never starts a period. Everything happens after one shuffle by
    key, in the order of one sort.
    """
    in_order = Window.partitionBy(key).orderBy(*order)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, -1)
    deleted = delete_flag()
    started = F.row_number().over(in_order) == 1
    same = F.col(value).eqNullSafe(F.lag(value).over(in_order))
    marked = changes.select(
        *dict.fromkeys([key, value, at, *order]),
        deleted.alias("__deleted"),
        F.coalesce(F.max(deleted).over(so_far), F.lit(0)).alias("__gone"),
        (started | ~same).alias("__changed"),
    )
    edges = marked.where((F.col("__gone") == 0) & (F.col("__changed") | (F.col("__deleted") == 1)))
    return (
        edges.withColumn("period", F.row_number().over(in_order))
        .withColumn("until", F.lead(at).over(in_order))
        .where(F.col("__deleted") == 0)
        .select(key, "period", value, F.col(at).alias("since"), "until")
    )


def values_as_of(
    facts: DataFrame, versions: DataFrame, key: str, at: str, values: Sequence[str], order: str
) -> DataFrame:
    """``facts`` with the ``values`` that were in force for their key at their own time ``at``.

    In force is the version with the latest ``at`` not after the fact's, ties
    to the largest ``order``. Its nulls are kept; without such a version, or
    with a null key or time, the values are null.

    Facts and versions of a key meet one day at a time, so a key that holds
    a large share of all facts is spread over its days. What a day starts with
    comes from a first pass over one row per key and day. That pass reads
    ``facts`` too: store them first where they are costly to compute.
    """
    placed = F.col(key).isNotNull() & F.col(at).isNotNull()
    dated = versions.where(placed).select(
        key, at, F.col(order).alias("__order"), F.struct(*values).alias("__version"), F.lit(1).alias("__kind")
    )
    rows = facts.where(placed).select(key, at, F.struct("*").alias("__fact"), F.lit(2).alias("__kind"))
    events = dated.unionByName(rows, allowMissingColumns=True).withColumn("__day", F.to_date(at))

    days = events.groupBy(key, "__day").agg(
        F.max_by("__version", F.when(F.col("__kind") == 1, F.struct(at, "__order"))).alias("__last"),
        F.max("__kind").alias("__kind"),
    )
    earlier = Window.partitionBy(key).orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    openings = (
        days.withColumn("__version", F.last("__last", ignorenulls=True).over(earlier))
        .where((F.col("__kind") == 2) & F.col("__version").isNotNull())
        .select(key, "__day", "__version", F.lit(0).alias("__kind"))
    )
    # An opening has no time of its own and sorts before the day's events.
    so_far = Window.partitionBy(key, "__day").orderBy(F.asc_nulls_first(at), "__kind", "__order")
    found = (
        events.unionByName(openings, allowMissingColumns=True)
        .withColumn("__found", F.last("__version", ignorenulls=True).over(so_far.rowsBetween(Window.unboundedPreceding, 0)))
        .where(F.col("__kind") == 2)
        .select("__fact.*", *[F.col("__found")[value].alias(value) for value in values])
    )
    return found.unionByName(facts.where(~placed), allowMissingColumns=True)
